"""Byte-level BPE as a transducer, and decoding of token streams.

Merges turn a piece of text into the one sequence of tokens in which every two
neighbours stay as they are when merged on their own.  A transducer reads the
piece byte by byte and follows all token sequences that could still become
that one.  It is made deterministic as texts need it: a state is the set of
open sequences, each with its last whole token and the place in the token it
is in.  Every move names the token that ends at its byte.  Tokens leave at the
end of the piece; in long pieces, every 4,096 bytes those leave on which all
open sequences agree.

Decoding reads token ids in order.  Its state is the unfinished character at
the end of the last token, so text leaves in whole characters however the ids
are cut into parts.

Null texts are empty and have no tokens.  Ids outside the vocabulary fail.
"""

from __future__ import annotations

import base64
import codecs
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from operator import getitem

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.wordcache import WordCache

# How the vocabularies' authors split text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = regex.compile(SPLIT_PATTERN)
_STATES = 200_000
_PAIRS = 500_000
_LOOKAHEAD = 4096
_PART_CHARACTERS = 1 << 20
_ROWS = 256

# Pieces start at every space before a visible character.
_PIECE_START = re.compile(r" (?=\S)")
# A space between white spaces can lie within a piece.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def read_ranks(lines: str) -> dict[bytes, int]:
    """The tokens of a rank file: base64 text and number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class _State(dict):
    """The open sequences after some bytes; its items are the states after one more.

    ``runs`` has each sequence's last whole token and the place in the next
    one; ``last`` is the token that ends here, of ``size`` bytes.
    """

    __slots__ = ("move", "runs", "last", "size")

    def __init__(self, move: Callable, runs: tuple, last: int | None, size: int) -> None:
        self.move, self.runs, self.last, self.size = move, runs, last, size

    def __missing__(self, byte: int) -> _State:
        self[byte] = found = self.move(self, byte)
        return found


class MergeTransducer:
    """Tokens of byte strings under merge ranks, by a lazily deterministic transducer."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.texts = {rank: token for token, rank in ranks.items()}
        self.next_bytes: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        self.depth = [0]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                found = self.next_bytes[node].get(byte)
                if found is None:
                    found = self.next_bytes[node][byte] = len(self.token_at)
                    self.next_bytes.append({})
                    self.token_at.append(None)
                    self.depth.append(self.depth[node] + 1)
                node = found
            self.token_at[node] = rank
        self.stable: dict[int, bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = _State(self._move, ((None, 0),), None, 0)

    def merged(self, text: bytes) -> list[bytes]:
        """Merge the leftmost lowest-ranked pair until no pair is a token."""
        parts = [text[at:at + 1] for at in range(len(text))]
        while len(parts) > 1:
            known = [self.ranks.get(a + b, -1) for a, b in zip(parts, parts[1:])]
            least = min((x for x in known if x >= 0), default=None)
            if least is None:
                break
            at = known.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether merging leaves the two neighbours as they are."""
        key = (-1 if before is None else before) << 32 | token
        known = self.stable.get(key)
        if known is None:
            if len(self.stable) > _PAIRS:
                self.stable.clear()
            pair = [self.texts[x] for x in (before, token) if x is not None]
            known = self.stable[key] = self.merged(b"".join(pair)) == pair
        return known

    def _move(self, state: _State, byte: int) -> _State:
        runs, last = [], None
        for before, node in state.runs:
            node = self.next_bytes[node].get(byte)
            if node is None:
                continue
            token = self.token_at[node]
            if self.next_bytes[node]:
                runs.append((before, node))
            if last is None and token is not None and self._follows(before, token):
                last = token
        after = (*runs, (last, 0))
        if after not in self.states:
            self.states[after] = _State(self._move, after, last, len(self.texts[last]))
        return self.states[after]

    def _agreed(self, path: list[_State]) -> int:
        """Where the open sequences last meet: all tokens before it are final."""
        open_at = {len(path) - 1 - self.depth[node] for _, node in path[-1].runs}
        while len(open_at) > 1:
            end = max(open_at)
            open_at.remove(end)
            open_at.add(end - path[end].size)
        return open_at.pop()

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of a piece, in time proportional to its length."""
        whole = self.ranks.get(piece)  # also tokens that merges never build
        if whole is not None:
            return [whole]
        if len(self.states) > _STATES:
            self._restart()
        out, path = [], [self.start]
        for at in range(0, len(piece), _LOOKAHEAD):
            path += accumulate(piece[at:at + _LOOKAHEAD], getitem, initial=path.pop())
            end = final = len(path) - 1 if at + _LOOKAHEAD >= len(piece) else self._agreed(path)
            tokens = []
            while end:
                tokens.append(path[end].last)
                end -= path[end].size
            out += reversed(tokens)
            del path[:final]
        return out


def text_parts(text: str, size: int = _PART_CHARACTERS) -> Iterator[str]:
    """Parts of about ``size`` characters that no piece crosses."""
    at = 0
    while len(text) - at > size:
        cut = _PIECE_START.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _packed(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}i", *tokens)


class TextEncoder:
    """Packed 32-bit token ids of texts; words are looked up once known."""

    def __init__(self, lines: str) -> None:
        self.transducer = MergeTransducer(read_ranks(lines))
        self.words = WordCache(lambda words: [self._pieces(f" {x}") for x in words], 150_000)

    def _pieces(self, text: str) -> bytes:
        encode = self.transducer.encode
        if text[:1] == " " and text.isascii() and text[1:].isalpha():  # one piece
            return _packed(encode(text.encode()))
        return _packed([x for piece in _PIECES.findall(text) for x in encode(piece.encode())])

    def encode(self, text: str) -> bytes:
        out = []
        for part in text_parts(text):
            if _INNER_SPACE.search(part):
                out.append(self._pieces(part))
            else:
                first, *words = part.split(" ")
                out += [self._pieces(first), *self.words.values(words)]
        return b"".join(out)


class TokenDecoder:
    """Text of a token stream, given in parts of any length.

    A state is the unfinished character so far (at most three bytes).  What a
    token adds to the text in a state, and the state after it, is worked out once.
    Bytes that are no text become U+FFFD.
    """

    def __init__(self, texts: dict[int, bytes]) -> None:
        self.texts = texts
        self.states: dict[bytes, dict[int, tuple[str, dict]]] = {}
        self.held: dict[int, bytes] = {}
        self.state = self.start = self._state(b"")

    def _state(self, held: bytes) -> dict[int, tuple[str, dict]]:
        if held not in self.states:
            self.states[held] = {}
            self.held[id(self.states[held])] = held
        return self.states[held]

    def _move(self, state: dict, token: int) -> tuple[str, dict]:
        data = self.held[id(state)] + self.texts[token]
        text, used = codecs.utf_8_decode(data, "replace", False)
        state[token] = found = text, self._state(data[used:])
        return found

    def push(self, tokens: Iterable[int]) -> str:
        """The whole characters that the next tokens complete."""
        state, out = self.state, []
        for token in tokens:
            text, state = state.get(token) or self._move(state, token)
            out.append(text)
        self.state = state
        return "".join(out)

    def close(self) -> str:
        """The end of the text; the next token starts a new one."""
        rest = self.held[id(self.state)].decode(errors="replace")
        self.state = self.start
        return rest


_CODERS: dict[int, tuple[TextEncoder, TokenDecoder]] = {}


def _coders(lines: str) -> tuple[TextEncoder, TokenDecoder]:
    """One encoder and decoder per Python worker, kept from task to task."""
    key = hash(lines)
    if key not in _CODERS:
        _CODERS.clear()
        encoder = TextEncoder(lines)
        _CODERS[key] = encoder, TokenDecoder(encoder.transducer.texts)
    return _CODERS[key]


def _shared_ranks(df: DataFrame, ranks: str):
    with open(ranks, encoding="ascii") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text, as rows of the id and ``tokens``.

    ``ranks`` is the path of a rank file on the driver.
    """
    lines = _shared_ranks(docs, ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _coders(lines.value)[0]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                packed = [encoder.encode(x.as_py()) for x in part.column("text")]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("id"), tokens], ["id", "tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks: str, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its token ids (null for null)."""
    lines = _shared_ranks(encoded, ranks)
    rows = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _coders(lines.value)[1]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                texts = []
                for row in part.column(tokens_col):
                    ids = row.values
                    texts.append(None if ids is None else "".join(
                        decoder.push(ids.slice(x, _PART_CHARACTERS).to_numpy().tolist())
                        for x in range(0, len(ids), _PART_CHARACTERS)) + decoder.close())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema)
    return rows.mapInArrow(decode, f"{kinds}, decoded string")
