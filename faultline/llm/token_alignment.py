"""Alignment of two tokenizers' tokens over the same texts.

One tokenizer is byte-level BPE, the other works on pieces with a leading space
mark.  Both cut a text at byte offsets.  Offsets where both cut split the tokens
into the smallest groups that cover the same bytes.

Most tokens stand in one-to-one stretches, in which the offsets are equal at a
constant shift between the two arrays.  Such a stretch is skipped by comparing
ever longer parts of both arrays at the present shift.  Where they differ, the
side that is behind moves on until both meet, which gives the new shift.

Two tokens are linked where their bytes overlap.  How many documents hold a pair
of ids linked is counted over the whole corpus.

A null or empty text, or one whose tokens do not give back its bytes, has no
tokens.  Every row of the input is a document of its own, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.wordcache import WordCache
from faultline.session import fresh_folder

BLOCK_TOKENS = 1 << 19
HELD_PAIRS = 8_000_000

_FIRST_PROBE = 4

# Texts with a space beside other white space are encoded whole; others word by word.
_WIDE_SPACES = [pair for sign in map(chr, range(0x3001)) if sign.isspace() for pair in {f"{sign} ", f" {sign}"}]


class TokenizerPair:
    """Encodes texts with both tokenizers; ids are packed as 32-bit numbers."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.one = Tokenizer.from_str(definition)
        self.one.encode_special_tokens = True
        self.other = SentencePieceProcessor(model_proto=model)
        self.words = WordCache(self._encode_words)

    @cached_property
    def bytes_of(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of every token id of both tokenizers."""
        from tokenizers.pre_tokenizers import ByteLevel

        signs = sorted(ByteLevel.alphabet())
        byte = {x: ord(x) for x in signs if ord(x) < 256}
        hidden = iter(sorted(set(range(256)) - set(byte.values())))
        byte.update({x: next(hidden) for x in signs if ord(x) >= 256})
        one = [b""] * self.one.get_vocab_size()
        for token, number in self.one.get_vocab().items():
            one[number] = bytes(byte[x] for x in token) if byte.keys() >= set(token) else token.encode()
        other = [bytes([int(piece[3:5], 16)]) if self.other.is_byte(number) else piece.replace("▁", " ").encode()
                 for number, piece in ((x, self.other.id_to_piece(x)) for x in range(len(self.other)))]
        return one, other

    @cached_property
    def widths(self) -> tuple[np.ndarray, np.ndarray]:
        one, other = self.bytes_of
        return np.array([*map(len, one)]), np.array([*map(len, other)])

    def _encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Both sides' ids of a space and each text, all in one call where the texts allow it."""
        data = [f" {x}".encode() for x in texts]
        joined = " ".join(texts)
        found = (self.one.encode(f" {joined}", add_special_tokens=False).ids, self.other.encode(joined, num_threads=1))
        if any(b"".join(map(own.__getitem__, ids)) != b"".join(data)
               for own, ids in zip(self.bytes_of, found, strict=True)):
            if len(texts) == 1:
                return [None]
            half = len(texts) // 2
            return self._encode(texts[:half]) + self._encode(texts[half:])
        ends, parts = np.cumsum([len(x) for x in data]), []
        for ids, width in zip(found, self.widths, strict=True):
            ids = np.array(ids, "<i4")
            cuts = [0, *(4 * np.searchsorted(np.cumsum(width[ids]), ends, "right")).tolist()]
            packed = ids.tobytes()
            parts.append([packed[a:b] for a, b in zip(cuts, cuts[1:])])
        return [*zip(*parts)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        for at in range(0, len(words), 64):
            yield from self._encode(words[at:at + 64])

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Both tokenizers' ids of a space and the text; none if they do not give it back."""
        if not text:
            return b"", b""
        wide = text[0] == " " or text[-1] == " " or any(x in text for x in _WIDE_SPACES)
        parts = self._encode([text]) if wide else self.words.values(text.split(" "))
        if None in parts:
            return b"", b""
        one, other = zip(*parts)
        return b"".join(one), b"".join(other)


def aligned_groups(one: list[int], other: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side stand before the end of each group.

    ``one`` and ``other`` are the ascending end offsets; their last ones are equal.
    """
    at, to, size = 0, 0, len(one)
    firsts, lasts, shifts = [], [], []
    while at < size:
        first, left, right = at, one[at], other[to]
        while left != right:  # the side that is behind moves on
            if left < right:
                at += 1
                left = one[at]
            else:
                to += 1
                right = other[to]
        if at != first or to - at != (shifts[-1] if shifts else 0) or not firsts:
            firsts.append(at + 1)
            lasts.append(0)
            shifts.append(to - at)
        at, to, step = at + 1, to + 1, _FIRST_PROBE
        while at < size and one[at:at + step] == other[to:to + step]:
            at, to, step = at + step, to + step, step * 2
        while step > 1 and at < size:
            step //= 2
            if one[at:at + step] == other[to:to + step]:
                at, to = at + step, to + step
        lasts[-1] = min(at, size)
    counts = np.array(lasts, np.int64) - firsts + 1
    ends = np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)
    return ends, ends + np.repeat(shifts, counts)


class _Block:
    """Tokens of consecutive documents, whose ends both sides share."""

    def __init__(self, batch: pa.RecordBatch, widths: tuple[np.ndarray, np.ndarray]) -> None:
        self.ids, self.ends, self.cuts = [], [], []
        for name, width in zip(("one", "other"), widths, strict=True):
            column = batch.column(name)
            self.ids.append(np.frombuffer(b"".join(column.to_pylist()), "<i4"))
            sizes = np.array([len(x.as_buffer()) // 4 for x in column], np.int64)
            self.cuts.append(np.concatenate([[0], np.cumsum(sizes)]))
            self.ends.append(np.cumsum(width[self.ids[-1]]))
        size = int(self.ends[0][-1]) + 1 if len(self.ends[0]) else 1
        cut = np.zeros((2, size), bool)
        cut[0][self.ends[0]] = cut[1][self.ends[1]] = True
        ends = np.flatnonzero(cut[0] | cut[1])
        one, other = (ids[np.cumsum(own, dtype=np.int32)[ends] - own[ends]] for ids, own in zip(self.ids, cut, strict=True))
        self.pairs = one.astype(np.int64) << 32 | other
        offsets = np.concatenate([[0], self.ends[0]])[self.cuts[0]]
        self.link_cuts = np.searchsorted(ends, offsets, "right")
        self.rows = batch.num_rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``BLOCK_TOKENS`` tokens, or one longer document."""
    for batch in batches:
        sizes = np.cumsum([len(x.as_buffer()) // 4 for x in batch.column("one")])
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_TOKENS, "right")))
            yield batch.slice(first, last - first)
            first = last


class _PairCounts:
    """Document counts of id pairs, in files sorted by pair.

    Files are held in memory up to ``HELD_PAIRS`` pairs; others are read again for
    each block, one at a time.
    """

    def __init__(self, folder: str) -> None:
        self.system, place = fs.FileSystem.from_uri(folder)
        self.files = sorted(x.path for x in self.system.get_file_info(fs.FileSelector(place))
                            if x.path.endswith(".parquet"))
        self.held: dict[str, list[np.ndarray]] = {}

    def _read(self, path: str) -> list[np.ndarray]:
        if path in self.held:
            return self.held[path]
        with self.system.open_input_file(path) as file:
            table = pq.read_table(file, columns=["pair", "documents", "best"])
        found = [x.to_numpy() for x in table.columns]
        if sum(len(x[0]) for x in self.held.values()) + len(found[0]) <= HELD_PAIRS:
            self.held[path] = found
        return found

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair and whether it is its first id's highest."""
        keys, places = np.unique(pairs, return_inverse=True)
        documents, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        for path in self.files if len(keys) else ():
            known, counts, highest = self._read(path)
            if not len(known):
                continue
            first, last = np.searchsorted(keys, known[0]), np.searchsorted(keys, known[-1], "right")
            spots = np.searchsorted(known, keys[first:last])
            same = known[spots] == keys[first:last]
            documents[first:last][same] = counts[spots[same]]
            best[first:last][same] = highest[spots[same]]
        return documents[places], best[places]


def _labels(size: int, end: str) -> np.ndarray:
    """The text of every id followed by ``end``, as rows of bytes padded with zeros."""
    texts = np.array([f"{x}{end}" for x in range(size)], "S")
    return texts.view(np.uint8).reshape(size, -1)


def _group_texts(block: _Block, ends: np.ndarray, shifted: np.ndarray, labels: list[list[np.ndarray]]) -> list[str]:
    """The groups of each document as ``1,2|3;4|5``: ids of one side, of the other, next group."""
    counts = [np.diff(ends, prepend=0), np.diff(shifted, prepend=0)]
    before = [shifted - counts[1], ends]
    width = max(x.shape[1] for own in labels for x in own)
    text = np.zeros((len(block.ids[0]) + len(block.ids[1]), width), np.uint8)
    for side, closes in enumerate((ends, shifted)):
        ids = block.ids[side]
        place = np.arange(len(ids)) + np.repeat(before[side], counts[side])
        last = np.zeros(len(ids), bool)
        last[closes - 1] = True
        for chosen, label in ((~last, labels[side][0]), (last, labels[side][1])):
            text[place[chosen], :label.shape[1]] = label[ids[chosen]]
    used = np.concatenate([[0], np.cumsum(np.count_nonzero(text, axis=1))])
    data = text[text != 0].tobytes().decode("ascii")
    cuts = used[block.cuts[0] + block.cuts[1]].tolist()
    return [data[a:b - 1] if b > a else "" for a, b in zip(cuts, cuts[1:])]


_PAIRS: dict[int, TokenizerPair] = {}


def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    """One pair per Python worker, kept from task to task."""
    key = hash((definition, model))
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenizerPair(definition, model)
    return _PAIRS[key]


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its id and how both tokenizers' tokens lie over its text.

    ``byte_tokenizer`` (a definition) and ``piece_model`` are paths on the driver.
    Returns ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    whose document count is the highest of their first id), ``count_sum`` (of the
    links' document counts) and ``groups``, as in ``12,7|301;9|4,88``.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as one, open(piece_model, "rb") as other:
        shared = spark.sparkContext.broadcast((one.read(), other.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizers(*shared.value).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                one, other = zip(*[encode(x.as_py()) for x in part.column("text")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(one, pa.binary()), pa.array(other, pa.binary())],
                    ["id", "one", "other"])

    path = fresh_folder(spark, "tokens")
    found = rows.mapInArrow(tokenize, f"id {kind}, one binary, other binary")
    found.write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(found.schema).parquet(path)
    counts = _count_pairs(tokens, shared)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, known = _tokenizers(*shared.value), _PairCounts(counts)
        sizes = [len(x) for x in pair.widths]
        labels = [[_labels(sizes[0], ","), _labels(sizes[0], "|")], [_labels(sizes[1], ","), _labels(sizes[1], ";")]]
        for batch in _blocks(batches):
            block = _Block(batch, pair.widths)
            ends, shifted = aligned_groups(*[x.tolist() for x in block.ends])
            documents, best = known.of(block.pairs)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[block.link_cuts])
            columns = {"id": batch.column("id"), "n_a": np.diff(block.cuts[0]), "n_b": np.diff(block.cuts[1]),
                       "n_groups": np.diff(np.searchsorted(ends, block.cuts[0], "right")),
                       "n_links": np.diff(block.link_cuts), "n_best": total(best), "count_sum": total(documents),
                       "groups": _group_texts(block, ends, shifted, labels)}
            yield pa.RecordBatch.from_arrays([pa.array(x) if not isinstance(x, pa.Array) else x
                                              for x in columns.values()], list(columns))

    return tokens.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                    "count_sum long, groups string").withColumnRenamed("id", id_col)


def _count_pairs(tokens: DataFrame, shared) -> str:
    """Write how many documents hold each pair of ids linked, sorted; returns the folder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = _tokenizers(*shared.value).widths
        for batch in _blocks(batches):
            block = _Block(batch, widths)
            pairs, places = np.unique(block.pairs, return_inverse=True)
            rows = np.repeat(np.arange(block.rows), np.diff(block.link_cuts))
            held = np.unique(places.astype(np.int64) * block.rows + rows) // max(block.rows, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs), pa.array(np.bincount(held, minlength=len(pairs)))], ["pair", "documents"])

    counted = (tokens.select("one", "other").mapInArrow(count, "pair long, documents long")
               .groupBy("pair").agg(F.sum("documents").alias("documents")))
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    path = fresh_folder(tokens.sparkSession, "pairs")
    (counted.withColumn("best", F.col("documents") == F.max("documents").over(of_first))
     .repartitionByRange("pair").sortWithinPartitions("pair").write.parquet(path))
    return path
