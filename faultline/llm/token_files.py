"""Token ids of a corpus as binary files with Elias-Fano document bounds.

A file holds the concatenated token ids of a run of documents, then two
monotone sequences: where each document starts, and the documents' ids.  Both
are Elias-Fano coded: the low bits packed, the high bits in unary, with a count
of ones per stretch so that any entry is found without a table of 64-bit
offsets.

Layout, little-endian: token ids (2 or 4 bytes each), the two sequences, a
trailer of twelve 64-bit numbers.  Files are written under names of their own
attempt and listed only when their task ends, so a repeated task leaves no
half-written file in a dataset.

Null texts are empty; every document ends with the end id, so it has at least
one token.  Rows without an id come first.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.staging import staged
from faultline.session import fresh_folder

MAGIC = 0x31304B4F54
TRAILER = 12

_STRETCH = 512
_CACHED_PIECES = 800_000
_MARK = "\x01"
_READ_TOKENS = 1 << 20


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        padded = np.pad(high, (0, -len(high) % (_STRETCH // 8)))
        ones = np.bitwise_count(padded).reshape(-1, _STRETCH // 8).sum(axis=1, dtype=np.uint32)
        self.before = np.concatenate([[0], np.cumsum(ones, dtype=np.uint32)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        top = int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(len(values), 1)).bit_length() - 1)
        shifts = np.arange(low_bits)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8), bitorder="little")
        marks = np.zeros(len(values) + (top >> low_bits) + 1, np.uint8)
        marks[(values >> low_bits) + np.arange(len(values))] = 1
        return cls(len(values), low_bits, low, np.packbits(marks, bitorder="little"))

    def _lows(self, first: int, last: int) -> np.ndarray:
        begin = first * self.low_bits
        part = self.low[begin // 8:-(-last * self.low_bits // 8)]
        bits = np.unpackbits(part, bitorder="little")[begin % 8:begin % 8 + (last - first) * self.low_bits]
        weights = np.int64(1) << np.arange(self.low_bits)
        return bits.reshape(last - first, self.low_bits) @ weights

    def values(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """Entries ``first`` to ``last`` (exclusive), from the stretches that hold them."""
        last = self.count if last is None else last
        begin, end = np.searchsorted(self.before, [first, last - 1], "right") - [1, 0]
        part = self.high[begin * _STRETCH // 8:end * _STRETCH // 8]
        skipped = int(self.before[begin])
        marks = np.flatnonzero(np.unpackbits(part, bitorder="little"))[first - skipped:last - skipped]
        return (marks + begin * _STRETCH - np.arange(first, last) << self.low_bits) + self._lows(first, last)

    def select(self, at: int) -> int:
        """Entry ``at``."""
        return int(self.values(at, at + 1)[0])


class PieceEncoder:
    """Encodes texts with a tokenizer, remembering pieces between spaces.

    Where a tokenizer never joins characters across a space or line break, each
    piece between them is encoded once and looked up afterwards.  Others encode
    whole texts.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        probes = ["a b", "Ab,\ncd", "1 2.", " x", "é ,", "\n\na  b "]
        self.split = all(ids(x) == [i for piece in x.split() for i in ids(piece)] for x in probes)
        mark = ids(_MARK)
        self.folds = self.split and all(ids(x) == ids(x[:-1].lower()) + ids(x[-1]) for x in ("Abc.", "Zq,"))
        self.mark = mark[0] if self.split and len(mark) == 1 and ids(f"a {_MARK} b")[-2:-1] == mark else None

    def _packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind).tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) + len(pieces) > _CACHED_PIECES:
            self.known = {}
        folded = {}
        if self.folds:  # "Word," is "word" and ","
            for piece in pieces:
                core = piece[:-1] if piece[-1:] in (".", ",") else piece
                if piece.isascii() and core.isalpha() and core.lower() != piece:
                    folded[piece] = (core.lower(), piece[len(core):])
            pieces = pieces - folded.keys() | {x for pair in folded.values() for x in pair
                                               if x not in self.known}
        plain = [x for x in pieces if self.mark is not None and _MARK not in x]
        odd = [x for x in pieces if self.mark is None or _MARK in x]
        self.known.update(zip(odd, self._packed(odd), strict=True))
        for at in range(0, len(plain), 4096):
            part = plain[at:at + 4096]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [f" {_MARK} ".join(part)], add_special_tokens=False)[0].ids, self.kind)
            cuts = np.flatnonzero(ids == self.mark)
            packed, width = ids.tobytes(), ids.itemsize
            starts, ends = [0, *((cuts + 1) * width).tolist()], [*(cuts * width).tolist(), len(packed)]
            self.known.update((piece, packed[a:b]) for piece, a, b in zip(part, starts, ends, strict=True))
        for piece, (core, stop) in folded.items():
            self.known[piece] = self.known[core] + self.known[stop]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        if not self.split:
            return self._packed(texts)
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*pieces).difference(self.known)
        if new:
            kept = self.known
            self._learn(new)
            if self.known is not kept:
                self._learn({x for own in pieces for x in own if x not in self.known})
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]


    def count(self, texts: list[str]) -> list[int]:
        """The number of token ids of each text."""
        width = np.dtype(self.kind).itemsize
        return [len(packed) // width for packed in self.encode(texts)]


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def token_counter(spark: SparkSession, tokenizer: str) -> Callable[[str], Column]:
    """A function from a text column to its number of token ids; null texts have none.

    ``tokenizer`` is the path of a tokenizer definition on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def count(texts: pd.Series) -> pd.Series:
        encoder, found = _encoder(definition.value), []
        for at in range(0, len(texts), 64):
            found += encoder.count(texts.iloc[at:at + 64].tolist())
        return pd.Series(found, dtype="int64")

    counted = F.pandas_udf(count, "long")
    return lambda text_col: counted(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Write the token ids of all texts in ascending order of their integer ids.

    ``tokenizer`` is the path of a tokenizer definition on the driver.  Returns
    the list of files: ``shard`` (their order), ``path``, ``documents`` and ``tokens``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = (docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(definition.value), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.kind).tobytes()
        width, lengths, ids, nulls = len(end), [], [], 0
        batches = (x for x in batches if x.num_rows)
        first = next(batches, None)
        if first is None:
            return
        path = f"{folder}/tokens-{shard:05d}-{uuid.uuid4().hex[:8]}.bin"
        system, place = _open(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(place, buffer_size=1 << 20) as out:
            while first is not None:
                for at in range(0, first.num_rows, 64):
                    part = first.slice(at, 64)
                    for packed in encoder.encode(part.column("text").to_pylist()):
                        out.write(packed + end)
                        lengths.append(len(packed) // width + 1)
                nulls += first.column("id").null_count
                ids.append(first.column("id").drop_null().to_numpy())
                first = next(batches, None)
            starts = EliasFano.encode(np.cumsum([0, *lengths]))
            own = np.concatenate(ids)
            base = int(own[0]) if len(own) else 0
            names = EliasFano.encode(own - base)
            trailer = [MAGIC, width, sum(lengths), nulls, base]
            for part in (starts, names):
                out.write(part.low.tobytes() + part.high.tobytes())
                trailer += [part.count, part.low_bits, len(part.low)]
            out.write(np.array([*trailer, len(starts.high)], "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "documents": [len(lengths)],
                                          "tokens": [sum(lengths)]})

    return staged(rows.mapInArrow(write, "shard long, path string, documents long, tokens long"), "files")


def read_token_file(path: str) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Runs of a file's documents: ids, starts (one more than ids) and their token ids."""
    system, place = _open(path)
    with system.open_input_file(place) as file:
        size = file.size()
        trailer = np.frombuffer(file.read_at(8 * TRAILER, size - 8 * TRAILER), "<i8").tolist()
        magic, width, tokens, nulls, base, n, bits, low, n_ids, id_bits, id_low, high = trailer
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        begin = tokens * width
        index = np.frombuffer(file.read_at(size - 8 * TRAILER - begin, begin), np.uint8)
        starts = EliasFano(n, bits, index[:low], index[low:low + high])
        rest = index[low + high:]
        ids = EliasFano(n_ids, id_bits, rest[:id_low], rest[id_low:])
        documents, first = nulls + n_ids, 0
        while first < documents:
            last = bisect_right(range(n), starts.select(first) + _READ_TOKENS, lo=first, key=starts.select) - 1
            last = min(max(last, first + 1), documents)
            span = starts.values(first, last + 1)
            named = max(first, nulls), max(last, nulls)
            names = [None] * (last - first - named[1] + named[0])
            if named[0] < named[1]:
                names += (ids.values(named[0] - nulls, named[1] - nulls) + base).tolist()
            data = file.read_at(int(span[-1] - span[0]) * width, int(span[0]) * width)
            yield names, span, np.frombuffer(data, f"<u{width}")
            first = last


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents as the files hold them, from the list that the writer returned.

    Returns ``id``, ``start`` (the number of token ids before it in the whole
    corpus), ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids).
    """
    spark, before, listed = files.sparkSession, 0, []
    for row in files.orderBy("shard").collect():
        listed.append((row["path"], before))
        before += row["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                for ids, starts, tokens in read_token_file(path):
                    cuts = (4 * (starts - starts[0])).astype(np.int32)
                    data = pa.Array.from_buffers(pa.binary(), len(ids), [
                        None, pa.py_buffer(cuts), pa.py_buffer(tokens.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(starts[:-1] + offset),
                         pa.array(np.diff(starts)), data], ["id", "start", "n_tokens", "tokens"])

    return (spark.createDataFrame(listed, "path string, offset long")
            .repartition(max(len(listed), 1)).mapInArrow(
                read, "id long, start long, n_tokens long, tokens binary"))


def new_token_folder(docs: DataFrame) -> str:
    """An unused folder for token files under the session's shared folder."""
    return fresh_folder(docs.sparkSession, "tokens")
