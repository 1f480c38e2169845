"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of four-character
sequences.  The counts behind it stay in the shared folder, as sorted runs of
packed character keys, and tasks read the runs that their texts need; so the
models hold every sequence of the corpus, however many there are.  A text belongs
to the language under which its characters have the lowest mean cross-entropy.
Texts that fit no language about as well as that language's own training texts
are rejected.

Letters are lower-cased and everything else counts as a word break, so null
texts and texts without letters have no language: ``und``, score 0, rejected.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import fresh_folder
from faultline.llm.staging import row_digest, staged

ORDER = 4
UNKNOWN = "und"
SLACK_BITS = 1.0
SURE_LENGTH = 40

_BLOCK_CHARS = 1 << 18
#: Runs that a Python worker keeps in memory; others are read again when needed.
_KEPT_RUNS = 512
#: Probabilities kept from block to block; beyond that they are computed again.
_KEPT_VALUES = 1 << 23


#: Marks the end of a text; a lone surrogate, so no text can hold it.
_END = "\udfff"
_END_SYMBOL = 1
_DENSE_PAIRS = 4096


class _Letters:
    table: np.ndarray | None = None

    @classmethod
    def codes(cls) -> np.ndarray:
        """Symbol of each code point: 0 for all but letters, else a 16-bit value."""
        if cls.table is None:
            points = np.arange(0x110000)
            is_letter = np.fromiter((chr(x).isalpha() for x in points), bool, len(points))
            folded = (points ^ (points >> 16) * 40_503) & 0xFFFF
            table = np.where(is_letter, np.maximum(folded, 2), 0).astype(np.uint16)
            table[ord(_END)] = _END_SYMBOL
            cls.table = table
        return cls.table


def _ranked(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below ``size``, and each value's place among them."""
    found = np.flatnonzero(np.bincount(values, minlength=size))
    place = np.zeros(size, np.int32)
    place[found] = np.arange(len(found), dtype=np.int32)
    return found, place[values]


@dataclass
class SequenceBlock:
    """The four-symbol sequences of rows ``first`` onwards.

    ``keys`` are the distinct ones, packed; ``where`` names the key at each
    place, ``bounds`` the places of each row and ``letters`` its letters.
    """

    first: int
    keys: np.ndarray
    where: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray


def character_sequences(texts: list[str | None]) -> Iterator[SequenceBlock]:
    """Cut texts into blocks of sequences; every text is framed by end marks."""
    first = 0
    while first < len(texts):
        last, held, size = first, [], 0
        while last < len(texts) and (last == first or size < _BLOCK_CHARS):
            held.append((texts[last] or "").lower())
            size += len(held[-1])
            last += 1
        frame = _END * (ORDER - 1)
        joined = frame + frame.join(held) + frame
        symbols = _Letters.codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        is_letter = symbols > _END_SYMBOL
        starts = np.cumsum([0] + [len(x) + ORDER - 1 for x in held])
        keep = symbols > 0
        keep[1:] |= keep[:-1]
        letters = np.diff(np.concatenate([[0], np.cumsum(is_letter)])[starts])
        bounds = np.concatenate([[0], np.cumsum(keep)])[starts]
        known, ranks = _ranked(symbols[keep], 1 << 16)
        pairs, at = _ranked(ranks[:-1] * np.int64(len(known)) + ranks[1:], len(known) ** 2) \
            if len(known) <= _DENSE_PAIRS else \
            np.unique(ranks[:-1] * np.int64(len(known)) + ranks[1:], return_inverse=True)
        runs = at[:-2] * np.int64(len(pairs)) + at[2:]
        found, where = _ranked(runs, len(pairs) ** 2) if len(pairs) <= _DENSE_PAIRS else \
            np.unique(runs, return_inverse=True)
        keys = np.zeros(len(found), np.uint64)
        for pair in (pairs[found // len(pairs)], pairs[found % len(pairs)]):
            for rank in (pair // len(known), pair % len(known)):
                keys = (keys << np.uint64(16)) | known[rank].astype(np.uint64)
        yield SequenceBlock(first, keys, where, bounds, letters)
        first = last


def sequence_counts(docs: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Rows (lang, key, n): how often each sequence occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array(batch.column("text").to_pylist(), dtype=object)
            for lang in set(labels):
                for block in character_sequences(list(texts[labels == lang])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(block.keys), pa.string()),
                         pa.array(block.keys.view(np.int64)), pa.array(np.bincount(block.where))],
                        ["lang", "key", "n"])

    return (docs.select(F.col(label_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
            .where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, key long, n long")
            .groupBy("lang", "key").agg(F.sum("n").alias("n")))


@lru_cache(_KEPT_RUNS)
def _run(path: str, offset: int, size: int) -> np.ndarray:
    """Three rows of a stored run: its sorted keys, their counts and their kinds."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        return np.frombuffer(file.read_at(24 * size, offset), np.int64).reshape(3, size)


@dataclass
class StoredCounts:
    """Sorted keys with two numbers each, in runs of which only the first keys are held."""

    lows: np.ndarray
    places: list[tuple[str, int, int]]

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts and the kinds of the keys, 0 where a key is absent."""
        found = np.zeros((2, len(keys)), np.int64)
        at = np.maximum(np.searchsorted(self.lows, keys, "right") - 1, 0)
        order = np.argsort(at, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(at[order])) + 1) if len(self.lows) > 1 else [slice(None)]:
            own = keys[rows]
            run = _run(*self.places[at[rows][0]])
            place = np.minimum(np.searchsorted(run[0], own), run.shape[1] - 1)
            found[:, rows] = np.where(run[0][place] == own, run[1:, place], 0)
        return found[0], found[1]


@dataclass
class KneserNey:
    """Counts of sequences and of their contexts, and the discounts, by length."""

    grams: list[StoredCounts]
    contexts: list[StoredCounts]
    discounts: list[float]
    floor: float

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """log2 of the last symbol's probability after the ones before it."""
        likely = np.full(len(keys), self.floor)
        for length, discount in enumerate(self.discounts, 1):
            own = keys & np.uint64((1 << 16 * length) - 1)
            n, _ = self.grams[length - 1].of(own.view(np.int64))
            total, kinds = self.contexts[length - 1].of((own >> np.uint64(16)).view(np.int64))
            mixed = (np.maximum(n - discount, 0) + discount * kinds * likely) / np.maximum(total, 1)
            likely = np.where(total > 0, mixed, likely)
        return np.log2(likely)


def _stored(counts: DataFrame) -> dict[tuple[str, int, bool], StoredCounts]:
    """Write rows (lang, length, context, key, n, kinds) as sorted runs; one table per first three."""
    folder = fresh_folder(counts.sparkSession, "models")
    order = ["lang", "length", "context", "key"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset, runs = f"{folder}/{uuid.uuid4().hex}.bin", 0, []
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(place) as out:
            for batch in batches:
                names = [batch.column(x).to_numpy(zero_copy_only=False) for x in order[:3]]
                numbers = np.stack([batch.column(x).to_numpy() for x in ("key", "n", "kinds")])
                new = np.any([x[1:] != x[:-1] for x in names], axis=0)
                cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows] if batch.num_rows else []
                for low, high in zip(cuts, cuts[1:]):
                    out.write(numbers[:, low:high].tobytes())
                    runs.append((*[x[low] for x in names], numbers[0, low], path, offset, high - low))
                    offset += 24 * (high - low)
        if runs:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*runs, strict=True)],
                                             [*order, "path", "offset", "size"])

    runs = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(write, "lang string, length long, context boolean, key long, "
                               "path string, offset long, size long").collect())
    tables = defaultdict(list)
    for run in sorted(runs):
        tables[run[:3]].append(run[3:])
    return {name: StoredCounts(np.array([x[0] for x in own]), [x[1:] for x in own])
            for name, own in tables.items()}


def train(docs: DataFrame, text_col: str, label_col: str) -> dict[str, KneserNey]:
    """One model per language from all sequences of all labelled texts.

    A sequence shorter than four symbols counts once for each symbol that
    precedes it.
    """
    level, parts = staged(sequence_counts(docs, text_col, label_col), "sequences"), []
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            suffix = F.col("key").bitwiseAND(F.lit((1 << 16 * length) - 1)).alias("key")
            level = staged(level.groupBy("lang", suffix).agg(F.count("*").alias("n")), "sequences")
        before = level.groupBy("lang", F.shiftrightunsigned("key", 16).alias("key")).agg(
            F.sum("n").alias("n"), F.count("*").alias("kinds"))
        for part, context in ((level.withColumn("kinds", F.lit(0).cast("long")), False), (before, True)):
            parts.append(part.select("lang", F.lit(length).cast("long").alias("length"),
                                     F.lit(context).alias("context"), "key", "n", "kinds"))
    counts = reduce(DataFrame.union, parts)
    tables = _stored(counts)
    sizes = {(x.lang, x.length): x for x in counts.where("not context").groupBy("lang", "length").agg(
        F.count("*").alias("found"), F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice")).collect()}
    models, lengths = {}, range(1, ORDER + 1)
    for lang in sorted({x for x, _ in sizes}):
        own = [sizes[lang, x] for x in lengths]
        models[lang] = KneserNey(
            [tables[lang, x, False] for x in lengths], [tables[lang, x, True] for x in lengths],
            [min(max(x.once / max(x.once + 2 * x.twice, 1), 0.1), 0.9) for x in own], 0.5 / (own[0].found + 1))
    return models


def cross_entropies(models: list[KneserNey], texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Mean bits per symbol of each text (row) under each model, and its letters."""
    bits, sizes = np.zeros((len(texts), len(models))), np.zeros(len(texts), np.int64)
    known, values = np.zeros(0, np.uint64), np.zeros((len(models), 0))
    for block in character_sequences(texts):
        rows = slice(block.first, block.first + len(block.letters))
        sizes[rows] = block.letters
        lengths = np.maximum(np.diff(block.bounds), 1)
        if values.size > _KEPT_VALUES:
            known, values = known[:0], values[:, :0]
        new = np.setdiff1d(block.keys, known, assume_unique=True)
        if len(new):
            known = np.concatenate([known, new])
            order = np.argsort(known, kind="stable")
            added = np.array([x.log_probability(new) for x in models]).reshape(len(models), len(new))
            known, values = known[order], np.concatenate([values, added], axis=1)[:, order]
        at = np.searchsorted(known, block.keys)
        for column in range(len(models)):
            sums = np.cumsum(np.concatenate([[0.0], -values[column, at][block.where]]))
            bits[rows, column] = (sums[block.bounds[1:]] - sums[block.bounds[:-1]]) / lengths
    return bits, sizes


def identify_languages(docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang") -> DataFrame:
    """The language of every text.

    Rows where ``labelled`` holds and the label is not null train the models and
    calibrate the rejection; no prediction reads a label.  Returns per row of
    ``docs`` the id, ``lang_pred``, ``score`` (0 to 1, the share of the chosen
    language among all), ``bits`` (its mean cross-entropy), ``accepted`` and
    ``row_digest``.  Without any labelled text every text is ``und``.
    """
    spark = docs.sparkSession
    known = F.when(labelled, F.col(label_col).cast("string"))
    models = train(docs.select(F.col(text_col).alias("text"), known.alias("lang")), "text", "lang")
    shared = spark.sparkContext.broadcast((list(models), list(models.values())))
    rows = docs.select(F.col(id_col).alias("id"), row_digest(id_col, text_col).alias("row"),
                       known.alias("known"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, fitted = shared.value
        for batch in batches:
            bits, sizes = cross_entropies(fitted, batch.column("text").to_pylist())
            if not names:
                bits, sizes = np.zeros((batch.num_rows, 1)), np.zeros(batch.num_rows, np.int64)
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            shares = np.exp2((least[:, None] - bits) * np.minimum(sizes, 50)[:, None])
            some = sizes > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), batch.column("known"),
                 pa.array([names[x] if ok else UNKNOWN for x, ok in zip(best, some, strict=True)]),
                 pa.array(np.where(some, 1 / shares.sum(axis=1), 0.0)), pa.array(least),
                 pa.array(sizes)], ["id", "row", "known", "lang_pred", "score", "bits", "letters"])

    kinds = f"id {rows.schema['id'].dataType.simpleString()}, row long, known string, "
    scored = staged(rows.mapInArrow(
        score, kinds + "lang_pred string, score double, bits double, letters long"), "languages")
    usual = (scored.where(f"known = lang_pred and letters >= {SURE_LENGTH}").groupBy("lang_pred")
             .agg((F.percentile_approx("bits", 0.99, 1000) + SLACK_BITS).alias("most")))
    fits = (F.col("bits") <= F.col("most")) | F.col("most").isNull() | (F.col("letters") < SURE_LENGTH)
    # One row per trained language: far smaller than the models sent to the tasks above.
    return (scored.join(F.broadcast(usual), "lang_pred", "left")
            .select(F.col("id").alias(id_col), "lang_pred", "score", "bits",
                    ((F.col("letters") > 0) & fits).alias("accepted"), F.col("row").alias("row_digest")))
