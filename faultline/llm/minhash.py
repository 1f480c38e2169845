"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  Two fixed permutations make its
whole signature: the first scatters the shingles over a ring of slots, the
second orders the slots, and coordinate ``k`` is the smallest order among the
document's slots after turning the ring by ``k``.  Documents that agree on a
band of coordinates are candidates; links are confirmed on the full sets.

Equal sets are one class from the start.  Within a band's bucket the classes
are compared with the member that shares the most buckets, which joins most of a large
group of near copies without listing its pairs.  Groups that are still apart
after that are compared as blocks of sets, so no link between different texts
is missed inside a bucket.

Null and empty texts and texts of white space have no shingles and link with
nothing.  Rows that share an id and a text get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.sortedgroups import sorted_groups
from faultline.llm.staging import row_digest, staged
from faultline.llm.textarrays import mixed, text_blocks, words_of

BANDS = 30
BAND_ROWS = 5
RING = 1 << 20
BLOCK_SETS = 512

_STEPS = BANDS * BAND_ROWS
_CHUNK = 4096


class _Ring:
    """The two permutations of the ring, built once per Python worker."""

    scatter: np.ndarray | None = None
    turns: np.ndarray | None = None

    @classmethod
    def tables(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.turns is None:
            random = np.random.default_rng(20_011)
            cls.scatter = random.permutation(RING).astype(np.int32)
            order = random.permutation(RING).astype(np.int32)
            cls.turns = np.lib.stride_tricks.sliding_window_view(
                np.concatenate([order, order[:_STEPS - 1]]), _STEPS)
        return cls.scatter, cls.turns


def signature(shingles: np.ndarray) -> np.ndarray:
    """All signature coordinates of a non-empty shingle set."""
    scatter, turns = _Ring.tables()
    slots = scatter[(shingles >> np.uint64(44)).astype(np.int64)]
    least = np.full(_STEPS, RING, np.int32)
    for at in range(0, len(slots), _CHUNK):
        np.minimum(least, turns[slots[at:at + _CHUNK]].min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    bands = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return keys.view(np.int64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text of fewer words than ``width`` is one shingle; one without words has none.
    """
    factor = np.uint64(0xA24BAED4963EE407)
    for block in text_blocks(column):
        words, _, _, bounds = words_of(block, lower=True)
        runs = words.copy()
        for step in range(1, width):
            runs[:len(words) - step] = mixed(runs[:len(words) - step] * factor + words[step:])
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start >= width:
                yield np.unique(runs[start:end - width + 1])
            else:
                whole = np.uint64(end - start)
                for word in words[start:end]:
                    whole = mixed(np.atleast_1d(whole) * factor + word)[0]
                yield np.atleast_1d(whole)[:int(end > start)]


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: id, row digest, set size, set digest (null if empty) and band keys."""
    rows = docs.select(F.col(id_col).alias("id"), row_digest(id_col, text_col).alias("row"),
                       F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                if len(shingles):
                    spread = mixed(shingles + np.uint64(len(shingles)))
                    digests.append(int(np.bitwise_xor.reduce(spread).view(np.int64)))
                    keys.append(band_keys(signature(shingles)))
                else:
                    digests.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "row", "size", "digest", "keys"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"id {kind}, row long, size long, digest long, keys array<long>")


def _read_set(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint64)


def _shingle_tables(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str,
                    width: int) -> DataFrame:
    """The full set of each class in ``wanted`` (digest, row), as packed 64-bit hashes."""
    texts = (docs.select(row_digest(id_col, text_col).alias("row"),
                         F.col(text_col).cast("string").alias("text"))
             .join(wanted, "row").select("digest", "text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(sets, pa.binary())],
                                             ["digest", "shingles"])

    return texts.mapInArrow(pack, "digest long, shingles binary").dropDuplicates(["digest"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    sides = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                one, other = _read_set(one), _read_set(other)
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return sides.select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long")


def joined_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over links within the list."""
    sizes = np.array([len(x) for x in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    held = counts[columns] > 1
    rows, columns = rows[held], (np.cumsum(counts > 1) - 1)[columns[held]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    last = int(columns[-1]) + 1 if len(columns) else 0
    for low in range(0, last, _CHUNK):
        at = slice(*np.searchsorted(columns, [low, low + _CHUNK]))
        table = np.zeros((len(sets), min(_CHUNK, last - low)), np.float32)
        table[rows[at], columns[at] - low] = 1
        both += table @ table.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    reached = np.arange(len(sets))
    while True:
        least = np.minimum(reached, np.where(linked, reached[None, :], len(sets)).min(axis=1))
        least = least[least]
        if (least == reached).all():
            return reached
        reached = least


def _joined_in_blocks(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the members of each crowd (centre, digest, members).

    A crowd is cut into blocks, and each pair of blocks is compared as one
    matrix product, so a task holds two blocks and no list of pairs.
    """
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.hash("digest"), blocks)
    dealt = (crowds.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("centre", F.least(own, "other").alias("low"),
                     F.greatest(own, "other").alias("high"), "digest")
             .join(sets, "digest")
             .repartition("centre", "low", "high").sortWithinPartitions("centre", "low", "high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["centre", "low", "high"]):
            digests = group.column("digest").to_numpy()
            reached = joined_members([_read_set(x) for x in group.column("shingles")], percent)
            far = reached != np.arange(len(reached))
            yield pa.RecordBatch.from_arrays([pa.array(digests[far]), pa.array(digests[reached[far]])],
                                             ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def _links(classes: DataFrame, docs: DataFrame, id_col: str, text_col: str,
           width: int, percent: int) -> DataFrame:
    """Rows (vertex, component) of the classes that link with another class."""
    buckets = classes.select("digest", "size", F.explode("keys").alias("key"))
    crowded = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = staged(buckets.join(crowded, "key"), "buckets")
    reach = shared.groupBy("digest").agg(F.sum("members").alias("reach"))
    centres = (shared.join(reach, "digest").groupBy("key")
               .agg(F.max(F.struct("reach", "digest", "size")).alias("centre")))
    sets = staged(_shingle_tables(docs, classes.join(reach, "digest").select("digest", "row"),
                                  id_col, text_col, width), "sets")
    around = staged(shared.join(centres, "key")
                    .select(F.col("centre.digest").alias("centre"), "digest",
                            (100 * F.least("size", "centre.size")
                             >= percent * F.greatest("size", "centre.size")).alias("near"))
                    .distinct(), "around")
    pairs = around.where("near and centre <> digest").select(F.col("digest").alias("a"),
                                                             F.col("centre").alias("b"))
    links = staged(_confirmed(pairs, sets, percent), "links")
    parts = connected_components(links)

    # Two members of a bucket have its centre in common: crowds around a centre
    # that are still apart hold every pair that is left to compare.
    crowds = (around.join(parts.withColumnRenamed("vertex", "digest"), "digest", "left")
              .withColumn("part", F.coalesce("component", "digest")))
    apart = (crowds.groupBy("centre").agg(F.count("*").alias("members"), F.min("part").alias("low"),
                                          F.max("part").alias("high"))
             .where("members > 2 and low <> high").select("centre", "members"))
    more = staged(_joined_in_blocks(crowds.join(apart, "centre"), sets, percent), "links")
    return connected_components(links.unionByName(more)) if more.take(1) else parts


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words lie between ASCII white space, with A to Z lower-cased; ``width``
    words make a shingle.  Returns per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included),
    ``kept`` (whether that is its own id) and ``row_digest``.  A row without an id
    is kept only if no row that it links with has one.
    """
    rows = staged(sketches(docs, id_col, text_col, width), "sketches")
    classes = staged(rows.where("digest is not null").groupBy("digest", "size")
                     .agg(F.min("id").alias("id"), F.min("row").alias("row"),
                          F.first("keys").alias("keys")), "classes")
    parts = _links(classes, docs, id_col, text_col, width, percent)
    known = classes.join(parts.withColumnRenamed("vertex", "digest"), "digest", "left") \
        .select("digest", "id", F.coalesce("component", "digest").alias("component"))
    least = known.groupBy("component").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    groups = known.join(least, "component").select("digest", "least")
    component = F.coalesce("least", "id")
    return (rows.select("id", "row", "size", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
                    F.col("row").alias("row_digest")))
