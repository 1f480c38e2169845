"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with a cosine of ``c`` lie ``sqrt(2 - 2c)`` apart.  The vectors
are sorted by grid cells of that width on their leading principal dimensions and
cut into blocks along the order.  Intervals of the order are joined recursively,
from the whole sequence down to pairs of blocks, and a pair of intervals is
dropped as soon as their bounding boxes are further apart than that width.  The
pairs of blocks that remain are compared in full, in tiles of neighbouring
blocks, so that a block travels once for each tile and not once for each pair.

Equal vectors are one class, compared once.  A block pair reports how many
vectors each of its vectors links with, and as many links as keep its linked
vectors connected, so a dense group never lists its pairs.

Vectors of each length are joined on their own.  Vectors that are null, zero or
hold null or non-finite components link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.staging import staged

BLOCK_VECTORS = 2048
AXES = 6
AXES_SAMPLE = 10_000

_FANOUT = 8
_CHUNK = 512
_TILE = 4


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever their magnitude."""
    values = values.astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """The leading directions of spread, one per column."""
    _, axes = np.linalg.eigh(np.cov(vectors.T) if len(vectors) > 1 else np.eye(vectors.shape[1]))
    return axes[:, ::-1][:, :AXES]


def _blocks(classes: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Blocks along the grid order: packed vectors, class ids, copies and bounding box."""
    shared = classes.sparkSession.sparkContext.broadcast(axes)
    names = [f"cell{x}" for x in range(axes.shape[1])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(unit_vectors(_matrix(batch.column("vector"))) @ shared.value / width)
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x.astype(np.int32)) for x in cells.T]],
                                                 [*batch.schema.names, *names])

    kinds = f"digest long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, "
    ordered = classes.select("digest", "copies", "vector").mapInArrow(
        place, kinds + ", ".join(f"{x} int" for x in names))
    ordered = staged(ordered, "cells").repartitionByRange(*names, "digest").sortWithinPartitions(*names, "digest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            size = sum(x.num_rows for x in held)
            while size >= BLOCK_VECTORS or batch is None and size:
                table = pa.Table.from_batches(held)
                yield pack(table.slice(0, BLOCK_VECTORS))
                held = table.slice(BLOCK_VECTORS).to_batches()
                size = sum(x.num_rows for x in held)
            if batch is not None:
                held.append(batch)

    def pack(table: pa.Table) -> pa.RecordBatch:
        spots = unit_vectors(_matrix(table.column("vector"))) @ shared.value
        return pa.RecordBatch.from_pydict({
            "digests": [table.column("digest").to_numpy().tobytes()],
            "copies": [table.column("copies").to_numpy().tobytes()], "vectors": [_matrix(table.column("vector")).tobytes()],
            "first": [table.column("digest")[0].as_py()], "cells": [[int(table.column(x)[0].as_py()) for x in names]],
            "low": [spots.min(axis=0).tolist()], "high": [spots.max(axis=0).tolist()]})

    blocks = staged(ordered.mapInArrow(cut, "digests binary, copies binary, vectors binary, first long, "
                                            "cells array<long>, low array<double>, high array<double>"), "blocks")
    places = blocks.select("cells", "first").orderBy("cells", "first").rdd.zipWithIndex() \
        .map(lambda x: (x[0]["first"], x[1])).toDF("first long, place long")
    return staged(blocks.join(places, "first").drop("first", "cells"), "blocks")


def _near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs (a, b) of block places, a <= b, whose boxes are at most ``width`` apart."""
    boxes = blocks.select("place", "low", "high")
    depth, top = 0, boxes.agg(F.max("place")).first()[0] or 0
    while top >= _FANOUT ** (depth + 1):
        depth += 1
    gap = F.aggregate(F.zip_with(F.zip_with("high_a", "low_b", lambda x, y: y - x),
                                 F.zip_with("high_b", "low_a", lambda x, y: y - x),
                                 lambda x, y: F.greatest(x, y, F.lit(0.0))),
                      F.lit(0.0), lambda total, x: total + x * x)
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(depth, -1, -1):
        size = _FANOUT ** level
        part = F.floor(F.col("place") / size)
        edges = [F.array(*[way(F.get(name, F.lit(x))) for x in range(AXES)]).alias(name)
                 for way, name in ((F.min, "low"), (F.max, "high"))]
        nodes = boxes.groupBy(part.alias("node")).agg(*edges)
        child = F.sequence(F.lit(0), F.lit(_FANOUT - 1))
        pairs = (pairs.withColumn("x", F.explode(child)).withColumn("y", F.explode(child))
                 .select((F.col("a") * _FANOUT + F.col("x")).alias("a"),
                         (F.col("b") * _FANOUT + F.col("y")).alias("b")).where("a <= b")
                 .join(nodes.toDF("a", "low_a", "high_a"), "a").join(nodes.toDF("b", "low_b", "high_b"), "b")
                 .where(gap <= width * width * (1 + 1e-9)).select("a", "b"))
        pairs = staged(pairs, "intervals")
    return pairs


def _spanning(rows: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` vertices, the smallest one it reaches over the links."""
    least = np.arange(size)
    while True:
        before = least.copy()
        low = np.minimum(least[rows], least[columns])
        np.minimum.at(least, rows, low)
        np.minimum.at(least, columns, low)
        least = least[least]
        if (least == before).all():
            return least


def compare_blocks(one: np.ndarray, other: np.ndarray, cosine: float, own: bool,
                   copies: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked copies of each vector of both blocks, and connecting links (from, to)."""
    counts = [np.zeros(len(one), np.int64), np.zeros(len(other), np.int64)]
    sources, targets = [], []
    for at in range(0, len(one), _CHUNK):
        rows, columns = np.nonzero(one[at:at + _CHUNK] @ other.T >= cosine)
        rows += at
        if own:
            rows, columns = rows[rows != columns], columns[rows != columns]
        counts[0] += np.bincount(rows, copies[1][columns], minlength=len(one)).astype(np.int64)
        if not own:
            counts[1] += np.bincount(columns, copies[0][rows], minlength=len(other)).astype(np.int64)
        if len(rows):
            columns = columns if own else columns + len(one)
            size = len(one) if own else len(one) + len(other)
            least = _spanning(rows, columns, size)
            moved = np.flatnonzero(least != np.arange(size))
            sources.append(moved)
            targets.append(least[moved])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(counts), np.concatenate(sources or none), np.concatenate(targets or none)


def _block_links(blocks: DataFrame, pairs: DataFrame, length: int, kind: str, cosine: float) -> DataFrame:
    """Compare pairs of blocks: links (a, b) that connect digests, and counts (a, null, n)."""
    tiles = pairs.withColumn("row", F.floor(F.col("a") / _TILE)).withColumn("column", F.floor(F.col("b") / _TILE))
    firsts = tiles.select("row", "column", F.col("a").alias("place"), F.lit(None).cast("array<long>").alias("partners"))
    seconds = tiles.groupBy("row", "column", F.col("b").alias("place")).agg(F.collect_list("a").alias("partners"))
    sent = (firsts.distinct().unionByName(seconds).join(blocks.select("place", "digests", "copies", "vectors"), "place")
            .repartition("row", "column")
            .sortWithinPartitions("row", "column", F.col("partners").isNotNull(), "place"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, {}
        for batch in batches:
            for at in range(batch.num_rows):
                value = lambda name, kind: np.frombuffer(batch.column(name)[at].as_buffer(), kind)
                own = batch.column("row")[at].as_py(), batch.column("column")[at].as_py()
                if own != tile:
                    tile, held = own, {}
                place, partners = batch.column("place")[at].as_py(), batch.column("partners")[at].as_py()
                block = (value("digests", np.int64), value("copies", np.int64),
                         unit_vectors(value("vectors", kind).reshape(-1, length)))
                if partners is None:
                    held[place] = block
                for other in partners or ():
                    names, copies, vectors = held[other]
                    counts, sources, targets = compare_blocks(vectors, block[2], cosine, other == place,
                                                              (copies, block[1]))
                    names = np.concatenate([names, block[0]])
                    some = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([names[some], names[sources]])),
                         pa.array([None] * len(some) + names[targets].tolist(), pa.int64()),
                         pa.array(np.concatenate([counts[some], np.zeros(len(sources), np.int64)]))], ["a", "b", "n"])

    return sent.mapInArrow(compare, "a long, b long, n long")


def _groups(classes: DataFrame, length: int, cosine: float) -> DataFrame:
    """Component and number of links of each class of equal vectors, all of one length."""
    sample = classes.orderBy("digest").limit(AXES_SAMPLE).select("vector").toArrow()
    axes = principal_axes(unit_vectors(_matrix(sample.column("vector"))))
    width = float(np.sqrt(2 - 2 * cosine))
    blocks = _blocks(classes, axes, width)
    kind = _matrix(sample.column("vector")).dtype.str
    links = staged(_block_links(blocks, _near_blocks(blocks, width), length, kind, cosine), "links")
    parts = connected_components(links.where("b is not null").select("a", "b"))
    known = (classes.select("digest", "least", "copies")
             .join(links.groupBy(F.col("a").alias("digest")).agg(F.sum("n").alias("n")), "digest", "left")
             .join(parts.withColumnRenamed("vertex", "digest"), "digest", "left")
             .withColumn("component", F.coalesce("component", "digest")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return known.join(least, "component").select(
        "digest", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``.

    Returns the id, ``n_links`` (other rows with a cosine of ``cosine`` or more),
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own id).
    """
    vector = F.col(vector_col)
    fit = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
           & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(fit, vector).alias("vector"))
    rows = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = staged(rows.where("digest is not null").groupBy("digest")
                     .agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
                     "classes")
    found = rows.select("digest", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links")).limit(0)
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        found = found.unionByName(_groups(classes.where(F.size("vector") == length), length, cosine))
    return (rows.select("id", "digest").join(found, "digest", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
