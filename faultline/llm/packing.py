"""Training sequences by conflict-constrained best-fit packing.

Documents fill sequences of a fixed capacity.  Open sequences are kept in order
of the room they have left, each with a bitmap of the sources and one of the
duplicate clusters in it.  A document takes the tightest sequence that has room
and holds neither its source nor its cluster; the search steps from sequence to
sequence until one fits, and opens a new one if none does.

The corpus is dealt evenly into shards by a hash of the rows, and each shard is
packed on its own, longest documents first.  A document longer than the
capacity fills sequences of its own and packs its last part.  Documents of
length 0 or null take no sequence.  Null sources and clusters never conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.sortedgroups import sorted_groups

SHARD_DOCUMENTS = 8192


def pack_shard(sizes: list[int], sources: list[int | None], clusters: list[int | None],
               capacity: int) -> list[int]:
    """The sequence of each document, all of which fit the capacity."""
    bits: tuple[dict, dict] = ({}, {})
    open_bins: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        own = [0 if value is None else 1 << known.setdefault(value, len(known))
               for value, known in zip((source, cluster), bits, strict=True)]
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and (held[open_bins[at][1]][0] & own[0]
                                       or held[open_bins[at][1]][1] & own[1]):
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
            held[number] = (held[number][0] | own[0], held[number][1] | own[1])
        else:
            room, number = capacity, len(held)
            held.append((own[0], own[1]))
        if room > size:
            insort(open_bins, (room - size, number))
        placed.append(number)
    return placed


def pack_sequences(docs: DataFrame, length_col: str, source_col: str, cluster_col: str,
                   id_col: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """Assign every document to sequences of at most ``capacity`` units.

    Returns one row per document part: the id, ``part`` (0 onwards), ``start``
    and ``length`` of the part within the document, and ``sequence`` (null for
    documents of no length).  Sequence numbers are unique in the result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(length_col).cast("long"), F.lit(0)).alias("size"),
                       F.xxhash64(source_col).alias("source_key"), F.col(source_col).isNull().alias("no_source"),
                       F.xxhash64(cluster_col).alias("cluster_key"), F.col(cluster_col).isNull().alias("no_cluster"))
    rows = rows.select("id", "size", F.when(~F.col("no_source"), F.col("source_key")).alias("source"),
                       F.when(~F.col("no_cluster"), F.col("cluster_key")).alias("cluster"))
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("id", "size", "cluster"), F.lit(shards)))
             .withColumn("rest", F.when(F.col("size") > 0, (F.col("size") - 1) % capacity + 1).otherwise(0))
             .repartition("shard").sortWithinPartitions("shard", F.desc("rest"), "id", "cluster", "source", "size"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard"]):
            table = group.to_pydict()
            some = sum(x > 0 for x in table["rest"])
            numbers = pack_shard(table["rest"][:some], table["source"][:some], table["cluster"][:some],
                                 capacity)
            base, used = table["shard"][0] << 40, max(numbers, default=-1) + 1
            at, part, start, length, sequence = [], [], [], [], []
            for row, size in enumerate(table["size"]):
                whole = max(0, (size - 1) // capacity)
                for number in range(whole + 1):
                    at.append(row)
                    part.append(number)
                    start.append(number * capacity)
                    length.append(capacity if number < whole else table["rest"][row])
                    sequence.append(None if not size else base + (used if number < whole else numbers[row]))
                    used += number < whole
            yield pa.RecordBatch.from_arrays(
                [group.column("id").combine_chunks().take(pa.array(at, pa.int64())), pa.array(part, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(sequence, pa.int64())],
                ["id", "part", "start", "length", "sequence"])

    kind = rows.schema["id"].dataType.simpleString()
    return (dealt.mapInArrow(pack, f"id {kind}, part int, start long, length long, sequence long")
            .withColumnRenamed("id", id_col))
