"""Left joins of single events to a lookup table, however unevenly the keys are spread.

A small lookup table goes to every task, and the events stay where they are.
A larger one needs a shuffle by key, where one busy key, or all the events
without a key, would land in one task.  So the keys are counted first.  A key
that holds more than a fair share of the events is split into pieces, and its
lookup rows are repeated once for each piece.  All other keys have one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import fresh_folder

SMALL_LOOKUP_ROWS = 200_000
FAIR_SHARES = 1000
ROWS_PER_TASK = 500_000


def join_lookup(events: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                small_rows: int = SMALL_LOOKUP_ROWS, shares: int = FAIR_SHARES) -> DataFrame:
    """``events`` left joined to ``lookup`` on ``key`` = ``lookup_key``, which is dropped.

    NULL keys match nothing and keep their events.  Pieces are dealt by a hash
    of the whole event, so a repeated task deals them alike; events equal in all
    columns stay together.
    """
    if lookup.limit(small_rows + 1).count() <= small_rows:
        return events.join(F.broadcast(lookup), events[key] == lookup[lookup_key], "left").drop(lookup_key)

    spark, path = events.sparkSession, fresh_folder(events.sparkSession, "key-counts")
    events.groupBy(F.col(key).alias("busy_key")).agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Fewer than ``shares`` keys can hold more than one share each.
    busy = F.broadcast(counts.where(F.col("n") * shares > total)
                       .select("busy_key", F.ceil(F.col("n") * shares / F.lit(total)).alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    dealt = (events.join(busy, events[key].eqNullSafe(busy["busy_key"]), "left")
             .withColumn("piece", F.pmod(F.xxhash64(*events.columns), pieces)).drop("busy_key", "pieces"))
    repeated = (lookup.join(busy, lookup[lookup_key] == busy["busy_key"], "left")
                .withColumn("lookup_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
                .drop("busy_key", "pieces"))
    same = (dealt[key] == repeated[lookup_key]) & (dealt["piece"] == repeated["lookup_piece"])
    return dealt.join(repeated, same, "left").drop("piece", "lookup_piece", lookup_key)


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Over how many tasks to deal ``rows``, so that none gets many more than ``rows_per_task``.

    At least the session's shuffle partitions.  Ask for rows as they are read:
    counting them needs no column, while a filter on a parsed value would parse them.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // rows_per_task))


def spread_by_key(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over ``tasks`` partitions, ahead of grouping by them.

    Where nearly every row has a key of its own, summing before the shuffle only
    fills the memory of the tasks that read.  A given number of partitions also
    stays as it is, while adaptive execution would join partitions by their
    compressed size, and so put millions of keys in one task.
    """
    return rows.repartition(tasks, *keys)


def spread_for_join(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over ``tasks`` partitions, if that is more than a join would use.

    Fewer rows stay where they are, as Spark may send a small lookup table to them.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows
