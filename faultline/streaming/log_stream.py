"""Structured Streaming loads of the failure log.

The source is a landing folder where each delivery of log lines arrives as
Parquet files with the columns of the ``failure_log`` table (``file_name``,
``line_no``, ``value``, ``delivery``).  Every query keeps its progress in a
checkpoint folder, so a stopped query resumes after its last committed
micro-batch: the file sinks are exactly-once through their commit log, and
``foreachBatch`` sinks write each batch to a folder named by its batch id,
so a replayed batch overwrites its own output instead of adding to it.

* :func:`start_ingest` lands lines in the bronze log table, by delivery.
* :func:`start_parse` appends typed silver events, by delivery.
* :func:`start_daily_failures` keeps per-(sensor, level, day) sums in a table,
  to which every micro-batch adds the sums of its own lines;
  :func:`read_daily_failures` gives the current rows.
* :func:`start_watermarked_daily_failures` sets late lines aside and emits a
  day once no later delivery can change it; :func:`read_closed_days` and
  :func:`read_late_lines` read its two outputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType)

from faultline.functions.keys import rounded_mean
from faultline.functions.logparse import parse_failure_log
from faultline.schemas import FAILURE_EVENTS, FAILURE_LOG_TABLE
from faultline.session import pin_utc
from faultline.sources.catalog import LayerCatalog, TableSpec
from faultline.sources.sinks import append_rows, overwrite_versioned

BRONZE_LINES = StructType([StructField("value", StringType()),
                           StructField("partition", StringType())])
SILVER_EVENTS = StructType([*FAILURE_EVENTS.fields, StructField("partition", StringType())])

OPEN_STATE = StructType([
    StructField("sensor_id", StringType()), StructField("log_level", StringType()),
    StructField("n_rows", LongType()), StructField("sum_temperature", DecimalType(28, 2)),
    StructField("n_temperature", LongType()), StructField("sum_vibration", DecimalType(28, 2)),
    StructField("n_vibration", LongType()), StructField("batch", LongType()),
    StructField("created_at_dt", DateType()), StructField("month", DateType()),
])

PARTIAL_COLUMNS = ("n_rows", "sum_temperature", "n_temperature", "sum_vibration", "n_vibration")
DAY_KEYS = ("sensor_id", "log_level", "created_at_dt")


# What each batch added to the daily failure sums of the keys among its lines.
DAILY_CHANGES = TableSpec("silver", "daily_failure_changes", StructType([
    *[f for f in OPEN_STATE.fields if f.name not in ("batch", "month")], StructField("changed_in", LongType())]),
    partitioned=False, keys=DAY_KEYS)


def log_source(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw log lines from the landing folder."""
    reader = pin_utc(spark).readStream.schema(FAILURE_LOG_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


@contextmanager
def _adaptive(batch: DataFrame) -> Iterator[None]:
    """Let Spark fit the tasks and files of a micro-batch to its size.

    Streams run without adaptive execution, so a small batch would be written as
    one file for each shuffle partition.
    """
    conf, name = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        yield
    finally:
        conf.set(name, before)


def _partition_text(delivery: Column) -> Column:
    return F.date_format(delivery, "yyyy-MM-dd")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an ``availableNow`` trigger has finished."""
    query.awaitTermination()
    exception = query.exception()
    if exception is not None:
        raise exception
    return query


def start_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land new log files in the bronze log table, partitioned by delivery."""
    lines = log_source(spark, landing, max_files_per_trigger).select(
        "value", _partition_text(F.col("delivery")).alias("partition"))
    return (lines.writeStream.format("parquet").partitionBy("partition")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table_path))


def start_parse(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arriving line as a typed silver event, partitioned by delivery."""
    lines = log_source(spark, landing, max_files_per_trigger)
    events = parse_failure_log(lines, keep=("delivery",)).withColumn(
        "partition", _partition_text(F.col("delivery"))).drop("delivery")
    return (events.writeStream.format("parquet").partitionBy("partition")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table_path))


def read_bronze_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed bronze log table; the partition column stays text."""
    return spark.read.schema(BRONZE_LINES).parquet(table_path)


def read_silver_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed silver events table; the partition column stays text."""
    return spark.read.schema(SILVER_EVENTS).parquet(table_path)


def _partial_sums(events: DataFrame, keys=DAY_KEYS) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.count("sensor_id").alias("n_rows"),
        F.sum("temperature").alias("sum_temperature"),
        F.count("temperature").alias("n_temperature"),
        F.sum("vibration").alias("sum_vibration"),
        F.count("vibration").alias("n_vibration"),
    )


def _day_events(lines: DataFrame, keep=()) -> DataFrame:
    return parse_failure_log(lines, keep=keep).withColumn("event_time", F.col("created_at_dt")).withColumn(
        "created_at_dt", F.to_date("created_at_dt"))


def _finish(partials: DataFrame) -> DataFrame:
    return partials.select(
        *DAY_KEYS,
        F.col("n_rows").cast("int").alias("count"),
        rounded_mean(F.col("sum_temperature"), F.col("n_temperature")).alias("avg_temperature"),
        rounded_mean(F.col("sum_vibration"), F.col("n_vibration")).alias("avg_vibration"),
    )


def start_daily_failures(spark: SparkSession, landing: str, catalog: LayerCatalog, checkpoint: str,
                         max_files_per_trigger: int | None = None, compact_every: int = 20) -> StreamingQuery:
    """Maintain daily failure sums per (sensor, level, day), every line counted.

    The running sums live in the table :data:`DAILY_CHANGES` of ``catalog``.
    Each micro-batch adds one row for every key among its lines, and a key's
    current sums are those of all its rows, so a batch costs what its own lines
    cost, however many keys there are.  Every ``compact_every`` batches the rows
    of earlier batches become one per key.  A batch that is run again after a
    restart replaces the rows it added before.
    """
    lines = log_source(spark, landing, max_files_per_trigger)

    def add_sums(batch: DataFrame, batch_id: int) -> None:
        changed_in = F.col("changed_in")
        if not catalog.scan(DAILY_CHANGES).where(changed_in == batch_id).isEmpty():
            overwrite_versioned(catalog, DAILY_CHANGES, catalog.scan(DAILY_CHANGES).where(changed_in != batch_id))
        with _adaptive(batch):
            append_rows(catalog, DAILY_CHANGES,
                        _partial_sums(_day_events(batch)).withColumn("changed_in", F.lit(batch_id)))
        if batch_id % compact_every == compact_every - 1:
            rows = catalog.scan(DAILY_CHANGES)
            # This batch may still run again, so its rows stay apart.
            overwrite_versioned(catalog, DAILY_CHANGES, _summed(rows.where(changed_in < batch_id), F.max(changed_in))
                                .unionByName(rows.where(changed_in == batch_id)))

    return (lines.writeStream.foreachBatch(add_sums)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _summed(partials: DataFrame, *others: Column) -> DataFrame:
    """One row per key with the sums of its rows."""
    return partials.groupBy(*DAY_KEYS).agg(
        *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS], *[c.alias("changed_in") for c in others])


def read_daily_failures(catalog: LayerCatalog) -> DataFrame:
    """Current daily failure rows, over all batches."""
    return _finish(_summed(catalog.scan(DAILY_CHANGES)))


def acceptance_start(delivery: Column) -> Column:
    """First instant a delivery still accepts: the first day of the month before it."""
    return F.to_timestamp(F.trunc(F.add_months(delivery, -1), "month"))


def first_day_of_previous_month(day: dt.date) -> dt.date:
    """The first day accepted by a delivery on ``day`` (plain date arithmetic)."""
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def is_late(event_time: Column, delivery: Column) -> Column:
    return event_time.isNull() | (event_time < acceptance_start(delivery))


def months_late(event_time: Column, delivery: Column) -> Column:
    """Whole months from the event's month start to the delivery, minus one."""
    month_start = F.trunc(F.to_date(event_time), "month")
    return (F.months_between(F.to_timestamp(delivery), F.to_timestamp(month_start), False)
            .cast("int") - 1)


def start_watermarked_daily_failures(spark: SparkSession, landing: str, out_root: str,
                                     checkpoint: str,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily failure counts that close each day after the allowed lateness.

    A line is on time when its event lies on or after the first day of the
    month before its delivery; other lines (and lines without time) go,
    unchanged, to the late table.  The newest delivery ``d`` seen so far closes
    the days before ``acceptance_start(d)``.  A delivery that arrives after a
    newer one can hold lines of closed days; they go to the late table too,
    with the ``months_late`` of their own delivery.  Each micro-batch

    1. appends late lines to ``late/batch=<id>``;
    2. appends partial sums of on-time lines to ``open/batch=<id>`` (the
       state of days not yet closed, kept in shared storage);
    3. emits to ``closed/batch=<id>`` every day that the batch's watermark
       closes, summed over the open state, and records the watermark.

    Each day is emitted exactly once, when it can no longer change.
    """
    lines = log_source(spark, landing, max_files_per_trigger)
    keep = ("file_name", "line_no", "delivery", "value")
    events = _day_events(lines, keep=keep)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            with _adaptive(batch):
                _close_days(spark, batch, batch_id, out_root)
        finally:
            batch.unpersist()

    return (events.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _close_days(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> None:
    """One micro-batch of the watermarked stream (see its starter)."""
    previous = _last_watermark(spark, out_root, batch_id)
    late_flag = is_late(F.col("event_time"), F.col("delivery"))
    if previous is not None:
        late_flag = late_flag | (F.col("event_time") < F.lit(previous))
    (batch.where(late_flag)
     .select("file_name", "line_no", "delivery", "value",
             F.col("event_time").alias("created_at_dt"),
             months_late(F.col("event_time"), F.col("delivery")).alias("months_late"))
     .write.mode("overwrite").parquet(f"{out_root}/late/batch={batch_id}"))
    on_time = batch.where(~late_flag)
    # Watermarks are first days of months, so open state is laid out by month
    # inside each batch folder: closing days reads only their months' files.
    (_partial_sums(on_time).withColumn("month", F.trunc("created_at_dt", "month"))
     .write.mode("overwrite").partitionBy("month").parquet(f"{out_root}/open/batch={batch_id}"))

    newest = batch.agg(F.max("delivery").alias("d")).collect()[0]["d"]
    if newest is None:
        watermark = previous
    else:
        watermark = first_day_of_previous_month(newest)
        if previous is not None and previous > watermark:
            watermark = previous
    (spark.range(batch_id, batch_id + 1, numPartitions=1)
     .select(F.col("id").alias("batch"), F.lit(watermark).cast("date").alias("watermark"))
     .write.mode("overwrite").parquet(f"{out_root}/watermarks/batch={batch_id}"))
    if watermark is None:
        return
    open_state = (spark.read.schema(OPEN_STATE).parquet(f"{out_root}/open")
                  .where(F.col("batch") <= batch_id))
    closing = open_state.where(F.col("month") < F.lit(watermark))
    if previous is not None:
        closing = closing.where(F.col("month") >= F.lit(previous))
    _finish(_summed(closing)).write.mode("overwrite").parquet(f"{out_root}/closed/batch={batch_id}")


def _last_watermark(spark: SparkSession, out_root: str, batch_id: int):
    """Watermark recorded by the latest earlier batch, or None for the first batch.

    Every batch records its watermark, so from batch 1 on the folder exists.
    """
    if batch_id == 0:
        return None
    marks = spark.read.schema("watermark date, batch long").parquet(f"{out_root}/watermarks")
    row = marks.where(F.col("batch") < batch_id).agg(F.max("watermark").alias("w")).collect()[0]
    return row["w"]


def read_closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """Days the watermarked stream has emitted (each once)."""
    return spark.read.parquet(f"{out_root}/closed").drop("batch")


def read_late_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines the watermarked stream set aside as late or without time."""
    return spark.read.parquet(f"{out_root}/late").drop("batch")
