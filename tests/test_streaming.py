"""Streaming loads on a few deliveries, with a stop and restart in between."""

import pytest
from pyspark.sql import functions as F

from faultline.functions.logparse import parse_failure_log
from faultline.operators import scd2
from faultline.schemas import DIM_COLUMNS
from faultline.session import fresh_database_name, fresh_folder
from faultline.sources import catalog as cat
from faultline.sources import tables
from faultline.streaming import dim_stream, log_stream

DELIVERIES = ("2019-02-01", "2019-03-01", "2019-04-01", "2019-05-01")


def land(rows, landing, deliveries):
    for delivery in deliveries:
        (rows.where(F.col("delivery") == F.lit(tables.as_date(delivery))).coalesce(1)
         .write.mode("append").parquet(landing))


@pytest.fixture()
def log(spark, sf_small):
    return tables.read_failure_log(spark, sf_small).where(
        F.col("delivery").isin(*[tables.as_date(d) for d in DELIVERIES]))


def two_parts(log, start):
    landing = fresh_folder(log.sparkSession, "landing")
    land(log, landing, DELIVERIES[:2])
    log_stream.run_available(start(landing))
    land(log, landing, DELIVERIES[2:])
    log_stream.run_available(start(landing))


def test_parse_stream_equals_batch_parse(spark, log):
    out, checkpoint = fresh_folder(spark, "silver"), fresh_folder(spark, "ck")
    two_parts(log, lambda landing: log_stream.start_parse(spark, landing, out, checkpoint, 1))
    streamed = log_stream.read_silver_events(spark, out)
    batch = parse_failure_log(log, keep=("delivery",)).select(
        "created_at_dt", "log_level", "sensor_id", "temperature", "vibration",
        F.date_format("delivery", "yyyy-MM-dd").alias("partition"))
    assert sorted(map(tuple, streamed.collect()), key=repr) == \
        sorted(map(tuple, batch.collect()), key=repr)


def test_daily_stream_counts_every_line(spark, log):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "daily"), fresh_database_name("daily"), (log_stream.DAILY_CHANGES,))
    catalog.create(("silver",))
    checkpoint = fresh_folder(spark, "ck")
    two_parts(log, lambda landing: log_stream.start_daily_failures(spark, landing, catalog, checkpoint, 1, compact_every=3))
    result = log_stream.read_daily_failures(catalog)
    parsed = parse_failure_log(log)
    assert result.agg(F.sum("count")).first()[0] == parsed.where("sensor_id IS NOT NULL").count()
    keys = result.select("sensor_id", "log_level", "created_at_dt")
    assert keys.count() == keys.distinct().count()


@pytest.mark.parametrize("compact_every", [1, 20])
def test_daily_stream_counts_a_repeated_batch_once(spark, log, compact_every):
    """A batch whose commit was lost runs again after the restart."""
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "daily"), fresh_database_name("daily"), (log_stream.DAILY_CHANGES,))
    catalog.create(("silver",))
    landing = fresh_folder(spark, "landing")
    land(log, landing, DELIVERIES[:2])
    for _ in range(2):
        # A new checkpoint makes the stream start with batch 0 again.
        log_stream.run_available(log_stream.start_daily_failures(
            spark, landing, catalog, fresh_folder(spark, "ck"), compact_every=compact_every))
    lines = parse_failure_log(log.where(F.col("delivery") < F.lit(tables.as_date(DELIVERIES[2]))))
    assert log_stream.read_daily_failures(catalog).agg(F.sum("count")).first()[0] == \
        lines.where("sensor_id IS NOT NULL").count()
    # A small batch is not spread over one file for each shuffle partition.
    files = catalog.scan(log_stream.DAILY_CHANGES).inputFiles()
    assert len(files) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_watermarked_stream_writes_few_files_per_batch(spark, log):
    """One file for each task and day would make every later batch list thousands of files."""
    out, landing = fresh_folder(spark, "wm"), fresh_folder(spark, "landing")
    land(log, landing, DELIVERIES[:1])
    log_stream.run_available(log_stream.start_watermarked_daily_failures(
        spark, landing, out, fresh_folder(spark, "ck")))
    open_days = spark.read.parquet(f"{out}/open")
    assert open_days.select("created_at_dt").distinct().count() > len(open_days.inputFiles())


def test_watermarked_stream_splits_every_line_once(spark, log):
    out, checkpoint = fresh_folder(spark, "wm"), fresh_folder(spark, "ck")
    two_parts(log, lambda landing: log_stream.start_watermarked_daily_failures(
        spark, landing, out, checkpoint, 1))
    closed = log_stream.read_closed_days(spark, out)
    late = log_stream.read_late_lines(spark, out)
    keys = closed.select("sensor_id", "log_level", "created_at_dt")
    assert keys.count() == keys.distinct().count(), "a day is emitted once"
    events = parse_failure_log(log, keep=("delivery",))
    on_time = events.where(~log_stream.is_late(F.col("created_at_dt"), F.col("delivery")))
    newest_cutoff = tables.as_date("2019-04-01")
    closable = on_time.where(F.to_date("created_at_dt") < F.lit(newest_cutoff))
    assert closed.agg(F.sum("count")).first()[0] == closable.where("sensor_id IS NOT NULL").count()
    assert late.count() + on_time.count() == log.count()


def test_watermarked_stream_keeps_lines_of_deliveries_out_of_order(spark, log):
    out, checkpoint, landing = (fresh_folder(spark, name) for name in ("wm", "ck", "landing"))
    for delivery in ("2019-02-01", "2019-05-01", "2019-03-01", "2019-04-01"):
        land(log, landing, [delivery])
        log_stream.run_available(log_stream.start_watermarked_daily_failures(
            spark, landing, out, checkpoint, 1))
    closed = log_stream.read_closed_days(spark, out)
    late = log_stream.read_late_lines(spark, out)
    open_days = spark.read.parquet(f"{out}/open").where("created_at_dt >= DATE'2019-04-01'")
    total = (closed.agg(F.sum("count")).first()[0] + (open_days.agg(F.sum("n_rows")).first()[0] or 0)
             + parse_failure_log(late).where("sensor_id IS NOT NULL").count())
    assert total == parse_failure_log(log).where("sensor_id IS NOT NULL").count()
    days = closed.select("sensor_id", "log_level", "created_at_dt")
    assert days.count() == days.distinct().count()


def test_dimension_stream_equals_replay(spark, sf_small):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "dim"), fresh_database_name("dim"))
    catalog.create(layers=("silver",))
    feed = tables.read_equipment_feed(spark, sf_small)
    deliveries = [r.delivery for r in feed.select("delivery").distinct().orderBy("delivery").collect()]
    landing, checkpoint = fresh_folder(spark, "landing"), fresh_folder(spark, "ck")
    land(feed, landing, deliveries[:5])
    log_stream.run_available(dim_stream.start_dimension_stream(spark, landing, catalog, checkpoint, 1))
    land(feed, landing, deliveries[5:])
    log_stream.run_available(dim_stream.start_dimension_stream(spark, landing, catalog, checkpoint, 1))
    expected = scd2.replay_deliveries(tables.conform_master(feed))
    assert sorted(map(tuple, catalog.scan(cat.SILVER_DIM_EQUIPMENT).select(*DIM_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_first_day_of_previous_month_matches_spark(spark):
    import datetime as dt
    days = [dt.date(2019, 5, 1), dt.date(2020, 1, 1), dt.date(2020, 3, 31), dt.date(2021, 12, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    spark_days = [r.w for r in df.select(F.trunc(F.add_months("d", -1), "month").alias("w")).collect()]
    assert [log_stream.first_day_of_previous_month(d) for d in days] == spark_days
