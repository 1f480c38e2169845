"""Sinks, the layer catalog and reruns of a load."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from faultline.functions.keys import utc_timestamp
from faultline.plans import layers, load_jobs
from faultline.session import fresh_database_name, fresh_folder
from faultline.sources import catalog as cat
from faultline.sources import sinks

KEYED = StructType([StructField("k1", LongType()), StructField("k2", StringType()),
                    StructField("v", StringType())])


def keyed_catalog(spark, keys=("k1", "k2")):
    spec = cat.TableSpec("silver", "keyed", KEYED, partitioned=False, keys=keys)
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "keyed"), fresh_database_name("keyed"),
                               tables=(spec,))
    catalog.create(layers=("silver",))
    return catalog, spec


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_composite_and_null_keys(spark):
    catalog, spec = keyed_catalog(spark)
    target = spark.createDataFrame([(1, "a", "old"), (2, "b", "keep"), (None, "n", "null-key")],
                                   KEYED)
    sinks.overwrite_versioned(catalog, spec, target)
    source = spark.createDataFrame([(1, "a", "new"), (3, "c", "insert"), (None, "n", "null-again")],
                                   KEYED)
    sinks.upsert(catalog, spec, source)
    assert rows(catalog.scan(spec)) == sorted([
        (1, "a", "new"), (2, "b", "keep"), (3, "c", "insert"),
        (None, "n", "null-key"), (None, "n", "null-again")], key=repr)
    # The table still reads the same after it is declared again.
    catalog.drop(layers=("silver",))
    catalog.create(layers=("silver",))
    assert catalog.scan(spec).count() == 5


def test_upsert_rejects_repeated_source_keys_and_keeps_target(spark):
    catalog, spec = keyed_catalog(spark)
    sinks.overwrite_versioned(catalog, spec, spark.createDataFrame([(1, "a", "t")], KEYED))
    repeated = spark.createDataFrame([(1, "a", "x"), (1, "a", "y")], KEYED)
    with pytest.raises(PySparkException):
        sinks.upsert(catalog, spec, repeated)
    assert rows(catalog.scan(spec)) == [(1, "a", "t")]


def test_upsert_needs_keys(spark):
    df = spark.createDataFrame([(1, "a", "t")], KEYED)
    with pytest.raises(ValueError):
        sinks.merge_on_keys(df, df, [])


def test_replace_partition_rerun_and_empty_input(spark):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "replace"), fresh_database_name("replace"))
    catalog.create(layers=("bronze",))
    spec = cat.BRONZE_FAILURE_LOG
    run_ts = utc_timestamp("2024-01-01 00:00:00")
    lines = spark.createDataFrame([("a",), ("b",), ("b",)], "value string")
    sinks.replace_partition(catalog, spec, lines, "A", run_ts)
    sinks.replace_partition(catalog, spec, lines, "B", run_ts)
    sinks.replace_partition(catalog, spec, lines.limit(1), "A", run_ts)
    sinks.replace_partition(catalog, spec, lines, "B", run_ts)
    counts = {r.partition: r["count"] for r in catalog.scan(spec).groupBy("partition").count()
              .collect()}
    assert counts == {"A": 1, "B": 3}
    sinks.replace_partition(catalog, spec, lines.limit(0), "A", run_ts)
    assert catalog.scan(spec, "A").count() == 0 and catalog.scan(spec, "B").count() == 3
    etl = catalog.scan(spec, "B").select("etl_inserted").distinct().collect()
    assert [r.etl_inserted for r in etl] == [dt.datetime(2024, 1, 1)]


def test_publish_skips_flagged_datasets(spark):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "publish"), fresh_database_name("publish"))
    catalog.create(layers=("bronze",))
    run_ts = utc_timestamp("2024-01-01 00:00:00")
    lines = spark.createDataFrame([("a",)], "value string")
    sensors = spark.createDataFrame([("1", "2")], "equipment_id string, sensor_id string")
    sinks.publish(catalog, [sinks.Dataset(cat.BRONZE_FAILURE_LOG, lines, "L"),
                            sinks.Dataset(cat.BRONZE_EQUIPMENT_SENSORS, sensors, "L",
                                          skip_publish=True)], run_ts)
    assert catalog.scan(cat.BRONZE_FAILURE_LOG).count() == 1
    assert catalog.scan(cat.BRONZE_EQUIPMENT_SENSORS).count() == 0


def snapshot(catalog):
    return {spec.table_name: rows(catalog.scan(spec)) for spec in catalog.layer_tables()}


def test_rerun_of_a_load_changes_no_table(spark, sf_small):
    runner = load_jobs._runner(spark, "rerun")
    load_jobs._seed_history(runner, spark, sf_small, "2019-04-01")
    inputs = load_jobs._inputs(spark, sf_small, "2019-04-01")
    runner.run("2019-04-01", inputs)
    before = snapshot(runner.catalog)
    runner.run("2019-04-01", inputs, stop_after="silver")
    runner.run("2019-04-01", inputs)
    assert snapshot(runner.catalog) == before
    other = load_jobs._inputs(spark, sf_small, "2019-05-01")
    runner.run("2019-05-01", other)
    after = runner.catalog.scan(cat.GOLD_FAILURE_MART, "2019-04-01")
    assert rows(after) == before["gold_equipment_failure_mart"]


def test_scan_restricts_to_one_partition(spark, sf_small):
    df = load_jobs.scan_silver_partition(spark, sf_small)
    assert [r.partition for r in df.select("partition").distinct().collect()] == ["2019-04-01"]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    assert "PartitionFilters: [isnotnull(partition" in out.getvalue()
    assert "2019-04-01" in out.getvalue()


def test_gold_reads_only_its_sensor_map_partition(spark, sf_small):
    runner = load_jobs._runner(spark, "gold-map")
    inputs = load_jobs._inputs(spark, sf_small, "2019-04-01")
    runner.bronze("2019-04-01", inputs)
    runner.bronze("2019-05-01", load_jobs._inputs(spark, sf_small, "2019-05-01"))
    scanned = runner.catalog.scan(cat.BRONZE_EQUIPMENT_SENSORS, "2019-04-01")
    assert scanned.count() == inputs.sensor_map.count()
    assert scanned.where(F.col("partition") != "2019-04-01").count() == 0


def test_uncommitted_version_is_ignored_and_overwritten(spark):
    catalog, spec = keyed_catalog(spark)
    sinks.overwrite_versioned(catalog, spec, spark.createDataFrame([(1, "a", "v1")], KEYED))
    # A write that died before its commit marker: data in the next version folder only.
    spark.createDataFrame([(9, "z", "torn")], KEYED).write.parquet(catalog.version_path(spec, 2))
    assert catalog.current_version(spec) == 1
    catalog.drop(layers=("silver",))
    catalog.create(layers=("silver",))
    assert rows(catalog.scan(spec)) == [(1, "a", "v1")]
    sinks.upsert(catalog, spec, spark.createDataFrame([(2, "b", "v2")], KEYED))
    assert catalog.current_version(spec) == 2
    assert rows(catalog.scan(spec)) == [(1, "a", "v1"), (2, "b", "v2")]


def test_batch_checks_recorded_before_upsert(spark, sf_small):
    from faultline.operators import quality
    from faultline.plans.layers import LoadRunner
    plain = load_jobs._runner(spark, "checks")
    runner = LoadRunner(spark, plain.catalog, plain.run_ts_text, check_batches=True)
    assert plain.check_batches is not None
    load_jobs._seed_history(runner, spark, sf_small, "2020-04-01")
    runner.run("2020-04-01", load_jobs._inputs(spark, sf_small, "2020-04-01"))
    recorded = runner.check_batches.scan(cat.EQUIPMENT_BATCH_CHECKS, "2020-04-01").collect()
    feed = spark.read.parquet(f"{sf_small}/equipment_feed.parquet")
    expected = [r for r in quality.profile_equipment_batches(feed).collect()
                if r.delivery == dt.date(2020, 4, 1)]
    assert len(recorded) == 1 and len(expected) == 1
    for column in quality.BATCH_CHECK_COLUMNS:
        assert recorded[0][column] == expected[0][column], column


def test_backfill_builds_the_same_tables_as_loads_in_order(spark, sf_small):
    sequential = load_jobs._runner(spark, "in-order")
    load_jobs.replay_loads(sequential, spark.read.parquet(f"{sf_small}/equipment_feed.parquet"),
                           spark.read.parquet(f"{sf_small}/sensor_map.parquet"),
                           spark.read.parquet(f"{sf_small}/failure_log.parquet"))
    at_once = load_jobs._runner(spark, "at-once")
    load_jobs.backfill_loads(at_once, spark.read.parquet(f"{sf_small}/equipment_feed.parquet"),
                             spark.read.parquet(f"{sf_small}/sensor_map.parquet"),
                             spark.read.parquet(f"{sf_small}/failure_log.parquet"))
    assert snapshot(at_once.catalog) == snapshot(sequential.catalog)


def test_restart_leaves_the_same_tables(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/equipment_feed.parquet")
    sensor_map = spark.read.parquet(f"{sf_small}/sensor_map.parquet")
    log = spark.read.parquet(f"{sf_small}/failure_log.parquet")
    uninterrupted = load_jobs._runner(spark, "uninterrupted")
    load_jobs.backfill_loads(uninterrupted, feed, sensor_map, log)
    restarted = load_jobs._runner(spark, "restarted")
    load_jobs.restart_sequence(restarted, feed, sensor_map, log, stopped=dt.date(2020, 7, 1))
    assert snapshot(restarted.catalog) == snapshot(uninterrupted.catalog)


def test_replace_partitions_empties_only_named_partitions(spark):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "dynamic"), fresh_database_name("dynamic"))
    catalog.create(layers=("bronze",))
    run_ts = utc_timestamp("2024-01-01 00:00:00")
    lines = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "B")], "value string, load string")
    sinks.replace_partitions(catalog, cat.BRONZE_FAILURE_LOG, lines, F.col("load"), run_ts)
    again = spark.createDataFrame([("d", "B")], "value string, load string")
    sinks.replace_partitions(catalog, cat.BRONZE_FAILURE_LOG, again, F.col("load"), run_ts)
    got = sorted((r.value, r.partition) for r in catalog.scan(cat.BRONZE_FAILURE_LOG).collect())
    assert got == [("a", "A"), ("d", "B")]
    sinks.replace_partitions(catalog, cat.BRONZE_FAILURE_LOG, again.withColumn("load", F.lit("C")), F.col("load"),
                             run_ts, ["B", "C", "never loaded"])
    got = sorted((r.value, r.partition) for r in catalog.scan(cat.BRONZE_FAILURE_LOG).collect())
    assert got == [("a", "A"), ("d", "C")]


def test_rerunning_old_loads_leaves_every_table_unchanged(spark, sf_small):
    feed, sensor_map, log = (spark.read.parquet(f"{sf_small}/{name}.parquet")
                             for name in ("equipment_feed", "sensor_map", "failure_log"))
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "rerun"), fresh_database_name("rerun"))
    catalog.create()
    runner = layers.LoadRunner(spark, catalog, "2022-07-01 00:00:00")
    tables = (cat.BRONZE_EQUIPMENT, cat.SILVER_DIM_EQUIPMENT, cat.GOLD_FAILURE_MART)
    state = lambda: [sorted(map(str, catalog.scan(table).collect())) for table in tables]

    layers.backfill_loads(runner, feed, sensor_map, log)
    before = state()
    layers.backfill_loads(runner, feed, sensor_map, log)
    assert state() == before

    dates = layers.load_dates(log)
    old = dates[2]
    runner.run(old.isoformat(), layers.LoadInputs(
        equipment=layers.equipment_for_load(feed, dates[1], old), sensor_map=sensor_map,
        log_lines=log.where(F.col("delivery") == F.lit(old))))
    assert state() == before


def test_many_partitions_are_written_without_a_sort(spark, monkeypatch):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "unsorted"), fresh_database_name("unsorted"))
    catalog.create(layers=("bronze",))
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    lines = spark.range(300).select(F.col("id").cast("string").alias("value"), (F.col("id") % 3).cast("string").alias("load"))
    sinks.replace_partitions(catalog, cat.BRONZE_FAILURE_LOG, lines, F.col("load"), utc_timestamp("2024-01-01 00:00:00"))
    assert seen and min(seen) > 3 and spark.conf.get(setting) == before
    stored = catalog.scan(cat.BRONZE_FAILURE_LOG)
    assert rows(stored.groupBy("partition").count()) == [("0", 100), ("1", 100), ("2", 100)]
    assert rows(stored.select("value")) == rows(lines.select("value"))
