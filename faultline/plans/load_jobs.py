"""Named storage jobs: layer loads, sinks and the catalog over a folder of tables.

Each function takes a session and the folder of input tables, writes its
layer tables under a fresh folder of the shared root (``spark.checkpoint.dir``)
in a fresh database, and returns what it published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.logparse import parse_failure_log
from faultline.functions.keys import utc_timestamp
from faultline.operators import reports, scd2
from faultline.plans import maintenance
from faultline.plans.layers import (LoadInputs, LoadRunner, backfill_loads, equipment_for_load, load_dates,
                                    replay_loads, restart_sequence)
from faultline.schemas import DIM_COLUMNS
from faultline.session import fresh_database_name, fresh_folder, pin_utc
from faultline.sources import catalog as cat
from faultline.sources import raw, sinks, tables

DEFAULT_LOAD = "2019-04-01"
DEFAULT_RUN_TS = "2024-01-01 00:00:00"
RESTART_LOAD = "2020-07-01"
CORRECTED_LOAD = "2019-07-01"
CORRECTION_RUN_TS = "2024-02-01 00:00:00"
DEFAULT_EQUIPMENT_DELIVERY = "2021-10-01"
MISSED_DELIVERY = "2020-01-01"
EXPIRY_CUTOFF = "2020-01-01"
SWITCHED_LOADS = ("2019-04-01", "2019-07-01")
RAW_FILES_LOAD = "2024-01-01"


def _runner(spark: SparkSession, label: str, run_ts: str = DEFAULT_RUN_TS) -> LoadRunner:
    pin_utc(spark)
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, label), fresh_database_name(label))
    catalog.create()
    return LoadRunner(spark, catalog, run_ts, check_batches=True)


def _inputs(spark: SparkSession, folder: str, load_date: str) -> LoadInputs:
    feed = tables.read_equipment_feed(spark, folder)
    log = tables.read_failure_log(spark, folder)
    return LoadInputs(
        equipment=tables.equipment_delivery(feed, load_date),
        sensor_map=tables.read_sensor_map(spark, folder),
        log_lines=tables.log_delivery(log, load_date),
    )


def _seed_history(runner: LoadRunner, spark: SparkSession, folder: str, load_date: str) -> None:
    """Store the dimension as the deliveries before ``load_date`` left it."""
    feed = tables.conform_master(tables.read_equipment_feed(spark, folder))
    runner.seed_dimension(scd2.replay_deliveries(feed, before=load_date, keep_deliveries=True))


def bronze_load(spark: SparkSession, folder: str, load_date: str = DEFAULT_LOAD,
                run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Land one load's raw sources in bronze; returns the bronze log partition."""
    runner = _runner(spark, "bronze-load", run_ts)
    runner.bronze(load_date, _inputs(spark, folder, load_date))
    return runner.catalog.scan(cat.BRONZE_FAILURE_LOG, load_date)


def silver_load(spark: SparkSession, folder: str, load_date: str = DEFAULT_LOAD,
                run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Bronze then silver for one load; returns the silver events partition."""
    runner = _runner(spark, "silver-load", run_ts)
    _seed_history(runner, spark, folder, load_date)
    runner.bronze(load_date, _inputs(spark, folder, load_date))
    runner.silver(load_date)
    return runner.catalog.scan(cat.SILVER_FAILURE_EVENTS, load_date)


def gold_load(spark: SparkSession, folder: str, load_date: str = DEFAULT_LOAD,
              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Bronze, silver and gold for one load; returns the gold mart partition."""
    runner = _runner(spark, "gold-load", run_ts)
    _seed_history(runner, spark, folder, load_date)
    return runner.run(load_date, _inputs(spark, folder, load_date))


def run_load(spark: SparkSession, folder: str, load_date: str = DEFAULT_LOAD,
             run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Entry point of one load date: raw inputs to the gold partition it publishes."""
    runner = _runner(spark, "run-load", run_ts)
    _seed_history(runner, spark, folder, load_date)
    return runner.run(load_date, _inputs(spark, folder, load_date))


def _replay(spark: SparkSession, folder: str, label: str,
            stop_once: tuple[str, str] | None = None) -> DataFrame:
    runner = _runner(spark, label)
    return replay_loads(runner, tables.read_equipment_feed(spark, folder),
                        tables.read_sensor_map(spark, folder),
                        tables.read_failure_log(spark, folder), stop_once=stop_once)


def replay_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every load date in order from empty tables; returns the whole gold table."""
    return _replay(spark, folder, "replay-loads")


def _backfill(spark: SparkSession, folder: str, label: str) -> LoadRunner:
    runner = _runner(spark, label)
    backfill_loads(runner, tables.read_equipment_feed(spark, folder),
                   tables.read_sensor_map(spark, folder), tables.read_failure_log(spark, folder))
    return runner


def backfill_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every load date's partitions built in one set-based pass; returns the gold table."""
    return _backfill(spark, folder, "backfill-loads").catalog.scan(cat.GOLD_FAILURE_MART)


def report_stored_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The four failure questions, answered from the published gold table alone."""
    runner = _backfill(spark, folder, "stored-mart")
    return reports.failure_questions(runner.catalog.scan(cat.GOLD_FAILURE_MART))


def corrected_lines(log: DataFrame, load_date: str) -> DataFrame:
    """A delivery's lines without those lacking a time or repeating the line before them."""
    lines = tables.log_delivery(log, load_date)
    follows = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), "value")
    timed = parse_failure_log(lines, keep=("file_name", "line_no", "value")).where("created_at_dt IS NOT NULL")
    return timed.select("file_name", "line_no", "value").join(
        follows, ["file_name", "line_no", "value"], "left_anti")


def correct_delivery(spark: SparkSession, folder: str, load_date: str = CORRECTED_LOAD,
                     run_ts: str = CORRECTION_RUN_TS) -> DataFrame:
    """Load one past date again from its corrected log, after all loads; returns the gold table."""
    runner = LoadRunner(spark, _backfill(spark, folder, "correct-delivery").catalog, run_ts)
    return runner.correct_log(load_date, corrected_lines(tables.read_failure_log(spark, folder), load_date))


def restart_after_stop(spark: SparkSession, folder: str, load_date: str = RESTART_LOAD) -> DataFrame:
    """The load sequence with one load stopped after silver and started again.

    Loads before it are backfilled, the stopped load runs, stops, and runs
    again from its start with the same ``run_ts``, and later loads follow;
    the tables end as an uninterrupted sequence leaves them.
    """
    runner = _runner(spark, "restart-loads")
    return restart_sequence(runner, tables.read_equipment_feed(spark, folder),
                            tables.read_sensor_map(spark, folder),
                            tables.read_failure_log(spark, folder),
                            stopped=tables.as_date(load_date))


def restart_after_stop_in_order(spark: SparkSession, folder: str,
                                load_date: str = RESTART_LOAD) -> DataFrame:
    """As :func:`restart_after_stop`, running every load one after another."""
    return _replay(spark, folder, "restart-in-order", stop_once=(load_date, "silver"))


def scan_silver_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2019-03-01 and 2019-04-01, then read silver events of 2019-04-01 by name."""
    runner = _runner(spark, "scan-layer")
    for load_date in ("2019-03-01", "2019-04-01"):
        runner.bronze(load_date, _inputs(spark, folder, load_date))
        runner.silver(load_date)
    return runner.catalog.scan(cat.SILVER_FAILURE_EVENTS, "2019-04-01")


def replace_partition_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Replace partitions in a sequence that exercises reruns and empty input."""
    runner = _runner(spark, "replace-partition")
    log = tables.read_failure_log(spark, folder)
    events = parse_failure_log(log, keep=("delivery",))

    def of(day: str) -> DataFrame:
        return events.where(tables.delivery_is(day)).drop("delivery")

    steps = [
        ("2019-02-01", of("2019-02-01")),
        ("2019-03-01", of("2019-03-01")),
        ("2019-03-01", of("2019-03-01")),
        ("2019-02-01", of("2019-02-01").where(F.col("log_level") == "WARNING")),
        ("2019-05-01", of("2019-05-01").limit(0)),
    ]
    for partition, rows in steps:
        sinks.replace_partition(runner.catalog, cat.SILVER_FAILURE_EVENTS, rows, partition,
                                runner.run_ts)
    return runner.catalog.scan(cat.SILVER_FAILURE_EVENTS).drop("etl_inserted")


UPSERT_TARGET_UP_TO = "2021-07-01"
UPSERT_SOURCE = "2021-10-01"


def _newest(rows: DataFrame) -> DataFrame:
    """Per non-NULL equipment_id, its row with the greatest extracted_at."""
    return (rows.where(F.col("equipment_id").isNotNull())
            .groupBy("equipment_id")
            .agg(F.max(F.struct("extracted_at", "name", "group_name")).alias("t"))
            .select("equipment_id", "t.name", "t.group_name",
                    F.col("t.extracted_at").alias("updated_at_dt")))


def upsert_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the newest rows of one delivery into the newest rows before it."""
    pin_utc(spark)
    feed = tables.read_equipment_feed(spark, folder)
    target = _newest(feed.where(F.col("delivery") <= F.lit(tables.as_date(UPSERT_TARGET_UP_TO))))
    batch = tables.equipment_delivery(feed, UPSERT_SOURCE)
    source = _newest(batch).unionByName(
        batch.where(F.col("equipment_id").isNull())
        .select("equipment_id", "name", "group_name", F.col("extracted_at").alias("updated_at_dt")))
    spec = cat.TableSpec("silver", "equipment_upsert", target.schema, partitioned=False,
                         keys=("equipment_id",))
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "upsert"),
                               fresh_database_name("upsert"), tables=(spec,))
    catalog.create(layers=("silver",))
    sinks.overwrite_versioned(catalog, spec, target)
    sinks.upsert(catalog, spec, source)
    return catalog.scan(spec)


def publish_bronze_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Publish bronze for two loads, the second with the sensor map skipped."""
    runner = _runner(spark, "publish")
    for load_date, skip_map in (("2019-04-01", False), ("2019-07-01", True)):
        inputs = _inputs(spark, folder, load_date)
        datasets = {
            "equipment": sinks.Dataset(cat.BRONZE_EQUIPMENT,
                                       tables.conform_master(inputs.equipment).drop("delivery"),
                                       load_date),
            "equipment_sensors": sinks.Dataset(cat.BRONZE_EQUIPMENT_SENSORS, inputs.sensor_map,
                                               load_date, skip_publish=skip_map),
            "equipment_failure_sensors": sinks.Dataset(cat.BRONZE_FAILURE_LOG,
                                                       inputs.log_lines.select("value"),
                                                       load_date),
        }
        sinks.publish(runner.catalog, datasets, runner.run_ts)
    counts = [runner.catalog.scan(spec).groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(spec.table_name).alias("table_name"), "partition", "rows")
              for spec in runner.catalog.layer_tables(("bronze",))]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def drop_and_redeclare(spark: SparkSession, folder: str, load_date: str = DEFAULT_LOAD) -> DataFrame:
    """Run one load, drop every layer table, declare them again and count rows."""
    runner = _runner(spark, "drop-layers")
    _seed_history(runner, spark, folder, load_date)
    runner.run(load_date, _inputs(spark, folder, load_date))
    catalog = runner.catalog
    catalog.drop()
    catalog.create()
    return catalog.row_counts().drop("partition")


def _checked_log(spark: SparkSession, folder: str, label: str, run_ts: str) -> cat.LayerCatalog:
    pin_utc(spark)
    catalog = maintenance.checked_catalog(spark, fresh_folder(spark, label), fresh_database_name(label))
    catalog.create(layers=("silver",))
    maintenance.store_checked_lines(catalog, tables.read_failure_log(spark, folder), utc_timestamp(run_ts))
    return catalog


def route_checked_failure_log(spark: SparkSession, folder: str,
                              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Store every log line once, as a silver event or in quarantine; returns the quarantine."""
    catalog = _checked_log(spark, folder, "checked-log", run_ts)
    return catalog.scan(cat.QUARANTINED_LINES).select("file_name", "line_no", "delivery", "value", "reason")


def repair_quarantined_lines(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Recover the records of quarantined lines that lost their line breaks; returns their events."""
    return maintenance.repair_quarantine(_checked_log(spark, folder, "repaired-log", run_ts), utc_timestamp(run_ts))


def apply_stored_delivery(spark: SparkSession, folder: str, delivery: str = DEFAULT_EQUIPMENT_DELIVERY) -> DataFrame:
    """Upsert one equipment delivery into the stored dimension; returns all versions read back."""
    pin_utc(spark)
    spec = cat.SILVER_DIM_EQUIPMENT
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "dimension"), fresh_database_name("dimension"), (spec,))
    catalog.create(layers=("silver",))
    feed = tables.conform_master(tables.read_equipment_feed(spark, folder))
    sinks.overwrite_versioned(catalog, spec, scd2.replay_deliveries(feed, before=delivery, keep_deliveries=True))
    batch = scd2.incoming_rows(feed.where(tables.delivery_is(delivery)))
    sinks.upsert(catalog, spec, scd2.change_set(batch, catalog.scan(spec), load=F.lit(tables.as_date(delivery))))
    return catalog.scan(spec).select(*DIM_COLUMNS)


def load_missed_delivery(spark: SparkSession, folder: str, delivery: str = MISSED_DELIVERY) -> DataFrame:
    """Load an equipment delivery that arrives after all later loads; returns the gold table."""
    runner = _runner(spark, "missed-delivery")
    feed, log = tables.read_equipment_feed(spark, folder), tables.read_failure_log(spark, folder)
    backfill_loads(runner, feed.where(~tables.delivery_is(delivery)), tables.read_sensor_map(spark, folder), log)
    dates, missed = load_dates(log), tables.as_date(delivery)
    load = next((x for x in dates if x >= missed), None)
    if load is not None:
        previous = max((x for x in dates if x < load), default=None)
        runner.load_missed_equipment(load.isoformat(), equipment_for_load(feed, previous, load))
    return runner.catalog.scan(cat.GOLD_FAILURE_MART).drop("etl_inserted")


def gold_with_clean_map(spark: SparkSession, folder: str, run_ts: str = CORRECTION_RUN_TS) -> DataFrame:
    """Clean the sensor map and build every gold partition again with it; returns the gold table."""
    runner = LoadRunner(spark, _backfill(spark, folder, "clean-map").catalog, run_ts)
    return maintenance.rebuild_with_clean_map(runner, tables.read_sensor_map(spark, folder))


def expire_old_failures(spark: SparkSession, folder: str, cutoff: str = EXPIRY_CUTOFF) -> DataFrame:
    """Delete failures before a day from the log, events and mart tables; returns what was deleted and left."""
    return maintenance.expire_failures(_backfill(spark, folder, "expiry").catalog, cutoff)


def switch_storage_root(spark: SparkSession, folder: str) -> DataFrame:
    """Load two dates into two storage roots, and declare one set of names over the first, then the second."""
    database = fresh_database_name("switched")
    for load_date in SWITCHED_LOADS:
        runner = _runner(spark, f"root-{load_date}")
        _seed_history(runner, spark, folder, load_date)
        runner.run(load_date, _inputs(spark, folder, load_date))
        declared = cat.LayerCatalog(spark, runner.catalog.root, database)
        declared.create()
    return declared.row_counts()


def load_raw_files(spark: SparkSession, equipment_json: str, sensor_csv: str, log_text: str,
                   load_date: str = RAW_FILES_LOAD, run_ts: str = DEFAULT_RUN_TS,
                   runner: LoadRunner | None = None) -> DataFrame:
    """Load raw files through all layers in one run; returns the gold partition.

    Equipment rows whose export has no time get the run time.
    """
    runner = runner or _runner(spark, "raw-files", run_ts)
    equipment = raw.read_equipment_json(spark, equipment_json)
    return runner.run(load_date, LoadInputs(
        equipment=equipment.withColumn("extracted_at", F.coalesce("extracted_at", runner.run_ts)),
        sensor_map=raw.read_sensor_csv(spark, sensor_csv), log_lines=raw.read_log_text(spark, log_text)))


def declare_over_existing_load(spark: SparkSession, folder: str,
                               load_date: str = DEFAULT_LOAD) -> DataFrame:
    """Run one load, then declare the layer tables afresh over its storage root.

    A second catalog (a new database) over the same root finds every
    partition and the current dimension version already on storage.
    """
    runner = _runner(spark, "declare-layers")
    _seed_history(runner, spark, folder, load_date)
    runner.run(load_date, _inputs(spark, folder, load_date))
    declared = cat.LayerCatalog(spark, runner.catalog.root, fresh_database_name("declared"))
    declared.create()
    return declared.row_counts().drop("partition")
