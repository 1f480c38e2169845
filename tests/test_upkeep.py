"""Late, corrected and repeated loads, and the upkeep of stored tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from faultline.functions.keys import utc_timestamp
from faultline.operators import outlook, scd2
from faultline.plans import jobs, layers, load_jobs, maintenance
from faultline.session import fresh_database_name, fresh_folder
from faultline.sources import catalog as cat
from faultline.sources import sinks, tables

FEED = "equipment_id long, name string, group_name string, extracted_at timestamp, delivery date"


def run_ts():
    return utc_timestamp("2024-01-01 00:00:00")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snapshot(catalog):
    return {spec.table_name: rows(catalog.scan(spec)) for spec in catalog.layer_tables()}


def log_line(day, sensor="1"):
    return f"[{day} 1:2:3]\tERROR\tsensor[{sensor}]:\t(temperature\t10.00, vibration\t2.50)"


def test_old_load_keeps_its_names_after_later_loads_repeat_old_rows(spark):
    catalog = cat.LayerCatalog(spark, fresh_folder(spark, "names"), fresh_database_name("names"))
    catalog.create()
    runner = layers.LoadRunner(spark, catalog, "2024-01-01 00:00:00")
    day = lambda month: dt.date(2019, month, 1)
    export = lambda *items: spark.createDataFrame(
        [(1, name, "g", dt.datetime(2019, month, 1), day(delivery)) for name, month, delivery in items], FEED)
    history = tables.conform_master(export(("first", 1, 1), ("second", 2, 2)))
    runner.seed_dimension(scd2.replay_deliveries(history, keep_deliveries=True))
    inputs = lambda equipment: layers.LoadInputs(
        equipment, spark.createDataFrame([("1", "1")], "equipment_id string, sensor_id string"),
        spark.createDataFrame([(log_line("2019-03-1"),)], "value string"))
    old = inputs(export().limit(0))
    runner.run("2019-03-01", old)
    runner.run("2019-04-01", inputs(export(("second", 2, 4), ("third", 4, 4))))
    before = snapshot(catalog)
    runner.run("2019-03-01", old)
    assert snapshot(catalog) == before
    named = {r.partition: r.equipment_name for r in catalog.scan(cat.GOLD_FAILURE_MART).collect()}
    assert named == {"2019-03-01": "second", "2019-04-01": "third"}


def test_missed_delivery_takes_its_place_and_can_be_loaded_again(spark, sf_small):
    feed, sensor_map, log = (read(spark, sf_small) for read in (
        tables.read_equipment_feed, tables.read_sensor_map, tables.read_failure_log))
    whole, late = load_jobs._runner(spark, "whole"), load_jobs._runner(spark, "late")
    layers.backfill_loads(whole, feed, sensor_map, log)
    missing = tables.delivery_is("2020-01-01")
    layers.backfill_loads(late, feed.where(~missing), sensor_map, log)
    untouched = late.catalog.scan(cat.GOLD_FAILURE_MART).where("partition < '2020-01-01'").inputFiles()
    assert snapshot(late.catalog) != snapshot(whole.catalog)
    for _ in range(2):
        changed = late.load_missed_equipment("2020-01-01", feed.where(missing))
        assert snapshot(late.catalog) == snapshot(whole.catalog)
    assert changed == []
    assert sorted(late.catalog.scan(cat.GOLD_FAILURE_MART).where("partition < '2020-01-01'").inputFiles()) \
        == sorted(untouched)


def test_declaring_again_follows_the_newest_root(spark):
    database, spec = fresh_database_name("roots"), cat.BRONZE_FAILURE_LOG
    roots = []
    for value in ("a", "b"):
        catalog = cat.LayerCatalog(spark, fresh_folder(spark, "root"), database)
        catalog.create()
        sinks.replace_partition(catalog, spec, spark.createDataFrame([(value,)], "value string"), value, run_ts())
        roots.append(catalog)
        assert [r.value for r in catalog.scan(spec).collect()] == [value]
    roots[0].create()
    assert [(r.value, r.partition) for r in roots[0].scan(spec).collect()] == [("a", "a")]


def test_expiry_repeated_deletes_nothing(spark, sf_small):
    catalog = load_jobs._backfill(spark, sf_small, "expiry").catalog
    others = (cat.SILVER_DIM_EQUIPMENT, cat.BRONZE_EQUIPMENT_SENSORS)
    before = [rows(catalog.scan(x)) for x in others]
    first = maintenance.expire_failures(catalog, "2020-01-01").collect()
    again = maintenance.expire_failures(catalog, "2020-01-01").collect()
    assert sum(r.rows_deleted for r in first) > 0 == sum(r.rows_deleted for r in again)
    assert {(r.table_name, r.partition): r.rows_left for r in first if r.rows_left} \
        == {(r.table_name, r.partition): r.rows_left for r in again}
    assert [rows(catalog.scan(x)) for x in others] == before


@pytest.fixture()
def checked(spark):
    """Made-up log lines: good ones, fused ones and broken ones."""
    day = dt.date(2019, 2, 1)
    good, broken = log_line("2019-01-5"), log_line("bad")
    lines = [good, good + log_line("2019-01-6", "2"), broken + good + broken, broken, "", log_line("2019-01-7", "")]
    log = spark.createDataFrame([("f", at, line, day) for at, line in enumerate(lines)],
                                "file_name string, line_no long, value string, delivery date")
    catalog = maintenance.checked_catalog(spark, fresh_folder(spark, "checked"), fresh_database_name("checked"))
    catalog.create(("silver",))
    maintenance.store_checked_lines(catalog, log, run_ts())
    return catalog, lines


def test_every_line_lands_once_and_only_fused_lines_are_repaired(checked):
    catalog, lines = checked
    held = lambda: sorted((r.line_no, r.value, r.reason) for r in catalog.scan(cat.QUARANTINED_LINES).collect())
    stored = catalog.scan(cat.SILVER_FAILURE_EVENTS).count()
    assert stored + len(held()) == len(lines)
    for _ in range(2):
        events = maintenance.repair_quarantine(catalog, run_ts())
        found = sorted((r.line_no, r.record_no, r.sensor_id) for r in events.collect())
        assert set(found) >= {(1, 2, "2"), (2, 2, "1")}
        assert catalog.scan(cat.SILVER_FAILURE_EVENTS).count() == stored + len(found)
        left = held()
        assert [x for x in left if x[0] > 2] == [(3, lines[3], "no_time"), (4, "", "no_time"), (5, lines[5], "no_sensor")]
        assert [x[0] for x in left if x[0] == 2] == [2, 2]


def test_compaction_at_any_time_gives_the_same_table(spark):
    pick = random.Random(4)
    changes = [(pick.choice(["a", "", None]), pick.choice([1, None]), at, at // 3) for at in range(40)]
    changes = list({(a, b, d): (a, b, c, d) for a, b, c, d in changes}.values())
    schema = "k1 string, k2 long, v long, changed_in long"
    table = spark.createDataFrame(changes, schema)
    spec = cat.TableSpec("silver", "changes", table.schema, partitioned=False, keys=("k1", "k2"))
    expected = sorted({(a, b): (a, b, c, d) for a, b, c, d in sorted(changes, key=lambda x: x[3])}.values(), key=repr)
    for cuts in ([], [5], [2, 5, 9]):
        catalog = cat.LayerCatalog(spark, fresh_folder(spark, "changes"), fresh_database_name("changes"), (spec,))
        catalog.create(("silver",))
        for low, high in zip([0, *cuts], [*cuts, 99]):
            sinks.append_rows(catalog, spec, table.where(F.col("changed_in").between(low, high - 1)))
            sinks.keep_latest(catalog, spec, "changed_in")
        assert rows(catalog.scan(spec)) == expected
        sinks.keep_latest(catalog, spec, "changed_in")
        assert rows(catalog.scan(spec)) == expected


def test_clean_map_ignores_spelling_and_repeats(spark):
    messy = [(" 07", "1\n"), ("7", "001"), ("7", "1"), ("0", "00"), ("x", "1"), (None, "1"), ("7", ""), ("equipment_id", "sensor_id")]
    found = maintenance.clean_sensor_map(spark.createDataFrame(messy, "equipment_id string, sensor_id string"))
    assert rows(found) == [("0", "0"), ("7", "1")]


def test_forecast_rests_on_the_past_and_beats_the_last_month(spark, sf_mid):
    first = dt.date(2021, 10, 1)
    mart, current = jobs.mart_all(spark, sf_mid), jobs.current_dimension(spark, sf_mid)
    found = outlook.forecast_failures(mart, current, first).collect()
    last = {r.equipment_id: r.n for r in mart.where("created_at_dt >= '2021-09-01' and created_at_dt < '2021-10-01'")
            .groupBy("equipment_id").agg(F.sum("count").alias("n")).collect()}
    assert len(found) == 3 * current.count() and all(r.forecast >= 0 for r in found)
    assert sum(abs(r.forecast - r.failures) for r in found) \
        <= sum(abs(last.get(r.equipment_id, 0) - r.failures) for r in found)
    without = outlook.forecast_failures(mart.where(F.col("created_at_dt") < F.lit(first)), current, first).collect()
    key = lambda r: (r.equipment_id, r.month, r.forecast)
    assert sorted(map(key, found)) == sorted(map(key, without))
