"""The fast mart path against the row-level definition, plus report laws."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.operators import mart, reports, scd2
from faultline.plans import jobs
from faultline.sources import tables


def inputs(spark, folder):
    events = jobs.parsed_lines(spark, folder, keep=())
    return events, tables.read_sensor_map(spark, folder), jobs.current_dimension(spark, folder)


def row_level_mart(events, sensor_map, current, years=None):
    chosen = events if years is None else mart.filter_years(events, years)
    bridged = mart.bridge_sensors(mart.with_event_day(chosen), sensor_map)
    return mart.aggregate_daily(mart.enrich_current(bridged, current))


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_fast_path_equals_row_level(spark, sf_mid):
    events, sensor_map, current = inputs(spark, sf_mid)
    assert same(mart.daily_failure_mart(events, sensor_map, current),
                row_level_mart(events, sensor_map, current))
    assert same(mart.daily_failure_mart(events, sensor_map, current, years=[2019]),
                row_level_mart(events, sensor_map, current, years=[2019]))


def test_fast_path_on_odd_tables(spark, odd_dir):
    events, sensor_map, current = inputs(spark, odd_dir)
    assert same(mart.daily_failure_mart(events, sensor_map, current),
                row_level_mart(events, sensor_map, current))


@pytest.mark.parametrize("tables_of", ["sf_small", "odd_dir"])
def test_as_of_mart_against_row_level(spark, request, tables_of):
    folder = request.getfixturevalue(tables_of)
    events, sensor_map, _ = inputs(spark, folder)
    dimension = jobs.replay_dimension(spark, folder)
    timed = events.withColumn("event_time", F.col("created_at_dt")).withColumn(
        "created_at_dt", F.to_date("created_at_dt"))
    expected = mart.aggregate_daily(
        mart.enrich_as_of(mart.bridge_sensors(timed, sensor_map), dimension).drop("event_time"))
    assert same(mart.daily_failure_mart_as_of(events, sensor_map, dimension), expected)


def test_as_of_mart_sums_days_before_the_joins(spark, sf_small):
    events, sensor_map, _ = inputs(spark, sf_small)
    dimension = jobs.replay_dimension(spark, sf_small)
    change_days = {day for x in dimension.collect() for day in (x.valid_from.date(), x.valid_to.date())}
    calm = events.where(~F.to_date("created_at_dt").isin(*change_days))
    times = mart.event_times(calm, dimension).select("event_time", "created_at_dt").distinct()
    assert times.count() == times.select("created_at_dt").distinct().count() > 1


def test_reconciliation_laws(spark, sf_mid):
    row = jobs.reconcile_mart_totals(spark, sf_mid).first()
    assert row.joined_with_sensor == row.mart_total == row.level_total == row.equipment_total \
        == row.group_total
    assert row.events_with_sensor <= row.joined_with_sensor
    assert row.lines == spark.read.parquet(f"{sf_mid}/failure_log.parquet").count()


def test_rank_matches_window_rank(spark, sf_mid):
    the_mart = jobs.mart_all(spark, sf_mid)
    got = reports.rank_sensors(the_mart)
    per_sensor = (the_mart.where("log_level = 'ERROR'")
                  .groupBy("group_name", "equipment_name", "sensor_id")
                  .agg(F.sum("count").cast("long").alias("failures")))
    window = Window.partitionBy("group_name", "equipment_name").orderBy(F.col("failures").desc())
    expected = per_sensor.withColumn("rank", F.rank().over(window).cast("int"))
    assert same(got, expected)


def test_top_sensors_and_heavy_hitters(spark, sf_mid):
    the_mart = jobs.mart_all(spark, sf_mid)
    top = reports.top_sensors(the_mart).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(a.failures >= b.failures for a, b in zip(top, top[1:]))
    hitters = reports.heavy_hitter_sensors(the_mart).collect()
    total = the_mart.where("sensor_id IS NOT NULL").agg(F.sum("count")).first()[0]
    per_sensor = {r.sensor_id: r.f for r in the_mart.where("sensor_id IS NOT NULL")
                  .groupBy("sensor_id").agg(F.sum("count").alias("f")).collect()}
    assert {r.sensor_id for r in hitters} == {s for s, f in per_sensor.items() if f / total >= 0.01}


def test_approximate_reports_are_close(spark, sf_mid):
    the_mart = jobs.mart_all(spark, sf_mid)
    exact = {r.group_name: r.n for r in the_mart.groupBy("group_name")
             .agg(F.count_distinct("sensor_id").alias("n")).collect()}
    for r in reports.approx_group_failures_per_sensor(the_mart).collect():
        assert abs(r.approx_sensors - exact[r.group_name]) <= max(1, 0.05 * exact[r.group_name])
    enriched = jobs.current_enrichment(spark, sf_mid)
    q = {r.group_name: r for r in reports.measure_quantiles(enriched).collect()}
    values = sorted(float(r.temperature) for r in enriched.where("group_name IS NULL")
                    .where("temperature IS NOT NULL").select("temperature").collect())
    n = len(values)
    median = q[None].temperature_p50
    rank = sum(1 for v in values if v <= median)
    assert abs(rank - 0.5 * n) <= 0.01 * n + 1


def test_current_dimension_matches_replay(spark, sf_mid):
    feed = tables.conform_master(tables.read_equipment_feed(spark, sf_mid))
    assert same(scd2.current_from_feed(feed), scd2.current_versions(scd2.replay_deliveries(feed)))


def test_mart_groups_only_once(spark, sf_small):
    """Sums that met the map are finished rows: a second grouping would hold every row in memory again."""
    plan = jobs.mart_all(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [" in line and "created_at_dt" in line for line in plan.splitlines()) == 1
