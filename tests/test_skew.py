"""A hot sensor holding a third of all lines: results stay whole and exact."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from faultline.functions.logparse import parse_failure_log
from faultline.operators import mart, reliability, reports, scd2
from faultline.operators.lookup import join_lookup, spread_for_join, tasks_for

T = "\t"


def make_lines(n=6000, seed=3):
    """Log lines made up for the test: sensor 7 writes a third of them."""
    rng = random.Random(seed)
    lines = []
    for i in range(n):
        sensor = 7 if i % 3 == 0 else rng.randint(1, 60)
        day = dt.date(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        time = f"[{day.year}-{day.month:02d}-{day.day} {rng.randint(0, 23)}:{rng.randint(0, 59)}:5]"
        level = "WARNING" if i % 20 == 0 else "ERROR"
        temperature = "err" if i % 101 == 3 else f"{rng.randint(0, 50000) / 100:.2f}"
        vibration = f"{rng.randint(-1000000, 1000000) / 100:.2f}"
        lines.append((i, T.join([time, level, f"sensor[{sensor}]:", "(temperature",
                                 f"{temperature}, vibration", f"{vibration})"])))
    lines += [(n, ""), (n + 1, T.join(["[n/a]", "ERROR", "sensor[7]:"]))]
    return lines


def test_hot_sensor_mart_is_exact(spark):
    lines = spark.createDataFrame(make_lines(), "line_no long, value string").repartition(8)
    events = parse_failure_log(lines)
    # The hot sensor is mapped twice and one map row repeats, so it also fans out.
    sensor_map = spark.createDataFrame(
        [(str(e), str(s)) for s in range(1, 61) for e in [s % 5]] + [("9", "7"), ("0", "3")],
        "equipment_id string, sensor_id string")
    feed = spark.createDataFrame(
        [(str(e), f"E{e}", f"G{e % 2}", dt.datetime(2019, 1, 1), dt.date(2019, 1, 1))
         for e in range(0, 10)], "equipment_id string, name string, group_name string, "
                                 "updated_at_dt timestamp, delivery date")
    current = scd2.current_from_feed(feed)
    fast = mart.daily_failure_mart(events, sensor_map, current)
    bridged = mart.bridge_sensors(mart.with_event_day(events), sensor_map)
    slow = mart.aggregate_daily(mart.enrich_current(bridged, current))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)

    hot = fast.where(F.col("sensor_id") == "7").agg(F.sum("count")).first()[0]
    hot_lines = events.where(F.col("sensor_id") == "7").count()
    assert hot == 2 * hot_lines, "both mappings of the hot sensor count every line"
    ranks = reports.rank_sensors(fast).where(F.col("sensor_id") == "7").collect()
    assert ranks and all(r["rank"] == 1 for r in ranks)


def exact_mean(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    six = (abs(sum(present)) / len(present)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    two = six.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return two if sum(present) >= 0 else -two


def test_hot_sensor_means_match_decimal_arithmetic(spark):
    lines = spark.createDataFrame(make_lines(), "line_no long, value string")
    events = parse_failure_log(lines).where(F.col("sensor_id") == "7")
    groups = {}
    for r in events.collect():
        key = (r.log_level, r.created_at_dt.date() if r.created_at_dt else None)
        groups.setdefault(key, []).append((r.temperature, r.vibration))
    sensor_map = spark.createDataFrame([("1", "7")], "equipment_id string, sensor_id string")
    current = spark.createDataFrame([], "equipment_sk string, equipment_id string, name string, "
                                        "group_name string")
    result = {(r.log_level, r.created_at_dt): r
              for r in mart.daily_failure_mart(events, sensor_map, current).collect()}
    assert set(result) == set(groups)
    for key, values in groups.items():
        row = result[key]
        assert row["count"] == len(values)
        assert row.avg_temperature == exact_mean([t for t, _ in values])
        assert row.avg_vibration == exact_mean([v for _, v in values])


def test_lookups_split_busy_and_missing_sensors(spark):
    """Half of the made-up events have sensor 7 or none; results are whole and no task is crowded."""
    n = 40_000
    sensor = F.when(F.col("id") % 3 == 0, "7").when(F.col("id") % 6 != 1, F.col("id").cast("string"))
    events = spark.range(n).select(F.col("id").alias("line_no"), sensor.alias("sensor_id"))
    lookup = spark.createDataFrame([("1", "7"), ("2", "7"), ("3", "8"), ("3", "8"), ("4", None), (None, "10")],
                                   "equipment_id string, map_sensor_id string")
    plain = events.join(lookup, F.col("sensor_id") == F.col("map_sensor_id"), "left").drop("map_sensor_id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        split = join_lookup(events, lookup, "sensor_id", "map_sensor_id", small_rows=0)
        sizes = sorted(r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect())
        assert split.columns == plain.columns
        assert split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(sizes) == 8 and sizes[-1] < 1.5 * sizes[4]
    small = join_lookup(events, lookup, "sensor_id", "map_sensor_id")
    assert small.exceptAll(plain).isEmpty() and plain.exceptAll(small).isEmpty()


def test_lookup_of_no_events(spark):
    events = spark.createDataFrame([], "line_no long, sensor_id string")
    lookup = spark.createDataFrame([("1", "7")], "equipment_id string, map_sensor_id string")
    assert join_lookup(events, lookup, "sensor_id", "map_sensor_id", small_rows=0).count() == 0


def test_daily_sums_stay_spread_over_tasks(spark):
    """Nearly every event has a key of its own, so few tasks would each hold millions of sums."""
    events = spark.range(4000).select(
        F.col("id").cast("string").alias("sensor_id"),
        F.when(F.col("id") % 20 == 0, "WARNING").otherwise("ERROR").alias("log_level"),
        F.date_add(F.lit(dt.date(2019, 1, 1)), (F.col("id") % 30).cast("int")).alias("created_at_dt"), F.lit(Decimal("1.00")).alias("temperature"),
        F.lit(Decimal("2.00")).alias("vibration"))
    sizes = [r["count"] for r in mart.partial_daily_sums(events).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_warned_errors_stay_spread_over_tasks(spark):
    """Each made-up sensor has one warning and, an hour later, one error."""
    at = F.timestamp_seconds(F.lit(1546300800) + (F.col("id") % 2) * 3600)
    events = spark.range(4000).select(
        F.floor(F.col("id") / 2).cast("string").alias("sensor_id"), at.alias("created_at_dt"),
        F.when(F.col("id") % 2 == 0, "WARNING").otherwise("ERROR").alias("log_level"))
    found = reliability.warned_errors(events)
    assert found.where("error_at - warned_at = 3600000000").count() == 2000
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_many_rows_get_more_tasks(spark):
    """With a fixed number of tasks, each would hold more sums the longer the log is."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(4000)
    assert tasks_for(rows) == usual
    assert tasks_for(rows, rows_per_task=100) == 40
    assert spread_for_join(rows, usual, "id").rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    assert spread_for_join(rows, 40, "id").rdd.getNumPartitions() == 40


def test_mart_of_many_events_is_spread_over_more_tasks(spark, monkeypatch):
    """Both the sums and their join to the map keep the tasks that the number of events asks for."""
    events = spark.range(4000).select(
        F.timestamp_seconds(F.lit(1546300800)).alias("created_at_dt"), F.lit("ERROR").alias("log_level"),
        F.col("id").cast("string").alias("sensor_id"), F.lit(Decimal("1.00")).alias("temperature"),
        F.lit(Decimal("2.00")).alias("vibration"))
    sensor_map = spark.createDataFrame([("1", "7")], "equipment_id string, sensor_id string")
    current = spark.createDataFrame([("k", "1", "pump", "A")], "equipment_sk string, equipment_id string, name string, group_name string")
    monkeypatch.setattr(mart, "tasks_for", lambda rows: tasks_for(rows, rows_per_task=100))
    found = mart.daily_failure_mart(events, sensor_map, current)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == 40
    assert [r.sensor_id for r in found.where("equipment_name = 'pump'").collect()] == ["7"]


def test_mart_of_many_loads_is_spread_and_sees_each_load_s_versions(spark, monkeypatch):
    """Half of the made-up events came before equipment 1 was renamed; sensor 7 is mapped twice alike."""
    load = F.when(F.col("id") % 2 == 0, "2019-02-01").otherwise("2019-04-01").cast("date")
    events = spark.range(4000).select(
        F.timestamp_seconds(F.lit(1546300800)).alias("created_at_dt"), F.lit("ERROR").alias("log_level"),
        F.floor(F.col("id") / 2).cast("string").alias("sensor_id"), F.lit(Decimal("1.00")).alias("temperature"),
        F.lit(Decimal("2.00")).alias("vibration"), load.alias("load_date"))
    one_map = spark.createDataFrame([("1", "7"), ("1", "7"), ("2", "7"), (None, "8")], "equipment_id string, sensor_id string")
    versions = spark.createDataFrame(
        [("1", "old", "A", dt.date(2019, 1, 1), dt.date(2019, 3, 1)), ("1", "new", "A", dt.date(2019, 3, 1), None)],
        "equipment_id string, name string, group_name string, opened_in date, replaced_in date")
    monkeypatch.setattr(mart, "tasks_for", lambda rows: tasks_for(rows, rows_per_task=100))
    for sensor_map in (one_map, one_map.select("*", F.explode(F.array(F.lit("2019-02-01").cast("date"), F.lit(
            "2019-04-01").cast("date"))).alias("load_date"))):
        found = mart.daily_failure_mart_per_load(events, sensor_map, versions)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4002 and len(sizes) == 40
        rows = found.where("sensor_id = '7'").select("load_date", "equipment_name", "count").collect()
        assert sorted(map(tuple, rows), key=repr) == sorted([
            (dt.date(2019, 2, 1), "old", 2), (dt.date(2019, 2, 1), None, 1),
            (dt.date(2019, 4, 1), "new", 2), (dt.date(2019, 4, 1), None, 1)], key=repr)
