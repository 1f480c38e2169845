"""Reports over the daily failure mart, plus log and map coverage reports.

Mart reports sum the mart's ``count`` column instead of counting rows.  Both
ERROR and WARNING lines are failures.  Orderings always end with the grouping
keys (NULL last), so ties come out in a stable order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def failures_by_level(mart: DataFrame) -> DataFrame:
    """Total failures per log level."""
    return (mart.groupBy("log_level").agg(F.sum("count").cast("long").alias("failures"))
            .orderBy(F.col("log_level").asc_nulls_last()))


def failures_by_equipment(mart: DataFrame) -> DataFrame:
    """Failures per equipment name, largest first."""
    return (mart.groupBy("equipment_name").agg(F.sum("count").cast("long").alias("failures"))
            .orderBy(F.col("failures").desc(), F.col("equipment_name").asc_nulls_last()))


def group_avg_failures(mart: DataFrame) -> DataFrame:
    """Mean daily count per group, ordered by the group's total (not returned)."""
    return (mart.groupBy("group_name")
            .agg(F.avg("count").cast("double").alias("avg_failures"),
                 F.sum("count").alias("total"))
            .orderBy(F.col("total").asc(), F.col("group_name").asc_nulls_last())
            .select("group_name", "avg_failures"))


def group_total_failures(mart: DataFrame) -> DataFrame:
    """Total failures per group, smallest first."""
    return (mart.groupBy("group_name").agg(F.sum("count").cast("long").alias("failures"))
            .orderBy(F.col("failures").asc(), F.col("group_name").asc_nulls_last()))


def group_failures_per_sensor(mart: DataFrame) -> DataFrame:
    """Failures per group divided by its exact number of distinct failing sensors."""
    return (mart.groupBy("group_name")
            .agg(F.sum("count").alias("failures"),
                 F.count_distinct("sensor_id").alias("sensors"))
            .select("group_name",
                    F.try_divide(F.col("failures").cast("double"),
                                 F.col("sensors").cast("double")).alias("avg_by_qty_sensor"))
            .orderBy(F.col("avg_by_qty_sensor").asc_nulls_last(),
                     F.col("group_name").asc_nulls_last()))


def approx_group_failures_per_sensor(mart: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """As :func:`group_failures_per_sensor` with a HyperLogLog++ sensor count.

    Avoids the distinct-aggregation shuffle of every (group, sensor) pair;
    ``relative_error`` is the sketch's standard error.
    """
    return (mart.groupBy("group_name")
            .agg(F.sum("count").cast("long").alias("failures"),
                 F.approx_count_distinct("sensor_id", rsd=relative_error).alias("approx_sensors"))
            .select("group_name", "failures", "approx_sensors",
                    F.try_divide(F.col("failures").cast("double"),
                                 F.col("approx_sensors").cast("double")).alias("avg_by_qty_sensor"))
            .orderBy(F.col("avg_by_qty_sensor").asc_nulls_last(),
                     F.col("group_name").asc_nulls_last()))


def top_sensors(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (equipment, group, sensor) combinations with most failures.

    A distributed top-k (``TakeOrderedAndProject``); the rank is the position
    in failures-descending order with the keys as tie-break.
    """
    order = [F.col("failures").desc(), F.col("equipment_name").asc_nulls_last(),
             F.col("group_name").asc_nulls_last(), F.col("sensor_id").asc_nulls_last()]
    top = (mart.groupBy("equipment_name", "group_name", "sensor_id")
           .agg(F.sum("count").cast("long").alias("failures"))
           .orderBy(*order).limit(k))
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_sensors(mart: DataFrame, level: str = "ERROR") -> DataFrame:
    """Rank sensors by failures within each (group, equipment); ties share a rank.

    ``rank = 1 + sensors of the same equipment with strictly more failures``.
    Instead of sorting every sensor of an equipment in one window task, the
    rank is computed over the distinct failure values of each equipment
    (far fewer than its sensors) and joined back, so one equipment carrying
    most sensors does not become a single hot task.
    """
    per_sensor = (mart.where(F.col("log_level") == F.lit(level))
                  .groupBy("group_name", "equipment_name", "sensor_id")
                  .agg(F.sum("count").cast("long").alias("failures")))
    values = per_sensor.groupBy("group_name", "equipment_name", "failures").agg(
        F.count(F.lit(1)).alias("sensors"))
    higher = (Window.partitionBy("group_name", "equipment_name").orderBy(F.col("failures").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select(
        F.col("group_name").alias("r_group"), F.col("equipment_name").alias("r_equipment"),
        F.col("failures").alias("r_failures"),
        (F.coalesce(F.sum("sensors").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    joined = per_sensor.join(
        ranks,
        per_sensor["group_name"].eqNullSafe(ranks["r_group"])
        & per_sensor["equipment_name"].eqNullSafe(ranks["r_equipment"])
        & (per_sensor["failures"] == ranks["r_failures"]),
        "inner")
    return joined.select("group_name", "equipment_name", "sensor_id", "failures", "rank")


def heavy_hitter_sensors(mart: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors causing at least ``min_share`` of all failures.

    Counts come from one partial aggregation per sensor, so they are exact;
    the total is a scalar subquery, not a join.
    """
    per_sensor = (mart.where(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id").agg(F.sum("count").cast("long").alias("failures")))
    total = mart.where(F.col("sensor_id").isNotNull()).agg(F.sum("count").cast("double")).scalar()
    shares = per_sensor.withColumn("share", F.try_divide(F.col("failures").cast("double"), total))
    return (shares.where(F.col("share") >= F.lit(min_share))
            .orderBy(F.col("failures").desc(), F.col("sensor_id")))


def measure_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of both measures per group.

    ``percentile_approx`` with ``accuracy`` keeps the rank error within
    ``n / accuracy``; exact counts come alongside.
    """
    def quantiles(column: str):
        return F.percentile_approx(F.col(column).cast("double"), [0.5, 0.95], accuracy)

    agg = enriched.groupBy("group_name").agg(
        F.count("temperature").alias("n_temperature"),
        F.count("vibration").alias("n_vibration"),
        quantiles("temperature").alias("t"),
        quantiles("vibration").alias("v"),
    )
    return agg.select(
        "group_name", "n_temperature", "n_vibration",
        F.col("t")[0].alias("temperature_p50"), F.col("t")[1].alias("temperature_p95"),
        F.col("v")[0].alias("vibration_p50"), F.col("v")[1].alias("vibration_p95"),
    ).orderBy(F.col("group_name").asc_nulls_last())


def unmapped_sensors(events: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Logged sensor ids that no map row names, with line counts and time range.

    Events are reduced per sensor first, so the anti join moves one row per
    sensor rather than every line.
    """
    per_sensor = (events.where(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.min("created_at_dt").alias("first_seen"),
                       F.max("created_at_dt").alias("last_seen")))
    known = sensor_map.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    return (per_sensor.join(known, "sensor_id", "left_anti")
            .orderBy(F.col("lines").desc(), F.col("sensor_id")))


def unknown_equipment(events: DataFrame, sensor_map: DataFrame, current: DataFrame) -> DataFrame:
    """Map equipment ids of logged sensors that have no open dimension version."""
    per_sensor = (events.where(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("lines")))
    mapped = per_sensor.join(
        sensor_map.where(F.col("equipment_id").isNotNull()).select("sensor_id", "equipment_id"),
        "sensor_id", "inner")
    known = current.select("equipment_id").distinct()
    unknown = mapped.join(known, "equipment_id", "left_anti")
    return (unknown.groupBy("equipment_id")
            .agg(F.count_distinct("sensor_id").alias("sensors"),
                 F.sum("lines").cast("long").alias("lines"))
            .orderBy(F.col("lines").desc(), F.col("equipment_id")))


def failure_questions(mart: DataFrame) -> DataFrame:
    """The four failure questions over one mart, as rows told apart by ``report``.

    ``level`` and ``equipment`` total the failures, ``group`` adds the mean count
    per mart row and the failures per distinct sensor, and ``top_sensors`` lists
    the ten sensors with the most failures.  Other columns are NULL.
    """
    failures = F.sum("count").cast("long").alias("failures")
    sensors = F.count_distinct("sensor_id").cast("double")
    groups = mart.groupBy("group_name").agg(
        failures, F.avg("count").alias("avg_failures"),
        F.try_divide(F.sum("count").cast("double"), sensors).alias("avg_by_qty_sensor"))
    answers = {
        "level": mart.groupBy("log_level").agg(failures),
        "equipment": mart.groupBy("equipment_name").agg(failures),
        "group": groups,
        "top_sensors": top_sensors(mart).drop("rank"),
    }
    columns = {"log_level": "string", "equipment_name": "string", "group_name": "string",
               "sensor_id": "string", "failures": "long", "avg_failures": "double",
               "avg_by_qty_sensor": "double"}
    rows = [answer.select(F.lit(name).alias("report"), *[
        (F.col(c) if c in answer.columns else F.lit(None)).cast(kind).alias(c)
        for c, kind in columns.items()]) for name, answer in answers.items()]
    return reduce(DataFrame.unionByName, rows)


def failures_by_group_month(mart: DataFrame) -> DataFrame:
    """Failures per equipment group and calendar month, for trends over time."""
    return (mart.groupBy("group_name", F.trunc("created_at_dt", "month").alias("month"))
            .agg(F.sum("count").cast("long").alias("failures"))
            .orderBy(F.col("group_name").asc_nulls_last(), F.col("month").asc_nulls_last()))


def sensor_failure_streaks(mart: DataFrame) -> DataFrame:
    """Per sensor, its longest run of consecutive days with at least one failure.

    Gaps and islands: over a sensor's failure days in order, the day minus its
    rank is constant within a run.  Equal days share a rank, so they need no
    grouping of their own.  Ties keep the earliest run.
    """
    failed = mart.where(F.col("sensor_id").isNotNull() & F.col("created_at_dt").isNotNull() & (F.col("count") > 0))
    ordered = Window.partitionBy("sensor_id").orderBy("created_at_dt")
    runs = (failed.select("sensor_id", "created_at_dt",
                          F.date_sub("created_at_dt", F.dense_rank().over(ordered)).alias("run"))
            .groupBy("sensor_id", "run")
            .agg(F.min("created_at_dt").alias("streak_start"), F.max("created_at_dt").alias("streak_end"))
            .withColumn("days", F.date_diff("streak_end", "streak_start") + 1))
    best = Window.partitionBy("sensor_id").orderBy(F.col("days").desc(), F.col("streak_start"))
    return (runs.withColumn("pick", F.row_number().over(best)).where(F.col("pick") == 1)
            .select("sensor_id", F.col("days").cast("int").alias("longest_streak"),
                    "streak_start", "streak_end"))


def reconcile_totals(spark: SparkSession, lines: DataFrame, events: DataFrame,
                     sensor_map: DataFrame, mart: DataFrame) -> DataFrame:
    """One row of totals that must agree when no failure is lost or doubled.

    Each total is a scalar subquery over its own input, so the row is built
    without joining the inputs.  Events meet the map as one count per sensor.
    """
    per_sensor = events.groupBy("sensor_id").agg(F.count("sensor_id").alias("n"))
    joined = per_sensor.join(sensor_map.select("sensor_id"), "sensor_id", "left")

    def total(df: DataFrame, expr: Column) -> Column:
        return df.agg(expr.cast("long")).scalar()

    sums = {
        "lines": total(lines, F.count(F.lit(1))),
        "events_with_sensor": total(per_sensor, F.sum("n")),
        "joined_with_sensor": total(joined, F.sum("n")),
        "mart_total": total(mart, F.sum("count")),
        "level_total": total(failures_by_level(mart), F.sum("failures")),
        "equipment_total": total(failures_by_equipment(mart), F.sum("failures")),
        "group_total": total(group_total_failures(mart), F.sum("failures")),
    }
    return spark.range(1).select(*[F.coalesce(c, F.lit(0)).cast("long").alias(name)
                                   for name, c in sums.items()])
