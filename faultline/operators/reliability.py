"""Reliability of equipment from its failure times.

A busy sensor can write a large share of all lines, so no window here spans a
sensor's or an equipment's whole history.  Times are ordered within one day at a
time; what has to cross midnight is carried over one summary row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.lookup import spread_by_key, tasks_for
from faultline.operators.mart import bridge_sensors, enrich_current

MICROS_PER_HOUR = 3_600_000_000


def _hours(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def _gap(start: Column, end: Column) -> Column:
    """Sorts by length, then earliest start first; NULL without a start."""
    return F.when(start.isNotNull(), F.struct((end - start).alias("length"), (-start).alias("minus_start")))


def time_between_failures(events: DataFrame, sensor_map: DataFrame, current: DataFrame) -> DataFrame:
    """Mean and longest time between failures of every open equipment version.

    Failures are the distinct times of an equipment's log lines, whatever their
    level; repeated lines and repeated map rows change nothing.  Equipment that
    never failed has 0 failure times.  Gaps need two failure times, and the
    earliest of equally long gaps is named.
    """
    times = (events.where(F.col("created_at_dt").isNotNull() & F.col("sensor_id").isNotNull())
             .select("sensor_id", F.unix_micros("created_at_dt").alias("at"),
                     F.to_date("created_at_dt").alias("day")).distinct())
    mapped = sensor_map.where(F.col("equipment_id").isNotNull()).select("sensor_id", "equipment_id").distinct()
    failures = times.join(mapped, "sensor_id").select("equipment_id", "day", "at").distinct()

    in_day = Window.partitionBy("equipment_id", "day").orderBy("at")
    days = (failures.withColumn("gap", _gap(F.lag("at").over(in_day), F.col("at")))
            .groupBy("equipment_id", "day")
            .agg(F.count("at").alias("times"), F.min("at").alias("first"), F.max("at").alias("last"),
                 F.max("gap").alias("gap")))
    by_day = Window.partitionBy("equipment_id").orderBy("day")
    overnight = _gap(F.lag("last").over(by_day), F.col("first"))
    found = (days.withColumn("gap", F.greatest("gap", overnight)).groupBy("equipment_id")
             .agg(F.sum("times").alias("times"), F.min("first").alias("first"),
                  F.max("last").alias("last"), F.max("gap").alias("gap")))
    return (current.select("equipment_id", F.col("name").alias("equipment_name"), "group_name")
            .join(found, "equipment_id", "left")
            .select("equipment_id", "equipment_name", "group_name",
                    F.coalesce("times", F.lit(0)).cast("long").alias("failure_times"),
                    F.timestamp_micros("first").alias("first_failure"),
                    F.timestamp_micros("last").alias("last_failure"),
                    F.try_divide(_hours(F.col("last") - F.col("first")),
                                 (F.col("times") - 1).cast("double")).alias("mean_hours"),
                    _hours(F.col("gap.length")).alias("longest_hours"),
                    F.timestamp_micros(-F.col("gap.minus_start")).alias("longest_from")))


def warned_errors(events: DataFrame) -> DataFrame:
    """Each sensor's error times with the earliest warning since its previous error.

    Returns ``sensor_id``, ``error_at``, ``errors`` (lines at that time) and
    ``warned_at``, in microseconds.  A warning counts when it lies strictly
    between both errors; NULL means that none does.
    """
    error, warning = F.col("log_level") == "ERROR", F.col("log_level") == "WARNING"
    found = (events.where(F.col("created_at_dt").isNotNull() & (F.col("sensor_id") != "") & (error | warning))
             .select("sensor_id", F.to_date("created_at_dt").alias("day"),
                     F.unix_micros("created_at_dt").alias("at"), "log_level"))
    tasks = tasks_for(events)
    # One shuffle by sensor and day serves the times, the stretches and the days.
    times = (spread_by_key(found, tasks, "sensor_id", "day").groupBy("sensor_id", "day", "at")
             .agg(F.count_if(error).alias("errors")))
    is_error = F.col("errors") > 0
    before = Window.partitionBy("sensor_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # A stretch is the warnings after one error, up to and including the next error.
    stretches = (times.withColumn("stretch", F.coalesce(F.count_if(is_error).over(before), F.lit(0)))
                 .groupBy("sensor_id", "day", "stretch")
                 .agg(F.min(F.when(~is_error, F.col("at"))).alias("warned_at"),
                      F.max(F.when(is_error, F.col("at"))).alias("error_at"), F.sum("errors").alias("errors")))
    closed = F.col("error_at").isNotNull()
    days = stretches.groupBy("sensor_id", "day").agg(
        F.max(closed.cast("int")).alias("has_error"), F.min(F.when(~closed, F.col("warned_at"))).alias("left_open"))
    by_day = Window.partitionBy("sensor_id").orderBy("day")
    since_error = Window.partitionBy("sensor_id", "error_days").orderBy("day")
    carried = (days.withColumn("error_days", F.sum("has_error").over(by_day))
               .withColumn("open", F.min("left_open").over(since_error))
               .select("sensor_id", "day", F.lag("open").over(by_day).alias("carried"),
                       F.lit(0).cast("long").alias("stretch")))
    keys = ["sensor_id", "day", "stretch"]
    return (spread_by_key(stretches.where(closed), tasks, *keys).join(carried, keys, "left")
            .select("sensor_id", "error_at", "errors", F.coalesce("carried", "warned_at").alias("warned_at")))


def warning_lead(events: DataFrame, sensor_map: DataFrame, current: DataFrame) -> DataFrame:
    """Per equipment group: errors, those a warning announced, and its mean lead in hours.

    Errors are summed per sensor before they meet the map, so a sensor mapped
    twice counts once for each of its equipment.
    """
    lead = F.col("error_at") - F.col("warned_at")
    sensors = warned_errors(events).groupBy("sensor_id").agg(
        F.sum("errors").alias("errors"),
        F.sum(F.when(lead.isNotNull(), F.col("errors")).otherwise(0)).alias("announced"),
        F.sum(_hours(lead) * F.col("errors")).alias("lead_hours"))
    return (enrich_current(bridge_sensors(sensors, sensor_map), current).groupBy("group_name")
            .agg(F.sum("errors").alias("errors"), F.sum("announced").alias("announced"),
                 F.sum("lead_hours").alias("lead_hours"))
            .select("group_name", "errors", "announced",
                    F.try_divide("lead_hours", F.col("announced").cast("double")).alias("mean_lead_hours")))
