"""The daily failure mart: events mapped to equipment and aggregated per day.

Row-level path (:func:`bridge_sensors`, :func:`enrich_current`,
:func:`aggregate_daily`): every event joins the sensor map, then the current
equipment version, then groups.  It is the literal definition and is kept
as the brute-force check of the fast path.

Row-level outputs (:func:`bridge_events`, :func:`enrich_events`) join each
event once, and split busy sensors and events without a sensor over tasks.

Fast path (:func:`daily_failure_mart`): events are first dealt by (sensor,
level, day) and reduced to partial sums, and only those partial rows are
joined to the map and the dimension.  The hottest sensor collapses to one row
per level and day before any shuffle by sensor alone, so a sensor that writes
a tenth of the log cannot skew the joins, and the joins move partial sums
instead of raw events.  The map meets the
dimension first, with equal rows folded into one and their number, so each
partial row that is joined to it is a finished mart row: nothing has to be
grouped again.  Fan-out through a sensor mapped twice and repeated map rows
still count each time, exactly as each event would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.keys import day_bucket, in_years, rounded_mean, year_ranges
from faultline.operators.lookup import join_lookup, spread_by_key, spread_for_join, tasks_for
from faultline.schemas import MART_COLUMNS, MART_KEYS


def filter_years(events: DataFrame, years: Iterable[int] | None, ts: str = "created_at_dt",
                 stored: bool = False) -> DataFrame:
    """Events whose time falls in one of ``years`` (UTC); NULL times drop out.

    With ``stored=True`` (the time is a column of a stored table) the filter
    is written as time ranges, which reach the Parquet scan; otherwise as
    ``year(ts) IN (...)``, which evaluates a computed time only once.
    """
    condition = year_ranges(F.col(ts), years) if stored else in_years(F.col(ts), years)
    return events.where(condition)


def with_event_day(events: DataFrame, ts: str = "created_at_dt") -> DataFrame:
    """Replace the event time by its calendar day."""
    return events.withColumn(ts, day_bucket(F.col(ts)))


def bridge_sensors(events: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Left join of events to the sensor map on exact sensor text.

    Adds the map's ``equipment_id``; an unmapped sensor keeps NULL and a
    sensor mapped twice fans out.  NULL sensor ids match nothing.
    """
    bridge = sensor_map.select(F.col("sensor_id").alias("map_sensor_id"),
                               F.col("equipment_id"))
    joined = events.join(bridge, events["sensor_id"] == bridge["map_sensor_id"], "left")
    return joined.drop("map_sensor_id")


def enrich_current(bridged: DataFrame, current: DataFrame) -> DataFrame:
    """Left join to the open version with the same ``equipment_id`` text.

    Replaces ``equipment_id`` by the matched version's id (NULL without a
    match) and adds ``equipment_name``, ``group_name`` and ``equipment_sk``.
    """
    versions = current.select(
        F.col("equipment_id").alias("dim_equipment_id"),
        F.col("name").alias("equipment_name"),
        F.col("group_name"),
        F.col("equipment_sk"),
    )
    joined = bridged.join(versions, bridged["equipment_id"] == versions["dim_equipment_id"], "left")
    columns = [c for c in bridged.columns if c != "equipment_id"]
    return joined.select(*columns, F.col("dim_equipment_id").alias("equipment_id"),
                         "equipment_name", "group_name", "equipment_sk")


def bridge_events(events: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """The rows of :func:`bridge_sensors` for a whole log of single events."""
    bridge = sensor_map.select(F.col("sensor_id").alias("map_sensor_id"), "equipment_id")
    return join_lookup(events, bridge, "sensor_id", "map_sensor_id")


def mounted_sensors(sensor_map: DataFrame, current: DataFrame) -> DataFrame:
    """Each map row (``map_sensor_id``) with the open version of its equipment."""
    return enrich_current(sensor_map.select(F.col("sensor_id").alias("map_sensor_id"), "equipment_id"), current)


def enrich_events(events: DataFrame, sensor_map: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of :func:`bridge_sensors` and :func:`enrich_current` for single events.

    The map meets the dimension first, so unmapped events never gather under
    a NULL equipment id.
    """
    return join_lookup(events, mounted_sensors(sensor_map, current), "sensor_id", "map_sensor_id")


def enrich_as_of(bridged: DataFrame, dimension: DataFrame, ts: str = "event_time") -> DataFrame:
    """Left join to the version valid at the event time.

    ``valid_from <= ts < valid_to`` on the same ``equipment_id`` text; events
    without time or before the first version get NULL id, name and group.
    """
    versions = dimension.select(
        F.col("equipment_id").alias("dim_equipment_id"),
        F.col("name").alias("equipment_name"),
        F.col("group_name"),
        F.col("equipment_sk"),
        F.col("valid_from"),
        F.col("valid_to"),
    )
    condition = ((bridged["equipment_id"] == versions["dim_equipment_id"])
                 & (versions["valid_from"] <= bridged[ts]) & (bridged[ts] < versions["valid_to"]))
    joined = bridged.join(versions, condition, "left")
    columns = [c for c in bridged.columns if c != "equipment_id"]
    return joined.select(*columns, F.col("dim_equipment_id").alias("equipment_id"),
                         "equipment_name", "group_name", "equipment_sk")


def aggregate_daily(enriched: DataFrame) -> DataFrame:
    """Group enriched events into mart rows (row-level definition).

    ``count`` counts rows with a sensor id; the averages are exact means
    rounded half away from zero to 6 and then 2 places.
    """
    return enriched.groupBy(*MART_KEYS).agg(
        F.count("sensor_id").cast("int").alias("count"),
        rounded_mean(F.sum("temperature"), F.count("temperature")).alias("avg_temperature"),
        rounded_mean(F.sum("vibration"), F.count("vibration")).alias("avg_vibration"),
    ).select(*MART_COLUMNS)


def partial_daily_sums(events: DataFrame, extra_keys: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Partial sums per (sensor, level, day); ``created_at_dt`` must be a day.

    ``tasks`` is over how many tasks the events are dealt; by default as many as they need.
    """
    keys = ("sensor_id", "log_level", "created_at_dt", *extra_keys)
    return spread_by_key(events, tasks or tasks_for(events), *keys).groupBy(*keys).agg(
        F.count("sensor_id").alias("n_rows"),
        F.sum("temperature").alias("sum_temperature"),
        F.count("temperature").alias("n_temperature"),
        F.sum("vibration").alias("sum_vibration"),
        F.count("vibration").alias("n_vibration"),
    )


def finish_daily(partials: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Final mart rows from enriched partial sums (``extra_keys`` group too)."""
    return partials.groupBy(*MART_KEYS, *extra_keys).agg(
        F.sum("n_rows").cast("int").alias("count"),
        rounded_mean(F.sum("sum_temperature"), F.sum("n_temperature")).alias("avg_temperature"),
        rounded_mean(F.sum("sum_vibration"), F.sum("n_vibration")).alias("avg_vibration"),
    ).select(*MART_COLUMNS, *extra_keys)


def _averaged(partials: DataFrame) -> DataFrame:
    """Partial sums that are alone under their keys, with means in place of measure sums.

    What joins the map is then a narrow row.  Map rows that count several times
    change a sum and its count alike, so they leave the mean as it is.
    """
    return partials.withColumns({
        "avg_temperature": rounded_mean(F.col("sum_temperature"), F.col("n_temperature")),
        "avg_vibration": rounded_mean(F.col("sum_vibration"), F.col("n_vibration")),
    }).drop("sum_temperature", "n_temperature", "sum_vibration", "n_vibration")


def _finished_rows(averaged: DataFrame, *others: str) -> DataFrame:
    """Mart rows from averaged sums that count ``copies`` times."""
    count = (F.col("n_rows") * F.coalesce("copies", F.lit(1))).cast("int").alias("count")
    return averaged.select(*MART_KEYS, count, "avg_temperature", "avg_vibration", *others).select(*MART_COLUMNS, *others)


def daily_failure_mart_per_load(events: DataFrame, sensor_map: DataFrame, versions: DataFrame,
                                event_sensor: Column | None = None) -> DataFrame:
    """The daily mart of many loads at once, each against its own current versions.

    ``events`` carries ``load_date``; ``versions`` carries ``opened_in`` and
    ``replaced_in``, the loads that opened and replaced each version.  A load
    sees the version opened at or before it and not yet replaced, exactly the
    open version a run of that load would find.  A ``sensor_map`` with
    ``load_date`` holds each load's own map.  ``event_sensor`` computes the id
    that an event looks up in the map, if not its ``sensor_id`` as it is.
    """
    tasks = tasks_for(events)
    partials = _averaged(partial_daily_sums(with_event_day(events), extra_keys=("load_date",), tasks=tasks))
    partials = partials.withColumn("lookup_id", F.col("sensor_id") if event_sensor is None else event_sensor)
    mapped = sensor_map.where(F.col("sensor_id").isNotNull()).withColumnRenamed("sensor_id", "lookup_id")
    if "load_date" in sensor_map.columns:
        partials = partials.withColumn("seen_at", F.col("load_date"))
        mapped = mapped.withColumnRenamed("load_date", "seen_at")
    else:
        # Between two loads that changed versions, all loads see the same ones.
        changes = versions.select(F.explode(F.array("opened_in", "replaced_in")).alias("day")).where("day is not null")
        days = sorted(r.day for r in changes.distinct().collect())
        before = min(days, default=dt.date(2000, 1, 1)) - dt.timedelta(days=1)
        latest = [F.when(F.col("load_date") >= F.lit(day), F.lit(day)) for day in reversed(days)]
        partials = partials.withColumn("seen_at", F.coalesce(*latest, F.lit(before)))
        mapped = mapped.withColumn("seen_at", F.explode(F.array(*[F.lit(day) for day in (before, *days)])))
    seen = versions.select(F.col("equipment_id").alias("dim_equipment_id"), F.col("name").alias("equipment_name"),
                           "group_name", "opened_in", "replaced_in")
    is_open = (F.col("opened_in") <= F.col("seen_at")) & (
        F.col("replaced_in").isNull() | (F.col("seen_at") < F.col("replaced_in")))
    mounted = (mapped.join(seen, (F.col("equipment_id") == F.col("dim_equipment_id")) & is_open, "left")
               .groupBy("lookup_id", "seen_at", F.col("dim_equipment_id").alias("equipment_id"), "equipment_name",
                        "group_name").agg(F.count(F.lit(1)).alias("copies")))
    lookup = ["lookup_id", "seen_at"]
    return _finished_rows(spread_for_join(partials, tasks, *lookup).join(mounted, lookup, "left"), "load_date")


def daily_failure_mart(events: DataFrame, sensor_map: DataFrame, current: DataFrame,
                       years: Iterable[int] | None = None) -> DataFrame:
    """The daily failure mart from parsed events (fast path).

    ``events`` has the five event columns with ``created_at_dt`` a timestamp;
    ``current`` holds the open dimension versions.  ``years=None`` keeps every
    event, including those without a time, which group under a NULL day.
    """
    chosen = events if years is None else filter_years(events, years)
    tasks = tasks_for(events)
    partials = spread_for_join(_averaged(partial_daily_sums(with_event_day(chosen), tasks=tasks)), tasks, "sensor_id")
    mounted = mounted_sensors(sensor_map, current).groupBy(
        "map_sensor_id", "equipment_id", "equipment_name", "group_name").agg(F.count(F.lit(1)).alias("copies"))
    return _finished_rows(partials.join(mounted, partials["sensor_id"] == mounted["map_sensor_id"], "left"))


def event_times(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Events by day, with the ``event_time`` that decides their version.

    On most days no version starts or ends, so all events of the day see the
    same versions and share one time.  On the other days each keeps its own.
    """
    bounds = F.explode(F.array(day_bucket(F.col("valid_from")), day_bucket(F.col("valid_to"))))
    # At most one row per calendar day, however large the dimension is.
    change_days = F.broadcast(dimension.select(bounds.alias("change_day")).distinct())
    timed = with_event_day(events.withColumn("event_time", F.col("created_at_dt")))
    shared = F.when(F.col("change_day").isNull(), F.date_trunc("day", "event_time")).otherwise(F.col("event_time"))
    return (timed.join(change_days, F.col("created_at_dt") == F.col("change_day"), "left")
            .withColumn("event_time", shared).drop("change_day"))


def daily_failure_mart_as_of(events: DataFrame, sensor_map: DataFrame,
                             dimension: DataFrame) -> DataFrame:
    """The daily mart with each event enriched by the version valid at its time."""
    tasks = tasks_for(events)
    partials = spread_for_join(
        partial_daily_sums(event_times(events, dimension), extra_keys=("event_time",), tasks=tasks), tasks, "sensor_id")
    enriched = enrich_as_of(bridge_sensors(partials, sensor_map), dimension, ts="event_time")
    return finish_daily(enriched)
