"""The load of one date through bronze, silver and gold, and sequences of loads.

A load date ``L`` names one delivery of raw files.  Bronze lands the three
sources in partition ``L`` of their tables with audit columns; silver first
upserts the equipment dimension with the load's equipment rows and then
replaces the typed event partition ``L``; gold aggregates that partition into
the daily failure mart partition ``L``.  One ``run_ts`` stamps every audit
column of the run, so rerunning a load with the same ``run_ts`` rewrites
identical partitions and leaves the dimension unchanged: a stopped run can
simply be started again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.keys import utc_timestamp
from faultline.functions.logparse import parse_failure_log
from faultline.operators import mart as mart_ops
from faultline.operators import quality, scd2
from faultline.sources import catalog as cat
from faultline.sources import sinks
from faultline.sources.tables import conform_master

STEPS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class LoadInputs:
    """The raw rows one load receives.

    ``equipment`` has the export columns (``equipment_id`` as number or text,
    ``name``, ``group_name``, ``extracted_at``), ``sensor_map`` the map as
    text and ``log_lines`` a ``value`` column with one raw line per row.
    """

    equipment: DataFrame
    sensor_map: DataFrame
    log_lines: DataFrame


class LoadRunner:
    """Runs loads against the layer tables of one catalog."""

    def __init__(self, spark: SparkSession, catalog: cat.LayerCatalog, run_ts: str,
                 check_batches: bool = False):
        self.spark = spark
        self.catalog = catalog
        self.run_ts_text = run_ts
        self.check_batches = None
        if check_batches:
            # Batch checks live beside the layer tables, in the same database.
            self.check_batches = cat.LayerCatalog(spark, catalog.root, catalog.database,
                                                  tables=(cat.EQUIPMENT_BATCH_CHECKS,))
            self.check_batches.create(layers=("silver",))

    @property
    def run_ts(self) -> Column:
        return utc_timestamp(self.run_ts_text)

    # Layers ------------------------------------------------------------------

    def bronze(self, load_date: str, inputs: LoadInputs) -> None:
        """Land the three raw sources of one load in partition ``load_date``."""
        equipment = conform_master(inputs.equipment).drop("delivery")
        sinks.publish(self.catalog, [
            sinks.Dataset(cat.BRONZE_EQUIPMENT, equipment, load_date),
            sinks.Dataset(cat.BRONZE_EQUIPMENT_SENSORS,
                          inputs.sensor_map.select("equipment_id", "sensor_id"), load_date),
            sinks.Dataset(cat.BRONZE_FAILURE_LOG, inputs.log_lines.select("value"), load_date),
        ], self.run_ts)

    def silver(self, load_date: str) -> None:
        """Upsert the dimension with the load's equipment, then replace its events.

        With batch checks on, the batch is profiled against the open versions
        and the profile recorded in ``silver_equipment_batch_checks`` first.
        """
        batch = self.catalog.scan(cat.BRONZE_EQUIPMENT, load_date)
        if not batch.isEmpty():
            dimension = self.catalog.scan(cat.SILVER_DIM_EQUIPMENT)
            if self.check_batches is not None:
                profile = quality.profile_batch(batch, scd2.current_versions(dimension))
                sinks.replace_partition(self.check_batches, cat.EQUIPMENT_BATCH_CHECKS, profile,
                                        load_date, self.run_ts)
            changes = scd2.change_set(scd2.incoming_rows(batch), dimension, load=_load(load_date))
            sinks.upsert(self.catalog, cat.SILVER_DIM_EQUIPMENT, changes)
        self.silver_events(load_date)

    def silver_events(self, load_date: str) -> None:
        """Replace the load's typed events with those of its bronze log lines."""
        lines = self.catalog.scan(cat.BRONZE_FAILURE_LOG, load_date)
        events = parse_failure_log(lines)
        sinks.replace_partition(self.catalog, cat.SILVER_FAILURE_EVENTS, events, load_date,
                                self.run_ts)

    def gold(self, load_date: str) -> None:
        """Aggregate the load's events into its daily failure mart partition.

        The events meet the versions that were open after this load, so running
        an old load again gives the rows it gave at first.
        """
        events = self.catalog.scan(cat.SILVER_FAILURE_EVENTS, load_date)
        sensor_map = self.catalog.scan(cat.BRONZE_EQUIPMENT_SENSORS, load_date)
        current = scd2.open_after_load(self.catalog.scan(cat.SILVER_DIM_EQUIPMENT), _load(load_date))
        mart = mart_ops.daily_failure_mart(events, sensor_map, current, years=None)
        sinks.replace_partition(self.catalog, cat.GOLD_FAILURE_MART, mart, load_date, self.run_ts)

    def rebuild_gold(self, loads: list[str], sensor_map: DataFrame | None = None,
                     event_sensor: Column | None = None) -> None:
        """Aggregate many loads' stored events again, each against its own versions, in one write.

        Uses each load's own sensor map unless ``sensor_map`` is given;
        ``event_sensor`` computes the sensor id that an event looks up there.
        """
        chosen = F.col("partition").isin(*loads)
        load = F.to_date("partition").alias("load_date")
        events = self.catalog.scan(cat.SILVER_FAILURE_EVENTS).where(chosen).select("*", load)
        if sensor_map is None:
            sensor_map = self.catalog.scan(cat.BRONZE_EQUIPMENT_SENSORS).where(chosen).select(
                "equipment_id", "sensor_id", load)
        mart = mart_ops.daily_failure_mart_per_load(
            events, sensor_map, self.catalog.scan(cat.SILVER_DIM_EQUIPMENT), event_sensor)
        sinks.replace_partitions(self.catalog, cat.GOLD_FAILURE_MART, mart, F.date_format("load_date", "yyyy-MM-dd"),
                                 self.run_ts, loads)

    def rebuild_dimension(self, since: str) -> None:
        """Derive the versions again that loads from ``since`` on opened or closed.

        They follow from the versions open before that load and all equipment
        rows landed since, so deliveries count in the order of their loads,
        whenever they arrived.
        """
        stored, first = self.catalog.scan(cat.SILVER_DIM_EQUIPMENT), _load(since)
        landed = (self.catalog.scan(cat.BRONZE_EQUIPMENT).where(F.col("partition") >= since)
                  .withColumn("delivery", F.to_date("partition")))
        opened = stored.where((F.col("opened_in") < first)
                              & (F.col("replaced_in").isNull() | (F.col("replaced_in") >= first)))
        settled = stored.where(F.col("replaced_in") < first)
        sinks.overwrite_versioned(self.catalog, cat.SILVER_DIM_EQUIPMENT,
                                  settled.unionByName(scd2.continue_replay(opened, landed)))

    def load_missed_equipment(self, load_date: str, equipment: DataFrame) -> list[str]:
        """Load equipment rows that arrived after later loads had run.

        ``equipment`` holds all rows that belong to ``load_date``.  They land in
        its partition, take their place in history, and the gold partitions that
        saw other names or groups than they do now are built again.  Returns these.
        """
        spec = cat.SILVER_DIM_EQUIPMENT
        before = self.catalog.version_path(spec, self.catalog.current_version(spec))
        sinks.replace_partition(self.catalog, cat.BRONZE_EQUIPMENT, conform_master(equipment).drop("delivery"),
                                load_date, self.run_ts)
        self.rebuild_dimension(load_date)
        seen = ["equipment_id", "name", "group_name", "opened_in", "replaced_in"]
        old = self.spark.read.schema(spec.schema).parquet(before).select(*seen)
        new = self.catalog.scan(spec).select(*seen)
        loads = [r.partition for r in self.catalog.scan(cat.SILVER_FAILURE_EVENTS)
                 .where(F.col("partition") >= load_date).select("partition").distinct().orderBy("partition").collect()]
        if not loads:
            return []
        spans = old.exceptAll(new).unionByName(new.exceptAll(old)).select("opened_in", "replaced_in").distinct()
        held = F.filter(F.array(*[F.lit(x) for x in loads]), lambda x: (F.col("opened_in") <= x.cast("date")) & (
            F.col("replaced_in").isNull() | (x.cast("date") < F.col("replaced_in"))))
        changed = sorted(r.load for r in spans.select(F.explode(held).alias("load")).distinct().collect())
        if changed:
            self.rebuild_gold(changed)
        return changed

    def correct_log(self, load_date: str, log_lines: DataFrame) -> DataFrame:
        """Load a past date's log again from corrected lines; returns the gold table.

        Replaces the date's lines, events and mart rows.  The equipment, the
        sensor map, the dimension and all other loads stay as they are.
        """
        sinks.replace_partition(self.catalog, cat.BRONZE_FAILURE_LOG, log_lines.select("value"),
                                load_date, self.run_ts)
        self.silver_events(load_date)
        self.gold(load_date)
        return self.catalog.scan(cat.GOLD_FAILURE_MART)

    # Whole loads ---------------------------------------------------------------

    def run(self, load_date: str, inputs: LoadInputs, stop_after: str | None = None) -> DataFrame:
        """Run bronze, silver and gold for one load; returns the gold partition.

        ``stop_after`` ends the run after the named step, as an interrupted
        run would; starting the same load again completes it.
        """
        if stop_after is not None and stop_after not in STEPS:
            raise ValueError(f"unknown step {stop_after!r}")
        self.bronze(load_date, inputs)
        if stop_after == "bronze":
            return self.catalog.scan(cat.GOLD_FAILURE_MART, load_date)
        self.silver(load_date)
        if stop_after == "silver":
            return self.catalog.scan(cat.GOLD_FAILURE_MART, load_date)
        self.gold(load_date)
        return self.catalog.scan(cat.GOLD_FAILURE_MART, load_date)

    def seed_dimension(self, versions: DataFrame) -> None:
        """Start the stored dimension from replayed history, which names each version's deliveries."""
        sinks.overwrite_versioned(self.catalog, cat.SILVER_DIM_EQUIPMENT, versions)


def _load(load_date: str) -> Column:
    return F.lit(load_date).cast("date")


def load_dates(log: DataFrame) -> list[dt.date]:
    """Distinct deliveries of the log, ascending (a small list: one per load)."""
    return [r.delivery for r in log.select("delivery").distinct().orderBy("delivery").collect()]


def equipment_for_load(feed: DataFrame, previous: dt.date | None, load_date: dt.date) -> DataFrame:
    """Equipment deliveries that apply at this load: after the previous load, up to this one."""
    rows = feed.where(F.col("delivery") <= F.lit(load_date))
    if previous is not None:
        rows = rows.where(F.col("delivery") > F.lit(previous))
    return rows


def replay_loads(runner: LoadRunner, feed: DataFrame, sensor_map: DataFrame, log: DataFrame,
                 stop_once: tuple[str, str] | None = None) -> DataFrame:
    """Run every load date in order from empty tables; returns the gold table.

    Equipment deliveries apply in the first load on or after their date.
    ``stop_once=(load_date, step)`` interrupts that load once after ``step``
    and then starts it again from the beginning, as a restarted job would.
    """
    previous = None
    for load_date in load_dates(log):
        inputs = LoadInputs(
            equipment=equipment_for_load(feed, previous, load_date),
            sensor_map=sensor_map,
            log_lines=log.where(F.col("delivery") == F.lit(load_date)),
        )
        if stop_once is not None and dt.date.fromisoformat(stop_once[0]) == load_date:
            runner.run(load_date.isoformat(), inputs, stop_after=stop_once[1])
        runner.run(load_date.isoformat(), inputs)
        previous = load_date
    return runner.catalog.scan(cat.GOLD_FAILURE_MART)


def backfill_loads(runner: LoadRunner, feed: DataFrame, sensor_map: DataFrame,
                   log: DataFrame, after: dt.date | None = None,
                   up_to: dt.date | None = None) -> DataFrame:
    """Build many loads' partitions in one pass each, as running them in order would.

    The set-based way to rebuild history: each layer table is written once,
    with every selected load partition replaced together, instead of one small
    job per load and table.  ``after`` / ``up_to`` select the loads (exclusive
    / inclusive); the stored dimension is continued from the versions
    open before the first of them, so a backfill can follow or repeat loads.  Equipment deliveries belong
    to the first load on or after their date (a mapping as long as the list
    of deliveries, so it is broadcast); each load's gold rows meet the version
    that was open when that load ran.  Returns the whole gold table.
    """
    spark, catalog, run_ts = runner.spark, runner.catalog, runner.run_ts
    every = load_dates(log)
    loads = [load for load in every if (after is None or load > after)
             and (up_to is None or load <= up_to)]
    if not loads:
        return catalog.scan(cat.GOLD_FAILURE_MART)
    deliveries = sorted(r.delivery for r in feed.select("delivery").distinct().collect())
    pairs = [(d, next((load for load in every if load >= d), None)) for d in deliveries]
    applies_at = spark.createDataFrame([p for p in pairs if p[1] in loads],
                                       "delivery date, load_date date")
    equipment = conform_master(feed).join(F.broadcast(applies_at), "delivery")
    load_text = F.date_format("load_date", "yyyy-MM-dd")

    names = [load.isoformat() for load in loads]
    sinks.replace_partitions(catalog, cat.BRONZE_EQUIPMENT, equipment, load_text, run_ts, names)
    # Every load lands the whole map; the load dates are a literal list, so
    # the copies come from a generator, not a join.
    every_load = F.explode(F.array(*[F.lit(name) for name in names]))
    sinks.replace_partitions(catalog, cat.BRONZE_EQUIPMENT_SENSORS,
                             sensor_map.select("equipment_id", "sensor_id", every_load.alias("load")),
                             F.col("load"), run_ts, names)
    in_range = F.col("delivery") >= F.lit(loads[0])
    in_range = in_range & (F.col("delivery") <= F.lit(loads[-1]))
    lines = log.where(in_range).withColumn("load_date", F.col("delivery"))
    sinks.replace_partitions(catalog, cat.BRONZE_FAILURE_LOG, lines.select("value", "load_date"),
                             load_text, run_ts, names)
    if runner.check_batches is not None:
        landed = catalog.scan(cat.BRONZE_EQUIPMENT).select(
            "equipment_id", "name", "group_name", F.col("updated_at_dt").alias("extracted_at"),
            F.to_date("partition").alias("delivery"))
        checks = quality.profile_equipment_batches(landed).where(F.col("delivery") >= F.lit(loads[0]))
        sinks.replace_partitions(runner.check_batches, cat.EQUIPMENT_BATCH_CHECKS, checks,
                                 F.date_format("delivery", "yyyy-MM-dd"), run_ts)
    runner.rebuild_dimension(names[0])
    events = parse_failure_log(lines, keep=("load_date",))
    sinks.replace_partitions(catalog, cat.SILVER_FAILURE_EVENTS, events, load_text, run_ts, names)

    stored_events = (catalog.scan(cat.SILVER_FAILURE_EVENTS).where(F.col("partition").isin(*names))
                     .withColumn("load_date", F.to_date("partition")))
    mart = mart_ops.daily_failure_mart_per_load(stored_events, sensor_map, catalog.scan(cat.SILVER_DIM_EQUIPMENT))
    sinks.replace_partitions(catalog, cat.GOLD_FAILURE_MART, mart, load_text, run_ts, names)
    return catalog.scan(cat.GOLD_FAILURE_MART)


def restart_sequence(runner: LoadRunner, feed: DataFrame, sensor_map: DataFrame, log: DataFrame,
                     stopped: dt.date, step: str = "silver") -> DataFrame:
    """Loads before ``stopped`` backfilled, that load stopped after ``step`` and
    started again from its beginning, then the later loads backfilled."""
    backfill_loads(runner, feed, sensor_map, log, up_to=stopped - dt.timedelta(days=1))
    previous = max((load for load in load_dates(log) if load < stopped), default=None)
    inputs = LoadInputs(equipment=equipment_for_load(feed, previous, stopped),
                        sensor_map=sensor_map,
                        log_lines=log.where(F.col("delivery") == F.lit(stopped)))
    runner.run(stopped.isoformat(), inputs, stop_after=step)
    runner.run(stopped.isoformat(), inputs)
    return backfill_loads(runner, feed, sensor_map, log, after=stopped)
