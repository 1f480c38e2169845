"""Named jobs over a folder holding the three input tables.

Each function takes a session and the folder that holds ``equipment_feed``,
``sensor_map`` and ``failure_log`` as Parquet, and returns a lazy DataFrame.
They bind the generic operators to the workload's tables and defaults; all
work happens on Spark when the result is written or collected.

Defaults follow the workload: the mart keeps 2019 by default, the SCD2
single-delivery jobs apply the 2021-10-01 delivery on top of the history
before it, and the as-of dimension is taken at 2020-07-01 00:00:00 UTC.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import logparse
from faultline.functions.keys import day_bucket, surrogate_key, utc_timestamp
from faultline.operators import mart as mart_ops
from faultline.operators import outlook, quality, reliability, reports, scd2
from faultline.session import pin_utc
from faultline.sources import tables

DEFAULT_YEARS = (2019,)
DEFAULT_DELIVERY = "2021-10-01"
DEFAULT_AS_OF = "2020-07-01 00:00:00"
DEFAULT_FORECAST = "2021-10-01"
DEFAULT_LOAD = "2019-04-01"
DEFAULT_RUN_TS = "2024-01-01 00:00:00"
LINE_KEYS = ("file_name", "line_no")


# Inputs -------------------------------------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_failure_log(pin_utc(spark), folder)


def _conformed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.conform_master(tables.read_equipment_feed(pin_utc(spark), folder))


def parsed_lines(spark: SparkSession, folder: str, keep: Iterable[str] = LINE_KEYS) -> DataFrame:
    return logparse.parse_failure_log(_log(spark, folder), keep=tuple(keep))


def current_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.current_from_feed(_conformed_feed(spark, folder))


def _enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    events = mart_ops.with_event_day(parsed_lines(spark, folder))
    return mart_ops.enrich_events(events, tables.read_sensor_map(spark, folder), current_dimension(spark, folder))


def mart_all(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart over every line (no year filter)."""
    return mart_ops.daily_failure_mart(
        parsed_lines(spark, folder, keep=()), tables.read_sensor_map(spark, folder),
        current_dimension(spark, folder), years=None)


# Log parsing --------------------------------------------------------------

def parse_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events, one per log line: time, level, sensor, temperature, vibration."""
    return parsed_lines(spark, folder, keep=())


def split_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    return logparse.split_fields(_log(spark, folder), keep=LINE_KEYS)


def clean_log_time_text(spark: SparkSession, folder: str) -> DataFrame:
    parts = logparse.split_line(F.col("value"))
    return _log(spark, folder).select(
        *LINE_KEYS,
        logparse.clean_time_text(logparse.field(parts, logparse.TIME_FIELD)).alias("time_text"))


def parse_log_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select(*LINE_KEYS, "created_at_dt")


def extract_log_sensor_id(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select(*LINE_KEYS, "sensor_id")


def replace_log_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    parts = logparse.split_line(F.col("value"))
    return _log(spark, folder).select(
        *LINE_KEYS,
        logparse.measure_text(logparse.field(parts, logparse.TEMPERATURE_FIELD),
                              logparse.TEMPERATURE_LABELS).alias("temperature_text"),
        logparse.measure_text(logparse.field(parts, logparse.VIBRATION_FIELD),
                              logparse.VIBRATION_LABELS).alias("vibration_text"))


def parse_log_measures(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select(*LINE_KEYS, "temperature", "vibration")


def log_event_day(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select(
        *LINE_KEYS, day_bucket(F.col("created_at_dt")).alias("created_at_dt"))


def events_in_years(spark: SparkSession, folder: str,
                    years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    return mart_ops.filter_years(parsed_lines(spark, folder), years)


# Equipment master and dimension -------------------------------------------

def conform_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return _conformed_feed(spark, folder)


def equipment_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    feed = _conformed_feed(spark, folder)
    return feed.select("equipment_id", "updated_at_dt",
                       surrogate_key(F.col("equipment_id"), F.col("updated_at_dt"))
                       .alias("equipment_sk"))


def sensor_map_with_audit(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                          partition: str = DEFAULT_LOAD) -> DataFrame:
    return tables.add_audit_columns(tables.read_sensor_map(pin_utc(spark), folder),
                                    utc_timestamp(run_ts), partition)


def replay_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The equipment dimension after every delivery, applied in date order."""
    return scd2.replay_deliveries(_conformed_feed(spark, folder))


def replay_dimension_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.replay_changed_only(_conformed_feed(spark, folder))


def current_equipment_versions(spark: SparkSession, folder: str) -> DataFrame:
    return current_dimension(spark, folder)


def _delivery_changes(spark: SparkSession, folder: str, delivery: str) -> DataFrame:
    feed = _conformed_feed(spark, folder)
    stored = scd2.replay_deliveries(feed, before=delivery)
    batch = feed.where(tables.delivery_is(delivery))
    return scd2.change_set(scd2.incoming_rows(batch), stored)


def scd2_new_keys(spark: SparkSession, folder: str, delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    return scd2.changes_of_kind(_delivery_changes(spark, folder, delivery), scd2.CHANGE_NEW_KEY)


def scd2_new_versions(spark: SparkSession, folder: str,
                      delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    return scd2.changes_of_kind(_delivery_changes(spark, folder, delivery),
                                scd2.CHANGE_NEW_VERSION)


def scd2_closed_versions(spark: SparkSession, folder: str,
                         delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    return scd2.changes_of_kind(_delivery_changes(spark, folder, delivery), scd2.CHANGE_CLOSED)


def scd2_changes(spark: SparkSession, folder: str, delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    return _delivery_changes(spark, folder, delivery).drop("change")


def apply_equipment_delivery(spark: SparkSession, folder: str,
                             delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    """The stored dimension (history before the delivery) with one delivery applied."""
    feed = _conformed_feed(spark, folder)
    stored = scd2.replay_deliveries(feed, before=delivery)
    return scd2.apply_delivery(stored, feed.where(tables.delivery_is(delivery)))


def dimension_as_of(spark: SparkSession, folder: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    return scd2.as_of(replay_dimension(spark, folder), utc_timestamp(instant))


def report_group_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every move of an equipment between groups, over its whole history."""
    return scd2.group_moves(replay_dimension(spark, folder))


def dimension_history_check(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.check_history(replay_dimension(spark, folder))


def equipment_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_equipment_batches(tables.read_equipment_feed(pin_utc(spark), folder))


# Mart and enrichment ------------------------------------------------------

def sensor_bridge(spark: SparkSession, folder: str) -> DataFrame:
    events = mart_ops.with_event_day(parsed_lines(spark, folder))
    return mart_ops.bridge_events(events, tables.read_sensor_map(spark, folder)).select(
        *LINE_KEYS, "log_level", "sensor_id", "temperature", "vibration", "created_at_dt",
        "equipment_id")


def current_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched_events(spark, folder).select(
        *LINE_KEYS, "log_level", "sensor_id", "temperature", "vibration", "created_at_dt",
        "equipment_id", "equipment_name", "group_name", "equipment_sk")


def daily_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The daily failure mart over every line, NULL days kept."""
    return mart_all(spark, folder)


def failure_mart(spark: SparkSession, folder: str,
                 years: Iterable[int] | None = DEFAULT_YEARS) -> DataFrame:
    """Flagship: events of the chosen years, mapped and aggregated per day."""
    return mart_ops.daily_failure_mart(
        parsed_lines(spark, folder, keep=()), tables.read_sensor_map(spark, folder),
        current_dimension(spark, folder), years=years)


def daily_failures_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return mart_ops.daily_failure_mart_as_of(
        parsed_lines(spark, folder, keep=()), tables.read_sensor_map(spark, folder),
        replay_dimension(spark, folder))


# Reports ------------------------------------------------------------------

def report_failures_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failures_by_level(mart_all(spark, folder))


def report_failures_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failures_by_equipment(mart_all(spark, folder))


def report_group_avg_failures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_avg_failures(mart_all(spark, folder))


def report_group_total_failures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_total_failures(mart_all(spark, folder))


def report_group_failures_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_failures_per_sensor(mart_all(spark, folder))


def report_top_sensors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_sensors(mart_all(spark, folder), k)


def report_rank_sensors(spark: SparkSession, folder: str, level: str = "ERROR") -> DataFrame:
    return reports.rank_sensors(mart_all(spark, folder), level)


def report_failures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failures_by_group_month(mart_all(spark, folder))


def report_sensor_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_failure_streaks(mart_all(spark, folder))


def report_time_between_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest time between failures per equipment, those without failures included."""
    return reliability.time_between_failures(parsed_lines(spark, folder, keep=()),
                                             tables.read_sensor_map(spark, folder),
                                             current_dimension(spark, folder))


def report_warning_lead(spark: SparkSession, folder: str) -> DataFrame:
    """How many errors a warning announced, and how far ahead, per equipment group."""
    return reliability.warning_lead(parsed_lines(spark, folder, keep=()),
                                    tables.read_sensor_map(spark, folder),
                                    current_dimension(spark, folder))


def report_failure_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an equipment failed far more often than in the four weeks before."""
    return outlook.failure_spikes(mart_all(spark, folder))


def forecast_failures(spark: SparkSession, folder: str, first_month: str = DEFAULT_FORECAST) -> DataFrame:
    """Expected failures of every equipment for three months, beside what happened."""
    return outlook.forecast_failures(mart_all(spark, folder), current_dimension(spark, folder),
                                     tables.as_date(first_month))


def report_unmapped_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmapped_sensors(parsed_lines(spark, folder, keep=()),
                                    tables.read_sensor_map(spark, folder))


def report_unknown_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_equipment(parsed_lines(spark, folder, keep=()),
                                     tables.read_sensor_map(spark, folder),
                                     current_dimension(spark, folder))


def reconcile_mart_totals(spark: SparkSession, folder: str) -> DataFrame:
    events = parsed_lines(spark, folder, keep=())
    return reports.reconcile_totals(
        pin_utc(spark), _log(spark, folder), events, tables.read_sensor_map(spark, folder),
        mart_all(spark, folder))


def approx_sensors_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_group_failures_per_sensor(mart_all(spark, folder))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.measure_quantiles(_enriched_events(spark, folder))


def approx_top_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_hitter_sensors(mart_all(spark, folder))


# Quality checks -----------------------------------------------------------

def failure_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be a complete failure event, with the first failing check."""
    log = _log(spark, folder)
    parsed = logparse.parse_failure_log(log, keep=("file_name", "line_no", "delivery", "value"))
    return quality.quarantined_lines(quality.check_lines(parsed)).select(
        "file_name", "line_no", "delivery", "value", "reason")


def sensor_map_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_sensor_map(tables.read_sensor_map(pin_utc(spark), folder),
                                      tables.read_equipment_feed(spark, folder))
