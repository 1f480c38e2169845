"""Readers for the three input tables of the workload, kept as Parquet.

``equipment_feed`` holds the equipment master exports (one delivery per
quarter), ``sensor_map`` the sensor-to-equipment map as text, and
``failure_log`` one row per raw log line with its file, line number and
monthly delivery.  Each reader selects its columns by name, so a scan reads
only those columns, and an optional delivery filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EQUIPMENT_FEED = "equipment_feed"
SENSOR_MAP = "sensor_map"
FAILURE_LOG = "failure_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def delivery_is(day: str | dt.date) -> Column:
    return F.col("delivery") == F.lit(as_date(day))


def read_equipment_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment export rows: equipment_id, name, group_name, extracted_at, delivery."""
    return spark.read.parquet(table_path(folder, EQUIPMENT_FEED)).select(
        "equipment_id", "name", "group_name", "extracted_at", "delivery")


def read_sensor_map(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor map rows, both columns text exactly as given."""
    return spark.read.parquet(table_path(folder, SENSOR_MAP)).select("equipment_id", "sensor_id")


def read_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: file_name, line_no, value, delivery."""
    return spark.read.parquet(table_path(folder, FAILURE_LOG)).select(
        "file_name", "line_no", "value", "delivery")


def equipment_delivery(feed: DataFrame, day: str | dt.date) -> DataFrame:
    """The export rows of one delivery, repeated rows kept."""
    return feed.where(delivery_is(day))


def log_delivery(log: DataFrame, day: str | dt.date) -> DataFrame:
    """The log lines of one delivery, repeated lines kept."""
    return log.where(delivery_is(day))


def conform_master(feed: DataFrame) -> DataFrame:
    """Equipment rows for bronze: key as decimal text, export time as update time."""
    columns = [
        F.col("equipment_id").cast("string").alias("equipment_id"),
        F.col("name"),
        F.col("group_name"),
        F.col("extracted_at").alias("updated_at_dt"),
    ]
    if "delivery" in feed.columns:
        columns.append(F.col("delivery"))
    return feed.select(*columns)


def add_audit_columns(df: DataFrame, run_ts: Column, partition: str) -> DataFrame:
    """Add or overwrite ``etl_inserted`` and ``partition`` before a write."""
    return df.withColumns({
        "etl_inserted": run_ts.cast("timestamp"),
        "partition": F.lit(str(partition)),
    })
