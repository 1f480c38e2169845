"""Declared schemas of the raw sources and of the six layer tables.

Every stored table carries the audit columns ``etl_inserted`` and
``partition`` (the load date as text) except the equipment dimension, which
is one unpartitioned table of versions.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MEASURE = DecimalType(18, 2)

AUDIT_FIELDS = [
    StructField("etl_inserted", TimestampType()),
    StructField("partition", StringType()),
]

# Raw sources as the load jobs receive them.
EQUIPMENT_EXPORT = StructType([
    StructField("equipment_id", LongType()),
    StructField("name", StringType()),
    StructField("group_name", StringType()),
    StructField("extracted_at", TimestampType()),
])

SENSOR_MAP = StructType([
    StructField("equipment_id", StringType()),
    StructField("sensor_id", StringType()),
])

LOG_LINE = StructType([StructField("value", StringType())])

FAILURE_LOG_TABLE = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
    StructField("delivery", DateType()),
])

# Layer tables.
BRONZE_EQUIPMENT = StructType([
    StructField("equipment_id", StringType()),
    StructField("name", StringType()),
    StructField("group_name", StringType()),
    StructField("updated_at_dt", TimestampType()),
    *AUDIT_FIELDS,
])

BRONZE_EQUIPMENT_SENSORS = StructType([*SENSOR_MAP.fields, *AUDIT_FIELDS])

BRONZE_FAILURE_LOG = StructType([*LOG_LINE.fields, *AUDIT_FIELDS])

DIM_EQUIPMENT = StructType([
    StructField("equipment_sk", StringType()),
    StructField("equipment_id", StringType()),
    StructField("name", StringType()),
    StructField("group_name", StringType()),
    StructField("updated_at_dt", TimestampType()),
    StructField("current", BooleanType()),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
])

# The stored dimension also names the loads that opened and replaced each version.
STORED_DIM_EQUIPMENT = StructType([
    *DIM_EQUIPMENT.fields,
    StructField("opened_in", DateType()),
    StructField("replaced_in", DateType()),
])

FAILURE_EVENTS = StructType([
    StructField("created_at_dt", TimestampType()),
    StructField("log_level", StringType()),
    StructField("sensor_id", StringType()),
    StructField("temperature", MEASURE),
    StructField("vibration", MEASURE),
])

SILVER_FAILURE_EVENTS = StructType([*FAILURE_EVENTS.fields, *AUDIT_FIELDS])

FAILURE_MART = StructType([
    StructField("equipment_id", StringType()),
    StructField("equipment_name", StringType()),
    StructField("group_name", StringType()),
    StructField("sensor_id", StringType()),
    StructField("log_level", StringType()),
    StructField("created_at_dt", DateType()),
    StructField("count", IntegerType()),
    StructField("avg_temperature", MEASURE),
    StructField("avg_vibration", MEASURE),
])

GOLD_FAILURE_MART = StructType([*FAILURE_MART.fields, *AUDIT_FIELDS])

DIM_COLUMNS = [f.name for f in DIM_EQUIPMENT.fields]
MART_KEYS = ["equipment_id", "equipment_name", "group_name", "sensor_id", "log_level",
             "created_at_dt"]
MART_COLUMNS = [f.name for f in FAILURE_MART.fields]


def ddl(schema: StructType, skip: tuple[str, ...] = ()) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if f.name not in skip)
