"""Readers for the raw files the load receives: JSON, CSV and text.

* The equipment master export is multi-line JSON (each file one document,
  an array of objects or one object), read with its declared schema, so no
  inference pass runs and fields outside the schema are dropped.
* The sensor map is CSV with a header; every column is text, selected by
  name.  Values are kept as given: no trimming, leading zeros stay, and an
  empty quoted field stays an empty string while an empty unquoted field is
  NULL.  A stray header row among the data stays a data row.
* The failure log is plain text, one row per line; ``\\n``, ``\\r\\n`` and
  ``\\r`` all end a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.schemas import EQUIPMENT_EXPORT
from faultline.session import pin_utc

# Timestamps in the export are ISO-8601 with fraction and zone offset.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_equipment_json(spark: SparkSession, path: str,
                        timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> DataFrame:
    """Equipment export rows with the declared schema."""
    return (pin_utc(spark).read.schema(EQUIPMENT_EXPORT)
            .option("multiLine", "true")
            .option("timestampFormat", timestamp_format)
            .json(path)
            .select(*EQUIPMENT_EXPORT.fieldNames()))


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sensor map rows as text, columns selected by header name."""
    return (spark.read.option("header", "true")
            .option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", "")
            .option("nullValue", None)
            .csv(path)
            .select("equipment_id", "sensor_id"))


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines, one row per line, unchanged."""
    return spark.read.text(path).select("value")
