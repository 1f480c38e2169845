"""Turn raw failure log lines into typed events with native column expressions.

A well-formed line has six tab-separated fields::

    [2019-03-7 4:5:6]  ERROR  sensor[1234]:  (temperature  311.29, vibration  -12.50)

Fields 0, 1, 2, 4 and 5 carry the time, level, sensor, temperature and
vibration; field 3 is a label.  Every step below is a built-in expression, so
the whole parse is a shuffle-free chain of projections in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\t"

# Indexes of the fields that are kept: time, level, sensor, temperature, vibration.
TIME_FIELD, LEVEL_FIELD, SENSOR_FIELD, TEMPERATURE_FIELD, VIBRATION_FIELD = 0, 1, 2, 4, 5

# Accepted time layouts, tried in order; the first that reads the whole text wins.
# Each pairs a shape check with the Spark datetime pattern that reads the text, or
# None where a cast reads it.  The cast is faster than a pattern and takes a full time
# or a bare date (read as midnight), but other layouts too, so the shape holds it to
# a 4-digit year and one or two digits for every other part.
TIME_FORMATS: tuple[tuple[str, str | None], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z", None),
)

# Label text removed from the measure fields: the word after the temperature
# and the comma before it, and the closing parenthesis after the vibration.
TEMPERATURE_LABELS = ("vibration", ",")
VIBRATION_LABELS = (")",)

# White space trimmed around a measure: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

# A sensor that failed to read writes this token instead of a number; it counts as 0.
MEASURE_SENTINEL = "err"
SENTINEL_VALUE = "0"

# Text accepted as a measure: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
MEASURE_TYPE = "decimal(18,2)"

def split_line(value: Column) -> Column:
    """All tab-separated fields of a line; a line without tabs is one field."""
    return F.split(value, FIELD_SEPARATOR)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def clean_time_text(raw_time: Column) -> Column:
    """Remove square brackets and turn slashes into dashes; nothing else changes."""
    return F.translate(raw_time, "/[]", "-")


def parse_event_time(time_text: Column,
                     formats: Sequence[tuple[str, str | None]] = TIME_FORMATS) -> Column:
    """Read cleaned time text as a UTC timestamp, or NULL.

    The text must match a layout as a whole: a damaged time, extra text or
    surrounding spaces give NULL, and so do impossible dates such as
    February 30 or hour 24.  The text is named once per layout, so that a
    filter on the time, which Spark moves ahead of the parse, splits a line once.
    """
    return F.coalesce(*[
        whole.try_cast("timestamp") if pattern is None else F.try_to_timestamp(whole, F.lit(pattern))
        for whole, pattern in ((F.regexp_extract(time_text, shape, 0), pattern) for shape, pattern in formats)
    ])


def extract_sensor_id(raw_sensor: Column) -> Column:
    """Keep only the ASCII digits of the sensor field, as text; '' when none."""
    return F.regexp_replace(raw_sensor, "[^0-9]", "")


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line ends)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def remove_labels(raw: Column, labels: Sequence[str]) -> Column:
    """Delete every occurrence of each label text (plain text, not patterns)."""
    for label in labels:
        raw = F.replace(raw, F.lit(label), F.lit(""))
    return raw


def replace_sentinel(text: Column, sentinel: str = MEASURE_SENTINEL,
                     replacement: str | None = SENTINEL_VALUE) -> Column:
    """Replace the exact sentinel token; a NULL replacement drops the reading."""
    return F.when(text == sentinel, F.lit(replacement).cast("string")).otherwise(text)


def measure_text(raw: Column, labels: Sequence[str]) -> Column:
    """Measure field without its labels, trimmed, with the sentinel replaced."""
    return replace_sentinel(trim_white_space(remove_labels(raw, labels)))


def parse_measure(text: Column) -> Column:
    """Decimal with two places, rounded half away from zero; other text is NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MEASURE_TYPE))


def split_fields(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Fields 0, 1, 2, 4 and 5 of each line as raw text."""
    parts = split_line(F.col(value))
    return lines.select(
        *keep,
        field(parts, TIME_FIELD).alias("raw_time"),
        field(parts, LEVEL_FIELD).alias("log_level"),
        field(parts, SENSOR_FIELD).alias("raw_sensor"),
        field(parts, TEMPERATURE_FIELD).alias("raw_temperature"),
        field(parts, VIBRATION_FIELD).alias("raw_vibration"),
    )


def event_columns(value: Column) -> list[Column]:
    """The five typed event columns of one raw line, as single expressions.

    Suited to a projection that is not re-used; :func:`parse_failure_log`
    stages the same steps so that every intermediate text is computed once.
    """
    parts = split_line(value)
    return [
        parse_event_time(clean_time_text(field(parts, TIME_FIELD))).alias("created_at_dt"),
        field(parts, LEVEL_FIELD).alias("log_level"),
        extract_sensor_id(field(parts, SENSOR_FIELD)).alias("sensor_id"),
        parse_measure(measure_text(field(parts, TEMPERATURE_FIELD), TEMPERATURE_LABELS))
        .alias("temperature"),
        parse_measure(measure_text(field(parts, VIBRATION_FIELD), VIBRATION_LABELS))
        .alias("vibration"),
    ]


def parse_failure_log(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One typed event per line; nothing is dropped, merged or deduplicated.

    ``keep`` names input columns (such as ``file_name`` and ``line_no``) to
    carry through in front of the event columns.  The parse runs as four
    stacked projections (split, cleaned texts, sentinel, typed values); each text is
    referenced more than once by the next step, so the optimizer keeps the
    stages apart instead of inlining and re-evaluating the regular
    expressions per reference.
    """
    keep = tuple(keep)
    parts = lines.select(*keep, split_line(F.col(value)).alias("_parts"))
    texts = parts.select(
        *keep,
        clean_time_text(field(F.col("_parts"), TIME_FIELD)).alias("_time_text"),
        field(F.col("_parts"), LEVEL_FIELD).alias("log_level"),
        extract_sensor_id(field(F.col("_parts"), SENSOR_FIELD)).alias("sensor_id"),
        trim_white_space(remove_labels(field(F.col("_parts"), TEMPERATURE_FIELD),
                                       TEMPERATURE_LABELS)).alias("_temperature_text"),
        trim_white_space(remove_labels(field(F.col("_parts"), VIBRATION_FIELD),
                                       VIBRATION_LABELS)).alias("_vibration_text"),
    )
    measures = texts.select(
        *keep, "_time_text", "log_level", "sensor_id",
        replace_sentinel(F.col("_temperature_text")).alias("_temperature_text"),
        replace_sentinel(F.col("_vibration_text")).alias("_vibration_text"),
    )
    return measures.select(
        *keep,
        parse_event_time(F.col("_time_text")).alias("created_at_dt"),
        "log_level", "sensor_id",
        parse_measure(F.col("_temperature_text")).alias("temperature"),
        parse_measure(F.col("_vibration_text")).alias("vibration"),
    )
