"""Log line parsing on hand-built lines, odd ones included."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest

from faultline.functions.logparse import parse_failure_log, split_fields

T = "\t"


def line(time="[2019-03-7 4:5:6]", level="ERROR", sensor="sensor[1234]:",
         temperature="311.29, vibration", vibration="-12.50)"):
    return T.join([time, level, sensor, "(temperature", temperature, vibration])


def parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    return [r.asDict() for r in parse_failure_log(df, keep=("id",)).orderBy("id").collect()]


def test_well_formed_line(spark):
    (row,) = parse(spark, [line()])
    assert row["created_at_dt"] == dt.datetime(2019, 3, 7, 4, 5, 6)
    assert row["log_level"] == "ERROR"
    assert row["sensor_id"] == "1234"
    assert row["temperature"] == Decimal("311.29")
    assert row["vibration"] == Decimal("-12.50")


@pytest.mark.parametrize("text, expected", [
    ("[2020-11-23 14:35:46]", dt.datetime(2020, 11, 23, 14, 35, 46)),
    ("[2019-03-7 4:5:6]", dt.datetime(2019, 3, 7, 4, 5, 6)),
    ("[2019/06/21]", dt.datetime(2019, 6, 21)),
    ("[2019-03-07 4:5]", None),
    ("[2019-02-30]", None),
    ("[2019-13-01 1:1:1]", None),
    ("[2019-01-01 24:0:0]", None),
    ("[n/a]", None),
    ("[]", None),
    ("[ 2019-01-01]", None),
    ("[2019-01-01] ", None),
    ("[20190-01-01 1:1:1]", None),
    ("[2019-001-01]", None),
    ("[2019-01-01]\n", None),
    ("[2019-01-01 1:1:1.5]", None),
    ("[2019-01-01T1:1:1]", None),
    ("[0000-01-01 23:59:60]", None),
])
def test_times(spark, text, expected):
    (row,) = parse(spark, [line(time=text)])
    assert row["created_at_dt"] == expected


@pytest.mark.parametrize("temperature, vibration, t, v", [
    ("err, vibration", "err)", Decimal("0.00"), Decimal("0.00")),
    ("1.505, vibration", "1.505)", Decimal("1.51"), Decimal("1.51")),
    ("-1.505, vibration", "-1.504)", Decimal("-1.51"), Decimal("-1.50")),
    ("0, vibration", "7)", Decimal("0.00"), Decimal("7.00")),
    ("1e3, vibration", "abc)", None, None),
    (" 5.5 , vibration", "6.25)  ", Decimal("5.50"), Decimal("6.25")),
    ("ERR, vibration", "Err)", None, None),
    (", vibration", ")", None, None),
])
def test_measures(spark, temperature, vibration, t, v):
    (row,) = parse(spark, [line(temperature=temperature, vibration=vibration)])
    assert (row["temperature"], row["vibration"]) == (t, v)


def test_fused_records_give_null_vibration(spark):
    fused = line(vibration="1.25)[2019-03-7 4:5:6]") + T + "ERROR"
    (row,) = parse(spark, [fused])
    assert row["vibration"] is None and row["temperature"] == Decimal("311.29")


def test_truncated_blank_and_sensor_without_digits(spark):
    truncated = T.join(["[2019-03-7 4:5:6]", "WARNING", "sensor[007]:"])
    rows = parse(spark, [truncated, "", "   ", line(sensor="sensor[]:")])
    assert rows[0]["sensor_id"] == "007" and rows[0]["temperature"] is None
    assert rows[0]["vibration"] is None and rows[0]["log_level"] == "WARNING"
    assert all(rows[1][k] is None for k in ("created_at_dt", "log_level", "sensor_id",
                                             "temperature", "vibration"))
    assert rows[2]["created_at_dt"] is None and rows[2]["sensor_id"] is None
    assert rows[3]["sensor_id"] == ""


def test_repeated_lines_stay_repeated(spark):
    rows = parse(spark, [line(), line()])
    assert len(rows) == 2 and rows[0]["temperature"] == rows[1]["temperature"]


def test_split_fields_keeps_text_and_ignores_extra_fields(spark):
    value = line() + T + "dump" + T + "more"
    df = spark.createDataFrame([(value,), ("",)], "value string")
    first, empty = split_fields(df).collect()
    assert first.raw_time == "[2019-03-7 4:5:6]" and first.raw_vibration == "-12.50)"
    assert empty.raw_time == "" and empty.log_level is None and empty.raw_vibration is None


def test_a_filter_on_the_time_splits_a_line_once(spark):
    timed = parse_failure_log(spark.createDataFrame([(line(),), ("",)], "value string")).where("created_at_dt IS NOT NULL")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        timed.explain("extended")
    optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    (condition,) = [text for text in optimized.splitlines() if "Filter" in text]
    assert condition.count("split(") == 1
    assert timed.count() == 1
