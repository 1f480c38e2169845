"""Rendering events as log lines and parsing them back is exact."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.functions.logparse import parse_failure_log

T = "\t"

events = st.tuples(
    st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31),
                 ).map(lambda t: t.replace(microsecond=0)),
    st.booleans(),                                   # pad the time parts or not
    st.booleans(),                                   # date only, with slashes
    st.sampled_from(["ERROR", "WARNING"]),
    st.integers(min_value=0, max_value=10 ** 9).map(str),
    st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=2),
    st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=2),
)


def render(ts, padded, date_only, level, sensor, temperature, vibration):
    if date_only:
        time = f"[{ts.year:04d}/{ts.month:02d}/{ts.day:02d}]"
    elif padded:
        time = f"[{ts:%Y-%m-%d %H:%M:%S}]"
    else:
        time = f"[{ts.year:04d}-{ts.month}-{ts.day} {ts.hour}:{ts.minute}:{ts.second}]"
    return T.join([time, level, f"sensor[{sensor}]:", "(temperature",
                   f"{temperature}, vibration", f"{vibration})"])


@settings(max_examples=30, deadline=None)
@given(st.lists(events, min_size=1, max_size=40))
def test_render_then_parse_is_exact(spark, rows):
    lines = spark.createDataFrame([(i, render(*r)) for i, r in enumerate(rows)],
                                  "id int, value string")
    parsed = {r.id: r for r in parse_failure_log(lines, keep=("id",)).collect()}
    for i, (ts, padded, date_only, level, sensor, temperature, vibration) in enumerate(rows):
        got = parsed[i]
        expected_time = dt.datetime(ts.year, ts.month, ts.day) if date_only else ts
        assert got.created_at_dt == expected_time
        assert (got.log_level, got.sensor_id) == (level, sensor)
        assert got.temperature == temperature and got.vibration == vibration
