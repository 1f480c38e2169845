"""Surrogate keys, day buckets, year filters and exact decimal means."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open version's validity interval.
OPEN_VALID_TO = "2099-01-01 12:00:00"


def open_valid_to() -> Column:
    """The ``valid_to`` instant of an open (current) version, in UTC."""
    return F.expr(f"TIMESTAMP'{OPEN_VALID_TO}Z'")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read in UTC, whatever the session zone."""
    return F.expr(f"TIMESTAMP'{text}Z'")


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros (UTC session)."""
    return ts.cast("string")


def surrogate_key(business_key: Column, ts: Column) -> Column:
    """Lower-case hex MD5 of the key text followed directly by the time text.

    NULL when either part is NULL; equal (key, time) pairs give equal keys.
    """
    return F.md5(F.concat(business_key.cast("string"), timestamp_text(ts)))


def day_bucket(ts: Column) -> Column:
    """Calendar day of a timestamp in the session zone (UTC)."""
    return F.to_date(ts)


def year_ranges(ts: Column, years: Iterable[int] | None) -> Column:
    """True when ``ts`` falls in one of ``years``; NULL times never match.

    Written as OR-ed half-open time ranges rather than ``year(ts) IN (...)``
    so that the predicate can be pushed into a Parquet scan of a stored column.
    ``years=None`` keeps every event that has a time.
    """
    if years is None:
        return ts.isNotNull()
    chosen = sorted({int(y) for y in years})
    if not chosen:
        return F.lit(False)
    condition = None
    for year in chosen:
        term = (ts >= utc_timestamp(f"{year:04d}-01-01 00:00:00")) & (
            ts < utc_timestamp(f"{year + 1:04d}-01-01 00:00:00"))
        condition = term if condition is None else condition | term
    return condition


def in_years(ts: Column, years: Iterable[int] | None) -> Column:
    """True when ``ts`` falls in one of ``years``; NULL times never match.

    References ``ts`` once.  Use it on computed times (such as a parsed log
    time): the optimizer inlines a computed column into a filter pushed below
    its projection, so each reference re-evaluates the parse.
    """
    if years is None:
        return ts.isNotNull()
    chosen = sorted({int(y) for y in years})
    return F.coalesce(F.year(ts).isin(*chosen), F.lit(False)) if chosen else F.lit(False)


def rounded_mean(total: Column, n: Column) -> Column:
    """Mean ``total / n`` of two-place decimals, as DECIMAL(18,2).

    Rounds half away from zero to 6 places and then that to 2 places, so the
    result does not depend on how the sum and the count were split across
    partitions.  NULL when ``n`` is 0 or NULL.
    """
    # Decimals of these sizes divide to a quotient of 6 places.
    mean = F.try_divide(total.cast("decimal(38,2)"), n.cast("decimal(20,0)"))
    return F.round(mean, 2).cast("decimal(18,2)")
