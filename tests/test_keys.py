"""Surrogate keys, year filters and exact decimal means."""

import datetime as dt
import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.functions.keys import rounded_mean, surrogate_key, year_ranges


def expected_mean(total: Decimal, n: int) -> Decimal:
    six = (abs(total) / n).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    two = six.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return two if total >= 0 else -two


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows = [(Decimal(rng.randint(-10 ** 7, 10 ** 7)) / 100, rng.randint(1, 20000))
            for _ in range(3000)]
    rows += [(Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.00"), 200)]
    df = spark.createDataFrame(rows, "s decimal(28,2), n long")
    for r in df.select("s", "n", rounded_mean(F.col("s"), F.col("n")).alias("m")).collect():
        assert r.m == expected_mean(r.s, r.n), r


def test_rounded_mean_is_null_without_values(spark):
    df = spark.createDataFrame([(None, 0)], "s decimal(28,2), n long")
    assert df.select(rounded_mean(F.col("s"), F.col("n")).alias("m")).first().m is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-1_000_000, max_value=1_000_000), min_size=1, max_size=30))
def test_mean_of_a_group_is_split_invariant(spark, cents):
    values = [Decimal(c) / 100 for c in cents]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "part int, v decimal(18,2)")
    partial = df.groupBy("part").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    got = partial.agg(rounded_mean(F.sum("s"), F.sum("n")).alias("m")).first().m
    assert got == expected_mean(sum(values), len(values))


def test_surrogate_key_text(spark):
    df = spark.createDataFrame(
        [("7", dt.datetime(2019, 1, 1, 2, 0, 18, 351180)), ("7", dt.datetime(2019, 1, 1, 2, 0, 18)),
         (None, dt.datetime(2019, 1, 1))], "id string, ts timestamp")
    keys = [r.k for r in df.select(surrogate_key(F.col("id"), F.col("ts")).alias("k")).collect()]
    assert keys[0] == hashlib.md5(b"72019-01-01 02:00:18.35118").hexdigest()
    assert keys[1] == hashlib.md5(b"72019-01-01 02:00:18").hexdigest()
    assert keys[2] is None


def test_year_ranges(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 59, 59),), (dt.datetime(2019, 1, 1),),
                                (dt.datetime(2020, 6, 1),), (None,)], "ts timestamp")
    keep = df.where(year_ranges(F.col("ts"), [2019])).count()
    everything = df.where(year_ranges(F.col("ts"), None)).count()
    assert (keep, everything) == (1, 3)


def test_large_means_do_not_overflow(spark):
    row = spark.sql("SELECT CAST('40000000000000.00' AS DECIMAL(28,2)) AS s, 2L AS n")
    assert str(row.select(rounded_mean(F.col("s"), F.col("n"))).first()[0]) == "20000000000000.00"
