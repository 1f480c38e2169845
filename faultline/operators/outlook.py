"""Sudden trouble and expected failures per equipment, from the daily failure mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS_BEFORE = 28
LEAST_FAILURES = 5
TIMES_USUAL = 3

MONTHS_AHEAD = 3
PAST_MONTHS = 36
# Numbers of past months whose mean may serve as the forecast.
SPANS = (1, 2, 3, 6, 12, 24)


def failure_spikes(mart: DataFrame) -> DataFrame:
    """Days on which an equipment failed far more often than in the four weeks before.

    A spike has at least 5 failures and more than 3 times the mean of the 28 days
    before it, days without failures included.  An equipment's first 28 days are
    never spikes.  Each equipment has at most one row per day in the windows.
    """
    days = (mart.where("equipment_id is not null and created_at_dt is not null")
            .groupBy("equipment_id", "equipment_name", "group_name", "created_at_dt")
            .agg(F.sum("count").alias("failures")).withColumn("day", F.unix_date("created_at_dt")))
    own = Window.partitionBy("equipment_id")
    earlier = own.orderBy("day").rangeBetween(-DAYS_BEFORE, -1)
    return (days.withColumn("before", F.coalesce(F.sum("failures").over(earlier), F.lit(0)))
            .withColumn("first", F.min(F.when(F.col("failures") > 0, F.col("day"))).over(own))
            .where((F.col("failures") >= LEAST_FAILURES) & (F.col("day") - F.col("first") >= DAYS_BEFORE)
                   & (F.col("failures") * DAYS_BEFORE > F.col("before") * TIMES_USUAL))
            .select("equipment_id", "equipment_name", "group_name", "created_at_dt", "failures",
                    (F.col("before") / DAYS_BEFORE).alias("mean_before")))


def _mean_of(counts: str, end: int, span: int):
    """Mean of the ``span`` months before month ``end`` (0: the first forecast month)."""
    part = F.slice(counts, PAST_MONTHS + end - span + 1, span)
    return F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / span


def forecast_failures(mart: DataFrame, current: DataFrame, first_month: dt.date) -> DataFrame:
    """Expected and real failures of every open equipment version for three months.

    The forecast is the equipment's mean over its last months.  Over how many is
    chosen for all equipment together: the span whose forecasts would have missed
    least in the year before.  Only events before ``first_month`` count.
    """
    month = (F.year("created_at_dt") * 12 + F.month("created_at_dt")
             - F.lit(first_month.year * 12 + first_month.month))
    monthly = (mart.where("equipment_id is not null and created_at_dt is not null")
               .groupBy("equipment_id", month.alias("month")).agg(F.sum("count").alias("n"))
               .where(F.col("month").between(-PAST_MONTHS, MONTHS_AHEAD - 1)))
    counts = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    series = current.select("equipment_id").join(monthly.groupBy("equipment_id").agg(counts.alias("known")),
                                                 "equipment_id", "left")
    of_month = lambda x: F.coalesce(F.try_element_at("known", x), F.lit(0)).cast("long")
    series = series.select(
        "equipment_id", F.transform(F.sequence(F.lit(-PAST_MONTHS), F.lit(-1)), of_month).alias("past"),
        F.transform(F.sequence(F.lit(0), F.lit(MONTHS_AHEAD - 1)), of_month).alias("real"))
    misses = []
    for span in SPANS:
        off = F.lit(0.0)
        for start in range(-12, -MONTHS_AHEAD + 1, MONTHS_AHEAD):
            guess = _mean_of("past", start, span)
            for ahead in range(MONTHS_AHEAD):
                off = off + F.abs(guess - F.get("past", F.lit(PAST_MONTHS + start + ahead)))
        misses.append(F.struct(F.round(F.sum(off), 6).alias("off"), F.lit(span).alias("span")))
    best = series.agg(F.array_min(F.array(*misses)).alias("best")).select("best.span")
    chosen = F.create_map(*[x for span in SPANS for x in (F.lit(span), _mean_of("past", 0, span))])
    return (series.select("equipment_id", F.element_at(chosen, best.scalar()).alias("forecast"),
                          F.posexplode("real").alias("ahead", "failures"))
            .select("equipment_id", F.add_months(F.lit(first_month), F.col("ahead")).alias("month"), "forecast",
                    "failures"))
