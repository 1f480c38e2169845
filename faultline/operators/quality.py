"""Data quality checks on the three inputs, run before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Levels a complete failure event may carry.
FAILURE_LEVELS = ("ERROR", "WARNING")


def line_checks():
    """Checks on a parsed log line, in order; the first one failing names the reason."""
    return (
        ("no_time", F.col("created_at_dt").isNull()),
        ("bad_level", ~F.coalesce(F.col("log_level").isin(*FAILURE_LEVELS), F.lit(False))),
        ("no_sensor", F.col("sensor_id").isNull() | (F.col("sensor_id") == "")),
        ("bad_temperature", F.col("temperature").isNull()),
        ("bad_vibration", F.col("vibration").isNull()),
    )

# A canonical id is the decimal text of a number: ASCII digits, no leading zero.
CANONICAL_ID = r"^(0|[1-9][0-9]*)$"


def first_failed_check(checks=None):
    """Column with the name of the first failing check, NULL when all pass."""
    reason = None
    for name, failed in checks or line_checks():
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def check_lines(parsed: DataFrame) -> DataFrame:
    """Every parsed line with ``reason`` (NULL for a complete failure event)."""
    return parsed.withColumn("reason", first_failed_check())


def quarantined_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def passing_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def route_checked_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into (passing events, quarantined lines with reason).

    Both sides filter one column computed once per line, so each line lands
    in exactly one of them.
    """
    checked = check_lines(parsed)
    return passing_lines(checked), quarantined_lines(checked)


def profile_sensor_map(sensor_map: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per distinct (equipment_id, sensor_id) pair with quality flags."""
    pairs = sensor_map.groupBy("equipment_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("copies"))
    # Pairs are distinct, so counting non-NULL equipment per sensor over them
    # counts distinct equipment.
    per_sensor = Window.partitionBy("sensor_id")
    with_mappings = pairs.withColumn(
        "mappings", F.count("equipment_id").over(per_sensor))
    known = (feed.where(F.col("equipment_id").isNotNull())
             .select(F.col("equipment_id").cast("string").alias("known_id")).distinct())
    joined = with_mappings.join(known, with_mappings["equipment_id"] == known["known_id"], "left")

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    def off_canon(c):
        return ~blank(c) & ~F.col(c).rlike(CANONICAL_ID)

    return joined.select(
        "equipment_id", "sensor_id", "copies",
        (blank("equipment_id") | blank("sensor_id")).alias("blank"),
        (off_canon("equipment_id") | off_canon("sensor_id")).alias("not_canonical"),
        (F.col("sensor_id").isNotNull() & (F.col("mappings") > 1)).alias("multi_mapped"),
        (~blank("equipment_id") & F.col("known_id").isNull()).alias("unknown_equipment"),
    )


def profile_equipment_batches(feed: DataFrame) -> DataFrame:
    """One row per delivery: row, id, repeat, stale and completeness counts."""
    distinct_rows = feed.groupBy("delivery", "equipment_id", "name", "group_name",
                                 "extracted_at").agg(F.count(F.lit(1)).alias("copies"))
    per_id = (distinct_rows.where(F.col("equipment_id").isNotNull())
              .groupBy("equipment_id", "delivery")
              .agg(F.max("extracted_at").alias("newest"),
                   F.count_distinct("extracted_at").alias("times")))
    earlier = (Window.partitionBy("equipment_id").orderBy("delivery")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_id = per_id.withColumn("prior_newest", F.max("newest").over(earlier))

    rows = distinct_rows.join(per_id.select("equipment_id", "delivery", "prior_newest"),
                              ["equipment_id", "delivery"], "left")
    stale = F.col("equipment_id").isNotNull() & (F.col("extracted_at") <= F.col("prior_newest"))
    row_counts = rows.groupBy("delivery").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("equipment_id").isNull(), F.col("copies")).otherwise(0)).alias("null_ids"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(stale, F.col("copies")).otherwise(0)).alias("stale_rows"),
        F.sum(F.when(F.col("name").isNull() | F.col("group_name").isNull(), F.col("copies"))
              .otherwise(0)).alias("incomplete_rows"),
    )
    id_counts = per_id.groupBy("delivery").agg(
        F.count(F.when(F.col("times") > 1, 1)).alias("repeated_ids"),
        F.count(F.lit(1)).alias("ids"),
    )
    return (row_counts.join(id_counts, "delivery", "left")
            .select("delivery",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                      ("rows", "null_ids", "repeated_rows", "stale_rows", "repeated_ids", "ids",
                       "incomplete_rows")])
            .orderBy("delivery"))


BATCH_CHECK_COLUMNS = ("rows", "null_ids", "repeated_rows", "stale_rows", "repeated_ids", "ids",
                       "incomplete_rows")


def profile_batch(batch: DataFrame, current: DataFrame) -> DataFrame:
    """One row of checks for a conformed equipment batch before it is applied.

    ``batch`` has ``equipment_id`` (text), ``name``, ``group_name`` and
    ``updated_at_dt``; ``current`` holds the open versions, whose start is the
    newest export time any earlier delivery brought for the id.  The counts
    are those of :func:`profile_equipment_batches` for one delivery.
    """
    distinct_rows = batch.groupBy("equipment_id", "name", "group_name", "updated_at_dt").agg(
        F.count(F.lit(1)).alias("copies"))
    prior = current.select(F.col("equipment_id").alias("prior_id"),
                           F.col("valid_from").alias("prior_newest"))
    rows = distinct_rows.join(prior, distinct_rows["equipment_id"] == prior["prior_id"], "left")
    stale = F.col("equipment_id").isNotNull() & (F.col("updated_at_dt") <= F.col("prior_newest"))
    per_id = (distinct_rows.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id")
              .agg(F.count_distinct("updated_at_dt").alias("times")))
    counts = rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("equipment_id").isNull(), F.col("copies"))), F.lit(0))
        .alias("null_ids"),
        F.coalesce(F.sum("copies") - F.count(F.lit(1)), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(stale, F.col("copies"))), F.lit(0)).alias("stale_rows"),
        F.coalesce(F.sum(F.when(F.col("name").isNull() | F.col("group_name").isNull(),
                                F.col("copies"))), F.lit(0)).alias("incomplete_rows"),
    )
    id_counts = per_id.agg(F.count(F.when(F.col("times") > 1, 1)).alias("repeated_ids"),
                           F.count(F.lit(1)).alias("ids"))
    return counts.select(
        "rows", "null_ids", "repeated_rows", "stale_rows",
        id_counts.select("repeated_ids").scalar().alias("repeated_ids"),
        id_counts.select("ids").scalar().alias("ids"),
        "incomplete_rows",
    ).select(*[F.col(c).cast("long").alias(c) for c in BATCH_CHECK_COLUMNS])
