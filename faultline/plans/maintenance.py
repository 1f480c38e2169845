"""Upkeep of stored layer tables: checked lines, repairs, expiry and a cleaned sensor map.

Each function works on the tables of one catalog and can be started again after
a failure: what it has already done is not done twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from faultline import schemas
from faultline.functions.logparse import parse_failure_log
from faultline.operators import quality
from faultline.plans.layers import LoadRunner
from faultline.sources import catalog as cat
from faultline.sources import sinks

# Checked lines share one folder, split first by outcome, so one write stores them all.
CHECKED_LINES = "silver/checked_lines"
EVENT, QUARANTINE = "event", "quarantine"
LINE_COLUMNS = ("file_name", "line_no", "delivery", "value")

# Beside the columns of the events table, its files name each event's line, and
# its place in the line where that held several records.
STORED_EVENTS = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("record_no", IntegerType()), StructField("delivery", DateType()),
    *schemas.SILVER_FAILURE_EVENTS.fields])

# A record starts at every "[" but that of "sensor[".
RECORD_START = r"(?<!sensor)(?=\[)"


def checked_catalog(spark: SparkSession, root: str, database: str) -> cat.LayerCatalog:
    """The silver events and quarantine tables over the folder of checked lines."""
    return cat.LayerCatalog(spark, root, database, (cat.SILVER_FAILURE_EVENTS, cat.QUARANTINED_LINES), {
        cat.SILVER_FAILURE_EVENTS.table_name: f"{CHECKED_LINES}/outcome={EVENT}",
        cat.QUARANTINED_LINES.table_name: f"{CHECKED_LINES}/outcome={QUARANTINE}"})


def store_checked_lines(catalog: cat.LayerCatalog, log: DataFrame, run_ts: Column) -> None:
    """Check every line of ``log`` and store it once, as an event or in quarantine.

    Both tables are partitioned by delivery, and those partitions are replaced.
    Only quarantined lines keep their text.
    """
    checked = quality.check_lines(parse_failure_log(log, keep=LINE_COLUMNS))
    failed = F.col("reason").isNotNull()
    (checked.withColumns({
        "value": F.when(failed, F.col("value")), "record_no": F.lit(None).cast("int"),
        "etl_inserted": run_ts, "outcome": F.when(failed, QUARANTINE).otherwise(EVENT),
        "partition": F.date_format("delivery", "yyyy-MM-dd")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "partition")
     .parquet(f"{catalog.root}/{CHECKED_LINES}"))
    for spec in catalog.tables:
        catalog.refresh(spec)


def _stored_events(catalog: cat.LayerCatalog) -> DataFrame:
    return catalog.spark.read.schema(STORED_EVENTS).parquet(catalog.location(cat.SILVER_FAILURE_EVENTS))


def repair_quarantine(catalog: cat.LayerCatalog, run_ts: Column) -> DataFrame:
    """Load the good records of quarantined lines that hold several; returns all such events.

    Lines in which line breaks were lost are cut into records, each parsed and
    checked as a line of its own.  Passing records join the silver events; the
    others stay in quarantine, each with its own reason.  Lines without a passing
    record stay as they are.
    """
    line = ["file_name", "line_no", "delivery"]
    records = catalog.scan(cat.QUARANTINED_LINES).select(
        *line, "etl_inserted", "partition", F.col("value").alias("line"), F.col("reason").alias("line_reason"),
        F.posexplode(F.split("value", RECORD_START)).alias("place", "value"))
    checked = quality.check_lines(parse_failure_log(
        records, keep=(*line, "etl_inserted", "partition", "line", "line_reason", "place", "value")))
    good = F.col("reason").isNull() & (F.col("line") != F.col("value"))
    passing = checked.where(good).select(
        *line, (F.col("place") + 1).alias("record_no"), *schemas.FAILURE_EVENTS.fieldNames(),
        run_ts.alias("etl_inserted"), "partition")
    loads = [r.partition for r in passing.select("partition").distinct().collect()]
    stored = _stored_events(catalog).where("record_no is not null")
    if loads:
        # Events that an interrupted repair already added are left out.
        new = passing.join(stored.select("file_name", "line_no", "record_no"),
                           ["file_name", "line_no", "record_no"], "left_anti")
        new.write.mode("append").partitionBy("partition").parquet(catalog.location(cat.SILVER_FAILURE_EVENTS))
        repaired = F.max(good).over(Window.partitionBy("file_name", "line_no", "partition"))
        left = (checked.where(F.col("partition").isin(*loads)).withColumn("good", good).withColumn("repaired", repaired)
                .where("not good and (repaired or place = 0)")
                .withColumn("value", F.when(F.col("repaired"), F.col("value")).otherwise(F.col("line")))
                .withColumn("reason", F.when(F.col("repaired"), F.col("reason")).otherwise(F.col("line_reason"))))
        sinks.replace_partitions(catalog, cat.QUARANTINED_LINES, left, F.col("partition"), None, loads)
        catalog.refresh(cat.SILVER_FAILURE_EVENTS)
    return _stored_events(catalog).where("record_no is not null").select(
        "file_name", "line_no", "record_no", "delivery", *schemas.FAILURE_EVENTS.fieldNames())


def expire_failures(catalog: cat.LayerCatalog, cutoff: str) -> DataFrame:
    """Delete failures before the day ``cutoff`` from the log, events and mart tables.

    A row without a readable time counts as old as its load.  Only partitions
    with expired rows are written again, and those left without rows are emptied.
    Returns each table's partitions with the rows deleted and left.
    """
    counted = []
    for spec in (cat.BRONZE_FAILURE_LOG, cat.SILVER_FAILURE_EVENTS, cat.GOLD_FAILURE_MART):
        rows = catalog.scan(spec)
        if spec is cat.BRONZE_FAILURE_LOG:
            rows = parse_failure_log(rows, keep=("value", "etl_inserted", "partition"))
        expired = F.coalesce(F.to_date("created_at_dt"), F.to_date("partition")) < F.lit(cutoff).cast("date")
        found = rows.groupBy("partition").agg(F.count_if(expired), F.count_if(~expired)).collect()
        counted += [(spec.table_name, *row) for row in found]
        old = [partition for partition, deleted, _ in found if deleted]
        if old:
            kept = rows.where(F.col("partition").isin(*old) & ~expired)
            sinks.replace_partitions(catalog, spec, kept, F.col("partition"), None, old)
    return catalog.spark.createDataFrame(
        counted, "table_name string, partition string, rows_deleted long, rows_left long")


def canonical_id(text: Column) -> Column:
    """A number's text without leading zeros; zero stays ``0``."""
    return F.regexp_replace(text, r"^0+(?=.)", "")


def clean_sensor_map(sensor_map: DataFrame) -> DataFrame:
    """Pairs of whole numbers without white space or leading zeros, each once."""
    trimmed = sensor_map.select(*[F.trim(F.col(x), F.lit(" \t\r\n")).alias(x) for x in ("equipment_id", "sensor_id")])
    numbers = F.col("equipment_id").rlike("^[0-9]+$") & F.col("sensor_id").rlike("^[0-9]+$")
    return trimmed.where(numbers).select(*[canonical_id(F.col(x)).alias(x) for x in trimmed.columns]).distinct()


def rebuild_with_clean_map(runner: LoadRunner, sensor_map: DataFrame) -> DataFrame:
    """Store the cleaned map and build every gold partition again with it; returns the gold table.

    The landed maps stay as they were delivered, and the stored events are used.
    """
    clean = cat.LayerCatalog(runner.spark, runner.catalog.root, runner.catalog.database, (cat.CLEAN_SENSOR_MAP,))
    clean.create(("silver",))
    sinks.overwrite_versioned(clean, cat.CLEAN_SENSOR_MAP, clean_sensor_map(sensor_map))
    loads = [r.partition for r in runner.catalog.scan(cat.SILVER_FAILURE_EVENTS).select("partition").distinct().collect()]
    runner.rebuild_gold(sorted(loads), clean.scan(cat.CLEAN_SENSOR_MAP), canonical_id(F.col("sensor_id")))
    return runner.catalog.scan(cat.GOLD_FAILURE_MART)
