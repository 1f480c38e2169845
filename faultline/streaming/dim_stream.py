"""Apply equipment deliveries to the type-2 dimension as they arrive.

The source is a landing folder of equipment export files (``equipment_feed``
columns).  Each micro-batch is applied to the stored dimension exactly as the
batch load does it: newest row per id, then new keys, new versions and closed
versions, upserted on ``equipment_sk``.  A batch that holds several
deliveries applies them in date order.  Replaying a batch after a restart
changes nothing, because its rows are no longer newer than the open versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from faultline.operators import scd2
from faultline.schemas import EQUIPMENT_EXPORT
from faultline.session import pin_utc
from faultline.sources import catalog as cat
from faultline.sources import sinks
from faultline.sources.tables import conform_master

FEED_SCHEMA = StructType([*EQUIPMENT_EXPORT.fields, StructField("delivery", DateType())])


def equipment_source(spark: SparkSession, landing: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = pin_utc(spark).readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def apply_batch(catalog: cat.LayerCatalog, batch: DataFrame) -> None:
    """Apply the deliveries of one batch to the stored dimension, in date order."""
    deliveries = [r.delivery for r in batch.select("delivery").distinct().orderBy("delivery")
                  .collect()]
    for delivery in deliveries:
        rows = conform_master(batch.where(F.col("delivery") == F.lit(delivery)))
        dimension = catalog.scan(cat.SILVER_DIM_EQUIPMENT)
        changes = scd2.change_set(scd2.incoming_rows(rows), dimension, load=F.lit(delivery))
        sinks.upsert(catalog, cat.SILVER_DIM_EQUIPMENT, changes)


def start_dimension_stream(spark: SparkSession, landing: str, catalog: cat.LayerCatalog,
                           checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert every micro-batch of equipment rows into the silver dimension."""
    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(catalog, batch)

    return (equipment_source(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
