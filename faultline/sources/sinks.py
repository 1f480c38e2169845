"""Writing layer tables: partition replacement, keyed upsert and publishing.

* :func:`replace_partition` rewrites one load partition with a static
  ``INSERT OVERWRITE ... PARTITION``; other partitions stay, a rerun does not
  duplicate rows, and empty input empties the partition.
* :func:`upsert` merges source rows into a table on key columns.  Parquet has
  no MERGE, so the merged table (target rows without a match, plus all source
  rows) is written to a new version folder and the table is pointed at it;
  the folder being read is never overwritten, and a failed write leaves the
  table on its previous version.
* :func:`publish` writes a set of datasets, each by its own mode.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.sources.catalog import LayerCatalog, TableSpec
from faultline.sources.tables import add_audit_columns

REPLACE_PARTITION = "replace_partition"
UPSERT = "upsert"

# Load partitions that one task writes side by side before it has to sort its rows by partition.
OPEN_PARTITIONS = 100


def conform(df: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Select and cast ``df`` to the table's columns, by name."""
    fields = {f.name: f.dataType for f in spec.schema.fields}
    wanted = columns or spec.schema.fieldNames()
    return df.select(*[F.col(c).cast(fields[c]).alias(c) for c in wanted])


def replace_partition(catalog: LayerCatalog, spec: TableSpec, df: DataFrame, partition: str,
                      run_ts: Column | None = None) -> None:
    """Replace load partition ``partition`` of a partitioned table with ``df``.

    With ``run_ts`` the audit columns are added (or overwritten) first.
    """
    if not spec.partitioned:
        raise ValueError(f"{spec.table_name} is not partitioned")
    rows = add_audit_columns(df, run_ts, partition) if run_ts is not None else df
    view = f"replace_{spec.table_name}_{uuid.uuid4().hex[:8]}"
    conform(rows, spec, spec.data_columns).createOrReplaceTempView(view)
    try:
        catalog.spark.sql(
            f"INSERT OVERWRITE TABLE {catalog.qualified(spec)} "
            f"PARTITION (`partition` = '{partition}') "
            f"SELECT {', '.join(f'`{c}`' for c in spec.data_columns)} FROM `{view}`")
    finally:
        catalog.spark.catalog.dropTempView(view)


def replace_partitions(catalog: LayerCatalog, spec: TableSpec, df: DataFrame, partition: Column,
                       run_ts: Column | None, replaced: list[str] | None = None) -> None:
    """Replace many load partitions in one write.

    ``partition`` computes each row's load partition.  The partitions named in
    ``replaced`` that ``df`` has no rows for are emptied; others stay as they are.
    Without ``run_ts`` the rows keep the ``etl_inserted`` they have.
    """
    rows = df.withColumn("partition", partition)
    if run_ts is not None:
        rows = rows.withColumn("etl_inserted", run_ts.cast("timestamp"))
    before = _files_of(catalog, spec, replaced)
    with _unsorted_writes(catalog.spark):
        # Many loads' history is written once and kept, so it is worth the closer packing.
        (conform(rows, spec).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy("partition").parquet(catalog.location(spec)))
    catalog.refresh(spec)
    # Partitions that still hold the files from before got no new rows.
    after = _files_of(catalog, spec, list(before))
    none = catalog.spark.createDataFrame([], spec.schema)
    for left in sorted(x for x in before if before[x] == after.get(x)):
        replace_partition(catalog, spec, none, left)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write several partitions at once instead of sorting all their rows first.

    The sort holds a task's whole input in memory, and spills it where it is large.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _files_of(catalog: LayerCatalog, spec: TableSpec, partitions: list[str] | None) -> dict[str, str]:
    """The last file name of each of the load partitions that has rows; reads no column."""
    if not partitions:
        return {}
    files = (catalog.scan(spec).where(F.col("partition").isin(*partitions))
             .groupBy("partition").agg(F.max("_metadata.file_name").alias("file")))
    return {r.partition: r.file for r in files.collect()}


def merge_on_keys(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows of an upsert: target rows no source row matches, then every source row.

    Keys compare with plain equality, so a NULL key never matches and such
    source rows are inserted.  Source columns the target lacks are ignored.
    Two source rows with the same non-NULL key make the job fail when it
    runs, since both would match one target row.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    columns = target.columns
    missing = [k for k in keys if k not in columns or k not in source.columns]
    if missing:
        raise ValueError(f"key columns {missing} are missing")
    all_keys = F.lit(True)
    for k in keys:
        all_keys = all_keys & F.col(k).isNotNull()
    # Rows without a key cannot repeat one; a number of their own keeps them out of one window.
    apart = "_apart"
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*keys, apart))
    guarded = F.when(all_keys & (repeats > 1),
                     F.raise_error(F.lit(f"upsert source repeats a key of {keys}"))
                     ).otherwise(F.col(keys[0]))
    numbered = source.select(*columns, F.when(~all_keys, F.monotonically_increasing_id()).alias(apart))
    checked = numbered.withColumn(keys[0], guarded).drop(apart)
    kept = target.join(checked.select(*keys), keys, "left_anti")
    return kept.select(*columns).unionByName(checked)


def upsert(catalog: LayerCatalog, spec: TableSpec, source: DataFrame,
           keys: tuple[str, ...] | None = None) -> None:
    """Upsert ``source`` into an unpartitioned versioned table on its keys."""
    keys = tuple(keys or spec.keys)
    current = catalog.current_version(spec)
    target = catalog.scan(spec)
    merged = merge_on_keys(conform(target, spec), conform(source, spec), keys)
    new_version = current + 1
    path = catalog.version_path(spec, new_version)
    merged.write.mode("overwrite").parquet(path)
    catalog.commit_version(spec, new_version)
    catalog.spark.sql(f"ALTER TABLE {catalog.qualified(spec)} SET LOCATION '{path}'")
    catalog.spark.catalog.refreshTable(f"{catalog.database}.{spec.table_name}")


def append_rows(catalog: LayerCatalog, spec: TableSpec, rows: DataFrame) -> None:
    """Add rows to the current version of a versioned table."""
    conform(rows, spec).write.mode("append").parquet(catalog.version_path(spec, catalog.current_version(spec)))
    catalog.spark.catalog.refreshTable(f"{catalog.database}.{spec.table_name}")


def keep_latest(catalog: LayerCatalog, spec: TableSpec, order: str) -> None:
    """Compact a table of changes to each key's row with the greatest ``order``.

    The result takes the table's place; later changes can be appended to it.
    """
    overwrite_versioned(catalog, spec, latest_rows(catalog.scan(spec), spec.keys, order))


def latest_rows(changes: DataFrame, keys: tuple[str, ...], order: str) -> DataFrame:
    """Per key, NULL parts being equal, the row with the greatest ``order``."""
    others = [x for x in changes.columns if x not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("latest"))
    return latest.select(*keys, "latest.*").select(*changes.columns)


def overwrite_versioned(catalog: LayerCatalog, spec: TableSpec, rows: DataFrame) -> None:
    """Replace the whole content of a versioned table (used to seed it)."""
    new_version = catalog.current_version(spec) + 1
    path = catalog.version_path(spec, new_version)
    conform(rows, spec).write.mode("overwrite").parquet(path)
    catalog.commit_version(spec, new_version)
    catalog.spark.sql(f"ALTER TABLE {catalog.qualified(spec)} SET LOCATION '{path}'")
    catalog.spark.catalog.refreshTable(f"{catalog.database}.{spec.table_name}")


@dataclass
class Dataset:
    """One dataset to publish: its table, rows, load partition and write mode."""

    spec: TableSpec
    data: DataFrame
    partition: str
    mode: str = REPLACE_PARTITION
    skip_publish: bool = False


def publish(catalog: LayerCatalog, datasets: list[Dataset] | dict[str, Dataset],
            run_ts: Column) -> None:
    """Publish each dataset by its own mode; flagged ones are left untouched."""
    items = datasets.values() if isinstance(datasets, dict) else datasets
    for dataset in items:
        if dataset.skip_publish:
            continue
        if dataset.mode == REPLACE_PARTITION:
            replace_partition(catalog, dataset.spec, dataset.data, dataset.partition, run_ts)
        elif dataset.mode == UPSERT:
            upsert(catalog, dataset.spec, dataset.data)
        else:
            raise ValueError(f"unknown write mode {dataset.mode!r}")
