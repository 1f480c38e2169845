"""The six layer tables, declared as external Parquet tables in the catalog.

Tables are named ``<layer>_<table>`` in one database, so bronze and silver
tables of the same subject never unregister each other.  Partitioned tables
live at ``<root>/<layer>/<table>`` with one folder per load partition.  The
upserted dimension is rewritten on every upsert, so it lives in numbered
version folders under its location; the current version is the newest
one committed last (an append-only marker per version), and declaring the
table again points it at that version.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from faultline import schemas

LAYERS = ("bronze", "silver", "gold")
COMMITS = "_commits"


@dataclass(frozen=True)
class TableSpec:
    """A layer table: its layer, name, schema and how it is written."""

    layer: str
    name: str
    schema: StructType
    partitioned: bool = True
    keys: tuple[str, ...] = ()

    def __post_init__(self):
        missing = [k for k in self.keys if k not in self.schema.fieldNames()]
        if missing:
            raise ValueError(f"{self.table_name}: key columns {missing} are not in the schema")

    @property
    def table_name(self) -> str:
        return f"{self.layer}_{self.name}"

    @property
    def data_columns(self) -> list[str]:
        return [f for f in self.schema.fieldNames() if not (self.partitioned and f == "partition")]


BRONZE_EQUIPMENT = TableSpec("bronze", "equipment", schemas.BRONZE_EQUIPMENT)
BRONZE_EQUIPMENT_SENSORS = TableSpec("bronze", "equipment_sensors",
                                     schemas.BRONZE_EQUIPMENT_SENSORS)
BRONZE_FAILURE_LOG = TableSpec("bronze", "equipment_failure_sensors", schemas.BRONZE_FAILURE_LOG)
SILVER_DIM_EQUIPMENT = TableSpec("silver", "dim_equipment", schemas.STORED_DIM_EQUIPMENT,
                                 partitioned=False, keys=("equipment_sk",))
SILVER_FAILURE_EVENTS = TableSpec("silver", "equipment_failure_sensors",
                                  schemas.SILVER_FAILURE_EVENTS)
GOLD_FAILURE_MART = TableSpec("gold", "equipment_failure_mart", schemas.GOLD_FAILURE_MART)

# Lines that cannot be a complete failure event, with the first failing check.
QUARANTINED_LINES = TableSpec("silver", "quarantined_lines", StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("delivery", DateType()), StructField("value", StringType()),
    StructField("reason", StringType()), *schemas.AUDIT_FIELDS]))

# The sensor map with canonical ids, each pair once.
CLEAN_SENSOR_MAP = TableSpec("silver", "clean_sensor_map", schemas.SENSOR_MAP, partitioned=False)

# Checks of each equipment batch, recorded by the load before the dimension upsert.
EQUIPMENT_BATCH_CHECKS = TableSpec("silver", "equipment_batch_checks", StructType([
    *[StructField(c, LongType()) for c in ("rows", "null_ids", "repeated_rows", "stale_rows",
                                             "repeated_ids", "ids", "incomplete_rows")],
    *schemas.AUDIT_FIELDS]))

LAYER_TABLES = (BRONZE_EQUIPMENT, BRONZE_EQUIPMENT_SENSORS, BRONZE_FAILURE_LOG,
                SILVER_DIM_EQUIPMENT, SILVER_FAILURE_EVENTS, GOLD_FAILURE_MART)


class LayerCatalog:
    """Declares, drops and reads the layer tables of one storage root."""

    def __init__(self, spark: SparkSession, root: str, database: str,
                 tables: tuple[TableSpec, ...] = LAYER_TABLES, places: dict[str, str] | None = None):
        """``places`` maps table names to folders under ``root`` other than their usual ones."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.tables = tables
        self.places = places or {}

    # Names and places ------------------------------------------------------

    def qualified(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.table_name}`"

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{self.places.get(spec.table_name, f'{spec.layer}/{spec.name}')}"

    def commits_path(self, spec: TableSpec) -> str:
        return f"{self.location(spec)}/{COMMITS}"

    def version_path(self, spec: TableSpec, version: int) -> str:
        return f"{self.location(spec)}/v{version:06d}"

    def current_version(self, spec: TableSpec) -> int:
        """Newest committed version of a versioned table; 0 before the first.

        Each version is committed by its own marker folder, written only after
        the version's data; a marker cut short by a failure holds no row and
        does not count, so the table stays on the previous version.
        """
        try:
            markers = (self.spark.read.option("recursiveFileLookup", "true")
                       .text(self.commits_path(spec)).collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return max((int(r.value) for r in markers if r.value.strip()), default=0)

    def commit_version(self, spec: TableSpec, version: int) -> None:
        (self.spark.createDataFrame([(str(version),)], "value string")
         .coalesce(1).write.mode("overwrite")
         .text(f"{self.commits_path(spec)}/v{version:06d}"))

    def layer_tables(self, layers=LAYERS) -> list[TableSpec]:
        return [t for t in self.tables if t.layer in layers]

    # Declaring and dropping ------------------------------------------------

    def create(self, layers=LAYERS) -> None:
        """Declare the layers' tables as external Parquet tables.

        A table that is declared already gets the new location and columns; the
        files under its old location stay.  Existing files are picked up:
        partitions are recovered, and the upserted table points at its newest
        committed version.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.root}/_catalog/{self.database}.db'")
        for spec in self.layer_tables(layers):
            if spec.partitioned:
                location = self.location(spec)
                clause = "PARTITIONED BY (`partition`)"
            else:
                location = self.version_path(spec, self.current_version(spec))
                clause = ""
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec)}")
            self.spark.sql(
                f"CREATE TABLE {self.qualified(spec)} ({schemas.ddl(spec.schema)}) "
                f"USING parquet {clause} LOCATION '{location}'")
            if spec.partitioned:
                self._recover_partitions(spec)

    def _recover_partitions(self, spec: TableSpec) -> None:
        """Register partition folders already on storage; none yet is fine."""
        try:
            self.spark.catalog.recoverPartitions(f"{self.database}.{spec.table_name}")
        except Py4JJavaError as error:
            if "FileNotFoundException" not in str(error.java_exception):
                raise

    def refresh(self, spec: TableSpec) -> None:
        """Make partitions and files that were written by path readable by name."""
        self._recover_partitions(spec)
        self.spark.catalog.refreshTable(f"{self.database}.{spec.table_name}")

    def drop(self, layers=LAYERS) -> None:
        """Unregister exactly the layers' own tables; their files stay in place."""
        for spec in self.layer_tables(layers):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec)}")

    # Reading ---------------------------------------------------------------

    def scan(self, spec: TableSpec, partition: str | None = None) -> DataFrame:
        """Read a table by qualified name, optionally one load partition.

        The partition filter prunes folders, so only that load is read.
        """
        df = self.spark.table(f"{self.database}.{spec.table_name}")
        if partition is not None:
            df = df.where(F.col("partition") == F.lit(str(partition)))
        return df

    def row_counts(self, layers=LAYERS) -> DataFrame:
        """One row per table with its newest partition and row count, built as one union of counts."""
        counts = [self.scan(spec).agg(F.count(F.lit(1)).alias("rows"),
                                      (F.max("partition") if spec.partitioned else F.max(F.lit(None).cast("string")))
                                      .alias("partition"))
                  .select(F.lit(spec.table_name).alias("table_name"), "partition", "rows")
                  for spec in self.layer_tables(layers)]
        result = counts[0]
        for df in counts[1:]:
            result = result.unionByName(df)
        return result
