"""Catalog and staging tables whose batches are Parquet partitions.

A batch is written to its own partition ``batch=<name>`` with Spark's dynamic partition
overwrite. Writing a batch again, for example when a stopped job is replayed, replaces that
partition and nothing else, and Spark publishes a partition only when all of it is written. An
existing catalog isn't copied: the store reads it as it is and adds the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import CATALOG_SCHEMA, STAGE_SCHEMA
from skyledger.workspace import FileSystem

BATCH = "batch"


class IdConflict(ValueError):
    """A staged batch would repeat a catalog id."""


class BatchTable:
    """A Parquet table under ``path`` with one partition for each batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[str]:
        """The names of all batches in order."""
        return [name.removeprefix(f"{BATCH}=") for name in
                FileSystem(self.spark, self.path).list_dirs(self.path) if name.startswith(f"{BATCH}=")]

    def write(self, rows: DataFrame, batch: str) -> DataFrame:
        """Write or replace one batch, and return it as read back."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                    F.lit(batch).alias(BATCH)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(BATCH).parquet(self.path)
        return self.read(only=batch)

    def read(self, only: str | None = None, without: str | None = None) -> DataFrame:
        """The rows of all batches, of ``only`` one, or of all ``without`` one."""
        if not self.batches():
            return self.spark.createDataFrame([], self.schema)
        # Types of folder names are never guessed.
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(
            BATCH, T.StringType())])).parquet(self.path)
        if only is not None:
            rows = rows.filter(F.col(BATCH) == only)
        if without is not None:
            rows = rows.filter(F.col(BATCH) != without)
        return rows.drop(BATCH)


class CatalogStore:
    """A catalog that grows by batches, and the staging table that they pass through.

    ``base`` holds the frames that were cataloged before; it's read and never written.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.appended = BatchTable(spark, f"{self.root}/catalog", CATALOG_SCHEMA)
        self.stage_table = BatchTable(spark, f"{self.root}/stage", STAGE_SCHEMA)

    def load_catalog(self, without: str | None = None) -> DataFrame:
        """All cataloged frames, or those of all but one batch."""
        added = self.appended.read(without=without)
        return added if self.base is None else self.base.unionByName(added)

    def read_stage(self, batch: str) -> DataFrame:
        """A batch as it was staged."""
        return self.stage_table.read(only=batch)

    def write_stage(self, rows: DataFrame, batch: str) -> DataFrame:
        """Stage the rows of a batch next to other batches, and return them as read back."""
        return self.stage_table.write(rows, batch)

    def append_stage(self, batch: str) -> DataFrame:
        """Append a staged batch to the catalog.

        Fails with :class:`IdConflict` before writing anything if an id is NULL, repeats inside
        the batch or belongs to another frame of the catalog. Appending the batch again
        replaces it.
        """
        stage = self.read_stage(batch)
        check_new_ids(stage, self.load_catalog(without=batch))
        rows = stage.select(*[F.col(c) if c in stage.columns else F.lit(None).cast(t).alias(c)
                              for c, t in ((f.name, f.dataType) for f in CATALOG_SCHEMA.fields)])
        return self.appended.write(rows, batch)


def write_tables(spark: SparkSession, root: str, **tables: DataFrame) -> None:
    """Write each table to a new folder of its name under ``root``."""
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")


def check_new_ids(batch: DataFrame, catalog: DataFrame) -> None:
    """Raise :class:`IdConflict` if a batch id is NULL, repeated or already cataloged."""
    check_ids(batch, "staged")
    if not batch.select("id").join(catalog.select("id"), "id", "left_semi").isEmpty():
        raise IdConflict("a staged id is already in the catalog")


def check_ids(frames: DataFrame, kind: str) -> None:
    """Raise :class:`IdConflict` if an id is NULL or repeated."""
    stats = frames.agg(F.count_if(F.col("id").isNull()).alias("nulls"),
                       F.count("id").alias("n"), F.count_distinct("id").alias("distinct")).first()
    if stats["nulls"]:
        raise IdConflict(f"{stats['nulls']} {kind} rows have no id")
    if stats["n"] != stats["distinct"]:
        raise IdConflict(f"a {kind} id occurs more than once")


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog unchanged, after failing if any id is NULL or repeated."""
    check_ids(catalog, "catalog")
    return catalog
