"""Reading the archive's tables from a folder of Parquet files.

An archive folder holds one ``<name>.parquet`` per table.  Tables are read with
their declared schema so that Parquet column pruning and filter pushdown apply
and no type is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
