"""Consecutive numbering without a single-partition sort.

A global ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead rows are range-partitioned on the ordering key (Spark samples
the key to balance the ranges, so one large folder is split like any other),
sorted and numbered inside each range, and shifted by the total size of the earlier
ranges.  The offsets table has one row per range, so broadcasting it is
always safe.  The order is total (ties are broken by the remaining columns),
so the numbers do not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint_root, stored


def next_id(catalog: DataFrame) -> DataFrame:
    """One row: the highest catalog id plus one, or 1 for an empty catalog."""
    return catalog.agg((F.coalesce(F.max("id"), F.lit(0).cast("bigint")) + 1).alias("next_id"))


def next_id_value(catalog: DataFrame) -> int:
    """:func:`next_id` as a Python integer (a one-number action)."""
    return int(next_id(catalog).first()["next_id"])


def with_consecutive_index(df: DataFrame, order: list[Column], start: int = 1,
                           name: str = "pos", ranges: int | None = None) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... in the order of ``order``.

    ``order`` must be a total order of the rows for the result to be
    deterministic; identical rows may share an order position.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Spark's own running number holds the range above bit 33 and the place in it below, so
    # the sorted ranges need no further shuffle. Materialise once: the cut depends on a sample
    # of the input, so the places and the ranges' sizes must come from the same rows.
    place = F.monotonically_increasing_id()
    numbered = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_place", place).select(
            "*", F.shiftright("_place", 33).alias("_range"),
            (F.col("_place").bitwiseAND((1 << 33) - 1) + 1).alias("_local")) \
        .drop("_place").checkpoint(eager=True)
    counts = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(start)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), "_range")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("bigint"))
            .drop("_range", "_offset", "_local"))


def file_order(extra: list[str] | None = None) -> list[Column]:
    """(folder, file) by code point, then tie-breakers, all ascending, NULLs first."""
    cols = ["folder", "file"] + list(extra or [])
    return [F.col(c).asc_nulls_first() for c in cols]


def order_files(files: DataFrame) -> DataFrame:
    """Position (from 1) of each listed file in (folder, file) code-point order."""
    listed = files.select("folder", "file")
    return with_consecutive_index(listed, file_order(), start=1, name="pos") \
        .select("pos", "folder", "file")


def assign_ids(accepted: DataFrame, start: int, tie_breakers: list[str] | None = None
               ) -> DataFrame:
    """Number accepted files consecutively from ``start`` in (folder, file) order.

    The rows are written first, since Spark reads them twice to find balanced ranges: what was
    parsed from the files' bytes isn't parsed again.
    """
    return with_consecutive_index(stored(accepted, "accepted-files"), file_order(tie_breakers),
                                  start=start, name="id")


NEXT_ID_SQL = "SELECT coalesce(max(id), 0) + 1 AS next_id FROM catalog_frames"
