"""Content-hash deduplication.

Hash groups are found with aggregations (partial aggregation next to the scan,
so a hash held by a large share of the rows costs one row per task in the
shuffle) and joined back with the rows of each hash dealt to many tasks; no window
ever buffers a whole hash group in one task.  A NULL hash never forms a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.hot_keys import join_groups


def cataloged_hashes(catalog: DataFrame) -> DataFrame:
    """Non-NULL hashes of the catalog (repeats kept; use in semi and anti joins)."""
    return catalog.select("md5sum").filter(F.col("md5sum").isNotNull())


def new_frames(frames: DataFrame, catalog: DataFrame, include_duplicates: bool = False
               ) -> DataFrame:
    """Frames whose content is not yet cataloged; copies inside the batch all stay."""
    if include_duplicates:
        return frames
    return frames.join(cataloged_hashes(catalog), "md5sum", "left_anti")


def find_duplicates(catalog: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(id, other_id)`` pairs of frames with the same non-NULL hash, including
    each frame with itself, with the other frame's location.

    With ``ids`` (a DataFrame with an ``id`` column) only the requested frames
    are looked up.  Without it every frame is, and the output grows with the
    square of a hash group's size; Spark's adaptive skew-join handling splits
    a large group across tasks.
    """
    left = catalog.filter(F.col("md5sum").isNotNull()).select("id", "md5sum")
    if ids is not None:
        left = left.join(ids.select("id"), "id", "left_semi")
    right = catalog.filter(F.col("md5sum").isNotNull()).select(
        F.col("id").alias("other_id"), F.col("md5sum").alias("_h"),
        F.col("folder").alias("other_folder"), F.col("file").alias("other_file"))
    return left.join(right, left["md5sum"] == right["_h"], "inner").select(
        "id", "other_id", "other_folder", "other_file")


def first_by_hash(frames: DataFrame) -> DataFrame:
    """Lowest id per non-NULL hash: ``(md5sum, first_id)``."""
    return frames.filter(F.col("md5sum").isNotNull()).groupBy("md5sum").agg(
        F.min("id").alias("first_id"))


def match_by_hash(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair each old row that has a hash with the lowest new id of that hash."""
    return join_groups(old.select(F.col("id").alias("old_id"), "md5sum"), first_by_hash(new),
                       ["md5sum"], ["old_id"]).select("old_id", F.col("first_id").alias("new_id"))


def _with_group(catalog: DataFrame) -> DataFrame:
    """The catalog with ``_n``, the rows that share a frame's hash, and ``_keep``, their
    lowest id; both are NULL without a hash.  Only hashes held twice are joined back."""
    copies = catalog.filter(F.col("md5sum").isNotNull()).groupBy("md5sum").agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_keep")).filter(F.col("_n") > 1)
    has_hash = F.col("md5sum").isNotNull()
    return join_groups(catalog, copies, ["md5sum"], ["id"], "left") \
        .withColumn("_n", F.when(has_hash, F.coalesce("_n", F.lit(1)))) \
        .withColumn("_keep", F.when(has_hash, F.coalesce("_keep", "id")))


def mark_duplicates(catalog: DataFrame) -> DataFrame:
    """Every catalog row with ``instances``, ``duplicate`` and ``delete_me``.

    Within a hash group the lowest id is kept (``delete_me`` false) and all
    other rows are marked; rows without a hash get NULL in all three.
    """
    return _with_group(catalog.select("id", "md5sum")).select(
        "id", F.col("_n").alias("instances"), (F.col("_n") > 1).alias("duplicate"),
        (F.col("id") != F.col("_keep")).alias("delete_me"))


def with_duplicate_flags(catalog: DataFrame) -> DataFrame:
    """The catalog with ``duplicate`` and ``instances`` recomputed, other columns unchanged."""
    new = {"duplicate": F.col("_n") > 1, "instances": F.col("_n")}
    return _with_group(catalog).select(*[new.get(c, F.col(c)).alias(c) for c in catalog.columns])


def duplicate_group_report(catalog: DataFrame) -> DataFrame:
    """Every hash held by two or more frames: count, kept id, all ids, folders."""
    have = catalog.filter(F.col("md5sum").isNotNull())
    return have.groupBy("md5sum").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("id").alias("keep_id"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count_distinct("folder").alias("n_folders"),
    ).filter(F.col("n") >= 2)


FIND_DUPLICATES_SQL = """
SELECT a.id, b.id AS other_id, b.folder AS other_folder, b.file AS other_file
FROM catalog_frames a JOIN catalog_frames b ON a.md5sum = b.md5sum
"""

MATCH_BY_HASH_SQL = """
WITH firsts AS (
  SELECT md5sum, min(id) AS new_id FROM backup_frames WHERE md5sum IS NOT NULL GROUP BY md5sum)
SELECT c.id AS old_id, f.new_id FROM catalog_frames c JOIN firsts f ON c.md5sum = f.md5sum
"""

MARK_DUPLICATES_SQL = """
WITH g AS (
  SELECT md5sum, count(*) AS instances, min(id) AS keep_id
  FROM catalog_frames WHERE md5sum IS NOT NULL GROUP BY md5sum)
SELECT c.id, g.instances, g.instances > 1 AS duplicate,
       CASE WHEN g.keep_id IS NULL THEN NULL ELSE c.id <> g.keep_id END AS delete_me
FROM catalog_frames c LEFT JOIN g ON c.md5sum = g.md5sum
"""

DUPLICATE_GROUP_REPORT_SQL = """
SELECT md5sum, count(*) AS n, min(id) AS keep_id, list_sort(list(id)) AS ids,
       count(DISTINCT folder) AS n_folders
FROM catalog_frames WHERE md5sum IS NOT NULL GROUP BY md5sum HAVING count(*) >= 2
"""


def stale_duplicate_flags(catalog: DataFrame, include_unset: bool = False) -> DataFrame:
    """Frames whose stored ``duplicate``/``instances`` disagree with the values
    recomputed from the hashes (NULL-safe), with both versions side by side.

    By default only frames that have a stored flag are checked; with
    ``include_unset`` frames never flagged are listed too."""
    marked = _with_group(catalog.select(
        "id", "md5sum", F.col("instances").alias("instances_stored"),
        F.col("duplicate").alias("duplicate_stored"))).select(
        "*", F.col("_n").alias("instances_now"), (F.col("_n") > 1).alias("duplicate_now"))
    stale = ~F.col("instances_stored").eqNullSafe(F.col("instances_now")) | \
        ~F.col("duplicate_stored").eqNullSafe(F.col("duplicate_now"))
    if not include_unset:
        stale = stale & (F.col("instances_stored").isNotNull()
                         | F.col("duplicate_stored").isNotNull())
    return marked.filter(stale).select("id", "md5sum", "instances_stored", "instances_now",
                                       "duplicate_stored", "duplicate_now")


STALE_DUPLICATE_FLAGS_SQL = f"""
WITH m AS ({MARK_DUPLICATES_SQL})
SELECT c.id, c.md5sum, c.instances AS instances_stored, m.instances AS instances_now,
       c.duplicate AS duplicate_stored, m.duplicate AS duplicate_now
FROM catalog_frames c JOIN m ON c.id = m.id
WHERE (c.instances IS DISTINCT FROM m.instances OR c.duplicate IS DISTINCT FROM m.duplicate)
  AND (c.instances IS NOT NULL OR c.duplicate IS NOT NULL)
"""
