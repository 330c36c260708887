"""Comparing catalog, library files and backup by content.

Everything is matched by content hash and exact location; nothing is copied or repaired
here. File bytes are hashed where they are read and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import content_hash
from skyledger.operators.dedup import first_by_hash
from skyledger.operators.hot_keys import join_groups
from skyledger.operators.integrity import RESTORE_FROM_BACKUP_SQL, first_backups

LOCATION = ["folder", "file"]


def reconcile_backup(catalog: DataFrame, backup: DataFrame) -> DataFrame:
    """Which content catalog and backup share, and which only one of them has.

    One row per hash with the lowest id and the number of frames (catalog) or of distinct
    locations (backup) on each side; all rows without a hash form one ``unhashed`` row.
    """
    nothing = F.lit(None).cast("bigint")
    places = backup.groupBy("md5sum", *LOCATION).agg(F.min("id").alias("id"))
    both = catalog.select("md5sum", F.col("id").alias("catalog_id"), F.lit(1).alias("_catalog"),
                          nothing.alias("backup_id"), F.lit(0).alias("_backup")).unionByName(
        places.select("md5sum", nothing.alias("catalog_id"), F.lit(0).alias("_catalog"),
                      F.col("id").alias("backup_id"), F.lit(1).alias("_backup")))
    counted = both.groupBy("md5sum").agg(
        F.min("catalog_id").alias("catalog_id"), F.sum("_catalog").alias("n_catalog"),
        F.min("backup_id").alias("backup_id"), F.sum("_backup").alias("n_backup"))
    status = (F.when(F.col("md5sum").isNull(), "unhashed").when(F.col("n_backup") == 0, "catalog_only")
              .when(F.col("n_catalog") == 0, "backup_only").otherwise("both"))
    return counted.select("md5sum", status.alias("status"), "catalog_id", "n_catalog",
                          "backup_id", "n_backup")


def restore_copy_collisions(manifest: DataFrame) -> DataFrame:
    """Actions of a restore manifest whose backup file is the source of several copies."""
    source = ["new_folder", "new_file"]
    shared = manifest.groupBy(*source).agg(F.count(F.lit(1)).alias("n_copies")) \
        .filter(F.col("n_copies") > 1)
    return join_groups(manifest, shared, source, ["old_id"]).select(
        "old_id", "old_folder", "old_file", "new_id", "new_folder", "new_file", "n_copies")


def verify_library_files(files: DataFrame, catalog: DataFrame, backup: DataFrame) -> DataFrame:
    """Each file on disk with what its content says about it.

    A file's entries are the catalog rows at its location or, if there are none, those that
    were there originally. ``intact``: an entry has the file's hash. ``damaged``: an entry has
    another one; the backup file that can repair it is named. ``unhashed``: no entry has a
    hash. ``misplaced``: no entries, but the content is cataloged elsewhere. ``unknown``:
    neither. ``id`` is the lowest one that the status rests on.
    """
    hashed = files.select(*LOCATION, content_hash("content").alias("md5sum"))
    entries = catalog.select("id", "md5sum", F.inline(F.array(
        F.struct(F.lit(0).alias("rank"), "folder", "file"),
        F.struct(F.lit(1).alias("rank"), F.col("orig_folder").alias("folder"),
                 F.col("orig_file").alias("file"))))).dropna(subset=LOCATION)
    has_hash = F.col("md5sum").isNotNull()
    at_place = entries.groupBy(*LOCATION).agg(
        F.min(F.struct("rank", "id")).alias("_any"),
        F.min(F.when(has_hash, F.struct("rank", "id", "md5sum"))).alias("_hashed"))
    same = entries.filter(has_hash).groupBy(*LOCATION, "md5sum").agg(
        F.min(F.struct("rank", "id")).alias("_same"))
    elsewhere = first_by_hash(catalog)
    found = join_groups(hashed.join(at_place, LOCATION, "left").join(
        same, [*LOCATION, "md5sum"], "left"), elsewhere, ["md5sum"], LOCATION, "left")

    rank = F.col("_any.rank")
    status = (F.when(F.col("_same.rank") == rank, "intact")
              .when(F.col("_hashed.rank") == rank, "damaged")
              .when(rank.isNotNull(), "unhashed")
              .when(F.col("first_id").isNotNull(), "misplaced").otherwise("unknown"))
    judged = found.withColumn("status", status)
    is_damaged = F.col("status") == "damaged"
    judged = judged.select(
        *LOCATION, "status",
        F.when(F.col("status") == "intact", F.col("_same.id")).when(is_damaged, F.col("_hashed.id"))
        .when(F.col("status") == "unhashed", F.col("_any.id"))
        .when(F.col("status") == "misplaced", F.col("first_id")).alias("id"),
        F.when(is_damaged, F.col("_hashed.md5sum")).alias("md5sum"))
    return join_groups(judged, first_backups(backup), ["md5sum"], LOCATION, "left").select(
        *LOCATION, "status", "id", F.col("_backup.folder").alias("backup_folder"),
        F.col("_backup.file").alias("backup_file"))


RECONCILE_BACKUP_SQL = """
WITH c AS (SELECT md5sum, min(id) AS id, count(*) AS n FROM catalog_frames GROUP BY md5sum),
b AS (SELECT md5sum, min(id) AS id, count(DISTINCT (folder, file)) AS n
      FROM backup_frames GROUP BY md5sum)
SELECT coalesce(c.md5sum, b.md5sum) AS md5sum,
       CASE WHEN coalesce(c.md5sum, b.md5sum) IS NULL THEN 'unhashed'
            WHEN b.n IS NULL THEN 'catalog_only' WHEN c.n IS NULL THEN 'backup_only'
            ELSE 'both' END AS status,
       c.id AS catalog_id, coalesce(c.n, 0) AS n_catalog,
       b.id AS backup_id, coalesce(b.n, 0) AS n_backup
FROM c FULL JOIN b ON c.md5sum IS NOT DISTINCT FROM b.md5sum
"""

RESTORE_COPY_COLLISIONS_SQL = f"""
WITH m AS ({RESTORE_FROM_BACKUP_SQL}),
n AS (SELECT *, count(*) OVER (PARTITION BY new_folder, new_file) AS n_copies FROM m)
SELECT old_id, old_folder, old_file, new_id, new_folder, new_file, n_copies FROM n WHERE n_copies > 1
"""

VERIFY_LIBRARY_FILES_SQL = f"""
WITH f AS (SELECT folder, file, md5(content) AS h, row_number() OVER () AS k FROM library_files),
now AS (SELECT f.k, c.id, c.md5sum FROM f JOIN catalog_frames c ON c.folder = f.folder AND c.file = f.file),
e AS (
  SELECT * FROM now UNION ALL
  SELECT f.k, c.id, c.md5sum FROM f JOIN catalog_frames c
    ON c.orig_folder = f.folder AND c.orig_file = f.file
  WHERE f.k NOT IN (SELECT k FROM now)),
s AS (
  SELECT f.*, (SELECT min(id) FROM e WHERE e.k = f.k AND e.md5sum = f.h) AS same,
         (SELECT min(id) FROM e WHERE e.k = f.k AND e.md5sum <> f.h) AS other,
         (SELECT min(id) FROM e WHERE e.k = f.k) AS entry,
         (SELECT min(id) FROM catalog_frames c WHERE c.md5sum = f.h) AS elsewhere
  FROM f),
r AS ({RESTORE_FROM_BACKUP_SQL})
SELECT s.folder, s.file,
       CASE WHEN same IS NOT NULL THEN 'intact' WHEN other IS NOT NULL THEN 'damaged'
            WHEN entry IS NOT NULL THEN 'unhashed' WHEN elsewhere IS NOT NULL THEN 'misplaced'
            ELSE 'unknown' END AS status,
       coalesce(same, other, entry, elsewhere) AS id,
       r.new_folder AS backup_folder, r.new_file AS backup_file
FROM s LEFT JOIN r ON s.same IS NULL AND r.old_id = s.other
"""
