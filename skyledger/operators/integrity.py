"""Restore planning, manifest checks and hash backfill.

A backup volume is matched to the catalog by content hash; the result is a
``copy`` manifest that a user applies with their own tools.  Checks report
the actions that would fail before anything is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import content_hash
from skyledger.operators.hot_keys import join_groups
from skyledger.operators.key_filter import possibly_in


def first_backups(backup: DataFrame) -> DataFrame:
    """Per non-NULL hash the lowest-id backup file, as ``md5sum, _backup``."""
    return backup.filter(F.col("md5sum").isNotNull()).groupBy("md5sum").agg(
        F.min(F.struct("id", "folder", "file")).alias("_backup"))


def restore_from_backup(catalog: DataFrame, backup: DataFrame) -> DataFrame:
    """Copy manifest: each hashed catalog row with the lowest-id backup file of
    the same content.  Several catalog rows may take the same backup file."""
    old = catalog.filter(F.col("md5sum").isNotNull()).select(
        F.col("id").alias("old_id"), F.col("folder").alias("old_folder"),
        F.col("file").alias("old_file"), "md5sum")
    return join_groups(old, first_backups(backup), ["md5sum"], ["old_id"]).select(
        "old_id", F.col("_backup.id").alias("new_id"), "old_folder", "old_file",
        F.col("_backup.folder").alias("new_folder"), F.col("_backup.file").alias("new_file"),
        F.lit("copy").alias("action"))


def _path(folder: str, file: str) -> Column:
    return F.concat(F.col(folder), F.lit("/"), F.col(file))


def check_manifest(manifest: DataFrame, backup: DataFrame) -> DataFrame:
    """Actions of a restore manifest that would fail, one row per (action, error).

    ``missing_source``: no backup file at the new location; ``missing_destination``:
    no catalog location; ``duplicate_destination``: another action writes the
    same location.  Each test becomes a flag on the manifest row, and the flags
    are exploded into error rows in one pass.  Any number of actions may share a
    file or a location, or lack one: they are spread over tasks.
    """
    rows = manifest.select("old_id", "new_folder", "new_file",
                           _path("old_folder", "old_file").alias("old"),
                           _path("new_folder", "new_file").alias("new"))
    sources = backup.select(F.col("folder").alias("new_folder"),
                            F.col("file").alias("new_file")).distinct() \
        .withColumn("_has_source", F.lit(True))
    shared = rows.filter(F.col("old").isNotNull()).groupBy("old").agg(
        F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
        "old", F.lit(True).alias("_shared"))
    flagged = join_groups(rows, sources, ["new_folder", "new_file"], ["old_id"], "left")
    flagged = join_groups(flagged, shared, ["old"], ["old_id"], "left")
    errors = F.array_compact(F.array(
        F.when(F.col("_has_source").isNull(), F.lit("missing_source")),
        F.when(F.col("old").isNull(), F.lit("missing_destination")),
        F.when(F.col("_shared"), F.lit("duplicate_destination"))))
    return flagged.select(F.col("old_id").alias("id"), "old", "new",
                          F.explode(errors).alias("error"))


def file_hashes(files: DataFrame) -> DataFrame:
    """``(folder, file, md5sum)`` of a file listing, hashed where the bytes are
    read; copies listed twice at one location collapse to one row."""
    hashed = files.select("folder", "file", content_hash("content").alias("md5sum"))
    return hashed.groupBy("folder", "file").agg(F.min("md5sum").alias("md5sum"))


def backfill_hashes(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """The whole catalog with missing hashes computed from files on disk.

    A row without a hash is looked up at its catalog location, then at its
    original location; if neither exists its ``file_not_found`` becomes true.
    Rows that already have a hash are unchanged, and their files aren't hashed.
    """
    unhashed = catalog.filter(F.col("md5sum").isNull())
    wanted = unhashed.select("folder", "file").unionByName(unhashed.select(
        F.col("orig_folder").alias("folder"), F.col("orig_file").alias("file"))).dropna()
    hashes = file_hashes(possibly_in(files, ["folder", "file"], wanted))
    at_loc = hashes.select(F.col("folder"), F.col("file"), F.col("md5sum").alias("_h_loc"))
    at_orig = hashes.select(F.col("folder").alias("orig_folder"),
                            F.col("file").alias("orig_file"), F.col("md5sum").alias("_h_orig"))
    found = join_groups(unhashed, at_loc, ["folder", "file"], ["id"], "left")
    found = join_groups(found, at_orig, ["orig_folder", "orig_file"], ["id"], "left")
    h = F.coalesce(F.col("_h_loc"), F.col("_h_orig"))
    cols = catalog.columns
    filled = found.select(*[
        h.alias("md5sum") if c == "md5sum"
        else h.isNull().alias("file_not_found") if c == "file_not_found"
        else F.col(c) for c in cols])
    return catalog.filter(F.col("md5sum").isNotNull()).unionByName(filled)


RESTORE_FROM_BACKUP_SQL = """
WITH firsts AS (
  SELECT md5sum, min(id) AS new_id FROM backup_frames WHERE md5sum IS NOT NULL GROUP BY md5sum),
loc AS (
  SELECT DISTINCT f.md5sum, f.new_id, b.folder AS new_folder, b.file AS new_file
  FROM firsts f JOIN backup_frames b ON b.id = f.new_id AND b.md5sum = f.md5sum)
SELECT c.id AS old_id, l.new_id, c.folder AS old_folder, c.file AS old_file,
       l.new_folder, l.new_file, 'copy' AS action
FROM catalog_frames c JOIN loc l ON c.md5sum = l.md5sum
"""

CHECK_MANIFEST_SQL = f"""
WITH m AS ({RESTORE_FROM_BACKUP_SQL}),
r AS (SELECT *, old_folder || '/' || old_file AS old, new_folder || '/' || new_file AS new FROM m)
SELECT old_id AS id, old, new, 'missing_source' AS error FROM r
WHERE NOT EXISTS (SELECT 1 FROM backup_frames b WHERE b.folder = r.new_folder AND b.file = r.new_file)
UNION ALL
SELECT old_id, old, new, 'missing_destination' FROM r WHERE old IS NULL
UNION ALL
SELECT old_id, old, new, 'duplicate_destination' FROM r
WHERE old IN (SELECT old FROM r WHERE old IS NOT NULL GROUP BY old HAVING count(*) > 1)
"""

BACKFILL_HASHES_SQL = """
WITH h AS (
  SELECT folder, file, min(md5(content)) AS md5sum FROM library_files GROUP BY folder, file)
SELECT c.id,
       CASE WHEN c.md5sum IS NOT NULL THEN c.md5sum ELSE coalesce(a.md5sum, b.md5sum) END AS md5sum,
       CASE WHEN c.md5sum IS NOT NULL THEN c.file_not_found
            ELSE coalesce(a.md5sum, b.md5sum) IS NULL END AS file_not_found
FROM catalog_frames c
LEFT JOIN h a ON c.md5sum IS NULL AND a.folder = c.folder AND a.file = c.file
LEFT JOIN h b ON c.md5sum IS NULL AND b.folder = c.orig_folder AND b.file = c.orig_file
"""
