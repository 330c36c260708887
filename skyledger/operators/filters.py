"""Row filters over the catalog.

Each is a plain predicate, so Catalyst pushes it into the Parquet scan and
prunes every column the caller does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import is_calibration_object

# The only text of ``purged``/``bad`` that excludes a frame ('true' and '1.0' do not).
FLAG_SET = "TRUE"


def flagged(col: str) -> Column:
    return F.col(col).eqNullSafe(FLAG_SET)


def is_usable_target() -> Column:
    """A real target (non-NULL, not calibration) that is neither purged nor bad."""
    obj = F.col("object")
    return obj.isNotNull() & ~is_calibration_object(obj) & ~flagged("purged") & ~flagged("bad")


def light_frames(catalog: DataFrame) -> DataFrame:
    """Frames whose type is exactly ``LIGHT``: ``id, folder, file``."""
    return catalog.filter(F.col("frame_type") == "LIGHT").select("id", "folder", "file")


def calibration_frames(catalog: DataFrame) -> DataFrame:
    """Frames filed under a reserved calibration or masters object name.

    The names are ``LIKE`` patterns ignoring ASCII case in which each ``_``
    stands for any one character: ``xcalibrationy`` matches, ``Darks`` does not.
    """
    return catalog.filter(is_calibration_object("object")).select("id", "object", "frame_type")


def usable_target_frames(catalog: DataFrame) -> DataFrame:
    """Frames of real targets that are neither purged nor bad."""
    return catalog.filter(is_usable_target()).select("id", "object", "purged", "bad")


def missing_hashes(catalog: DataFrame) -> DataFrame:
    """Frames with no content hash (an empty string is a hash)."""
    return catalog.filter(F.col("md5sum").isNull()).select(
        "id", "folder", "file", "orig_folder", "orig_file")


def flagged_duplicates(catalog: DataFrame) -> DataFrame:
    """Frames whose stored ``duplicate`` flag is true, used as stored."""
    return catalog.filter(F.col("duplicate")).select("id", "md5sum", "folder", "file")


LIGHT_FRAMES_SQL = "SELECT id, folder, file FROM catalog_frames WHERE frame_type = 'LIGHT'"

CALIBRATION_FRAMES_SQL = """
SELECT id, object, frame_type FROM catalog_frames
WHERE object ILIKE '_CALIBRATION_' OR object ILIKE '_MASTERS_'
"""

USABLE_TARGET_FRAMES_SQL = """
SELECT id, object, purged, bad FROM catalog_frames
WHERE object IS NOT NULL
  AND NOT (object ILIKE '_CALIBRATION_' OR object ILIKE '_MASTERS_')
  AND purged IS DISTINCT FROM 'TRUE' AND bad IS DISTINCT FROM 'TRUE'
"""

MISSING_HASHES_SQL = """
SELECT id, folder, file, orig_folder, orig_file FROM catalog_frames WHERE md5sum IS NULL
"""

FLAGGED_DUPLICATES_SQL = """
SELECT id, md5sum, folder, file FROM catalog_frames WHERE duplicate
"""
