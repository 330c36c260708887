"""Library layout manifests.

The library files every image under a folder derived from its attributes:

* ``DARK``, ``BIAS``, ``DARK_FLAT``: ``root/object/camera/frame_type/filter/month``
* ``FLAT``: ``root/object/camera/frame_type/telescope/filter/month``
* anything else (NULL included): ``root/object/camera/telescope/filter/month``

with the file renamed ``<id padded to six digits>_<name>``.  These operators
only compute the locations, as manifest tables; applying a manifest is left to
the user's own tools, so nothing here moves a file.  Rows that cannot be
placed safely (a NULL part, or a part that is ``..``, contains ``/`` or starts
with ``/``) go to a reject table with a reason instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import filter_token, library_name, session_month, tel_token

DEFAULT_LIBRARY_ROOT = "/srv/astro/library"
CALIBRATION_TYPES = ("DARK", "BIAS", "DARK_FLAT")
FLAT_TYPE = "FLAT"
OWN_PREFIX = r"^([0-9]{6,})_"


@dataclass
class Planned:
    """Accepted rows with their planned location, and ``(id, reason)`` rejects."""

    rows: DataFrame
    rejects: DataFrame


def _unsafe(part: Column) -> Column:
    return (part == "..") | part.contains("/") | part.startswith("/")


def _layout_parts() -> list[Column]:
    """Folder parts under the root, NULL where a part is not used by the row's type."""
    ftype = F.col("frame_type")
    is_calib = ftype.isin(*CALIBRATION_TYPES)
    is_flat = ftype == FLAT_TYPE
    return [
        F.col("object"),
        F.col("camera"),
        F.when(is_calib | is_flat, ftype),
        F.when(~is_calib | ftype.isNull(), tel_token("telescope")),
        filter_token("filter"),
        session_month("obs_date"),
    ]


def _reject_reason(parts: list[Column]) -> Column:
    unsafe = F.lit(False)
    for p in parts:
        unsafe = unsafe | F.coalesce(_unsafe(p), F.lit(False))
    return (F.when(F.col("obs_date").isNull(), F.lit("null_obs_date"))
            .when(F.col("object").isNull(), F.lit("null_object"))
            .when(F.col("camera").isNull(), F.lit("null_camera"))
            .when(F.col("filter").isNull(), F.lit("null_filter"))
            .when(unsafe, F.lit("unsafe_path_part")))


def _join_path(root: str, parts: list[Column]) -> Column:
    """``root/part/...`` with NULL and empty parts dropped."""
    return F.concat_ws("/", F.lit(root.rstrip("/")), *[F.nullif(p, F.lit("")) for p in parts])


def plan_locations(frames: DataFrame, root: str, name_col: Column) -> DataFrame:
    """Add ``_reason`` (NULL when placeable), ``_dst_folder`` and ``_dst_file``."""
    parts = _layout_parts()
    return frames.withColumn("_reason", _reject_reason(parts)).withColumn(
        "_dst_folder", _join_path(root, parts)).withColumn("_dst_file", name_col)


def plan_layout(staged: DataFrame, root: str = DEFAULT_LIBRARY_ROOT) -> Planned:
    """Library location of every staged frame, keeping where it was before.

    The location before the planned move is ``orig_folder``/``orig_file``; ``folder`` and
    ``file`` of staged rows already hold a plan and are not read.
    """
    planned = plan_locations(staged, root, library_name(F.col("id"), F.col("orig_file")))
    rows = planned.filter(F.col("_reason").isNull()).select(
        "id", "orig_folder", "orig_file",
        F.col("_dst_folder").alias("folder"), F.col("_dst_file").alias("file")).distinct()
    rejects = planned.filter(F.col("_reason").isNotNull()).select(
        "id", F.col("_reason").alias("reason")).distinct()
    return Planned(rows=rows, rejects=rejects)


def _has_own_prefix() -> Column:
    prefix = F.regexp_extract(F.col("file"), OWN_PREFIX, 1)
    return (prefix != "") & (_strip_zeros(prefix) == F.col("id").cast("string"))


def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def relayout_catalog(catalog: DataFrame, root: str = DEFAULT_LIBRARY_ROOT) -> Planned:
    """Moves that bring every cataloged frame to its computed library location.

    A file that already starts with its own id keeps that prefix once.  Only
    rows whose location changes are listed, so applying the manifest and
    planning again gives nothing.
    """
    name = F.when(_has_own_prefix(), F.col("file")).otherwise(
        library_name(F.col("id"), F.col("file")))
    planned = plan_locations(catalog, root, name)
    moved = planned.filter(F.col("_reason").isNull()).filter(
        ~F.col("folder").eqNullSafe(F.col("_dst_folder"))
        | ~F.col("file").eqNullSafe(F.col("_dst_file")))
    rows = moved.select(
        "id", F.col("folder").alias("src_folder"), F.col("file").alias("src_file"),
        F.col("_dst_folder").alias("dst_folder"), F.col("_dst_file").alias("dst_file"),
        F.lit("move").alias("action"))
    rejects = planned.filter(F.col("_reason").isNotNull()).select(
        "id", F.col("_reason").alias("reason"))
    return Planned(rows=rows, rejects=rejects)


def revert_stage(staged: DataFrame) -> DataFrame:
    """Moves that put every staged file back where it was before the last move."""
    has_orig = F.col("orig_folder").isNotNull() & F.col("orig_file").isNotNull()
    changed = ~F.col("folder").eqNullSafe(F.col("orig_folder")) | \
        ~F.col("file").eqNullSafe(F.col("orig_file"))
    return staged.filter(has_orig & changed).select(
        "id", F.col("folder").alias("src_folder"), F.col("file").alias("src_file"),
        F.col("orig_folder").alias("dst_folder"), F.col("orig_file").alias("dst_file"),
        F.lit("move").alias("action")).distinct()


def repair_library_ids(catalog: DataFrame) -> DataFrame:
    """File names whose numeric prefix disagrees with the id, with their renames.

    ``rename`` rows get the id (at least six digits) in place of the prefix;
    names without a prefix are reported as ``no_prefix``.
    """
    named = catalog.filter(F.col("file").isNotNull())
    prefix = F.regexp_extract(F.col("file"), OWN_PREFIX, 1)
    has_prefix = prefix != ""
    same = _strip_zeros(prefix) == F.col("id").cast("string")
    rest = F.regexp_replace(F.col("file"), r"^[0-9]{6,}", "")
    status = F.when(~has_prefix, F.lit("no_prefix")).when(~same, F.lit("rename"))
    new_file = F.when(has_prefix & ~same, F.concat(F.format_string("%06d", F.col("id")), rest))
    return named.select("id", "folder", F.col("file").alias("old_file"),
                        new_file.alias("new_file"), status.alias("status")) \
        .filter(F.col("status").isNotNull())


REVERT_STAGE_SQL = """
SELECT DISTINCT id, folder AS src_folder, file AS src_file, orig_folder AS dst_folder,
       orig_file AS dst_file, 'move' AS action
FROM staged_frames
WHERE orig_folder IS NOT NULL AND orig_file IS NOT NULL
  AND (folder IS DISTINCT FROM orig_folder OR file IS DISTINCT FROM orig_file)
"""

REPAIR_LIBRARY_IDS_SQL = """
WITH p AS (
  SELECT id, folder, file, regexp_extract(file, '^([0-9]{6,})_', 1) AS prefix
  FROM catalog_frames WHERE file IS NOT NULL),
s AS (
  SELECT *, CASE WHEN prefix = '' THEN 'no_prefix'
                 WHEN regexp_replace(prefix, '^0+([0-9])', '\\1') <> CAST(id AS VARCHAR)
                 THEN 'rename' END AS status
  FROM p)
SELECT id, folder, file AS old_file,
       CASE WHEN status = 'rename'
            THEN printf('%06d', id) || regexp_replace(file, '^[0-9]{6,}', '') END AS new_file,
       status
FROM s WHERE status IS NOT NULL
"""
