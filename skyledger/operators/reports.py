"""Exposure, calibration and equipment reports over the catalog.

All reports are one aggregation each: Spark computes partial aggregates next
to the scan and shuffles only one row per group and task, so a target that
holds a large share of all frames costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import (
    clean_filter, field_of_view, is_calibration_object, normalized_frame_type, obs_day,
    session_month, session_night,
)
from skyledger.operators.filters import flagged, is_usable_target
from skyledger.operators.ids import with_consecutive_index


def target_summary(catalog: DataFrame) -> DataFrame:
    """Exposure per (object, filter, observation date) over usable target frames.

    ``camera`` and ``exposure`` come from the group's lowest id and
    ``total_exposure`` is that exposure times the frame count, the report's
    historical formula; ``sum_exposure`` is the true total.
    """
    usable = catalog.filter(is_usable_target()).select(
        "id", "object", "filter", obs_day("obs_date").alias("date"), "camera", "exposure")
    grouped = usable.groupBy("object", "filter", "date").agg(
        F.min_by(F.struct("camera", "exposure"), "id").alias("_first"),
        F.count(F.lit(1)).alias("n"),
        F.sum("exposure").alias("sum_exposure"),
    )
    return grouped.select(
        "object", "filter", "date",
        F.col("_first.camera").alias("camera"),
        F.col("_first.exposure").alias("exposure"),
        "n",
        (F.col("_first.exposure") * F.col("n")).alias("total_exposure"),
        "sum_exposure",
    )


def order_targets(catalog: DataFrame) -> DataFrame:
    """The target summary with its report position ``pos`` (object, filter,
    date ascending, NULLs first)."""
    summary = target_summary(catalog).select("object", "filter", "date", "n", "total_exposure")
    order = [F.col(c).asc_nulls_first() for c in ("object", "filter", "date")]
    return with_consecutive_index(summary, order, start=1, name="pos").select(
        "pos", "object", "filter", "date", "n", "total_exposure")


def calibration_summary(catalog: DataFrame) -> DataFrame:
    """Count and summed exposure of calibration frames per camera, frame type,
    filter, folder and date (purged and bad frames included)."""
    calib = catalog.filter(is_calibration_object("object"))
    return calib.groupBy(
        "camera", "frame_type", "filter", "folder", obs_day("obs_date").alias("date")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("exposure").alias("total_exposure")).select(
        "camera", "frame_type", "filter", "folder", "date", "n", "total_exposure")


def camera_dimensions(cameras: DataFrame) -> DataFrame:
    """One row per camera name (the highest-priority entry)."""
    return cameras.groupBy("camera_name").agg(
        F.min_by(F.struct("x_res", "y_res", "pixel_size"), "priority").alias("_d")
    ).select("camera_name", "_d.x_res", "_d.y_res", "_d.pixel_size")


def image_scales(catalog: DataFrame, cameras: DataFrame) -> DataFrame:
    """Field of view in arcminutes per (object, camera) for light frames of
    listed cameras; the focal length is that of the group's lowest id."""
    lights = catalog.filter(F.lower(F.col("frame_type")) == "light")
    groups = lights.groupBy("object", "camera").agg(
        F.min_by("focal_length", "id").alias("focal_length"))
    dims = camera_dimensions(cameras)
    joined = groups.join(dims, groups["camera"] == dims["camera_name"], "inner")
    return joined.select(
        "object", "camera", "x_res", "y_res", "pixel_size",
        field_of_view(F.col("pixel_size"), F.col("x_res"), F.col("focal_length")).alias("x_scale"),
        field_of_view(F.col("pixel_size"), F.col("y_res"), F.col("focal_length")).alias("y_scale"),
    )


def field_of_view_per_frame(catalog: DataFrame, cameras: DataFrame) -> DataFrame:
    """Field of view of every frame whose camera is listed: ``id, x_scale, y_scale``."""
    dims = camera_dimensions(cameras)
    frames = catalog.select("id", "camera", "focal_length")
    joined = frames.join(dims, frames["camera"] == dims["camera_name"], "inner")
    return joined.select(
        "id",
        field_of_view(F.col("pixel_size"), F.col("x_res"), F.col("focal_length")).alias("x_scale"),
        field_of_view(F.col("pixel_size"), F.col("y_res"), F.col("focal_length")).alias("y_scale"),
    )


def file_location_updates(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Each id present in both snapshots with its location now and before."""
    now = current.select(F.col("id").alias("temp_id"), F.col("file").alias("new_file"),
                         F.col("folder").alias("new_folder"))
    before = previous.select(F.col("id").alias("temp_id"), F.col("file").alias("old_file"),
                             F.col("folder").alias("old_folder"))
    return now.join(before, "temp_id", "inner").select(
        "temp_id", "new_file", "new_folder", "old_file", "old_folder")


def snapshot_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Per id: added, removed, moved, edited or moved_edited between snapshots."""
    located = ["folder", "file"]
    edited = ["object", "frame_type", "filter", "exposure", "md5sum"]
    cols = located + edited
    now = current.select("id", *[F.col(c).alias(f"n_{c}") for c in cols],
                         F.lit(True).alias("_in_now"))
    before = previous.select("id", *[F.col(c).alias(f"p_{c}") for c in cols],
                             F.lit(True).alias("_in_before"))
    both = now.join(before, "id", "full_outer")

    def differs(names):
        out = F.lit(False)
        for c in names:
            out = out | ~F.col(f"n_{c}").eqNullSafe(F.col(f"p_{c}"))
        return out

    moved, edit = differs(located), differs(edited)
    change = (F.when(F.col("_in_before").isNull(), F.lit("added"))
              .when(F.col("_in_now").isNull(), F.lit("removed"))
              .when(moved & edit, F.lit("moved_edited"))
              .when(moved, F.lit("moved"))
              .when(edit, F.lit("edited")))
    return both.select("id", change.alias("change")).filter(F.col("change").isNotNull())


def equipment_usage_by_month(catalog: DataFrame) -> DataFrame:
    """Frames and light-frame hours per camera, telescope and observing month."""
    is_light = normalized_frame_type("frame_type") == "LIGHT"
    return catalog.groupBy(
        "camera", "telescope", session_month("obs_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_frames"),
        (F.coalesce(F.sum(F.when(is_light, F.col("exposure"))), F.lit(0.0)) / 3600)
        .alias("light_hours"),
    )


def integration_by_target_filter(catalog: DataFrame) -> DataFrame:
    """Integration time, frames and nights per target and filter, with spelling
    variants of a target (case, outer blanks) and filter merged."""
    lights = catalog.filter(
        is_usable_target() & (normalized_frame_type("frame_type") == "LIGHT"))
    keyed = lights.select(
        F.upper(F.trim(F.col("object"))).alias("target"),
        clean_filter(F.trim(F.col("filter"))).alias("filter_key"),
        "exposure",
        session_night("obs_date").alias("night"),
    )
    return keyed.groupBy("target", "filter_key").agg(
        F.count(F.lit(1)).alias("n_frames"),
        (F.sum("exposure") / 3600).alias("hours"),
        F.count_distinct("night").alias("n_nights"),
        F.min("night").alias("first_night"),
        F.max("night").alias("last_night"),
    ).select("target", "filter_key", "n_frames", "hours", "n_nights", "first_night",
             "last_night")


def calibration_coverage(catalog: DataFrame) -> DataFrame:
    """For each light group, whether matching flats, darks and biases exist.

    Light groups are (object, camera, filter, exposure, observing month).  A
    flat matches on camera, filter and month; a dark on camera and exposure; a
    bias on camera.  Purged and bad frames are ignored and NULL never matches.
    Each calibration kind is reduced to its distinct keys before the joins.
    """
    kept = catalog.filter(~flagged("purged") & ~flagged("bad")).select(
        normalized_frame_type("frame_type").alias("ftype"), "object", "camera", "filter",
        "exposure", session_month("obs_date").alias("month"))
    lights = kept.filter(F.col("ftype") == "LIGHT").groupBy(
        "object", "camera", "filter", "exposure", "month").agg(
        F.count(F.lit(1)).alias("n_lights"))
    flats = kept.filter(F.col("ftype") == "FLAT").select(
        F.col("camera").alias("f_camera"), F.col("filter").alias("f_filter"),
        F.col("month").alias("f_month")).distinct().withColumn("has_flat", F.lit(True))
    darks = kept.filter(F.col("ftype") == "DARK").select(
        F.col("camera").alias("d_camera"), F.col("exposure").alias("d_exposure")
    ).distinct().withColumn("has_dark", F.lit(True))
    biases = kept.filter(F.col("ftype") == "BIAS").select(
        F.col("camera").alias("b_camera")).distinct().withColumn("has_bias", F.lit(True))
    out = lights.join(flats, (lights["camera"] == flats["f_camera"])
                      & (lights["filter"] == flats["f_filter"])
                      & (lights["month"] == flats["f_month"]), "left")
    out = out.join(darks, (out["camera"] == darks["d_camera"])
                   & (out["exposure"] == darks["d_exposure"]), "left")
    out = out.join(biases, out["camera"] == biases["b_camera"], "left")
    return out.select(
        "object", "camera", "filter", "exposure", "month", "n_lights",
        F.coalesce("has_flat", F.lit(False)).alias("has_flat"),
        F.coalesce("has_dark", F.lit(False)).alias("has_dark"),
        F.coalesce("has_bias", F.lit(False)).alias("has_bias"),
    )


def catalog_integrity_report(catalog: DataFrame, id_repairs: DataFrame) -> DataFrame:
    """One-row health summary of the catalog.

    ``id_repairs`` is the output of :func:`skyledger.operators.layout.repair_library_ids`.
    Three one-row aggregates are combined on a constant key.
    """
    counts = catalog.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("md5sum").isNull()).alias("null_md5"),
        F.count_if(F.col("file_not_found")).alias("not_found"),
        F.count_if(F.col("obs_date").isNull()).alias("null_obs_date"),
        F.count_if(F.col("camera") == "<unknown>").alias("unknown_camera"),
        F.count_if(F.col("telescope") == "<unknown>").alias("unknown_telescope"),
    ).withColumn("_k", F.lit(1))
    per_hash = catalog.filter(F.col("md5sum").isNotNull()).groupBy("md5sum").agg(
        F.count(F.lit(1)).alias("_n"))
    copies = per_hash.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("copy_rows")).withColumn("_k", F.lit(1))
    names = id_repairs.agg(
        F.count_if(F.col("status") == "rename").alias("bad_prefix"),
        F.count_if(F.col("status") == "no_prefix").alias("no_prefix"),
    ).withColumn("_k", F.lit(1))
    return counts.join(copies, "_k").join(names, "_k").select(
        "n_rows", "null_md5", "copy_rows", "not_found", "null_obs_date", "unknown_camera",
        "unknown_telescope", "bad_prefix", "no_prefix")


TARGET_SUMMARY_SQL = """
WITH usable AS (
  SELECT id, object, filter, CAST(obs_date AS DATE) AS date, camera, exposure
  FROM catalog_frames
  WHERE object IS NOT NULL
    AND NOT (object ILIKE '_CALIBRATION_' OR object ILIKE '_MASTERS_')
    AND purged IS DISTINCT FROM 'TRUE' AND bad IS DISTINCT FROM 'TRUE')
SELECT object, filter, date,
       arg_min_null(camera, id) AS camera,
       arg_min_null(exposure, id) AS exposure,
       count(*) AS n,
       arg_min_null(exposure, id) * count(*) AS total_exposure,
       sum(exposure) AS sum_exposure
FROM usable GROUP BY object, filter, date
"""

ORDER_TARGETS_SQL = f"""
SELECT row_number() OVER (ORDER BY object ASC NULLS FIRST, filter ASC NULLS FIRST,
                                   date ASC NULLS FIRST) AS pos,
       object, filter, date, n, total_exposure
FROM ({TARGET_SUMMARY_SQL}) t
"""

CALIBRATION_SUMMARY_SQL = """
SELECT camera, frame_type, filter, folder, CAST(obs_date AS DATE) AS date,
       count(*) AS n, sum(exposure) AS total_exposure
FROM catalog_frames
WHERE object ILIKE '_CALIBRATION_' OR object ILIKE '_MASTERS_'
GROUP BY camera, frame_type, filter, folder, CAST(obs_date AS DATE)
"""

IMAGE_SCALES_SQL = """
WITH dims AS (
  SELECT camera_name, arg_min(x_res, priority) AS x_res, arg_min(y_res, priority) AS y_res,
         arg_min_null(pixel_size, priority) AS pixel_size
  FROM cameras GROUP BY camera_name),
groups AS (
  SELECT object, camera, arg_min_null(focal_length, id) AS focal_length
  FROM catalog_frames WHERE lower(frame_type) = 'light' GROUP BY object, camera)
SELECT g.object, g.camera, d.x_res, d.y_res, d.pixel_size,
       round(d.pixel_size * d.x_res * 3.460 / nullif(g.focal_length, 0), 0) AS x_scale,
       round(d.pixel_size * d.y_res * 3.460 / nullif(g.focal_length, 0), 0) AS y_scale
FROM groups g JOIN dims d ON g.camera = d.camera_name
"""

FIELD_OF_VIEW_SQL = """
WITH dims AS (
  SELECT camera_name, arg_min(x_res, priority) AS x_res, arg_min(y_res, priority) AS y_res,
         arg_min_null(pixel_size, priority) AS pixel_size
  FROM cameras GROUP BY camera_name)
SELECT c.id,
       round(d.pixel_size * d.x_res * 3.460 / nullif(c.focal_length, 0), 0) AS x_scale,
       round(d.pixel_size * d.y_res * 3.460 / nullif(c.focal_length, 0), 0) AS y_scale
FROM catalog_frames c JOIN dims d ON c.camera = d.camera_name
"""

FILE_LOCATION_UPDATES_SQL = """
SELECT c.id AS temp_id, c.file AS new_file, c.folder AS new_folder,
       p.file AS old_file, p.folder AS old_folder
FROM catalog_frames c JOIN catalog_previous p ON c.id = p.id
"""

SNAPSHOT_CHANGES_SQL = """
WITH j AS (
  SELECT coalesce(c.id, p.id) AS id, c.id IS NOT NULL AS in_now, p.id IS NOT NULL AS in_before,
         (c.folder IS DISTINCT FROM p.folder OR c.file IS DISTINCT FROM p.file) AS moved,
         (c.object IS DISTINCT FROM p.object OR c.frame_type IS DISTINCT FROM p.frame_type
          OR c.filter IS DISTINCT FROM p.filter OR c.exposure IS DISTINCT FROM p.exposure
          OR c.md5sum IS DISTINCT FROM p.md5sum) AS edited
  FROM catalog_frames c FULL OUTER JOIN catalog_previous p ON c.id = p.id)
SELECT id, CASE WHEN NOT in_before THEN 'added' WHEN NOT in_now THEN 'removed'
                WHEN moved AND edited THEN 'moved_edited' WHEN moved THEN 'moved'
                ELSE 'edited' END AS change
FROM j WHERE NOT in_before OR NOT in_now OR moved OR edited
"""

_NORMALIZED_TYPE_SQL = """
CASE WHEN regexp_replace(upper(trim(frame_type)), ' (FRAME|FIELD)$', '') IN ('DARK FLAT', 'DARKFLAT')
     THEN 'DARK_FLAT'
     ELSE regexp_replace(upper(trim(frame_type)), ' (FRAME|FIELD)$', '') END
"""

_MONTH_SQL = "strftime(obs_date - INTERVAL 12 HOUR, '%Y-%m')"

EQUIPMENT_USAGE_BY_MONTH_SQL = f"""
SELECT camera, telescope, {_MONTH_SQL} AS month, count(*) AS n_frames,
       coalesce(sum(CASE WHEN {_NORMALIZED_TYPE_SQL} = 'LIGHT' THEN exposure END), 0) / 3600
         AS light_hours
FROM catalog_frames GROUP BY camera, telescope, {_MONTH_SQL}
"""

INTEGRATION_BY_TARGET_FILTER_SQL = f"""
WITH l AS (
  SELECT upper(trim(object)) AS target,
         CASE trim(filter) WHEN 'Red' THEN 'R' WHEN 'Green' THEN 'G' WHEN 'Blue' THEN 'B'
              WHEN 'Lum' THEN 'L' WHEN 'Sii' THEN 'SII' WHEN 'Oiii' THEN 'OIII'
              ELSE trim(filter) END AS filter_key,
         exposure, CAST(obs_date - INTERVAL 12 HOUR AS DATE) AS night
  FROM catalog_frames
  WHERE object IS NOT NULL
    AND NOT (object ILIKE '_CALIBRATION_' OR object ILIKE '_MASTERS_')
    AND purged IS DISTINCT FROM 'TRUE' AND bad IS DISTINCT FROM 'TRUE'
    AND {_NORMALIZED_TYPE_SQL} = 'LIGHT')
SELECT target, filter_key, count(*) AS n_frames, sum(exposure) / 3600 AS hours,
       count(DISTINCT night) AS n_nights, min(night) AS first_night, max(night) AS last_night
FROM l GROUP BY target, filter_key
"""

CALIBRATION_COVERAGE_SQL = f"""
WITH k AS (
  SELECT {_NORMALIZED_TYPE_SQL} AS ftype, object, camera, filter, exposure, {_MONTH_SQL} AS month
  FROM catalog_frames
  WHERE purged IS DISTINCT FROM 'TRUE' AND bad IS DISTINCT FROM 'TRUE'),
lights AS (
  SELECT object, camera, filter, exposure, month, count(*) AS n_lights
  FROM k WHERE ftype = 'LIGHT' GROUP BY ALL)
SELECT l.*,
  EXISTS (SELECT 1 FROM k f WHERE f.ftype = 'FLAT' AND f.camera = l.camera
          AND f.filter = l.filter AND f.month = l.month) AS has_flat,
  EXISTS (SELECT 1 FROM k d WHERE d.ftype = 'DARK' AND d.camera = l.camera
          AND d.exposure = l.exposure) AS has_dark,
  EXISTS (SELECT 1 FROM k b WHERE b.ftype = 'BIAS' AND b.camera = l.camera) AS has_bias
FROM lights l
"""

