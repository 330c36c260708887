"""Identifying cameras and telescopes from equipment lists.

An equipment list is a small DataFrame with a ``priority`` column: the first
listed entry wins a lookup.  Each list is first reduced to one row per lookup
key (``min_by`` over priority), so a lookup join can never multiply frames,
and then joined; Spark sends it to all executors if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import UNKNOWN

def camera_by_width(cameras: DataFrame) -> DataFrame:
    """One row per sensor width: ``(_cam_width, _cam_name)``, highest-priority name."""
    return cameras.filter(F.col("x_res").isNotNull()).groupBy(
        F.col("x_res").alias("_cam_width")
    ).agg(F.min_by("camera_name", "priority").alias("_cam_name"))


def telescope_by_focal_length(telescopes: DataFrame) -> DataFrame:
    """One row per focal length: ``(_tel_fl, _tel_name)``, highest-priority name."""
    return telescopes.filter(F.col("focal_length").isNotNull()).groupBy(
        F.col("focal_length").alias("_tel_fl")
    ).agg(F.min_by("telescope_name", "priority").alias("_tel_name"))


def with_camera(df: DataFrame, width: Column, cameras: DataFrame, out: str = "camera") -> DataFrame:
    """Add ``out``: the camera whose width equals ``width``, else ``<unknown>``.

    Height is never compared.  A NULL width gives ``<unknown>``.
    """
    lookup = camera_by_width(cameras)
    keyed = df.withColumn("_width_key", width)
    joined = keyed.join(lookup, keyed["_width_key"] == lookup["_cam_width"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_cam_name"), F.lit(UNKNOWN)))
            .drop("_width_key", "_cam_width", "_cam_name"))


def with_telescope(df: DataFrame, focal_length: Column, telescopes: DataFrame,
                   out: str = "telescope") -> DataFrame:
    """Add ``out``: the telescope with exactly this focal length, ``<unknown>``
    when none matches (0 included), NULL when the focal length is NULL."""
    lookup = telescope_by_focal_length(telescopes)
    keyed = df.withColumn("_fl_key", focal_length)
    joined = keyed.join(lookup, keyed["_fl_key"] == lookup["_tel_fl"], "left")
    name = F.when(F.col("_fl_key").isNotNull(), F.coalesce(F.col("_tel_name"), F.lit(UNKNOWN)))
    return joined.withColumn(out, name).drop("_fl_key", "_tel_fl", "_tel_name")


def identify_camera(catalog: DataFrame, cameras: DataFrame) -> DataFrame:
    """Camera of each cataloged frame from its stored width (binning 1):
    ``id, width, camera_found``."""
    base = catalog.select("id", F.col("x").alias("width"))
    return with_camera(base, F.col("width"), cameras, out="camera_found") \
        .select("id", "width", "camera_found")


def identify_telescope(catalog: DataFrame, telescopes: DataFrame) -> DataFrame:
    """Telescope of each cataloged frame from its focal length:
    ``id, focal_length, telescope_found``."""
    base = catalog.select("id", "focal_length")
    return with_telescope(base, F.col("focal_length"), telescopes, out="telescope_found") \
        .select("id", "focal_length", "telescope_found")


def unidentified_equipment(catalog: DataFrame) -> DataFrame:
    """Widths and focal lengths that no listed camera or telescope matched.

    One row per ``(kind, value)`` with the number of frames and the first and
    last observation dates; NULL values form their own group.
    """
    aggs = [F.count(F.lit(1)).alias("n_frames"),
            F.min("obs_date").alias("first_seen"),
            F.max("obs_date").alias("last_seen")]
    cams = (catalog.filter(F.col("camera") == UNKNOWN)
            .groupBy(F.col("x").cast("double").alias("value")).agg(*aggs)
            .withColumn("kind", F.lit("camera")))
    tels = (catalog.filter(F.col("telescope") == UNKNOWN)
            .groupBy(F.col("focal_length").alias("value")).agg(*aggs)
            .withColumn("kind", F.lit("telescope")))
    cols = ["kind", "value", "n_frames", "first_seen", "last_seen"]
    return cams.select(cols).unionByName(tels.select(cols))


UNIDENTIFIED_EQUIPMENT_SQL = """
SELECT 'camera' AS kind, CAST(x AS DOUBLE) AS value, count(*) AS n_frames,
       min(obs_date) AS first_seen, max(obs_date) AS last_seen
FROM catalog_frames WHERE camera = '<unknown>' GROUP BY x
UNION ALL
SELECT 'telescope', focal_length, count(*), min(obs_date), max(obs_date)
FROM catalog_frames WHERE telescope = '<unknown>' GROUP BY focal_length
"""

IDENTIFY_CAMERA_SQL = """
WITH lookup AS (
  SELECT x_res, arg_min(camera_name, priority) AS name FROM cameras GROUP BY x_res)
SELECT c.id, c.x AS width, coalesce(l.name, '<unknown>') AS camera_found
FROM catalog_frames c LEFT JOIN lookup l ON c.x = l.x_res
"""

IDENTIFY_TELESCOPE_SQL = """
WITH lookup AS (
  SELECT focal_length, arg_min(telescope_name, priority) AS name
  FROM telescopes GROUP BY focal_length)
SELECT c.id, c.focal_length,
       CASE WHEN c.focal_length IS NULL THEN NULL ELSE coalesce(l.name, '<unknown>') END
         AS telescope_found
FROM catalog_frames c LEFT JOIN lookup l ON c.focal_length = l.focal_length
"""


def stale_equipment_names(catalog: DataFrame, cameras: DataFrame, telescopes: DataFrame
                          ) -> DataFrame:
    """Frames whose stored camera or telescope differs from what the current
    equipment lists give for their width and focal length (NULL-safe)."""
    base = catalog.select("id", "x", "focal_length", "camera", "telescope")
    found = with_camera(base, F.col("x"), cameras, out="camera_found")
    found = with_telescope(found, F.col("focal_length"), telescopes, out="telescope_found")
    stale = ~F.col("camera").eqNullSafe(F.col("camera_found")) | \
        ~F.col("telescope").eqNullSafe(F.col("telescope_found"))
    return found.filter(stale).select("id", "camera", "camera_found", "telescope",
                                      "telescope_found")


STALE_EQUIPMENT_NAMES_SQL = f"""
WITH cam AS ({IDENTIFY_CAMERA_SQL}), tel AS ({IDENTIFY_TELESCOPE_SQL})
SELECT c.id, c.camera, cam.camera_found, c.telescope, tel.telescope_found
FROM catalog_frames c JOIN cam ON cam.id = c.id JOIN tel ON tel.id = c.id
WHERE c.camera IS DISTINCT FROM cam.camera_found
   OR c.telescope IS DISTINCT FROM tel.telescope_found
"""
