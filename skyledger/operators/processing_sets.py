"""Image lists for stacking: light frames of one night with the calibration they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.scalars import normalized_frame_type, session_night
from skyledger.operators.filters import flagged, is_usable_target
from skyledger.operators.hot_keys import join_groups

SET_COLUMNS = ["object", "camera", "telescope", "filter", "exposure", "night"]
CALIBRATION_ROLES = ["FLAT", "DARK", "BIAS"]
FIT_COLUMNS = ["role", "camera", "telescope", "filter", "exposure"]


def _fit_columns() -> list[Column]:
    """What a calibration frame and a set must share, by ``role``: a flat the camera, the
    telescope and the filter, a dark the camera and the exposure, a bias the camera. The
    others are constant."""
    flat, dark = F.col("role") == "FLAT", F.col("role") == "DARK"
    return [F.col("role"), F.col("camera"),
            F.when(flat, F.col("telescope")).otherwise("").alias("telescope"),
            F.when(flat, F.col("filter")).otherwise("").alias("filter"),
            F.when(dark, F.col("exposure")).otherwise(0.0).alias("exposure")]


def _nearest_nights(wanted: DataFrame, taken: DataFrame) -> DataFrame:
    """For each wanted night the nearest one with calibration frames, the earlier if two are.

    Both sides hold distinct nights, so a window partition is no longer than the calendar.
    """
    nights = wanted.withColumn("_taken", F.lit(None).cast("date")).unionByName(
        taken.withColumn("_taken", F.col("night"))).groupBy(*FIT_COLUMNS, "night").agg(
        F.max("_taken").alias("_taken"))
    by_night = Window.partitionBy(*FIT_COLUMNS).orderBy("night")
    before = F.max("_taken").over(by_night.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min("_taken").over(by_night.rowsBetween(0, Window.unboundedFollowing))
    near = nights.withColumn("_before", before).withColumn("_after", after)
    earlier = F.col("_after").isNull() | (
        F.datediff("night", "_before") <= F.datediff("_after", "night"))
    return near.select(*FIT_COLUMNS, "night", F.when(earlier, F.col("_before")).otherwise(
        F.col("_after")).alias("_calibration_night")).dropna()


def assemble_processing_sets(catalog: DataFrame) -> DataFrame:
    """The images to load for each stacking session, one row per set and image.

    A set holds the usable light frames that agree in object, camera, telescope, filter,
    exposure and observing night (NULL agrees with NULL) and is named by its lowest id. It
    takes the fitting flats, darks and biases of the night nearest its own. A frame whose
    deciding attribute or night is NULL fits no set.
    """
    frames = catalog.withColumn("role", normalized_frame_type("frame_type")).withColumn(
        "night", session_night("obs_date"))
    # A struct equals another one if their fields do, NULL fields included.
    lights = frames.filter(is_usable_target() & (F.col("role") == "LIGHT")).select(
        "id", F.struct(*SET_COLUMNS).alias("_set"))
    sets = lights.groupBy("_set").agg(F.min("id").alias("set_id"))
    members = join_groups(lights, sets, ["_set"], ["id"]).select(
        "set_id", "id", F.lit("LIGHT").alias("role"), F.lit(0).alias("nights_apart"))

    needs = sets.select("set_id", "_set.*").withColumn(
        "role", F.explode(F.array(*map(F.lit, CALIBRATION_ROLES)))).select(
        "set_id", "night", *_fit_columns()).dropna()
    images = frames.filter(F.col("role").isin(CALIBRATION_ROLES) & ~flagged("purged")
                           & ~flagged("bad")).select("id", "night", *_fit_columns()).dropna()
    nearest = _nearest_nights(needs.select(*FIT_COLUMNS, "night").distinct(),
                              images.select(*FIT_COLUMNS, "night").distinct())
    chosen = join_groups(needs, nearest, [*FIT_COLUMNS, "night"], ["set_id"]).select(
        "set_id", *FIT_COLUMNS, F.col("_calibration_night"),
        F.abs(F.datediff("night", "_calibration_night")).alias("nights_apart"))
    calibration = chosen.join(images.withColumnRenamed("night", "_calibration_night"),
                              [*FIT_COLUMNS, "_calibration_night"])
    return members.unionByName(calibration.select("set_id", "id", "role", "nights_apart"))


ASSEMBLE_PROCESSING_SETS_SQL = """
WITH t AS (
  SELECT *, regexp_replace(upper(trim(frame_type)), ' (FRAME|FIELD)$', '') AS role,
         CAST(obs_date - INTERVAL 12 HOUR AS DATE) AS night
  FROM catalog_frames
  WHERE purged IS DISTINCT FROM 'TRUE' AND bad IS DISTINCT FROM 'TRUE'),
l AS (
  SELECT *, min(id) OVER (PARTITION BY object, camera, telescope, filter, exposure, night) AS set_id
  FROM t WHERE role = 'LIGHT' AND object IS NOT NULL
    AND NOT (object ILIKE '_CALIBRATION_' OR object ILIKE '_MASTERS_')),
c AS (
  SELECT s.set_id, t.id, t.role, abs(t.night - s.night) AS nights_apart,
         rank() OVER (PARTITION BY s.set_id, t.role ORDER BY abs(t.night - s.night), t.night) AS r
  FROM l s JOIN t ON s.id = s.set_id AND s.camera = t.camera AND t.night IS NOT NULL
   AND s.night IS NOT NULL
   AND (t.role = 'BIAS' OR (t.role = 'DARK' AND t.exposure = s.exposure)
        OR (t.role = 'FLAT' AND t.telescope = s.telescope AND t.filter = s.filter)))
SELECT set_id, id, 'LIGHT' AS role, 0 AS nights_apart FROM l
UNION ALL
SELECT set_id, id, role, nights_apart FROM c WHERE r = 1
"""
