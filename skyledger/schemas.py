"""Explicit schemas of the catalog tables.

Every table is read with one of these schemas, never by inference, so that
types do not drift between snapshots (a FLOAT column that turns into text in a
staging copy, for example).
"""

from pyspark.sql import types as T

# The sixteen per-frame fields every ingest extracts from an image header.
FRAME_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("object", T.StringType()),
    T.StructField("obs_date", T.TimestampNTZType()),
    T.StructField("ra", T.StringType()),
    T.StructField("dec", T.StringType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("frame_type", T.StringType()),
    T.StructField("filter", T.StringType()),
    T.StructField("focal_length", T.DoubleType()),
    T.StructField("exposure", T.DoubleType()),
    T.StructField("camera", T.StringType()),
    T.StructField("telescope", T.StringType()),
    T.StructField("md5sum", T.StringType()),
]
FRAME_COLUMNS = [f.name for f in FRAME_FIELDS]

ORIGIN_FIELDS = [
    T.StructField("orig_folder", T.StringType()),
    T.StructField("orig_file", T.StringType()),
]

# Bookkeeping columns that only the catalog carries.
CATALOG_EXTRA_FIELDS = [
    T.StructField("duplicate", T.BooleanType()),
    T.StructField("instances", T.LongType()),
    T.StructField("purged", T.StringType()),
    T.StructField("bad", T.StringType()),
    T.StructField("file_not_found", T.BooleanType()),
]

STAGE_SCHEMA = T.StructType(FRAME_FIELDS + ORIGIN_FIELDS)
CATALOG_SCHEMA = T.StructType(FRAME_FIELDS + ORIGIN_FIELDS + CATALOG_EXTRA_FIELDS)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
STAGE_COLUMNS = [f.name for f in STAGE_SCHEMA.fields]

# A backup scan carries the frame fields without the telescope.
BACKUP_SCHEMA = T.StructType([f for f in FRAME_FIELDS if f.name != "telescope"])

# Raw files as found on a volume: location, arrival time, size and bytes.
FILES_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SIDECARS_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

CAMERAS_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("camera_name", T.StringType()),
    T.StructField("x_res", T.LongType()),
    T.StructField("y_res", T.LongType()),
    T.StructField("pixel_size", T.DoubleType()),
])

TELESCOPES_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("telescope_name", T.StringType()),
    T.StructField("focal_length", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "catalog_frames": CATALOG_SCHEMA,
    "catalog_previous": CATALOG_SCHEMA,
    "staged_frames": STAGE_SCHEMA,
    "backup_frames": BACKUP_SCHEMA,
    "drop_files": FILES_SCHEMA,
    "library_files": FILES_SCHEMA,
    "solver_sidecars": SIDECARS_SCHEMA,
    "cameras": CAMERAS_SCHEMA,
    "telescopes": TELESCOPES_SCHEMA,
}
