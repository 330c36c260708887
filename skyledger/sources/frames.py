"""Building typed frame records from image files.

``extract_frames`` reads each considered file once: the same pass hashes the
bytes and parses the header, then drops the bytes.  Equipment is identified by
joins against small, size-checked equipment lists.  Unreadable files do not
abort the job; they become reject rows with a reason, unless ``strict`` is set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.header import header_value
from skyledger.functions.scalars import (
    NO_FILTER, clean_filter, parse_obs_date, to_double, to_long, unbinned_width,
)
from skyledger.operators.equipment import with_camera, with_telescope
from skyledger.sources.files import is_bad_name, scan_files
from skyledger.sources.headers import parse_files
from skyledger.workspace import fresh_dir

EXTRACTED_COLUMNS = ["folder", "file", "object", "obs_date", "ra", "dec", "x", "y",
                     "frame_type", "filter", "focal_length", "exposure", "camera",
                     "telescope", "md5sum"]


@dataclass
class Extracted:
    """Frames of readable files and ``(folder, file, reason)`` of the others."""

    frames: DataFrame
    rejects: DataFrame


def header_fields(parsed: DataFrame, binning_fallback: bool = False,
                  keep: list[str] | None = None) -> DataFrame:
    """What headers say about their frames, with types, and the binning as ``_binning``."""
    h = F.col("header")
    binning = header_value(h, "XBINNING")
    if binning_fallback:
        binning = F.coalesce(binning, header_value(h, "BINNING"))
    return parsed.select(
        "folder", "file", *(keep or []),
        header_value(h, "OBJECT").alias("object"),
        parse_obs_date(header_value(h, "DATE-OBS")).alias("obs_date"),
        header_value(h, "OBJCTRA").alias("ra"),
        header_value(h, "OBJCTDEC").alias("dec"),
        to_long(header_value(h, "NAXIS1")).alias("x"),
        to_long(header_value(h, "NAXIS2")).alias("y"),
        header_value(h, "IMAGETYP").alias("frame_type"),
        clean_filter(header_value(h, "FILTER", NO_FILTER)).alias("filter"),
        to_double(header_value(h, "FOCALLEN")).alias("focal_length"),
        to_double(header_value(h, "EXPOSURE")).alias("exposure"),
        to_long(binning).alias("_binning"),
        "md5sum",
    )


def frames_from_headers(parsed: DataFrame, cameras: DataFrame, telescopes: DataFrame,
                        binning_fallback: bool = False, keep: list[str] | None = None
                        ) -> DataFrame:
    """Typed frame columns from parsed, readable headers (see :func:`parse_files`)."""
    keep = keep or []
    typed = header_fields(parsed, binning_fallback, keep)
    typed = with_camera(typed, unbinned_width(F.col("x"), F.col("_binning")), cameras)
    typed = with_telescope(typed, F.col("focal_length"), telescopes)
    return typed.select(*EXTRACTED_COLUMNS[:2], *keep, *EXTRACTED_COLUMNS[2:])


def extract_frames(files: DataFrame, cameras: DataFrame, telescopes: DataFrame,
                   strict: bool = False, binning_fallback: bool = False,
                   keep: list[str] | None = None) -> Extracted:
    """Frame records of every considered, not bad-named file of a listing.

    ``keep`` names extra listing columns (for example ``modified``) to carry
    through.  With ``strict`` the job fails on the first unreadable file.
    """
    keep = keep or []
    candidates = scan_files(files).filter(~is_bad_name())
    parsed = parse_files(candidates, keep=keep)
    if strict:
        parsed = parsed.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("unreadable image file "), F.col("folder"),
                                   F.lit("/"), F.col("file"), F.lit(": "), F.col("reason")))
        ).otherwise(F.col("reason")))
    readable = parsed.filter(F.col("reason").isNull())
    rejects = parsed.filter(F.col("reason").isNotNull()).select("folder", "file", *keep, "reason")
    frames = frames_from_headers(readable, cameras, telescopes, binning_fallback, keep=keep)
    return Extracted(frames=frames, rejects=rejects)


def extract_once(files: DataFrame, cameras: DataFrame, telescopes: DataFrame) -> Extracted:
    """:func:`extract_frames` for when both results are used: each file is read a single time.

    All records are written in one pass, frames and rejects to partitions of their own.
    """
    parsed = parse_files(scan_files(files).filter(~is_bad_name()))
    records = frames_from_headers(parsed, cameras, telescopes, keep=["reason"])
    path = fresh_dir(files.sparkSession, "extracted-frames")
    records.withColumn("readable", F.col("reason").isNull()).write.partitionBy("readable").parquet(path)
    written = files.sparkSession.read.schema(records.withColumn("readable", F.lit(True)).schema).parquet(path)
    return Extracted(frames=written.filter("readable").select(*EXTRACTED_COLUMNS),
                     rejects=written.filter("NOT readable").select("folder", "file", "reason"))
