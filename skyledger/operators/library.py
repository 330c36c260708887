"""Checking and rebuilding the catalog from the library's image files.

Both operators take the files as rows of ``folder, file, content``, for example from
:func:`skyledger.sources.files.read_image_tree`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import clean_filter, whole_seconds_text
from skyledger.operators.hot_keys import join_groups
from skyledger.operators.ids import file_order, next_id_value, with_consecutive_index
from skyledger.sources.frames import extract_once, header_fields
from skyledger.sources.headers import parse_files
from skyledger.workspace import stored

#: What a header says about a frame, in report order.
HEADER_COLUMNS = ["object", "obs_date", "ra", "dec", "x", "y", "frame_type", "filter",
                  "focal_length", "exposure"]
#: A library file's name begins with its frame's id.
OWN_ID = r"^([0-9]{6,18})_"


def _comparable(name: str, value: Column) -> Column:
    return {"obs_date": whole_seconds_text, "filter": clean_filter}.get(name, lambda v: v)(value)


def stale_header_values(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """``id, folder, file, status, stale``: cataloged frames that their file's header contradicts.

    A frame's file is the one at its location, else at its original location. ``status`` is
    ``unreadable``, or ``differs`` with the names of the columns in ``stale``. Dates are compared
    to the second and filters by their short names, all else exactly. Frames without a file
    aren't listed. The ``content`` of ``files`` may end with the header.
    """
    parsed = header_fields(parse_files(files, hashed=False), keep=["reason"])
    heads = stored(parsed.select("folder", "file", F.struct("folder", "file", "reason", *HEADER_COLUMNS)
                                 .alias("head")).dropDuplicates(["folder", "file"]), "library-headers")
    frames = catalog.select("id", "folder", "file", "orig_folder", "orig_file",
                            F.struct(*HEADER_COLUMNS).alias("known"))
    found = join_groups(frames, heads.withColumnRenamed("head", "here"), ["folder", "file"], ["id"], "left")
    before = heads.select(F.col("folder").alias("orig_folder"), F.col("file").alias("orig_file"),
                          F.col("head").alias("there"))
    found = join_groups(found, before, ["orig_folder", "orig_file"], ["id"], "left") \
        .select("id", "known", F.coalesce("here", "there").alias("head")).filter("head IS NOT NULL")
    differing = F.array_compact(F.array(*[
        F.when(~_comparable(c, F.col(f"known.{c}")).eqNullSafe(_comparable(c, F.col(f"head.{c}"))), F.lit(c))
        for c in HEADER_COLUMNS]))
    unreadable = F.col("head.reason").isNotNull()
    return found.select(
        "id", "head.folder", "head.file",
        F.when(unreadable, "unreadable").otherwise("differs").alias("status"),
        F.when(unreadable, F.array().cast("array<string>")).otherwise(differing).alias("stale")) \
        .filter((F.col("status") == "unreadable") | (F.size("stale") > 0))


@dataclass
class Rebuilt:
    """The frames of a rebuilt catalog, and ``(folder, file, reason)`` of unreadable files."""

    catalog: DataFrame
    rejects: DataFrame


def rebuild_catalog(files: DataFrame, cameras: DataFrame, telescopes: DataFrame) -> Rebuilt:
    """A catalog made from the library's files alone, with the ids that their names carry.

    Of several files with the same id the first by location keeps it. These and files without
    an id are numbered by location after the highest id.
    """
    extracted = extract_once(files, cameras, telescopes)
    number = F.nullif(F.regexp_extract("file", OWN_ID, 1), F.lit("")).cast("bigint")
    frames = extracted.frames.withColumn("own_id", number)
    owners = stored(frames.filter("own_id IS NOT NULL").groupBy("own_id").agg(
        F.min(F.struct("folder", "file")).alias("owner")), "library-ids")
    claimed = stored(join_groups(frames, owners, ["own_id"], ["folder", "file"], "left"), "library-frames")
    keeps = F.coalesce(F.struct("folder", "file") == F.col("owner"), F.lit(False))
    start = next_id_value(owners.withColumnRenamed("own_id", "id"))
    numbered = with_consecutive_index(claimed.filter(~keeps), file_order(["md5sum"]), start, "id")
    kept = claimed.filter(keeps).withColumn("id", F.col("own_id"))
    columns = ["id", *[c for c in extracted.frames.columns]]
    return Rebuilt(stored(kept.select(*columns).unionByName(numbered.select(*columns)), "rebuilt-catalog"),
                   extracted.rejects)
