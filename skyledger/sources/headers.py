"""Turning image files into header maps and keyword lists.

The expensive part of header extraction is reading the bytes.  Everything here
is one projection over the files DataFrame: the content hash and the parsed
header are computed in the same pass and ``content`` is dropped right after,
so no image bytes ever reach a shuffle, cache or checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import header as H
from skyledger.functions.scalars import content_hash
from skyledger.sources.files import scan_files


def _fenced(df: DataFrame, passthrough: list[str], computed: list[str]) -> DataFrame:
    """Re-emit ``computed`` columns through a one-row generator.

    Catalyst substitutes projected expressions into later filters and
    projections; for the header parse that would repeat the whole parse once
    per use.  A generator's output cannot be substituted, so every
    later use reads the value computed once here.
    """
    packed = F.array(F.struct(*[F.col(c) for c in computed]))
    return df.select(*passthrough, F.inline(packed))


def parse_files(files: DataFrame, keep: list[str] | None = None, hashed: bool = True) -> DataFrame:
    """Parse every file of a listing.

    Returns ``folder, file, <keep...>, md5sum, reason, n_cards, header`` with
    one row per input row; ``reason`` is NULL for readable files, and
    ``header``/``n_cards`` are NULL for unreadable ones.  Unless ``hashed``,
    ``md5sum`` is NULL and ``content`` may end with the header.
    """
    keep = [c for c in (keep or []) if c not in ("folder", "file")]
    base = ["folder", "file", *keep]
    md5sum = content_hash("content") if hashed else F.lit(None).cast("string")
    staged = files.select(*base, md5sum.alias("md5sum"), "content",
                          H.end_index("content").alias("_end"))
    staged = staged.select(*base, "md5sum",
                           H.unreadable_reason("content", "_end").alias("reason"),
                           H.header_cards("content", "_end").alias("_hcards"))
    staged = staged.select(*base, "md5sum", "reason",
                           F.size("_hcards").alias("_n"),
                           H.sorted_entries(H.header_entries("_hcards")).alias("_sorted"))
    staged = _fenced(staged, base, ["md5sum", "reason", "_n", "_sorted"])
    parsed = staged.select(
        *base, "md5sum", "reason",
        F.when(F.col("reason").isNull(), F.col("_n")).alias("n_cards"),
        F.when(F.col("reason").isNull(),
               H.header_map_from_sorted("_sorted")).alias("header"),
    )
    return _fenced(parsed, base, ["md5sum", "reason", "n_cards", "header"])


def scan_headers(files: DataFrame) -> DataFrame:
    """Header map and card count of every readable image file of a listing."""
    parsed = parse_files(scan_files(files), hashed=False)
    return parsed.filter(F.col("reason").isNull()).select("folder", "file", "header", "n_cards")


def header_keys(files: DataFrame) -> DataFrame:
    """Each readable image file's keywords in header order, repeats and
    commentary keywords included, blank keywords left out."""
    staged = scan_files(files).select("folder", "file", "content",
                                      H.end_index("content").alias("_end"))
    staged = staged.select(
        "folder", "file", H.unreadable_reason("content", "_end").alias("_reason"),
        F.transform(H.header_cards("content", "_end"), H.card_keyword).alias("_keys"))
    readable = _fenced(staged, ["folder", "file"], ["_reason", "_keys"]) \
        .filter(F.col("_reason").isNull())
    return (readable.select("folder", "file", F.posexplode("_keys").alias("pos", "key"))
            .filter(F.col("key") != "")
            .select("folder", "file", F.col("pos").cast("int").alias("pos"), "key"))


def header_keyword_profile(files: DataFrame) -> DataFrame:
    """Per keyword (case kept): readable files with at least one such card and
    the number of such cards, repeats counted."""
    keys = header_keys(files)
    per_file = keys.groupBy("key", "folder", "file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("key").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.sum("_n").alias("n_cards"))


# Cards an image needs before it can be cataloged, in report order.
REQUIRED_CARDS = ["DATE-OBS", "NAXIS1", "NAXIS2", "IMAGETYP", "OBJECT", "EXPOSURE"]


def incomplete_headers(files: DataFrame) -> DataFrame:
    """Readable, not bad-named image files lacking a card cataloging needs.

    A card that is absent, blank or unparsable counts as missing; ``missing``
    lists the keywords in the order of :data:`REQUIRED_CARDS`.
    """
    from skyledger.functions.scalars import parse_obs_date, to_double
    from skyledger.sources.files import is_bad_name

    heads = scan_headers(files).filter(~is_bad_name())
    h = F.col("header")
    ok = {
        "DATE-OBS": parse_obs_date(H.header_value(h, "DATE-OBS")).isNotNull(),
        "NAXIS1": to_double(H.header_value(h, "NAXIS1")).isNotNull(),
        "NAXIS2": to_double(H.header_value(h, "NAXIS2")).isNotNull(),
        "IMAGETYP": H.header_value(h, "IMAGETYP").isNotNull(),
        "OBJECT": H.header_value(h, "OBJECT").isNotNull(),
        "EXPOSURE": to_double(H.header_value(h, "EXPOSURE")).isNotNull(),
    }
    missing = F.array_compact(F.array(*[F.when(~ok[k], F.lit(k)) for k in REQUIRED_CARDS]))
    return heads.select("folder", "file", missing.alias("missing")).filter(F.size("missing") > 0)
