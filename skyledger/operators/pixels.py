"""What the pixels of image files tell: copies behind edited headers, and brightness.

A picture is all that follows the 2,880-byte block with the header's END card.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.header import BLOCK, CARD, end_index, header_value, unreadable_reason
from skyledger.functions.scalars import content_hash, to_double
from skyledger.operators.hot_keys import join_groups
from skyledger.sources.files import is_bad_name, scan_files
from skyledger.sources.headers import parse_files
from skyledger.workspace import stored

#: How pixels are stored, by BITPIX.
PIXEL_TYPES = {8: "u1", 16: ">i2", 32: ">i4", 64: ">i8", -32: ">f4", -64: ">f8"}
STATISTICS = ("n_pixels bigint, complete boolean, min_value double, max_value double, "
              "mean_value double, median_value double, n_at_max bigint")


def pictures(files: DataFrame) -> DataFrame:
    """Readable files with their ``picture``. Files that end with their header are left out."""
    end = files.withColumn("_end", end_index("content"))
    begin = F.ceil(F.col("_end") * CARD / BLOCK).cast("int") * BLOCK
    readable = end.filter(unreadable_reason("content", "_end").isNull() & (F.length("content") > begin))
    return readable.withColumn("picture", F.substring(F.col("content"), begin + 1, F.length("content"))) \
        .drop("_end")


def pixel_copies(files: DataFrame) -> DataFrame:
    """Image files whose picture another file holds as well, even if the headers differ.

    ``files`` has ``source, folder, file, content``. One row per file with the hashes of its
    picture and of the whole file, and the number of files (``n_images``) and of different whole
    files (``n_versions``) with that picture. One version means plain copies.
    """
    hashed = stored(pictures(files).select(
        "source", "folder", "file", content_hash("picture").alias("picture_md5"),
        content_hash("content").alias("md5sum")), "picture-hashes")
    versions = hashed.groupBy("picture_md5", "md5sum").agg(F.count("md5sum").alias("n"))
    groups = versions.groupBy("picture_md5").agg(F.sum("n").alias("n_images"),
                                                 F.count("n").alias("n_versions"))
    return join_groups(hashed, groups.filter("n_images > 1"), ["picture_md5"],
                       ["source", "folder", "file"]).select(
        "source", "folder", "file", "picture_md5", "md5sum", "n_images", "n_versions")


def measure(content: bytes, bits: int | None, axes: list[int | None] | None, zero: float, scale: float
            ) -> tuple:
    """The brightness of one picture (see :data:`STATISTICS`)."""
    kind = PIXEL_TYPES.get(bits)
    if kind is None or axes is None or any(a is None or a < 0 for a in axes):
        return 0, False, None, None, None, None, 0
    expected = 1 if axes else 0
    for axis in axes:
        expected *= axis
    size = np.dtype(kind).itemsize
    held = min(expected, len(content) // size)
    if not held:
        return 0, not expected, None, None, None, None, 0
    stored_values = np.frombuffer(content, kind, held)
    if bits < 0:
        stored_values = stored_values[~np.isnan(stored_values)]
    values = stored_values.astype(np.float64) * scale + zero
    if not len(values):
        return held, held == expected, None, None, None, None, 0
    highest = values.max()
    return (held, held == expected, float(values.min()), float(highest), float(values.mean()),
            float(np.median(values)), int((values == highest).sum()))


def frame_pixel_statistics(files: DataFrame) -> DataFrame:
    """Brightness of every readable, not bad-named image, from its pixels.

    ``n_pixels`` are the whole pixels present, and the image is ``complete`` if its header
    promises no more. Values are those the header scales them to; NaN isn't a value. Without
    a valid pixel type and size there are no pixels.
    """
    wanted = scan_files(files).filter(~is_bad_name())
    heads = parse_files(wanted.withColumn("bytes", F.col("content")), keep=["bytes"], hashed=False) \
        .filter("reason IS NULL")

    def whole(value):
        number = to_double(value)
        return F.when(number == F.floor(number), number.try_cast("bigint"))

    h = F.col("header")
    count = whole(header_value(h, "NAXIS"))
    sizes = F.when(count.between(0, 999), F.transform(
        F.slice(F.sequence(F.lit(1), F.lit(999)), 1, count.cast("int")),
        lambda i: whole(F.try_element_at(h, F.concat(F.lit("NAXIS"), i.cast("string"))))))
    begin = F.ceil((F.col("n_cards") + 1) * CARD / BLOCK).cast("int") * BLOCK
    images = heads.select(
        "folder", "file", whole(header_value(h, "BITPIX")).alias("bits"), sizes.alias("axes"),
        F.coalesce(to_double(header_value(h, "BZERO")), F.lit(0.0)).alias("zero"),
        F.coalesce(to_double(header_value(h, "BSCALE")), F.lit(1.0)).alias("scale"),
        F.substring(F.col("bytes"), begin + 1, F.length("bytes")).alias("picture"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = [batch[c].to_pylist() for c in ("bits", "axes", "zero", "scale")]
            rows = [measure(picture.as_buffer(), *values)
                    for picture, *values in zip(batch["picture"], *plain)]
            kinds = [pa.int64(), pa.bool_(), *[pa.float64()] * 4, pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["folder"], batch["file"],
                 *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]],
                names=["folder", "file", *[c.split()[0] for c in STATISTICS.split(", ")]])

    return images.mapInArrow(run, f"folder string, file string, {STATISTICS}")
