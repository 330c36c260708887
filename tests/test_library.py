"""Jobs over the library's and the drop folder's files, against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fits_text import card, header_bytes, parse, quoted
from skyledger.operators.library import HEADER_COLUMNS, rebuild_catalog, stale_header_values
from skyledger.operators.pixels import frame_pixel_statistics, pixel_copies
from skyledger.plans.ingest import drop_folder_audit, drop_tree_report
from skyledger.sources.frames import extract_frames
from skyledger.tables import read_table

SHORT = {"Red": "R", "Green": "G", "Blue": "B", "Lum": "L", "Sii": "SII", "Oiii": "OIII"}


def same(a, b, column):
    if column == "obs_date" and a and b:
        return a.replace(microsecond=0) == b.replace(microsecond=0)
    if column == "filter":
        return SHORT.get(a, a) == SHORT.get(b, b)
    return a == b


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_stale_values_equal_a_plain_comparison(spark, request, folder):
    root = request.getfixturevalue(folder)
    catalog, files = read_table(spark, root, "catalog_frames"), read_table(spark, root, "library_files")
    lists = [read_table(spark, root, name) for name in ("cameras", "telescopes")]
    # Every file is read by this name, so that all of them count as images.
    named = files.withColumn("file", F.concat(F.base64(F.encode("file", "UTF-8")), F.lit(".fit")))
    heads = {}
    for r in extract_frames(named, *lists).frames.collect():
        heads[r.folder, r.file] = r
    names = {(r.folder, r.file): (r.folder, r.named) for r in files.select(
        "folder", "file", F.concat(F.base64(F.encode("file", "UTF-8")), F.lit(".fit")).alias("named")).collect()}
    want = []
    for c in catalog.collect():
        at = next((p for p in ((c.folder, c.file), (c.orig_folder, c.orig_file)) if p in names), None)
        if at is None:
            continue
        head = heads.get(names[at])
        stale = [x for x in HEADER_COLUMNS if head and not same(c[x], head[x], x)]
        if head is None or stale:
            want.append((c.id, *at, "differs" if head else "unreadable", stale))
    found = stale_header_values(catalog, files.withColumn("content", F.col("content")))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Other pixels change nothing.
    longer = files.withColumn("content", F.concat("content", F.lit(b"\x01" * 99)))
    kept = stale_header_values(catalog, longer.filter("length > 0"))
    assert kept.filter("status = 'differs'").count() == found.filter("status = 'differs'").count()


def test_rebuilt_catalog_keeps_ids_of_names(spark, sf_small):
    lists = [read_table(spark, sf_small, name) for name in ("cameras", "telescopes")]
    files = read_table(spark, sf_small, "library_files")
    copies = files.limit(9).withColumn("folder", F.lit("/srv/again"))  # the same ids once more
    unnamed = files.limit(3).withColumn("file", F.concat(F.lit("12345_"), F.col("file")))
    files = files.unionByName(copies).unionByName(unnamed)
    rebuilt = rebuild_catalog(files, *lists)
    kept, rest = {}, []
    frames = extract_frames(files, *lists)
    for at in sorted((r.folder, r.file) for r in frames.frames.collect()):
        number = re.match("([0-9]{6,18})_", at[1])
        if number and int(number[1]) not in kept:
            kept[int(number[1])] = at
        else:
            rest.append(at)
    want = kept | dict(enumerate(rest, max(kept) + 1))
    assert {r.id: (r.folder, r.file) for r in rebuilt.catalog.collect()} == want
    assert rebuilt.catalog.count() == len(want) and len(rest) >= 3
    assert rebuilt.rejects.count() == frames.rejects.count()
    assert rebuild_catalog(files.limit(0), *lists).catalog.count() == 0


def test_tree_report_sums_up_the_audit(spark, sf_medium):
    tables = [read_table(spark, sf_medium, name) for name in
              ("drop_files", "catalog_frames", "cameras", "telescopes")]
    sizes = {(r.folder, r.file): r.length for r in tables[0].collect()}
    counts, total = defaultdict(Counter), Counter()
    for r in drop_folder_audit(*tables).collect():
        parts = r.folder.strip("/").split("/")
        for i in range(len(parts)):
            counts["/" + "/".join(parts[:i + 1])][r.outcome] += 1
            total["/" + "/".join(parts[:i + 1])] += sizes[r.folder, r.file]
    want = {f: (sum(c.values()), total[f], *(c[o] for o in ("new", "bad", "duplicate", "rejected", "ignored")),
                c["new"] + c["bad"] == sum(c.values())) for f, c in counts.items()}
    slashes = tables[0].withColumn("folder", F.concat(F.lit("/"), F.col("folder"), F.lit("//")))
    for files in (tables[0], slashes):
        found = drop_tree_report(files, *tables[1:]).collect()
        assert {r.folder: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def image(pixels: bytes, *cards) -> bytes:
    """A made-up image file."""
    head = header_bytes([card("OBJECT", quoted("M1")), *cards], pixels=b"")
    assert parse(head)[0] is None
    return head.ljust(-(-len(head) // 2880) * 2880) + pixels


def test_pictures_are_found_behind_edited_headers(spark):
    many = [card(f"KEY{i}", str(i)) for i in range(60)]
    rows = [("drop", "a", "1", image(b"xyz")), ("drop", "a", "2", image(b"xyz", *many)),
            ("library", "a", "1", image(b"xyz")), ("drop", "b", "1", image(b"abc")),
            ("drop", "b", "2", image(b"")), ("drop", "b", "3", image(b"")), ("drop", "c", "1", b""),
            ("drop", "c", "2", b"xyz"), ("drop", "d", "1", image(b"same")), ("drop", "d", "2", image(b"same"))]
    files = spark.createDataFrame([(*r[:3], bytearray(r[3])) for r in rows],
                                  "source string, folder string, file string, content binary")
    found = {tuple(r)[:3]: tuple(r)[5:] for r in pixel_copies(files).collect()}
    assert found == {("drop", "a", "1"): (3, 2), ("drop", "a", "2"): (3, 2), ("library", "a", "1"): (3, 2),
                     ("drop", "d", "1"): (2, 1), ("drop", "d", "2"): (2, 1)}


def shape(bits, *axes):
    return [card("BITPIX", str(bits)), card("NAXIS", str(len(axes))),
            *[card(f"NAXIS{i}", str(a)) for i, a in enumerate(axes, 1)]]


def test_brightness_of_each_pixel_type(spark):
    whole = np.array([1, 5, 5, 2])
    cases = {
        "u8": (image(bytes([1, 5, 5, 200]), *shape(8, 2, 2)), (4, True, 1, 200, 52.75, 5, 1)),
        "i16": (image(whole.astype(">i2").tobytes() + b"\1", *shape(16, 4), card("BZERO", "32768"),
                      card("BSCALE", "2.0")), (4, True, 32770, 32778, 32774.5, 32775, 2)),
        "cut": (image(whole.astype(">i4").tobytes()[:-1], *shape(32, 2, 2)), (3, False, 1, 5, 11 / 3, 5, 2)),
        "i64": (image(whole.astype(">i8").tobytes() * 2, *shape(64, 4)), (4, True, 1, 5, 3.25, 3.5, 2)),
        "f32": (image(np.array([np.nan, 1.5, 2.5], ">f4").tobytes(), *shape(-32, 3)), (3, True, 1.5, 2.5, 2, 2, 1)),
        "nan": (image(np.array([np.nan], ">f8").tobytes(), *shape(-64, 1)), (1, True, *[None] * 4, 0)),
        "none": (image(b"xx", *shape(16)), (0, True, *[None] * 4, 0)),
        "no type": (image(b"xx"), (0, False, *[None] * 4, 0)),
        "odd": (image(b"xx", card("BITPIX", "16"), card("NAXIS", "1"), card("NAXIS1", "1.5")),
                (0, False, *[None] * 4, 0)),
        "missing": (image(b"", *shape(16, 3)), (0, False, *[None] * 4, 0)),
    }
    files = spark.createDataFrame([("f", f"{name}.fit", bytearray(c[0])) for name, c in cases.items()]
                                  + [("f", "BAD_1.fit", bytearray(cases["u8"][0])), ("f", "e.fit", bytearray())],
                                  "folder string, file string, content binary")
    found = {r.file[:-4]: tuple(r)[2:] for r in frame_pixel_statistics(files).collect()}
    assert found == {name: pytest.approx(c[1]) for name, c in cases.items()}
