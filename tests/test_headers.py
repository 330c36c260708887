"""Header parsing: Spark's JVM-side parse against a plain-Python card loop."""

from __future__ import annotations

import io
import os

import pytest
from pyspark.sql import functions as F

from fits_text import card, gzipped, header_bytes, parse, quoted
from skyledger.schemas import FILES_SCHEMA
from skyledger.sources.files import read_head, read_image_tree
from skyledger.sources.frames import extract_frames
from skyledger.sources.headers import header_keys, parse_files, scan_headers
from skyledger.tables import read_table


def _files(spark, rows):
    from datetime import datetime, timezone
    when = datetime(2021, 1, 2, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(folder, name, when, len(data), bytearray(data)) for folder, name, data in rows],
        FILES_SCHEMA)


# Made-up header variants for the test: every awkward card form the parser
# must handle.
VARIANTS = {
    "plain.fit": [card("SIMPLE", "T"), card("NAXIS1", "4656"), card("NAXIS2", "3520"),
                  card("OBJECT", quoted("M31")), card("FILTER", quoted("Red"), "filter"),
                  card("DATE-OBS", quoted("2021-01-01T03:00:00.123")),
                  card("EXPOSURE", "300.0", "[s]"), card("FOCALLEN", "952"),
                  card("IMAGETYP", quoted("LIGHT")), card("XBINNING", "1")],
    "quotes.fit": [card("OBJECT", quoted("O'Brien / field")), card("FILTER", quoted("Ha  "))],
    "dexp.fit": [card("EXPOSURE", "3.0D+2"), card("NAXIS1", "4656.0")],
    "blank.fit": [card("FILTER", "''"), card("OBJECT", "")],
    "repeat.fit": [card("FILTER", quoted("L")), card("FILTER", quoted("R"))],
    "comments.fit": [card("COMMENT", None, "a note = x"), card("HISTORY", None, "done"),
                     card("", None, "blank keyword"), card("OBJECT", quoted("M 42"))],
    "twoblock.fit": [card(f"KEY{i}", str(i)) for i in range(40)],
    "noend.fit": None,
    "empty.fit": b"",
    "zipped.fits.gz": "gzip",
}


def _variant_rows():
    rows = []
    for name, spec in VARIANTS.items():
        if spec is None:
            data = header_bytes([card("OBJECT", quoted("M1"))], end=False)
        elif spec == "gzip":
            data = gzipped(header_bytes([card("OBJECT", quoted("M1"))]))
        elif isinstance(spec, bytes):
            data = spec
        else:
            data = header_bytes(spec)
        rows.append(("/drop/night 1", name, data))
    return rows


def _compare(spark, files):
    got = {(r.folder, r.file): r for r in parse_files(files).collect()}
    for r in files.collect():
        reason, header, n_cards, _ = parse(bytes(r.content))
        g = got[(r.folder, r.file)]
        assert g.reason == reason, (r.file, g.reason, reason)
        assert g.n_cards == n_cards, r.file
        assert (dict(g.header) if g.header is not None else None) == header, r.file


def test_variants_match_plain_python_parse(spark):
    _compare(spark, _files(spark, _variant_rows()))


def test_variant_values(spark):
    heads = {r.file: dict(r.header) for r in scan_headers(_files(spark, _variant_rows())).collect()}
    assert heads["quotes.fit"]["OBJECT"] == "O'Brien / field"
    assert heads["quotes.fit"]["FILTER"] == "Ha"
    assert heads["blank.fit"]["FILTER"] is None and heads["blank.fit"]["OBJECT"] is None
    assert heads["repeat.fit"]["FILTER"] == "L"
    assert "COMMENT" not in heads["comments.fit"]
    assert heads["twoblock.fit"]["KEY39"] == "39"
    assert set(heads) == set(VARIANTS) - {"noend.fit", "empty.fit", "zipped.fits.gz"}


def test_header_keys_keep_order_and_commentary(spark):
    keys = header_keys(_files(spark, _variant_rows())).filter(F.col("file") == "comments.fit") \
        .orderBy("pos").collect()
    assert [(k.pos, k.key) for k in keys] == [(0, "COMMENT"), (1, "HISTORY"), (3, "OBJECT")]


def test_drop_files_match_plain_python_parse(spark, sf_medium, odd_dir):
    for root in (sf_medium, odd_dir):
        _compare(spark, read_table(spark, root, "drop_files"))


def test_extract_frames_values(spark):
    cams = spark.createDataFrame([(1, "ASI1600", 4656, 3520, 3.8), (2, "ASI183", 5496, 3672, 2.4)],
                                 "priority int, camera_name string, x_res bigint, y_res bigint, "
                                 "pixel_size double")
    tels = spark.createDataFrame([(1, "ES127", 952.0), (2, "ES127", 666.0)],
                                 "priority int, telescope_name string, focal_length double")
    out = extract_frames(_files(spark, _variant_rows()), cams, tels)
    frames = {r.file: r for r in out.frames.collect()}
    p = frames["plain.fit"]
    assert (p.object, p.filter, p.x, p.y, p.camera, p.telescope, p.exposure) == \
        ("M31", "R", 4656, 3520, "ASI1600", "ES127", 300.0)
    assert str(p.obs_date) == "2021-01-01 03:00:00.123000"
    d = frames["dexp.fit"]
    assert d.exposure == 300.0 and d.x == 4656 and d.telescope is None and d.filter == "<none>"
    assert frames["quotes.fit"].camera == "<unknown>"
    rejects = {r.file: r.reason for r in out.rejects.collect()}
    assert rejects == {"noend.fit": "no_end", "empty.fit": "empty", "zipped.fits.gz": "gzip"}


def test_strict_mode_fails_on_reject(spark):
    cams = spark.createDataFrame([], "priority int, camera_name string, x_res bigint, "
                                 "y_res bigint, pixel_size double")
    tels = spark.createDataFrame([], "priority int, telescope_name string, focal_length double")
    out = extract_frames(_files(spark, _variant_rows()), cams, tels, strict=True)
    with pytest.raises(Exception, match="unreadable image file"):
        out.frames.collect()


def test_binary_file_reader(spark, scratch_dir):
    from skyledger.sources.files import read_file_tree
    os.makedirs(os.path.join(scratch_dir, "night"))
    for name in ("a.fit", "b.fits", "c.FIT"):
        with open(os.path.join(scratch_dir, "night", name), "wb") as fh:
            fh.write(header_bytes([card("OBJECT", quoted("M1"))]))
    got = sorted(r.file for r in read_file_tree(spark, scratch_dir).collect())
    assert got == ["a.fit", "b.fits"]


def test_tree_reader_sees_hidden_folders(spark, scratch_dir):
    import hashlib
    from skyledger.sources.files import list_file_tree, read_image_tree
    body = header_bytes([card("OBJECT", quoted("M31"))])
    wanted = ["a.fit", "a.fits", "_a.fit", "t_12:30.fit", "_CALIBRATION_/a.fit",
              "M31/_none_/a.fit", "M 31/<unknown>/a b.fit", "e.fit", "z.fits.gz"]
    skipped = ["a.FIT", "a.fts", ".a.fit"]
    for rel in wanted + skipped:
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"" if rel == "e.fit" else body)
    listed = {(r.folder, r.file) for r in list_file_tree(spark, scratch_dir).collect()}
    assert len(listed) == len(wanted) + len(skipped)
    got = {os.path.relpath(os.path.join(r.folder, r.file), scratch_dir): r
           for r in read_image_tree(spark, scratch_dir).collect()}
    assert sorted(got) == sorted(wanted)
    assert bytes(got["M31/_none_/a.fit"].content) == body
    assert got["e.fit"].length == 0 and bytes(got["e.fit"].content) == b""
    assert hashlib.md5(bytes(got["_a.fit"].content)).hexdigest() == hashlib.md5(body).hexdigest()


def test_binning_fallback_is_opt_in(spark):
    cams = spark.createDataFrame([(1, "ASI1600", 4656, 3520, 3.8)],
                                 "priority int, camera_name string, x_res bigint, y_res bigint, "
                                 "pixel_size double")
    tels = spark.createDataFrame([], "priority int, telescope_name string, focal_length double")
    rows = [("/d", "xb.fit", header_bytes([card("NAXIS1", "2328"), card("XBINNING", "2")])),
            ("/d", "b.fit", header_bytes([card("NAXIS1", "2328"), card("BINNING", "2")]))]
    files = _files(spark, rows)
    plain = {r.file: r.camera for r in extract_frames(files, cams, tels).frames.collect()}
    assert plain == {"xb.fit": "ASI1600", "b.fit": "<unknown>"}
    fallback = {r.file: r.camera for r in
                extract_frames(files, cams, tels, binning_fallback=True).frames.collect()}
    assert fallback == {"xb.fit": "ASI1600", "b.fit": "ASI1600"}


class _Counted(io.BytesIO):
    """An open file that counts the bytes that are read from it."""

    taken = 0

    def read(self, size=-1):
        self.taken += len(out := super().read(size))
        return out


@pytest.mark.parametrize("cards, most", [(0, 11_520), (100, 11_520), (3599, 288_000), (5000, 288_000)])
def test_only_the_header_of_an_image_is_read(cards, most):
    """A made-up image of 20 MB with the END card after some others."""
    head = b"".join(f"KEY{i:<5}= {i:<70}".encode() for i in range(cards)) + b"END".ljust(80)
    content = head.ljust(-(-len(head) // 2880) * 2880) + b"\x01" * 20_000_000
    file = _Counted(content)
    found = read_head(file)
    assert file.taken <= most
    assert found == content[:min(len(found), 288_000)]
    assert len(found) == min(-(-len(head) // 2880) * 2880, 288_000)


def test_headers_of_a_tree_without_its_pixels(spark, scratch_dir, sf_small):
    """Odd names and contents as real files: the headers are those of the whole files."""
    files = read_table(spark, sf_small, "drop_files").limit(60).collect()
    contents = {("_none_/a b", "é:1%20#.fits"): files[0].content + b"\x01" * 10 ** 6,
                ("", "short.fits"): b"SIMPLE  = T", ("x", "empty.fits"): b""}
    contents |= {(f"d{i % 7}", f"{i}.fits"): r.content for i, r in enumerate(files)}
    for (folder, name), content in contents.items():
        os.makedirs(os.path.join(scratch_dir, folder), exist_ok=True)
        with open(os.path.join(scratch_dir, folder, name), "wb") as out:
            out.write(content)
    heads = read_image_tree(spark, scratch_dir, only_heads=True)
    assert heads.agg({"length": "max"}).first()[0] > 10 ** 6
    assert heads.selectExpr("max(length(content))").first()[0] < 10 ** 5
    want = scan_headers(read_image_tree(spark, scratch_dir)).collect()
    assert sorted(map(str, scan_headers(heads).collect())) == sorted(map(str, want))
    assert len(want) > 30
