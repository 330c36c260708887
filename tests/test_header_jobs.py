"""Header-based jobs over whole drop listings against a plain-Python rebuild."""

from __future__ import annotations

import hashlib
import math
import re
from datetime import datetime

import pandas as pd
import pytest

from fits_text import parse
from skyledger.plans import jobs

FILTERS = {"Red": "R", "Green": "G", "Blue": "B", "Lum": "L", "Sii": "SII", "Oiii": "OIII"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def num(v):
    if v is None:
        return None
    v = re.sub(r"(?<=[0-9.])[Dd](?=[+-]?[0-9])", "E", v.strip())
    try:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(Infinity|NaN)", v):
            return None
        return float(v)
    except ValueError:
        return None


def whole(v):
    d = num(v)
    return None if d is None or math.isnan(d) or math.isinf(d) else int(d)


def obs(v):
    if v is None or not ISO.match(v.strip()):
        return None
    t = v.strip()
    base, _, frac = t.partition(".")
    ts = datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    return ts.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)


def candidates(root):
    files = pd.read_parquet(f"{root}/drop_files.parquet")
    keep = files.file.str.contains(".fit", regex=False) & ~files.file.str.startswith(".")
    return files[keep]


def rebuilt_frames(root):
    cams = pd.read_parquet(f"{root}/cameras.parquet").sort_values("priority")
    tels = pd.read_parquet(f"{root}/telescopes.parquet").sort_values("priority")
    out = []
    for r in candidates(root).itertuples():
        if "BAD_" in r.file:
            continue
        reason, h, _, _ = parse(bytes(r.content))
        if reason:
            continue
        x = whole(h.get("NAXIS1"))
        binning = whole(h.get("XBINNING")) if "XBINNING" in h else None
        width = None if x is None else x * (binning if binning is not None else 1)
        cam = next((c.camera_name for c in cams.itertuples() if c.x_res == width), "<unknown>")
        fl = num(h.get("FOCALLEN"))
        tel = None if fl is None else next(
            (t.telescope_name for t in tels.itertuples() if t.focal_length == fl), "<unknown>")
        flt = h.get("FILTER") if "FILTER" in h else "<none>"
        out.append((r.folder, r.file, h.get("OBJECT"), obs(h.get("DATE-OBS")), h.get("OBJCTRA"),
                    h.get("OBJCTDEC"), x, whole(h.get("NAXIS2")), h.get("IMAGETYP"),
                    FILTERS.get(flt, flt), fl, num(h.get("EXPOSURE")), cam, tel,
                    hashlib.md5(bytes(r.content)).hexdigest()))
    return out


def norm(rows):
    def n(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(n(x) for x in r) for r in rows), key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def test_extract_frames(spark, root):
    got = jobs.extract_frames(spark, root).collect()
    assert norm(got) == norm(rebuilt_frames(root))


def test_new_frames_and_ids(spark, root):
    cat = pd.read_parquet(f"{root}/catalog_frames.parquet")
    known = set(cat.md5sum.dropna())
    new = [(f[0], f[1], f[14]) for f in rebuilt_frames(root) if f[14] not in known]
    assert norm(jobs.new_frames(spark, root).collect()) == norm(new)
    start = int(cat.id.max()) + 1
    order = sorted(new, key=lambda t: (t[0].encode(), t[1].encode(), t[2]))
    want = [(start + k, f, n) for k, (f, n, _) in enumerate(order)]
    assert norm(jobs.assign_ids(spark, root).collect()) == norm(want)


def test_header_value_width_and_dates(spark, root):
    hv, uw, od = [], [], []
    for r in candidates(root).itertuples():
        reason, h, _, _ = parse(bytes(r.content))
        if reason:
            continue
        hv.append((r.folder, r.file, h.get("FILTER") if "FILTER" in h else "<none>",
                   h.get("XBINNING")))
        x = whole(h.get("NAXIS1"))
        b = whole(h.get("XBINNING"))
        uw.append((r.folder, r.file, None if x is None else x * (b if b is not None else 1)))
        t = obs(h.get("DATE-OBS"))
        od.append((r.folder, r.file, t, None if t is None else t.strftime("%Y-%m-%dT%H:%M:%S")))
    assert norm(jobs.header_value(spark, root).collect()) == norm(hv)
    assert norm(jobs.unbinned_width(spark, root).collect()) == norm(uw)
    assert norm(jobs.parse_obs_date(spark, root).collect()) == norm(od)


def test_keyword_profile_and_incomplete(spark, root):
    from collections import defaultdict
    files, cards = defaultdict(set), defaultdict(int)
    missing = []
    for r in candidates(root).itertuples():
        reason, h, _, keys = parse(bytes(r.content))
        if reason:
            continue
        for k in keys:
            files[k].add((r.folder, r.file))
            cards[k] += 1
        if "BAD_" in r.file:
            continue
        checks = [("DATE-OBS", obs(h.get("DATE-OBS")) is not None),
                  ("NAXIS1", num(h.get("NAXIS1")) is not None),
                  ("NAXIS2", num(h.get("NAXIS2")) is not None),
                  ("IMAGETYP", h.get("IMAGETYP") is not None),
                  ("OBJECT", h.get("OBJECT") is not None),
                  ("EXPOSURE", num(h.get("EXPOSURE")) is not None)]
        lack = [k for k, ok in checks if not ok]
        if lack:
            missing.append((r.folder, r.file, tuple(lack)))
    want = [(k, len(files[k]), cards[k]) for k in cards]
    assert norm(jobs.header_keyword_profile(spark, root).collect()) == norm(want)
    got = [(r.folder, r.file, tuple(r.missing)) for r in jobs.incomplete_headers(spark, root).collect()]
    assert norm(got) == norm(missing)


def test_ingest_matches_rebuild(spark, root):
    cat = pd.read_parquet(f"{root}/catalog_frames.parquet")
    known = set(cat.md5sum.dropna())
    got = jobs.ingest_drop_folder(spark, root).collect()
    stats = jobs.ingest_stats(spark, root).first()
    assert stats.new_files == len(got)
    assert all(r.md5sum not in known for r in got)
    start = int(cat.id.max()) + 1
    assert sorted(r.id for r in got) == list(range(start, start + len(got)))
    by_id = sorted(got, key=lambda r: r.id)
    keys = [(r.orig_folder.encode(), r.orig_file.encode()) for r in by_id]
    assert keys == sorted(keys)
    for r in got:
        assert r.file == f"{r.id:06d}_{r.orig_file}"
        assert r.folder.startswith("/srv/astro/library/")
