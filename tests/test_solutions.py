"""Plate-solution jobs over whole tables against a plain-Python rebuild."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from fits_text import parse
from test_header_jobs import norm, num
from skyledger.plans import jobs

CARDS = ["RA", "DEC", "ANGLE", "SCALE"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def scanned(root):
    out = {}
    for r in pd.read_parquet(f"{root}/solver_sidecars.parquet").itertuples():
        reason, h, _, _ = parse(bytes(r.content))
        vals = [None] * 4 if reason else [num(h.get(k)) for k in CARDS]
        out[(r.folder, r.file)] = (reason is None, vals)
    return out


def sidecar(name):
    return re.sub(r"\.[^.]*$", ".wcs", name) if "." in name else name + ".wcs"


def test_scan_solutions(spark, root):
    want = [(f, n, ok, *vals) for (f, n), (ok, vals) in scanned(root).items()]
    assert norm(jobs.scan_solutions(spark, root).collect()) == norm(want)


def test_attach_solutions_and_offsets(spark, root):
    side = scanned(root)
    cat = pd.read_parquet(f"{root}/catalog_frames.parquet")
    want, offsets = [], []
    for r in cat[cat.frame_type == "LIGHT"].itertuples():
        hit = side.get((r.folder, sidecar(r.file))) if r.file is not None else None
        if hit is None:
            want.append((r.id, "error", "missing_sidecar", None, None, None, None))
        elif not hit[0]:
            want.append((r.id, "error", "unreadable", None, None, None, None))
        elif any(v is None for v in hit[1]):
            want.append((r.id, "error", "missing_card", None, None, None, None))
        else:
            want.append((r.id, "solved", None, *hit[1]))
            ra_s, dec_s = hit[1][0], hit[1][1]
            ra = dec = None
            m = re.fullmatch(r"(\d{1,2}) (\d{1,2}) (\d{1,2}(?:\.\d+)?)", (r.ra or "").strip())
            if m:
                ra = (int(m[1]) + int(m[2]) / 60 + float(m[3]) / 3600) * 15
            m = re.fullmatch(r"([+-]?)(\d{1,3}) (\d{1,2}) (\d{1,2}(?:\.\d+)?)", (r.dec or "").strip())
            if m:
                dec = (-1 if m[1] == "-" else 1) * (int(m[2]) + int(m[3]) / 60 + float(m[4]) / 3600)
            off = None
            if ra is not None and dec is not None:
                a = [math.radians(v) for v in (ra, dec, ra_s, dec_s)]
                h = math.sin((a[3] - a[1]) / 2) ** 2 + \
                    math.cos(a[1]) * math.cos(a[3]) * math.sin((a[2] - a[0]) / 2) ** 2
                off = math.degrees(2 * math.asin(math.sqrt(min(1.0, h)))) * 60
            offsets.append((r.id, ra, dec, off))
    assert norm(jobs.attach_solutions(spark, root).collect()) == norm(want)
    got = [(r.id, r.ra_deg, r.dec_deg, None if r.offset_arcmin is None else round(r.offset_arcmin, 6))
           for r in jobs.pointing_offsets(spark, root).collect()]
    assert norm(got) == norm([(i, a, d, None if o is None else round(o, 6))
                              for i, a, d, o in offsets])
