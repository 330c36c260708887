"""Layout manifests over whole tables against a plain-Python rebuild."""

from __future__ import annotations

import os
import re
from datetime import timedelta

import pandas as pd
import pytest

from test_header_jobs import norm
from skyledger.plans import jobs

ROOT = "/srv/astro/library"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def _none(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT


def place(r):
    """(folder, reason) for one row, following the documented layout rules."""
    if _none(r.obs_date):
        return None, "null_obs_date"
    for col in ("object", "camera", "filter"):
        if _none(getattr(r, col)):
            return None, f"null_{col}"
    month = (r.obs_date - timedelta(hours=12)).strftime("%Y-%m")
    tel = "_none_" if _none(r.telescope) or r.telescope in ("", "<none>") else r.telescope
    flt = "_none_" if r.filter == "<none>" else r.filter
    ft = None if _none(r.frame_type) else r.frame_type
    if ft in ("DARK", "BIAS", "DARK_FLAT"):
        parts = [r.object, r.camera, ft, flt, month]
    elif ft == "FLAT":
        parts = [r.object, r.camera, ft, tel, flt, month]
    else:
        parts = [r.object, r.camera, tel, flt, month]
    if any(p == ".." or "/" in p for p in parts):
        return None, "unsafe_path_part"
    return "/".join([ROOT] + [p for p in parts if p != ""]), None


def test_plan_layout(spark, root):
    st = pd.read_parquet(f"{root}/staged_frames.parquet")
    want = set()
    for r in st.itertuples():
        folder, reason = place(r)
        if reason:
            continue
        of, on = (None if _none(x) else x for x in (r.orig_folder, r.orig_file))
        want.add((r.id, of, on, folder, None if _none(on) else f"{r.id:06d}_{on}"))
    assert norm(jobs.plan_layout(spark, root).collect()) == norm(want)


def test_relayout_catalog(spark, root):
    cat = pd.read_parquet(f"{root}/catalog_frames.parquet")
    want = []
    for r in cat.itertuples():
        folder, reason = place(r)
        if reason:
            continue
        m = None if _none(r.file) else re.match(r"^([0-9]{6,})_", r.file)
        if m and int(m[1]) == r.id:
            name = r.file
        else:
            name = None if _none(r.file) else f"{r.id:06d}_{r.file}"
        if folder != r.folder or name != r.file:
            want.append((r.id, r.folder, r.file, folder, name, "move"))
    assert norm(jobs.relayout_catalog(spark, root).collect()) == norm(want)
