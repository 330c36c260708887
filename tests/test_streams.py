"""Drop-folder streams: restarting mid-way gives the same final result as one
run, and that result equals the same computation on the whole table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.sources.frames import extract_frames
from skyledger.sources.store import CatalogStore
from skyledger.streaming import drop_stream as ds
from skyledger.tables import read_table


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory, sf_medium):
    """The drop listing cut into three files by arrival time, in arrival order."""
    files = read_table(spark, sf_medium, "drop_files").toPandas()
    files = files.sort_values(["modified", "folder", "file"]).reset_index(drop=True)
    root = tmp_path_factory.mktemp("landing")
    parts = []
    for k, chunk in enumerate(_split(files, 3)):
        path = os.path.join(root, f"listing-{k}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_600_000_000 + k * 100, 1_600_000_000 + k * 100))
        parts.append(path)
    return str(root), parts, sf_medium


def _split(df, n):
    size = -(-len(df) // n)
    return [df.iloc[i:i + size] for i in range(0, len(df), size)]


def _stage_dir(base, parts, upto):
    """A source folder holding the first ``upto`` listing files (hard links)."""
    os.makedirs(base, exist_ok=True)
    for p in parts[:upto]:
        dst = os.path.join(base, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)
            st = os.stat(p)
            os.utime(dst, (st.st_atime, st.st_mtime))
    return base


def _rows(df):
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def test_target_exposure_restart(spark, landing, scratch_dir):
    root, parts, sf = landing
    cams, tels = read_table(spark, sf, "cameras"), read_table(spark, sf, "telescopes")
    src = os.path.join(scratch_dir, "src")
    state = os.path.join(scratch_dir, "state")
    _stage_dir(src, parts, 2)
    ds.target_exposure_stream(ds.drop_file_stream(spark, src, max_files_per_trigger=1),
                              cams, tels, state)
    _stage_dir(src, parts, 3)
    got = ds.target_exposure_stream(ds.drop_file_stream(spark, src, max_files_per_trigger=1),
                                    cams, tels, state)
    whole = read_table(spark, sf, "drop_files")
    frames = extract_frames(whole, cams, tels).frames
    want = ds.target_exposure_totals(frames)
    assert _rows(got) == _rows(want)


def test_late_arrivals_restart(spark, landing, scratch_dir):
    root, parts, sf = landing
    src, state = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "state")
    _stage_dir(src, parts, 1)
    ds.late_arrivals_stream(ds.drop_file_stream(spark, src, max_files_per_trigger=1), state)
    _stage_dir(src, parts, 3)
    got = ds.late_arrivals_stream(ds.drop_file_stream(spark, src, max_files_per_trigger=1), state)
    want = ds.late_arrival_counts(read_table(spark, sf, "drop_files"))
    assert _rows(got) == _rows(want)
    assert sum(r.n_late for r in got.collect()) > 0


def test_duplicate_arrivals_brute_force(spark, landing, scratch_dir):
    root, parts, sf = landing
    src, state = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "state")
    catalog = read_table(spark, sf, "catalog_frames")
    _stage_dir(src, parts, 2)
    ds.duplicate_arrivals_stream(ds.drop_file_stream(spark, src, max_files_per_trigger=1),
                                 catalog, state)
    _stage_dir(src, parts, 3)
    got = ds.duplicate_arrivals_stream(ds.drop_file_stream(spark, src, max_files_per_trigger=1),
                                       catalog, state)
    arrivals = ds.readable_arrivals(read_table(spark, sf, "drop_files")).toPandas() \
        .sort_values(["modified", "folder", "file"])
    known = {r.md5sum for r in catalog.select("md5sum").collect() if r.md5sum}
    first, want = {}, []
    for r in arrivals.itertuples():
        if r.md5sum in known:
            want.append((r.folder, r.file, r.md5sum, "catalog", None, None))
        elif r.md5sum in first:
            f = first[r.md5sum]
            want.append((r.folder, r.file, r.md5sum, "drop", f[0], f[1]))
        else:
            first[r.md5sum] = (r.folder, r.file)
    assert _rows(got) == sorted(want, key=str)


def test_ingest_stream_restart_matches_single_run(spark, landing, scratch_dir):
    root, parts, sf = landing
    catalog = read_table(spark, sf, "catalog_frames")
    cams, tels = read_table(spark, sf, "cameras"), read_table(spark, sf, "telescopes")

    def run(tag, steps):
        base = os.path.join(scratch_dir, tag)
        store = CatalogStore(spark, os.path.join(base, "store"), catalog)
        src = os.path.join(base, "src")
        result = None
        for upto in steps:
            _stage_dir(src, parts, upto)
            result = ds.ingest_drop_stream(
                ds.drop_file_stream(spark, src, max_files_per_trigger=1), store, cams, tels,
                os.path.join(base, "state"))
        return result

    split = run("split", [1, 3])
    single = run("single", [3])
    assert _rows(split.accepted) == _rows(single.accepted)
    acc = split.accepted.collect()
    assert len({r.md5sum for r in acc}) == len(acc)
    start = catalog.agg(F.max("id")).first()[0] + 1
    by_arrival = sorted(acc, key=lambda r: (r.modified, r.orig_folder, r.orig_file))
    assert [r.id for r in by_arrival] == list(range(start, start + len(acc)))
    assert split.catalog.count() == catalog.count() + len(acc)
    assert split.rejects.filter(F.col("status") == "bad").count() > 0
    # The same files as a batch classification, keeping the first arrival per hash.
    from skyledger.plans.ingest import classify_candidates
    whole = classify_candidates(read_table(spark, sf, "drop_files"), catalog, cams, tels,
                                keep=["modified"]).filter(F.col("status") == "new").toPandas()
    whole = whole.sort_values(["modified", "folder", "file"]).drop_duplicates("md5sum")
    assert {(r.orig_folder, r.orig_file, r.md5sum) for r in acc} == \
        set(zip(whole.folder, whole.file, whole.md5sum))


def test_late_arrival_days_do_not_depend_on_session_zone(spark, sf_medium):
    files = read_table(spark, sf_medium, "drop_files")
    utc = _rows(ds.late_arrival_counts(files))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _rows(ds.late_arrival_counts(files))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
