"""Batch ingest, the catalog's store and consecutive ids."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.operators.ids import assign_ids, with_consecutive_index
from skyledger.plans.ingest import (
    classify_candidates, drop_folder_audit, ingest_stats_from, plan_ingest, run_ingest,
)
from skyledger.schemas import STAGE_COLUMNS
from skyledger.sources.frames import extract_frames, extract_once
from skyledger.sources.store import CatalogStore, IdConflict
from skyledger.tables import read_table


def _inputs(spark, root):
    return (read_table(spark, root, "drop_files"), read_table(spark, root, "catalog_frames"),
            read_table(spark, root, "cameras"), read_table(spark, root, "telescopes"))


def test_ingest_then_again_accepts_nothing(spark, sf_medium, scratch_dir):
    files, catalog, cams, tels = _inputs(spark, sf_medium)
    store = CatalogStore(spark, scratch_dir, catalog)
    first = run_ingest(store, files, cams, tels)
    staged = first.staged.collect()
    assert first.appended and staged
    ids = sorted(r.id for r in staged)
    start = catalog.agg(F.max("id")).first()[0] + 1
    assert ids == list(range(start, start + len(ids)))
    assert store.load_catalog().count() == catalog.count() + len(ids)
    stats = first.stats.first()
    assert stats.new_files == len(ids)
    assert stats.new_files + stats.duplicates + stats.bad_files + stats.rejected == \
        files.filter(F.col("file").contains(".fit") & ~F.col("file").startswith(".")).count()
    assert first.deletes.count() == stats.bad_files
    second = run_ingest(store, files, cams, tels)
    assert not second.appended and second.staged.count() == 0
    assert store.load_catalog().count() == catalog.count() + len(ids)


def test_ids_follow_code_point_order(spark, sf_medium):
    files, catalog, cams, tels = _inputs(spark, sf_medium)
    plan = plan_ingest(files, catalog, cams, tels, start_id=1)
    rows = plan.accepted.select("id", "orig_folder", "orig_file", "md5sum").collect()
    by_id = [(r.orig_folder, r.orig_file, r.md5sum) for r in sorted(rows, key=lambda r: r.id)]
    assert by_id == sorted(by_id, key=lambda t: (t[0].encode(), t[1].encode(), t[2]))
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))


def test_consecutive_index_ignores_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("folder"),
        F.format_string("f%05d", "id").alias("file"))
    order = [F.col("folder"), F.col("file")]
    a = with_consecutive_index(df.repartition(13), order, start=10, ranges=5).collect()
    b = with_consecutive_index(df.coalesce(1), order, start=10, ranges=3).collect()
    key = {(r.folder, r.file): r.pos for r in a}
    assert key == {(r.folder, r.file): r.pos for r in b}
    assert sorted(key.values()) == list(range(10, 5010))
    ordered = sorted(key, key=lambda k: key[k])
    assert ordered == sorted(key)


def test_consecutive_index_with_shuffled_input(spark):
    df = spark.range(0, 3000).select(F.format_string("f%05d", "id").alias("file"))
    got = with_consecutive_index(df.orderBy(F.rand()), [F.col("file")], start=1, ranges=6)
    rows = got.collect()
    assert sorted(r.pos for r in rows) == list(range(1, 3001))
    assert all(int(r.file[1:]) + 1 == r.pos for r in rows)


def test_append_refuses_repeated_ids(spark, sf_small, scratch_dir):
    catalog = read_table(spark, sf_small, "catalog_frames")
    store = CatalogStore(spark, scratch_dir, catalog)
    store.write_stage(catalog.limit(2).select(*STAGE_COLUMNS), "clash")
    with pytest.raises(IdConflict):
        store.append_stage("clash")
    assert store.load_catalog().count() == catalog.count()
    staged = read_table(spark, sf_small, "staged_frames")
    store.write_stage(staged, "batch-1")
    for _ in range(2):  # a replay changes nothing
        store.append_stage("batch-1")
        after = store.load_catalog()
        assert after.count() == catalog.count() + staged.count()
    assert after.filter(F.col("id").isin([r.id for r in staged.collect()])) \
        .filter(F.col("duplicate").isNotNull() | F.col("purged").isNotNull()).count() == 0
    with pytest.raises(IdConflict):
        store.write_stage(staged, "batch-2")
        store.append_stage("batch-2")


def test_a_batch_replaces_only_itself(spark, sf_small, scratch_dir):
    staged = read_table(spark, sf_small, "staged_frames")
    store = CatalogStore(spark, scratch_dir)
    back = store.write_stage(staged, "one")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, staged.collect()))
    store.write_stage(staged.limit(1), "two")
    store.write_stage(staged.limit(2), "two")
    assert store.read_stage("two").count() == 2
    assert store.read_stage("one").count() == staged.count()
    assert store.read_stage("none").count() == 0


def test_an_ingest_that_stopped_half_way_is_replaced(spark, sf_small, scratch_dir):
    files, catalog, cams, tels = _inputs(spark, sf_small)
    whole = run_ingest(CatalogStore(spark, scratch_dir + "/whole", catalog), files, cams, tels)
    store = CatalogStore(spark, scratch_dir + "/stopped", catalog)
    start = min(r.id for r in whole.staged.collect())
    store.write_stage(whole.staged.limit(3), f"from-{start}")  # staged in part, never appended
    again = run_ingest(store, files, cams, tels)
    assert sorted(map(tuple, again.staged.collect())) == sorted(map(tuple, whole.staged.collect()))
    assert store.load_catalog().count() == whole.catalog.count()


def test_each_file_is_read_once(spark, sf_small, scratch_dir):
    files, catalog, cams, tels = _inputs(spark, sf_small)
    wanted = files.filter("file LIKE '%.fit%' AND file NOT LIKE '.%' AND NOT contains(file, 'BAD_')")
    jobs = {
        "extract": lambda f: [x.count() for x in vars(extract_once(f, cams, tels)).values()],
        "stats": lambda f: ingest_stats_from(classify_candidates(f, catalog, cams, tels)).collect(),
        "audit": lambda f: drop_folder_audit(f, catalog, cams, tels).collect(),
        "ids": lambda f: assign_ids(extract_frames(f, cams, tels).frames, 1, ["md5sum"]).collect(),
        "ingest": lambda f: run_ingest(CatalogStore(spark, scratch_dir, catalog), f, cams, tels)
        .rejects.collect(),
    }
    for name, job in jobs.items():
        reads = spark.sparkContext.accumulator(0)

        @F.pandas_udf("binary")
        def counted(content: pd.Series) -> pd.Series:
            reads.add(len(content))
            return content

        job(files.withColumn("content", counted("content")))
        assert reads.value == wanted.count(), name
