"""Frequent keys are spread over tasks, and files are only hashed if their hash is missing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from skyledger.operators.integrity import backfill_hashes, check_manifest
from skyledger.operators.key_filter import possibly_in
from skyledger.tables import read_table


def test_key_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(60_000).select((F.col("id") % 7).cast("string").alias("folder"),
                                      F.col("id").cast("string").alias("file"))
    wanted = rows.filter("file % 60 = 0")
    kept = possibly_in(rows, ["folder", "file"], wanted)
    assert kept.join(wanted, ["folder", "file"]).count() == 1000
    assert kept.count() < 1050
    assert possibly_in(rows, ["folder", "file"], wanted.limit(0)).count() == 0
    assert "content" not in str(kept.schema)


def test_only_files_without_a_hash_are_hashed(spark, sf_small):
    """The made-up rest of the library holds files of frames that have a hash."""
    catalog = read_table(spark, sf_small, "catalog_frames")
    files = read_table(spark, sf_small, "library_files")
    hashed = catalog.filter("md5sum IS NOT NULL").limit(200)
    others = hashed.select("folder", "file", F.lit(b"x" * 5000).alias("content"))
    reads = spark.sparkContext.accumulator(0)

    @F.pandas_udf("binary")
    def counted(content: pd.Series) -> pd.Series:
        reads.add(len(content))
        return content

    library = files.select("folder", "file", "content").unionByName(others)
    filled = backfill_hashes(catalog, library)
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert all("content" not in line for line in plan.splitlines() if "Exchange" in line)
    want = backfill_hashes(catalog, files).select("id", "md5sum", "file_not_found")
    got = filled.select("id", "md5sum", "file_not_found")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    wanted = catalog.filter("md5sum IS NULL").select("folder", "file").union(
        catalog.filter("md5sum IS NULL").select("orig_folder", "orig_file")).dropna()
    possibly_in(library, ["folder", "file"], wanted).select(F.md5(counted("content"))).collect()
    assert 0 < reads.value <= files.count() + 2


def test_actions_of_one_file_are_spread_over_tasks(spark):
    """Made-up manifest: most actions copy the same file, or have no place to copy to."""
    manifest = spark.range(20_000).select(
        F.col("id").alias("old_id"), F.lit("b").alias("new_folder"),
        F.when(F.col("id") % 3 > 0, "same").otherwise("other").alias("new_file"),
        F.when(F.col("id") % 2 > 0, "a").alias("old_folder"), F.col("id").cast("string").alias("old_file"))
    backup = spark.createDataFrame([("b", "same")], "folder string, file string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = check_manifest(manifest, backup)
        errors = {r["error"]: r["count"] for r in found.groupBy("error").count().collect()}
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert errors == {"missing_source": 6667, "missing_destination": 10_000}
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
