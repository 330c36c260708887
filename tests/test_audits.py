"""Audits of the drop folder, target names and joins on frequent keys, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fits_text import card, gzipped, header_bytes, quoted
from skyledger.operators.hot_keys import join_groups
from skyledger.operators.target_names import suggest_target_names
from skyledger.plans import jobs
from skyledger.plans.ingest import drop_folder_audit
from skyledger.schemas import FILES_SCHEMA
from skyledger.tables import read_table


def image(**cards):
    """A small image file with the cards that cataloging needs, some replaced or left out."""
    have = {"NAXIS1": "100", "NAXIS2": "80", "OBJECT": quoted("M 31"), "FILTER": quoted("Red"),
            "DATE-OBS": quoted("2024-01-02T03:04:05")} | cards
    return header_bytes([card(k, v) for k, v in have.items() if v])


def test_every_drop_file_has_one_outcome(spark, sf_small):
    known, fresh = image(EXPOSURE="10."), image(EXPOSURE="20.")
    cases = {
        "a.fit": (fresh, "new", None), "copy of a.fits": (fresh, "new", None),
        "known.fit": (known, "duplicate", None), "A.FIT": (fresh, "ignored", None),
        ".a.fit": (fresh, "ignored", None), "BAD_a.fit": (b"", "bad", None),
        "empty.fit": (b"", "rejected", "empty"), "z.fits.gz": (gzipped(fresh), "rejected", "gzip"),
        "cut.fit": (header_bytes([card("NAXIS1", "1")], end=False), "rejected", "no_end"),
        "nameless.fit": (image(OBJECT=None), "rejected", "missing_value"),
        "undated.fit": (image(**{"DATE-OBS": quoted("soon")}), "rejected", "missing_value"),
        "up.fit": (image(OBJECT=quoted("..")), "rejected", "unsafe_path"),
    }
    files = spark.createDataFrame(
        [("/drop", name, None, len(content), bytearray(content))
         for name, (content, _, _) in cases.items()], FILES_SCHEMA)
    digest = hashlib.md5(known).hexdigest()
    catalog = spark.createDataFrame([(i, digest) for i in (9, 4, 7)], "id long, md5sum string")
    found = drop_folder_audit(files, catalog, read_table(spark, sf_small, "cameras"),
                              read_table(spark, sf_small, "telescopes")).collect()
    assert len(found) == len(cases)
    assert {r["file"]: tuple(r[2:]) for r in found} == {
        name: (outcome, reason, 4 if outcome == "duplicate" else None)
        for name, (_, outcome, reason) in cases.items()}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_outcomes_add_up_to_the_ingest_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = dict(jobs.drop_folder_audit(spark, root).groupBy("outcome").count().collect())
    stats = jobs.ingest_stats(spark, root).first()
    assert [found.get(k, 0) for k in ("new", "duplicate", "bad", "rejected")] == list(stats)
    assert sum(found.values()) == read_table(spark, root, "drop_files").count()


def test_usual_name_is_suggested(spark):
    names = {1: ["M 31", "M 31", "m 31", None, " ", ""], 2: ["b", "a", None], 3: [None, "  "]}
    rows = [(10 * f + i, f, len(v), n) for f, v in names.items() for i, n in enumerate(v)]
    fields = spark.createDataFrame(
        [r[:3] for r in rows], "id long, field_id long, field_size long")
    catalog = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(99, "x")], "id long, object string")
    found = suggest_target_names(catalog, fields)
    assert sorted(map(tuple, found.collect())) == [
        (12, 1, "m 31", "M 31", 2, 6), (13, 1, None, "M 31", 2, 6), (14, 1, " ", "M 31", 2, 6),
        (15, 1, "", "M 31", 2, 6), (20, 2, "b", "a", 1, 3), (22, 2, None, "a", 1, 3)]
    renamed = catalog.join(found.select("id", "suggested"), "id", "left").select(
        "id", F.coalesce("suggested", "object").alias("object"))
    assert suggest_target_names(renamed, fields).count() == 0


def test_rows_of_a_frequent_key_are_spread(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, F.lit("hot")).alias("key"))
    groups = spark.createDataFrame([("hot", 1), ("other", 2)], "key string, value int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_groups(rows, groups, ["key"], ["id"], "left")
        counts = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        values = joined.groupBy("value").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, values), key=str) == [(1, 18_000), (None, 2_000)]
    assert max(counts) < 0.5 * 20_000
