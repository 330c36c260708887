"""Scalar functions and small operators on hand-built rows with known answers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from skyledger.functions import scalars as S
from skyledger.operators import dedup, equipment, filters, layout, reports


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")) \
        .first()["r"]


def test_clean_filter(spark):
    for raw, want in [("Lum", "L"), ("red", "red"), ("Oiii", "OIII"), ("OIII ", "OIII "),
                      ("<none>", "<none>"), (None, None), ("Sii", "SII")]:
        assert one(spark, S.clean_filter, raw, "string") == want
        assert one(spark, lambda c: S.clean_filter(S.clean_filter(c)), raw, "string") == want


def test_session_month_and_day(spark):
    assert one(spark, S.session_month, datetime(2021, 1, 1, 11, 59, 59), "timestamp_ntz") == "2020-12"
    assert one(spark, S.session_month, datetime(2021, 1, 1, 12, 0, 0), "timestamp_ntz") == "2021-01"
    assert one(spark, S.session_month, None, "timestamp_ntz") is None
    assert str(one(spark, S.obs_day, datetime(2021, 1, 1, 3, 0), "timestamp_ntz")) == "2021-01-01"


def test_parse_obs_date(spark):
    assert one(spark, S.parse_obs_date, "2021-01-01T03:00:00.123", "string") == \
        datetime(2021, 1, 1, 3, 0, 0, 123000)
    assert one(spark, S.parse_obs_date, "01/02/99", "string") is None
    assert one(spark, S.parse_obs_date, None, "string") is None
    assert one(spark, S.whole_seconds_text, datetime(2021, 1, 1, 3, 0, 0, 999000),
               "timestamp_ntz") == "2021-01-01T03:00:00"
    assert one(spark, S.whole_seconds_text, None, "timestamp_ntz") is None


def test_time_zone_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = datetime(2021, 3, 14, 2, 30, 0)  # inside a daylight-saving gap in that zone
        assert one(spark, S.whole_seconds_text, ts, "timestamp_ntz") == "2021-03-14T02:30:00"
        assert one(spark, S.ntz_epoch_micros, ts, "timestamp_ntz") == 1615689000000000
        assert one(spark, S.session_month, ts, "timestamp_ntz") == "2021-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_library_name_and_sidecar(spark):
    df = spark.createDataFrame([(7, "a.fit"), (1234567, "a.fit")], "id bigint, f string")
    assert [r[0] for r in df.select(S.library_name("id", "f")).collect()] == \
        ["000007_a.fit", "1234567_a.fit"]
    for name, want in [("a.fit", "a.wcs"), ("a.fits", "a.wcs"), ("noext", "noext.wcs"),
                       (None, None)]:
        assert one(spark, S.sidecar_name, name, "string") == want


def test_tokens(spark):
    assert one(spark, S.tel_token, "", "string") == "_none_"
    assert one(spark, S.tel_token, "<unknown>", "string") == "<unknown>"
    assert one(spark, S.filter_token, "<none>", "string") == "_none_"


def test_field_of_view(spark):
    df = spark.createDataFrame([(3.8, 4656, 3520, 952.0), (3.8, 4656, 3520, 0.0),
                                (None, 4656, 3520, 952.0)],
                               "p double, x bigint, y bigint, fl double")
    got = df.select(S.field_of_view("p", "x", "fl"), S.field_of_view("p", "y", "fl")).collect()
    assert [tuple(r) for r in got] == [(64.0, 49.0), (None, None), (None, None)]


def test_sexagesimal(spark):
    assert abs(one(spark, S.sexagesimal_ra_deg, "00 42 44", "string") - 10.6833333) < 1e-6
    assert abs(one(spark, S.sexagesimal_dec_deg, "-41 16 09", "string") + 41.269166) < 1e-5
    assert one(spark, S.sexagesimal_ra_deg, "junk", "string") is None


def test_bad_names_and_calibration_patterns(spark):
    from skyledger.sources.files import is_bad_name
    df = spark.createDataFrame([("x_BAD_1.fit",), ("bad_1.fit",), ("BADX.fit",)], "file string")
    assert [r[0] for r in df.select(is_bad_name()).collect()] == [True, False, False]
    objs = spark.createDataFrame([(1, "xcalibrationy", "TRUE", None), (2, None, None, None),
                                  (3, "M1", "true", "1.0"), (4, " _CALIBRATION_", None, None),
                                  (5, "M2", "TRUE", None)],
                                 "id bigint, object string, purged string, bad string") \
        .withColumn("frame_type", F.lit("LIGHT"))
    assert sorted(r.id for r in filters.calibration_frames(objs).collect()) == [1]
    assert sorted(r.id for r in filters.usable_target_frames(objs).collect()) == [3, 4]


def test_equipment_lookup(spark):
    cams = spark.createDataFrame([(1, "ASI1600", 4656, 3520, 3.8), (2, "Other", 4656, 1, 1.0)],
                                 "priority int, camera_name string, x_res bigint, y_res bigint, "
                                 "pixel_size double")
    tels = spark.createDataFrame([(1, "ES127", 952.0), (2, "ES127", 666.0), (3, "X", 666.0)],
                                 "priority int, telescope_name string, focal_length double")
    frames = spark.createDataFrame([(1, 2328, 2, 666.0), (2, 2328, None, 952.5),
                                    (3, None, None, None)],
                                   "id bigint, x bigint, xb bigint, fl double")
    got = equipment.with_camera(frames, S.unbinned_width("x", "xb"), cams)
    got = equipment.with_telescope(got, F.col("fl"), tels).orderBy("id").collect()
    assert [(r.camera, r.telescope) for r in got] == \
        [("ASI1600", "ES127"), ("<unknown>", "<unknown>"), ("<unknown>", None)]


def test_mark_duplicates_groups(spark):
    cat = spark.createDataFrame([(3, "h"), (5, "h"), (9, "h"), (4, None), (6, None), (7, "g")],
                                "id bigint, md5sum string")
    got = {r.id: (r.instances, r.duplicate, r.delete_me)
           for r in dedup.mark_duplicates(cat).collect()}
    assert got == {3: (3, True, False), 5: (3, True, True), 9: (3, True, True),
                   4: (None, None, None), 6: (None, None, None), 7: (1, False, False)}


def test_match_by_hash_many_to_one(spark):
    old = spark.createDataFrame([(1, "h"), (2, "h"), (3, None)], "id bigint, md5sum string")
    new = spark.createDataFrame([(10, "h"), (11, "h"), (12, None)], "id bigint, md5sum string")
    assert sorted(tuple(r) for r in dedup.match_by_hash(old, new).collect()) == [(1, 10), (2, 10)]


def test_target_summary_formula(spark):
    cat = spark.createDataFrame(
        [(1, "M31", "R", datetime(2021, 1, 1, 3), "ASI1600", 60.0, None, None),
         (2, "M31", "R", datetime(2021, 1, 1, 4), "X", 300.0, None, None)],
        "id bigint, object string, filter string, obs_date timestamp_ntz, camera string, "
        "exposure double, purged string, bad string")
    r = reports.target_summary(cat).first()
    assert (r.n, r.total_exposure, r.sum_exposure, r.camera) == (2, 120.0, 360.0, "ASI1600")


def test_plan_layout_examples(spark):
    base = dict(id=7, folder="/plan", file="7_old.fit", object="M31", camera="ASI1600",
                telescope="ES127", filter="R", obs_date=datetime(2021, 1, 1, 3, 0),
                orig_folder="/drop", orig_file="a.fit")
    ddl = ("id bigint, folder string, file string, object string, camera string, "
           "telescope string, filter string, obs_date timestamp_ntz, frame_type string, "
           "orig_folder string, orig_file string")
    rows = [dict(base, frame_type="LIGHT"),
            dict(base, id=8, frame_type="DARK", object="_CALIBRATION_", filter="<none>"),
            dict(base, id=9, frame_type="FLAT", object="_CALIBRATION_", telescope=None),
            dict(base, id=10, frame_type="LIGHT", object=None),
            dict(base, id=11, frame_type="LIGHT", object="../x")]
    cols = [c.split()[0] for c in ddl.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ddl)
    planned = layout.plan_layout(df, "/lib")
    got = {r.id: f"{r.folder}/{r.file}" for r in planned.rows.collect()}
    assert got == {7: "/lib/M31/ASI1600/ES127/R/2020-12/000007_a.fit",
                   8: "/lib/_CALIBRATION_/ASI1600/DARK/_none_/2020-12/000008_a.fit",
                   9: "/lib/_CALIBRATION_/ASI1600/FLAT/_none_/R/2020-12/000009_a.fit"}
    assert {r.id: r.reason for r in planned.rejects.collect()} == \
        {10: "null_object", 11: "unsafe_path_part"}


def test_repair_and_relayout_laws(spark, sf_small):
    from skyledger.tables import read_table
    cat = read_table(spark, sf_small, "catalog_frames")
    repairs = layout.repair_library_ids(cat)
    renamed = cat.join(repairs.filter(F.col("status") == "rename").select(
        "id", "new_file"), "id", "left").withColumn(
        "file", F.coalesce("new_file", "file")).drop("new_file")
    again = layout.repair_library_ids(renamed)
    assert again.filter(F.col("status") != "no_prefix").count() == 0
    moves = layout.relayout_catalog(cat).rows
    moved = cat.join(moves.select("id", "dst_folder", "dst_file"), "id", "left") \
        .withColumn("folder", F.coalesce("dst_folder", "folder")) \
        .withColumn("file", F.coalesce("dst_file", "file")).drop("dst_folder", "dst_file")
    assert moves.count() > 0
    assert layout.relayout_catalog(moved).rows.count() == 0


def test_revert_undoes_layout(spark, sf_small):
    from skyledger.tables import read_table
    staged = read_table(spark, sf_small, "staged_frames")
    planned = layout.plan_layout(staged).rows
    reverted = layout.revert_stage(planned.withColumn("id", F.col("id")))
    back = planned.join(reverted.select("id", "dst_folder", "dst_file"), "id", "left")
    bad = back.filter(~F.coalesce(F.col("dst_folder"), F.col("folder")).eqNullSafe(
        F.col("orig_folder")) | ~F.coalesce(F.col("dst_file"), F.col("file")).eqNullSafe(
        F.col("orig_file")))
    assert bad.count() == 0


def test_find_duplicates_for_requested_ids(spark):
    cat = spark.createDataFrame([(1, "h", "/a", "x"), (2, "h", "/b", "y"), (3, None, "/c", "z"),
                                 (4, "g", "/d", "w")],
                                "id bigint, md5sum string, folder string, file string")
    ids = spark.createDataFrame([(1,), (3,)], "id bigint")
    got = sorted(tuple(r) for r in dedup.find_duplicates(cat, ids).collect())
    assert got == [(1, 1, "/a", "x"), (1, 2, "/b", "y")]


def test_report_views(spark, sf_small):
    from skyledger.plans import jobs
    from skyledger.plans.views import register_views
    names = register_views(spark, sf_small)
    assert "target_summary" in names and "catalog_frames" in names
    got = spark.sql("SELECT count(*) AS n FROM target_summary").first().n
    assert got == jobs.target_summary(spark, sf_small).count()
    joined = spark.sql("SELECT t.object FROM target_summary t JOIN catalog_frames c "
                       "ON t.object = c.object LIMIT 1").count()
    assert joined == 1
