"""Connected components of long chains, and streams and headers of realistic inputs."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions.scalars import to_double
from skyledger.operators.components import connected_components
from skyledger.plans import jobs
from skyledger.sources.headers import scan_headers


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chain_is_one_component(spark, order):
    ids = list(range(1000, 0, -1))
    if order == "random":
        random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    nodes = spark.range(1, 1003)
    found = connected_components(nodes, edges)
    assert found.count() == 1002
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {
        (1, 1000), (1001, 1), (1002, 1)}


@pytest.mark.parametrize("job", [jobs.target_exposure_stream, jobs.late_arrivals_stream,
                                 jobs.duplicate_arrivals_stream])
def test_streams_read_a_folder_of_parts(spark, sf_small, scratch_dir, job):
    for name in ("drop_files", "catalog_frames", "cameras", "telescopes"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.repartition(3 if name == "drop_files" else 1).write.parquet(
            f"{scratch_dir}/{name}.parquet")
    whole, parts = job(spark, sf_small), job(spark, scratch_dir)
    columns = [c for c in whole.columns if c not in ("source", "first_folder", "first_file")]
    count = whole.count()
    assert count > 0 and parts.count() == count
    if job is not jobs.duplicate_arrivals_stream:  # which copy is first depends on the parts
        assert sorted(map(str, whole.select(columns).collect())) == \
            sorted(map(str, parts.select(columns).collect()))


def test_header_before_a_megabyte_of_pixels(spark):
    cards = "".join(c.ljust(80) for c in ["SIMPLE  =                    T", "OBJECT  = 'M 31'", "END"])
    content = cards.ljust(2880).encode() + bytes(range(256)) * 4096
    files = spark.createDataFrame([("a", f"{i}.fits", bytearray(content)) for i in range(20)],
                                  "folder string, file string, content binary")
    rows = scan_headers(files).collect()
    assert len(rows) == 20 and all(r["header"]["OBJECT"] == "M 31" for r in rows)


def test_only_numbers_are_read_as_numbers(spark):
    texts = ["300", "3.5D2", " -1.5e-3 ", ".5", "300d", "300f", "0x1p3", "NaN", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(to_double(F.col("t"))).collect()]
    assert got == [300.0, 350.0, -0.0015, 0.5, None, None, None, None, None, None]
