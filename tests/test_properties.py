"""Property tests: generated inputs, checked in one Spark job per example set."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fits_text import card, header_bytes, parse
from skyledger.functions.scalars import clean_filter
from skyledger.operators.ids import with_consecutive_index
from skyledger.schemas import FILES_SCHEMA
from skyledger.sources.headers import parse_files

# Printable Latin-1 text, the character set of FITS header values.
TEXT = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=60)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_quoted_values_round_trip(spark, values):
    when = datetime(2021, 1, 1, tzinfo=timezone.utc)
    rows = []
    for k, v in enumerate(values):
        quoted = "'" + v.replace("'", "''") + "'"
        cards = [card("OBJECT", quoted[:70]), card("NAXIS1", str(k))]
        data = header_bytes(cards)
        rows.append(("/d", f"f{k}.fit", when, len(data), bytearray(data)))
    df = spark.createDataFrame(rows, FILES_SCHEMA)
    got = {r.file: (r.reason, dict(r.header) if r.header is not None else None)
           for r in parse_files(df).collect()}
    for _, name, _, _, data in rows:
        reason, header, _, _ = parse(bytes(data))
        assert got[name] == (reason, header)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "B", "_c", "é", "a b"]), TEXT), min_size=1,
                max_size=200, unique=True),
       st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=10**9))
def test_consecutive_index_is_rank(spark, keys, ranges, start):
    df = spark.createDataFrame(keys, "folder string, file string")
    got = with_consecutive_index(df, [F.col("folder"), F.col("file")], start=start,
                                 ranges=ranges).collect()
    ordered = sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    assert {(r.folder, r.file): r.pos for r in got} == \
        {k: start + i for i, k in enumerate(ordered)}


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), TEXT, st.sampled_from(["Red", "Lum", "Oiii", "Sii"])),
                min_size=1, max_size=50))
def test_clean_filter_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "f string")
    rows = df.select(clean_filter("f").alias("once"),
                     clean_filter(clean_filter("f")).alias("twice")).collect()
    assert all(r.once == r.twice for r in rows)
