"""Personal data in made-up texts: fixed forms against plain patterns, and others by context.

All addresses and numbers here are invented for the tests.
"""

import hashlib
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import personal_data as pd

FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_search(text):
    out = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) \
                    or kind == 3 and 8 <= len(digits) <= 15:
                out.append((kind, *m.span()))
    return out


PIECES = st.sampled_from(["a", "é", "@", ".", "-", "+", " ", "(", ")", "_", "%", "b.org", "@c.de", "0",
                          "7", "255", "256", "000012", "1.2.3.4", "+49 30 1234", "4111 1111 1111 1111",
                          "4111111111111112", "\n", "x@y.z"])


@settings(max_examples=600, deadline=None)
@given(st.lists(PIECES, max_size=25).map("".join))
def test_fixed_forms_equal_plain_patterns(text):
    assert pd.fixed_forms(text) == plain_search(text)


def test_long_runs_are_read_once():
    began = time.monotonic()
    for text in ("a" * 10 ** 6, "1" * 10 ** 6, "a@" * 300_000, "+1" * 300_000, "1." * 300_000,
                 "a@b" + "c" * 10 ** 6, "1 " * 500_000, "f:" * 300_000, "(at)" * 200_000):
        pd.other_forms(text, pd.fixed_forms(text))
    assert time.monotonic() - began < 30


def test_context_gives_other_forms_away(spark):
    draw = random.Random(4)
    texts = [f"Text {i}. Please call me on +49 {draw.randrange(10**7, 10**8)} or so" for i in range(12)]
    texts += [f"Mail: user{i}@example.org\nOrder number {draw.randrange(10**8, 10**9)} is done" for i in range(12)]
    found = {"Then call me on (030) 555-0199 again": (3, 16, 30), "Mail: someone (at) example (dot) org": (0, 6, 36),
             "é ü: call me on 555 0177 990": (3, 16, 28)}
    clean = ["Order number 123456789 is done", "Mail: none", "", None, "call me on Monday", "5 of 7"]
    texts += [*found, *clean, next(iter(found))]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row int, known int")
    result = {r["doc_id"]: r for r in pd.personal_data(rows).collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in result[i]["known"]] == plain_search(text or "")
        assert [tuple(s) for s in result[i]["found"]] == ([found[text]] if text in found else [])


def test_learned_identifiers_teach_further_patterns(spark):
    numbers = [f"555 01{i}" for i in range(10, 20)]
    texts = [f"call me on +49 555 9{i:05}" for i in range(60)] + [f"call me on {n}00" for n in numbers]
    texts += [f"his telephone was {n}00" for n in numbers[:9]] + ["his telephone was 777 0000"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(len(r["found"]) for r in pd.personal_data(rows, rounds=1).collect()) == 10
    assert sum(len(r["found"]) for r in pd.personal_data(rows).collect()) == 20


def test_query_columns_and_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x@y.org 1.2.3.4 z@y.org"), (2, None)], "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "email:0:7,email:16:23,ip:8:15"
    assert sorted(map(tuple, pd.document_personal_data(spark, str(tmp_path)).collect())) == [
        (1, 2, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")]
    assert pd.personal_data(rows.limit(0)).count() == 0
