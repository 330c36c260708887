"""Ranked search over small made-up texts, against scores of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from skyledger.llm import lexical_search

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(WORD, text or "")]


def brute_force(documents, queries, top):
    cut = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    total = sum(c.total() for _, c in cut)
    held = Counter(w for _, c in cut for w in c)
    out = []
    for name, text in queries:
        scored = []
        for i, own in cut:
            size = 100 - 75 + (75 * own.total() * len(cut)) // total
            score = sum(math.floor(1000 * math.log((2 * len(cut) + 2) / (2 * held[w] + 1)))
                        * (1_000_000_000 * own[w] // (1000 * own[w] + 8 * size))
                        for w in terms(text) if own[w])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(name, rank, None if none else i, -score)
                for rank, (score, none, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket, block_chars", [(2048, 10 ** 6), (16, 300)])
def test_ranking_equals_brute_force(spark, monkeypatch, bucket, block_chars):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    draw = random.Random(3)

    def prose(words):
        return " ".join(f"W{int(draw.paretovariate(0.5)) % 300}" for _ in range(words))

    texts = [None, "", "!!", "é É café", "W1 " * 3000] + [prose(draw.randrange(1, 60)) for _ in range(700)]
    documents = list(enumerate(texts)) + [(None, texts[9]), (9, texts[9]), (2000, texts[9])]
    queries = [("a", prose(25)), ("a", "w1 w1 w2"), ("b", None), ("c", "unheard"), ("d", "café w7-w7"),
               (None, texts[9])] + [(f"q{i}", prose(12)) for i in range(20)]
    found = lexical_search.best_documents(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int"),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id string, text string, rank int"),
        5, block_chars)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(documents, queries, 5)


def test_empty_tables_have_no_ranks(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    query = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.best_documents(some.limit(0), query).count() == 0
    assert lexical_search.best_documents(some, query.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.best_documents(some, query).collect()] == [(1, 1, 1)]
