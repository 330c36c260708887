"""The hash tree over documents, against a tree built in plain Python from made-up rows."""

import hashlib
import random
import zlib

import pytest

from skyledger.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root string, path int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def climb(hashes):
    """The top of a tree, and each leaf's siblings from the bottom up."""
    beside, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    beside[leaf].append(("".join(hashes[j] for j in run if j < i),
                                         "".join(hashes[j] for j in run if j > i)))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        hashes = [digest("".join(hashes[i] for i in run)) for run in runs]
    return hashes[0], beside


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in groups[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out = []
    for s, own_above in zip(order, above):
        subroot, beside = trees[s]
        for row, path in zip(groups[s], beside):
            path = path + own_above
            folded = leaf(row, zlib.crc32(str(row[0]).encode()) % 2 == 0)
            for left, right in path:
                folded = digest(left + folded + right)
            out.append((row[0], leaf(row), subroot, root, digest("".join(a + b for a, b in path)),
                        folded, folded == root))
    return out


def leaf(row, altered=False):
    text = row[1].replace("\n", "") if altered and row[1] else row[1]
    return digest("".join(map(value, (row[0], row[3], row[2], row[4], text))))


def made_up(count):
    draw = random.Random(count)
    rows = []
    for i in range(count):
        source = draw.choice([None, "", "a", "é", "Z", "big", "big", "big", "big", "big"])
        text = draw.choice([None, "", "one\ntwo", "x" * draw.randrange(50), "\n", "ü ß\n"])
        rows.append((i * 3, text, draw.choice([None, "de"]), source, draw.choice([None, 7]), "r", 5))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("count", [1, 4, 900])
def test_proofs_equal_a_plain_tree(spark, tmp_path, count):
    rows = made_up(count)
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.document_proofs(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                             "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_repeated_and_missing_ids_are_leaves_and_an_empty_table_has_none(spark):
    rows = spark.createDataFrame([(None, "h"), (None, "h"), (1, "b"), (1, "a")], "id long, hash string")
    proven = manifest.with_proofs(rows, "id", ["id"], "hash").collect()
    upper = climb([climb(["h", "h"])[0], climb(["a", "b"])[0]])[0]
    assert sorted(r["hash"] for r in proven) == ["a", "b", "h", "h"]
    assert {r["root"] for r in proven} == {upper}
    assert manifest.with_proofs(rows.limit(0), "id", ["id"], "hash").count() == 0
