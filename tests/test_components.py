"""Time-ordered and graph operators against brute-force Python versions."""

from __future__ import annotations

from collections import Counter

from skyledger.operators.components import connected_components, field_clusters


def _uf(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_connected_components_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 120)] + [(200, 200)]
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 41)) + list(range(100, 120)) +
                                   [200, 300]], "id bigint")
    got = {r.id: r.component for r in connected_components(
        nodes, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    want = _uf([r.id for r in nodes.collect()], edges)
    assert got == want


def test_field_clusters_brute_force(spark):
    import math
    import random
    rng = random.Random(3)
    pts = []
    pid = 1
    # Made-up pointings: a dense field, a chain stepping 0.2 degrees, a pole
    # crossing and a field straddling RA 0/360.
    for _ in range(150):
        pts.append((pid, 83.8 + rng.uniform(-0.1, 0.1), -5.4 + rng.uniform(-0.1, 0.1)))
        pid += 1
    for k in range(12):
        pts.append((pid, 10.0 + 0.2 * k, 41.0))
        pid += 1
    for ra in (0.0, 90.0, 180.0, 270.0):
        pts.append((pid, ra, 89.9))
        pid += 1
    for ra in (359.95, 0.05, 0.3):
        pts.append((pid, ra, 0.0))
        pid += 1
    df = spark.createDataFrame(pts, "id bigint, ra_solved double, dec_solved double")

    def dist(a, b):
        r1, d1, r2, d2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
        return math.degrees(2 * math.asin(math.sqrt(min(1, h))))
    pairs = [(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1:] if dist(a, b) <= 0.25]
    want = _uf([p[0] for p in pts], pairs)
    sizes = Counter(want.values())
    got = {r.id: (r.field_id, r.field_size) for r in field_clusters(df).collect()}
    assert got == {i: (c, sizes[c]) for i, c in want.items()}


def test_copy_lineage_brute_force(spark, sf_small, odd_dir):
    import pandas as pd
    from skyledger.operators.components import copy_lineage_components
    from skyledger.tables import read_table
    for root in (sf_small, odd_dir):
        cat = pd.read_parquet(f"{root}/catalog_frames.parquet")
        prev = pd.read_parquet(f"{root}/catalog_previous.parquet")
        ids = set(cat.id)
        pairs = []
        for _, g in cat[cat.md5sum.notna()].groupby("md5sum"):
            pairs += [(g.id.iloc[0], x) for x in g.id]
        pp = prev[prev.id.isin(ids)]
        for _, g in pp[pp.md5sum.notna()].groupby("md5sum"):
            pairs += [(g.id.iloc[0], x) for x in g.id]
        at = {}
        for r in cat.itertuples():
            if r.folder is not None and r.file is not None:  # NULL equals nothing
                at.setdefault((r.folder, r.file), []).append(r.id)
        for r in pp.itertuples():
            pairs += [(r.id, o) for o in at.get((r.folder, r.file), []) if o != r.id]
        fam = _uf(ids, pairs)
        sizes = Counter(fam.values())
        got = {r.id: (r.family_id, r.family_size) for r in copy_lineage_components(
            read_table(spark, root, "catalog_frames"),
            read_table(spark, root, "catalog_previous")).collect()}
        assert got == {i: (fam[i], sizes[fam[i]]) for i in ids}
