"""Connected components with DataFrames, and the two grouping jobs built on it.

Components are found by alternating two steps on the edges (large-star and small-star).
Each links nodes to the lowest id that they or a neighbour know of, until every component
is one star around its lowest id. Long chains shrink by a constant factor in each round, so
the number of rounds grows with the logarithm of their length. A round's edges are written
to the shared checkpoint folder, so lineage stays short and a lost executor costs at most
one round. Edges that enter are always stars (each member linked to one representative),
never all pairs of a group.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import great_circle_deg
from skyledger.operators.hot_keys import join_groups
from skyledger.workspace import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("_low"))
    # The centre of a large component has as many neighbours as members.
    return join_groups(both, lowest, ["src"], ["dst"]).filter(F.col("dst") > F.col("src")) \
        .select(F.col("dst").alias("src"), F.least("src", "_low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them. ``src`` is above ``dst``."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = join_groups(edges, lowest, ["src"], ["dst"]).filter(F.col("dst") > F.col("_low")) \
        .select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("_low", "dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` with ``component`` = lowest id of the node's component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected; edges
    to ids outside ``nodes`` are ignored). Rounds go on until the edges no longer change.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select("id").distinct()
    links = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()
    links = join_groups(links, ids.withColumnRenamed("id", "src"), ["src"], ["dst"])
    links = join_groups(links, ids.withColumnRenamed("id", "dst"), ["dst"], ["src"]) \
        .select("src", "dst").checkpoint()
    before, now = None, _fingerprint(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _fingerprint(links)
    return ids.join(links.withColumnRenamed("src", "id"), "id", "left") \
        .select("id", F.coalesce("dst", "id").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return row[0], row[1]


def _star_edges(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Edges from every id to the lowest id sharing ``key_cols`` (non-NULL)."""
    cond = F.lit(True)
    for c in key_cols:
        cond = cond & F.col(c).isNotNull()
    keyed = df.filter(cond)
    hub = keyed.groupBy(*key_cols).agg(F.min("id").alias("_hub"))
    return join_groups(keyed, hub, key_cols, ["id"]).select(
        F.col("id").alias("src"), F.col("_hub").alias("dst"))


def _with_sizes(labels: DataFrame, id_name: str, size_name: str) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size_name))
    return join_groups(labels, sizes, ["component"], ["id"]).select(
        "id", F.col("component").alias(id_name), size_name)


def copy_lineage_components(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Families of catalog ids linked by shared content or by a location shared
    across snapshots: ``id, family_id, family_size`` per current id."""
    nodes = current.select("id").distinct()
    same_now = _star_edges(current.select("id", "md5sum"), ["md5sum"])
    prev_nodes = previous.select("id", "md5sum").join(nodes, "id", "left_semi")
    same_before = _star_edges(prev_nodes, ["md5sum"])
    # A location held now by some ids and before by others links them all;
    # both sides must be present and the location must involve two ids.
    now_loc = current.select("id", "folder", "file", F.lit(1).alias("_now"),
                             F.lit(0).alias("_before"))
    before_loc = previous.join(nodes, "id", "left_semi").select(
        "id", "folder", "file", F.lit(0).alias("_now"), F.lit(1).alias("_before"))
    locs = now_loc.unionByName(before_loc).filter(
        F.col("folder").isNotNull() & F.col("file").isNotNull())
    loc_groups = locs.groupBy("folder", "file").agg(
        F.min("id").alias("_hub"), F.max("_now").alias("_has_now"),
        F.max("_before").alias("_has_before"), F.count_distinct("id").alias("_ids"))
    linked = loc_groups.filter((F.col("_has_now") == 1) & (F.col("_has_before") == 1)
                               & (F.col("_ids") >= 2))
    by_loc = join_groups(locs, linked, ["folder", "file"], ["id"]).select(
        F.col("id").alias("src"), F.col("_hub").alias("dst"))
    edges = same_now.unionByName(same_before).unionByName(by_loc)
    labels = connected_components(nodes, edges)
    return _with_sizes(labels, "family_id", "family_size")


def _unit_vector(ra, dec):
    r, d = F.radians(ra), F.radians(dec)
    return F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)


def field_clusters(solutions: DataFrame, radius_deg: float = 0.25) -> DataFrame:
    """Sky fields: connected components of solved frames whose centres lie
    within ``radius_deg`` of each other (chains included).

    Positions become unit vectors on a 3-D grid whose cube diagonal equals the
    chord of ``radius_deg``, so frames in one cube, and in touching cubes, are
    linked without comparing them.  Cubes farther apart (up to four cubes) are
    compared point by point only when the touching-cube graph has not already
    joined them, which keeps dense fields free of pairwise work.
    """
    chord = 2 * math.sin(math.radians(radius_deg) / 2)
    side = chord / (2 * math.sqrt(3)) * (1 - 1e-9)
    reach = math.ceil(chord / side)
    pts = solutions.filter(F.col("ra_solved").isNotNull() & F.col("dec_solved").isNotNull())
    x, y, z = _unit_vector(F.col("ra_solved"), F.col("dec_solved"))
    checkpoint_root(solutions.sparkSession)
    # Positions are used by several joins below; materialise them once so the
    # solutions (and the sidecar parsing behind them) are computed once.
    pts = pts.select("id", "ra_solved", "dec_solved",
                     F.floor(x / side).alias("ci"), F.floor(y / side).alias("cj"),
                     F.floor(z / side).alias("ck")).checkpoint()
    cube_key = ["ci", "cj", "ck"]
    cubes = pts.groupBy(*cube_key).agg(F.min("id").alias("cube"))
    members = pts.join(cubes, cube_key).select("id", "cube", "ra_solved", "dec_solved")

    sure, maybe = [], []
    for d in itertools.product(range(-reach, reach + 1), repeat=3):
        if d <= (0, 0, 0):
            continue
        closest = side * math.sqrt(sum(max(abs(v) - 1, 0) ** 2 for v in d))
        farthest = side * math.sqrt(sum((abs(v) + 1) ** 2 for v in d))
        if closest > chord:
            continue
        (sure if farthest <= chord else maybe).append(d)

    def neighbour_pairs(offsets):
        if not offsets:
            return None
        offs = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"),
                                  F.lit(c).alias("dk")) for a, b, c in offsets])
        shifted = cubes.select("cube", *cube_key, F.explode(offs).alias("_d")).select(
            F.col("cube").alias("src"), (F.col("ci") + F.col("_d.di")).alias("ci"),
            (F.col("cj") + F.col("_d.dj")).alias("cj"), (F.col("ck") + F.col("_d.dk")).alias("ck"))
        return shifted.join(cubes, cube_key).select("src", F.col("cube").alias("dst"))

    cube_nodes = cubes.select(F.col("cube").alias("id"))
    sure_edges = neighbour_pairs(sure)
    first = connected_components(cube_nodes, sure_edges)
    open_pairs = neighbour_pairs(maybe)
    comp = first.select(F.col("id").alias("_c"), F.col("component").alias("_comp"))
    open_pairs = open_pairs.join(comp.withColumnRenamed("_c", "src"), "src") \
        .withColumnRenamed("_comp", "_sc") \
        .join(comp.withColumnRenamed("_c", "dst"), "dst") \
        .filter(F.col("_sc") != F.col("_comp")).select("src", "dst")
    a = members.select(F.col("cube").alias("src"), F.col("ra_solved").alias("ra1"),
                       F.col("dec_solved").alias("dec1"))
    b = members.select(F.col("cube").alias("dst"), F.col("ra_solved").alias("ra2"),
                       F.col("dec_solved").alias("dec2"))
    checked = open_pairs.join(a, "src").join(b, "dst").filter(
        great_circle_deg("ra1", "dec1", "ra2", "dec2") <= radius_deg).select("src", "dst").distinct()
    checked = checked.checkpoint()
    if checked.limit(1).count() == 0:
        second = first
    else:
        comp_edges = first.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        second = connected_components(cube_nodes, comp_edges.unionByName(checked))
    labels = members.join(second.withColumnRenamed("id", "cube"), "cube").select("id", "component")
    return _with_sizes(labels, "field_id", "field_size")
