"""A hash tree over a table of documents, with a proof for each that it belongs to the table.

The leaves are the rows' digests, in order within their group. Each node is labelled with the
interval of leaf ranks that it covers, so a node is above another exactly if its interval holds
the other's. The tree is built and searched in bands of :data:`BAND` levels. All nodes of a band
that lie under the same node above are one row, the bucket of their interval. Ancestors are found
by joining each leaf's or bucket's interval to the bucket around it, and a leaf's siblings at
each level are what its parent's interval covers besides its own. No row of these tables grows
with the number of documents, however large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.operators.hot_keys import join_groups
from skyledger.operators.ids import with_consecutive_index
from skyledger.tables import table_path

#: Nodes that are hashed to their parent together.
FANOUT = 3
#: Levels of the tree that are kept in one row, and how many nodes these levels stand on.
BAND = 4
WIDTH = FANOUT ** BAND

CHILD = "struct<lo:bigint,hi:bigint,hash:string>"
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def _hashes(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["hash"]), "")


def _parents(level: Column) -> Column:
    """The nodes above a level, each with its children."""
    def parent(i: Column) -> Column:
        run = F.slice(level, i * FANOUT + 1, FANOUT)
        return F.struct(
            run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
            F.sha2(_hashes(run), 256).alias("hash"),
            F.transform(run, lambda x: F.struct(x["lo"].alias("lo"), x["hi"].alias("hi"),
                                                x["hash"].alias("hash"))).alias("children"))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int")), parent)


def _bucket(entries: DataFrame) -> DataFrame:
    """Entries of a band (``tree, n, at, lo, hi, hash``) as buckets with the nodes above them.

    ``n`` is the tree's number of entries and ``at`` an entry's place among them.
    """
    level = F.sort_array(F.collect_list(F.struct("lo", "hi", "hash")))
    buckets = entries.groupBy("tree", "n", F.floor(F.col("at") / WIDTH).alias("bucket")) \
        .agg(level.alias("entries"))
    # The tree may end within the band.
    steps = sum((F.col("n") > FANOUT ** i).cast("int") for i in range(BAND))
    first = F.transform("entries", lambda x: F.struct(
        x["lo"].alias("lo"), x["hi"].alias("hi"), x["hash"].alias("hash"),
        F.array().cast(f"array<{CHILD}>").alias("children")))
    nodes = F.aggregate(
        F.slice(F.array(*map(F.lit, range(BAND))), 1, steps), F.array(first),
        lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))),
        lambda levels: F.flatten(F.slice(levels, 2, BAND)))
    return buckets.withColumn("nodes", nodes)


@dataclass
class HashTrees:
    """Trees over the leaves of each group: bands of buckets from the leaves up, and the tops."""

    bands: list[DataFrame]
    tops: DataFrame


def build_trees(leaves: DataFrame, largest: int) -> HashTrees:
    """Trees over ``tree, n, at, hash``, where ``n`` is at most ``largest`` in any tree."""
    entries = leaves.select("tree", "n", "at", F.col("at").alias("lo"), F.col("at").alias("hi"), "hash")
    bands: list[DataFrame] = []
    while largest > 1 or not bands:
        bands.append(stored(_bucket(entries), "hash-tree"))
        top = F.coalesce(F.try_element_at("nodes", F.lit(-1))["hash"], F.col("entries")[0]["hash"])
        entries = bands[-1].select(
            "tree", F.ceil(F.col("n") / WIDTH).alias("n"), F.col("bucket").alias("at"),
            F.col("entries")[0]["lo"].alias("lo"), F.element_at("entries", -1)["hi"].alias("hi"),
            top.alias("hash"))
        largest = -(-largest // WIDTH)
    return HashTrees(bands, entries.select("tree", "hash"))


def _path(lo: Column, hi: Column) -> Column:
    """What stands beside the interval at each level of its bucket, and then of those above."""
    above = F.filter("nodes", lambda p: (p["lo"] <= lo) & (hi <= p["hi"]))
    own = F.transform(above, lambda p: F.struct(
        _hashes(F.filter(p["children"], lambda c: c["hi"] < lo)).alias("left"),
        _hashes(F.filter(p["children"], lambda c: c["lo"] > hi)).alias("right")))
    return F.concat(own, F.col("path"))


def attach_paths(leaves: DataFrame, trees: HashTrees, tops: DataFrame) -> DataFrame:
    """``leaves`` (with ``tree, at``) and, for each, the columns of ``tops`` and its whole ``path``.

    ``tops`` has ``tree`` and the ``path`` from the tree's top on.
    """
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    around = tops.withColumn("bucket", F.lit(0).cast("bigint"))
    for number in range(len(trees.bands) - 1, 0, -1):
        found = trees.bands[number].join(around, ["tree", "bucket"])
        each = F.explode(F.transform("entries", lambda e: F.struct(
            F.floor(e["lo"] / WIDTH ** number).alias("bucket"), _path(e["lo"], e["hi"]).alias("path"))))
        around = found.select("tree", *carried, each.alias("e")).select("tree", *carried, "e.*")
    buckets = trees.bands[0].select("tree", "bucket", "nodes").join(around, ["tree", "bucket"])
    return leaves.withColumn("bucket", F.floor(F.col("at") / WIDTH)) \
        .join(buckets, ["tree", "bucket"]) \
        .withColumn("path", _path(F.col("at"), F.col("at"))).drop("nodes", "bucket")


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``, which replace columns of these names.

    The rows of each ``group`` are the leaves of a tree, by ``order`` and then by the digests in
    column ``leaf``. The tops of these trees, by group (null first), are those of another tree.
    ``path`` holds the digests to the ``left`` and ``right`` of a row's own at each level.
    Repeated rows are leaves of their own. An empty table has no rows and no root.
    """
    keys = F.struct(*order)
    # Texts are hashed once: the rows are read several times from here on.
    packed = stored(rows.select(
        F.col(group).alias("group"), keys.alias("order"), F.col(leaf).alias("hash"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "hash-tree-leaves")
    placed = with_consecutive_index(
        packed, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("hash")])
    # A null group is a group as well.
    placed = placed.withColumn("key", F.coalesce(
        F.concat(F.lit("g"), F.col("group").cast("string")), F.lit("")))
    groups = stored(placed.groupBy("key").agg(F.min("pos").alias("tree"), F.count("pos").alias("n")),
                    "hash-tree-groups")
    leaves = join_groups(placed, groups, ["key"], ["pos"]).select(
        "tree", "n", (F.col("pos") - F.col("tree")).alias("at"), "hash", "row")
    sizes = groups.agg(F.max("n"), F.count("n")).first()
    trees = build_trees(leaves, sizes[0] or 1)

    count = F.lit(sizes[1]).cast("bigint")
    subroots = with_consecutive_index(trees.tops, [F.col("tree")], start=0, name="at")
    upper = build_trees(subroots.select(F.lit(0).cast("bigint").alias("tree"), count.alias("n"), "at",
                                        "hash"), sizes[1])
    root = upper.tops.select("tree", F.col("hash").alias("root"),
                             F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = attach_paths(subroots.select(
        F.lit(0).cast("bigint").alias("tree"), "at", F.col("tree").alias("own"),
        F.col("hash").alias("subroot")), upper, root) \
        .select(F.col("own").alias("tree"), "subroot", "root", "path")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")]
    return attach_paths(leaves.select("tree", "at", "row"), trees, tops) \
        .select(*kept, "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda own, beside: digest(beside["left"], own, beside["right"]))


def path_digest(path: Column) -> Column:
    """The digest of all digests in a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def document_proofs(spark, root: str) -> DataFrame:
    """Every document's place in the hash tree of all, and whether a copy of it passes.

    The copies of about half of the documents are altered on the way: they lose their line breaks.
    """
    documents = spark.read.parquet(table_path(root, "documents"))
    columns = [F.col(c) for c in DOCUMENT_COLUMNS]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(altered & F.contains("text", F.lit("\n")),
                      row_digest(*columns[:-1], F.replace(F.col("text"), F.lit("\n"), F.lit(""))))
    leaves = documents.select("doc_id", "source", row_digest(*columns).alias("leaf"),
                              received.alias("received"))
    proven = with_proofs(leaves, "source", ["doc_id"], "leaf")
    checked = proven.select("doc_id", "leaf", "subroot", "root",
                            path_digest(F.col("path")).alias("proof_sha256"),
                            folded_root(F.coalesce("received", "leaf"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
