"""Groups of near-duplicate documents, from bottom-k sketches.

One hash function orders the shingles (runs of words) of all documents; a sketch keeps the
lowest values of a document's set. Two similar sets share most of their sketch, so

1. inverted lists of the retained values say which documents overlap. A document enters only
   the lists of its rarest values: as many as a similar document can't miss all of. Widely
   shared passages so bring no unrelated documents together.
2. The lowest values of the union of two sketches are a sample of the union of the two sets;
   pairs with too few shared values in it are dropped.
3. The others are confirmed on the full sets.

Only the groups are wanted, not all pairs. Documents with equal sets are one from the start.
Each list's members are first compared with its most typical member, and later only with
members that aren't yet in the same group. Long lists are dealt out in blocks, so that no
task holds a whole one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import free_name, stored
from skyledger.llm.words import NOT_SPACE, mix, ragged, split_words, text_slices
from skyledger.operators.components import connected_components
from skyledger.tables import table_path

#: Values in a sketch.
SKETCH = 32
#: Chance that the sketches of two documents of just the wanted similarity share too little.
MISS = 1e-6
#: Lists up to this length are compared pair by pair, longer ones in blocks of this many.
SHORT_LIST = 64
BLOCK = 512


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, in a row, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, its whole sequence of words.
    """
    words = split_words(texts, NOT_SPACE)
    counts = np.diff(words.first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    at = ragged(words.first[:-1], runs)
    owner = np.repeat(np.arange(len(counts)), runs)
    ends = words.first[1:][owner]
    shingles = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        inside = at + i < ends
        next_word = words.hashes[np.minimum(at + i, max(len(words.hashes) - 1, 0))] \
            if len(at) else shingles
        shingles = np.where(inside, mix(shingles * np.uint64(0x9E3779B97F4A7C15) + next_word),
                            shingles)
    values = shingles.view(np.int64)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def shared_at_least(percent: int, size: int = SKETCH, miss: float = MISS) -> int:
    """Shared values among the ``size`` lowest of a union that similar sets nearly always have."""
    p, below = percent / 100, 0.0
    for shared in range(size + 1):
        below += math.comb(size, shared) * p ** shared * (1 - p) ** (size - shared)
        if below > miss:
            return max(shared, 1)
    return size


def _sketch(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingle_sets(batch["text"].to_pylist(), words)
            counts = np.diff(first)
            kept = np.minimum(counts, SKETCH)
            scattered = mix(values.view(np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scattered)])
            places = np.concatenate([[0], np.cumsum(kept)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(places, pa.int32()),
                                          pa.array(values[ragged(first[:-1], kept)]))],
                names=["doc_id", "n", "sum", "sketch"])

    return documents.mapInArrow(run, "doc_id long, n long, sum long, sketch array<long>")


def _confirm(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices([whole], "text_b", 4_000_000):
                n = batch.num_rows
                values, first = shingle_sets(
                    batch["text_a"].to_pylist() + batch["text_b"].to_pylist(), words)
                counts = np.diff(first)
                pair = np.repeat(np.tile(np.arange(n), 2), counts)
                order = np.lexsort((values, pair))
                values, pair = values[order], pair[order]
                both = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
                shared = np.bincount(pair[1:][both], minlength=n)
                union = counts[:n] + counts[n:] - shared
                yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    texts = documents.select("doc_id", "text")
    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b") \
        .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _similar_size(a: str, b: str, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _plausible(pairs: DataFrame, classes: DataFrame, least: int) -> DataFrame:
    """Pairs whose union sketch holds enough shared values.

    The union of two small sets is known in full, so it needs its share of all values.
    """
    own = classes.select("doc_id", "sketch")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), F.col("u")))
    return pairs.join(own.toDF("a", "sketch_a"), "a").join(own.toDF("b", "sketch_b"), "b") \
        .withColumn("u", union) \
        .filter(shared >= F.floor(F.lit(least / SKETCH) * F.size("u"))).select("a", "b")


def _lists(classes: DataFrame, percent: int, least: int) -> DataFrame:
    """``value, doc_id, n, holders, weight``: the rarest retained values of each document.

    ``holders`` counts the documents with the value in their sketch. ``weight`` is higher for
    documents whose values many others hold.
    """
    postings = stored(classes.select("doc_id", "n", F.explode("sketch").alias("value")),
                      "sketch-values")
    holders = stored(postings.groupBy("value").agg(F.count(F.lit(1)).alias("holders"))
                     .filter("holders > 1"), "value-holders")
    # A similar document shares this many retained values at least.
    needed = F.least(F.ceil(F.col("n") * percent / 100), F.lit(least))
    shared = postings.join(holders, "value").groupBy("doc_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("values"),
        F.sum("holders").alias("weight"))
    return shared.filter(F.size("values") >= needed).select(
        "doc_id", "n", "weight",
        F.explode(F.slice("values", F.lit(1), (F.size("values") - needed + 1).cast("int")))
        .alias("v")).select("v.value", "doc_id", "n", "v.holders", "weight")


def _short_list_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that stand in a short list together."""
    listed = members.filter(F.col("holders") <= SHORT_LIST).groupBy("value").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "n", "group"))).alias("m")) \
        .filter(F.size(F.array_distinct("m.group")) > 1)
    first = listed.select("m", F.posexplode("m").alias("at", "x"))
    return first.select("x", F.explode(F.slice("m", F.col("at") + 2, SHORT_LIST)).alias("y")) \
        .filter((F.col("x.group") != F.col("y.group")) & _similar_size("x.n", "y.n", percent)) \
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def _long_list_links(members: DataFrame, documents: DataFrame, words: int, percent: int
                     ) -> DataFrame:
    """Confirmed pairs ``a, b`` of different groups that stand in a long list together.

    Members outside the list's largest group are compared with all others, block by block.
    """
    listed = members.filter(F.col("holders") > SHORT_LIST)
    groups = listed.groupBy("value", "group").agg(F.count(F.lit(1)).alias("c"))
    sizes = groups.groupBy("value").agg(F.max_by("group", "c").alias("main"),
                                        F.sum("c").alias("all"), F.max("c").alias("most")) \
        .filter(F.col("all") > F.col("most")) \
        .select("value", "main", F.ceil(F.col("all") / BLOCK).alias("blocks"),
                F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("rest"))
    open_members = stored(listed.join(sizes, "value"), "open-members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingle_sets(batch["text"].to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([values[a:b].tobytes() for a, b in
                                            zip(first[:-1], first[1:])], pa.binary())],
                names=["doc_id", "shingles"])

    full = documents.select("doc_id", "text") \
        .join(open_members.select("doc_id").distinct(), "doc_id", "left_semi") \
        .mapInArrow(sets, "doc_id long, shingles binary")
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    part = F.pmod(F.xxhash64("doc_id"), "rest")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asked = open_members.filter(F.col("group") != F.col("main"))
    columns = ["value", "doc_id", "group"]
    cells = open_members.select(*columns, F.lit(False).alias("asks"), block.alias("i"),
                                every("rest").alias("j")) \
        .unionByName(asked.select(*columns, F.lit(True).alias("asks"), every("blocks").alias("i"),
                                  part.alias("j"))).join(full, "doc_id")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(b, np.int64) for b in cell["shingles"]]
        asks, group, ids = (cell[c].to_numpy() for c in ("asks", "group", "doc_id"))
        others = np.flatnonzero(~asks)
        links: list[tuple[int, int]] = []
        if len(others):
            counts = np.array([len(own[i]) for i in others])
            values = np.concatenate([own[i] for i in others])
            first = np.cumsum(counts) - counts
            for i in np.flatnonzero(asks):
                at = np.minimum(np.searchsorted(own[i], values), len(own[i]) - 1)
                shared = np.add.reduceat((own[i][at] == values).astype(np.int64), first)
                similar = 100 * shared >= percent * (counts + len(own[i]) - shared)
                found = others[similar & (group[others] != group[i])]
                # One link to each group is enough.
                for k in np.unique(group[found], return_index=True)[1]:
                    links.append((ids[i], ids[found[k]]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return cells.groupBy("value", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by chains of links: ``doc_id, n_shingles, component_id``.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is ``percent`` / 100 at least. Words are split at ASCII white space, with A-Z
    lower-cased. A text of fewer words is one shingle. Null and empty texts have no shingles
    and stay alone. ``component_id`` is the lowest ``doc_id`` of the group. Ids are whole
    numbers; rows with the same id count as linked to whatever one of them is linked to. Rows
    without an id are their own group, without ``component_id``.
    """
    least = shared_at_least(percent)
    sketches = stored(_sketch(documents.select("doc_id", "text"), words), "sketches")
    same = ["n", "sum"]
    classes = stored(sketches.filter("n > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "classes")
    members = stored(_lists(classes, percent, least), "sketch-lists")

    typical = members.groupBy("value").agg(
        F.max_by(F.struct("doc_id", "n"), F.struct("weight", -F.col("doc_id"))).alias("hub"))
    pairs = members.join(stored(typical, "typical-members"), "value") \
        .filter((F.col("doc_id") != F.col("hub.doc_id")) & _similar_size("n", "hub.n", percent)) \
        .select(F.least("doc_id", "hub.doc_id").alias("a"),
                F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
    links = stored(_confirm(_plausible(pairs, classes, least), documents, words, percent), "links")
    ends = lambda df: df.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    touched = members.select(F.col("doc_id").alias("id")).distinct()
    groups = stored(connected_components(touched, ends(links)), "groups")

    grouped = stored(members.join(groups.toDF("doc_id", "group"), "doc_id"), "grouped-lists")
    more = stored(_confirm(_plausible(_short_list_pairs(grouped, percent), classes, least),
                           documents, words, percent), "short-list-links")
    long = stored(_long_list_links(grouped, documents, words, percent), "long-list-links")
    copies = sketches.filter("n > 0 AND doc_id IS NOT NULL") \
        .join(classes.select(*same, F.col("doc_id").alias("first")), same) \
        .select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    final = connected_components(touched, ends(links).unionByName(ends(more))
                                 .unionByName(ends(long)))
    of_copy = copies.join(final.toDF("dst", "component"), "dst", "left") \
        .groupBy(F.col("src").alias("doc_id")) \
        .agg(F.min(F.coalesce("component", "dst")).alias("component"))
    return sketches.select("doc_id", F.col("n").alias("n_shingles")).join(of_copy, "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def first_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that of the lowest id.

    Each row counts by itself, also if it shares its ``doc_id`` with others or has none. A row
    without an id is kept only if its whole group has none.
    """
    row = free_name(documents, "row")
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), words,
                                   percent).select(F.col("doc_id").alias(row), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id") \
        .agg(F.min(first).alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])


def duplicate_groups(spark, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85 or more."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), 3, 85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
