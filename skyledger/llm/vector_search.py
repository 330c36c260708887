"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are dealt to slices and queries to groups, both of bounded size, and each slice meets
each group in a task of its own. So neither table passes through one machine.

Each component is a term. A slice holds its vectors in blocks of ascending ids, with the
highest and lowest weight of each term in a block. For a query the terms' best possible
products add up to a bound on every score in the block. A query visits its blocks from the
highest bound down, scores all their rows at once, and stops when the next bound is below
its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.tables import table_path

#: Vectors in a block.
BLOCK = 256
#: Vectors in a slice, and queries in a group.
ROWS, QUERIES = 8192, 8192


class TopScores:
    """The best ``k`` rows so far of each query: more score first, then the lower id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = np.empty(0, dtype=np.int64)
        self.score = np.empty(0, dtype=np.int64)
        self.id = np.empty(0, dtype=np.int64)
        #: The score that a row must reach.
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query = np.concatenate([self.query, query])
        score = np.concatenate([self.score, score])
        ids = np.concatenate([self.id, ids])
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.query, self.score, self.id = query[rank < self.k], score[order], ids[order]
        full = rank[rank < self.k] == self.k - 1
        self.least[self.query[full]] = self.score[full]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal length; missing components are 0."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def search_rows(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                best: TopScores) -> None:
    """Score ``rows`` for all queries, as far as they can still enter the best."""
    # Products and sums of whole numbers are exact in doubles up to 2 ** 53.
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0))
    kind = np.float64 if largest * rows.shape[1] < 2 ** 53 else np.int64
    rows, queries = rows.astype(kind), queries.astype(kind)
    cuts = np.arange(0, len(rows), BLOCK)
    high, low = np.maximum.reduceat(rows, cuts), np.minimum.reduceat(rows, cuts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    alive = np.arange(len(queries))
    for step in range(len(cuts)):
        block = order[alive, step]
        alive = alive[bounds[alive, block] >= best.least[alive]]
        if not len(alive):
            return
        block = order[alive, step]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for b in np.unique(block):
            asking = alive[block == b]
            part = slice(cuts[b], cuts[b] + BLOCK)
            scores = queries[asking] @ rows[part].T
            other = query_ids[asking][:, None] != ids[part][None, :]
            least = best.least[asking]
            if scores.shape[1] > best.k + 1:  # one more, as a query's own row may be on top
                least = np.maximum(least, np.partition(scores, -best.k - 1, axis=1)[:, -best.k - 1])
            q, r = np.nonzero((scores >= least[:, None]) & other)
            found.append((asking[q], scores[q, r].astype(np.int64), ids[part][r]))
        best.add(*map(np.concatenate, zip(*found)))


def _numbered(vectors: DataFrame) -> DataFrame:
    """The usable rows, with a number of their own that stays when a task is run again."""
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return stored(vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector")), "numbered-vectors")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, rows_at_once: int = ROWS,
                 queries_at_once: int = QUERIES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query:
    ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. A row with the
    query's own id is no candidate. Ties go to the lower id. Rows without an id or a vector, or
    with a null component, take no part; in vectors of unequal length the missing components
    are 0. Repeated rows of ``queries`` each have their full list, those of ``vectors`` are each
    a candidate. A task compares about ``rows_at_once`` vectors with ``queries_at_once`` queries.
    """
    vectors, queries = _numbered(vectors), _numbered(queries)
    slices = vectors.count() // rows_at_once + 1
    groups = queries.count() // queries_at_once + 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts))

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        best = TopScores(asked.num_rows, k)
        query_ids = asked["vec_id"].to_numpy()
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("vec_id")
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, asked))
            search_rows(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width), query_ids,
                        _matrix(asked["vector"], width), best)
        return pa.table({"query": asked["row"].to_numpy()[best.query],
                         "query_id": query_ids[best.query], "vec_id": best.id, "score": best.score})

    cell = ["slice", "group"]
    found = vectors.withColumn("slice", dealt(slices)).withColumn("group", each(groups)) \
        .groupBy(*cell).cogroup(
            queries.withColumn("group", dealt(groups)).withColumn("slice", each(slices))
            .groupBy(*cell)) \
        .applyInArrow(search, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, in steps of 1/64."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(table_path(root, "embeddings")).filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
        .alias("vector"))
    return top_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
