"""The best documents for each of many queries, by shared words, found without scoring them all.

Each document is a vector with an impact for each word that it shares with a query. A batch of
vectors is ordered by length and cut into buckets. A bucket is skipped for a query if the lengths
of the query and of the bucket's longest vector can't reach the query's kth best score so far
(Cauchy-Schwarz). In the other buckets the query's heaviest, rarest words are added up exactly,
and what the rest could add is bounded by the remaining lengths. Only documents that may still
get among the best are scored, in whole numbers.

No vector is shuffled: each task keeps its own best documents, and these are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.decontamination import item_blocks
from skyledger.llm.storage import stored
from skyledger.llm.words import ALPHANUMERIC, ragged, split_words, text_slices
from skyledger.tables import table_path

#: Documents that are found for each query.
TOP = 10
#: Query text (characters) that is sent to the executors at once. More is searched for in
#: several passes.
BLOCK_CHARS = 5_000_000
#: Vectors in a bucket.
BUCKET = 2048
#: Bounds are floating-point numbers; this covers their rounding.
SLACK = 1 + 1e-9
#: An id that sorts after all others, for documents without one.
NO_ID = np.iinfo(np.int64).max


def distinct_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


@dataclass
class Queries:
    """Queries by the numbers of their words in a common vocabulary, query after query.

    Query ``i`` has the distinct words ``terms[first[i]:first[i + 1]]``, with their ``counts``.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        words = split_words(texts, ALPHANUMERIC)
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        keys, counts = distinct_counts(words.owner() * max(len(vocabulary), 1) + numbers)
        owner, terms = np.divmod(keys, max(len(vocabulary), 1))
        return cls(vocabulary, terms, counts, np.searchsorted(owner, np.arange(len(texts) + 1)))


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
                 ) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and how often it has which words of the vocabulary."""
    for batch in text_slices(batches):
        words = split_words(batch["text"].to_pylist(), ALPHANUMERIC)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = vocabulary[at] == words.hashes
        keys, counts = distinct_counts(words.owner()[known] * len(vocabulary) + at[known])
        owner, terms = np.divmod(keys, len(vocabulary))
        first = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(words.first), pa.int64()),
             pa.ListArray.from_arrays(first, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(first, pa.array(counts, pa.int32()))],
            names=["doc_id", "n", "terms", "counts"])


@dataclass
class Search:
    """The best documents so far of each query, and what it takes to find better ones."""

    queries: Queries
    weights: np.ndarray
    documents: int
    words: int
    top: int
    bucket: int

    def start(self) -> None:
        q = self.queries
        amounts = self.weights[q.terms] * q.counts
        count = len(q.first) - 1
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(count)]
        self.least = np.ones(count)
        self.lengths = np.zeros(count)
        #: Of each query: its heaviest words, their amounts, the length of the rest; all amounts.
        self.plans = []
        for i in range(count):
            part = slice(q.first[i], q.first[i + 1])
            terms, own = q.terms[part], amounts[part]
            squares = q.counts[part] * own.astype(float)
            self.lengths[i] = math.sqrt(squares.sum())
            order = np.argsort(-self.weights[terms], kind="stable")
            heavy = order[:np.searchsorted(np.cumsum(squares[order]), 0.9 * squares.sum()) + 1]
            rest = math.sqrt(max(squares.sum() - squares[heavy].sum(), 0.0))
            heavy = heavy[np.argsort(terms[heavy])]
            self.plans.append((terms[heavy], own[heavy], rest, terms, own))

    def add(self, ids: np.ndarray, n: np.ndarray, first: np.ndarray, terms: np.ndarray,
            counts: np.ndarray) -> None:
        """Search a batch of documents, given as rows of terms and counts."""
        held = np.diff(first)
        # The share of a document's length, against the average one, makes up three quarters.
        size = 100 - 75 + (75 * n * self.documents) // self.words
        times = counts.astype(np.int64)
        impacts = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(size, held))
        owner = np.repeat(np.arange(len(ids)), held)
        squares = self.weights[terms] * impacts.astype(float) ** 2
        lengths = np.sqrt(np.bincount(owner, squares, len(ids)))
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), self.bucket):
            rows = order[at:at + self.bucket]
            wanted = np.flatnonzero(self.lengths * lengths[rows[0]] * SLACK >= self.least)
            if not len(wanted):
                break  # the other buckets hold shorter vectors
            places = ragged(first[rows], held[rows])
            self._search_bucket(wanted, ids[rows], lengths[rows], held[rows], terms[places],
                                impacts[places], squares[places])

    def _search_bucket(self, wanted: np.ndarray, ids: np.ndarray, lengths: np.ndarray,
                       held: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                       squares: np.ndarray) -> None:
        begins = np.cumsum(held) - held
        order = np.argsort(terms, kind="stable")
        by_term, owner = terms[order], np.repeat(np.arange(len(ids)), held)[order]
        by_impact, by_square = impacts[order], squares[order]
        for i in wanted.tolist():
            heavy, amounts, rest, all_terms, all_amounts = self.plans[i]
            low = np.searchsorted(by_term, heavy, side="left")
            found = np.searchsorted(by_term, heavy, side="right") - low
            places = ragged(low, found)
            rows = owner[places]
            sure = np.bincount(rows, np.repeat(amounts, found) * by_impact[places], len(ids))
            left = lengths ** 2 - np.bincount(rows, by_square[places], len(ids))
            # The subtraction may lose some of the last digits of the whole length.
            bound = sure + rest * np.sqrt(np.maximum(left, 0) + lengths ** 2 * 1e-12)
            kept = np.flatnonzero(bound * SLACK >= self.least[i])
            if not len(kept):
                continue
            amount_of = np.zeros(len(self.weights), dtype=np.int64)
            amount_of[all_terms] = all_amounts
            places = ragged(begins[kept], held[kept])
            sums = np.concatenate([[0], np.cumsum(amount_of[terms[places]] * impacts[places])])
            ends = np.cumsum(held[kept])
            self._keep(i, sums[ends] - sums[ends - held[kept]], ids[kept])

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        possible = scores >= self.least[query]
        scores = np.concatenate([self.best[query][0], scores[possible]])
        ids = np.concatenate([self.best[query][1], ids[possible]])
        best = np.lexsort((ids, -scores))[:self.top]
        self.best[query] = scores[best], ids[best]
        if len(best) == self.top:
            self.least[query] = scores[best[-1]]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of all batches, as rows of ``query, doc_id, score``."""
        self.start()
        for batch in batches:
            terms, counts = batch["terms"], batch["counts"]
            first = terms.offsets.to_numpy()
            self.add(batch["doc_id"].to_numpy(zero_copy_only=False), batch["n"].to_numpy(),
                     first - first[0], terms.flatten().to_numpy(), counts.flatten().to_numpy())
        found = [len(scores) for scores, _ in self.best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), found), pa.int64()),
             pa.array(np.concatenate([ids for _, ids in self.best]), pa.int64()),
             pa.array(np.concatenate([scores for scores, _ in self.best]), pa.int64())],
            names=["query", "doc_id", "score"])


def _search_block(documents: DataFrame, texts: list[str | None], top: int) -> DataFrame | None:
    """``query, doc_id, score`` with at least the best documents of each query; None if there
    can't be any.
    """
    queries = Queries.read(texts)
    if not len(queries.vocabulary):
        return None
    context = documents.sparkSession.sparkContext
    sent = context.broadcast(queries.vocabulary)
    numbered = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))
                                .alias("doc_id"), "text")
    vectors = stored(numbered.mapInArrow(
        lambda batches: _count_terms(batches, sent.value),
        "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0"), "word-vectors")
    sizes = vectors.agg(F.count("n"), F.sum("n")).first()
    if not sizes[0]:
        return None
    holding = np.zeros(len(queries.vocabulary))
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count() \
            .toLocalIterator():
        holding[term] = count
    weights = [math.floor(1000 * math.log((2 * sizes[0] + 2) / (2 * n + 1))) for n in holding.tolist()]
    search = context.broadcast(Search(queries, np.array(weights, dtype=np.int64), *sizes, top,
                                      BUCKET))
    return vectors.filter(F.size("terms") > 0).mapInArrow(
        lambda batches: search.value.run(batches), "query long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, top: int = TOP,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents that share the most with each query.

    ``documents`` has an integer ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. Words are runs of ASCII digits and letters and of all characters beyond ASCII, A-Z
    lower-cased. A word counts for more the fewer documents hold it, and for less the longer the
    document is. Equal scores rank by ``doc_id``, null last; only scores above 0 count.
    Repeated documents each take part and repeated queries each have their list. Texts that are
    null or have no words take no part.
    """
    spark = documents.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in item_blocks(queries, block_chars):
        found = _search_block(documents, [text for _, text in block], top)
        if found is None:
            continue
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                      "query long, name string")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        ranked = ranked.unionByName(best.join(names, "query").select(
            F.col("name").cast(kind).alias("item_id"), "rank",
            F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"))
    return ranked


def documents_for_benchmark(spark, root: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return best_documents(spark.read.parquet(table_path(root, "documents")),
                          spark.read.parquet(table_path(root, "benchmark")))
