"""Quality scores of texts from a factorisation machine trained on labelled documents.

A text's features are its words, hashed into a fixed number of slots, some statistics of
its structure, and its recorded length. The model has a weight for each feature and a
short vector for each, whose products are the weights of all pairs of features:

    z = b + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

The sum over pairs equals half of |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2, so a text is
scored in time linear in its number of distinct words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import NOT_SPACE, mix, split_words, text_slices
from skyledger.tables import table_path

#: Slots for hashed words.
WORD_SLOTS = 1 << 15
#: Length of the vector of each feature.
RANK = 8
#: Most labelled documents that one model is trained on. They are the ones whose hashed
#: ids are smallest, an even sample.
TRAINING_ROWS = 20_000
#: A text is accepted from this score on.
THRESHOLD = 0.7

STATISTICS = ("bias", "upper case", "digits", "ASCII marks", "other characters", "line breaks",
              "word length", "distinct words", "words with marks", "words of marks only",
              "repeated neighbours", "text length", "recorded length")


@dataclass
class Features:
    """Sparse rows: row ``i`` has ``slots`` and ``values`` from ``first[i]`` to ``first[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    first: np.ndarray


def _share(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs, for each thing in a run."""
    sums = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)


def features(texts: list[str | None], recorded_length: list[int | None]) -> Features:
    """The features of each text. A null or empty text has only the constant one.

    Word counts are damped by a square root and scaled to a length of 1 for each text.
    """
    words = split_words(texts, NOT_SPACE)
    n = len(texts)
    key = (words.owner().astype(np.int64) * WORD_SLOTS
           + (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64))
    cells, counts = np.unique(key, return_counts=True)
    rows, slots = cells // WORD_SLOTS, cells % WORD_SLOTS
    words_in = np.diff(words.first)
    values = np.sqrt(counts / np.maximum(words_in[rows], 1))

    data = words.data
    text_first = words.begins
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    digit = (data >= 0x30) & (data <= 0x39)
    mark = (data > 0x20) & (data < 0x7F) & ~letter & ~digit
    marks_before = np.concatenate([[0], np.cumsum(mark)])
    length = words.ends - words.starts
    marks = marks_before[words.ends] - marks_before[words.starts]
    same = np.zeros(len(words.hashes), dtype=bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    distinct = np.bincount(rows, minlength=n) / np.maximum(words_in, 1)
    size = np.diff(text_first) - 1
    known = np.array([x or 0 for x in recorded_length], dtype=np.float64)
    statistics = np.stack([
        np.ones(n), _share(letter & (data < 0x61), text_first), _share(digit, text_first),
        _share(mark, text_first), _share(data >= 0x80, text_first),
        10 * _share(data == 0x0A, text_first) * (size > 0),
        np.minimum(_share(length, words.first) / 20, 1), distinct,
        _share(marks > 0, words.first), _share(marks == length, words.first),
        _share(same, words.first), np.log1p(size) / 12, np.log1p(np.maximum(known, 0)) / 12,
    ], axis=1)
    k = len(STATISTICS)
    rows = np.concatenate([rows, np.repeat(np.arange(n), k)])
    slots = np.concatenate([slots, np.tile(WORD_SLOTS + np.arange(k), n)])
    values = np.concatenate([values, statistics.ravel()])
    order = np.argsort(rows, kind="stable")
    return Features(slots[order].astype(np.int32), values[order].astype(np.float32),
                    np.searchsorted(rows[order], np.arange(n + 1)))


class FactorisationMachine:
    """Weights and vectors of all features, trained by Adam on the logistic loss."""

    def __init__(self, rank: int = RANK, seed: int = 7):
        size = WORD_SLOTS + len(STATISTICS)
        draw = np.random.default_rng(seed)
        #: The first column holds the weights, the others the vectors.
        self.table = (draw.normal(0, 0.05, (size, rank + 1))).astype(np.float32)
        self.table[:, 0] = 0

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table[x.slots] * x.values[:, None]
        # Every row has the constant feature, so no run is empty.
        sums = np.add.reduceat(terms, x.first[:-1], axis=0)
        squares = np.add.reduceat(terms[:, 1:] ** 2, x.first[:-1], axis=0).sum(axis=1)
        return terms, sums, sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1 for each row."""
        if len(x.first) == 1:
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2].astype(np.float64), -30, 30)))

    def fit(self, x: Features, labels: np.ndarray, steps: int = 800, batch: int = 256,
            rate: float = 0.02, decay: float = 1e-4, seed: int = 11) -> "FactorisationMachine":
        draw = np.random.default_rng(seed)
        mean, spread = np.zeros_like(self.table), np.zeros_like(self.table)
        order = np.empty(0, dtype=np.int64)
        for step in range(1, steps + 1):
            if not len(order):
                order = draw.permutation(len(labels))
            chosen, order = order[:batch], order[batch:]
            part = _rows(x, chosen)
            terms, sums, z = self._sums(part)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]) / len(chosen)
            row = np.repeat(np.arange(len(chosen)), np.diff(part.first))
            slope = sums[row] - terms
            slope[:, 0] = 1
            slope *= (error[row] * part.values)[:, None]
            gradient = decay * self.table
            for column in range(gradient.shape[1]):
                gradient[:, column] += np.bincount(part.slots, slope[:, column],
                                                   minlength=len(gradient))
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient ** 2 - spread)
            pace = rate * (1 - (step - 1) / steps)
            self.table -= pace * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        return self


def _rows(x: Features, chosen: np.ndarray) -> Features:
    lengths = np.diff(x.first)[chosen]
    first = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(first[-1]) + np.repeat(x.first[chosen] - first[:-1], lengths)
    return Features(x.slots[at], x.values[at], first)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=2_000_000):
        x = features(batch["text"].to_pylist(), batch["n_chars"].to_pylist())
        cut = [slice(a, b) for a, b in zip(x.first[:-1], x.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["quality"], pa.array([x.slots[c].tobytes() for c in cut], pa.binary()),
             pa.array([x.values[c].tobytes() for c in cut], pa.binary())],
            names=["quality", "slots", "values"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, slots, values = [], [], []
    for batch in batches:
        labels += batch["quality"].to_pylist()
        slots += [np.frombuffer(b, np.int32) for b in batch["slots"].to_pylist()]
        values += [np.frombuffer(b, np.float32) for b in batch["values"].to_pylist()]
    if not labels:
        return
    first = np.concatenate([[0], np.cumsum([len(s) for s in slots])])
    machine = FactorisationMachine().fit(
        Features(np.concatenate(slots), np.concatenate(values), first), np.array(labels))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(machine)], pa.binary())],
                                     names=["model"])


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2,
                      F.lit(False))


def train_quality_model(documents: DataFrame, labels: DataFrame,
                        rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A model of ``labels.quality``, from at most ``rows`` labelled documents that aren't
    held out.

    Labels other than 0 and 1 are passed over. Without any, every score is close to 0.5.
    """
    chosen = labels.filter(~is_held_out() & F.col("quality").isin(0, 1)) \
        .select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    # The sample's size is fixed, so its ids can go to every executor.
    sample = documents.select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars")) \
        .join(F.broadcast(chosen), "doc_id").select("text", "n_chars", "quality")
    found = sample.mapInArrow(_extract, "quality int, slots binary, values binary") \
        .repartition(1).mapInArrow(_train, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else FactorisationMachine()


def with_quality(documents: DataFrame, model: FactorisationMachine, score: str = "score"
                 ) -> DataFrame:
    """Add the model's score, from 0 to 1, to documents with ``text`` and ``n_chars``.

    A column of that name is replaced. Null and empty texts are scored by the model's
    constant part.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=2_000_000):
            x = features(batch["text"].to_pylist(), batch["n_chars"].to_pylist())
            scores = pa.array(sent.value.score(x), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [scores if c == score else batch[c] for c in names], names=names)

    kept = documents.withColumn(score, F.lit(None).cast("double"))
    names = kept.columns
    return kept.mapInArrow(add, kept.schema)


def document_quality(spark, root: str) -> DataFrame:
    """Score every document; the held-out quarter shows how well the model does."""
    documents = spark.read.parquet(table_path(root, "documents")) \
        .select("doc_id", "text", "n_chars")
    model = train_quality_model(documents, spark.read.parquet(table_path(root, "labels")))
    scored = with_quality(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def accepted_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
                       ) -> DataFrame:
    """The documents, with all their columns, that a model of ``labels`` accepts."""
    name = "quality_score"
    while name in documents.columns:
        name += "_"
    scored = with_quality(documents, train_quality_model(documents, labels), name)
    return scored.filter(F.col(name) >= threshold).drop(name)
