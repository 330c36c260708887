"""How much a text is like a target corpus rather than like all texts.

Two bigram models, one of the target documents and one of all documents, share a vocabulary,
their smoothing and their form. A document's score is the mean difference of their losses
over its words, in bits: below 0 the target model predicts it better. A document's own words
are taken out of both models before it is scored, so that a target document is judged like
any other.

The models are tables with every word and pair of words of the corpus, too large for one
machine. Documents are dealt out to chunks of bounded size, and the hashes of words and pairs
to as many ranges:

1. each chunk counts its own words and pairs, and sends each range its part;
2. each range adds up the chunks' counts, and sends each chunk the totals of what it has;
3. each chunk scores its documents with them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import NOT_SPACE, mix, split_words
from skyledger.tables import table_path

#: Text in a chunk. A chunk sends a piece to each range that it has keys of, so there are never
#: more pieces than keys, however large the corpus is. Larger chunks send fewer and longer ones.
CHUNK_BYTES = 8_000_000
#: Weight of the word model in a pair's probability, in words seen.
BACKING = 50.0
#: Share of the common word frequencies in a model's own.
COMMON = 0.2
#: Stands for all words in the tables of counts. It is the lowest key.
ALL_WORDS = np.zeros(1, dtype=np.uint64)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them.

    Numbers are sorted much faster than their order is found, so each carries its position in
    its lowest bits. Values that differ only there may come out in a wrong order. That is rare,
    and the order is then found the slow way.
    """
    above = values - values.min()
    free = np.uint64(64 - int(above.max()).bit_length()) if above.any() else np.uint64(0)
    low = np.uint64((1 << len(values).bit_length()) - 1)
    marked = (above << free) & ~low | np.arange(len(values), dtype=np.uint64)
    marked.sort()
    order = (marked & low).view(np.int64)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(values)
        ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    place = np.empty(len(values), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


@dataclass
class Chunk:
    """The words of some documents.

    ``keys`` are the distinct hashes of words and pairs, sorted. ``word`` and ``pair`` are the
    places there of each word, and of its pair with the word before. A text's first word has
    no pair, and 0 there. ``text`` is the number of the text that a word is from.
    """

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> "Chunk":
        words = split_words(texts, NOT_SPACE)
        text, hashes = words.owner(), words.hashes
        follows = np.flatnonzero(text[1:] == text[:-1]) + 1
        pairs = mix(mix(hashes[follows - 1]) + hashes[follows])
        keys, place = _numbered(np.concatenate([ALL_WORDS, hashes, pairs]))
        pair = np.zeros(len(hashes), dtype=np.int64)
        pair[follows] = place[1 + len(hashes):]
        return cls(keys, place[1:1 + len(hashes)], pair, text, np.diff(words.first))

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        chosen = chosen[self.text]
        pair = self.pair[chosen]
        out = np.bincount(np.concatenate([self.word[chosen], pair[pair > 0]]),
                          minlength=len(self.keys))
        out[0] = chosen.sum()
        return out

    def own(self, place: np.ndarray) -> np.ndarray:
        """For each word, how often its own text has the key at ``place``."""
        if not len(place):
            return place
        _, same = _numbered((self.text * len(self.keys) + place).view(np.uint64))
        return np.bincount(same)[same]

    def losses(self, is_target: np.ndarray, target: np.ndarray, every: np.ndarray
               ) -> list[np.ndarray]:
        """Each text's mean loss in both models.

        ``target`` and ``every`` are the counts of the keys in the whole corpus.
        """
        own_word, own_pair = self.own(self.word), self.own(self.pair)
        follows, n = self.pair > 0, self.n_words[self.text]
        common = np.maximum(every[self.word] - own_word, 1) / np.maximum(every[0] - n, 1)
        means = []
        for counts, held in ((target, is_target[self.text]), (every, np.ones(len(n), dtype=bool))):
            word = counts[self.word] - own_word * held
            share = (1 - COMMON) * word / np.maximum(counts[0] - n * held, 1) + COMMON * common
            before = np.where(follows, np.roll(word, 1), 0)
            pair = np.where(follows, counts[self.pair] - own_pair * held, 0)
            likely = (pair + BACKING * share) / (before + BACKING)
            bits = np.bincount(self.text, -np.log2(likely), len(self.n_words))
            means.append(bits / np.maximum(self.n_words, 1))
        return means


def _read_chunk(rows: pa.Table) -> tuple[pa.Table, np.ndarray, Chunk]:
    """A chunk's documents, whether each is in the target, and their words."""
    listed = rows["listed"].to_numpy()
    documents = rows.filter(pa.array(~listed))
    wanted = set(rows["doc_id"].filter(pa.array(listed)).to_pylist()) - {None}
    is_target = np.array([i in wanted for i in documents["doc_id"].to_pylist()], dtype=bool)
    return documents, is_target, Chunk.of(documents["text"].to_pylist())


def _pack(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of 64-bit numbers as bytes, the lowest byte of all first, then the next.

    Counts are mostly small and keys are sorted, so Spark's compression finds long runs.
    """
    rows = values.view(np.uint8).reshape(-1, 8)
    return pa.array([np.ascontiguousarray(rows[a:b].T).tobytes()
                     for a, b in zip(first[:-1], first[1:])], pa.binary())


def _unpack(packed: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
            for b in packed.to_pylist()]


def _add_up(rows: pa.Table) -> pa.Table:
    """The chunks' counts of one range of keys, each replaced by the sum over all chunks."""
    keys = _unpack(rows["keys"])
    first = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
    _, place = _numbered(np.concatenate(keys).view(np.uint64))
    sums = [np.bincount(place, np.concatenate(_unpack(rows[c]))).astype(np.int64)[place]
            for c in ("target", "every")]
    return pa.table({"chunk": rows["chunk"], "range": rows["range"],
                     "target": _pack(sums[0], first), "every": _pack(sums[1], first)})


def cross_entropy_difference(documents: DataFrame, target: DataFrame,
                             chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` of each document.

    ``target`` lists the ``doc_id`` of the documents to resemble. Losses are mean bits a word.
    Every word is scored. One that no other document holds counts, in both models, as if the
    others had it once. Texts without words, such as null and empty ones, have null losses.
    Repeated documents each have a row.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    chunk = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(chunks))
    rows = documents.select("doc_id", "text", F.lit(False).alias("listed")).unionByName(
        target.select("doc_id", F.lit(None).cast("string").alias("text"),
                      F.lit(True).alias("listed"))).withColumn("chunk", chunk)
    kind = rows.schema["doc_id"].dataType.simpleString()
    half = np.uint64(32)

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        _, is_target, words = _read_chunk(rows)
        place = (words.keys >> half) * np.uint64(chunks) >> half
        first = np.flatnonzero(np.diff(place, prepend=~place[:1], append=~place[-1:]))
        ranges = place[first[:-1]]
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(ranges), pa.int64()),
            "range": ranges.astype(np.int64), "keys": _pack(words.keys, first),
            "target": _pack(words.counts(is_target), first),
            "every": _pack(words.counts(np.ones(len(is_target), dtype=bool)), first)})

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        documents, is_target, words = _read_chunk(rows)
        totals = totals.sort_by("range")
        means = words.losses(
            is_target, *(np.concatenate(_unpack(totals[c])) for c in ("target", "every")))
        columns = [pa.array(c, pa.float64(), mask=words.n_words == 0)
                   for c in (*means, means[0] - means[1])]
        return pa.table([documents["doc_id"], pa.array(words.n_words, pa.int64()), *columns],
                        names=["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    # A chunk takes seconds. With as many partitions as chunks, all cores stay busy to the end;
    # beyond some thousand partitions, which is enough for that, chunks share them.
    counts = "target binary, every binary"
    parts = min(chunks, 4096)
    rows = rows.repartition(parts, "chunk")
    totals = rows.groupBy("chunk") \
        .applyInArrow(count, f"chunk long, range long, keys binary, {counts}") \
        .repartition(parts, "range").groupBy("range") \
        .applyInArrow(_add_up, f"chunk long, range long, {counts}").repartition(parts, "chunk")
    return rows.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, "
               "difference double")


def likeness_to_good_texts(spark, root: str) -> DataFrame:
    """Score every document by its likeness to those labelled as good."""
    good = spark.read.parquet(table_path(root, "labels")).filter("quality = 1")
    return cross_entropy_difference(spark.read.parquet(table_path(root, "documents")), good)
