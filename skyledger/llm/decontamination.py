"""Finding and removing documents that hold passages of a benchmark.

Every batch of documents becomes one shard with a suffix array: the places of its words,
sorted by the words that follow. Each suffix of a benchmark item is then looked up in the array
by binary search, by its first words, which gives all places where a match begins. Matches of
neighbouring suffixes are joined to the longest verbatim ones. Places whose opening words start
no suffix can't match, so they are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import free_name
from skyledger.llm.words import ALPHANUMERIC, Words, ragged, split_words, text_slices
from skyledger.tables import table_path
from skyledger.workspace import checkpoint_root

#: Words in a passage that counts as copied.
WINDOW = 10
#: Benchmark text (characters) that is sent to the executors at once. A larger benchmark
#: is searched for in several passes.
BLOCK_CHARS = 50_000_000


@dataclass
class Passages:
    """The distinct passages of some benchmark items, ready to be looked up.

    ``low`` and ``high`` enclose the sort keys of all places that a passage starts at.
    ``items[first[i]:first[i + 1]]`` are the ids of the items that hold passage ``i``.
    ``runs`` has the passage that begins at each place of the items, one item after the other,
    and ``run_items`` that item's id. ``places[begins[i]:begins[i + 1]]`` are those of passage ``i``.
    """

    vocabulary: np.ndarray
    window: int
    opening: int
    openings: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    first: np.ndarray
    runs: np.ndarray
    run_owners: np.ndarray
    run_items: np.ndarray
    places: np.ndarray
    begins: np.ndarray

    def _follow(self, runs: np.ndarray, step: int, passage: int | None) -> np.ndarray:
        """Those of the items' places whose neighbour in the same item begins ``passage``."""
        near = runs + step
        kept = (near >= 0) & (near < len(self.runs))
        near, runs = near[kept], runs[kept]
        return near[(self.run_owners[near] == self.run_owners[runs]) & (self.runs[near] == passage)]

    def longest(self, places: list[int], found: list[int]) -> list[dict]:
        """The longest matches of a text, from the passages found at its places, in order.

        Together they cover all passages. None can be extended to either side.
        """
        matches = [{"item": self.items[self.first[i]], "first_word": at, "n_words": int(self.lengths[i])}
                   for at, i in zip(places, found) if self.lengths[i] < self.window]
        passage_at = {at: i for at, i in zip(places, found) if self.lengths[i] == self.window}
        done = -1
        for at, passage in passage_at.items():
            if at <= done:
                continue
            begin, done = at, at
            runs = self.places[self.begins[passage]:self.begins[passage + 1]]
            while len(more := self._follow(runs, 1, passage_at.get(done + 1, -1))):
                runs, done = more, done + 1
            runs = runs - (done - begin)
            while len(more := self._follow(runs, -1, passage_at.get(begin - 1, -1))):
                runs, begin = more, begin - 1
            matches.append({"item": self.run_items[runs[0]], "first_word": begin,
                            "n_words": done - begin + self.window})
        return sorted(matches, key=lambda m: (m["first_word"], m["n_words"], m["item"]))


def _codes(words: Words, vocabulary: np.ndarray, window: int) -> np.ndarray:
    """Words as numbers from 1, 0 for others; texts are ``window`` zeros apart."""
    at = np.searchsorted(vocabulary, words.hashes)
    known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes
    out = np.zeros(len(words.hashes) + window * len(words.first), dtype=np.uint64)
    out[np.arange(len(words.hashes)) + window * words.owner()] = np.where(known, at + 1, 0)
    return out


def _packing(vocabulary: np.ndarray) -> tuple[int, int]:
    """Bits of a word's number, with one number to spare, and numbers to a 64-bit key."""
    bits = int(len(vocabulary) + 2).bit_length()
    return bits, 64 // bits


def _pack(codes: np.ndarray, places: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The numbers of ``count`` words from each place on, the first in the highest bits."""
    key = np.zeros(len(places), dtype=np.uint64)
    for i in range(count):
        key = (key << np.uint64(bits)) | codes[places + i]
    return key


def _sort_keys(codes: np.ndarray, places: np.ndarray, window: int, vocabulary: np.ndarray
               ) -> np.ndarray:
    """``window`` words from each place on, as byte strings that sort as the words do."""
    bits, per_key = _packing(vocabulary)
    parts = [_pack(codes, places + i, min(per_key, window - i), bits)
             for i in range(0, window, per_key)]
    matrix = np.stack(parts, axis=1).astype(">u8")
    return np.ascontiguousarray(matrix).view(f"S{8 * matrix.shape[1]}").ravel()


def passages(items: list[tuple[str, str | None]], window: int = WINDOW) -> Passages | None:
    """All runs of ``window`` words of the items; a shorter item is one passage."""
    words = split_words([text for _, text in items], ALPHANUMERIC)
    if not len(words.hashes):
        return None
    vocabulary = np.unique(words.hashes)
    codes = _codes(words, vocabulary, window)
    counts = np.diff(words.first)
    runs = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    places = ragged(words.first[:-1] + window * np.arange(len(counts)), runs)
    owner = np.repeat(np.arange(len(counts)), runs)
    lengths = np.minimum(counts, window)[owner]
    low = _sort_keys(codes, places, window, vocabulary)
    low, first_seen, number = np.unique(low, return_index=True, return_inverse=True)
    lengths = lengths[first_seen]
    # The upper end has the highest number in place of each word beyond a short passage.
    own = np.arange(len(low)) * window
    ends = np.full(len(low) * window, len(vocabulary) + 2, dtype=np.uint64)
    ends[ragged(own, lengths)] = codes[ragged(places[first_seen], lengths)]
    high = _sort_keys(ends, own, window, vocabulary)
    bits, per_key = _packing(vocabulary)
    opening = int(min(lengths.min(), per_key))
    pairs = np.unique(np.stack([number, owner]), axis=1)
    names = np.array([str(name) for name, _ in items], dtype=object)
    return Passages(vocabulary, window, opening,
                    np.unique(_pack(codes, places, opening, bits)), low, high, lengths,
                    names[pairs[1]], np.searchsorted(pairs[0], np.arange(len(low) + 1)),
                    number, owner, names[owner], np.argsort(number, kind="stable"),
                    np.searchsorted(np.sort(number), np.arange(len(low) + 1)))


def find_passages(texts: list[str | None], wanted: Passages | None
                  ) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, and each occurrence's first word and passage number."""
    words = split_words(texts, ALPHANUMERIC)
    none = np.empty(0, dtype=np.int64)
    if wanted is None or not len(words.hashes):
        return words, none, none
    window = wanted.window
    codes = _codes(words, wanted.vocabulary, window)
    bits, _ = _packing(wanted.vocabulary)
    places = np.flatnonzero(codes)
    openings = _pack(codes, places, wanted.opening, bits)
    at = np.minimum(np.searchsorted(wanted.openings, openings), len(wanted.openings) - 1)
    places = places[wanted.openings[at] == openings]
    keys = _sort_keys(codes, places, window, wanted.vocabulary)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = places[order], keys[order]
    begin = np.searchsorted(keys, wanted.low, side="left")
    count = np.searchsorted(keys, wanted.high, side="right") - begin
    found = suffixes[ragged(begin, count)]
    text_number = np.searchsorted(words.first[1:] + window * np.arange(1, len(words.first)),
                                  found, side="right")
    return words, found - window * text_number, np.repeat(np.arange(len(count)), count)


MATCHES = "array<struct<item:string,first_word:bigint,n_words:bigint>>"
MATCHES_TYPE = pa.list_(pa.struct([("item", pa.string()), ("first_word", pa.int64()),
                                   ("n_words", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch], wanted: Passages | None, names: dict[str, str]
            ) -> Iterator[pa.RecordBatch]:
    """Add to each document's hit words, items and matches those of some more passages.

    The hit words are kept as one bit for each word. ``names`` are those of the added columns.
    """
    for batch in text_slices(batches):
        words, places, found = find_passages(batch["text"].to_pylist(), wanted)
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        if len(places):
            np.add.at(hit, places, 1)
            np.add.at(hit, places + wanted.lengths[found], -1)
        covered = np.cumsum(hit)[:-1] > 0
        owner = np.searchsorted(words.first, places, side="right") - 1
        of_text: dict[int, set[str]] = {}
        for text, passage in np.unique(np.stack([owner, found]), axis=1).T.tolist():
            of_text.setdefault(text, set()).update(
                wanted.items[wanted.first[passage]:wanted.first[passage + 1]])
        matches: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        order = np.argsort(places, kind="stable")
        by_text = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
        for text in of_text:
            part = order[by_text[text]:by_text[text + 1]]
            matches[text] = wanted.longest((places[part] - words.first[text]).tolist(),
                                           found[part].tolist())
        bits, items, counts, hits = [], [], np.diff(words.first), []
        old = [batch[names[c]].to_pylist() for c in ("hit", "items", "matches")]
        for i, (old_bits, old_items, old_matches) in enumerate(zip(*old)):
            matches[i] += old_matches or []
            own = covered[words.first[i]:words.first[i + 1]]
            if old_bits:
                own = own | np.unpackbits(np.frombuffer(old_bits, np.uint8),
                                          count=len(own)).astype(bool)
            bits.append(np.packbits(own).tobytes() if own.any() else b"")
            hits.append(int(own.sum()))
            items.append(sorted(of_text.get(i, set()).union(old_items or ())))
        state = {names["hit"]: pa.array(bits, pa.binary()),
                 names["items"]: pa.array(items, pa.list_(pa.string())),
                 names["matches"]: pa.array(matches, MATCHES_TYPE),
                 names["n_words"]: pa.array(counts, pa.int64()),
                 names["n_hit"]: pa.array(hits, pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [state.get(name, batch[name]) for name in batch.schema.names],
            names=batch.schema.names)


def item_blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items' ids as text and their texts, as lists of about ``max_chars`` characters."""
    block, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and chars + len(row[1] or "") > max_chars:
            yield block
            block, chars = [], 0
        block.append((row[0], row[1]))
        chars += len(row[1] or "")
    yield block


def _searched(documents: DataFrame, benchmark: DataFrame, window: int, block_chars: int
              ) -> tuple[DataFrame, dict[str, str]]:
    """The documents with what was found in each, in columns whose names are free."""
    kinds = {"hit": "binary", "items": "array<string>", "matches": MATCHES, "n_words": "long",
             "n_hit": "long"}
    names = {c: free_name(documents, c) for c in kinds}
    state = documents.withColumns({names[c]: F.lit(None).cast(kind) for c, kind in kinds.items()})
    context = documents.sparkSession.sparkContext
    for number, block in enumerate(item_blocks(benchmark, block_chars)):
        if number:  # one pass ends before the next begins, so a task holds one block
            checkpoint_root(documents.sparkSession)
            state = state.checkpoint()
        wanted = context.broadcast(passages(block, window))
        state = state.mapInArrow(lambda batches, b=wanted: _search(batches, b.value, names),
                                 state.schema)
    return state, names


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Words are runs of ASCII digits and letters and of all characters beyond ASCII, A-Z
    lower-cased. Returns a row for each document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a copied passage), ``items`` (sorted ids as text) and ``matches``. These are the
    longest verbatim matches, of ``window`` words or a whole shorter item at least, from left
    to right: an ``item`` that holds it, its ``first_word`` in the document, counted from 0,
    and ``n_words``. Repeated documents each have
    their row. Null and empty texts have no words and no hits; an empty benchmark hits
    nothing. Items with the same id count as one; an item without an id is called ``None``.
    """
    found, _ = _searched(documents.select("doc_id", "text"), benchmark, window, block_chars)
    return found.select("doc_id", "n_words", "n_hit", "items", "matches")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark."""
    found, names = _searched(documents, benchmark, window, block_chars)
    return found.filter(F.col(names["n_hit"]) == 0) \
        .select(*[F.col(f"`{c}`") for c in documents.columns])


def benchmark_contamination(spark, root: str) -> DataFrame:
    """Benchmark passages in every document: counts, and a digest of the items' ids."""
    hits = benchmark_hits(spark.read.parquet(table_path(root, "documents")),
                          spark.read.parquet(table_path(root, "benchmark")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
