"""Byte-pair encoding by speculation: guess the tokens of a word, then verify the guess.

The longest vocabulary entry that fits is taken again and again. A sequence of tokens is the
encoding of its word exactly if each two neighbours are the encoding of their joined text,
so the guess is verified by looking all neighbours of all words up in a table of pairs. Only
words with a pair that fails are merged step by step. A pair's own check uses that exact
merging once.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tokens import TokenTable, per_text
from skyledger.llm.words import NOT_SPACE, ragged, split_words, text_slices
from skyledger.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
#: Marks the last token of a word.
WORD_END = "</w>"
#: Words of more letters are merged one at a time, with a heap of their pairs.
LONG_WORD = 500
#: How texts are cut into words: contractions, runs of letters, single digits, runs of marks.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class PairEncoder:
    """A lower-casing byte-pair tokenizer with word ends, read from a tokenizer file."""

    def __init__(self, description: dict):
        model = description["model"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.vocabulary: dict[str, int] = model["vocab"]
        self.names = [""] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for name, i in [*self.vocabulary.items(), *self.special.items()]:
            self.names[i] = name
        self.longest = max(len(n.removesuffix(WORD_END)) for n in self.vocabulary)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([self.vocabulary[a] * len(self.names) + self.vocabulary[b]
                          for a, b in pairs] or [-1], dtype=np.int64)
        #: Pairs that may be joined, sorted, with the rank of each, and what each rank makes.
        self.ranks = np.argsort(codes, kind="stable")
        self.pairs = codes[self.ranks]
        self.made = np.array([self.vocabulary[a + b] for a, b in pairs] or [0], dtype=np.int64)
        self._start()

    def _start(self) -> None:
        self._letters = dict(enumerate(_byte_letters()))
        # A line break, which is no letter, stands for the word's end here.
        self._entries = {k.replace(WORD_END, "\n"): v for k, v in self.vocabulary.items()}
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._checked = np.empty(0, dtype=np.int64)
        self._fits = np.empty(0, dtype=bool)
        self._joined: dict[int, int] = {}
        self.table = TokenTable(self.encode_stretches)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_" and k != "table"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens are joined; one beyond the last rank if never."""
        codes = left * len(self.names) + right
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where(self.pairs[at] == codes, self.ranks[at], len(self.ranks))

    def merge(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of many words: ``counts`` letters each, all in a row in ``ids``.

        In each word the pair of lowest rank is joined, the leftmost first, until there is none.
        """
        long = counts > LONG_WORD
        if not long.any():
            return self._merge_together(ids, counts)
        first = np.cumsum(counts) - counts
        short_ids, short_counts = self._merge_together(ids[ragged(first[~long], counts[~long])],
                                                       counts[~long])
        merged = [self._merge_long(ids[a:a + n]) for a, n in zip(first[long], counts[long])]
        out_counts = np.empty_like(counts)
        out_counts[~long], out_counts[long] = short_counts, [len(m) for m in merged]
        # Where each word's tokens are in the row of the short words' and the long ones'.
        places = np.empty_like(counts)
        order = np.concatenate([np.flatnonzero(~long), np.flatnonzero(long)])
        places[order] = np.cumsum(out_counts[order]) - out_counts[order]
        return np.concatenate([short_ids, *merged])[ragged(places, out_counts)], out_counts

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """:meth:`merge` for one word, in steps that don't get longer with the word."""
        if not self._joined:
            self._joined = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        ranks, made, size, n = self._joined, self.made.tolist(), len(self.names), len(ids)
        first_ranks = self._rank(ids[:-1], ids[1:])
        joinable = np.flatnonzero(first_ranks < len(self.ranks))
        token, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        # A pair is known by its rank and place; one that has changed since isn't joined.
        heap = list(zip(first_ranks[joinable].tolist(), joinable.tolist()))
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if token[at] < 0 or right >= n or ranks.get(token[at] * size + token[right]) != rank:
                continue
            token[at], token[right] = made[rank], -1
            after[at] = follower = after[right]
            if follower < n:
                before[follower] = at
            for place in (before[at], at):
                if place >= 0 and after[place] < n:
                    new = ranks.get(token[place] * size + token[after[place]])
                    if new is not None:
                        heapq.heappush(heap, (new, place))
        merged = np.array(token, dtype=np.int64)
        return merged[merged >= 0]

    def _merge_together(self, ids: np.ndarray, counts: np.ndarray
                        ) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`merge` for words of moderate length, all of which take a step at a time."""
        never = len(self.ranks)
        word = np.repeat(np.arange(len(counts)), counts)
        ids = ids.copy()
        rank = np.full(len(ids), never)
        rank[:-1] = np.where(word[1:] == word[:-1], self._rank(ids[:-1], ids[1:]), never)
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(ids))
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = best == never
            if over.any():
                done.append((word[over], ids[over]))
                word, ids, rank, best = (x[~over] for x in (word, ids, rank, best))
                continue
            at = np.flatnonzero(rank == best)
            at = at[np.diff(word[at], prepend=-1) > 0]
            ids[at] = self.made[rank[at]]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            word, ids, rank = word[kept], ids[kept], rank[kept]
            at -= np.arange(len(at))
            for place in (at[at > 0] - 1, at[at + 1 < len(ids)]):
                rank[place] = np.where(word[place] == word[place + 1],
                                       self._rank(ids[place], ids[place + 1]), never)
            if len(ids):
                rank[-1] = never
        if not done:
            return ids, counts
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(counts))

    def _symbols(self, name: str) -> list[int]:
        """A token's or word's letters, the last one marked as the end if it is."""
        body = name.removesuffix(WORD_END)
        known = self.vocabulary
        return [*[known[c] for c in body[:-1]], known[body[-1] + name[len(body):]]]

    def _merge_names(self, names: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        symbols = [[s for name in x for s in self._symbols(name)] for x in names]
        counts = np.fromiter(map(len, symbols), dtype=np.int64, count=len(symbols))
        return self.merge(np.fromiter((s for x in symbols for s in x), np.int64, counts.sum()),
                          counts)

    def guess(self, word: str) -> list[int]:
        """The longest entries that fit, from the left. The last one has the word's end."""
        get, longest, n = self._entries.get, self.longest, len(word)
        text, out, at = word + "\n", [], 0
        while True:
            token = get(text[at:]) if n - at <= longest else None
            if token is not None:
                out.append(token)
                return out
            end = n - 1 if n - at <= longest else at + longest
            token = get(text[at:end])
            while token is None:
                end -= 1
                token = get(text[at:end])
            out.append(token)
            at = end

    def _fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two tokens are the encoding of their text; -1 on the left: none."""
        codes, inverse = np.unique((left + 1) * len(self.names) + right, return_inverse=True)
        new = np.setdiff1d(codes, self._checked, assume_unique=True)
        if len(new):
            left, right = new // len(self.names) - 1, new % len(self.names)
            ids, counts = self._merge_names([[self.names[i] for i in pair if i >= 0]
                                             for pair in zip(left.tolist(), right.tolist())])
            last = np.cumsum(counts) - 1
            fits = (counts == 1 + (left >= 0)) & (ids[last] == right) \
                & ((left < 0) | (ids[last - 1] == left))
            at = np.searchsorted(self._checked, new)
            self._checked = np.insert(self._checked, at, new)
            self._fits = np.insert(self._fits, at, fits)
        return self._fits[np.searchsorted(self._checked, codes)][inverse]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words given as the letters of their bytes: counts, and all in a row."""
        guesses = [self.guess(w) for w in words]
        counts = np.fromiter(map(len, guesses), dtype=np.int64, count=len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), dtype=np.int64, count=counts.sum())
        first = np.cumsum(counts) - counts
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[first] = -1
        # A word's first token is only checked alone if there is no other.
        checked = np.ones(len(tokens), dtype=bool)
        checked[first[counts > 1]] = False
        fits = np.ones(len(tokens), dtype=bool)
        fits[checked] = self._fitting(before[checked], tokens[checked])
        failed = np.unique(np.repeat(np.arange(len(words)), counts)[~fits])
        if not len(failed):
            return counts, tokens
        ids, new_counts = self._merge_names([[words[i] + WORD_END] for i in failed.tolist()])
        first[failed] = len(tokens) + np.cumsum(new_counts) - new_counts
        counts[failed] = new_counts
        return counts, np.concatenate([tokens, ids])[ragged(first, counts)]

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            # Each character is lower-cased by itself, also a sigma at a word's end.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return WORDS.findall(text.lower())

    def encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of stretches of text that no space joins: counts, and all ids in a row."""
        found: list[list[str]] = []
        for text in stretches:
            if self._special and "<|" in text:
                found.append([w for piece in self._special.split(text)
                              for w in ([piece] if piece in self.special else self._words(piece))])
            else:
                found.append(self._words(text))
        # No ordinary word equals a special token, which mixes marks and letters.
        numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(found)))}
        counts, ids = self.encode_words([
            w if w.isascii() and w.isprintable() else w.encode("utf-8", "surrogatepass")
            .decode("latin-1").translate(self._letters) for w in numbers])
        first = np.cumsum(counts) - counts
        for name in self.special.keys() & numbers.keys():
            ids[first[numbers[name]]], counts[numbers[name]] = self.special[name], 1
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        used = np.fromiter((numbers[w] for w in chain.from_iterable(found)), np.int64, sizes.sum())
        ends = np.concatenate([[0], np.cumsum(counts[used])])[np.cumsum(sizes)]
        return np.diff(ends, prepend=0), ids[ragged(first[used], counts[used])]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's begin."""
        words = split_words(texts, NOT_SPACE, fold_case=None)
        counts, ids = self.table.look_up(words.data, words.starts, words.ends)
        return ids, per_text(counts, words.first)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names, word ends included, with a space between each two."""
        names = self.names
        return " ".join([names[i] for i in ids.tolist()])


def read_encoder(path: str | None = None) -> PairEncoder:
    """The encoder of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return PairEncoder(json.load(file))


def encode_and_decode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, the token ids of the whole text, and the text decoded from them.

    ``tokenizer`` is the path of the tokenizer file on the machine that starts the job; the
    vocabulary is sent to the others. Null and empty texts have no ids and decode to ''.
    Repeated documents each have their row.
    """
    sent = documents.sparkSession.sparkContext.broadcast(read_encoder(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value
        for batch in text_slices(batches, max_bytes=2_000_000):
            ids, first = encoder.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                           pa.array(ids, pa.int32())),
                 pa.array([encoder.decode(ids[a:b]) for a, b in zip(first[:-1], first[1:])],
                          pa.string())], names=["doc_id", "ids", "decoded"])

    kept = documents.select("doc_id", "text")
    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def document_tokens(spark, root: str) -> DataFrame:
    """Counts and digests of every document's token ids and of the text they decode to."""
    encoded = encode_and_decode(spark.read.parquet(table_path(root, "documents")))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
