"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are joined into one UTF-8 buffer and cut into words by byte class. That is exact
for word patterns whose separators are all ASCII, since every byte of a longer
character is 0x80 or above. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Longer runs of bytes are hashed one by one.
_SHORT = 64


def _byte_class(ranges: Iterable[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but a space and the control characters tab to carriage return.
NOT_SPACE = ~_byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: ASCII digits and letters, and every character outside ASCII.
ALPHANUMERIC = _byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)
#: The bytes to keep of the last eight of a run, by how many belong to it.
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts, text after text.

    ``hashes`` holds a word's 64-bit hash, ``starts`` and ``ends`` its place in ``data``.
    Text ``i`` has the words from ``first[i]`` to ``first[i + 1]`` and begins at ``begins[i]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    begins: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of the text that each word is from."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: Iterable[str | None], word_bytes: np.ndarray,
                fold_case: bool | None = True) -> Words:
    """Cut texts into words, the longest runs of ``word_bytes``.

    Words that differ only in the case of A-Z hash alike if ``fold_case``; None leaves the
    hashes out. A null text has no words. A line break that is not part of any text keeps the last word of one text
    apart from the first of the next.
    """
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0] + [len(e) + 1 for e in encoded])
    first = np.searchsorted(starts, text_starts)
    hashes = np.empty(0, dtype=np.uint64) if fold_case is None \
        else hash_runs(data, starts, ends, fold_case)
    return Words(data, hashes, starts, ends, first, text_starts)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool
              ) -> np.ndarray:
    """A 64-bit hash of each run of bytes, taken eight bytes at a time for all runs at once."""
    if fold_case:
        data = _LOWER[data]
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    # The eight bytes from every place on, as one number, without a copy.
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    sizes = (ends - starts).astype(np.int64)
    out = mix(sizes.astype(np.uint64) * _ODD)
    rest = np.flatnonzero((sizes > 0) & (sizes <= _SHORT))
    at = 0
    while len(rest):
        left = sizes[rest] - at
        out[rest] = mix((out[rest] ^ (eights[starts[rest] + at] & _KEPT[np.minimum(left, 8)])) + _ODD)
        rest = rest[left > 8]
        at += 8
    for i in np.flatnonzero(sizes > _SHORT).tolist():
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of each run of the given length, in a row."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class WordIndex:
    """Numbers for words by their hash, so that each distinct word is worked on once.

    A worker keeps an index over all its batches. ``full`` tells when it holds so many
    words that the owner should start a new one; no result depends on when that happens.
    """

    def __init__(self, limit: int = 3_000_000):
        self.limit = limit
        self.keys = np.empty(0, dtype=np.uint64)
        self.numbers = np.empty(0, dtype=np.int64)

    @property
    def full(self) -> bool:
        return len(self.keys) >= self.limit

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and where each new word first stands, in order of number."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct
        numbers = np.empty(len(distinct), dtype=np.int64)
        numbers[known] = self.numbers[at[known]]
        new = ~known
        numbers[new] = len(self.keys) + np.arange(int(new.sum()))
        self.numbers = np.insert(self.numbers, at[new], numbers[new])
        self.keys = np.insert(self.keys, at[new], distinct[new])
        return numbers[inverse], first[new]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each slice hold ``max_bytes`` at most.

    A longer text has a slice of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        upto = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = upto[at - 1] if at else 0
            end = max(int(np.searchsorted(upto, before + max_bytes, side="right")), at + 1)
            yield batch.slice(at, end - at)
            at = end
