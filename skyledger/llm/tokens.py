"""Token ids of many texts, encoding each distinct stretch of text once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from skyledger.llm.words import WordIndex, hash_runs, ragged


class TokenTable:
    """The tokens of the distinct stretches of text that a worker has met so far.

    ``encode`` gets a list of new stretches and returns each one's number of tokens and all
    tokens in a row. The table starts afresh once it holds ``limit`` stretches.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 600_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._index = WordIndex(self._limit)
        self.counts = np.empty(0, dtype=np.int64)
        self._first = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each stretch of ``data``, and the tokens in a row."""
        if self._index.full:
            self._clear()
        numbers, new = self._index.number(hash_runs(data, starts, ends, fold_case=False))
        if len(new):
            raw = data.tobytes()
            counts, ids = self._encode([raw[a:b].decode("utf-8", "surrogatepass") for a, b in
                                        zip(starts[new].tolist(), ends[new].tolist())])
            self._first = np.append(self._first, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.ids = np.append(self.ids, ids.astype(np.int32))
        counts = self.counts[numbers]
        return counts, self.ids[ragged(self._first[numbers], counts)]


def per_text(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each text's tokens begin, given those of its stretches; one more for the end."""
    return np.concatenate([[0], np.cumsum(counts)])[first]
