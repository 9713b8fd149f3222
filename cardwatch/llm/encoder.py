"""Token ids of whole texts, each distinct word being tokenised once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cardwatch.llm.words import Words, text_bytes


class WordEncoder:
    """Splits texts with ``read`` and asks ``tokenise`` for the ids of new words only.

    ``tokenise`` returns the ids of all words, one after the other, and how many each word
    has. At most ``limit`` words are remembered at a time.
    """

    def __init__(self, read: Callable[[pa.Array], Words],
                 tokenise: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.read, self.tokenise, self.limit = read, tokenise, limit
        self._forget()

    def _forget(self) -> None:
        self.known, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, column: pa.Array, closing: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``closing`` after each (one id or none), and each text's offsets."""
        words, data = self.read(column), text_bytes(column)[0]
        distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if len(self.known) + new.sum() > self.limit and len(self.known):
            self._forget()
            new[:] = True
        self._learn(data, words.starts[first[new]], words.ends[first[new]], distinct[new])
        word = self.order[np.searchsorted(self.known, distinct)][place]
        lengths = self.ends[word + 1] - self.ends[word]
        closed = np.arange(1, len(column) + 1) * len(closing)
        before = np.concatenate([[0], np.cumsum(lengths)])
        offsets = np.concatenate([[0], before[words.rows[1:]] + closed])
        ids = np.full(offsets[-1], closing[0] if closing else 0, np.uint32)
        total = before[-1]
        source = np.arange(total) + np.repeat(self.ends[word] - before[:-1], lengths)
        target = np.arange(total) + np.repeat(closed - len(closing), np.diff(before[words.rows]))
        ids[target] = self.ids[source]
        return ids, offsets

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        text = data.tobytes()
        words = [text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        ids, lengths = self.tokenise(words)
        count = len(self.ends) - 1
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.order = np.insert(self.order, at, np.arange(count, count + len(hashes)))
