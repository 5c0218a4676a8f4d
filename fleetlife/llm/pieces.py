"""Repeated pieces of text worked out once: a bounded memory of piece -> numbers.

Tokenizers cut a text into words first and treat each word by itself, and most
words of a corpus repeat.  ``PieceMemory`` keeps what was found for a word and
puts the results of whole texts together with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import chain

import numpy as np


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[s:s + n]`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


class PieceMemory:
    """Results of ``work`` on pieces, each a run of numbers.

    ``work`` gets a list of distinct pieces and returns all their numbers and
    how many each has.  Once ``most`` pieces are known, further ones are worked out
    and forgotten; the memory starts anew when it no longer knows a tenth of a call's
    pieces.
    """

    def __init__(self, work: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 250_000):
        self._work, self._most = work, most
        self.clear()

    def clear(self) -> None:
        """Forget all pieces."""
        self._places: dict[Hashable, int] = {}
        self._values, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)

    def __call__(self, texts: Sequence[Iterable[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts, each given as its pieces, and the texts' offsets."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        distinct = set(chain.from_iterable(texts))
        new = [p for p in distinct if p not in self._places]
        if len(self._places) + len(new) > self._most and 10 * len(new) > 9 * len(distinct):
            self.clear()
            new = list(distinct)
        kept = len(self._places), len(self._values)
        if new:
            values, lengths = self._work(new)
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new)), strict=True))
            self._values = np.concatenate([self._values, values.astype(np.int32)])
            self._lengths = np.concatenate([self._lengths, lengths.astype(np.int32)])
        starts = np.cumsum(self._lengths, dtype=np.int64) - self._lengths
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        lengths = self._lengths[places].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        found = gathered(self._values, starts[places], lengths)
        if len(self._places) > self._most:
            for piece in new:
                del self._places[piece]
            self._values, self._lengths = self._values[: kept[1]].copy(), self._lengths[: kept[0]].copy()
        return found, ends[np.concatenate([[0], np.cumsum(sizes)])]
