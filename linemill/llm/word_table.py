"""A worker's memo of what is known about each whitespace-separated word.

Text scoring spends its time on words, and most words of a text have been seen before.  A
``WordTable`` gives each distinct word a row of numbers once and answers for whole texts
with arrays of row numbers, so that per-text work is numpy arithmetic.  Its size is bounded:
a full table is emptied and filled anew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class _RowNumbers(dict):
    """Numbers each new word with the next free row and notes it as waiting for its values."""

    def __init__(self) -> None:
        super().__init__()
        self.waiting: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.waiting.append(word)
        return row


class WordTable:
    """Rows of ``width`` numbers for words, filled by ``describe(words)`` on first sight."""

    def __init__(
        self,
        describe: Callable[[list[str]], np.ndarray],
        width: int,
        max_words: int = 300_000,
    ) -> None:
        self.describe = describe
        self.max_words = max_words
        self.values = np.zeros((0, width), dtype=np.float32)
        self._rows = _RowNumbers()

    def rows(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each text, the table row of each of its words, in order.

        The row numbers hold until the next call.
        """
        if len(self._rows) > self.max_words:
            self._rows = _RowNumbers()
        lookup = self._rows.__getitem__
        found = []
        for text in texts:
            words = text.split()
            found.append(np.fromiter(map(lookup, words), dtype=np.int64, count=len(words)))
        if self._rows.waiting:
            self._fill()
        return found

    def _fill(self) -> None:
        new, self._rows.waiting = self._rows.waiting, []
        start, end = len(self._rows) - len(new), len(self._rows)
        if end > len(self.values):
            grown = np.zeros((max(end, 2 * len(self.values)), self.values.shape[1]), np.float32)
            grown[:start] = self.values[:start]
            self.values = grown
        self.values[start:end] = self.describe(new)

