"""Words of a text as 64-bit numbers, for operators that hash word sequences."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash

#: Distinct words kept with their numbers in one Python worker.
STORED_WORDS = 200_000


class WordNumbers(dict):
    """Numbers of words, computed once for each distinct word.

    ``number`` gives a word's number, by default a hash of it.
    """

    def __init__(self, pattern: str, number: Callable[[str], int] = lambda word: xxhash.xxh64_intdigest(word) >> 1):
        super().__init__()
        self._find = re.compile(pattern).findall
        self._number = number

    def __missing__(self, word: str) -> int:
        if len(self) >= STORED_WORDS:
            self.clear()
        self[word] = number = self._number(word)
        return number

    def of(self, text: str) -> np.ndarray:
        """The numbers of all words of ``text``, in order."""
        return np.fromiter(map(self.__getitem__, self._find(text)), np.int64)
