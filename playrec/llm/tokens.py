"""Token ids of whole documents, with the vocabulary files of public tokenizers.

A tokenizer cuts text at white space, and letters from marks, before it merges
bytes, so a word has the same ids wherever it stands.  :class:`DocumentEncoder`
therefore encodes each distinct word once and joins the stored ids, which is
several times faster than encoding every text anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

from playrec.llm.worker_store import held

#: Words kept with their ids in one Python worker, and as many more from before the store was last full.
STORED_WORDS = 220_000
#: Longer words are seldom seen twice and are not stored.
STORED_LENGTH = 48

#: Marks that often follow a word.
MARKS = ".,!?;:*#$%&|"

END_ID = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _NotCuttable(Exception):
    """The text goes on with white space where it was to be cut."""


#: Byte-level BPE spells each byte as a printable character: those that are none as the ones from 256 on.
_SPELLING = str.maketrans({byte: chr(256 + k) for k, byte in enumerate([*range(33), *range(127, 161), 173])})


class _WordModel:
    """The tokenizer's merges for a single word of Latin letters, without its steps for whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        plain = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = plain("A") == plain("a")
        self._before = "" if plain(" a") == plain("a") else "\u0120"
        # Other kinds of tokenizers spell words in their own way; they take the longer path.
        self.fits = all(self.ids(word) == plain(f" {word}") for word in ("word", "Reading", "Zürich", "àñÿŝ"))

    def ids(self, word: str) -> list[int]:
        if self.ignores_case:
            word = word.lower()
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLING)
        return [token.id for token in self._tokenize(self._before + spelled)]


class _Store(dict):
    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode, self._marks = encode, lru_cache(encode)
        self._model = _WordModel(tokenizer)
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _NotCuttable
        letters = word.rstrip(MARKS)
        if letters != word and letters.isalpha():
            return self[letters] + self._marks(word[len(letters) :])
        if word in self._older:
            ids = self._older[word]
        elif self._model.fits and word.isalpha() and max(word) < "\u0250":
            ids = _packed(self._model.ids(word))
        else:
            ids = self._encode(f" {word}")
        if len(word) <= STORED_LENGTH:
            if len(self) >= STORED_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class DocumentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, closed by ``end_id``.

    Names of special tokens inside a text are ordinary text.  The tokenizer
    must attach a space to the word after it or drop it, as byte-level and
    word-level BPE do.
    """

    def __init__(self, file: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.encode_special_tokens = True
        self._end = _packed([end_id])
        self._words = _Store(self._tokenizer, self._ids)

    def _ids(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text and the end id; a null text counts as empty."""
        if not text:
            return self._end
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _NotCuttable
            return self._ids(first) + b"".join(map(self._words.__getitem__, rest)) + self._end
        except _NotCuttable:
            return self._ids(text) + self._end


def encoder(file: str, end_id: int = END_ID) -> DocumentEncoder:
    """The worker's encoder for ``file``, kept from task to task."""
    return held((file, end_id), lambda: DocumentEncoder(file, end_id))
