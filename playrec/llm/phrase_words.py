"""Words of many texts at once, as numbers and as strings, for counting phrases.

Texts are read as one array of bytes, so a word costs a few array operations
and no Python call.  A word's number is a hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text taken at once; a longer piece of a text is taken whole.
SLICE = 1 << 20

BLANKS = b" \t"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = 1
_KIND[list(PIECE_ENDS)] = 2

_draw = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """The numbers (unsigned 64-bit) with their bits spread over all places, one to one."""
    x = numbers ^ (numbers >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class _Powers:
    up = down = np.empty(0, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts in order, with ``joined`` true where the next word follows in the same piece."""

    numbers: np.ndarray
    joined: np.ndarray
    bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def strings(self, places: np.ndarray) -> pa.Array:
        """The words at these places, as text."""
        lengths = self.ends[places] - self.starts[places]
        offsets = np.zeros(len(places) + 1, np.int32)
        np.cumsum(lengths, out=offsets[1:])
        at = np.arange(offsets[-1]) + np.repeat(self.starts[places] - offsets[:-1], lengths)
        return pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(self.bytes[at]))


def words_of(text: bytes) -> Words:
    """The words of ``text``, with A-Z in lower case; pieces end at punctuation and line breaks."""
    raw = _LOWER[np.frombuffer(text, np.uint8)]
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = kind == 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _Powers.of(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[: len(raw)], out=sums[1:])
    numbers = mixed((sums[ends] - sums[starts]) * down[starts])
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    joined = np.zeros(len(starts), bool)
    joined[:-1] = piece[1:] == piece[:-1]
    return Words(numbers, joined, raw, starts, ends)


def slices(texts: Iterable[str | None]) -> Iterator[bytes]:
    """All texts, each ended by a line break, in slices of about SLICE bytes that cut no piece."""
    held, size = [], 0
    for text in texts:
        rest = (text or "").encode()
        while len(rest) > SLICE:
            # Cut a long text after the last piece that fits, or else after the first one.
            cut = max(rest.rfind(bytes([end]), 0, SLICE) for end in PIECE_ENDS) + 1
            if not cut:
                cut = min((at for end in PIECE_ENDS if (at := rest.find(bytes([end]), SLICE)) >= 0), default=len(rest) - 1) + 1
            yield rest[:cut]
            rest = rest[cut:]
        held.append(rest)
        size += len(rest) + 1
        if size > SLICE:
            yield b"\n".join(held) + b"\n"
            held, size = [], 0
    if held:
        yield b"\n".join(held) + b"\n"
