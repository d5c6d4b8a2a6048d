"""Words of Arrow text columns as NumPy arrays, for work inside Spark tasks.

Texts are handled as UTF-8 bytes, in pieces of a few megabytes, so memory stays bounded whatever the batch size. A word
is known by a 64-bit hash of its bytes: a polynomial over random byte values, so that any span of a text can be hashed
from two running sums. Modulo 2^64 such polynomials collide for certain patterned strings of about a thousand letters,
so longer spans are hashed one by one with BLAKE2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
#: Longer spans are hashed one by one.
PATTERN_BYTES = 256

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of the base modulo 2^64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[int(base)] = np.cumprod(factors)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a smaller hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        running = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes; no run crosses from one text to the next."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        running = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(_BASE, len(self.data)), out=running[1:])
        found = mix((running[ends] - running[starts]) * _power(_INVERSE, len(self.data) + 1)[starts])
        for span in np.flatnonzero(ends - starts > PATTERN_BYTES):
            digest = blake2b(self.data[starts[span] : ends[span]], digest_size=8).digest()
            found[span] = int.from_bytes(digest, "little")
        return found


def pieces(column: pa.Array | pa.ChunkedArray, lower: bool) -> Iterator[Texts]:
    """The texts of a string column in order, a few megabytes at a time; null counts as empty. lower: with A-Z as a-z."""
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        array = pc.fill_null(array, "").cast(pa.large_string())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1] if offsets else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(array):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
            part = data[offsets[first] : offsets[last]]
            yield Texts(LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
            first = last
