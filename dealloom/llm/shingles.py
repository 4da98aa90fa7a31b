"""Word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes that are not blanks (space, tab to carriage
return), with A-Z in lower case. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
# Longer texts are hashed in slices of about this many bytes, cut at blanks.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE_INVERSE)], dtype=np.uint64)


_powers = _Powers()


def _slices(data: bytes):
    start = 0
    while len(data) - start > SLICE_BYTES:
        cut = start + SLICE_BYTES
        while cut < len(data) and not _BLANK[data[cut]]:
            cut += 1
        yield data[start:cut]
        start = cut
    yield data[start:]


def _hash_slice(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    solid = np.r_[False, ~_BLANK[codes], False]
    edge = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edge[::2], edge[1::2]
    _powers.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _powers.up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers.down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order; none for null or blank text."""
    if not text:
        return np.empty(0, np.uint64)
    data = text.encode("utf-8", "surrogatepass").lower()
    parts = [_hash_slice(part) for part in _slices(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``width`` words in ``text``.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        rolled = rolled * _BASE + words[k:len(words) - width + 1 + k]
    return np.unique(mix(rolled))
