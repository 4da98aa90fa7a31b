"""All segmentations of many short byte strings into vocabulary pieces, with numpy.

Strings of equal length are handled together: every span short enough to be a
piece is looked up at once by a rolling hash, and sums over all segmentations
run along the length of the strings, not string by string. The few strings that
are too long for this are walked through one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dealloom.llm.shingles import mix

_BASE = 0x9E3779B97F4A7C15
# Strings up to this many bytes are handled together.
LONGEST = 512
GROUP = 4_000


class PieceTable:
    """Finds pieces by the hash of their bytes; ids count from 0, -1 means no piece."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        n = LONGEST + 1
        self.up = np.array([pow(_BASE, i, 1 << 64) for i in range(n)], np.uint64)
        self.down = np.array([pow(_BASE, -i, 1 << 64) for i in range(n)], np.uint64)
        keys = np.zeros(len(pieces), np.uint64)
        for size in set(map(len, pieces)):
            own = [i for i, p in enumerate(pieces) if len(p) == size]
            codes = np.frombuffer(b"".join(pieces[i] for i in own), np.uint8).reshape(-1, size)
            keys[own] = self._sums(codes)[:, -1]
        keys = mix(keys)
        # Tables of a size that leaves few keys in a taken slot; those go on to the next table.
        self.levels, rest = [], np.arange(len(pieces))
        while len(rest):
            slots = (keys[rest] >> np.uint64(44 - 11 * (len(self.levels) % 4))) & np.uint64((1 << 20) - 1)
            table = np.full(1 << 20, -1, np.int32)
            table[slots[::-1]] = rest[::-1]
            self.levels.append(table)
            rest = rest[table[slots] != rest]
        self.keys = np.r_[keys, np.uint64(0)]

    def _sums(self, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self.up[:codes.shape[1]], axis=1, out=sums[:, 1:])
        return sums

    def spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every span's start, end and, per string, its piece id; ordered by end."""
        length = codes.shape[1]
        each = np.minimum(np.arange(1, length + 1), self.longest)
        end = np.repeat(np.arange(1, length + 1), each)
        start = np.arange(len(end)) - np.repeat(np.cumsum(each), each) + end
        # One row per span, so that what is done span by span reads memory in order.
        sums = np.ascontiguousarray(self._sums(codes).T)
        keys = mix((sums[end] - sums[start]) * self.down[start][:, None])
        found = self.levels[0].take((keys >> np.uint64(44)).astype(np.int64))
        # Few spans meet a taken slot; of those, the ones with another key go on to the next table.
        flat, rest = found.reshape(-1), np.flatnonzero(found >= 0)
        keys = keys.reshape(-1)[rest]
        for level in range(1, len(self.levels) + 1):
            other = self.keys[flat[rest]] != keys
            rest, keys = rest[other], keys[other]
            if level == len(self.levels):
                break
            slots = (keys >> np.uint64(44 - 11 * (level % 4))) & np.uint64((1 << 20) - 1)
            flat[rest] = self.levels[level][slots]
        flat[rest] = -1
        return start, end, found.T

    def pieces_in(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts, ends and ids of all pieces in a string of any length, ordered by end, some hundred bytes at a time."""
        step = LONGEST - self.longest
        for at in range(0, len(data), step):
            # Pieces that end here may begin before.
            base = max(0, at - self.longest)
            start, end, piece = self.spans(np.frombuffer(data[base:at + step], np.uint8)[None])
            own = (piece[0] >= 0) & (end > at - base)
            yield start[own] + base, end[own] + base, piece[0][own]

    def log_sums(self, data: bytes, logs: np.ndarray) -> np.ndarray:
        """A string's log probability over all segmentations, for each column of the pieces' log probabilities."""
        kept = self.longest + 1
        ahead = np.zeros((kept, logs.shape[1]))
        for start, end, piece in self.pieces_in(data):
            chance, place, cuts = logs[piece], start % kept, _runs(end)
            for a, b in zip(cuts[:-1], cuts[1:]):
                ahead[end[a] % kept] = np.logaddexp.reduce(ahead[place[a:b]] + chance[a:b], axis=0)
        return ahead[len(data) % kept]

    def shares(self, data: bytes, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and ids of all pieces in a string, ordered by start, with each one's share of all ways on from there."""
        start, end, piece = map(np.concatenate, zip(*self.pieces_in(data)))
        order = np.lexsort((end, start))
        start, end, piece = start[order], end[order], piece[order]
        share, behind, cuts = logs[piece], np.zeros(len(data) + 1), _runs(start)
        for a, b in zip(cuts[-2::-1], cuts[:0:-1]):
            share[a:b] += behind[end[a:b]]
            behind[start[a]] = np.logaddexp.reduce(share[a:b])
        return start, end, piece, np.exp(share - behind[start])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end of the last."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])


def equal_lengths(strings: list[bytes]):
    """Groups of strings of one length up to ``LONGEST``: their positions and their bytes as a matrix."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    order = np.argsort(sizes, kind="stable")
    order = order[:np.searchsorted(sizes[order], LONGEST, side="right")]
    if not len(order):
        return
    letters, begin = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for same in np.split(order, cuts):
        for at in range(0, len(same), GROUP):
            part = same[at:at + GROUP]
            yield part, letters[begin[part][:, None] + np.arange(sizes[part[0]])]
