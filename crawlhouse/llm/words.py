"""Hashes of words and word sequences, computed for a whole text at once."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Odd multipliers, one per independent hash.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2 ** 64, for i below ``n``."""
    found = _powers.get(base)
    if found is None or len(found[0]) < n:
        n = max(1 << 16, 1 << n.bit_length())
        both = []
        for factor in (base, pow(base, -1, 2 ** 64)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        found = _powers[base] = both[0], both[1]
    return found


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, whatever the place."""
    up, down = _power(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def values(column, size: int = 256) -> Iterator:
    """The Python values of an Arrow column, made a few rows at a time: texts may be long."""
    for start in range(0, len(column), size):
        yield from column.slice(start, size).to_pylist()


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words, which white space (space, tab to carriage return) parts."""
    white = np.empty(len(text) + 2, bool)
    white[0] = white[-1] = True
    white[1:-1] = WHITE[np.frombuffer(text, np.uint8)]
    turns = np.flatnonzero(white[1:] != white[:-1])
    return turns[::2], turns[1::2]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    return _range_hashes(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), starts, ends, base)


def sequence_hashes(words: np.ndarray, k: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of each run of ``k`` words."""
    starts = np.arange(max(0, len(words) - k + 1))
    return _range_hashes(words, starts, starts + k, base)
