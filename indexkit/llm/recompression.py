"""Recompression of word sequences with names that agree everywhere.

First every run of one word gets a name. Then each round pairs symbols:
a name's bits put it on the left or the right side, and each left one that a
right one follows joins it under a new name. Names are hashes of what they
stand for, so equal word sequences get equal names inside them in any task,
without a shared dictionary.

What a symbol looks like can depend on its neighbours. Its span of dependence
is tracked through the rounds: wherever the words of this span occur again, the
same symbol occurs again.
"""

from __future__ import annotations

import numpy as np
import xxhash

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd mixing constants
_INVERSE = np.uint64(pow(int(_B), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * _A
    x = (x ^ x >> np.uint64(29)) * _B
    return x ^ x >> np.uint64(32)


def name_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def symbols(words: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols left after some rounds, and the first and last word that
    each depends on. Spans that reach beyond the text have -1 or len(words)."""
    n = len(words)
    name, low, high = words, np.arange(n), np.arange(n)
    for level in range(1, rounds + 1 if n else 1):
        if level == 1:
            # where a run starts and ends depends on the symbols around it
            edge = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
            size = np.diff(np.append(edge, len(name)))
            low = np.concatenate([[-1], low[:-1]])[edge]
            high = np.concatenate([high[1:], [n]])[edge + size - 1]
            name = np.where(size > 1, mix(name[edge] + size.astype(np.uint64) * _B), name[edge])
        # pairs: a symbol that stays alone depends on the one that could have joined it
        left = mix(name + np.uint64(level)) & np.uint64(1) == 0
        pair = np.append(left[:-1] & ~left[1:], False)
        second = np.concatenate([[False], pair[:-1]])
        low = np.where(left, low, np.concatenate([[-1], low[:-1]]))
        high_alone = np.where(left, np.concatenate([high[1:], [n]]), high)
        name = np.where(pair, mix(mix(name) + np.append(name[1:], np.uint64(0)) * _A), name)
        high = np.where(pair, np.append(high[1:], n), high_alone)
        name, low, high = name[~second], low[~second], high[~second]
    return name, low, high


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, by its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power = np.cumprod(np.full(len(words), _B))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    back = np.cumprod(np.full(len(words) - size + 1, _INVERSE))
    return mix((sums[size:] - sums[:-size]) * back)
