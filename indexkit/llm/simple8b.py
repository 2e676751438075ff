"""Simple-8b: integers packed into 64-bit words.

The upper four bits of a word select how many values it holds and how wide
they are; the rest holds the values, the first one lowest. A value of 61 bits
or more is an escape: its word holds an index into the full words at the end
of the block. The first word of a block counts its packed words.
"""

from __future__ import annotations

import numpy as np

# How many values a word holds, and their width in bits, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14


def encode(values: np.ndarray) -> bytes:
    """One block of unsigned integers of up to 64 bits."""
    n = len(values)
    bits = int(values.max()).bit_length() if n else 0
    widest = min((s for s in range(ESCAPE) if WIDTHS[s] >= bits), default=ESCAPE)  # holds any of the values
    select = np.full(n, widest, np.int8)
    wider = np.zeros(n + 1 + COUNTS[0], np.uint32)
    for s in range(widest - 1, -1, -1):  # the fullest word that fits wins
        np.cumsum(values >= values.dtype.type(1 << int(WIDTHS[s])), out=wider[1 : n + 1])
        wider[n + 1 :] = wider[n]
        fits = wider[COUNTS[s] : COUNTS[s] + n] == wider[:n]
        if not fits.any():
            break
        select -= fits  # what fits a fuller word fits all the others
    steps = COUNTS[select].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    select = select[starts]
    padded = np.concatenate([values, np.zeros(COUNTS[0], values.dtype)])
    words = select.astype(np.uint64) << np.uint64(60)
    for s in np.unique(select):
        own = np.flatnonzero(select == s)
        if s == ESCAPE:
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        held, first = words[own], starts[own]
        for k in range(COUNTS[s]):
            held |= padded[first + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
        words[own] = held
    return np.concatenate([[np.uint64(len(words))], words, values[starts[select == ESCAPE]]]).astype("<u8").tobytes()


def decode(block: bytes, n: int) -> np.ndarray:
    """The ``n`` values of a block."""
    packed = np.frombuffer(block, "<u8")
    words, escaped = np.split(packed[1:], [int(packed[0])])
    select = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[select])
    starts = ends - COUNTS[select]
    out = np.zeros(int(ends[-1]) if n else 0, np.uint64)
    for s in np.unique(select):
        own = select == s
        held, first = words[own], starts[own]
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[first + k] = held >> np.uint64(k * WIDTHS[s]) & mask
        if s == ESCAPE:
            out[first] = escaped[out[first].astype(np.int64)]
    return out[:n]
