"""Runs of repeating words, found in a grammar of the texts.

A run is a stretch of words that repeats with some period, reaches as far as it
can, and holds several periods. Spark hands each task its own rows. There the
words of many texts become numbers, and Re-Pair puts a new symbol for each pair
of neighbours that occurs more than once, the more frequent pairs first, until
no pair repeats; what is left of a text is halved. Each symbol thus has one
border between its two parts, and every run lies whole in the smallest symbol
around it and crosses that border. So each symbol is searched once, however
often it occurs; what it holds is carried to all its places, and stretches of
one run that several symbols found are merged.

Memory per task is bounded by the longest text. Null and empty texts have no
words and no runs; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexkit.llm.memo import slices
from indexkit.llm.recompression import mix

RUN = "struct<start: int, length: int, period: int>"
SHORTEST, PERIODS = 6, 4  # the fewest words and the fewest periods of a run
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse


class Symbols:
    """Symbols that stand for two neighbours: the place of one occurrence, the
    border in it and its end; and all places of those that can hold a run."""

    def __init__(self) -> None:
        self.first: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.count = 0

    def add(self, symbol: np.ndarray, start: np.ndarray, border: np.ndarray, end: np.ndarray) -> None:
        """Note occurrences; ``symbol`` counts from 0, and a new one is larger
        than all before."""
        long = end - start >= SHORTEST
        self.places.append(np.stack([symbol[long], start[long]]))
        names, at = np.unique(symbol, return_index=True)
        at = at[names >= self.count]
        self.count = max(self.count, int(names[-1]) + 1)
        at = at[long[at]]
        self.first.append(np.stack([symbol[at], start[at], border[at], end[at]]))


def grammar(words: np.ndarray, ends: np.ndarray) -> Symbols:
    """Symbols for the texts that ``words`` holds one after another; text i
    stops before word ``ends[i]``."""
    symbols, known = Symbols(), {}
    kinds = int(words.max()) + 1 if len(words) else 0
    name, start = words.astype(np.int64), np.arange(len(words))
    last, fresh = np.zeros(len(words), bool), np.ones(len(words), bool)
    last[ends[ends > 0] - 1] = True

    def join(chosen: np.ndarray, symbol: np.ndarray) -> None:
        nonlocal name, start, last, fresh
        stop = np.append(start, len(words))
        symbols.add(symbol, start[chosen], start[chosen + 1], stop[chosen + 2])
        name[chosen], last[chosen] = symbol + kinds, last[chosen + 1]
        fresh[chosen] = fresh[chosen - 1] = True
        keep = np.ones(len(name), bool)
        keep[chosen + 1] = False
        name, start, last, fresh = name[keep], start[keep], last[keep], fresh[keep]

    while len(chosen := _frequent(name, last, fresh)):
        pairs = name[chosen] << 32 | name[chosen + 1]
        codes, which = np.unique(pairs, return_inverse=True)
        join(chosen, np.fromiter((known.setdefault(c, len(known)) for c in codes.tolist()), np.int64, len(codes))[which])
    while not last.all():
        first = np.flatnonzero(np.append(True, last[:-1]))
        place = np.arange(len(name)) - np.repeat(first, np.diff(np.append(first, len(name))))
        chosen = np.flatnonzero((place % 2 == 0) & ~last)
        join(chosen, symbols.count + np.arange(len(chosen)))
    return symbols


def _frequent(name: np.ndarray, last: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Places of pairs to join at once: repeated pairs that occur more often
    than those they overlap. Counts within a factor of two rank alike, and then
    a scrambled code decides, so few passes join all. A pair that occurs once
    is no longer ``fresh`` and stays out until one of its symbols changes."""
    at = np.flatnonzero(fresh & ~last)
    codes, which, count = np.unique(name[at] << 32 | name[at + 1], return_inverse=True, return_counts=True)
    rank = np.frexp(count.astype(float))[1].astype(np.uint64) << np.uint64(58) | mix(codes.astype(np.uint64)) >> np.uint64(6)
    again = count[which] > 1
    fresh[at[~again]] = False
    at, which = at[again], which[again]
    # in a run of one symbol all pairs are equal; every second one is joined
    first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(which) != 0))[: len(at)])
    size, best = np.diff(np.append(first, len(at))), rank[which[first]]
    beside = at[first[1:]] == at[first[1:] - 1] + 1
    wins = np.ones(len(first), bool)
    wins[1:] &= ~beside | (best[1:] > best[:-1])
    wins[:-1] &= ~beside | (best[:-1] > best[1:])
    first, size = first[wins], size[wins]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return at[(np.repeat(first, size) + place)[place % 2 == 0]]


def runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run, ordered by start and
    period; each row of the result is one of these three."""
    symbols = grammar(words, ends)
    none = np.zeros((3, 0), np.int64)
    if not symbols.first:
        return none
    found, step = [none], 1 << 21
    owner, start, border, end = np.concatenate(symbols.first, axis=1)
    hashes = _Hashes(words)
    room = np.cumsum((end - start) // PERIODS)
    cut = np.searchsorted(room, np.arange(0, room[-1] + step, step) if len(room) else [0])
    held = [np.zeros((4, 0), np.int64)]
    for a, b in zip(cut, [*cut[1:], len(owner)], strict=True):
        if a < b:
            held.append(_crossing(words, hashes, owner[a:b], start[a:b], border[a:b], end[a:b]))
    owner, low, high, period = np.concatenate(held, axis=1)
    # carry what a symbol holds, counted from its start, to all its places
    symbol, place = np.concatenate(symbols.places, axis=1)
    order = np.argsort(symbol, kind="stable")
    symbol, place = symbol[order], place[order]
    a, b = np.searchsorted(symbol, owner), np.searchsorted(symbol, owner, "right")
    which = np.repeat(np.arange(len(owner)), b - a)
    at = place[np.arange(len(which)) + np.repeat(a - np.cumsum(b - a) + (b - a), b - a)]
    found = np.stack([at + low[which], at + high[which], period[which]])
    return _smallest(_merge(found, len(words)))


def _crossing(words: np.ndarray, hashes: _Hashes, owner: np.ndarray, start: np.ndarray, border: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs around the symbols' borders: the symbol, start and end counted from
    its start, and period.

    A run of four periods has two on one side of the border, so the words there
    must agree with those one period on.
    """
    count = (end - start) // PERIODS
    which = np.repeat(np.arange(len(owner)), count)
    period = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + 1
    mid, found = border[which], []
    for near, far in ((mid, mid + period - 1), (mid - 1 - period, mid - 2 * period)):
        inside = np.flatnonzero((np.minimum(near, far) >= start[which]) & (np.maximum(near, far) + period < end[which]))
        inside = inside[words[near[inside]] == words[near[inside] + period[inside]]]
        inside = inside[words[far[inside]] == words[far[inside] + period[inside]]]
        w, p, at = which[inside], period[inside], near[inside]
        high = at + hashes.same(at, at + p, end[w] - p - at, 1) + p
        low = at - hashes.same(at, at + p, at - start[w], -1)
        full = high - low >= np.maximum(SHORTEST, PERIODS * p)
        found.append(np.stack([w, low, high, p])[:, full])
    which, low, high, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, high, low, which))
    which, low, high, period = which[order], low[order], high[order], period[order]
    new = np.append(True, (np.diff(which) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))[: len(which)]
    which, low, high, period = which[new], low[new], high[new], period[new]
    for i in range(len(which)):  # equal hashes may stand for different words
        same = words[low[i] : high[i] - period[i]] == words[low[i] + period[i] : high[i]]
        if not same.all():
            edge = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
            k = np.argmax(np.diff(edge))
            low[i], high[i] = low[i] + edge[k], low[i] + edge[k + 1] - 1 + period[i]
    return np.stack([owner[which], low - start[which], high - start[which], period])


class _Hashes:
    """Compares stretches of words by sums of their scrambled numbers."""

    def __init__(self, words: np.ndarray) -> None:
        self.power = np.cumprod(np.append(np.uint64(1), np.full(len(words), _BASE)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + _BASE) * self.power[:-1])])

    def same(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words, up to ``most``, agree from ``a`` and ``b`` on, b being
        the later; with way -1 those before them."""
        low, high = np.zeros_like(a), np.maximum(most, 0)
        while (low < high).any():
            size = (low + high + 1) // 2
            i, j = (a, b) if way > 0 else (a - size, b - size)
            equal = (self.sums[i + size] - self.sums[i]) * self.power[j - i] == self.sums[j + size] - self.sums[j]
            low, high = np.where(equal, size, low), np.where(equal, high, size - 1)
        return low


def _merge(found: np.ndarray, words: int) -> np.ndarray:
    """Stretches of equal period that share a period's length are one run."""
    low, high, period = found[:, np.lexsort((found[0], found[2]))]
    if not len(low):
        return found
    reach = np.maximum.accumulate(high + period * (words + 1)) - period * (words + 1)
    new = np.append(True, (np.diff(period) != 0) | (low[1:] > reach[:-1] - period[1:]))
    first = np.flatnonzero(new)
    return np.stack([low[first], np.maximum.reduceat(high, first), period[first]])


def _smallest(found: np.ndarray) -> np.ndarray:
    """A run repeats with multiples of its period too; these are dropped."""
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    new = np.append(True, (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0))[: found.shape[1]]
    found = found[:, new]
    return found[:, np.lexsort((found[2], found[0]))]


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, which ASCII white space separates, and for each
    text the number of words up to its end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = word[inner]
    begins = np.flatnonzero(begins)
    letters = np.concatenate([[0], np.cumsum(word)])
    places = np.append(letters[begins], letters[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(data[word])])
    return words, np.searchsorted(begins, offsets[1:])


def _dropped(found: np.ndarray, words: int) -> np.ndarray:
    """Words that some run holds after its first period."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, found[0] + found[2], 1)
    np.add.at(edges, found[1], -1)
    return np.cumsum(edges)[:-1] > 0


def collapse(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``runs`` (ordered by start and period) and
    ``collapsed``: the words, joined by a space, without any run's repetitions.

    Words are numbered from 0. Other columns are left out, so their names
    cannot clash; ``keep`` must not hold ``runs`` or ``collapsed``.
    """
    rows = df.select(*[F.col(c) for c in keep], F.coalesce(F.col(text), F.lit("")).alias("__text"))
    run_type = T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "length", "period")])
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for a, b in slices(texts.to_pylist(), 1_000_000):
                kept = [c.slice(a, b - a) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, *_collapse(texts.slice(a, b - a))], [*batch.schema.names[:-1], "runs", "collapsed"])

    return rows.mapInArrow(each, schema)


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    words, ends = split(texts)
    found = runs(words.dictionary_encode().indices.to_numpy(), ends)
    text = np.searchsorted(ends, found[0], "right")
    begins = np.append(0, ends[:-1])
    values = [found[0] - begins[text], found[1] - found[0], found[2]]
    listed = pa.StructArray.from_arrays([pa.array(v, pa.int32()) for v in values], ["start", "length", "period"])
    places = np.append(0, np.searchsorted(text, np.arange(len(ends)), "right")).astype(np.int32)
    stay = ~_dropped(found, len(words))
    left = np.append(0, np.concatenate([[0], np.cumsum(stay)])[ends]).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(stay))), b" ")
    return pa.ListArray.from_arrays(places, listed), joined.cast(pa.string())
