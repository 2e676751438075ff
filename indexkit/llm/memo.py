"""A bounded memo for work that many rows share, such as encoding a word."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence


ENTRY, CHARACTER = 250, 5  # bytes that an entry takes, and each character of its key


class Memo:
    """Values computed in batches and kept while they fit.

    ``compute`` takes a list of keys and returns their values in order. When
    the entries would take more than ``limit`` bytes, only those that the
    current call asks for stay. A process holds one memo at a time: using
    another one empties it. Dropping an entry costs time, never a result.
    """

    in_use: Memo | None = None

    def __init__(self, compute: Callable[[list], Iterable], limit: int) -> None:
        self.compute, self.limit = compute, limit
        self.known: dict[Hashable, object] = {}
        self.size = 0

    def __call__(self, keys: Iterable[Hashable]) -> dict:
        if Memo.in_use is not self:
            if Memo.in_use:
                Memo.in_use._keep({})
            Memo.in_use = self
        asked = set(keys)
        missing = [k for k in asked if k not in self.known]
        if missing:
            more = _size(missing)
            if self.size + more > self.limit:
                self._keep({k: self.known[k] for k in asked if k in self.known})
            self.known.update(zip(missing, self.compute(missing), strict=True))
            self.size += more
        return self.known

    def _keep(self, entries: dict) -> None:
        self.known, self.size = entries, _size(entries)


def _size(keys: Collection) -> int:
    return ENTRY * len(keys) + CHARACTER * sum(map(len, keys))


def slices(texts: Sequence, size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` characters together; a
    longer text has a range to itself."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
