"""Rows that micro-batches append, merged when they are read.

Each batch writes one part, named by its id, and touches no other, so its cost
depends on the batch alone. A replayed batch finds its part in place. Compacting
writes the merged rows once; readers then start from these.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from indexkit.sources.tables import committed_versions, write_version


class Parts:
    """Parts below ``path``; ``merge`` combines rows of several into rows of
    the same columns, in any order and grouping."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's part, unless it is in place; returns it read back."""
        return self.spark.read.schema(rows.schema).parquet(write_version(rows, f"{self.path}/parts", f"{batch_id:012d}"))

    def last(self) -> int:
        """The newest batch with a part, or -1."""
        return max([_batch(v) for v in committed_versions(self.spark, f"{self.path}/parts")], default=-1)

    def stored(self, until: int | None = None) -> DataFrame | None:
        """The rows to merge, as they are stored; see ``read``."""
        until = self.last() if until is None else until
        merged = [v for v in committed_versions(self.spark, f"{self.path}/merged") if _batch(v) <= until][-1:]
        start = _batch(merged[0]) if merged else -1
        later = [v for v in committed_versions(self.spark, f"{self.path}/parts") if start < _batch(v) <= until]
        paths = [*[f"{self.path}/merged/{v}" for v in merged], *[f"{self.path}/parts/{v}" for v in later]]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, until: int | None = None) -> DataFrame | None:
        """The merged rows of all batches, or of those up to ``until``; None
        before the first."""
        rows = self.stored(until)
        return None if rows is None else self.merge(rows)

    def compact(self, until: int | None = None) -> None:
        """Write the merged rows so far, so that readers need fewer parts."""
        until = self.last() if until is None else until
        rows = self.read(until)
        if rows is not None:
            write_version(rows, f"{self.path}/merged", f"{until:012d}")


def _batch(version: str) -> int:
    return int(version.removeprefix("version=").split("-")[0])
