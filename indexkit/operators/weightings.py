"""Ranks of rows under many weightings of their values.

Scores are whole numbers from 0 to a limit, so an array of fixed size counts
all scores that a group has under one weighting, however many rows it holds.
Rows meet a block of weightings twice: first to be counted, then to read from the
counts how many rows are ahead of them. No step pairs rows with single
weightings, and no task keeps more than one block's counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weightings that share a pass over the rows; their counts take 8 bytes for each possible score.
BLOCK = 35
TASKS = 48


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Consecutive rows of the same group and block."""
    for batch in batches:
        group, block = (batch[c].to_numpy() for c in ("_group", "_block"))
        cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(block) != 0)) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if b > a:
                yield (int(group[a]), int(block[a])), batch.slice(a, b - a)


def rank_ranges(df: DataFrame, key: str, group: str, values: Sequence[str], weightings: Sequence[Sequence[int]], limit: int) -> DataFrame:
    """How each row ranks in its group when ``values`` are weighted anew.

    A score is the weighted sum of the long ``values``, clipped to 0 and
    ``limit``; a rank is one plus the number of the group's rows with a greater
    score. Columns: ``key``, ``group`` (int), ranked (rows of the group), base_rank
    (under the first weighting), best_rank, worst_rank, mean_rank and top_share, the
    share of weightings that rank the row in the first tenth. No value may be
    NULL, and ``key`` and ``group`` identify a row.
    """
    blocks = [np.array(weightings[i : i + BLOCK], np.int64) for i in range(0, len(weightings), BLOCK)]
    columns = [f"_v{i}" for i in range(len(values))]

    def scores(rows: pa.RecordBatch, block: int) -> np.ndarray:
        return np.clip(blocks[block] @ np.array([rows[c].to_numpy() for c in columns]), 0, limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"_group": pa.array([at[0]], pa.int32()), "_block": pa.array([at[1]], pa.int32()), "_counts": [zlib.compress(counts, 1)]})

        at, counts = None, None
        for now, rows in _stretches(batches):
            if now != at:
                if at:
                    yield packed()
                at, counts = now, np.zeros((len(blocks[now[1]]), limit + 1), np.uint32)
            for row, found in zip(counts, scores(rows, now[1]), strict=True):
                np.add.at(row, found, 1)
        if at:
            yield packed()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead, ranked = None, 0
        for (_, block), rows in _stretches(batches):
            if rows["_counts"][0].is_valid:  # the counts come before the rows
                counts = np.frombuffer(zlib.decompress(rows["_counts"][0].as_py()), np.uint32).reshape(-1, limit + 1)
                ranked = int(counts[0].sum())
                ahead = ranked - np.cumsum(counts, axis=1, dtype=np.int64)
                rows = rows.slice(1)
            ranks = np.take_along_axis(ahead, scores(rows, block), axis=1) + 1
            yield pa.RecordBatch.from_pydict({
                "_key": rows["_key"], "_group": rows["_group"], "ranked": np.full(rows.num_rows, ranked, np.int64),
                "base": ranks[0] if block == 0 else pa.nulls(rows.num_rows, pa.int64()),
                "best": ranks.min(axis=0), "worst": ranks.max(axis=0), "total": ranks.sum(axis=0), "top": (ranks * 10 <= ranked).sum(axis=0),
            })

    rows = df.select(
        F.col(key).alias("_key"), F.col(group).cast("int").alias("_group"), *[F.col(v).cast("long").alias(c) for v, c in zip(values, columns, strict=True)],
        F.explode(F.sequence(F.lit(0), F.lit(len(blocks) - 1))).alias("_block"),
    )
    dealt = rows.drop("_key").repartition(TASKS, "_group", "_block").sortWithinPartitions("_group", "_block")
    counts = dealt.mapInArrow(count, "_group int, _block int, _counts binary")
    both = rows.unionByName(counts, allowMissingColumns=True).repartition(TASKS, "_group", "_block")
    ranks = both.sortWithinPartitions("_group", "_block", F.col("_counts").isNull()).mapInArrow(
        rank, f"_key {df.schema[key].dataType.simpleString()}, _group int, ranked long, base long, best long, worst long, total long, top long"
    )
    n = F.lit(float(len(weightings)))
    return ranks.groupBy(F.col("_key").alias(key), F.col("_group").alias(group), "ranked").agg(
        F.max("base").alias("base_rank"), F.min("best").alias("best_rank"), F.max("worst").alias("worst_rank"),
        (F.sum("total") / n).alias("mean_rank"), (F.sum("top") / n).alias("top_share"),
    )
