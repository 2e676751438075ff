"""Ranks that need no sort of whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: all ``keys`` equal, NULL equal to NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_{k}"])
    return cond


def value_ranks(df: DataFrame, value: str, by: Sequence[str], *, descending: bool = False) -> DataFrame:
    """Each distinct non-NULL ``value`` of a group with ``n``, the rows that
    have it, and ``rank``, one plus the number of rows with a better one.

    Rows are counted by value before the window, so it sees each value once,
    however many rows share it.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("n"))
    order = F.col(value).desc() if descending else F.col(value)
    upto = F.sum("n").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("rank", upto - F.col("n") + 1)


def add_rank(df: DataFrame, value: str, by: Sequence[str], *, descending: bool = False) -> DataFrame:
    """Add ``rank``, one plus the number of the group's rows with a better
    ``value``, and ``ranked``, how many of them have a value at all.

    Equal values share a rank; a NULL value has none.
    """
    counts = value_ranks(df, value, by, descending=descending)
    ranks = counts.select(*[F.col(k).alias(f"_{k}") for k in [*by, value]], "rank")
    totals = counts.groupBy(*[F.col(k).alias(f"_{k}") for k in by]).agg(F.sum("n").alias("ranked"))
    ranked = df.join(ranks, same(df, ranks, [*by, value]), "left").select(*[df[c] for c in df.columns], "rank")
    return ranked.join(totals, same(ranked, totals, by), "left").select(*ranked.columns, F.coalesce("ranked", F.lit(0)).alias("ranked"))
