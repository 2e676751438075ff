"""Scaling of a series within each entity: min-max, z-score, median fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _entity_window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def minmax_scale(
    df: DataFrame,
    col: str,
    out: str,
    *,
    by: Sequence[str] = (),
    constant: float = 0.5,
    invert: bool = False,
) -> DataFrame:
    """``(x - min) / (max - min)`` within each entity, optionally ``1 - that``.

    min and max skip NULLs. When they are equal every row of the entity gets
    ``constant`` (before inversion), a NULL value included; otherwise a NULL
    value stays NULL. Meant for period-grain frames: the statistics come from
    a window partitioned by ``by``.
    """
    w = _entity_window(by)
    x = F.col(col).cast("double")
    lo = F.min(x).over(w)
    hi = F.max(x).over(w)
    scaled = F.when(hi == lo, F.lit(float(constant))).otherwise(F.try_divide(x - lo, hi - lo))
    if invert:
        scaled = F.lit(1.0) - scaled
    return df.withColumn(out, scaled)


def minmax_scale_zero(df: DataFrame, col: str, out: str, *, by: Sequence[str] = (), invert: bool = True) -> DataFrame:
    """Min-max scaling that maps a constant series to 0 before inversion, so
    an inverted constant series is 1.0 in every row."""
    return minmax_scale(df, col, out, by=by, constant=0.0, invert=invert)


def zscore(df: DataFrame, col: str, out: str, *, by: Sequence[str] = ()) -> DataFrame:
    """``(x - mean) / sd`` with the population deviation over non-NULL values.

    NULL where x is NULL, and in every row of an entity whose deviation is 0
    or undefined.
    """
    w = _entity_window(by)
    x = F.col(col).cast("double")
    mean = F.avg(x).over(w)
    sd = F.stddev_pop(x).over(w)
    return df.withColumn(out, F.when(sd > 0, F.try_divide(x - mean, sd)))


def impute_median(df: DataFrame, cols: Sequence[str], *, by: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs with the exact median of the column's non-NULL values in
    the entity (mean of the two middle values for an even count). A column
    with no value in the entity stays NULL."""
    w = _entity_window(by)
    return df.withColumns({c: F.coalesce(F.col(c), F.median(F.col(c)).over(w)) for c in cols})


def neutral_if_empty(value: Column, has_input: Column, neutral: float = 0.5) -> Column:
    """``neutral`` for an entity with no input rows, else ``value``."""
    return F.when(has_input, value).otherwise(F.lit(float(neutral)))
