"""A candidate option against its alternatives, per group of comparable rows.

Rows are options for one group (a corridor and port pair); the candidate is
the row whose kind equals ``candidate`` and every other row is an
alternative. Groups compare with NULL equal to NULL.

``pair_alternatives`` lists every candidate and alternative pair, which is
quadratic in the rows of a group. The mean saving does not need the pairs:
per group, the sum over pairs of ``(a - c) / a`` is ``n_c * n_a - sum(c) *
sum(1 / a)``, so ``mean_saving`` aggregates each side once per group and
never emits a pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexkit.functions.numeric import percent_saving, rounded_percent_saving


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def pair_alternatives(
    df: DataFrame,
    keys: Sequence[str],
    *,
    kind: str = "route",
    candidate: str = "NSR",
    row_id: str = "id",
    distance: str = "distance_nm",
    days: str = "avg_transit_days",
) -> DataFrame:
    """Every candidate row joined to every alternative row of its group.

    Unpaired rows vanish; repeated rows pair again; other columns (year)
    play no part. Columns: cand_id, alt_id, keys..., alt_route, cand_nm,
    alt_nm, cand_days, alt_days, saving_pct, days_saved.
    """
    cand = df.where(F.col(kind) == candidate).select(
        *keys, F.col(row_id).alias("cand_id"), F.col(distance).alias("cand_nm"), F.col(days).alias("cand_days")
    )
    alt = df.where(F.col(kind) != candidate).select(
        *[F.col(k).alias(f"_a_{k}") for k in keys],
        F.col(row_id).alias("alt_id"),
        F.col(kind).alias("alt_route"),
        F.col(distance).alias("alt_nm"),
        F.col(days).alias("alt_days"),
    )
    cond = None
    for k in keys:
        c = cand[k].eqNullSafe(alt[f"_a_{k}"])
        cond = c if cond is None else cond & c
    j = cand.join(alt, cond, "inner")
    return j.select(
        "cand_id",
        "alt_id",
        *keys,
        "alt_route",
        "cand_nm",
        "alt_nm",
        "cand_days",
        "alt_days",
        F.when(F.col("alt_nm") != 0, percent_saving("alt_nm", "cand_nm")).alias("saving_pct"),
        (F.col("alt_days") - F.col("cand_days")).cast("decimal(6,1)").alias("days_saved"),
    )


def side_sums(
    df: DataFrame,
    keys: Sequence[str],
    *,
    kind: str = "route",
    candidate: str = "NSR",
    distance: str = "distance_nm",
) -> DataFrame:
    """Per group: row counts of each side and the sums the mean saving needs.

    n_cand, n_alt: rows of each side; v_cand: candidates with a distance;
    s_cand: their distance sum; v_alt: alternatives with a non-zero
    distance; s_inv_alt: sum of their reciprocals.
    """
    is_c = F.col(kind) == candidate
    is_a = F.col(kind) != candidate
    d = F.col(distance)
    return df.groupBy(*keys).agg(
        F.count_if(is_c).alias("n_cand"),
        F.count_if(is_a).alias("n_alt"),
        F.count_if(is_c & d.isNotNull()).alias("v_cand"),
        F.sum(F.when(is_c, d.cast("double"))).alias("s_cand"),
        F.count_if(is_a & d.isNotNull() & (d != 0)).alias("v_alt"),
        F.sum(F.when(is_a & (d != 0), F.lit(1.0) / d.cast("double"))).alias("s_inv_alt"),
    )


def saving_summary(
    df: DataFrame,
    group_keys: Sequence[str],
    *,
    by: Sequence[str] = (),
    kind: str = "route",
    candidate: str = "NSR",
    distance: str = "distance_nm",
) -> DataFrame:
    """Rows, pair count and unweighted mean of per-pair savings per entity.

    ``group_keys`` define comparable rows and must include ``by``. The mean
    is NULL when no pair has a saving. Columns: by, rows, pairs,
    mean_saving_pct.
    """
    g = side_sums(df, group_keys, kind=kind, candidate=candidate, distance=distance)
    valid = (F.col("v_cand") * F.col("v_alt")).cast("double")
    total = F.when(
        valid > 0,
        F.lit(100.0) * (valid - F.col("s_cand") * F.col("s_inv_alt")),
    )
    out = g.groupBy(*by).agg(
        F.sum(F.col("n_cand") + F.col("n_alt")).alias("rows"),
        F.sum(F.col("n_cand") * F.col("n_alt")).alias("pairs"),
        F.sum(valid).alias("_valid"),
        F.sum(total).alias("_total"),
    )
    return out.select(
        *by,
        F.col("rows").cast("long").alias("rows"),
        F.col("pairs").cast("long").alias("pairs"),
        F.try_divide(F.col("_total"), F.when(F.col("_valid") > 0, F.col("_valid"))).alias("mean_saving_pct"),
    )


def mean_saving(df: DataFrame, group_keys: Sequence[str], *, by: Sequence[str] = (), **kw) -> DataFrame:
    """Pair count and mean saving per entity with at least one pair.
    Columns: by, pairs, mean_saving_pct."""
    s = saving_summary(df, group_keys, by=by, **kw)
    return s.where(F.col("pairs") > 0).select(*by, "pairs", "mean_saving_pct")


def pivot_alternatives(
    df: DataFrame,
    keys: Sequence[str],
    *,
    kind: str = "route",
    candidate: str = "NSR",
    distance: str = "distance_nm",
    days: str = "avg_transit_days",
) -> DataFrame:
    """One row per group: the greatest alternative and candidate distance and
    days, each maximum on its own, and the exact saving rounded to one
    decimal. Columns: keys..., dist_current_nm, dist_candidate_nm,
    days_current, days_candidate, saving_pct."""
    is_c = F.col(kind) == candidate
    is_a = F.col(kind) != candidate
    g = df.groupBy(*keys).agg(
        F.max(F.when(is_a, F.col(distance))).alias("dist_current_nm"),
        F.max(F.when(is_c, F.col(distance))).alias("dist_candidate_nm"),
        F.max(F.when(is_a, F.col(days))).alias("days_current"),
        F.max(F.when(is_c, F.col(days))).alias("days_candidate"),
    )
    return g.withColumn(
        "saving_pct", rounded_percent_saving("dist_current_nm", "dist_candidate_nm", 1)
    )


def unpaired_rows(df: DataFrame, keys: Sequence[str], *, kind: str = "route", candidate: str = "NSR") -> DataFrame:
    """Rows whose group has no row of the other side, with their side as
    ``kind`` ('candidate' or 'alternative')."""
    side = F.when(F.col(kind) == candidate, "candidate").otherwise("alternative")
    sides = df.groupBy(*keys).agg(
        F.count_if(F.col(kind) == candidate).alias("_nc"),
        F.count_if(F.col(kind) != candidate).alias("_na"),
    )
    tagged = df.withColumn("_side", side)
    j = tagged.join(sides.withColumnsRenamed({k: f"_g_{k}" for k in keys}), _null_safe_keys(keys), "left")
    lonely = ((F.col("_side") == "candidate") & (F.col("_na") == 0)) | (
        (F.col("_side") == "alternative") & (F.col("_nc") == 0)
    )
    return j.where(lonely).drop(*[f"_g_{k}" for k in keys], "_nc", "_na")


def _null_safe_keys(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return cond
