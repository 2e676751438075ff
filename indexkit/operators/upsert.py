"""Keyed tables kept current: latest row per key, upserts and checks.

Parquet has no MERGE, so an upsert is a transform: a full outer join of the
current table with one winning update per key, then a per-column choice.
The caller writes the result as a new version of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexkit.sources.tables import deal_out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to
    right), with ``cols``. NULL keys group together.

    The maximum of a struct is an ordinary aggregate, so it is computed
    partially in each task before the shuffle; a key holding a large share
    of the rows costs one row per task.
    """
    fields = [*order, *[c for c in cols if c not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_w")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in fields])


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    *,
    insert_values: Mapping[str, Column] | None = None,
    null_keys_match: bool = True,
    rows: int | None = None,
) -> DataFrame:
    """Apply one update row per key to ``target``.

    * A target row whose key matches an update gets the update's value in
      each of ``update_cols``, NULL included; its other columns stay.
    * An update whose key is absent is inserted: columns present in
      ``updates`` come from it, others from ``insert_values`` or NULL.
    * Other target rows, repeats included, are unchanged.

    With ``null_keys_match`` NULL key parts match each other; without it a
    key with a NULL part never matches, so such an update is always
    inserted and such a target row never changes.
    ``rows`` says how many rows both tables have, if that is known; many are
    then joined in more parts.
    Returns target's columns in target's order.
    """
    insert_values = dict(insert_values or {})
    t_cols = target.columns
    # one key for both dealing out and joining; NULL parts of equal structs match
    key = F.struct(*[F.col(k).cast(target.schema[k].dataType).alias(k) for k in keys])
    t = deal_out(target.select(*[F.col(c).alias(f"_t_{c}") for c in t_cols], F.lit(True).alias("_in_t"), key.alias("_t_key")), rows, "_t_key")
    u = deal_out(updates.select(*[F.col(c).alias(f"_u_{c}") for c in updates.columns], F.lit(True).alias("_in_u"), key.alias("_u_key")), rows, "_u_key")
    cond = F.col("_t_key") == F.col("_u_key")
    if not null_keys_match:
        for k in keys:
            cond = cond & F.col(f"_u_{k}").isNotNull()
    j = t.join(u, cond, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_u = F.col("_in_u").isNotNull()
    out = []
    for c in t_cols:
        tc = F.col(f"_t_{c}")
        if c in keys:
            v = F.when(in_t, tc).otherwise(F.col(f"_u_{c}"))
        elif c in update_cols:
            v = F.when(in_u, F.col(f"_u_{c}")).otherwise(tc)
        elif c in updates.columns:
            v = F.when(in_t, tc).otherwise(F.col(f"_u_{c}"))
        else:
            v = F.when(in_t, tc).otherwise(insert_values.get(c, F.lit(None)))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)




def check_constraints(df: DataFrame, table_name: str, rules: Mapping[str, Column], unique: Sequence[str] = ()) -> DataFrame:
    """Count the rows violating each rule, in one pass, plus a unique-key
    rule: rows beyond the first per key whose parts are all non-NULL.

    ``rules`` maps a rule name to a condition that is true for an offending
    row; a NULL condition passes. Returns (table_name, rule, violations)
    with a row for every rule, 0 included.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in rules]
    out = counts.select(F.inline(F.array(*rows)))
    if unique:
        all_set = None
        for k in unique:
            c = F.col(k).isNotNull()
            all_set = c if all_set is None else all_set & c
        dup = (
            df.where(all_set)
            .groupBy(*unique)
            .count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit(table_name).alias("table_name"), F.lit("unique_key").alias("rule"), "violations")
        )
        out = out.unionByName(dup)
    return out


def replace_keys(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every target row whose key (NULL matching NULL) appears in
    ``updates``, then append ``updates``: each key ends with exactly the
    update rows, even if the target held it more than once."""
    u = updates.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(u[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(u, cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
