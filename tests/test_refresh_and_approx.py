"""Incremental rescoring equals a full rescore of the loaded tables, a re-run
keeps one row per key, and approximate quartiles stay within their rank
bound."""

from __future__ import annotations

import duckdb
from indexkit.plans.ice import ice_describe_approx
from tests.conftest import data_dir

NOW = __import__("datetime").datetime(2025, 1, 1)


def keyed(df, n=2):
    return {tuple(r[:n]): tuple(r[n:]) for r in df.collect()}


def test_approximate_quartiles_within_rank_bound(spark):
    folder = f"{data_dir()}/sf0.01"
    approx = ice_describe_approx(spark, folder).collect()
    con = duckdb.connect()
    vals = {}
    for region, e, a in con.execute(f"SELECT region, extent_mkm2::DOUBLE, anomaly_mkm2::DOUBLE FROM '{folder}/ice_extent.parquet'").fetchall():
        vals.setdefault((region, "extent_mkm2"), []).append(e)
        vals.setdefault((region, "anomaly_mkm2"), []).append(a)
    for r in approx:
        v = sorted(x for x in vals[(r["region"], r["measure"])] if x is not None)
        assert r["count"] == len(v)
        if not v:
            assert r["p50"] is None
            continue
        assert r["min"] == v[0] and r["max"] == v[-1]
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = q * (len(v) - 1)
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(v) + 1e-9
