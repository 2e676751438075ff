"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from indexkit.functions.numeric import clip, rounded_percent_saving, weighted_sum
from indexkit.operators.alternatives import mean_saving, pair_alternatives, pivot_alternatives
from indexkit.operators.scaling import impute_median, minmax_scale, minmax_scale_zero, zscore
from indexkit.operators.series import cagr, endpoints
from indexkit.plans.composite import composite_scores
from indexkit.plans.reports import endpoints_and_peak
from indexkit.sources.tables import ICE_EXTENT, ROUTE_ECONOMICS, SANCTION_COUNTS, SHIPPING_STATS


def vals(df, col, order="k"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_constant_series(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0)], "k int, x double")
    assert vals(minmax_scale(df, "x", "y"), "y") == [0.5, 0.5, 0.5]
    assert vals(minmax_scale_zero(df, "x", "y"), "y") == [1.0, 1.0, 1.0]
    assert vals(zscore(df, "x", "y"), "y") == [None, None, None]


def test_zscore_skips_null(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "k int, x double")
    assert vals(zscore(df, "x", "y"), "y") == [-1.0, None, 1.0]


def test_median_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None)], "k int, x double")
    assert vals(impute_median(df, ["x"]), "x") == [1.0, 2.0, 4.0, 10.0, 3.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, x double")
    assert vals(impute_median(df, ["x"]), "x") == [None, None]


def test_peak_tie_takes_earliest(spark):
    df = spark.createDataFrame([(2014, 0.4), (2015, 0.7), (2016, 0.7), (2017, None)], "year int, score double")
    p = endpoints_and_peak(df.withColumn("corridor", F.lit("A"))).collect()[0]
    assert tuple(p) == ("A", 2014, 0.4, 2017, None, 2015, 0.7)
    e = endpoints(df, "score").collect()[0]
    assert (e["first_year"], e["first_score"], e["last_year"], e["last_score"]) == (2014, 0.4, 2017, None)


def test_cagr_uses_year_span(spark):
    df = spark.createDataFrame([(100.0, 121.0, 2014, 2016)], "a double, b double, y0 int, y1 int")
    g = df.select(cagr(F.col("a"), F.col("b"), F.col("y0"), F.col("y1")).alias("g")).collect()[0]["g"]
    assert round(g, 9) == 10.0


def test_missing_term_keeps_score_null(spark):
    df = spark.createDataFrame([(0.5, None), (2.0, 1.0), (-1.0, 0.0)], "a double, b double")
    s = df.select(clip(weighted_sum([(1.0, "a"), (1.0, "b")])).alias("s")).collect()
    assert [r["s"] for r in s] == [None, 1.0, 0.0]


def test_pairs_and_view_differ_with_two_baselines(spark):
    rows = [
        (1, 2024, "NSR", "A", "B", 80, None, Decimal("10.0"), None, "C1", datetime(2024, 1, 1)),
        (2, 2024, "Suez", "A", "B", 100, None, Decimal("12.0"), None, "C1", datetime(2024, 1, 1)),
        (3, 2024, "Cape", "A", "B", 160, None, Decimal("15.0"), None, "C1", datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, ROUTE_ECONOMICS.schema)
    keys = ["corridor", "origin_port", "dest_port"]
    p = pair_alternatives(df, keys).orderBy("alt_id").collect()
    assert [p_["saving_pct"] for p_ in p] == [20.0, 50.0]
    m = mean_saving(df, keys, by=["corridor"]).collect()[0]
    assert (m["pairs"], round(m["mean_saving_pct"], 12)) == (2, 35.0)
    v = pivot_alternatives(df, keys).collect()
    assert len(v) == 1 and v[0]["saving_pct"] == Decimal("50.0")


def test_zero_baseline_gives_null_saving(spark):
    df = spark.createDataFrame([(0, 10), (100, 90), (-7, 3)], "b int, c int")
    out = [r["s"] for r in df.select(rounded_percent_saving("b", "c").alias("s")).collect()]
    assert out == [None, Decimal("10.0"), Decimal("142.9")]


def test_no_route_rows_then_candidates_only(spark):
    now = datetime(2024, 1, 1)
    ship = spark.createDataFrame([(2020, "total", Decimal("1.000"), None, "C1", None, now)], SHIPPING_STATS.schema)
    ice = spark.createDataFrame([], ICE_EXTENT.schema)
    counts = spark.createDataFrame([(2020, 1)], SANCTION_COUNTS.schema)
    empty_routes = spark.createDataFrame([], ROUTE_ECONOMICS.schema)
    s = composite_scores(ice, ship, empty_routes, counts).collect()
    assert {r["route_index"] for r in s} == {0.5}
    cand_only = spark.createDataFrame(
        [(1, 2024, "NSR", "A", "B", 80, None, Decimal("10.0"), None, "C1", now)], ROUTE_ECONOMICS.schema
    )
    s = composite_scores(ice, ship, cand_only, counts).collect()
    assert {r["route_index"] for r in s} == {None}
    assert {r["score"] for r in s} == {None}
