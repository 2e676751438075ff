"""The composite score per corridor and year, and its four sub-indices.

score = clip(0.30 * ice + 0.25 * trade + 0.25 * route + 0.20 * geo, 0, 1)

* ice: one minus the min-max scaled yearly mean extent in the window;
* trade: logistic of the population z-score of total cargo volume;
* route: logistic of (mean distance saving in % - 25) / 15, one value for
  every year;
* geo: one minus the min-max scaled cumulative sanction package count, the
  same for every corridor.

The corridors are every code that appears in the ice, cargo or route
tables. A sub-index with no input rows for a corridor is 0.5 in each year;
gaps after alignment are filled with the corridor's median. Each fact table
is reduced to one row per corridor and year first; everything after that is
period grain.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexkit.functions.numeric import clip, exact_mean, sigmoid, weighted_sum
from indexkit.operators.alternatives import saving_summary
from indexkit.operators.scaling import impute_median, minmax_scale, minmax_scale_zero, neutral_if_empty, zscore
from indexkit.operators.series import period_spine
from indexkit.plans.common import CANDIDATE, ROUTE_GROUP, WINDOW, Tables, total_volume
from indexkit.sources.tables import DEFAULT_WEIGHTS, stored_dir

SUBINDICES = ["ice_index", "trade_index", "route_index", "geo_risk"]
NEUTRAL = 0.5


def corridors(ice_extent: DataFrame, shipping_stats: DataFrame, route_economics: DataFrame) -> DataFrame:
    """Distinct non-NULL corridor codes of the three tables, as ``corridor``."""
    codes = (
        ice_extent.select(F.col("region").alias("corridor"))
        .unionByName(shipping_stats.select(F.col("route").alias("corridor")))
        .unionByName(route_economics.select("corridor"))
    )
    return codes.where(F.col("corridor").isNotNull()).distinct()


def _neutral_rows(entities: DataFrame, covered: DataFrame, col: str, window: tuple[int, int]) -> DataFrame:
    """``col = 0.5`` in each window year for entities absent from ``covered``."""
    lonely = entities.join(covered.select("corridor").distinct(), "corridor", "left_anti")
    return period_spine(lonely, *window).withColumn(col, F.lit(NEUTRAL))


def ice_index_frame(ice_extent: DataFrame, entities: DataFrame, window: tuple[int, int] = WINDOW) -> DataFrame:
    """corridor, year, ice_index: one row per year with ice rows, or 0.5 in
    each window year for a corridor without any."""
    present = _ice_rows(ice_extent, window)
    return present.unionByName(_neutral_rows(entities, present, "ice_index", window))


def trade_index_frame(shipping_stats: DataFrame, entities: DataFrame, window: tuple[int, int] = WINDOW) -> DataFrame:
    """corridor, year, trade_index: one row per total-cargo row in the
    window, or 0.5 in each window year for a corridor without any."""
    present = _trade_rows(shipping_stats, window)
    return present.unionByName(_neutral_rows(entities, present, "trade_index", window))


def route_index_frame(route_economics: DataFrame, entities: DataFrame, window: tuple[int, int] = WINDOW) -> DataFrame:
    """corridor, year, route_index: the same value in every window year.

    0.5 without route rows; NULL with rows but no pair with a saving.
    """
    summary = saving_summary(route_economics, ROUTE_GROUP, by=["corridor"], candidate=CANDIDATE)
    per = entities.join(summary, "corridor", "left").select(
        "corridor",
        F.when(F.col("rows").isNull(), F.lit(NEUTRAL))
        .otherwise(sigmoid(F.col("mean_saving_pct"), 25.0, 15.0))
        .alias("route_index"),
    )
    return period_spine(per, *window).select("corridor", "year", "route_index")


def geo_risk_frame(sanction_counts: DataFrame, window: tuple[int, int] = WINDOW) -> DataFrame:
    """year, packages, geo_risk for each sanction-count year in the window.

    The counts are already cumulative. A constant count gives 1.0.
    """
    first, last = window
    rows = sanction_counts.where(F.col("year").between(first, last)).select("year", "packages")
    return minmax_scale_zero(rows, "packages", "geo_risk", by=[], invert=True)


def _ice_rows(ice_extent: DataFrame, window: tuple[int, int]) -> DataFrame:
    """corridor, year, ice_index for corridor years with ice rows."""
    first, last = window
    yearly = (
        ice_extent.where(F.col("year").between(first, last) & F.col("region").isNotNull())
        .groupBy(F.col("region").alias("corridor"), "year")
        .agg(exact_mean("extent_mkm2").alias("x"))
    )
    scaled = minmax_scale(yearly, "x", "ice_index", by=["corridor"], constant=NEUTRAL, invert=True)
    return scaled.select("corridor", "year", "ice_index")


def _trade_rows(shipping_stats: DataFrame, window: tuple[int, int]) -> DataFrame:
    """corridor, year, trade_index for total-cargo rows in the window."""
    first, last = window
    rows = total_volume(shipping_stats).where(F.col("year").between(first, last))
    # one row per corridor and year: period grain, so a window is cheap
    z = zscore(rows, "volume", "z", by=["corridor"])
    return z.select("corridor", "year", sigmoid(F.col("z")).alias("trade_index"))


def _route_values(route_economics: DataFrame) -> DataFrame:
    """corridor, route_index for corridors with route rows."""
    summary = saving_summary(route_economics, ROUTE_GROUP, by=["corridor"], candidate=CANDIDATE)
    return summary.select("corridor", sigmoid(F.col("mean_saving_pct"), 25.0, 15.0).alias("route_index"))


def composite_scores(
    ice_extent: DataFrame,
    shipping_stats: DataFrame,
    route_economics: DataFrame,
    sanction_counts: DataFrame,
    *,
    window: tuple[int, int] = WINDOW,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    entities: DataFrame | None = None,
) -> DataFrame:
    """One row per corridor and window year with the four sub-indices and
    the clipped weighted score, unrounded.

    ``entities`` restricts scoring to given corridors (default: all codes in
    the three tables); a corridor's rows do not depend on the others.

    The spine of corridors and years is built once; each sub-index joins it
    with a marker column, and one window per corridor then turns "no input
    rows at all" into 0.5 and fills the remaining gaps with the median.
    """
    if entities is None:
        entities = corridors(ice_extent, shipping_stats, route_economics)
    else:
        # read only the facts of the chosen corridors
        ice_extent = ice_extent.join(entities.withColumnRenamed("corridor", "region"), "region", "left_semi")
        shipping_stats = shipping_stats.join(entities.withColumnRenamed("corridor", "route"), "route", "left_semi")
        route_economics = route_economics.join(entities, "corridor", "left_semi")
    spine = period_spine(entities, *window)
    geo = geo_risk_frame(sanction_counts, window).select("year", "geo_risk")
    ice = _ice_rows(ice_extent, window).withColumn("_ice", F.lit(1))
    trade = _trade_rows(shipping_stats, window).withColumn("_trade", F.lit(1))
    route = _route_values(route_economics).withColumn("_route", F.lit(1))
    aligned = (
        spine.join(ice, ["corridor", "year"], "left")
        .join(trade, ["corridor", "year"], "left")
        .join(route, "corridor", "left")
        # at most one row per window year: a size bound, so broadcast it
        .join(F.broadcast(geo), "year", "left")
    )
    w = Window.partitionBy("corridor")
    neutral = aligned.select(
        "corridor",
        "year",
        neutral_if_empty(F.col("ice_index"), F.count("_ice").over(w) > 0, NEUTRAL).alias("ice_index"),
        neutral_if_empty(F.col("trade_index"), F.count("_trade").over(w) > 0, NEUTRAL).alias("trade_index"),
        neutral_if_empty(F.col("route_index"), F.col("_route").isNotNull(), NEUTRAL).alias("route_index"),
        "geo_risk",
    )
    filled = impute_median(neutral, SUBINDICES, by=["corridor"])
    score = clip(
        weighted_sum(
            [
                (weights["ice"], "ice_index"),
                (weights["trade"], "trade_index"),
                (weights["route"], "route_index"),
                (weights["geo"], "geo_risk"),
            ]
        )
    )
    return filled.select("corridor", "year", *SUBINDICES, score.alias("score"))


def scores_from_tables(t: Tables, **kw) -> DataFrame:
    return composite_scores(t.ice_extent, t.shipping_stats, t.route_economics, t.sanction_counts, **kw)


# ------------------------------------------------------------------ jobs

def ice_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ice sub-index per corridor and year."""
    t = Tables(spark, tables_dir)
    ents = corridors(t.ice_extent, t.shipping_stats, t.route_economics)
    return ice_index_frame(t.ice_extent, ents)


def trade_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade sub-index per corridor and year."""
    t = Tables(spark, tables_dir)
    ents = corridors(t.ice_extent, t.shipping_stats, t.route_economics)
    return trade_index_frame(t.shipping_stats, ents)


def route_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route sub-index per corridor and window year."""
    t = Tables(spark, tables_dir)
    ents = corridors(t.ice_extent, t.shipping_stats, t.route_economics)
    return route_index_frame(t.route_economics, ents)


def geo_risk_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geopolitical sub-index per window year."""
    return geo_risk_frame(Tables(spark, tables_dir).sanction_counts)


def composite_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every corridor, store the rounded rows in the metrics table and
    return the unrounded scores.

    The scores are written once and read back, so storing and returning do
    not compute them twice.
    """
    from indexkit.plans.store import store_scores

    return store_scores(spark, scores_from_tables(Tables(spark, tables_dir)), stored_dir(spark, tables_dir))
