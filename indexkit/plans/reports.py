"""Views over the composite scores: dashboard, panel, findings, classes.

All of them start from the composite scores, which are period grain (one
row per corridor and window year), and attach small per-corridor or
per-year facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.functions.labels import band, pair_label
from indexkit.operators.stats import correlation, correlation_matrix, trend_grid
from indexkit.operators.upsert import check_constraints
from indexkit.plans.common import WINDOW, Tables, total_volume
from indexkit.plans.composite import SUBINDICES, scores_from_tables
from indexkit.plans.ice import annual_complete, extent_trend
from indexkit.plans.routes import top_pairs
from indexkit.plans.shipping import volume_cagr
from indexkit.sources.tables import DEFAULT_WEIGHTS

SCORE_COLUMNS = [*SUBINDICES, "score"]
# Score bands; each includes its lower edge.
SCORE_BANDS = ([0.33, 0.67], ["low", "medium", "high"])
COMPONENTS = [("ice", "ice_index"), ("trade", "trade_index"), ("route", "route_index"), ("geo", "geo_risk")]


def endpoints_and_peak(scores: DataFrame) -> DataFrame:
    """First, last and peak score per corridor, each with its year, in one
    aggregation. The peak is the greatest non-NULL score; the earliest year
    wins a tie."""
    pt = F.struct(F.col("year").alias("p"), F.col("score").alias("v"))
    pk = F.when(F.col("score").isNotNull(), F.struct(F.col("score").alias("v"), (-F.col("year")).alias("np")))
    g = scores.groupBy("corridor").agg(F.min(pt).alias("_f"), F.max(pt).alias("_l"), F.max(pk).alias("_pk"))
    return g.select(
        "corridor",
        F.col("_f.p").alias("first_year"),
        F.col("_f.v").alias("first_score"),
        F.col("_l.p").alias("last_year"),
        F.col("_l.v").alias("last_score"),
        (-F.col("_pk.np")).cast("int").alias("peak_year"),
        F.col("_pk.v").alias("peak_score"),
    )


def extent_and_volume(t: Tables) -> DataFrame:
    """Total volume and complete-year extent of the scored years that have
    both: corridor, year, volume_mt, ice_extent."""
    vol = total_volume(t.shipping_stats).where(F.col("year").between(*WINDOW)).select("corridor", "year", F.col("volume").alias("volume_mt"))
    ice = annual_complete(t.ice_extent).select(F.col("region").alias("corridor"), "year", F.col("extent").alias("ice_extent"))
    return vol.join(ice, ["corridor", "year"])


def panel(t: Tables) -> DataFrame:
    """Scores joined with total volume and complete-year extent (inner)."""
    return scores_from_tables(t).join(extent_and_volume(t), ["corridor", "year"]).select("corridor", "year", *SCORE_COLUMNS, "volume_mt", "ice_extent")


def with_yearly_figures(scores: DataFrame, ice_extent: DataFrame, shipping_stats: DataFrame) -> DataFrame:
    """Add the September extent and anomaly and the total cargo of each
    corridor and year; a row without a match keeps NULLs."""
    sept = ice_extent.where(F.col("month") == 9).select(
        F.col("region").alias("corridor"), "year", F.col("extent_mkm2").alias("ice_extent_mkm2"), F.col("anomaly_mkm2").alias("ice_anomaly")
    )
    ship = total_volume(shipping_stats).select(
        "corridor", "year", F.col("volume_mt").alias("shipping_volume_mt"), "vessel_count"
    )
    # the filters sit below the outer joins, so unmatched score rows survive
    return scores.join(sept, ["corridor", "year"], "left").join(ship, ["corridor", "year"], "left")


def _metric(metric: str, rank: Column | int, label: Column | None, value: Column) -> Column:
    """One (metric, rank, label, value) row of the findings."""
    return F.struct(
        F.lit(metric).alias("metric"),
        (rank if isinstance(rank, Column) else F.lit(rank)).cast("int").alias("rank"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def _metric_rows(df: DataFrame, corridor: Column, metrics: list[Column]) -> DataFrame:
    """Several metric rows per input row, from one pass over ``df``."""
    return df.select(corridor.alias("corridor"), F.inline(F.array(*metrics)))


# ------------------------------------------------------------------ jobs

def dashboard_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-precision scores with September ice and total cargo figures."""
    t = Tables(spark, tables_dir)
    scores = scores_from_tables(t)
    rounded = scores.select("corridor", "year", *[F.col(c).cast("decimal(6,4)").alias(c) for c in SCORE_COLUMNS])
    return with_yearly_figures(rounded, t.ice_extent, t.shipping_stats).orderBy("corridor", "year")


def score_endpoints_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last and peak composite score per corridor."""
    return endpoints_and_peak(scores_from_tables(Tables(spark, tables_dir)))


def score_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight times sub-index per corridor, year and component."""
    s = scores_from_tables(Tables(spark, tables_dir))
    parts = [
        F.struct(
            F.lit(name).alias("component"),
            F.lit(DEFAULT_WEIGHTS[name]).alias("weight"),
            F.col(col).alias("value"),
            (F.lit(DEFAULT_WEIGHTS[name]) * F.col(col)).alias("contribution"),
        )
        for name, col in COMPONENTS
    ]
    return s.select("corridor", "year", F.inline(F.array(*parts)))


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, medium or high potential per corridor and year."""
    s = scores_from_tables(Tables(spark, tables_dir))
    return s.select("corridor", "year", "score", band("score", *SCORE_BANDS, closed="lower").alias("band"))


def metrics_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with total cargo volume and complete-year mean extent."""
    return panel(Tables(spark, tables_dir))


def geo_packages_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the cumulative sanction package count of their year."""
    t = Tables(spark, tables_dir)
    s = scores_from_tables(t)
    first, last = WINDOW
    # one row per year of the window at most: a size bound, so broadcast it
    counts = t.sanction_counts.where(F.col("year").between(first, last)).select("year", "packages")
    j = s.join(F.broadcast(counts), "year", "left")
    return j.select(
        "corridor", "year", "geo_risk", "score", "packages", F.when(F.col("packages").isNotNull(), F.col("packages") > 1).alias("multi")
    )


def extent_volume_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of complete-year extent and total volume per corridor."""
    return correlation(extent_and_volume(Tables(spark, tables_dir)), "ice_extent", "volume_mt", by=["corridor"])


def volume_extent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line of total volume on complete-year extent at 50 even points."""
    return trend_grid(extent_and_volume(Tables(spark, tables_dir)), "ice_extent", "volume_mt", 50, by=["corridor"])


def subindex_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every pair of sub-indices and the score per corridor."""
    return correlation_matrix(scores_from_tables(Tables(spark, tables_dir)), SCORE_COLUMNS, by=["corridor"])


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corridor summary rows (corridor, metric, rank, label, value)."""
    t = Tables(spark, tables_dir)
    trend = extent_trend(t.ice_extent)
    vol = volume_cagr(t.shipping_stats)
    top = top_pairs(t.route_economics)
    ends = endpoints_and_peak(scores_from_tables(t))
    c = F.col("corridor")
    parts = [
        _metric_rows(trend, F.col("region"), [_metric("ice_trend_per_decade", 1, None, F.col("per_decade"))]),
        _metric_rows(
            vol,
            c,
            [
                _metric("volume_first", 1, F.col("first_year"), F.col("first_volume")),
                _metric("volume_last", 1, F.col("last_year"), F.col("last_volume")),
                _metric("volume_cagr", 1, None, F.col("cagr_pct")),
            ],
        ),
        _metric_rows(top, c, [_metric("top_route", F.col("rank"), pair_label("origin_port", "dest_port"), F.col("saving_pct"))]),
        _metric_rows(
            ends,
            c,
            [
                _metric("score_first", 1, F.col("first_year"), F.col("first_score")),
                _metric("score_last", 1, F.col("last_year"), F.col("last_score")),
                _metric("score_peak", 1, F.col("peak_year"), F.col("peak_score")),
            ],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the stored tables' declared constraints per rule."""
    t = Tables(spark, tables_dir)
    ice, ship, routes = t.ice_extent, t.shipping_stats, t.route_economics
    length = F.char_length
    ice_v = check_constraints(
        ice,
        "ice_extent",
        {
            "not_null": F.col("year").isNull() | F.col("month").isNull() | F.col("region").isNull(),
            "month_range": ~F.col("month").between(1, 12),
            "region_length": length("region") > 50,
            "extent_range": (F.abs("extent_mkm2") >= 10000) | (F.abs("anomaly_mkm2") >= 10000),
        },
        unique=["year", "month", "region"],
    )
    ship_v = check_constraints(
        ship,
        "shipping_stats",
        {
            "not_null": F.col("year").isNull(),
            "cargo_type_length": length("cargo_type") > 50,
            "route_length": length("route") > 30,
        },
        unique=["year", "cargo_type", "route"],
    )
    route_v = check_constraints(
        routes,
        "route_economics",
        {
            "not_null": F.col("year").isNull() | F.col("route").isNull(),
            "route_length": length("route") > 30,
            "port_length": (length("origin_port") > 100) | (length("dest_port") > 100),
        },
    )
    return ice_v.unionByName(ship_v).unionByName(route_v)
