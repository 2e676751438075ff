"""Analyses of the stored monthly ice series, per region.

Every job reads the stored ice_extent table, where region is the corridor
code, and reduces it to one row per region and month, year, period or
decade with aggregates that run partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexkit.functions.labels import month_name
from indexkit.operators.series import assign_periods, complete_period_means, first_rows, period_counts, seasonal_anomaly, seasonal_baseline
from indexkit.operators.stats import coverage, describe, linear_trend, trend_break, trend_grid, trend_values
from indexkit.plans.common import BASE_YEARS, SEASON_PERIODS, Tables

MEASURES = ["extent_mkm2", "anomaly_mkm2"]
# A month with less ice than this, in million km², is open to navigation.
OPEN_BELOW = 8.0


def _ice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).ice_extent


def monthly_baseline(ice: DataFrame) -> DataFrame:
    """region, month, baseline, n over the base years."""
    return seasonal_baseline(ice, "extent_mkm2", base_years=BASE_YEARS, by=["region"])


def annual_complete(ice: DataFrame) -> DataFrame:
    """region, year, extent, anomaly for complete years (12 monthly rows)."""
    return complete_period_means(ice, MEASURES, by=["region"]).select(
        "region", "year", F.col("extent_mkm2").alias("extent"), F.col("anomaly_mkm2").alias("anomaly")
    )


def extent_trend(ice: DataFrame) -> DataFrame:
    """Least-squares line of complete-year mean extent on year per region."""
    return linear_trend(annual_complete(ice), "year", "extent", by=["region"]).select(
        "region", "n", "slope", "intercept", "per_decade"
    )


def break_years(ice: DataFrame) -> DataFrame:
    """The year that best splits each region's yearly extent into two trends,
    for regions with at least ten complete years."""
    return trend_break(annual_complete(ice), "year", "extent", by=["region"]).select(
        "region", "n", F.col("split").alias("break_year"), (F.col("slope_before") * 10).alias("decade_before"),
        (F.col("slope_after") * 10).alias("decade_after"), F.col("error_one").alias("error_one_line"), F.col("error_two").alias("error_two_lines"),
    )


def navigation_windows(ice: DataFrame, open_below: float = OPEN_BELOW) -> DataFrame:
    """The longest run of open months in each year with an extent for all
    twelve (the earliest of equal ones), and how its length varies by region.

    A year's months are bits of one number, so a year is a single row from the
    first aggregation on.
    """
    bit = F.expr("shiftleft(1, month - 1)")
    years = ice.where("extent_mkm2 is not null").groupBy("region", "year").agg(
        F.bit_or(bit).alias("known"), F.coalesce(F.bit_or(F.when(F.col("extent_mkm2") < open_below, bit)), F.lit(0)).alias("open")
    ).where("known = 4095")

    def step(s, month):
        run = F.when(F.getbit(F.col("open").cast("long"), month - 1) == 1, s.run + 1).otherwise(0)
        longer = run > s.most
        return F.struct(run.alias("run"), F.when(longer, run).otherwise(s.most).alias("most"), F.when(longer, month).otherwise(s.end).alias("end"))

    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("most"), F.lit(0).alias("end"))
    found = years.withColumn("w", F.aggregate(F.sequence(F.lit(1), F.lit(12)), start, step))
    size, region = F.col("w.most"), Window.partitionBy("region")
    return found.select(
        "region", "year", F.bit_count("open").alias("open_months"), size.alias("window_months"),
        F.when(size > 0, F.col("w.end") - size + 1).alias("first_month"), F.when(size > 0, F.col("w.end")).alias("last_month"),
        F.min(size).over(region).alias("shortest"), F.max(size).over(region).alias("longest"), F.avg(size).over(region).alias("mean_months"),
    )


# ------------------------------------------------------------------ jobs

def ice_monthly_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean extent per region and calendar month over 1981..2010."""
    return monthly_baseline(_ice(spark, tables_dir))


def ice_monthly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored monthly extent against its region and month baseline."""
    ice = _ice(spark, tables_dir)
    rows = ice.select("region", "year", "month", F.col("extent_mkm2").cast("double").alias("extent"))
    base = monthly_baseline(ice)
    return seasonal_anomaly(rows, "extent", base, "anomaly", by=["region"]).select(
        "region", "year", "month", "extent", "anomaly"
    )


def ice_yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean extent and anomaly per region over the months present."""
    return _ice(spark, tables_dir).groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("extent_mkm2").cast("double")).alias("extent"),
        F.avg(F.col("anomaly_mkm2").cast("double")).alias("anomaly"),
    )


def ice_complete_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each region year has exactly twelve monthly rows."""
    c = period_counts(_ice(spark, tables_dir), by=["region"])
    return c.withColumn("complete", F.col("months") == 12)


def ice_annual_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means of complete years only."""
    return annual_complete(_ice(spark, tables_dir))


def ice_extent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of yearly extent per region, with the change per decade."""
    return extent_trend(_ice(spark, tables_dir))


def ice_break_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each region's ice trend broke, and the trends on both sides."""
    return break_years(_ice(spark, tables_dir))


def ice_trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted trend values at each observed complete year."""
    a = annual_complete(_ice(spark, tables_dir))
    return trend_values(a, "year", "extent", "fitted", by=["region"]).select("region", "year", "extent", "fitted")


def ice_trend_line_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend line at 50 evenly spaced years per region."""
    a = annual_complete(_ice(spark, tables_dir))
    return trend_grid(a, "year", "extent", 50, by=["region"]).select("region", "i", "x", "fitted")


def ice_seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean extent per month within three named periods, per region."""
    ice = _ice(spark, tables_dir).where(F.col("extent_mkm2").isNotNull())
    p = assign_periods(ice, SEASON_PERIODS)
    g = p.groupBy("region", "period", "month").agg(
        F.avg(F.col("extent_mkm2").cast("double")).alias("extent"), F.count(F.lit(1)).alias("n")
    )
    return g.select("region", "period", "month", month_name("month").alias("month_name"), "extent", "n")


def ice_decade_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored anomaly per region and decade."""
    ice = _ice(spark, tables_dir).where(F.col("anomaly_mkm2").isNotNull())
    decade = (F.col("year") - F.col("year") % 10).cast("int")
    return ice.groupBy("region", decade.alias("decade")).agg(
        F.avg(F.col("anomaly_mkm2").cast("double")).alias("anomaly"), F.count(F.lit(1)).alias("n")
    )


def ice_coverage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, first and last year and missing values per region."""
    c = coverage(_ice(spark, tables_dir), ["extent_mkm2", "anomaly_mkm2", "source"], by=["region"])
    return c.select(
        "region",
        "rows",
        "first_year",
        "last_year",
        F.col("missing_extent_mkm2").alias("missing_extent"),
        F.col("missing_anomaly_mkm2").alias("missing_anomaly"),
        "missing_source",
        "has_gaps",
    )


def ice_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count, mean, sample deviation, min, quartiles and max."""
    return describe(_ice(spark, tables_dir), MEASURES, by=["region"])


def ice_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ice_describe with approximate quartiles for very large inputs."""
    return describe(_ice(spark, tables_dir), MEASURES, by=["region"], approx_accuracy=10000)


def ice_september_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """September extent and stored anomaly per region and year."""
    return _ice(spark, tables_dir).where(F.col("month") == 9).select("region", "year", "extent_mkm2", "anomaly_mkm2")


def ice_series_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows per region in year and month order."""
    top = first_rows(_ice(spark, tables_dir), [F.col("year").asc(), F.col("month").asc()], 10, by=["region"])
    return top.select("region", F.col("rank").cast("int").alias("rank"), "year", "month", "extent_mkm2", "anomaly_mkm2")


def navigation_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's longest run of months with little ice per region."""
    return navigation_windows(_ice(spark, tables_dir))
