"""Periodic series: spines, seasonal baselines, complete periods, growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from indexkit.functions.numeric import exact_mean


def period_spine(entities: DataFrame, first: int, last: int, period: str = "year") -> DataFrame:
    """Every entity row repeated for each period ``first..last`` inclusive."""
    return entities.withColumn(period, F.explode(F.sequence(F.lit(first), F.lit(last))))


def seasonal_baseline(
    df: DataFrame,
    value: str,
    *,
    season: str = "month",
    period: str = "year",
    base_years: tuple[int, int] = (1981, 2010),
    by: Sequence[str] = (),
) -> DataFrame:
    """Mean and count of non-NULL ``value`` per entity and season over the
    base years (both ends included). Groups without a value are absent."""
    lo, hi = base_years
    return (
        df.where(F.col(period).between(lo, hi) & F.col(value).isNotNull())
        .groupBy(*by, season)
        .agg(F.avg(F.col(value).cast("double")).alias("baseline"), F.count(value).alias("n"))
    )


def seasonal_anomaly(
    df: DataFrame,
    value: str,
    baseline: DataFrame,
    out: str = "anomaly",
    *,
    season: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """``value - baseline`` of the row's entity and season; NULL without a
    baseline. ``baseline`` is a seasonal_baseline result."""
    b = baseline.select(*by, season, F.col("baseline").alias("_baseline"))
    j = df.join(b, [*by, season], "left")
    return j.withColumn(out, F.col(value).cast("double") - F.col("_baseline")).drop("_baseline")


def period_counts(df: DataFrame, *, period: str = "year", season: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Rows with a non-NULL season per entity and period, as ``months``."""
    return df.groupBy(*by, period).agg(F.count(season).alias("months"))


def complete_period_means(
    df: DataFrame,
    values: Sequence[str],
    *,
    n: int = 12,
    period: str = "year",
    season: str = "month",
    by: Sequence[str] = (),
    complete_only: bool = True,
) -> DataFrame:
    """Mean of each value per entity and period, with the season count.

    ``complete_only`` keeps periods with exactly ``n`` rows of non-NULL
    season (rows, not distinct seasons). One aggregate does both, so the
    input is read once.
    """
    agg = df.groupBy(*by, period).agg(
        F.count(season).alias("months"),
        *[(exact_mean(v) if isinstance(df.schema[v].dataType, DecimalType) else F.avg(F.col(v).cast("double"))).alias(v) for v in values],
    )
    return agg.where(F.col("months") == n) if complete_only else agg


def assign_periods(df: DataFrame, periods: Sequence[tuple[str, int, int]], *, year: str = "year", out: str = "period") -> DataFrame:
    """Label rows with each named inclusive year range that contains them.

    A row outside every range drops; overlapping ranges repeat a row. The
    ranges are a literal array, so this is a generator, not a join.
    """
    arr = F.array(*[F.struct(F.lit(lbl).alias("l"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for lbl, lo, hi in periods])
    y = F.col(year)
    matches = F.filter(arr, lambda p: (y >= p["lo"]) & (y <= p["hi"]))
    return df.withColumn(out, F.explode(F.transform(matches, lambda p: p["l"])))


def constant_periods(df: DataFrame, value: str, *, year: str = "year") -> DataFrame:
    """Stretches of rows in year order over which ``value`` stays the same:
    first_year, last_year and the value. For small tables of yearly facts."""
    w = Window.partitionBy().orderBy(year)
    changed = (~F.col(value).eqNullSafe(F.lag(value).over(w)) | F.lag(year).over(w).isNull()).cast("int")
    numbered = df.withColumn("_changed", changed).withColumn("_no", F.sum("_changed").over(w))
    return numbered.groupBy("_no").agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"), F.first(value).alias(value)).drop("_no")


def join_periods(df: DataFrame, periods: DataFrame, *, year: str = "year") -> DataFrame:
    """Each row with every period (first_year to last_year, both included) that
    holds its year. Periods are listed year by year first, so this is an
    ordinary join on the year, not a comparison of all rows with all periods."""
    years = periods.withColumn(year, F.explode(F.sequence("first_year", "last_year")))
    return df.join(years, year)


def pct_change(df: DataFrame, value: str, out: str, *, period: str = "year", by: Sequence[str] = ()) -> DataFrame:
    """Percent change from the previous row in period order, across gaps.

    NULL for the first row, or when either value is NULL or the previous one
    is zero. Meant for period-grain frames.
    """
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(period)
    prev = F.lag(F.col(value).cast("double")).over(w)
    cur = F.col(value).cast("double")
    return df.withColumn(out, F.try_divide(cur - prev, prev) * F.lit(100.0))


def endpoints(df: DataFrame, value: str, *, period: str = "year", by: Sequence[str] = ()) -> DataFrame:
    """First and last period with their value (possibly NULL), per entity."""
    return df.groupBy(*by).agg(
        F.min(F.struct(F.col(period).alias("p"), F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(F.col(period).alias("p"), F.col(value).alias("v"))).alias("_last"),
    ).select(
        *by,
        F.col("_first.p").alias(f"first_{period}"),
        F.col("_first.v").alias(f"first_{value}"),
        F.col("_last.p").alias(f"last_{period}"),
        F.col("_last.v").alias(f"last_{value}"),
    )


def cagr(first_value: Column, last_value: Column, first_period: Column, last_period: Column) -> Column:
    """``((last / first)^(1 / span) - 1) * 100`` with span in periods.

    NULL when a value is NULL, the first is not positive or the span is 0;
    a result that is not a number is NULL too.
    """
    span = (last_period - first_period).cast("double")
    ratio = F.try_divide(last_value.cast("double"), first_value.cast("double"))
    growth = (F.pow(ratio, F.try_divide(F.lit(1.0), span)) - 1.0) * 100.0
    ok = (first_value > 0) & (span != 0) & last_value.isNotNull()
    return F.when(ok, F.nanvl(growth, F.lit(None).cast("double")))


def first_rows(df: DataFrame, order: Sequence[Column], k: int, *, by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per entity in ``order``, numbered 1..k.

    Spark keeps the top ``k`` per group in each task before the shuffle, so a
    very large group sends at most ``k`` rows per task.
    """
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
