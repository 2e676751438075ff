"""Yearly forecasts by the method that would have served an entity best."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Errors this close count as equal; the method named first is then used.
TIE = 1e-9


def methods(x: Column) -> dict[str, Column]:
    """Forecasts at ``x`` from the struct ``known``, in the order that settles
    ties: the latest value, a straight line (never below 0), and steady growth
    from the first value to the latest (only for positive series)."""
    k = lambda c: F.col(f"known.{c}")
    span = F.try_divide(x - k("latest_x"), k("latest_x") - k("first_x"))
    return {
        "last": k("latest"),
        "linear": F.greatest(F.lit(0.0), k("mean") + k("slope") * (x - k("mean_x"))),
        "growth": F.when(F.col("positive"), k("latest") * F.pow(F.try_divide(k("latest"), k("first")), span)),
    }


def forecast(df: DataFrame, x: str, y: str, upto: int, *, by: Sequence[str], least: int = 3) -> DataFrame:
    """Forecast ``y`` (a double) for each ``x`` after an entity's last, up to
    ``upto``.

    Every point with at least ``least`` earlier ones is first forecast from
    these alone, by each method. The method with the smallest mean absolute
    error is the entity's. Entities with too few points for that are absent, as
    are those whose last point is at ``upto`` or later. Points are unique in
    ``x``, at period grain.

    Columns: by, x, method, mean_error, forecast.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    entity = Window.partitionBy(*by)
    earlier = entity.orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ends = pts.groupBy(*by).agg(F.max(x).alias("end")).where(F.col("end") < upto)
    wanted = ends.select(*by, F.explode(F.sequence(F.col("end") + 1, F.lit(upto))).alias("x"), F.lit(None).cast("double").alias("y"))
    series = pts.select(*by, F.col(x).alias("x"), F.col(y).alias("y")).unionByName(wanted)
    at = lambda f, c: f(F.when(F.col("y").isNotNull(), F.col(c)), ignorenulls=True).over(earlier)
    known = F.struct(
        F.count("y").over(earlier).alias("n"), at(F.first, "y").alias("first"), at(F.last, "y").alias("latest"),
        at(F.first, "x").alias("first_x"), at(F.last, "x").alias("latest_x"),
        F.regr_avgy("y", "x").over(earlier).alias("mean"), F.regr_avgx("y", "x").over(earlier).alias("mean_x"), F.regr_slope("y", "x").over(earlier).alias("slope"),
    )
    tried = series.select(*by, "x", "y", known.alias("known"), (F.min("y").over(entity) > 0).alias("positive")).where(F.col("known.n") >= least)
    forecasts = methods(F.col("x"))
    names = list(forecasts)
    tried = tried.select(*by, "x", "y", *[f.alias(m) for m, f in forecasts.items()])
    errors = tried.select("*", *[F.avg(F.abs(F.col(m) - F.col("y"))).over(entity).alias(f"{m}_error") for m in names])
    smallest = F.least(*[f"{m}_error" for m in names])
    choice = F.coalesce(*[
        F.when(F.col(f"{m}_error") <= smallest + TIE, F.struct(F.lit(m).alias("method"), F.col(f"{m}_error").alias("mean_error"), F.col(m).alias("forecast"))) for m in names
    ])
    return errors.where("y is null").select(*by, F.col("x").alias(x), choice.alias("c")).where("c is not null").select(*by, x, "c.*")
