"""Constants and table access shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.sources.tables import read_table

# Years scored by the composite index, both ends included.
WINDOW = (2014, 2024)
# Base years of the seasonal extent baseline, both ends included.
BASE_YEARS = (1981, 2010)
# Route code of the candidate route; every other code is an alternative.
CANDIDATE = "NSR"
# Cargo type holding the all-cargo figure.
TOTAL_CARGO = "total"
# Named year ranges for the seasonal profile (labels use an en dash).
SEASON_PERIODS = [("1979–1999", 1979, 1999), ("2000–2011", 2000, 2011), ("2012–2024", 2012, 2024)]
# Columns that identify comparable route rows.
ROUTE_GROUP = ["corridor", "origin_port", "dest_port"]


@dataclass
class Tables:
    """The input tables of one folder, read lazily with declared schemas."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def total_volume(shipping_stats: DataFrame) -> DataFrame:
    """The all-cargo series per corridor: corridor, year, volume (double),
    volume_mt, vessel_count.

    cargo_type must be exactly 'total'; case and spaces matter. The stored
    table declares (year, cargo_type, route) unique, but an older load may
    have left repeats; one row per corridor and year is kept, the latest
    loaded (then the greater volume and vessel count), computed as
    a partial aggregate before the shuffle.
    """
    rows = shipping_stats.where((F.col("cargo_type") == TOTAL_CARGO) & F.col("route").isNotNull())
    best = F.max(F.struct("loaded_at", "volume_mt", "vessel_count")).alias("_w")
    one = rows.groupBy(F.col("route").alias("corridor"), "year").agg(best)
    return one.select(
        "corridor",
        "year",
        F.col("_w.volume_mt").cast("double").alias("volume"),
        F.col("_w.volume_mt").alias("volume_mt"),
        F.col("_w.vessel_count").alias("vessel_count"),
    )
