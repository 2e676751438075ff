"""The stream loaders end with the table of a batch load, also across a
restart and with reports arriving late."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from indexkit.sources.tables import ICE_EXTENT, ICE_LINES

NOW = datetime(2025, 1, 1)
T0 = datetime(2024, 1, 1)


def ice_files():
    """Three deliveries of two regions and two months; values are made up
    for the test, with overlapping years so later deliveries revise
    earlier ones."""
    files = {}
    for k, (delivery, years) in enumerate([("d1", range(1980, 1990)), ("d2", range(1985, 2000)), ("d3", range(1995, 2012))]):
        for region in ("R1", "R2"):
            for m in (1, 9):
                lines = ["# delivery note", "year, mo, extent"]
                lines += [f"{y}, {m}, {10 + ((y * 7 + m * 3 + k) % 40) / 10:.2f}" for y in years]
                lines += ["1990, 1, junk"]
                files[f"{delivery}/{region}/N_{m:02d}_extent_v4.0.csv"] = (lines, T0 + timedelta(days=k))
    return files


def land(spark, folder, rows, schema, stamp):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}_tmp{stamp}")
    src = f"{folder}_tmp{stamp}"
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            dst = os.path.join(folder, f"{stamp:04d}.parquet")
            os.link(os.path.join(src, f), dst)
            os.utime(dst, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_ice_batch_counts_once(spark, tmp_path):
    from indexkit.streaming.ice_stream import IceStreamState

    files = ice_files()
    target = spark.createDataFrame([], ICE_EXTENT.schema)
    rows = [(f, i + 1, line, ts) for f, (lines, ts) in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, ICE_LINES.schema)
    once = IceStreamState(spark, str(tmp_path / "a"), target, NOW)
    once.apply(lines, 0)
    replayed = IceStreamState(spark, str(tmp_path / "b"), target, NOW)
    replayed.apply(lines, 0)
    replayed.apply(lines, 0)
    assert sorted_rows(replayed.current_table()) == sorted_rows(once.current_table())
    assert sorted_rows(replayed.baseline.read()) == sorted_rows(once.baseline.read())


def test_a_batch_without_winners_does_not_count_yet(spark, tmp_path):
    from indexkit.streaming.ice_stream import IceStreamState

    rows = [(f, i + 1, line, ts) for f, (lines, ts) in ice_files().items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, ICE_LINES.schema)
    state = IceStreamState(spark, str(tmp_path), spark.createDataFrame([], ICE_EXTENT.schema), NOW)
    state.apply(lines, 0)
    before = sorted_rows(state.current_table())
    state.baseline.append(state.baseline.read(), 1)  # stopped here
    assert sorted_rows(state.current_table()) == before


def test_a_batch_without_a_baseline_does_not_count_yet(spark, tmp_path):
    from indexkit.streaming.ice_stream import IceStreamState

    rows = [(f, i + 1, line, ts) for f, (lines, ts) in ice_files().items() for i, line in enumerate(lines)]
    state = IceStreamState(spark, str(tmp_path), spark.createDataFrame([], ICE_EXTENT.schema), NOW)
    state.apply(spark.createDataFrame(rows, ICE_LINES.schema), 0)
    before = sorted_rows(state.current_table())
    state.winners.append(state.winners.read().withColumn("year", F.col("year") + 100), 1)  # stopped here
    assert sorted_rows(state.current_table()) == before
