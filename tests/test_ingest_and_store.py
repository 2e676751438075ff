"""The dirty-file case, reading landed text files, upserts and stored
metrics."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from indexkit.sources.tables import CORRIDOR_METRICS, ICE_LINES, conform, write_version

T0 = datetime(2024, 1, 1)
NOW = datetime(2025, 1, 1)

# Invented monthly files with comments, blanks, sentinels, junk and a short
# and a long row; file 02 has renamed, reordered headers, file 03 lacks an
# extent column and file 04 is empty.
FILE_01 = [
    "# note",
    "",
    "year, mo, source_dataset, region, extent, area",
    "1981, 1, A, N, 14.0, 12.0",
    "2010.9, 7, A, N, 13.0",
    "2020, 1, A, N, 12.5, 11.0",
    "1988, 1, A, N, -9999, -9999",
    "1990, 1, A, N, 25, 1",
    "1991, 1, A, N, 0, 1",
    "1992, 1, A, N, oops, 1",
    "1993, 1, A, N, 14.2, 1, extra",
    "19?9, 1, A, N, 12.0, 1",
]
FILES = {
    "d1/R1/N_01_extent_v4.0.csv": FILE_01,
    "d1/R1/N_02_extent_v4.0.csv": ["Ice-Extent, Obs Year", "15.0, 2020"],
    "d1/R1/N_03_extent_v4.0.csv": ["year, area", "2020, 9.0"],
    "d1/R1/N_04_extent_v4.0.csv": ["", "  "],
    "d1/R1/N_04_extent_v4.0.csv.bak": ["year, extent", "2020, 9.0"],
}


def line_rows(spark, files=FILES, modified=T0):
    rows = [(f, i + 1, line, modified) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ICE_LINES.schema)


def test_replayed_version_is_reused(spark, tmp_path):
    from indexkit.sources.tables import committed_versions

    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "a int")
    first = write_version(df, path, "000000000001")
    assert write_version(spark.createDataFrame([(2,)], "a int"), path, "000000000001") == first
    # a half-written folder of a version is left alone; the rows go beside it
    os.makedirs(f"{path}/version=000000000002")
    second = write_version(df, path, "000000000002")
    assert second.startswith(f"{path}/version=000000000002-")
    assert committed_versions(spark, path) == ["version=000000000001", second.rsplit("/", 1)[1]]
    assert os.path.isdir(f"{path}/version=000000000002")


def test_conform_fills_defaults_and_rounds(spark):
    df = spark.createDataFrame([("C1", 2020, 0.12345, None)], "corridor string, year int, ice_index double, score double")
    r = conform(df, CORRIDOR_METRICS, NOW).collect()[0]
    assert r["ice_index"] == Decimal("0.1235") and r["score"] is None
    assert (r["w_ice"], r["w_trade"], r["w_route"], r["w_geo"]) == (Decimal("0.300"), Decimal("0.250"), Decimal("0.250"), Decimal("0.200"))
    assert r["calculated_at"] == NOW and r["month"] is None
