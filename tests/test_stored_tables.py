"""Stored tables over several runs, exact means, exports and landed files.
All rows are made up for the tests."""

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from indexkit.plans.composite import ice_index_frame
from indexkit.sources.tables import ICE_EXTENT, read_csv, write_csv

NOW = datetime(2025, 1, 1)


def ice(spark, rows):
    return spark.createDataFrame([(y, m, r, Decimal(x), None, None, NOW) for y, m, r, x in rows], ICE_EXTENT.schema)


def test_constant_extent_is_neutral(spark):
    rows = [(2014 + y, m, "A", "11.7123") for y in range(5) for m in range(1, 8 + y)]
    found = ice_index_frame(ice(spark, rows), spark.createDataFrame([("A",)], "corridor string")).where("year between 2014 and 2018").collect()
    assert {r.ice_index for r in found} == {0.5}


def test_export_keeps_every_text(spark, tmp_tables):
    texts = [" a ", "", None, 'say "hi"', "back\\slash\\", "a,b", "\t", "ледовая"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert dict(map(tuple, read_csv(spark, write_csv(df, tmp_tables), df.schema).collect())) == dict(enumerate(texts))


def test_exports_are_small_files(spark, tmp_tables, monkeypatch):
    monkeypatch.setattr("indexkit.sources.tables.PART_ROWS", 1000)
    df = spark.range(0, 5000, 1, 1).selectExpr("id", "'the same source in every row' AS source")
    out = write_csv(df, tmp_tables)
    sizes = [os.path.getsize(f"{out}/{f}") for f in os.listdir(out) if f.startswith("part-")]
    assert len(sizes) == 5 and sum(sizes) < 5000 * 10
    assert read_csv(spark, out, df.schema).exceptAll(df).isEmpty()
