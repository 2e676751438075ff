"""Plan properties: built-in expressions only, filters and column pruning at
the scan, and each input read a bounded number of times."""

from __future__ import annotations

import re

import pytest

from indexkit.plans import composite, ice
from indexkit.plans.common import Tables
from indexkit.plans.composite import scores_from_tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark):
    plan = plan_text(ice.ice_september_series(spark, f"{data_dir()}/sf0.01"))
    assert "EqualTo(month,9)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "source" not in schema and "loaded_at" not in schema


def test_window_filter_reaches_the_scan(spark):
    plan = plan_text(composite.ice_index(spark, f"{data_dir()}/sf0.01"))
    assert "GreaterThanOrEqual(year,2014)" in plan and "LessThanOrEqual(year,2024)" in plan


def test_score_reads_each_input_a_few_times(spark):
    plan = plan_text(scores_from_tables(Tables(spark, f"{data_dir()}/sf0.01")))
    # the corridor list reads three tables; each sub-index reads its table once
    assert len(re.findall(r"FileScan parquet", plan)) <= 7


def test_top_k_limits_before_the_shuffle(spark):
    plan = plan_text(ice.ice_series_preview(spark, f"{data_dir()}/sf0.01"))
    assert "WindowGroupLimit" in plan
