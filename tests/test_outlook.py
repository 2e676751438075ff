"""Forecasts, trend breaks and other weights, with expected rows written by
hand. All rows are made up for the tests."""

import pytest

from indexkit.operators.forecast import forecast


def test_forecast_uses_the_method_with_the_smallest_past_error(spark):
    series = {
        "flat": [5, 5, 5, 5, 5],  # all methods are right: the first is taken
        "line": [0, 2, 4, 6, 8],  # a zero rules growth out
        "double": [1, 2, 4, 8, 16],
        "falling": [9, 6, 3, 0, None],  # the line stays at zero
        "short": [1, 2, 3, None, None],
        None: [3, 3, 3, 3, 3],
    }
    rows = [(k, 2020 + i, None if v is None else float(v)) for k, s in series.items() for i, v in enumerate(s)]
    df = spark.createDataFrame([*rows, ("late", 2030, 1.0)], "name string, year int, v double")
    found = {(r.name, r.year): (r.method, r.mean_error, r.forecast) for r in forecast(df, "year", "v", 2026, by=["name"]).collect()}
    assert found == {
        ("flat", 2025): ("last", 0.0, 5.0), ("flat", 2026): ("last", 0.0, 5.0), (None, 2025): ("last", 0.0, 3.0), (None, 2026): ("last", 0.0, 3.0),
        ("line", 2025): ("linear", 0.0, pytest.approx(10)), ("line", 2026): ("linear", 0.0, pytest.approx(12)),
        ("double", 2025): ("growth", pytest.approx(0), pytest.approx(32)), ("double", 2026): ("growth", pytest.approx(0), pytest.approx(64)),
        **{("falling", y): ("linear", pytest.approx(0), pytest.approx(0)) for y in (2024, 2025, 2026)},
    }
