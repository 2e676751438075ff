"""Golden values: the yearly cargo series, sanction counts and route pairs
of the original single-corridor study, scored with no ice rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from indexkit.plans.composite import composite_scores, geo_risk_frame, trade_index_frame
from indexkit.sources.tables import ICE_EXTENT, ROUTE_ECONOMICS, SANCTION_COUNTS, SHIPPING_STATS

VOLUMES = [3.930, 3.982, 5.392, 7.200, 12.700, 31.530, 32.010, 34.850, 34.340, 36.254, 37.920]
PACKAGES = [1, 1, 1, 1, 1, 1, 1, 1, 9, 11, 14]
YEARS = list(range(2014, 2025))
TRADE = [0.2199, 0.2205, 0.2381, 0.2621, 0.3439, 0.6652, 0.6727, 0.7153, 0.7079, 0.7351, 0.7574]
GEO = [1, 1, 1, 1, 1, 1, 1, 1, 0.3846, 0.2308, 0.0]
SCORE_NO_ICE = [0.5536, 0.5538, 0.5582, 0.5642, 0.5846, 0.6650, 0.6668, 0.6775, 0.5526, 0.5286, 0.4880]
GROWTH = [None, 1.3232, 35.4093, 33.5312, 76.3889, 148.2677, 1.5224, 8.8722, -1.4634, 5.5737, 4.5954]
# origin, destination, baseline route, candidate nm, baseline nm, candidate days, baseline days
PAIRS = [
    ("Rotterdam", "Shanghai", "Suez", 7935, 20215, "23.6", "60.2"),
    ("Rotterdam", "Singapore", "Suez", 10000, 20915, "29.8", "62.2"),
    ("Hamburg", "Yokohama", "Suez", 7113, 12106, "21.2", "36.0"),
    ("Saint Petersburg", "Vladivostok", "Suez", 7816, 13274, "23.3", "39.5"),
    ("Oslo", "Busan", "Suez", 7344, 11935, "21.9", "35.5"),
    ("Sydney", "Murmansk", "Direct", 9408, 14280, "28.0", "42.5"),
    ("London", "Shenzhen", "Suez", 8766, 13055, "26.1", "38.9"),
    ("Dongguan", "Bordeaux", "Suez", 9374, 12724, "27.9", "37.9"),
    ("Guangao", "Lisboa", "Suez", 9488, 12144, "28.2", "36.1"),
    ("Wellington", "Stockholm", "Direct", 11496, 14693, "34.2", "43.7"),
    ("Ohshima", "Monaco", "Suez", 9207, 10002, "27.4", "29.8"),
    ("Los Angeles", "London", "Atlantic", 8497, 7749, "25.3", "23.1"),
]
SAVINGS = [60.7, 52.2, 41.2, 41.1, 38.5, 34.1, 32.9, 26.3, 21.9, 21.8, 7.9, -9.7]
LOADED = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def inputs(spark):
    from decimal import Decimal

    ship = spark.createDataFrame(
        [(y, "total", Decimal(f"{v:.3f}"), None, "NSR", None, LOADED) for y, v in zip(YEARS, VOLUMES)], SHIPPING_STATS.schema
    )
    counts = spark.createDataFrame(list(zip(YEARS, PACKAGES)), SANCTION_COUNTS.schema)
    rows = []
    for i, (o, d, base, cn, bn, cd, bd) in enumerate(PAIRS):
        rows.append((2 * i, 2024, "NSR", o, d, cn, None, Decimal(cd), None, "NSR", LOADED))
        rows.append((2 * i + 1, 2024, base, o, d, bn, None, Decimal(bd), None, "NSR", LOADED))
    routes = spark.createDataFrame(rows, ROUTE_ECONOMICS.schema)
    ice = spark.createDataFrame([], ICE_EXTENT.schema)
    return ice, ship, routes, counts


def by_year(df, col):
    return {r["year"]: r[col] for r in df.collect()}


def test_trade_index(spark, inputs):
    ice, ship, routes, counts = inputs
    ents = spark.createDataFrame([("NSR",)], "corridor string")
    got = by_year(trade_index_frame(ship, ents), "trade_index")
    assert [round(got[y], 4) for y in YEARS] == TRADE


def test_geo_risk(inputs):
    got = by_year(geo_risk_frame(inputs[3]), "geo_risk")
    assert [round(got[y], 4) for y in YEARS] == GEO


def test_score_without_ice(inputs):
    got = by_year(composite_scores(*inputs), "score")
    assert [round(got[y], 4) for y in YEARS] == SCORE_NO_ICE
    ice = by_year(composite_scores(*inputs), "ice_index")
    assert set(ice.values()) == {0.5}
