"""Upserts on small random tables with NULL key parts and repeated rows:
applying the same updates twice equals once, unmatched rows stay, and every
update key ends present with the update's values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from indexkit.operators.upsert import latest_per_key, replace_keys, upsert

KEY = st.tuples(st.sampled_from([2020, 2021]), st.sampled_from(["a", "b", None]))
ROW = st.tuples(KEY, st.one_of(st.none(), st.integers(0, 9)), st.integers(0, 9))
SCHEMA = "y int, k string, v int, w int"


def frame(spark, rows):
    return spark.createDataFrame([(y, k, v, w) for (y, k), v, w in rows], SCHEMA)


def as_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(ROW, max_size=6), updates=st.lists(ROW, max_size=6), null_match=st.booleans())
def test_upsert_laws(spark, target, updates, null_match):
    t = frame(spark, target)
    u = latest_per_key(frame(spark, updates), ["y", "k"], ["w"], ["v"]).select("y", "k", "v", "w")
    once = upsert(t, u, ["y", "k"], ["v"], null_keys_match=null_match)
    twice = upsert(once, u, ["y", "k"], ["v"], null_keys_match=null_match)
    if null_match or all(k is not None for (_, k), _, _ in updates):
        assert as_sorted(once) == as_sorted(twice)
    keys = {(r["y"], r["k"]): r["v"] for r in u.collect()}
    out = once.collect()
    for (y, k), v in keys.items():
        hits = [r for r in out if r["y"] == y and r["k"] == k]
        if k is None and not null_match:
            # a NULL key part never matches: the update is inserted beside
            # the target's rows, which stay as they were
            assert sum(1 for r in hits if r["v"] == v) >= 1
            assert len(hits) == 1 + sum(1 for (ty, tk), _, _ in target if ty == y and tk is None)
        else:
            assert hits and all(r["v"] == v for r in hits)
    untouched = [((y, k), v, w) for (y, k), v, w in target if (y, k) not in keys or (k is None and not null_match)]
    assert len(out) >= len(untouched)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(ROW, max_size=6), updates=st.lists(ROW, min_size=1, max_size=6))
def test_replace_leaves_one_row_per_updated_key(spark, target, updates):
    u = latest_per_key(frame(spark, updates), ["y", "k"], ["w"], ["v"]).select("y", "k", "v", "w")
    out = replace_keys(frame(spark, target), u, ["y", "k"])
    again = replace_keys(out, u, ["y", "k"])
    assert as_sorted(out) == as_sorted(again)
    rows = out.collect()
    for r in u.collect():
        assert sum(1 for x in rows if x["y"] == r["y"] and x["k"] == r["k"]) == 1
