import json
import random
from collections import Counter
from collections.abc import Mapping

import pytest
from pyspark.sql import functions as F

from indexkit.llm.mixing import WEIGHTS, budgets, mix, mix_documents


def plain_share_out(budget: float, parts: Mapping[object, tuple[float, float]]) -> dict[object, float]:
    """Split a budget by weight among parts of (weight, capacity); what a full
    part leaves goes to the others by weight. Parts of weight 0 get what all
    others leave, by capacity."""
    out, left, rest = {}, budget, dict(parts)
    while rest:
        if not any(w for w, _ in rest.values()):
            rest = {k: (c, c) for k, (_, c) in rest.items()}
        total = sum(w for w, _ in rest.values())
        full = {k: c for k, (w, c) in rest.items() if c <= (left * w / total if total else 0.0)}
        if not full:
            return out | {k: left * w / total if total else 0.0 for k, (w, _) in rest.items()}
        out |= full
        left = max(0.0, left - sum(full.values()))
        rest = {k: v for k, v in rest.items() if k not in full}
    return out


def plain_budgets(supply: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float, epochs: int) -> dict[tuple, float]:
    """Tokens to take from each leaf (a path from the root).

    ``weights`` names nodes by their path. Children that it does not name
    weigh as much as they hold, relative to their siblings, and share what the
    named ones leave of a total of one. If these leave nothing, the unnamed ones
    get the part of the budget that they hold of all tokens.
    """
    out: dict[tuple, float] = {}

    def hand_down(path: tuple, amount: float, leaves: dict[tuple, float]) -> None:
        if path in leaves:
            out[path] = amount
            return
        children: dict[tuple, dict[tuple, float]] = {}
        for leaf, tokens in leaves.items():
            children.setdefault(leaf[: len(path) + 1], {})[leaf] = tokens
        holds = {c: sum(x.values()) for c, x in children.items()}
        named = sum(weights[c] for c in children if c in weights)
        unnamed = sum(h for c, h in holds.items() if c not in weights) or 1.0
        free = 1.0 - named
        if free < 1e-9:  # the named weights, summed in floating point, are all
            free = named * unnamed / (sum(h for c, h in holds.items() if c in weights) or 1.0)
        parts = {c: (weights.get(c, free * h / unnamed), h * epochs) for c, h in holds.items()}
        for child, part in plain_share_out(amount, parts).items():
            hand_down(child, part, children[child])

    if supply:
        hand_down((), min(budget, epochs * sum(supply.values())), dict(supply))
    return out


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "x"): 1000.0}
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    assert plain_budgets(supply, weights, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    assert plain_budgets(supply, weights, 400, 3)["a", "x"] == 30
    short = plain_budgets({("a", "x"): 10.0, ("b", "x"): 1000.0}, weights, 400, 1)
    assert short == {("a", "x"): 10, ("b", "x"): 390}
    assert plain_budgets({}, {}, 5, 1) == {}


def test_share_out_keeps_the_total():
    assert plain_share_out(90, {"a": (1, 100), "b": (1, 10), "c": (1, 100)}) == {"a": 40, "b": 10, "c": 40}
    assert plain_share_out(10, {"a": (0, 5), "b": (1, 100)}) == {"a": 0, "b": 10}
    assert plain_share_out(40, {"a": (0, 20), "b": (1, 10), "c": (0, 40)}) == {"a": 10, "b": 10, "c": 20}


def test_languages_without_a_weight_keep_their_part(spark):
    langs = ["en", "de", "fr", "es", "it", None]
    supply = {("short", lang, "web"): 1000.0 for lang in langs}
    part = plain_budgets(supply, WEIGHTS, 1200, 1)
    assert sum(part.values()) == pytest.approx(1200)
    assert part["short", "it", "web"] == part["short", None, "web"] == pytest.approx(200)
    assert plain_budgets(supply, WEIGHTS, 6000, 1) == pytest.approx(supply)
    docs = spark.createDataFrame([(i, f"text {i}", langs[i % 6], "web") for i in range(600)], "doc_id long, text string, lang string, source string")
    assert mix_documents(docs, 1.0, 1).count() == 600
    some = Counter(r.doc.lang for r in mix_documents(docs, 0.2, 1).collect())
    assert abs(some["it"] - 20) <= 1 and abs(some[None] - 20) <= 1


def test_documents_fill_their_budgets(spark, scratch):
    rows = [(i, "hot" if i % 3 else None if i % 2 else "rare", 1 + i % 7, "x") for i in range(6000)] + [(7, "hot", 0, "x"), (8, "hot", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, times string").repartition(5)
    chosen = lambda seed: mix(docs, [F.lit("d"), F.col("source")], F.col("size"), {("d", "rare"): 0.6}, 0.8, scratch, 2, seed).collect()
    found = chosen(1)
    total = sum(r[2] or 0 for r in rows)
    took = Counter()
    for r in found:
        took[r.doc.source] += r.tokens * r.times
    held = Counter()
    for r in rows:
        held[r[1]] += r[2] or 0
    expected = plain_budgets({("d", k): float(v) for k, v in held.items()}, {("d", "rare"): 0.6}, 0.8 * total, 2)
    assert all(abs(took[k] - expected["d", k]) <= 7 for k in held)
    assert expected["d", "rare"] == 2 * held["rare"]
    assert sorted(found) == sorted(chosen(1)) and {r.doc.doc_id for r in found} != {r.doc.doc_id for r in chosen(2)}


def spark_budgets(spark, supply, weights, fraction, epochs):
    levels = len(next(iter(supply)))
    columns = [f"level{i}" for i in range(levels)]
    leaves = spark.createDataFrame([(*p, int(n)) for p, n in supply.items()], ", ".join(f"{c} string" for c in columns) + ", tokens long")
    return {tuple(json.loads(r.node).get(c) for c in columns): r.share for r in budgets(leaves, weights, fraction, epochs).collect()}


def test_same_budgets_as_a_plain_recursion(spark):
    rng = random.Random(3)
    for fraction, epochs in ((0.05, 1), (0.7, 1), (1.0, 3), (2.5, 2), (9.0, 2)):
        supply = {(a, b, f"s{i}"): float(rng.choice([1, 10, 500, 9000])) for a in ("x", "y", None) for b in ("en", "de", "it", None) for i in range(rng.randint(1, 5))}
        weights = {("x",): 0.7, ("y",): 0.3, ("x", "en"): 0.5, ("x", "de"): 0.0, ("y", "en"): 1.0, ("y", "en", "s0"): 0.9, ("gone",): 0.2}
        want = plain_budgets(supply, weights, fraction * sum(supply.values()), epochs)
        assert spark_budgets(spark, supply, weights, fraction, epochs) == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_empty_table_and_very_many_leaves(spark, scratch):
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), (1 + F.col("id") % 3).alias("size"))
    assert mix(docs.limit(0), [F.lit("d")], F.col("size"), {}, 1.0, scratch).collect() == []
    assert mix(docs, [F.col("doc_id")], F.col("size"), {}, 1.0, scratch).agg(F.sum("times")).first()[0] == 120_000
    share = {(str(i),): 1.0 + i % 3 for i in range(120_000)}
    want = plain_budgets(share, {("5",): 0.00001}, 0.5 * sum(share.values()), 1)
    assert spark_budgets(spark, share, {("5",): 0.00001}, 0.5, 1) == pytest.approx(want)
