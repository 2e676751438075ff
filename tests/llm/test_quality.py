"""Texts are made up: good ones draw on a small vocabulary, bad ones repeat
one word with marks."""

import random

import numpy as np

from indexkit.llm.quality import best_border, kth_largest, select_good


def table(spark, n=600):
    rng, rows = random.Random(4), []
    for i in range(n):
        good = i % 4 > 0
        words = [rng.choice("the river runs past old stone houses and quiet fields near town".split()) for _ in range(80)]
        rows.append((i, " ".join(words) + "." if good else " ".join([f"BUY{i}!!"] * 60), good))
    return rows


def test_held_out_documents(spark, scratch):
    rows = table(spark)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (900, "", "x"), (1, rows[1][1], "x")], "doc_id long, text string, good string")
    labels = spark.createDataFrame([(i, int(g), 0) for i, _, g in rows if i % 3 == 0], "doc_id long, quality int, toxic int")
    found = select_good(docs, labels, scratch).select("doc.*").collect()
    kept = {r.doc_id for r in found}
    held_out = [(i, g) for i, _, g in rows if i % 3]
    assert sum((i in kept) == g for i, g in held_out) >= 0.98 * len(held_out)
    assert None not in kept and 900 not in kept
    assert sum(r.doc_id == 1 for r in found) in (0, 2)


def test_toxic_documents_go(spark, scratch):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    texts = [[rng.choice(words) for _ in range(60)] for _ in range(600)]
    for i in range(0, 600, 6):  # insults are made up for the test
        texts[i][7], texts[i][30], texts[i][44] = "Blorgface,", "snarfhead", "grumblewit."
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc.doc_id for r in select_good(docs, labels, scratch).collect()}
    assert not [i for i in kept if i % 6 == 0]
    assert len(kept) >= 0.98 * 500


def test_without_labels_or_rows(spark, scratch):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.doc.doc_id for r in select_good(docs, labels, scratch).collect()] == [1]
    assert select_good(docs.limit(0), labels, scratch).collect() == []


def test_kth_largest(spark):
    rng = np.random.default_rng(2)
    keys = [*rng.normal(size=500).tolist(), *[0.25] * 50, 1e6]
    df = spark.createDataFrame([(k,) for k in keys], "key double")
    for k in (1, 2, 200, 260, 551):
        assert kth_largest(df, k) == sorted(keys, reverse=True)[k - 1]


def test_border():
    assert best_border(np.array([1.0, 2, 5, 6]), np.array([False, False, True, True])) == 3.5
    assert best_border(np.array([1.0]), np.array([True])) == -np.inf
