import numpy as np
import pytest

from indexkit.llm import vector_dedup
from indexkit.llm.vector_dedup import near_duplicates
from indexkit.llm.vector_search import Curves, first_copies, hilbert_keys, in_blocks, nearest
from indexkit.llm.vectors import sample


@pytest.fixture(scope="module")
def rows():
    """Random vectors with near and exact copies, ties, and unusable ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 16))
    near = np.repeat(base[:20], 12, axis=0) + rng.normal(size=(240, 16)) * 0.08
    exact = np.repeat(base[20:23], 30, axis=0)
    good = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(np.concatenate([base, near, exact]))]
    nan, inf = float("nan"), float("inf")
    return good, [(1000, None), (1001, [0.0] * 16), (1002, [nan] * 16), (1003, [inf] + [1.0] * 15), (1004, [None] + [1.0] * 15), (1005, [1.0]), (1006, [])]


def cosines(good):
    v = np.array([r[1] for r in good], np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return v @ v.T


def test_near_duplicates(spark, rows, scratch):
    good, bad = rows
    df = spark.createDataFrame([(*r, "x") for r in good + bad], "vec_id long, embedding array<float>, cell string").repartition(4)
    found = {r.vec_id: r for r in near_duplicates(df, scratch, centroids=8).collect()}
    assert len(found) == len(good) + len(bad)
    near = cosines(good) >= 0.95
    true = near.sum(1) - 1
    got = np.array([found[i].n_links for i, _ in good])
    assert (got <= true).all() and got.sum() >= 0.98 * true.sum()
    for i, _ in good:
        assert near[i].any() and found[i].component_id <= i and found[i].kept == (found[i].component_id == i)
    assert all(found[i].component_id == 20 + (i - 640) // 30 for i in range(640, 730))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in bad)


def test_many_visitors_of_a_small_cell_are_split(spark):
    rows = [(i, 0, True) for i in range(5)] + [(i, 0, False) for i in range(2000)]
    placed = spark.createDataFrame(rows, "id long, cell long, member boolean")
    blocks = vector_dedup.in_blocks(placed, 100).toPandas()
    asked = blocks[~blocks.member]
    assert len(asked) == 2000 and asked.groupby(["members", "visitors"]).size().max() <= 150
    assert len(blocks[blocks.member]) == 5 * 20


def test_nothing_usable(spark, rows, scratch):
    for some in ([], rows[1][:4]):
        df = spark.createDataFrame(some, "vec_id long, embedding array<float>")
        assert [r.component_id for r in near_duplicates(df, scratch).collect()] == [r[0] for r in some]
        assert nearest(df, df).collect() == []


def test_nearest(spark, rows):
    good, bad = rows
    df = spark.createDataFrame(good + good[:3] + bad, "vec_id long, embedding array<float>")
    found = nearest(df, df.where("vec_id % 7 = 0"), k=5).collect()
    score = cosines(good)
    hits = total = 0
    for q in range(0, len(good), 7):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and q not in [r.vec_id for r in own]
        assert all(abs(r.score - score[q, r.vec_id]) < 1e-9 for r in own)
        true = sorted((i for i in range(len(good)) if i != q), key=lambda i: (-round(score[q, i], 12), i))[:5]
        hits, total = hits + len({r.vec_id for r in own} & set(true)), total + 5
    assert hits >= 0.9 * total
    few = spark.createDataFrame(good[:3], "vec_id long, embedding array<float>")
    assert nearest(few, few).count() == 6


def test_a_common_vector_is_split(spark):
    rng = np.random.default_rng(3)
    common, others = rng.normal(size=8), rng.normal(size=(300, 8))
    vectors = [common] * 600 + [common * 2.0**(i % 60 - 30) * (1 + i / 600) for i in range(600)] + [*others]
    df = spark.createDataFrame([(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(4)
    assert sorted(r.vec_id for r in first_copies(df, 4).where("vec_id < 600").collect()) == [0, 1, 2, 3]
    own = Curves(sample(df, 1500), 2)
    sizes = in_blocks(df, df, own, 0.01, 15, 100).groupBy("curve", "range", "members", "visitors", "query").count().collect()
    assert max(r["count"] for r in sizes if not r.query) <= 300 and max(r["count"] for r in sizes if r.query) <= 150
    found = nearest(df, df.where("vec_id in (2, 500)"), k=3, block=100).where("score > 0.999").collect()
    assert {q: sum(r.query_id == q for r in found) for q in (2, 500)} == {2: 3, 500: 3}


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
