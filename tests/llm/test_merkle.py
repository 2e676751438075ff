import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from indexkit.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    """The root of a list of digests, and each one's siblings up to it."""
    siblings, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, groups = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a : a + 16]
            for j, members in enumerate(held[a : a + 16]):
                for i in members:
                    siblings[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            up.append(sha(*run))
            groups.append(sum(held[a : a + 16], []))
        nodes, held = up, groups
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 3}, {"hot": 4500, "é": 257, "Z": 256, **{f"s{i}": 1 + i % 3 for i in range(300)}}])
def test_same_proofs_as_a_plain_tree(spark, scratch, sizes):
    rows = [(g, i // 2, f"text {i}", "x") for g, n in sizes.items() for i in range(n)]  # ids repeat
    df = spark.createDataFrame(rows, "source string, doc_id long, text string, above string").repartition(5)
    leaves = df.withColumn("digest", merkle.digest([F.col("doc_id"), F.col("source"), F.col("text")]))
    manifest = merkle.build(leaves, "source", "doc_id", scratch)
    found = merkle.prove(manifest).withColumn("folded", merkle.fold(F.col("digest"), F.col("siblings"))).collect()
    by_hand = sorted(((g is not None, (g or "").encode()), i, sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, g, t)])) for g, i, t, _ in rows)
    groups = [[d for _, _, d in g] for _, g in groupby(by_hand, key=lambda r: r[0])]
    trees = [plain_root(g) for g in groups]
    root, upper = plain_root([r for r, _ in trees])
    want = {d: (r, s + u) for g, (r, below), u in zip(groups, trees, upper) for d, s in zip(g, below)}
    assert len(found) == len(rows)
    assert manifest.root == root
    for r in found:
        assert (r.subroot, [tuple(s) for s in r.siblings]) == want[r.digest]
        assert r.folded == r.root == root
        assert r.above == "x"


def test_a_changed_row_leads_elsewhere_and_nothing_has_no_root(spark, scratch):
    df = spark.createDataFrame([("a", i, None if i % 2 else "") for i in range(20)], "source string, doc_id long, text string")
    own, other = (merkle.digest([F.col("doc_id"), c]) for c in (F.col("text"), F.coalesce("text", F.lit(""))))
    proofs = merkle.prove(merkle.build(df.withColumn("digest", own).withColumn("received", other), "source", "doc_id", scratch))
    found = proofs.withColumn("ok", merkle.fold(F.col("received"), F.col("siblings")) == F.col("root")).collect()
    assert {r.doc_id: r.ok for r in found} == {i: i % 2 == 0 for i in range(20)}
    empty = merkle.build(df.limit(0).withColumn("digest", own), "source", "doc_id", scratch)
    assert empty.root is None
    assert merkle.prove(empty).collect() == []
