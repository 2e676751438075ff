from collections import Counter

import pytest

from indexkit.llm.sharding import lookup_table, place


def test_table_is_balanced_and_stable():
    names = [f"s{i}" for i in range(40)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 39)
    assert moved < 0.05 * 10_007


@pytest.mark.parametrize("shards,size", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c", "d"], 3)])
def test_bad_parameters(shards, size):
    with pytest.raises(ValueError):
        lookup_table(shards, size)


def test_rows_keep_their_shard(docs, no_docs):
    placed = place(docs, ["doc_id"], ["a", "b", "c"], 101).collect()
    assert len(placed) == docs.count()
    owner = lookup_table(["a", "b", "c"], 101)
    assert all(r.shard == "abc"[owner[r.slot]] for r in placed)
    assert len({r.shard for r in placed if r.doc_id == 3}) == 1
    assert place(no_docs, ["doc_id"], ["a"], 101).collect() == []
