import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from indexkit.llm.simhash import fingerprint, link_postings, near_duplicates, near_links


def by_hand(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    h = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def smallest(prints, max_bits):
    """Smallest index reachable from each fingerprint, by trying all pairs."""
    label = list(range(len(prints)))
    while True:
        new = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints]
        if new == label:
            return label
        label = new


def test_documents(docs, no_docs, scratch):
    rows = docs.where("doc_id is not null").collect()
    found = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(docs, scratch).collect()}
    prints = [by_hand(r.text) for r in rows]
    assert [fingerprint((r.text or "").encode()) for r in rows] == prints
    for r, p, j in zip(rows, prints, smallest(prints, 4)):
        group = [q.doc_id for q, k in zip(rows, smallest(prints, 4)) if k == j]
        assert found[r.doc_id, f"{p:016x}"] == min(group)
    assert near_duplicates(no_docs, scratch).collect() == []


def test_chains_of_near_fingerprints(spark, scratch):
    """Random walks of a few bits, so groups hold far members and one group is large."""
    rng = np.random.default_rng(3)
    prints = []
    for length in [1] * 50 + [2, 5, 20, 150]:
        p = int(rng.integers(0, 2**63))
        for _ in range(length):
            prints.append(p)
            for b in rng.choice(64, int(rng.integers(1, 6)), replace=False):
                p ^= 1 << int(b)
    prints = sorted(set(prints))
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    from indexkit.llm.components import components

    found = {r.node % 2**64: r.component for r in components(near_links(df), scratch).collect()}
    label = smallest(prints, 4)
    groups = {}
    for p, j in zip(prints, label):
        groups.setdefault(j, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


@settings(max_examples=50)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 255)), max_size=40))
def test_links_join_all_pairs_of_a_posting(rows):
    rows = sorted(rows)
    posting, prints = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
    label = list(range(len(rows)))
    for a, b in link_postings(posting, prints, 1):
        assert posting[a] == posting[b]
        label = [label[a] if x == label[b] else x for x in label]
    for i, (p, x) in enumerate(rows):
        for j, (q, y) in enumerate(rows):
            if p == q and (x ^ y).bit_count() <= 1:
                assert label[i] == label[j]
