from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from indexkit.llm.recompression import name_words, symbols
from indexkit.llm.repeats import remove_repeats


def by_hand(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(window)}
        yield len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def test_documents(docs, no_docs, scratch):
    rows = docs.collect()
    found = sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, scratch).collect())
    assert found == sorted((r.doc_id or -1, *x) for r, x in zip(rows, by_hand([r.text for r in rows], 35)))
    assert remove_repeats(no_docs, scratch).collect() == []


def test_shared_passages(spark, scratch):
    """Made-up texts that share passages just below and above the window."""
    rng = np.random.default_rng(8)
    word = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 3000, n))
    passages = [word(n) for n in (11, 12, 13, 30, 60)]
    texts = [" ".join([word(int(rng.integers(0, 50))), passages[i % 5], word(int(rng.integers(0, 50)))]) for i in range(60)]
    texts += ["a b " * 30, "a b " * 9, "c " * 40, "c " * 14, " ".join(passages)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rounds in (1, 3, 6):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(df, scratch, 12, rounds).collect()}
        assert [found[i] for i in range(len(texts))] == list(by_hand(texts, 12))


@settings(max_examples=300)
@given(st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=8), st.integers(1, 6))
def test_symbols_recur_where_their_span_recurs(words, before, after, rounds):
    plain, framed = (name_words([bytes([x]) for x in w]) for w in (words, before + words + after))
    name, low, high = symbols(plain, rounds)
    there = set(zip(*(x.tolist() for x in symbols(framed, rounds))))
    for n, a, b in zip(name.tolist(), low.tolist(), high.tolist()):
        if a >= 0 and b < len(words):
            assert (n, a + len(before), b + len(before)) in there
