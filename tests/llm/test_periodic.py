import random
import re

import numpy as np

from indexkit.llm import periodic


def plain_runs(words):
    """Start, length and smallest period of each run, period by period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def without_repetitions(words):
    drop = {i for a, n, p in plain_runs(words) for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def random_text(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.choice([0, 1, 5, 40]))]
    unit = [rng.randrange(3) for _ in range(rng.randint(1, 8))]
    return words + (unit * rng.randint(1, 9))[: rng.randint(0, 60)] + words[: rng.randint(0, 40)]


def test_random_texts_have_the_runs_of_a_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        texts = [random_text(rng) for _ in range(rng.randint(1, 6))]
        ends = np.cumsum([len(t) for t in texts])
        found = [[] for _ in texts]
        for a, b, p in periodic.runs(np.array(sum(texts, []), np.int32), ends).T.tolist():
            i = int(np.searchsorted(ends, a, "right"))
            found[i].append((a - int(ends[i]) + len(texts[i]), b - a, p))
        assert found == [plain_runs(t) for t in texts]


def test_equal_hashes_of_different_words_change_nothing(monkeypatch):
    monkeypatch.setattr(periodic, "mix", lambda x: x & np.uint64(1))
    for words in ([2, 4] * 9 + [6, 2] * 5, [1, 3, 1, 5] * 6, [2] * 7 + [4] * 8):
        found = periodic.runs(np.array(words, np.int32), np.array([len(words)]))
        assert [(a, b - a, p) for a, b, p in found.T.tolist()] == plain_runs(words)


def test_whole_table(docs, no_docs):
    found = periodic.collapse(docs.withColumnRenamed("component", "runs"), keep=("doc_id", "text")).collect()
    assert len(found) == docs.count()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        if len(words) < 10_000:
            assert [tuple(x) for x in r.runs] == plain_runs(words)
            assert r.collapsed == without_repetitions(words)
        else:
            assert ([tuple(x) for x in r.runs], r.collapsed) == ([(0, 40_000, 2)], "a b")
    assert periodic.collapse(no_docs).collect() == []
