from indexkit.llm.memo import ENTRY, Memo


def test_long_words_stay_within_the_limit():
    memo = Memo(lambda keys: [k[:1] for k in keys], 100 * ENTRY)
    for i in range(50):
        words = ["short", f"{i}" + "x" * 2000]
        known = memo(words)
        assert [known[w] for w in words] == ["s", str(i)[0]]
        assert sum(map(len, memo.known)) < 2 * 100 * ENTRY / 5


def test_another_memo_empties_the_first():
    first, second = (Memo(lambda keys: map(len, keys), 10_000) for _ in range(2))
    assert first(["one"])["one"] == 3
    assert second(["three"])["three"] == 5
    assert first.known == {} and first(["one"]) == {"one": 3}
