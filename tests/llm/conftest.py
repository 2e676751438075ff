"""Small made-up tables that the operator tests share."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: empty and very long texts, unusual white space,
# letters of several scripts, special-token strings, copies and near copies.
BASE = " ".join(f"word{i % 90} of line {i}" for i in range(200))
TEXTS = [
    None, "", "   \n ", "one", "One TWO\tthree", "one two three", "\x0b a\x1cb\x85c d  e", "don't I'LL it's, 's",
    "日本語 テスト 12３４ ½²", "🎉🎉 é é ß İ ſ", "<|endoftext|> <|startoftext|>x", BASE, BASE, BASE + " more", "x" * 5000, "a b " * 20_000, "\x00 a\x00b",
    "H\u0331amza J\u030c T\u0308 W\u030a Y\u030a T\u0344 Plain H\u0331.",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with a null id, a repeated id, and columns whose names the
    operators use themselves."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(TEXTS)] + [(None, "null id", None, None), (3, "one more", "y", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, component double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    d = os.environ.get("TOKENIZER_DIR")
    if not d:
        pytest.skip("TOKENIZER_DIR is not set")
    return d


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path / "scratch")
