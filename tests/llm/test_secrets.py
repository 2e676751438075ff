"""All credentials here are made up for the tests."""

import re

import pytest

from indexkit.llm.secrets import RULES, Rule, find, redact, scan

KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", "nothing here", f"é🎉 api_key = '{KEY}' and {'0af' * 12}", "Password:short token=abcdefgh", "token: secret: abcdefghijk",
    "pAsSwD \"=x", f"secret={'ab12' * 10}.", KEY * 2, "AKIA123 AKIA" + "B" * 11, "a1" * 16 + " " + "f" * 31, "x" * 9000 + " SECRET='longenough1'", "apikey=12345678" * 3,
    "-----BEGIN RSA PRIVATE KEY-----",
]


def by_hand(text):
    out = []
    for i, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.shortest:
                out.append((m.start(), i, m.end(), rule.kind))
    return [(k, a, b) for a, _, b, k in sorted(out)]


def test_spans_and_masks(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, blob string, scanned string")
    found = find(df, scratch).withColumn("masked", redact(F.col("text"), F.col("spans"))).collect()
    assert len(found) == 2 * len(TEXTS) and {r.blob for r in found} == {"x"}
    for r in found:
        assert [tuple(s) for s in r.spans] == by_hand(r.text)
        masked, at = "", 0
        for _, a, b in by_hand(r.text):
            masked += r.text[at:a] + "[secret]" if a >= at else ""
            at = max(at, b)
        assert r.masked == (None if r.text is None else masked + r.text[at:])


BODY = [f"{i:02}+/{'Qx7' * 20}" for i in range(30)] + ["Zk9vLast"]  # no real key
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
FIELDS = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0011", ""]


@pytest.mark.parametrize("key,after", [
    ("\n".join([BEGIN, *BODY, END]), "\nIt ends here."),
    ("\r\n".join([BEGIN, *FIELDS, *BODY, END]), " It ends here."),
    ("\\n".join([BEGIN, *BODY, END]), '\\n", "It ends": "here"'),
    ("\n".join([BEGIN, *BODY]), ""),
    ("\n".join([BEGIN, *FIELDS, *BODY]), "\n\n-----\nIt ends here."),
    (" ".join([BEGIN, *BODY]), ", it ends here."),
    ("\n".join([BEGIN, *(line[:16] for line in BODY)]), "\nIt ends here."),
    ("\n".join([BEGIN, *BODY * 10_000, END]), "\nIt ends here."),
    (BEGIN, " is how a key begins."),
])
def test_private_keys_are_masked_whole(spark, scratch, key, after):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(f"Before {key}{after}",)], "text string")
    assert find(docs, scratch).select(redact(F.col("text"), F.col("spans"))).first()[0] == f"Before [secret]{after}"


def test_ledger_scans_only_what_is_new(spark, scratch):
    first = spark.createDataFrame([("token=abcdefgh",), ("clean",)], "text string")
    more = spark.createDataFrame([("token=abcdefgh",), ("secret=abcdefgh",)], "text string")
    read = lambda: spark.read.parquet(scratch)
    assert scan(first, scratch).count() == 1
    assert scan(more, scratch).count() == 2
    assert read().count() == 3
    assert scan(more, scratch).count() == 2
    assert read().count() == 3
    newer = [Rule("assign", "token", 0, 1, version=2), *RULES[1:]]
    assert [r.spans[0].end for r in scan(first, scratch, newer).collect()] == [5]
    assert read().count() == 5
    assert scan(first.limit(0), scratch + "-none").collect() == []


def test_a_new_rule_version_keeps_what_others_found(spark, scratch):
    text = spark.createDataFrame([(f"token=abcdefgh {KEY}",)], "text string")
    kinds = lambda rules: sorted((s.kind, s.end - s.start) for r in scan(text, scratch, rules).collect() for s in r.spans)
    assert kinds(RULES) == [("access", 20), ("assign", 14)]
    assert kinds([Rule("assign", "token", 0, 1, version=2), *RULES[1:]]) == [("access", 20), ("assign", 5)]
    assert kinds(RULES[1:]) == [("access", 20)]
    assert kinds(RULES) == [("access", 20), ("assign", 14)]


@pytest.mark.parametrize("spans,masked", [([("a", 0, 2), ("b", 1, 3)], "[secret]d"), ([("a", 1, 2), ("b", 2, 4)], "a[secret][secret]")])
def test_overlapping_spans(spark, spans, masked):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("abcd", spans)], "text string, spans array<struct<kind: string, start: int, end: int>>")
    assert df.select(redact(F.col("text"), F.col("spans"))).first()[0] == masked


def test_a_text_with_very_many_secrets(spark, scratch):
    import time

    from pyspark.sql import functions as F

    docs = spark.createDataFrame([("é token=abcdefgh, " * 100_000 + "end",)], "text string")
    start = time.monotonic()
    row = find(docs, scratch).select(F.size("spans").alias("n"), F.col("spans")[99_999].alias("last"), redact(F.col("text"), F.col("spans")).alias("masked")).first()
    assert row.n == 100_000 and (row["last"].start, row["last"].end) == (99_999 * 18 + 2, 99_999 * 18 + 16)
    assert row.masked == "é [secret], " * 100_000 + "end"
    assert time.monotonic() - start < 120  # far less than the square of their number would take
