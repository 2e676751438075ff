"""Each stage on small tables with nulls, empty texts, repeated rows and columns
named like those that the operators use themselves. Texts and credentials are
made up for the tests."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, doc string, first long, tokens long, good int"
BLANK = [(90, None), (91, ""), (92, " \n ")]


def table(spark, texts, langs=("en",)):
    rows = [(i, t, langs[k % len(langs)], "web", None if t is None else len(t), "own", "own", 7, 7, 7) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def folder(spark, tmp_path):
    """Labels without rows, so that quality selection only drops what has no words."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def prose(i):
    return " ".join(f"w{i * 31 + k * k}" for k in range(60))


def test_quality_selection_drops_texts_without_words(spark, folder):
    docs = table(spark, [(1, prose(1)), (2, prose(2)), (2, prose(2)), *BLANK])
    kept = pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert Counter(kept.collect()) == Counter(docs.where("doc_id < 90").collect())


def test_one_document_of_each_group_stays(spark, folder):
    docs = table(spark, [(3, prose(1)), (1, prose(1)), (2, prose(1).upper()), (4, prose(2)), (4, prose(2)), *BLANK])
    kept = pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, prose(1)), (4, prose(2)), (90, None)]


def test_masking_changes_only_texts_with_secrets(spark, folder):
    secret = "é token=abcdefgh, password: hunter2hunter2"
    docs = table(spark, [(1, secret), (1, secret), (2, prose(2)), *BLANK])
    masked = pipeline.mask_secrets(spark, docs, folder)
    assert masked.columns == docs.columns
    want = [r.asDict() for r in docs.collect()]
    for r in want:
        if r["doc_id"] == 1:
            r |= {"text": "é [secret], [secret]", "n_chars": 20}
    assert Counter(tuple(r) for r in masked.collect()) == Counter(tuple(r.values()) for r in want)


def test_mixing_keeps_nine_tenths(spark, folder):
    docs = table(spark, [*[(i, f"{i:04}" * 50) for i in range(40)], *BLANK[:2]], langs=("en", None))
    kept = pipeline.mix_sources(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    # of 36 documents, English weighs 0.55 and leaves the rest
    assert Counter(r.lang for r in rows) == {"en": 20, None: 16} and len(set(rows)) == 36
    assert set(rows) <= set(docs.where("doc_id < 90").collect())


def test_encoded_texts_decode_to_themselves(spark, folder, tokenizer_dir):
    docs = table(spark, [(1, "é 🎉 x"), (1, "é 🎉 x"), *BLANK])
    found = pipeline.encode(spark, docs, folder).collect()
    assert sorted((r.doc_id, r.decoded_sha256) for r in found) == sorted((r.doc_id, sha(r.text or "")) for r in docs.collect())


def test_empty_tables(spark, folder, tokenizer_dir):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, [(1, "x")]).where("doc_id > 1"), folder).collect() == []


def test_all_stages(spark, folder, tokenizer_dir):
    texts = [(i, prose(i)) for i in range(30)] + [(i + 50, prose(i)) for i in range(10)] + [(80, prose(80) + " secret=abcdefgh12"), *BLANK]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r.decoded_sha256 for r in pipeline.run(spark, folder).collect()}
    clean = {i: sha(t) for i, t in texts[:30]} | {80: sha(prose(80) + " [secret]")}
    assert 26 <= len(found) <= 29 and found.items() <= clean.items()
