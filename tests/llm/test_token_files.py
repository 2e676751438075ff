import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from indexkit.llm.token_files import WordEncoder, encode_texts, read_tokens, word_encoder, write_tokens


def test_files_hold_what_the_tokenizer_gives(spark, docs, no_docs, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    write_tokens(docs, scratch, path)
    found = read_tokens(spark, scratch).orderBy("start").collect()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    expected = sorted((r.doc_id if r.doc_id is not None else -1, [*own.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect())
    got = [(r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert sorted(got) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert all(r.n_tokens * 4 == len(r.ids) and zlib.crc32(r.ids) >= 0 for r in found)
    write_tokens(no_docs, scratch + "-none", path)
    assert read_tokens(spark, scratch + "-none").collect() == []


def test_words_of_many_pieces_get_the_whole_texts_ids(tokenizer_dir):
    own = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    own.encode_special_tokens = True
    # made up for the test: letters, marks and digits in any order
    letters, some = "abcXYZ'''sStTdDlLmM..,,--09  ßÀÉéÿÞ×÷ªºµİΣσ²½\u00ad\u0331\u0301\x1c\x85\xa0<|>", random.Random(2)
    texts = ["".join(some.choices(letters, k=some.randint(0, 60))) for _ in range(3000)]
    got = encode_texts(pa.array(texts), word_encoder(own.to_str()), 1).to_pylist()
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [[*own.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_repeated_words_and_pieces_are_encoded_once(tokenizer_dir, monkeypatch):
    encoder, asked = WordEncoder(Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json")).to_str()), []
    pieces = encoder.pieces
    monkeypatch.setattr(encoder, "pieces", lambda p: asked.extend(p.to_pylist()) or pieces(p))
    encode_texts(pa.array(["Été, été été!", "(été) ÉTÉ, 11"]), encoder, 1)
    assert sorted(asked) == ["!", "(", ")", ",", "1", "été"]
