import os

import tiktoken

from indexkit.llm.byte_bpe import SPLIT_PATTERN, Codec, encode, read_ranks


def test_same_ids_as_tiktoken_and_exact_bytes(docs, no_docs, tokenizer_dir):
    ranks = read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=Codec(ranks).ranks, special_tokens={})
    found = encode(docs.withColumnRenamed("component", "decoded"), ranks, keep=("doc_id", "text")).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.ids == own.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()
    assert encode(no_docs, ranks).collect() == []


def test_small_memo_changes_nothing(tokenizer_dir):
    ranks = read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    texts = [f"made up words {i} zqx{i * 7919}" for i in range(200)]
    small, large = Codec(ranks, memo_size=50), Codec(ranks)
    assert [small.encode([t])[0][0] for t in texts] == large.encode(texts)[0]
