"""Token files: documents as token ids in Simple-8b blocks.

Documents are range-partitioned and sorted by id, so the files in order hold
one long sequence of ids. A row of a file is a block: the documents in it,
how many ids each has, their position in the part, and the packed ids. A
reader decodes a block at once and finds any document by its offsets.

Files are written by Spark, so a lost executor's part is written again and
only whole outputs count. A part is as large as a shuffle partition; documents
that share an id are spread and ordered by their text's hash.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from indexkit.llm import simple8b
from indexkit.llm.memo import Memo, slices
from indexkit.sources.tables import run_dir, table_path

BLOCKS = "part int, first long, doc_id array<long>, n_tokens array<int>, words binary"


# ASCII and the letters of Latin-1: the normalizer only makes them small, and
# the splitter cuts their words into these pieces
LATIN = "^[!-~À-ÖØ-öø-ÿ]+$"
PIECE = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"
NOTHING = pa.scalar(b"", pa.large_binary())


class WordEncoder:
    """Token ids of words, as 32-bit integers, by one tokenizer."""

    def __init__(self, tokenizer: str) -> None:
        own = Tokenizer.from_str(tokenizer)
        own.encode_special_tokens = True  # in a text, these strings are ordinary text
        self.others = Memo(lambda words: [np.array(e.ids, np.uint32).tobytes() for e in own.encode_batch_fast(words, add_special_tokens=False)], 200_000_000)
        self.plain = Tokenizer(own.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(own.get_vocab_size(), bool)  # ids that end a piece
        self.last[[i for t, i in own.get_vocab().items() if t.endswith(own.model.end_of_word_suffix)]] = True

    def words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        latin = pc.match_substring_regex(words, LATIN)
        spaced = pc.replace_substring_regex(pc.utf8_lower(words.filter(latin)), PIECE, r" \1")
        found = encode_lists(pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced)), self.pieces)
        rest = words.filter(pc.invert(latin)).to_pylist()
        if not rest:
            return found
        known = self.others(rest)
        both = pa.concat_arrays([found, pa.array([known[w] for w in rest], pa.large_binary())])
        return both.take(pa.array(np.argsort(np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable"))))

    def pieces(self, pieces: pa.StringArray) -> pa.LargeBinaryArray:
        # one text of many pieces takes half the time of as many texts
        text = " ".join(pieces.to_numpy(zero_copy_only=False))
        ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.concatenate([[0], 4 * np.flatnonzero(self.last[ids]) + 4])
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of one tokenizer, kept between a worker's tasks."""
    return WordEncoder(tokenizer)


def encode_lists(lists: pa.ListArray, encode: Callable[[pa.StringArray], pa.LargeBinaryArray]) -> pa.LargeBinaryArray:
    """The joined ids of each list's words; ``encode`` gets each word once."""
    words = lists.flatten().dictionary_encode()
    sizes = pc.list_value_length(lists).to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, encode(words.dictionary).take(words.indices)), NOTHING)


def small_letters(texts: pa.StringArray) -> pa.StringArray:
    """Texts with small ASCII letters, so that fewer words differ.

    The tokenizer composes letters with marks before it lower-cases them, and
    some have a composed form only when small. So texts with combining marks
    stay as they are.
    """
    return pc.if_else(pc.match_substring_regex(texts, r"[\x{300}-\x{37f}]"), texts, pc.ascii_lower(texts))


def encode_texts(texts: pa.StringArray, encoder: WordEncoder, end_id: int) -> pa.LargeBinaryArray:
    """Ids of each whole text with ``end_id`` appended, as 32-bit integers.

    The tokenizer lower-cases texts and splits them at white space before
    anything else, so words can be encoded one by one.
    """
    ids = encode_lists(pc.ascii_split_whitespace(small_letters(texts)), encoder.words)
    return pc.binary_join_element_wise(ids, pa.scalar(np.uint32(end_id).tobytes(), pa.large_binary()), NOTHING)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write ``doc_id`` and ``text`` of ``docs`` as token files to a new folder.

    Null texts count as empty; each document has at least its end id. Null ids
    come first. Other columns are not read.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")  # of fixed size
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, first = word_encoder(tokenizer), 0
        for batch in batches:
            for a, b in slices(batch["text"].to_pylist(), 12_000_000):
                ids = encode_texts(batch["text"].slice(a, b - a), encoder, end_id)
                sizes = pc.binary_length(ids).to_numpy() // 4
                yield pa.RecordBatch.from_pydict({
                    "part": batch["part"][a : a + 1],
                    "first": [first],
                    "doc_id": pa.ListArray.from_arrays([0, b - a], batch["doc_id"].slice(a, b - a)),
                    "n_tokens": pa.array([sizes], pa.list_(pa.int32())),
                    "words": [simple8b.encode(np.frombuffer(b"".join(ids.to_pylist()), np.uint32))],
                })
                first += int(sizes.sum())

    rows.mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in token files: doc_id, start (how many ids
    come before it), n_tokens, and ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    # a row for each part, far fewer than documents
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch["n_tokens"][row].values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                ids = simple8b.decode(batch["words"][row].as_py(), int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][row].values,
                    "start": batch["first"][row].as_py() + ends - sizes,
                    "n_tokens": sizes.astype(np.int64),
                    "ids": [ids[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)],
                })

    placed = blocks.join(F.broadcast(before), "part").select("doc_id", (F.col("first") + F.col("before")).alias("first"), "n_tokens", "words")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the session's shared folder and
    read them back: each document's place, size and checksum.

    ``tokenizer_dir`` holds the tokenizer's file and defaults to TOKENIZER_DIR.
    """
    path = run_dir(spark, "token_files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
