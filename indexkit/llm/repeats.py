"""Removal of word sequences that occur more than once in the corpus.

Recompression gives equal passages equal symbols inside. Spark counts the
symbols over all documents. A symbol that occurs once proves that every window
around its span of dependence is unique, so most windows are settled without
being looked at. The rest are hashed and counted, and the words of repeated
windows are removed.

Counts are summed in each task before rows are shuffled, and joins can be
split, so a passage that very many documents share needs no task to itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.llm.recompression import name_words, symbols, window_hashes
from indexkit.sources.tables import materialize, run_dir, table_path

ROUNDS = 6


def _marks(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """Symbols whose span of dependence fits in a window: the text's key, and
    ``at``, which packs a check of the text, the first word and the length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.zeros(0, np.int64)] * 3]
            for key, check, text in zip(*(batch[c].to_pylist() for c in ("key", "check", "text")), strict=True):
                words = name_words(text.split())
                name, low, high = symbols(words, rounds)
                fits = (low >= 0) & (high < len(words)) & (high - low < window)
                at = (check & 0xFFFFFF) << 38 | low[fits] << 10 | high[fits] - low[fits]
                out.append([name[fits].view(np.int64), np.full(len(at), key), at])
            yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*out, strict=True)], ["symbol", "key", "at"])

    return texts.select("key", "check", "text").mapInArrow(run, "symbol long, key long, at long")


def _packed(texts: DataFrame) -> DataFrame:
    """The same rows with compressed texts, since these are moved twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([pack(t.as_py()) for t in batch["text"]], pa.binary()))

    return texts.mapInArrow(run, texts.schema)


def open_windows(n_words: int, spans: np.ndarray, check: int, window: int) -> np.ndarray:
    """First words of the windows that hold none of the spans of unique symbols."""
    n = n_words - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    spans = spans[spans >> 38 == check & 0xFFFFFF]
    low = spans >> 10 & 0xFFFFFFF
    edges = np.bincount(np.maximum(0, low + (spans & 1023) - window + 1), minlength=n + 1)[: n + 1]
    edges = edges - np.bincount(np.minimum(low + 1, n), minlength=n + 1)
    return np.flatnonzero(np.cumsum(edges)[:n] == 0)


def remove_repeats(docs: DataFrame, path: str, window: int = 35, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept`` for each row of ``docs``.

    Words end at ASCII white space and are otherwise unchanged. A word goes if
    any ``window`` consecutive words around it also start elsewhere, in this
    document or another; ``kept`` joins the others by one space. Null texts
    have no words. Other columns are not read. ``window`` is 1 to 1000.
    Intermediate tables are written below ``path``.
    """
    if not 1 <= window <= 1000:
        raise ValueError("window must be 1 to 1000")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text", "doc_id").alias("key"), F.crc32("text").alias("check"), F.col("text").cast("binary").alias("text")
    )
    once = _marks(texts, window, rounds).groupBy("symbol").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at")).where("n = 1")
    spans = once.groupBy("key").agg(F.collect_list("at").alias("spans"))

    packed = _packed(texts)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            places, hashes = [], []
            for check, text, own in zip(batch["check"].to_pylist(), batch["text"].to_pylist(), batch["spans"], strict=True):
                words = unpack(text).split()
                known = own.values.to_numpy() if own.is_valid else np.zeros(0, np.int64)
                at = open_windows(len(words), known, check, window)
                places.append((check & 0xFFFFFF) << 38 | at)
                hashes.append(window_hashes(name_words(words), window)[at].view(np.int64) if len(at) else at)
            sizes = [len(x) for x in hashes]
            yield pa.RecordBatch.from_arrays(
                [np.repeat(batch["key"].to_numpy(), sizes), np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*hashes, np.zeros(0, np.int64)])],
                ["key", "at", "hash"],
            )

    looked = packed.join(spans, "key", "left").select("key", "check", "text", "spans")
    windows = materialize(looked.mapInArrow(look, "key long, at long, hash long"), path)
    repeated = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = windows.join(repeated, "hash").groupBy("key").agg(F.collect_set("at").alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, removed, kept = [], [], []
            for check, text, own in zip(batch["check"].to_pylist(), batch["text"].to_pylist(), batch["found"], strict=True):
                words = unpack(text).split()
                edges = np.zeros(len(words) + 1, np.int64)
                if own.is_valid:
                    at = own.values.to_numpy()
                    at = at[at >> 38 == check & 0xFFFFFF] & 0x3FFFFFFFFF
                    edges[at] += 1
                    edges[at + window] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    joined = packed.join(found, "key", "left").select("doc_id", "check", "text", "found")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, how many words were repeated elsewhere, and a
    digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = remove_repeats(docs, run_dir(spark, "repeats"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
