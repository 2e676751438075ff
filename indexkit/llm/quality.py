"""Quality selection by importance resampling.

Two generative models count hashed n-grams: one over documents labelled as
good, the target, and one over all documents. The mean log ratio of the two
over a document's n-grams, scaled to a passage of fixed length, is its
importance weight. Gumbel noise is added, and the documents with the greatest
sums are the sample. How many there are follows from the weight that best
separates the labelled good documents from the others.

N-grams are single words, pairs of word shapes (case, marks, digits), and
whether a pair of words came before in the same text. The counts have a fixed
number of buckets and are summed in each task first.

A well-written text can still be harmful, and a few words tell it. So a second
ratio compares labelled toxic documents with the other labelled ones, by how
many of them hold a word. A document whose most telling words reach further
than those of nearly all sound documents is no part of the target. The ratio is
fitted on one half of the labelled documents and its border on the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.llm.memo import Memo
from indexkit.sources.tables import materialize, run_dir, table_path

WORDS, SHAPES = 1 << 16, 32
BUCKETS = WORDS + SHAPES * SHAPES + 2
PSEUDO_COUNT = 20.0
PASSAGE = 64  # words to which a weight is scaled
TELLING = 3  # distinct words that decide whether a text is harmful
HARM_PSEUDO_COUNT = 0.5
SPARED = 0.998  # share of the sound documents that the border for harm leaves alone
MARKS = b".,;:!?\"'()#$%&*|=-_"


def _word(word: bytes) -> int:
    """A word's bucket and shape in one number."""
    core = word.strip(MARKS)
    tail = word[len(word.rstrip(MARKS)) :]
    case = 0 if word.islower() or not core else 1 if word.isupper() and len(core) > 1 else 2
    mark = 0 if not tail else 1 if tail in (b".", b",") else 2
    kind = 0 if core.isalpha() or not core.isascii() else 1 if core else 2
    return xxhash.xxh64_intdigest(core.lower()) % WORDS * SHAPES + case * 9 + mark * 3 + kind


_words = Memo(lambda words: map(_word, words), 40_000_000)


def ngrams(text: bytes | None) -> np.ndarray:
    """The buckets of a whole text's n-grams; none for a text without words."""
    words = (text or b"").split()
    if not words:
        return np.zeros(0, np.int64)
    known = _words(words)
    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    word, shape = np.divmod(codes, SHAPES)
    pairs = word[:-1] * WORDS + word[1:]
    before = np.ones(len(pairs), np.int64)
    before[np.unique(pairs, return_index=True)[1]] = 0
    return np.concatenate([word, WORDS + shape[:-1] * SHAPES + shape[1:], BUCKETS - 2 + before])


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Four rows of counts by bucket: n-grams of the texts where ``good`` is
    true, n-grams of all texts, and how many texts hold a word where
    ``harmful`` is true and where it is false."""
    names = ["target", "raw", "harmful", "harmless"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            for text, good, harmful in zip(batch["text"], batch["good"].to_pylist(), batch["harmful"].to_pylist(), strict=True):
                own = ngrams(text.as_py())
                for row in (0, 1) if good else (1,):
                    if len(own) > BUCKETS:
                        counts[row] += np.bincount(own, minlength=BUCKETS)
                    else:
                        np.add.at(counts[row], own, 1)
                if harmful is not None:
                    counts[2 if harmful else 3][np.unique(own[own < WORDS])] += 1
        seen = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(c[seen]) for c in counts]], ["bucket", *names])

    summed = docs.mapInArrow(run, "bucket long, " + ", ".join(f"{n} long" for n in names)).groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names])
    found = summed.toArrow()  # at most BUCKETS rows
    out = np.zeros((len(names), BUCKETS))
    out[:, found["bucket"].to_numpy()] = [found[n].to_numpy() for n in names]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray, pseudo_count: float = PSEUDO_COUNT) -> np.ndarray:
    """Log ratio of two models by bucket."""
    return np.log((target + pseudo_count) / (raw * (target.sum() / max(1.0, raw.sum())) + pseudo_count))


def weigh(docs: DataFrame, ratios: np.ndarray, harm: np.ndarray) -> DataFrame:
    """Each row of ``docs`` as struct ``doc`` with its ``log_weight``, and
    ``harm``, the sum over its most telling words. A text without words has
    the lowest weight, minus infinity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, harms = [], []
            for text in batch["text"]:
                own = ngrams(text.as_py())
                weights.append(float(ratios[own].mean()) * 3 * PASSAGE if len(own) else -np.inf)
                harms.append(float(np.sort(harm[np.unique(own[harm[own] > 0])])[-TELLING:].sum()))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(weights, pa.float64()), pa.array(harms, pa.float64())], ["doc", "log_weight", "harm"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, log_weight double, harm double")


def kth_largest(values: DataFrame, k: int, bins: int = 1000) -> float:
    """The ``k``-th largest of the finite values in column ``key``, found by
    counting in ever finer bins; nothing is sorted."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while low < high:
        step = (high - low) / bins
        at = F.least(F.floor((F.col("key") - low) / step), F.lit(bins - 1))
        counts = values.where(F.col("key").between(low, high)).groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r.bin):
            if k <= row.n:
                low, high = (row.low, row.high) if k < row.n else (row.low, row.low)
                break
            k -= row.n
    return low


def select_good(docs: DataFrame, labels: DataFrame, path: str, sample_size: int = 20_000) -> DataFrame:
    """The rows of ``docs`` sampled as good, as struct ``doc``, with
    ``log_weight``.

    ``labels`` has doc_id, quality and toxic. At most ``sample_size`` labelled
    ids fit the target model and the sample's size; everything else is counted
    over all rows. Without labels for both classes, or without any words, all
    rows with words are kept, but for harmful ones. Texts without words are never
    kept. Equal rows stay or go together.
    """
    picked = labels.where("doc_id is not null and quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    sound = F.coalesce("toxic", F.lit(0)) == 0
    picked = materialize(picked.groupBy("doc_id").agg(F.min((F.col("quality") == 1) & sound).alias("good"), F.min(sound).alias("sound")), path)
    fitted = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, ~F.col("sound"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    target, raw, harmful, others = count_ngrams(texts.join(F.broadcast(picked), "doc_id", "left").select("text", "good", fitted.alias("harmful")))
    ratios = log_ratios(target, raw)
    ratios -= (ratios * target).sum() / max(1.0, target.sum())  # zero on average over the target
    harm = log_ratios(harmful, others, HARM_PSEUDO_COUNT)
    u = (F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = weigh(docs, ratios, harm).where("log_weight > double('-infinity')").withColumn("key", F.col("log_weight") - F.log(-F.log(u)))
    keys = materialize(weighed.select(F.col("doc.doc_id").alias("doc_id"), "log_weight", "harm", "key"), path)
    # toxic documents can be well written, so they say nothing about the borders
    judged = keys.join(F.broadcast(picked.where("sound")), "doc_id").select("log_weight", "harm", "good", fitted.isNull().alias("held_out")).toPandas()  # of the bounded sample
    spared = judged["harm"][judged["held_out"]]
    harmless = F.col("harm") <= (float(np.quantile(spared, SPARED, method="higher")) if len(spared) else float("inf"))
    border = best_border(judged["log_weight"].to_numpy(), judged["good"].to_numpy(bool))
    k = keys.where(harmless & (F.col("log_weight") >= border)).count()
    least = kth_largest(keys.where(harmless), k) if k else float("inf")
    return weighed.where(harmless & (F.col("key") >= least)).select("doc", "log_weight")


def best_border(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which documents count as good: the middle of the gap
    that misplaces the smallest shares of both classes."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    w, g = weights[order], good[order]
    wrong = np.concatenate([[0], np.cumsum(g)]) / g.sum() + 1 - np.concatenate([[0], np.cumsum(~g)]) / (~g).sum()
    wrong[1:-1][w[1:] == w[:-1]] = np.inf
    at = int(wrong.argmin())
    return float("-inf") if at == 0 else float("inf") if at == len(w) else float(w[at - 1] + w[at]) / 2


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled as good, with their weights."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return select_good(docs.select("doc_id", "text"), labels, run_dir(spark, "quality")).select("doc.doc_id", "log_weight")
