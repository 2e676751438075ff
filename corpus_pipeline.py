"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the one
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.llm import byte_bpe, mixing, quality, secrets, simhash
from indexkit.sources.tables import run_dir, table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling accepts; none without words."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.select_good(docs, labels, run_dir(spark, "quality")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest
    id. Rows that share both id and text count as one."""
    groups = simhash.near_duplicates(docs, run_dir(spark, "simhash"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).drop("__text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret. Null texts stay null."""
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])  # whatever they are called
    found = secrets.find(docs.select("text", others.alias("doc")), run_dir(spark, "secrets"))
    masked = found.select("doc", secrets.redact(F.col("text"), F.col("spans")).alias("text")).select("text", "doc.*")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, as near to the target weights as they allow.
    Null and empty texts have no tokens and go."""
    return mixing.mix_documents(docs, 0.9, 1).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and digests of them and of the text they
    decode to. Null texts count as empty."""
    return byte_bpe.encoded_digests(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the
    session's shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        path = run_dir(spark, "corpus_pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
