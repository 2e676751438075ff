"""Nearest neighbours through several shifted space-filling curves.

Each curve projects all vectors onto a few directions of its own, shifts and
grids them, and orders the grid by a Hilbert curve, so that near vectors tend
to have near keys. Spark deals the rows into ranges of each curve's keys. A
query visits the ranges around its own place on every curve; the candidates
are ranked by their exact cosine and merged.

How far a query looks along the curves is measured on a bounded sample
against brute force, until the target share of true neighbours is met. Data
without any structure need wide windows, clustered data narrow ones. A range's
vectors and the queries that visit it are counted, and both are split into
blocks of limited size. Of equal vectors only as many take part as a query can
return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexkit.llm.vectors import sample, units, usable
from indexkit.sources.tables import table_path

BLOCK = 8192
DIRECTIONS, BITS = 6, 8


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of coordinates below 2**bits) on a Hilbert
    curve, by the bit-transposing construction."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = x[i] >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[i] ^= swap
            x[0] ^= np.where(high, low, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | row >> level & 1
    return keys


class Curves:
    """Several curves fitted to sampled unit vectors."""

    def __init__(self, fit: np.ndarray, curves: int) -> None:
        rng = np.random.default_rng(0)
        self.length = fit.shape[1]
        self.directions = rng.normal(size=(curves, self.length, DIRECTIONS))
        on = np.einsum("nd,cdk->cnk", fit, self.directions)
        self.low, span = on.min(1), np.ptp(on, axis=1) + 1e-9
        self.shift, self.scale = rng.random((curves, DIRECTIONS)), (2**BITS - 2) / span
        self.sorted = np.sort(self.keys(fit), axis=1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        on = np.einsum("nd,cdk->cnk", vectors, self.directions)
        cells = np.clip((on - self.low[:, None]) * self.scale[:, None] + self.shift[:, None], 0, 2**BITS - 1)
        return np.stack([hilbert_keys(c.astype(np.int64), BITS) for c in cells])

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """For each curve, the share of vectors before each one, from 0 to 1."""
        keys = self.keys(vectors)
        return np.stack([np.searchsorted(s, k) / (len(s) + 1) for s, k in zip(self.sorted, keys, strict=True)])

    def window(self, fit: np.ndarray, k: int, recall: float, tries: int = 500) -> float:
        """How far along the curves ``recall`` of the true neighbours lie."""
        places, asked = self.places(fit), min(tries, len(fit))
        near = fit[:asked] @ fit.T
        near[np.arange(asked), np.arange(asked)] = -2
        true = np.argpartition(-near, min(k, len(fit) - 1), axis=1)[:, :k]
        away = np.abs(places[:, :asked, None] - places[:, true]).min(0)
        return float(np.quantile(away, recall))


def _rank_block(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates in a block for each query there."""
    asks = table["query"].to_numpy()
    ids, vectors = table["vec_id"].to_numpy(), units(table["embedding"])
    order = np.argsort(ids, kind="stable")  # ties go to the smaller id
    q, c = np.flatnonzero(asks), order[~asks[order]]
    out = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)]]
    for part in np.array_split(q, len(q) // 512 + 1) if len(c) else []:
        score = np.clip(vectors[part] @ vectors[c].T, -1, 1)
        score[ids[part][:, None] == ids[c][None]] = -2
        most = min(k, len(c))
        least = np.partition(score, len(c) - most, axis=1)[:, len(c) - most]
        row, col = np.nonzero((score >= least[:, None]) & (score > -2))
        rank = np.lexsort((col, -score[row, col], row))
        row, col = row[rank], col[rank]
        first = np.searchsorted(row, row)
        keep = np.arange(len(row)) - first < k
        out.append([ids[part[row[keep]]], ids[c[col[keep]]], score[row[keep], col[keep]]])
    query, near, score = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"query_id": query, "vec_id": near, "score": score})


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """Distinct rows; of those with equal vectors, the ``most`` smallest ids."""
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))  # limited before the shuffle, too
    return rows.dropDuplicates().withColumn("copy", copy).where(F.col("copy") <= most).drop("copy")


def in_blocks(rows: DataFrame, asked: DataFrame, own: Curves, wide: float, ranges: int, block: int) -> DataFrame:
    """Vectors and queries (column query) by curve and range. Each query of a
    range meets each vector there in one of the blocks, which ``members`` and
    ``visitors`` number. A block has about ``block`` queries and twice as many
    vectors at most, as most ranges hold about ``block``."""

    def visited(batch: pa.RecordBatch, query: bool) -> Iterator[tuple[int, int, np.ndarray]]:
        places = own.places(units(batch["embedding"]))
        reach = wide if query else 0
        first = np.clip(((places - reach) * ranges).astype(np.int64), 0, ranges - 1)
        last = np.clip(((places + reach) * ranges).astype(np.int64), 0, ranges - 1)
        for c in range(len(places)):
            for r in range(first[c].min(initial=ranges), last[c].max(initial=-1) + 1):
                at = np.flatnonzero((first[c] <= r) & (r <= last[c]))
                if len(at):
                    yield c, r, at

    def place(query: bool) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for c, r, at in visited(batch, query):
                    out = batch.take(pa.array(at))
                    same = lambda v, kind: pa.array(np.full(len(at), v), kind)
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, same(query, pa.bool_()), same(c, pa.int32()), same(r, pa.int64())], ["vec_id", "embedding", "query", "curve", "range"]
                    )

        return run

    def tally(query: bool) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(c, r, 0 if query else len(at), len(at) if query else 0) for c, r, at in visited(batch, query)]
                columns = np.array(found, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["curve", "range", "held", "visits"])

        return run

    both = lambda step, shape: rows.mapInArrow(step(False), shape).unionByName(asked.mapInArrow(step(True), shape))
    # a row for each range of each curve
    sizes = both(tally, "curve int, range long, held long, visits long").groupBy("curve", "range").agg(
        F.ceil(F.sum("held") / (2 * block)).alias("held"), F.ceil(F.sum("visits") / block).alias("visits")
    ).where("held > 0 and visits > 0")
    placed = both(place, "vec_id long, embedding array<float>, query boolean, curve int, range long").join(F.broadcast(sizes), ["curve", "range"])
    part = F.pmod(F.xxhash64("vec_id", "embedding"), F.when(F.col("query"), F.col("visits")).otherwise(F.col("held")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("query"), F.col("held")).otherwise(F.col("visits")) - 1))
    return placed.select("*", part.alias("part"), every.alias("with")).select(
        "vec_id", "embedding", "query", "curve", "range",
        F.when(F.col("query"), F.col("with")).otherwise(F.col("part")).alias("members"),
        F.when(F.col("query"), F.col("part")).otherwise(F.col("with")).alias("visitors"),
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, curves: int = 3, sample_size: int = 10_000, block: int = BLOCK
) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` nearest found.

    Both frames have vec_id and embedding. Nearest means the largest cosine,
    ties go to the smaller vec_id, and a query is not its own neighbour. Equal
    rows count once, and so does a vec_id that stands for several vectors. Vectors that are null, zero or not finite,
    or whose length differs from most, take no part, nor do null ids. The
    curves are fitted on ``sample_size`` vectors; all are indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    asked = queries.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    fit = sample(rows, sample_size)
    if not len(fit):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    own = Curves(fit, curves)
    wide = own.window(fit, k, recall)
    ranges = -(-rows.count() // block)
    sized = F.size("embedding") == own.length
    # a query may be one of the copies itself, so one more than it returns
    blocks = in_blocks(first_copies(rows.where(sized), k + 1), asked.where(sized).dropDuplicates(), own, wide, ranges, block)
    found = blocks.groupBy("curve", "range", "members", "visitors").applyInArrow(lambda t: _rank_block(t, k), "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by
    ``every``, among all other rows."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
