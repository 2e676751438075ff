"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own. The two
nearest centroids name a vector's cell in the product grid. A vector then
visits the cells nearest to it, in the order of a bound on how far it must
move to reach them, up to the distance at which the target share of neighbours
at the lowest accepted similarity is met. That distance is measured with
such neighbours of sampled vectors. Every pair that meets in a cell is checked
by its cosine.

Equal vectors are one entry with a count. A cell's members and visitors are
split into blocks of limited size, so a dense cell is many small tasks; what
leaves a block are counts by vector and links that join two groups, never a
list of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.llm.components import components
from indexkit.llm.vectors import sample, units, usable
from indexkit.sources.tables import materialize, run_dir, table_path

BLOCK = 4096


@dataclass(frozen=True)
class Grid:
    """Codebooks for both halves and how far vectors look for neighbours."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    @property
    def length(self) -> int:
        return self.books[0].shape[1] + self.books[1].shape[1]

    def moves(self, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For each half, the squared distance from each vector to the border
        of each centroid's region; and each vector's own cell."""
        halves = np.split(vectors, [self.books[0].shape[1]], axis=1)
        out, cell = [], np.zeros(len(vectors), np.int64)
        for half, book in zip(halves, self.books, strict=True):
            far = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            own = far.argmin(1)
            apart = np.sqrt(((book[own][:, None] - book[None]) ** 2).sum(-1))
            over = far - far[np.arange(len(far)), own][:, None]
            out.append(np.divide(over, 2 * apart, out=np.zeros_like(over), where=apart > 0) ** 2)
            cell = cell * len(book) + own
        return out, cell


def fit_grid(vectors: np.ndarray, similarity: float, recall: float, centroids: int) -> Grid:
    """Codebooks by k-means over sampled unit vectors, and the reach at which
    a vector meets ``recall`` of its neighbours at ``similarity``."""
    rng = np.random.default_rng(0)
    books = []
    for half in np.split(vectors, [vectors.shape[1] // 2], axis=1):
        book = half[rng.choice(len(half), min(centroids, len(half)), replace=False)]
        for _ in range(10):
            own = ((book**2).sum(1) - 2 * half @ book.T).argmin(1)
            sizes = np.bincount(own, minlength=len(book))
            sums = np.zeros_like(book)
            np.add.at(sums, own, half)
            book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
        books.append(np.unique(book, axis=0))
    grid = Grid((books[0], books[1]), 0.0)
    noise = rng.normal(size=vectors.shape)
    noise -= (noise * vectors).sum(1, keepdims=True) * vectors
    near = similarity * vectors + np.sqrt(1 - similarity**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    moves, _ = grid.moves(vectors)
    _, cells = grid.moves(near)
    at = np.arange(len(vectors))
    needed = moves[0][at, cells // len(books[1])] + moves[1][at, cells % len(books[1])]
    return Grid(grid.books, float(np.quantile(needed, recall)))


def _check_block(table: pa.Table, grid: Grid, similarity: float) -> pa.Table:
    """Compare a block's visitors with its members."""
    member = table["member"].to_numpy()
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    vectors = units(table["embedding"])
    m, q = np.flatnonzero(member), np.flatnonzero(~member)
    if not len(m) or not len(q):
        return pa.table({"id": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    moves, _ = grid.moves(vectors[m])
    wide = len(grid.books[1])
    found, count, links = {}, np.zeros(len(m), np.int64), []
    group = np.arange(len(m))  # members joined by links seen so far
    for part in np.array_split(q, len(q) // 1024 + 1):
        near = vectors[part] @ vectors[m].T >= similarity
        near &= ids[part][:, None] != ids[m][None]
        for i in np.flatnonzero(near.any(1)):
            own = np.flatnonzero(near[i])
            found[int(ids[part[i]])] = int(copies[m[own]].sum())
            # members that do not visit this vector's cell learn of the link here
            cell = int(table["own"][int(part[i])].as_py())
            late = own[moves[0][own, cell // wide] + moves[1][own, cell % wide] > grid.reach]
            count[late] += copies[part[i]]
            heads, first = np.unique(group[own], return_index=True)
            links += [(int(ids[part[i]]), int(ids[m[own[j]]])) for j in first]
            if len(heads) > 1:
                group[np.isin(group, heads)] = heads[0]
    late = np.flatnonzero(count)
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({
        "id": pa.array([*found, *ids[m[late]], *a], pa.int64()),
        "other": pa.array([None] * (len(found) + len(late)) + list(b), pa.int64()),
        "n": pa.array([*found.values(), *count[late], *[0] * len(a)], pa.int64()),
    })


def in_blocks(placed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Members and visitors by cell. Each visitor of a cell meets each member in
    one of the blocks, which ``members`` and ``visitors`` number. Both are
    counted, so neither side of a block is much larger than ``block``."""
    parts = lambda which: F.ceil(F.count(F.when(which, 1)) / block)
    # a row for each cell, at most centroids squared
    sizes = placed.groupBy("cell").agg(parts(F.col("member")).alias("held"), parts(~F.col("member")).alias("visits")).where("held > 0 and visits > 0")
    part = F.pmod(F.xxhash64("id"), F.when(F.col("member"), F.col("held")).otherwise(F.col("visits")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("member"), F.col("visits")).otherwise(F.col("held")) - 1))
    return placed.join(F.broadcast(sizes), "cell").select("*", part.alias("part"), every.alias("with")).select(
        *placed.columns,
        F.when(F.col("member"), F.col("part")).otherwise(F.col("with")).alias("members"),
        F.when(F.col("member"), F.col("with")).otherwise(F.col("part")).alias("visitors"),
    )


def near_duplicates(
    vectors: DataFrame, path: str, similarity: float = 0.95, recall: float = 0.99, centroids: int = 32, sample_size: int = 20_000
) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors``
    (vec_id, embedding).

    ``n_links`` counts the other rows linked directly; ``component_id`` is the
    smallest vec_id that links reach. Vectors that are null, zero or not
    finite, or whose length differs from most, link with nothing. Each pair is
    looked for from both sides, so fewer are missed than ``recall`` allows.
    The codebooks are fitted on ``sample_size`` vectors; all are indexed.
    """
    rows = vectors.select("vec_id", "embedding")
    fit = sample(rows.where(usable("embedding")), sample_size)
    if not len(fit) or fit.shape[1] < 2:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    grid = fit_grid(fit, similarity, recall, centroids)
    good = usable("embedding") & (F.size("embedding") == grid.length)
    classes = materialize(rows.where(good).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), path)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                moves, own = grid.moves(units(part["embedding"]))
                near = (moves[0][:, :, None] + moves[1][:, None, :] <= grid.reach).reshape(len(own), -1)
                row, cell = np.nonzero(near)
                row, cell = np.concatenate([np.arange(len(own)), row]), np.concatenate([own, cell])
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(own[row]), pa.array(cell), pa.array(np.arange(len(row)) < len(own))],
                    ["embedding", "id", "copies", "own", "cell", "member"],
                )

    placed = classes.mapInArrow(visit, "embedding array<float>, id long, copies long, own long, cell long, member boolean")
    found = materialize(
        in_blocks(placed).groupBy("cell", "members", "visitors").applyInArrow(lambda t: _check_block(t, grid, similarity), "id long, other long, n long"), path
    )
    linked = components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")), path)
    counts = found.where("other is null").groupBy("id").agg(F.sum("n").alias("n"))
    named = classes.join(counts, "id", "left").join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    return (
        rows.where(good).join(named, "embedding").select("vec_id", "n_links", "component_id")
        .unionByName(rows.where(~F.coalesce(good, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", kept)
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors in the whole table."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "embeddings")), run_dir(spark, "vector_dedup"))
