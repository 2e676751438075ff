"""Near-duplicate documents by SimHash and an index on fingerprint bytes.

A fingerprint has 8 bytes. Two fingerprints that differ in at most 4 bits
agree in at least 4 bytes, position by position. The inverted index has a
posting for each choice of 3 positions and the bytes there. For each pair that
meets in a posting, the bytes that it shares are tallied over all positions.
Pairs with fewer than the minimum are left, and the differing bits of the
others are counted.

Only distinct fingerprints are indexed, so copies cost nothing. A posting's
members are compared in blocks of arrays, and of the links found only those
are kept that join two groups, so a dense group gives no list of pairs. Three
fixed bytes leave 40 bits, which bounds how many fingerprints near one text a
posting can hold, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.llm.components import components
from indexkit.sources.tables import materialize, run_dir, table_path


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle give one shingle of them all; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, seed=42) for s in map(b" ".join, shingles)), np.uint64, max(1, len(words) - shingle + 1)
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        block = hashes[i : i + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def shared_bytes(differing: np.ndarray) -> np.ndarray:
    """In how many bytes two fingerprints agree, from the bits that differ."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    return 8 - np.bitwise_count(((differing & low) + low | differing) & ~low)  # a bit for each byte that is not zero


def link_postings(posting: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join near fingerprints into groups, within each posting.

    ``posting`` is sorted. Shared bytes are tallied for every pair in a posting,
    and pairs with enough of them are verified bit by bit. A link between two
    that are already in one group is left out.
    """
    prints, parent = prints.view(np.uint64), np.arange(len(prints))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    links, at, step = [], np.arange(len(prints)), 1
    while len(at := at[at + step < len(prints)]) and len(at := at[posting[at] == posting[at + step]]):
        differing = prints[at] ^ prints[at + step]
        enough = np.flatnonzero(shared_bytes(differing) >= 8 - max_bits)
        near = at[enough[np.bitwise_count(differing[enough]) <= max_bits]]
        near = near[parent[near] != parent[near + step]]
        for i in near.tolist():
            a, b = top(i), top(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(near) and (parent != (up := parent[parent])).any():
            parent = up
        step += 1
    return links


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``
    of each other, directly or through others."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must leave at least one of eight bytes equal")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), max(1, 7 - max_bits))]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    index = prints.select("fingerprint", F.explode(keys).alias("posting")).repartition("posting").sortWithinPartitions("posting")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # parts of a posting that may go on

        def found() -> pa.RecordBatch:
            posting, own = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*held, strict=True) if held else ((), ())))
            links = np.array(link_postings(posting, own, max_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([own[links[:, 0]], own[links[:, 1]]], ["a", "b"])

        for batch in batches:
            posting, own = (batch[c].to_numpy() for c in ("posting", "fingerprint"))
            if not len(posting):
                continue
            last = np.searchsorted(posting, posting[-1])
            if last or held and held[-1][0][-1] != posting[0]:
                held.append((posting[:last], own[:last]))
                yield found()
                held = []
            held.append((posting[last:], own[last:]))
        yield found()

    return index.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, path: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``docs``.

    ``component_id`` is the smallest doc_id among the documents that links of
    at most ``max_bits`` differing bits reach. Documents without words, null
    texts included, have fingerprint zero and are linked like any other. Other
    columns are not read. Intermediate tables are written below ``path``.
    """
    found = materialize(fingerprints(docs, shingle), path)
    classes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = components(near_links(classes.select("fingerprint"), max_bits), path)
    grouped = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), run_dir(spark, "simhash"))
