"""Shards from a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, and each claims the first free slot it prefers, so
all hold nearly equal numbers of slots, and adding or removing a shard moves
few others. A row's key picks a slot, and the slot names the shard.

The table has a fixed size, whatever the data, and is broadcast; rows are
placed where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.sources.tables import table_path

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each of ``size`` slots.

    ``size`` must be a prime number, so that every step walks all slots, and
    should be at least a hundred times the number of shards.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be a prime number")
    at = [xxhash.xxh64_intdigest(s, seed=1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (size - 1) + 1 for s in shards]
    owner = [-1] * size
    free = size
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def place(df: DataFrame, key: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The ``key`` columns with each row's ``slot`` and ``shard``.

    Rows with equal keys share a shard; so do rows whose keys are all null.
    An empty table gives an empty result.
    """
    owner = lookup_table(shards, size)
    slots = df.sparkSession.createDataFrame(
        pa.table({"slot": pa.array(range(size), pa.int32()), "shard": [shards[i] for i in owner]})
    )
    keyed = df.select(*key, F.pmod(F.xxhash64(*key), F.lit(size)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(slots), "slot").select(*key, "slot", "shard")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """Every document's slot and shard, placed by its id."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return place(docs, ["doc_id"], [f"shard-{i:05d}" for i in range(shards)])
