"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark hands each task its own rows. There a text is cut into pieces by the
split pattern, and the distinct pieces become rows of (piece, position,
token). A recursive query joins neighbouring tokens with the merge table and
contracts each piece's leftmost pair of lowest rank until no pair is left. A
second query joins tokens with their bytes and puts them together in order.
Pieces met before are taken from a bounded memo, so the queries see each
common word once.

No rows are shuffled; memory per task is bounded by the memo and the longest
text. Null texts count as empty. Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexkit.llm.memo import Memo, slices
from indexkit.sources.tables import table_path

# The public split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MERGE = """
with recursive state as (
    select piece, pos, token, next, false as done from pieces
    union all
    (with best as materialized (
        select l.piece,
               min(m.merged::bigint << 31 | l.pos) as pair,
               arg_min(l.next, m.merged::bigint << 31 | l.pos) as gone,
               arg_min(r.next, m.merged::bigint << 31 | l.pos) as next
        from state l
        join state r on r.pos = l.next
        join merges m on m.pair = (l.token::bigint << 32 | r.token)
        where not l.done
        group by l.piece)
    select s.piece, s.pos,
           case when s.pos = b.pair & 2147483647 then (b.pair >> 31)::int else s.token end,
           case when s.pos = b.pair & 2147483647 then b.next else s.next end,
           b.pair is null
    from state s left join best b on b.piece = s.piece
    where not s.done and (b.gone is null or s.pos <> b.gone))
)
select piece, list(token order by pos) as tokens from state where done group by piece order by piece
"""

_DECODE = """
select t.piece, string_agg(v.chars, '' order by t.pos) as chars
from tokens t join vocabulary v on v.token = t.token
group by t.piece order by t.piece
"""


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once where the job starts; it has a
    fixed size and travels with the tasks."""
    return Path(path).read_bytes()


class Codec:
    """Encodes pieces and decodes token sequences, many at a time."""

    def __init__(self, rank_file: bytes, memo_size: int = 120_000_000) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        pairs = [
            (self.ranks[t[:k]] << 32 | self.ranks[t[k:]], rank)
            for t, rank in self.ranks.items()
            for k in range(1, len(t))
            if t[:k] in self.ranks and t[k:] in self.ranks
        ]
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "128MB"})
        pair, merged = zip(*pairs, strict=True)
        self.db.register("merge_rows", pa.table({"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int32())}))
        self.db.execute("create table merges as select * from merge_rows")
        # each byte as the character of the same number, since text can be aggregated in order
        chars = [t.decode("latin-1") for t in self.ranks]
        self.db.register("vocabulary_rows", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "chars": chars}))
        self.db.execute("create table vocabulary as select * from vocabulary_rows")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = Memo(self._pieces, memo_size)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's tokens as 32-bit integers in bytes."""
        out = [np.int32(self.ranks[p]).tobytes() if p in self.ranks else b"" for p in pieces]
        rest = [i for i, tokens in enumerate(out) if not tokens]
        if rest:
            rows = _positions([pieces[i] for i in rest], np.uint8)
            self.db.register("pieces", rows.set_column(2, "token", pa.array(self.single[rows["token"]])))
            merged = self.db.sql(_MERGE).to_arrow_table()["tokens"].combine_chunks()
            values, ends = merged.values.to_numpy(), merged.offsets.to_numpy()
            for i, a, b in zip(rest, ends, ends[1:], strict=False):
                out[i] = values[a:b].tobytes()
        return out

    def decode(self, sequences: list[bytes]) -> list[bytes]:
        """The bytes of each token sequence; an empty one gives none."""
        self.db.register("tokens", _positions(sequences, np.int32))
        found = self.db.sql(_DECODE).to_arrow_table()
        out = [b""] * len(sequences)
        for i, chars in zip(found["piece"].to_pylist(), found["chars"].to_pylist(), strict=True):
            out[i] = chars.encode("latin-1")
        return out

    def _pieces(self, pieces: list[str]) -> Iterable[tuple[bytes, bytes]]:
        tokens = self.merge([p.encode() for p in pieces])
        return zip(tokens, self.decode(tokens), strict=True)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """For each text its tokens, and the bytes that these decode to."""
        cut = [self.split(t) for t in texts]
        known = self.pieces(chain.from_iterable(cut))
        tokens, decoded = [], []
        for pieces in cut:
            both = [known[p] for p in pieces]
            tokens.append(b"".join([t for t, _ in both]))
            decoded.append(b"".join([d for _, d in both]))
        return tokens, decoded


def _positions(groups: list[bytes], kind: type) -> pa.Table:
    """A row for each value in each group: the group's number, the value's
    position and that of the next value in the group, or -1."""
    values = np.frombuffer(b"".join(groups), kind)
    sizes = np.fromiter(map(len, groups), np.int64, len(groups)) // values.itemsize
    following = np.arange(1, len(values) + 1, dtype=np.int32)
    following[np.cumsum(sizes)[sizes > 0] - 1] = -1
    return pa.table({
        "piece": np.repeat(np.arange(len(groups), dtype=np.int32), sizes),
        "pos": np.arange(len(values), dtype=np.int32),
        "token": values,
        "next": following,
    })


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> Codec:
    """One codec for each Python worker, kept between tasks."""
    return Codec(rank_file)


def encode(df: DataFrame, rank_file: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``ids`` (array of int) and ``decoded`` (binary).

    ``ids`` are the tokens of the whole text without special tokens;
    ``decoded`` is what they decode to. Other columns are left out, so their
    names cannot clash; ``keep`` must not hold ``ids`` or ``decoded``.
    """
    rows = df.select(*[F.col(c) for c in keep], F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for a, b in slices(texts, 2_000_000):
                tokens, decoded = own.encode(texts[a:b])
                ends = np.cumsum([0, *(len(t) // 4 for t in tokens)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(tokens), np.int32))
                kept = [c.slice(a, b - a) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, ids, pa.array(decoded, pa.binary())], [*batch.schema.names[:-1], "ids", "decoded"])

    return rows.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the bytes
    they decode to.

    ``tokenizer_dir`` holds the rank file and defaults to TOKENIZER_DIR.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encoded_digests(docs, tokenizer_dir)


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space)
    and decoded_sha256 for each row of ``docs``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
