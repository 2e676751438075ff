"""Merkle manifests of a table, with proofs worked out again on demand.

Each row is a leaf, the rows of a group (such as a source) form a tree, and
the roots of all groups form one more tree. ``FAN`` neighbouring nodes have one
parent. Only every second level is stored. To prove a row, Spark gathers each
aligned subtree between two stored levels, works out the level that is missing,
takes the siblings from it and forgets it again.

Leaves are numbered by a range-partitioned sort, never by a window over a group,
and no task sees more than one subtree, so a group may hold most of the table.
All levels are written to the given folder, so lost executors cost only their
own tasks.

Null values count as values of their own. Rows that agree in group and order
are ordered by digest; equal ones have leaves of their own. An empty table has
no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexkit.sources.tables import materialize

FAN = 16
SUBTREE = FAN * FAN  # nodes of one stored level below a node of the next
SIBLINGS = "array<struct<before: string, after: string>>"


def digest(values: Sequence[Column]) -> Column:
    """A row's digest: sha256 over each value's length in bytes, a colon and the
    value as text, or a dash for null."""
    parts = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256)


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree above them, leaves
    first; each ends with the trees' roots."""

    groups: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> str | None:
        row = self.top[-1].first()
        return row.digest if row else None


def build(leaves: DataFrame, group: str, order: str, path: str) -> Manifest:
    """The manifest of ``leaves``, whose column digest holds the rows' digests.

    Groups are ordered by ``group`` (nulls first, text by its bytes) and leaves
    by ``order``. Other columns stay with the leaves and come back with their
    proofs; they must not be called tree, pos, size or siblings.
    """
    groups = _levels(_number(materialize(leaves, path), group, order, path), path)
    roots = groups[-1].select(F.lit(0).alias("all"), F.col("tree").alias("member"), "digest")
    return Manifest(groups, _levels(_number(roots, "all", "member", path), path))


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf with its group's root as ``subroot``, the ``root``, and
    ``siblings``: for each level the digests before and after its node."""
    above = manifest.top[-1].select("tree", "pos", F.array().cast(SIBLINGS).alias("siblings"))
    for nodes in reversed(manifest.top[:-1]):
        above = _descend(nodes, above)
    above = above.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("pos"), "siblings", F.col("digest").alias("subroot"))
    for nodes in reversed(manifest.groups[:-1]):
        above = _descend(nodes, above, "subroot")
    return above.drop("tree", "pos").withColumn("root", F.lit(manifest.root))


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def _number(rows: DataFrame, group: str, order: str, path: str) -> DataFrame:
    """Rows with ``tree``, the same number for a whole group and rising with
    it, ``pos`` in the group, and the group's ``size``."""
    keys = [group, order, "digest"]
    # ids of a sorted partition have no gaps, and later partitions have larger ones
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__id", F.monotonically_increasing_id())
    ordered = materialize(ordered.withColumn("__part", F.shiftright("__id", 33)), path)
    whole = Window.partitionBy("__group")
    parts = ordered.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__of")).agg(F.min("__id").alias("__first"), F.count("*").alias("__rows"))
    parts = parts.select(
        "__group", "__of", F.min("__first").over(whole).alias("tree"), F.sum("__rows").over(whole).alias("size"),
        (F.sum("__rows").over(whole.orderBy("__of")) - F.col("__rows") - F.col("__first")).alias("__shift"),
    )
    found = ordered.join(parts, (F.col("__part") == F.col("__of")) & F.col(group).eqNullSafe(F.col("__group")))
    return found.select("tree", (F.col("__id") + F.col("__shift")).alias("pos"), "size", *rows.columns)


def _levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The stored levels from ``nodes`` up to the roots."""
    levels = [materialize(nodes, path)]
    while len(levels) == 1 or levels[-1].where("size > 1").take(1):
        top = F.when(F.col("size") == 1, F.col("nodes")[0]["digest"]).when(F.col("size") <= FAN, F.col("parents")[0])
        up = _subtrees(levels[-1], ["digest"]).select(
            "tree", "pos", F.ceil(F.col("size") / SUBTREE).alias("size"), top.otherwise(_join(F.col("parents"))).alias("digest")
        )
        levels.append(materialize(up, path))
    return levels


def _join(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _subtrees(level: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The nodes of each subtree in order, and their missing ``parents``."""
    node = F.struct(F.col("pos").alias("__pos"), *columns)
    found = level.groupBy("tree", F.floor(F.col("pos") / SUBTREE).alias("pos")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(node)).alias("nodes")
    )
    runs = F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FAN).cast("int"))
    return found.withColumn("parents", F.transform(runs, lambda r: _join(F.slice("nodes.digest", r * FAN + 1, FAN))))


def _descend(level: DataFrame, above: DataFrame, *inherited: str) -> DataFrame:
    """The nodes of a stored level with their siblings up to the root, from
    those of the next stored level, and columns that they take over from it."""
    columns = [c for c in level.columns if c not in ("tree", "pos", "size")]

    def around(nodes: str, start: Column, at: Column) -> Column:
        """What lies before and after place ``at`` in the run from ``start``."""
        before, after = F.slice(nodes, start + 1, at - start), F.slice(nodes, at + 2, start + FAN - 1 - at)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    def siblings(i: Column) -> Column:
        run = F.floor(i / FAN).cast("int")
        low = around("nodes.digest", run * FAN, i)
        both = F.array(low, around("parents", F.lit(0), run))
        return F.when(F.col("size") == 1, F.array().cast(SIBLINGS)).when(F.col("size") <= FAN, F.array(low)).otherwise(both)

    found = _subtrees(level, columns).join(above.select("tree", "pos", F.col("siblings").alias("above"), *inherited), ["tree", "pos"])
    proved = F.transform("nodes", lambda n, i: F.struct(n.alias("node"), siblings(i).alias("own")))
    each = found.select("tree", "above", *inherited, F.explode(proved).alias("p"))
    nodes = [F.col("p.node")[c].alias(c) for c in columns]
    return each.select("tree", F.col("p.node.__pos").alias("pos"), *nodes, *inherited, F.concat("p.own", "above").alias("siblings"))
