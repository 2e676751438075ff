"""Mixing sources to target weights by hierarchical budgets.

Sources form a tree, such as domain, language, source. A token budget is
handed down it by weight, level by level. A node gets no more than its documents
can give in the allowed epochs; what it cannot use goes to its siblings, and only
what all of them cannot use returns to the level above. Each leaf reads its
documents in a seeded order of its own for every epoch, and takes the prefix that
fills its budget.

The prefix is found by summing tokens in narrow ranges of the random order
first, so only one range of each leaf is ever sorted. A leaf has more ranges the
more rows it holds. Plans of many leaves are joined like any other table; only
those of proven size are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexkit.sources.tables import materialize, run_dir, table_path

RANGE_ROWS = 20  # rows of a leaf that one range holds on average
SMALL = 100_000  # leaves up to which their plan is broadcast


def share_out(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, up to
    their ``capacity``, as ``share``. What a full node leaves goes to the others
    by weight; nodes of weight 0 get what all others leave, by capacity.

    Nodes fill up in the order of capacity per weight, so running sums tell
    which are full.
    """
    weighted, w, c = F.col("weight") > 0, F.col("weight"), F.col("capacity")
    whole = Window.partitionBy("parent", "weighted")
    order = whole.orderBy("ratio", "node")
    rows = nodes.withColumn("weighted", weighted).withColumn("ratio", F.when(weighted, c / w))
    left = F.greatest(F.lit(0.0), F.col("budget") - (F.sum(c).over(order) - c))
    rows = rows.withColumn("full", weighted & (F.col("ratio") <= left / (F.sum(w).over(whole) - F.sum(w).over(order) + w) * (1 + 1e-9)))
    family = Window.partitionBy("parent")
    total = lambda which, what: F.coalesce(F.sum(F.when(which, what)).over(family), F.lit(0.0))
    spare = F.greatest(F.lit(0.0), F.col("budget") - total(F.col("full"), c))
    level = F.try_divide(spare, total(weighted & ~F.col("full"), w))
    rest = F.when(total(weighted & ~F.col("full"), F.lit(1.0)) > 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.try_divide(spare, total(~weighted, c))))
    share = F.when(F.col("full"), c).when(weighted, level * w).otherwise(F.coalesce(rest * c, F.lit(0.0)))
    return rows.select("node", share.alias("share"))


def budgets(leaves: DataFrame, weights: Mapping[tuple, float], fraction: float, epochs: int) -> DataFrame:
    """Tokens to take from each leaf, as ``node`` (its path as JSON) and
    ``share``. ``leaves`` has a column for each level of the tree, and tokens.

    ``weights`` names nodes by their path. Children that it does not name
    weigh as much as they hold, relative to their siblings, and share what the
    named ones leave of a total of one. If these leave nothing, the unnamed ones
    get the part of the budget that they hold of all tokens.
    """
    levels = [c for c in leaves.columns if c != "tokens"]
    held = float(leaves.agg(F.sum("tokens")).first()[0] or 0)
    shares = None
    for k in range(1, len(levels) + 1):
        path = levels[:k]
        parent = F.to_json(F.struct(*path[:-1])) if k > 1 else F.lit("")
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("holds")).select("holds", F.to_json(F.struct(*path)).alias("node"), parent.alias("parent"))
        rows = [(*p, float(w)) for p, w in weights.items() if len(p) == k]
        named = leaves.sparkSession.createDataFrame(rows, ", ".join(f"{c} string" for c in path) + ", named double")
        nodes = nodes.join(F.broadcast(named.select(F.to_json(F.struct(*path)).alias("node"), "named")), "node", "left")
        family = Window.partitionBy("parent")
        of = lambda which, what: F.coalesce(F.sum(F.when(which, F.col(what))).over(family), F.lit(0.0))
        known, unknown = F.col("named").isNotNull(), F.col("named").isNull()
        left = 1 - of(known, "named")
        # named weights, summed in floating point, can be all
        free = F.when(left < 1e-9, of(known, "named") * F.coalesce(F.try_divide(of(unknown, "holds"), of(known, "holds")), F.lit(1.0))).otherwise(left)
        weight = F.coalesce("named", free * F.try_divide(F.col("holds"), of(unknown, "holds")), F.lit(0.0))
        nodes = nodes.select("node", "parent", weight.alias("weight"), (F.col("holds") * epochs).alias("capacity"))
        if shares is None:
            nodes = nodes.withColumn("budget", F.lit(min(fraction, float(epochs)) * held))
        else:
            nodes = nodes.join(shares.select(F.col("node").alias("parent"), F.col("share").alias("budget")), "parent")
        shares = share_out(nodes)
    return shares


def mix(
    docs: DataFrame, tree: Sequence[Column], tokens: Column, weights: Mapping[tuple, float], fraction: float, path: str, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """The chosen rows of ``docs`` as struct ``doc``, each with ``tokens`` and
    ``times``, how many epochs use it.

    ``fraction`` is the budget relative to all tokens. ``tree`` gives a row's
    path of text values; null is a value of its own. A leaf ends with the
    document that brings it nearest to its budget. Rows without tokens are not
    chosen. What each leaf holds and gives is written below ``path``.
    """
    names = [f"level{i}" for i in range(len(tree))]
    placed = docs.select(
        F.to_json(F.struct(*[c.cast("string").alias(n) for c, n in zip(tree, names, strict=True)])).alias("leaf"),
        *[c.cast("string").alias(n) for c, n in zip(tree, names, strict=True)],
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
        F.xxhash64(*docs.columns).alias("row"),
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
    ).where("tokens > 0")
    held = materialize(placed.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), path)
    shares = budgets(held.select(*names, "tokens"), weights, fraction, epochs)
    whole = F.least(F.lit(epochs), F.floor(F.col("share") / F.col("tokens") * (1 + 1e-12))).cast("int")
    plan = held.join(shares, held["leaf"] == shares["node"]).withColumn("whole", whole).select(
        "leaf", "whole", (F.col("share") - F.col("whole") * F.col("tokens")).alias("rest"), (1 + F.floor(F.col("rows") / RANGE_ROWS)).alias("ranges")
    )
    leaves = materialize(plan, path)
    sized = F.broadcast if leaves.count() <= SMALL else lambda df: df
    order = F.xxhash64("row", F.lit(seed), "whole")  # each epoch has its own
    at = F.shiftright(F.shiftrightunsigned(order, 33) * F.col("ranges"), 31)
    ordered = placed.join(sized(leaves), "leaf").withColumn("order", order).withColumn("range", at)
    sums = ordered.groupBy("leaf", "range").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    before = F.sum("sum").over(Window.partitionBy("leaf").orderBy("range")) - F.col("sum")
    last = (
        sums.withColumn("before", before).where("before <= rest and before + sum > rest")
        .select("leaf", F.col("range").alias("last"), "before")
    )  # one row for each leaf
    cut = ordered.join(sized(last), "leaf", "left")
    inside = cut.where("range = last")
    upto = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0))
    taken = inside.withColumn("upto", upto + F.col("before")).withColumn("more", (F.col("upto") - F.col("tokens") / 2 <= F.col("rest")).cast("int"))
    others = cut.where("last is null or range <> last").withColumn("more", F.coalesce((F.col("range") < F.col("last")).cast("int"), F.lit(0)))
    columns = ["doc", "tokens", (F.col("whole") + F.col("more")).alias("times")]
    return others.select(*columns).unionByName(taken.select(*columns)).where("times > 0")


# The mixture that documents are brought to: forms by length, then languages.
# Sources weigh as much as they hold.
FORMS = {("long",): 0.4, ("medium",): 0.45, ("short",): 0.15}
LANGUAGES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
WEIGHTS = FORMS | {(*form, lang): w for form in FORMS for lang, w in LANGUAGES.items()}


def mix_documents(docs: DataFrame, fraction: float, epochs: int, seed: int = 0) -> DataFrame:
    """``mix`` for tables with text, lang and source. A text's length tells
    its form; four bytes count as a token."""
    size = F.octet_length("text")
    form = F.when(size < 1000, "short").when(size < 5000, "medium").otherwise("long")
    path = run_dir(docs.sparkSession, "mixing")
    return mix(docs, [form, F.col("lang"), F.col("source")], F.ceil(size / 4), WEIGHTS, fraction, path, epochs, seed)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture of as many tokens as all documents have, from up to three
    epochs of each source: which documents are used, and how often."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_documents(docs, 1.0, 3).select("doc.doc_id", "doc.lang", "doc.source", "tokens", "times")
