"""Secret scans with an incremental ledger of blobs.

Every version of a text is addressed by its content. A ledger notes which blob
was scanned by which version of which rule, and what was found. A scan reads
each blob once, applies only the rules whose version has not seen it, adds a
new part to the ledger, and joins the findings back to every row that has the
text. Old ledger parts are never changed, so a stopped scan loses only its own
part. All of it is Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexkit.sources.tables import committed_versions, run_dir, table_path, write_version


@dataclass(frozen=True)
class Rule:
    """A pattern, and the shortest value its group must have to count."""

    kind: str
    pattern: str
    group: int
    shortest: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


# A private key reaches to its END line. One that was cut off reaches over its
# header fields and the base64 that follows: long runs and one more for the last
# line, or whole lines of any length. Possessive groups keep the matcher's stack
# small on long keys.
GAP = r"""(?:[\x20\t\r\n"'>]|\\[nr])++"""  # also as it stands in quoted strings
BASE64 = "[A-Za-z0-9+/=]"
PEM = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{GAP}[A-Z][A-Za-z]+-[A-Z][A-Za-z]+:[^\r\n\\]*+)*+"
    rf"(?:(?:{GAP}{BASE64}{{20,}}+)++(?:{GAP}{BASE64}++)?+|(?:{GAP}{BASE64}++(?![^\r\n\\\"']))*+))"
)

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("pem", PEM, 0, 1, version=2),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, scanned array<string>, spans {SPANS}"
GAPS = "array<struct<start: int, end: int>>"
BLOCK = 256  # items whose results are gathered together
PIECE = 1024  # code points in a piece of a text that is masked


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column, Column]], finish: Callable[[Column, Column], Column]) -> Column:
    """Walk over ``items`` with a place in the text that starts at 0.

    ``step(at, item)`` gives the next place, whether the item has a result, and
    the result; ``finish(at, results)`` gets the last place and all results, an
    array of type ``kind``. Growing an array copies it, so results are gathered
    in blocks, and the time stays near the number of items.
    """

    def add(state: Column, item: Column) -> Column:
        at, some, result = step(state.at, item)
        return F.struct(at.alias("at"), F.when(some, F.concat(state.found, F.array(result))).otherwise(state.found).alias("found"))

    def block(state: Column, part: Column) -> Column:
        start = F.struct(state.at.alias("at"), F.array().cast(kind).alias("found"))
        return F.aggregate(part, start, add, lambda s: F.struct(s.at.alias("at"), F.concat(state.found, F.array(s.found)).alias("found")))

    def walk(whole: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / BLOCK).cast("int")), lambda i: F.slice(whole, i * BLOCK + 1, BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
        return F.aggregate(parts, start, block, lambda s: finish(s.at, F.flatten(s.found)))

    return bound(items, walk)


def spans(text: Column, rule: Rule) -> Column:
    """A rule's matches in order: kind, start and end in code points.

    The pieces between matches and the matches themselves add up to the text,
    so their lengths give the places.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("whole"), F.length(v).alias("value")))
    steps = F.zip_with(F.split(text, rule.pattern, -1), sizes, lambda p, s: F.struct(F.length(p).alias("gap"), s.whole.alias("whole"), s.value.alias("value")))

    def step(at: Column, s: Column) -> tuple[Column, Column, Column]:
        start = at + s.gap
        end = start + F.coalesce(s.whole, F.lit(0))
        return end, s.value >= rule.shortest, F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"))

    return F.when(text.rlike(rule.pattern), running(steps, SPANS, step, lambda _, found: found)).otherwise(F.array().cast(SPANS))


def scan(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the blobs of ``texts`` (column text) that the ledger at path
    ``ledger`` lacks, and return the findings of all: blob and spans, for
    blobs where any of ``rules`` found something."""
    spark = texts.sparkSession

    def read() -> DataFrame:
        parts = [f"{ledger}/{v}" for v in committed_versions(spark, ledger)]
        return spark.read.schema(LEDGER).parquet(*parts) if parts else spark.createDataFrame([], LEDGER)

    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = texts.where("text is not null").groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text"))
    if committed_versions(spark, ledger):
        seen = read().select("blob", F.explode("scanned").alias("key")).groupBy("blob").agg(F.collect_set("key").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("open", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
        blobs = blobs.where(F.size("open") > 0)
    else:
        blobs = blobs.withColumn("open", keys)
    found = [F.when(F.array_contains("open", r.key), spans(F.col("text"), r)).otherwise(F.array().cast(SPANS)) for r in rules]
    write_version(blobs.select("blob", F.col("open").alias("scanned"), F.concat(*found).alias("spans")), ledger)
    # a part may hold findings of rules that have changed since, next to current ones
    current = lambda s: reduce(lambda rest, r: rest | ((s.kind == r.kind) & F.array_contains("scanned", r.key)), rules, F.lit(False))
    return read().withColumn("spans", F.filter("spans", current)).where(F.size("spans") > 0).groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def find(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``spans``: secrets by start, then in the order of
    ``rules``. Null and empty texts have none. A column of ``docs`` that is
    called spans is replaced."""
    rank = reduce(lambda rest, i: F.when(F.col("s.kind") == rules[i].kind, i).otherwise(rest), range(len(rules)), F.lit(len(rules)))
    found = scan(docs.select("text"), ledger, rules).select("blob", F.explode("spans").alias("s"))
    ordered = found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(F.col("s.start"), rank.alias("rank"), F.col("s.end"), F.col("s.kind")))).alias("spans"))
    ordered = ordered.withColumn("spans", F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))
    return (
        docs.drop("spans").withColumn("__blob", F.sha2("text", 256)).join(ordered.withColumnRenamed("blob", "__blob"), "__blob", "left").drop("__blob")
        .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or group of overlapping ones, replaced.

    What lies between spans is put together from short pieces of the text, so
    texts with very many secrets take no longer for their length. Null texts
    stay null.
    """

    def step(at: Column, s: Column) -> tuple[Column, Column, Column]:
        return F.greatest(at, s.end), s.start >= at, F.struct(at.alias("start"), s.start.alias("end"))

    def masked(pieces: Column) -> Column:
        def cut(gap: Column) -> Column:
            first = F.floor(gap.start / PIECE).cast("int")
            around = F.slice(pieces, first + 1, F.floor(gap.end / PIECE).cast("int") - first + 1)
            return F.substring(F.array_join(around, ""), gap.start % PIECE + 1, gap.end - gap.start)

        rest = lambda at: F.array(F.struct(at.alias("start"), F.greatest(at, F.length(text)).alias("end")))
        gaps = running(spans, GAPS, step, lambda at, found: F.concat(found, rest(at)))
        return F.array_join(F.transform(gaps, cut), mark)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(pieces, masked)).otherwise(text)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as
    ``kind:start:end`` joined by commas, and a digest of those of the three
    base kinds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find(docs, run_dir(spark, "secrets"))
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
