"""Personal data in texts: strict rules, and boosted trees for looser forms.

Rules find e-mail and IP addresses, payment cards and international phone
numbers; what they find always counts. Generators then propose whatever might
be a spelled-out address, a phone number without its country or a bank account.
They miss little and propose much that is none. Boosted trees score each
proposal by its form and by the text around it, and one that passes the border
of its kind counts too. Where several overlap, the one furthest above its border
stays.

The trees are fitted to examples made up here: numbers and addresses of
personal and of other kinds, written into passages of the given texts. The border of
a kind is the lowest, from even odds on, at which held-out examples reach the
wanted precision; if none does, the kind is left out.

Patterns never look at a character more often than a fixed number of times, so
very long texts take time in proportion. Null and empty texts hold nothing;
repeated rows give repeated results.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexkit.llm import boosting
from indexkit.sources.tables import table_path

BASE_KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("spelled_email", "local_phone", "bank_account")
KINDS = BASE_KINDS + LOOSE_KINDS
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
Span = tuple[str, int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
SPELLED = re.compile(r" ?[\[( ]at[\]) ] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]++)+")
NUMERIC = re.compile(r"[0-9+(][0-9+(). /-]*")  # every number below lies within one of these
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
GROUPS = re.compile(r"(?:\(\+?|\+)?(?<![0-9])[0-9]++(?:\)?[ ./-]{1,2}\(?[0-9]++)+|(?<![0-9])0[0-9]{8,14}(?![0-9])")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}(?![A-Za-z0-9]))?")
NO_DIGITS = {ord(c): None for c in "+(). /-"}


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def _addresses(text: str, host: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses whose host part, with the sign before it, matches ``host``."""
    free = 0
    for m in host.finditer(text):
        start = free + len(text[free : m.start()].rstrip(LOCAL))
        if start < m.start():
            yield start, m.end()
        free = m.end() if start < m.start() else m.start() + 1


def rule_spans(text: str) -> list[Span]:
    """What the strict rules find, leftmost first within each kind."""
    found = [("email", a, b) for a, b in _addresses(text, HOST)]
    for n in NUMERIC.finditer(text):
        part, at = n[0], n.start()
        if len(part) < 7:
            continue
        for m in IP.finditer(part):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", at + m.start(), at + m.end()))
        for m in CARD.finditer(part):
            digits = m[0].translate(NO_DIGITS)
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", at + m.start(), at + m.end()))
        for m in PHONE.finditer(part):
            if 9 <= len(m[0].translate(NO_DIGITS)) <= 15:
                found.append(("phone", at + m.start(), at + m.end()))
    return found


def proposals(text: str) -> list[Span]:
    """What might be personal data in a looser form and is no part of a longer
    word; spans may overlap."""
    found = [("spelled_email", a, b) for a, b in _addresses(text, SPELLED)]
    for n in NUMERIC.finditer(text):
        if len(n[0]) >= 7:
            for m in GROUPS.finditer(n[0]):
                if 7 <= len(m[0].translate(NO_DIGITS)) <= 15:
                    found.append(("local_phone", n.start() + m.start(), n.start() + m.end()))
    found += [("bank_account", m.start(), m.end()) for m in ACCOUNT.finditer(text)]
    return [s for s in found if not (text[max(0, s[1] - 1) : s[1]].isalnum() or text[s[2] : s[2] + 1].isalnum())]


# Words before a number that speak for or against a person's contact data.
CONTACT = re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|contact|mail|e-mail|email|write to|reach|iban|account|bank)\b")
OTHER = re.compile(r"(?i)\b(?:page|pages|isbn|version|date|dated|order|price|chapter|model|part|item|on|in|from|between|figure|table|serial)\b")
REACH = 24  # characters of context on each side


def features(text: str, span: Span) -> list[float]:
    """A proposal's form and surroundings as numbers."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - REACH) : start], text[end : end + REACH]
    groups = re.findall("[0-9]+", value)
    sizes = [len(g) for g in groups] or [0]
    label = re.search("[A-Za-z0-9]*$", value)[0]
    code = value.replace(" ", "")
    check = kind == "bank_account" and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    return [
        LOOSE_KINDS.index(kind), len(value), sum(sizes), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        *[value.count(c) for c in ".-/ ("], value.startswith(("0", "(")), any(len(g) == 4 and g[:2] in ("18", "19", "20") for g in groups),
        check, len(label), label.islower(), "[" in value or "(at" in value, " dot " in value,
        bool(CONTACT.search(before)), bool(OTHER.search(before)), before[-1:].isspace(), after[:1].isspace(),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
    ]


@dataclass(frozen=True)
class Detector:
    """Fitted trees and, for each loose kind, the log odds it must reach."""

    trees: boosting.Trees
    border: dict[str, float]

    def __call__(self, text: str) -> list[Span]:
        """All spans in a text by start, then in the order of ``KINDS``."""
        found = rule_spans(text)
        open_spans = [s for s in proposals(text) if self.border[s[0]] < np.inf]
        if open_spans:
            scores = self.trees.score(np.array([features(text, s) for s in open_spans], float))
            above = sorted((self.border[s[0]] - x, s) for s, x in zip(open_spans, scores.tolist(), strict=True))
            found += _apart([s for x, s in above if x <= 0], found)
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _apart(spans: Iterable[Span], taken: list[Span]) -> list[Span]:
    """Spans that overlap neither ``taken`` nor an earlier one of their own."""
    spans, kept = list(spans), []
    places = np.zeros(max([e for _, _, e in [*spans, *taken]], default=0), bool)
    for _, a, b in taken:
        places[a:b] = True
    for s in spans:
        if not places[s[1] : s[2]].any():
            places[s[1] : s[2]] = True
            kept.append(s)
    return kept


def _made_up(rng: random.Random, words: list[str]) -> tuple[str, bool]:
    """An invented number or address, perhaps with a word that announces it, and
    whether it would be personal data."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    sep, name, host = rng.choice(" -./"), rng.choice(words), rng.choice(words)
    year, month, day = rng.randint(1900, 2040), rng.randint(1, 12), rng.randint(1, 28)
    country, body = rng.choice(["DE", "FR", "GB", "NL", "ES"]), digits(rng.choice([14, 18, 20]))
    check = 98 - int(body + "".join(str(int(c, 36)) for c in country) + "00") % 97
    account = f"{country}{check:02d}{body}"
    spaced = " ".join(account[i : i + 4] for i in range(0, len(account), 4))
    personal = {
        "phone": [f"({digits(3)}) {digits(3)}-{digits(4)}", sep.join(("0" + digits(2), digits(3), digits(4))), f"0{digits(rng.randint(2, 4))}/{digits(rng.randint(5, 8))}", f"0{digits(2)} {digits(4)} {digits(4)}"],
        "mail": [f"{name}{a}{host}{d}{rng.choice(['com', 'org', 'net', 'de'])}" for a, d in ((" (at) ", " (dot) "), (" [at] ", "."), ("[at]", "[dot]"), (" at ", " dot "))],
        "iban": [account, spaced],
    }
    other = {
        "date": [f"{year}-{month:02d}-{day:02d}", f"{day:02d}.{month:02d}.{year}", f"{month}/{day}/{year}", f"{year}-{month:02d}-{day:02d} {digits(2)}"],
        "from": [f"{year}-{year + rng.randint(1, 9)}", f"{year} - {year + rng.randint(1, 9)}"],
        "isbn": [f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}"],
        "price": [f"{digits(3)}.{digits(3)}.{digits(3)}", f"{digits(4)}.{digits(6)}"],
        "version": [f"{digits(1)}.{digits(2)}.{digits(5)}", f"{digits(2)}-{digits(3)}-{digits(2)}"],
        "table": [" ".join(digits(rng.randint(1, 4)) for _ in range(rng.randint(3, 6)))],
        "serial": [f"{rng.choice(['AB', 'XK', 'ID'])}{digits(2)} {digits(4)} {digits(4)}", f"{rng.choice(['AB', 'XK'])}{digits(14)}"],
        "look": [f"{name} at {host}.{rng.choice(words)}", f"{name} at {host}.{rng.choice(words).title()}"],
    }
    real = rng.random() < 0.5
    kinds = personal if real else other
    word = rng.choice(list(kinds))
    cue = f"{word} " if rng.random() < 0.4 else ""
    return cue + rng.choice(kinds[word]), real


def examples(passages: list[str], count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of proposals in passages with one invented value
    each. A proposal that isn't within a personal value counts as wrong."""
    rng, x, y = random.Random(seed), [], []
    usable = [p.split() for p in passages if len(p.split()) > 4] or [["a", "text", "without", "any", "numbers"]]
    for _ in range(count):
        words = rng.choice(usable)
        plain = [w for w in words if w.isalpha()] or ["name"]
        value, real = _made_up(rng, plain)
        at = rng.randrange(len(words))
        start = len(" ".join(words[:at])) + (at > 0)
        text = " ".join([*words[:at], value, *words[at:]])
        for s in proposals(text):
            x.append(features(text, s))
            y.append(real and start <= s[1] and s[2] <= start + len(value))
    return np.array(x, float), np.array(y, float)


def fit(passages: list[str], count: int = 8000, precision: float = 0.98, seed: int = 1) -> Detector:
    """A detector fitted to ``count`` invented examples; a quarter of them is
    held out and sets the borders."""
    trees = boosting.fit(*examples(passages, count - count // 4, seed))
    x, y = examples(passages, count // 4, seed + 1)
    score, border = trees.score(x), {}
    for i, kind in enumerate(LOOSE_KINDS):
        mine = np.flatnonzero(x[:, 0] == i)
        mine = mine[np.argsort(-score[mine], kind="stable")]
        right = np.cumsum(y[mine]) / np.arange(1, len(mine) + 1)
        good = np.flatnonzero((right >= precision) & (score[mine] >= 0))
        border[kind] = float(score[mine][good[-1]]) if len(good) else np.inf
    return Detector(trees, border)


def passages(docs: DataFrame, limit: int = 2000, size: int = 300) -> list[str]:
    """Passages of ``size`` characters from up to ``limit`` texts, chosen by
    hashes. Each task leaves only its part of about twice as many."""
    part = min(1.0, 2 * limit / max(1, docs.count()))
    chosen = F.xxhash64("doc_id", F.lit("passage"))
    place = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - size, F.lit(1)))
    some = docs.where("text <> ''").where(F.pmod(chosen, F.lit(1 << 40)) < part * (1 << 40))
    cut = some.select(chosen.alias("h"), F.substring("text", place.cast("int"), F.lit(size)).alias("p"))
    return [r.p for r in cut.orderBy("h", "p").limit(limit).collect()]


def find(df: DataFrame, detector: Detector, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``spans``: kind, start and end in code points.

    Other columns are left out, so their names cannot clash; ``keep`` must not
    hold ``spans``.
    """
    rows = df.select(*[F.col(c) for c in keep], F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("spans", SPANS)])
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in detector(t.as_py())] for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, listed)], [*batch.schema.names[:-1], "spans"])

    return rows.mapInArrow(each, schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by strict kind, all spans as
    ``kind:start:end`` joined by commas, and a digest of the strict ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find(docs, fit(passages(docs)))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    strict = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
