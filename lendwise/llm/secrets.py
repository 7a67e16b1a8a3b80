"""Secrets in texts, found through a trigram index.

Every pattern is turned into a Boolean query: a text can match only if it holds all trigrams of at
least one of the pattern's alternatives.  One scan posts each text under the trigrams that the
queries name, the postings are intersected, and only texts that fulfil a query are searched with its
pattern.  A pattern without mandatory trigrams, such as a run of hex digits, is searched everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.session import written

#: Alternatives followed through a pattern; beyond that its parts count as unknown text.
MOST_ALTERNATIVES = 64
#: A set of at most so many characters counts as alternatives.
FEW = 6


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``part`` has at least ``least`` characters."""

    kind: str
    pattern: str
    part: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        part=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _strings(tokens) -> list[tuple[str, ...]] | None:
    """The alternatives of a pattern, each as the strings that occur in it in this order; None: too many to list.

    Unknown text may lie between the strings of an alternative.
    """
    found: list[tuple[str, ...]] = [("",)]
    for kind, value in tokens:
        if kind is op.LITERAL:
            new = [(chr(value).lower(),)]
        elif kind is op.IN and len(value) <= FEW and all(k is op.LITERAL for k, _ in value):
            new = [(chr(c).lower(),) for _, c in value]
        elif kind is op.SUBPATTERN:
            new = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(x) for x in value[1]]
            new = None if None in parts else [x for part in parts for x in part]
        elif kind is op.MAX_REPEAT and value[1] == 1:
            new = _strings(value[2])
            new = new and new + [("",)] * (value[0] == 0)
        else:
            new = None
        joined = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in found for b in new or [("", "")]]
        found = list(dict.fromkeys((x[0], *(y for y in x[1:-1] if len(y) > 2), *x[1:][-1:]) for x in joined))
        if len(found) > MOST_ALTERNATIVES:
            return None
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: a match holds all trigrams of one set.  Empty: any text may match."""
    found = _strings(parser.parse(pattern)) or [("",)]
    sets = {frozenset(s[i : i + 3] for s in strings for i in range(len(s) - 2)) for strings in found}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(trigram, doc_id) for each of ``trigrams`` that a text holds in upper or lower case."""
    lower = F.lower(F.col(text))
    held = F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select(F.explode(held).alias("trigram"), F.col(doc_id).alias("doc_id"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, kinds): the indexed rules that may match a text, for ids with any such rule."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    held = postings(docs, trigrams, text, doc_id).groupBy("doc_id").agg(
        *(F.bool_or(F.col("trigram") == t).alias(f"t{i}") for i, t in enumerate(trigrams))
    )

    def fulfilled(query: list[frozenset[str]]) -> Column:
        sets = [reduce(Column.__and__, (F.col(f"t{trigrams.index(t)}") for t in sorted(s))) for s in query]
        return reduce(Column.__or__, sets)

    kinds = F.array_compact(F.array(*(F.when(fulfilled(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, kind and end of each match, from the lengths of the matches and of the text between them."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = matches if rule.part == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.part))
    gaps = F.split(text, rule.pattern, -1)
    start_at = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done.at + F.length(x.gap)
        end = start + F.length(x.match)
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        spans = F.when(F.length(x.part) >= rule.least, F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    zipped = F.arrays_zip(matches.alias("match"), parts.alias("part"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    return F.when(F.rlike(text, F.lit(rule.pattern)), F.aggregate(zipped, start_at, add).spans)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, kind, end), by start, then kind.

    Positions count code points, ends are exclusive, and ``kind`` is the rule's place in ``rules``.
    Matches of one rule don't overlap; those of different rules may.  Null and empty texts have none.
    Repeated ids are fine: a text is searched if any text of its id is a candidate.  A column of
    ``docs`` named ``secrets`` is replaced.
    """
    # Once written, the list has a known size: if it is small, Spark sends it to every task and no text is shuffled.
    found = written(candidates(docs, rules, text, doc_id), "secret-candidates").withColumnsRenamed({"doc_id": "__id", "kinds": "__kinds"})
    joined = docs.join(found, docs[doc_id].eqNullSafe(found["__id"]), "left")
    body = F.coalesce(joined[text], F.lit(""))
    per_rule = []
    for i, rule in enumerate(rules):
        spans = _spans(body, rule, i)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("__kinds", rule.kind), spans)
        per_rule.append(F.coalesce(spans, F.array().cast("array<struct<start:int,kind:int,end:int>>")))
    return joined.withColumn("secrets", F.array_sort(F.concat(*per_rule))).drop("__id", "__kinds")


def mask_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every stretch that lies in a secret replaced; overlapping secrets become one mask."""
    start_at = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, x: Column) -> Column:
        kept = F.array(F.substring(text, done.at + 1, x.start - done.at), F.lit(mask))
        parts = F.when((x.start >= done.at) & ((x.start > 0) | (F.size(done.parts) == 0)), F.concat(done.parts, kept))
        return F.struct(F.greatest(done.at, x.end).alias("at"), F.coalesce(parts, done.parts).alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start_at, cut, join)).otherwise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's secrets: how many of each base kind, and where they and further kinds lie."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    names = F.array(*(F.lit(r.kind) for r in RULES))
    base = F.filter("secrets", lambda s: s.kind < len(BASE_RULES))

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")

    return find_secrets(docs).select(
        "doc_id",
        *(number(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
