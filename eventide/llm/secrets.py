"""Find credentials with regular expressions behind a trigram index.

Every rule's expression is turned into a condition on trigrams that any match must
contain. The index lists, for each trigram that some rule needs, the documents holding it.
Intersecting those lists leaves few candidates per rule, which the expression then
verifies. A rule that no trigram is sure to occur in scans every document. All
of it runs as DataFrame functions.
"""

from __future__ import annotations

import re._parser as regex_tree
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feed import read_table

# Literal strings followed at once while reading an expression.
MOST_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """``value_group`` of a match must have ``least_value`` characters, or the match is dropped."""

    kind: str
    pattern: str
    value_group: int = 0
    least_value: int = 0


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"(?:ghp_|gho_|ghu_|ghs_|ghr_)[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"(?:xoxa-|xoxb-|xoxp-|xoxr-|xoxs-)[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[0-9A-Za-z_-]+", 0, 39),
    Rule("stripe", r"(?:sk_live_|rk_live_)[0-9A-Za-z]+", 0, 32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]
# Kinds that make up the plain report, in its order.
PLAIN = ["assign", "access", "hex"]


def required_strings(pattern: str) -> list[set[str]]:
    """Groups of lower-case strings; any match contains a string of each group."""
    groups: list[set[str]] = []
    current = {""}

    def close() -> None:
        nonlocal current
        if all(len(x) >= 3 for x in current):
            groups.append(current)
        current = {""}

    def options(parts) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        found = {""}
        for kind, value in parts:
            name = str(kind)
            if name == "LITERAL":
                more = {chr(value).lower()}
            elif name == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                more = options(value[3])
            elif name == "BRANCH":
                each = [options(x) for x in value[1]]
                more = None if None in each else set().union(*each)
            elif name == "MAX_REPEAT" and value[1] == 1 and (once := options(value[2])) is not None:
                more = once | {""} if value[0] == 0 else once
            else:
                more = None
            if more is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    for part in regex_tree.parse(pattern):
        more = options([part])
        if more is None:
            close()
        elif len(current) * len(more) > MOST_STRINGS:
            close()
            current = more
        else:
            current = {a + b for a, b in product(current, more)}
    close()
    return groups


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def trigram_index(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) of the wanted trigrams, without case."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in wanted]))
    return docs.select("doc_id", low.alias("low")).select("doc_id", F.explode(held).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``rules``, the kinds whose trigram condition the document meets."""
    needs, groups = [], []
    for rule in rules:
        required = required_strings(rule.pattern)
        groups.append((rule.kind, len(required)))
        for g, strings in enumerate(required):
            needs += [(rule.kind, g, s, t, len(trigrams(s))) for s in strings for t in trigrams(s)]
    spark = docs.sparkSession
    need = spark.createDataFrame(needs, "kind string, part int, string string, trigram string, n long")
    parts = spark.createDataFrame(groups, "kind string, parts long")
    postings = trigram_index(docs, sorted({x[3] for x in needs}))
    # Both small tables come from the rule list, whatever the corpus.
    strings = (postings.join(F.broadcast(need), "trigram").groupBy("doc_id", "kind", "part", "string")
               .agg(F.count("*").alias("held"), F.first("n").alias("n")).where("held = n"))
    return (strings.groupBy("doc_id", "kind").agg(F.count_distinct("part").alias("met"))
            .join(F.broadcast(parts), "kind").where("met = parts")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("rules")))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the leftmost matches that do not overlap, in characters.

    The pieces between matches and the matches themselves alternate, so their lengths add up to the places.
    """
    pattern = F.lit(rule.pattern)
    # The lengths of each gap, match and value.
    parts = F.zip_with(F.transform(F.split(text, rule.pattern), F.length), F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.value_group)),
        lambda hit, value: F.struct(F.length(hit).alias("hit"), F.length(value).alias("value"))),
        lambda gap, x: F.struct(gap.alias("gap"), x["hit"].alias("hit"), x["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        end = start + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.least_value, F.array_append(s["spans"], span))
                        .otherwise(s["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(quick_form(rule))), F.aggregate(parts, state, step, lambda s: s["spans"])).otherwise(none)


def quick_form(rule: Rule) -> str:
    """An expression that every text with a reported match fits."""
    if rule.value_group == 0 and rule.least_value and rule.pattern.endswith("]+") and rule.pattern.startswith("["):
        return f"{rule.pattern[:-1]}{{{rule.least_value}}}"
    return rule.pattern


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end) in characters, ordered by start, then by rule.

    ``kind`` is the rule's place in the list.

    Odd input: a null text counts as empty; rows that share an id are searched each on its own;
    a null ``doc_id`` is searched too; other columns are ignored; an empty table gives an empty result.
    """
    rules = RULES if rules is None else rules
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [r for r in rules if required_strings(r.pattern)]
    found = candidates(docs, indexed).withColumnRenamed("doc_id", "found_id")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left")
    spans = []
    for order, rule in enumerate(rules):
        here = matches(F.col("text"), rule, order)
        spans.append(F.when(F.array_contains("rules", rule.kind), here) if rule in indexed else here)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    every = reduce(lambda a, b: F.concat(a, b), [F.coalesce(x, empty) for x in spans])
    return joined.select("doc_id", F.array_sort(every).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(F.col("kinds"), x["kind"]), x["start"], x["end"])), ",")

    found = find_secrets(read_table(spark, folder, "documents")).withColumn("kinds", kinds)

    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == order)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(PLAIN)]
    plain = F.filter("spans", lambda x: x["kind"] < len(PLAIN))
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
