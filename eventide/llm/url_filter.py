"""Judge URLs by host and path rules, joined on short hash prefixes.

A URL is expanded into every suffix of its host and, for each, the path
prefixes of the lengths that the rules use. The expressions meet the rules in
an equi-join on the first hexadecimal digits of their SHA-256, which keeps the
join key short; the full digests then confirm a hit, and the longest rule that
fits decides.

Odd input: a null URL, or one without ``://``, has an empty host and path,
which no rule fits; repeated rows give repeated results; other columns are
ignored; an empty table or an empty rule list works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feed import read_table

PREFIX_DIGITS = 8

# Host, path prefix and verdict of the standing rules.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """Lower-case host: from the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(urls: DataFrame, limits: DataFrame) -> DataFrame:
    """(host suffix, path prefix) pairs of distinct ``host`` and ``path`` pairs, with their digests.

    ``limits`` has one row: a struct of the prefix ``lengths`` and of the suffix ``depths`` (in labels) that rules have. No
    others can match, so a host of many labels costs no more than a short one.
    """
    return (urls.select("host", "path", F.size(F.split("host", r"\.")).alias("labels"), limits.scalar().alias("limits"))
            .select("host", "path", "labels", "limits", F.explode("limits.depths").alias("depth"))
            .where(F.col("depth") <= F.col("labels"))
            .select("host", "path", F.expr("substring_index(host, '.', -depth)").alias("rule_host"), F.explode("limits.lengths").alias("length"))
            .where(F.col("length") <= F.length("path"))
            .withColumn("rule_path", F.substring(F.col("path"), F.lit(1), F.col("length")))
            .withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256)))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A
    rule fits its host and all its subdomains when the URL's path starts with
    the rule's. The longest rule wins; of equal ones, ``block``. A URL that no rule fits gets ``otherwise``.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = (rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"))
             .groupBy("rule").agg(F.max("rule_verdict").alias("rule_verdict"))
             .withColumn("rule_digest", F.sha2("rule", 256))
             .withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS)))
    limits = rules.agg(F.struct(F.array_sort(F.collect_set(F.length("path"))).alias("lengths"),
                                F.array_sort(F.collect_set(F.size(F.split("host", r"\.")))).alias("depths")).alias("limits"))
    # Distinct pairs first: a page repeated any number of times is expanded once.
    asked = expressions(urls.select("host", "path").distinct(), limits)
    hits = (asked.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)).join(known, "short")
            .where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule_verdict", "rule")).alias("best")))  # "block" is the greater word
    return (urls.join(hits, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of the pages table by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(read_table(spark, folder, "pages"), rules)
