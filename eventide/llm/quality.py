"""Keep documents that read like trusted text: plain checks, then a hashed n-gram log-likelihood ratio.

Word n-grams are hashed into a fixed number of buckets. Two multinomials
over the buckets are counted: one from trusted documents, one from all documents. A
document's score is the mean over its n-grams of the log ratio of the two, so length does
not matter, and it is kept from a fixed score upwards. All of it runs as DataFrame
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feed import read_table

BUCKETS = 1 << 16
# Words per n-gram. Longer ones share buckets with too many others to tell texts apart.
ORDER = 1
# Trusted documents that the target distribution is counted from, about.
TRUSTED_DOCS = 20_000
# Mean log ratio per n-gram from which a document is kept.
LEAST_SCORE = -0.3
MIN_WORDS = 50
# Percent of words in repeated three-word windows above which a document is rejected.
MOST_REPEATED = 50

SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    for other in SPACE[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")  # a one-character split needs no pattern matching


def _starts(words: Column, length: int) -> Column:
    """First index of each window of ``length`` words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _covered(windows: Column) -> Column:
    """How many words lie in three-word windows whose hash occurs twice or more.

    ``windows`` holds each window's hash ``h`` and index ``i``, sorted, so that equal windows stand side by side.
    """
    same = F.filter(windows, lambda x, k: (x["h"] == F.get(windows, k - 1)["h"]) | (x["h"] == F.get(windows, k + 1)["h"]))
    # Each start covers three words, or as many as there are before the next start.
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(F.sort_array(F.transform(same, lambda x: x["i"])), start, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])


def with_measures(docs: DataFrame) -> DataFrame:
    """Add ``_words`` and ``_measures`` (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    docs = docs.withColumn("_words", words_of(F.col("text"))).withColumn("_lines", lines)
    words = F.col("_words")
    docs = docs.withColumn("_windows", F.transform(_starts(words, 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    # Most texts repeat no window; only the others need to know where.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("_placed")), F.lit(0)).cast("long").alias("n_repeat_words"))
    return docs.withColumn("_measures", measures).drop("_lines", "_windows", "_placed")


def ngram_buckets(words: Column, buckets: int, order: int = ORDER) -> Column:
    """The bucket of each run of ``order`` words."""
    if order == 1:
        return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    return F.transform(_starts(words, order), lambda i: F.pmod(
        F.xxhash64(*[F.get(words, i + k) for k in range(order)]), F.lit(buckets)).cast("int"))


def trusted_ids(labels: DataFrame, most: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of about ``most`` documents labelled good, the same ones every time."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    share = min(1.0, most / max(1, good.count()))
    return good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to corpus probability for each bucket.

    The corpus side counts every n-gram of every document. ``trusted`` is a
    bounded list of ids (see :func:`trusted_ids`), so it is broadcast. The result has
    ``buckets`` numbers; without trusted documents they are all 0.
    """
    grams = (docs.select("doc_id", words_of(F.col("text")).alias("_words"))
             .join(F.broadcast(trusted.withColumn("_trusted", F.lit(1))), "doc_id", "left")
             .select("_trusted", F.explode(ngram_buckets(F.col("_words"), buckets)).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("all"), F.count("_trusted").alias("trusted")).collect()
    every, target = [1] * buckets, [1] * buckets
    for row in counts:
        every[row["bucket"]] += row["all"]
        target[row["bucket"]] += row["trusted"]
    n_every, n_target = sum(every), sum(target)
    if n_target == buckets:
        return [0.0] * buckets
    return [round(math.log(t / n_target) - math.log(e / n_every), 5) for t, e in zip(target, every)]


def with_quality(docs: DataFrame, ratios: list[float], least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``_measures`` and ``_verdict`` (base_failed, score, kept) to each document.

    Odd input: a null or empty text has no words and fails the plain checks;
    repeated rows get equal verdicts; texts are read whole.
    """
    # A constant array: evaluated once, not carried by any row.
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    measured = with_measures(docs)
    n, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > MOST_REPEATED * n)
    scored = measured.withColumn("_grams", ngram_buckets(F.col("_words"), len(ratios)))
    total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.get(table, g))
    score = F.coalesce(F.try_divide(total, F.size("_grams")), F.lit(0.0))
    return (scored.withColumn("_score", score)
            .withColumn("_verdict", F.struct(failed.alias("base_failed"), F.col("_score").alias("score"),
                                             (~failed & (F.col("_score") >= least_score)).alias("kept")))
            .drop("_words", "_grams", "_score"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    judged = with_quality(docs, log_ratios(docs, trusted_ids(labels)))
    # An explode of nothing drops a row where it stands. A filter would be moved below the measures and
    # would evaluate them again for every word.
    passed = F.explode(F.when(F.col("_verdict.kept"), F.array(F.lit(True))))
    return judged.select(*docs.columns, passed.alias("_passed")).select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, score and verdict of every document, with labelled good documents as the trusted text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = log_ratios(docs, trusted_ids(read_table(spark, folder, "labels")))
    return with_quality(docs, ratios).select("doc_id", "_measures.*", "_verdict.*")
