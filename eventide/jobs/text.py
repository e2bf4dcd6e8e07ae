"""Jobs over text lines (``socket_lines``) and integer lines (``integer_lines``).

Lines arrive ordered by receive time, then connection, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import DIGITS_FROM, DIGITS_TO, split_words
from eventide.operators import ingest, words
from eventide.operators.rolling import keyed_frame
from eventide.plans.ordering import rows_per_bucket_setting
from eventide.sources.feed import read_table

LINE_ORDER = ["received_at", "conn_id", "line_no"]

# Word totals over socket_lines in SQL (DuckDB dialect): an empty line is one
# empty token, a line of only spaces none, otherwise split on single spaces
# after dropping trailing spaces.
WORD_TOTALS_SQL = r"""
WITH toks AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM socket_lines
)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
"""

# Valid 32-bit integer lines in SQL (DuckDB dialect): the whole text is a sign
# and decimal digits of any script, which are mapped to ASCII before the cast.
INTEGERS_SQL = f"""
SELECT conn_id, line_no, TRY_CAST(translate(value, '{DIGITS_FROM}', '{DIGITS_TO}') AS INTEGER) AS number
FROM integer_lines
WHERE regexp_full_match(value, '[+-]?\\p{{Nd}}+')
  AND TRY_CAST(translate(value, '{DIGITS_FROM}', '{DIGITS_TO}') AS INTEGER) IS NOT NULL
"""


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, folder, "socket_lines")


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all lines, split on single spaces."""
    return words.word_count(text_lines(spark, folder), "value")


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with the count of its word so far, across connections."""
    toks = words.tokens(text_lines(spark, folder), "value").select(*LINE_ORDER, "pos", "word")
    framed, n = keyed_frame(toks, ["word"], "received_at", rows_per_bucket_setting(spark))
    out = words.running_word_count(framed, LINE_ORDER + ["pos"], n)
    return out.select("conn_id", "line_no", "pos", "word", "count")


def integer_lines(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, folder, "integer_lines")


def integers(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Valid 32-bit integer lines: conn_id, line_no, number.

    In strict mode the first invalid line in arrival order raises
    ``BadRecordError``.
    """
    parsed = ingest.parse_integers(integer_lines(spark, folder), "value")
    if strict:
        ingest.require_valid(parsed, LINE_ORDER, "value")
    good, _ = ingest.split_valid(parsed, ["conn_id", "line_no"], "value", ["number"])
    return good


def integer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid integer lines with position, text and reason."""
    parsed = ingest.parse_integers(integer_lines(spark, folder), "value")
    _, bad = ingest.split_valid(parsed, ["conn_id", "line_no"], "value", ["number"])
    return bad


def trending_words(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Per hour of arrival, the ``most`` words that gained most over the hour before.

    Each count also enters the next hour as that hour's "before", so one aggregate gives both.
    """
    hour = F.date_trunc("hour", "received_at").alias("hour_start")
    tokens = text_lines(spark, folder).select(hour, F.explode(split_words(F.col("value"))).alias("word")).where("word <> ''")
    counts = tokens.groupBy("hour_start", "word").agg(F.count("*").alias("count"))
    before = counts.select((F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_start"), "word", F.col("count").alias("before"))
    both = counts.unionByName(before, allowMissingColumns=True).groupBy("hour_start", "word").agg(
        F.sum("count").alias("count"), (F.sum("count") - F.coalesce(F.sum("before"), F.lit(0))).alias("gain"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.col("gain").desc(), "word"))
    return (both.where("gain > 0").withColumn("rank", rank).where(F.col("rank") <= most)
            .select("hour_start", "rank", "word", "count", "gain"))
