"""Word counts over text lines: totals and the count so far at each occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_words
from eventide.plans.ordering import Measure, running


def tokens(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per token with its 0-based ``pos`` in the line and the ``word``."""
    return lines.select("*", F.posexplode(split_words(F.col(text_col))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Total occurrences of each distinct token, the empty token included.

    Counting is partial before the shuffle, so frequent words are pre-summed
    on every task.
    """
    words = lines.select(F.explode(split_words(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(toks: DataFrame, order: list, n_buckets: int = 1) -> DataFrame:
    """Each token with the number of occurrences of its word up to it, in ``order``."""
    return running(toks, ["word"], order, [Measure("count", "count")], n_buckets)
