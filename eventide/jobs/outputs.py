"""Jobs that write their results: tables, quarantines and text folders.

Each takes the input folder and output paths, runs the matching job and
writes its outputs; the ingest ones write the quarantine beside the readings,
so valid and quarantined rows together cover the input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.jobs import feed, files, text
from eventide.sources.sinks import write_text
from eventide.streaming.jobs import merge_readings


def ingest_files(spark: SparkSession, folder: str, readings_out: str, quarantine_out: str,
                 strict: bool = False) -> None:
    """Sensor file lines to a readings table and a quarantine (strict mode raises first)."""
    files.file_readings(spark, folder, strict=strict).write.mode("overwrite").parquet(readings_out)
    files.file_quarantine(spark, folder).write.mode("overwrite").parquet(quarantine_out)


def ingest_feed(spark: SparkSession, folder: str, table: str, quarantine_out: str) -> int:
    """Merge the feed's valid readings into ``table`` (idempotent) and write the quarantine.

    Returns the number of readings added; running it again adds none.
    """
    added = merge_readings(spark, feed.feed_readings(spark, folder), table)
    feed.feed_quarantine(spark, folder).write.mode("overwrite").parquet(quarantine_out)
    return added


def ingest_integers(spark: SparkSession, folder: str, numbers_out: str, quarantine_out: str,
                    strict: bool = False) -> None:
    """Integer lines to a numbers table and a quarantine (strict mode raises first)."""
    text.integers(spark, folder, strict=strict).write.mode("overwrite").parquet(numbers_out)
    text.integer_quarantine(spark, folder).write.mode("overwrite").parquet(quarantine_out)


def export_readings(spark: SparkSession, folder: str, lines_out: str, quarantine_out: str) -> None:
    """Every valid live reading as a UTF-8 record-text line, with the quarantine beside it."""
    write_text(feed.readings_text(spark, folder), F.col("line"), lines_out)
    feed.feed_quarantine(spark, folder).filter(F.col("topic") == "sensor") \
        .write.mode("overwrite").parquet(quarantine_out)


def word_totals_text(spark: SparkSession, folder: str, out: str) -> None:
    """Word totals written as ``(word,count)`` text lines, as a tuple prints."""
    totals = text.word_totals(spark, folder)
    line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")"))
    write_text(totals, line, out)
