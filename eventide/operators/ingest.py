"""Validating ingest: parse text, keep good rows, quarantine the rest.

Every ingest has two modes. Lenient mode splits input into valid rows and a
quarantine (position, raw text, reason). Strict mode fails with an error naming
the first bad row in arrival order, as a job without quarantine would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.readings import with_reading
from eventide.functions.text import parse_unicode_int

REASON_INT = "not a 32-bit integer"


class BadRecordError(ValueError):
    """Raised by strict ingest at the first record that does not parse."""


def parse_integers(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``number`` (int) and ``error`` for 32-bit integer lines.

    The whole text must be an optional sign and decimal digits from any script
    (so Arabic-Indic digits count), with no surrounding spaces.
    """
    number = parse_unicode_int(F.col(text_col))
    return lines.withColumn("number", number) \
        .withColumn("error", F.when(number.isNull(), F.lit(REASON_INT)))


def parse_reading_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add sensor_id, ts, temp and error by parsing reading text lines."""
    return with_reading(lines, text_col)


def split_valid(parsed: DataFrame, position: list[str], text_col: str,
                columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``columns``, quarantine with position, text and reason)."""
    good = parsed.filter(F.col("error").isNull()).select(*position, *columns)
    bad = parsed.filter(F.col("error").isNotNull()).select(
        *position, F.col(text_col).alias("raw"), F.col("error").alias("reason"))
    return good, bad


def require_valid(parsed: DataFrame, order: list[str], text_col: str) -> None:
    """Strict mode: raise ``BadRecordError`` for the first invalid row in ``order``.

    Finding it is one aggregate (the minimum over the bad rows' order), so no
    rows are brought to the driver.
    """
    first_bad = parsed.filter(F.col("error").isNotNull()).agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col(text_col).alias("_text"),
                       F.col("error").alias("_reason"))).alias("b")).first()["b"]
    if first_bad is not None:
        pos = ", ".join(f"{c}={first_bad[c]!r}" for c in order)
        raise BadRecordError(f"bad record at {pos}: {first_bad['_reason']}: {first_bad['_text']!r}")
