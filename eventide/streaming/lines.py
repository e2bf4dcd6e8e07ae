"""Streams of text lines in which every line ends up somewhere: parsed, published or set aside.

Lines are (position columns, ``value``). What a batch writes is named by its number, so a batch that is repeated after
a crash replaces its own output, and a job stopped at any point resumes without losing or repeating a line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.readings import reading_text
from eventide.operators.export import as_messages
from eventide.operators.ingest import BadRecordError, parse_integers, parse_reading_lines, split_valid
from eventide.sources.sinks import write_text
from eventide.streaming.progress import each_batch, write_batch

INTEGER_LABEL = "restart-test"
SOURCE_HEADER = "source"


def publish_readings(lines: DataFrame, publish: Callable[[DataFrame, int], None], quarantine: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Publish each valid sensor line as a message with the reading's text, and set the others aside.

    ``publish(messages, batch_id)`` gets rows of key (null), value and headers, as a message queue takes them. A queue
    cannot take back what a broken-off batch sent, so such messages are sent again; the header ``source`` holds the line's file and number,
    by which :func:`without_repeats` recognises them. The quarantine holds file, line number, text and reason.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reading_lines(batch, "value").persist()
        try:
            good, bad = split_valid(parsed, ["file_name", "line_no"], "value", ["sensor_id", "ts", "temp"])
            write_batch(bad, quarantine, batch_id)
            texts = good.withColumn("_text", reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")))
            source = F.encode(F.concat_ws(":", F.col("line_no"), F.col("file_name")), "UTF-8")
            headers = F.array(F.struct(F.lit(SOURCE_HEADER).alias("key"), source.alias("value")))
            publish(as_messages(texts, "_text").select("key", "value", headers.alias("headers")), batch_id)
        finally:
            parsed.unpersist()

    return each_batch(lines, write, checkpoint, available_now)


def without_repeats(messages: DataFrame) -> DataFrame:
    """Published messages once each, with the ``file_name`` and ``line_no`` they come from."""
    source = F.filter("headers", lambda h: h["key"] == SOURCE_HEADER)[0]["value"].cast("string")
    once = messages.select(source.alias("_source"), "key", "value").distinct()
    number, colon = F.substring_index("_source", ":", 1), F.locate(":", "_source")
    return once.select(F.expr("substring(_source, locate(':', _source) + 1)").alias("file_name"),
                       F.when(colon > 0, number).cast("long").alias("line_no"), "key", "value")


def ingest_integers(lines: DataFrame, numbers: str, quarantine: str, checkpoint: str, strict: bool = False,
                    printed: str | None = None, order: Sequence[str] = ("received_at", "conn_id", "line_no"),
                    available_now: bool = False) -> StreamingQuery:
    """Parse lines of 32-bit integers, setting the others aside or, in strict mode, stopping at the first of them.

    When a strict job stops, the numbers before the bad line (in ``order``) are written and its batch stays unfinished: started
    again, the job meets the same line, and without ``strict`` it sets it aside and goes on.
    """
    order = list(order)
    place = F.struct(*order)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_integers(batch, "value").persist()
        try:
            first = parsed.where("error is not null").agg(F.min(F.struct(*order, "value")).alias("b")).first()["b"] if strict else None
            before = parsed if first is None else parsed.where(place < F.struct(*[F.lit(first[c]).cast(parsed.schema[c].dataType) for c in order]))
            good, bad = split_valid(before, ["conn_id", "line_no"], "value", ["number"])
            write_batch(good, numbers, batch_id)
            write_batch(bad, quarantine, batch_id)
            if printed:
                write_text(good, F.col("number").cast("string"), f"{printed}/batch={batch_id}", INTEGER_LABEL)
            if first is not None:
                at = ", ".join(f"{c}={first[c]!r}" for c in order)
                raise BadRecordError(f"bad line at {at}: {first['value']!r}")
        finally:
            parsed.unpersist()

    return each_batch(lines, write, checkpoint, available_now)
