"""Jobs that set live feed, backfill and sensor files side by side.

File lines arrive when their file was last modified, feed records at their broker time.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.jobs import feed, files
from eventide.operators import history, rolling
from eventide.operators.daily_course import daily_courses, with_expected
from eventide.operators.ingest import parse_reading_lines
from eventide.plans.ordering import Measure, order_buckets, rows_per_bucket_setting, running
from eventide.plans.shipping import ship_package
from eventide.sources.feed import ARRIVAL

# Columns of the merged history, and the source each one counts.
SOURCES = {"live": "sensor", "backfill": "sensor_backfill", "files": "files"}


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading that any source delivered, with its place there and its arrival."""
    records = feed.feed_readings(spark, folder).select(
        F.col("topic").alias("source"), F.col("partition").cast("string").alias("place"), F.col("offset").alias("number"),
        "arrival", *history.IDENTITY)
    lines = parse_reading_lines(files.file_lines(spark, folder), "value").where("error is null").select(
        F.lit("files").alias("source"), F.col("file_name").alias("place"), F.col("line_no").alias("number"),
        F.col("modified_at").alias("arrival"), *history.IDENTITY)
    return records.unionByName(lines)


def readings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings of all sources, how often each source delivered them, and when they were first seen."""
    return history.merged_history(deliveries(spark, folder), SOURCES)


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature statistics per sensor over all sources, each distinct reading counted once."""
    return history.hourly_summary(readings_history(spark, folder))


def write_history(spark: SparkSession, folder: str, root: str) -> None:
    """Bring the history tables under ``root`` up to date with what the sources hold now."""
    history.update_history(spark, deliveries(spark, folder), SOURCES, root)


def jump_alert_review(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Which live jump alerts remain once a sensor's readings are in event-time order, and which jumps were missed.

    Verdict: ``confirmed`` (alert in both orders), ``false_alarm`` (only in arrival order) or ``missed`` (only in event-time order).
    """
    def alerts(lead: str, order: list[str]) -> DataFrame:
        framed, n = feed.keyed_live_readings(spark, folder, lead=lead)
        return rolling.jump_alerts(framed, feed.SENSOR_KEY, order, "temp", threshold, n).select(*feed.READING)

    live = alerts("timestamp", ARRIVAL).withColumn("live", F.lit(True))
    true = alerts("ts", ["ts", *ARRIVAL]).withColumn("true", F.lit(True))
    # Both sides hold the same record, so every column but the marks agrees.
    both = live.unionByName(true, allowMissingColumns=True).groupBy("partition", "offset").agg(
        *[F.first(c).alias(c) for c in ("sensor_id", "ts", "temp")], F.max("live").alias("live"), F.max("true").alias("true"))
    verdict = F.when(F.col("live") & F.col("true"), "confirmed").when(F.col("live"), "false_alarm").otherwise("missed")
    return both.select(*feed.READING, verdict.alias("verdict"))


def slow_rises(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Unbroken rises of more than ``threshold`` in event-time order without a single step that large."""
    framed, n = feed.keyed_live_readings(spark, folder, lead="ts")
    finite = framed.where(~F.isnan("temp") & (F.abs("temp") < float("inf")))
    order = ["ts", *ARRIVAL]
    stepped = running(finite, feed.SENSOR_KEY, order, [Measure("_before", "prev", F.col("temp"))], n)
    falls = F.coalesce(F.col("temp") < F.col("_before"), F.lit(True)).cast("long")
    rises = running(stepped.withColumn("_falls", falls), feed.SENSOR_KEY, order, [Measure("_rise", "sum", F.col("_falls"))], n)
    row = F.struct(*order, "temp")
    step = F.when(F.col("_falls") == 0, F.col("temp") - F.col("_before"))
    found = rises.groupBy("sensor_id", "_rise").agg(
        F.min(row).alias("a"), F.max(row).alias("b"), F.count("*").alias("readings"), F.max(step).alias("step"))
    return found.where((F.col("b.temp") - F.col("a.temp") > threshold) & (F.col("step") <= threshold)).select(
        "a.partition", "a.offset", "sensor_id", F.col("a.ts").alias("start_ts"), F.col("a.temp").alias("start_temp"),
        F.col("b.ts").alias("end_ts"), F.col("b.temp").alias("end_temp"), "readings")


def expected_temperature(spark: SparkSession, folder: str, recent_days: int = 7) -> DataFrame:
    """Each live reading of the last days before the newest one, with the temperature that its sensor usually has at that time of day.

    Only readings that arrived before those days teach what is usual.
    """
    readings = feed.distinct_live_readings(spark, folder)
    newest = feed.live_readings(spark, folder).agg(F.max("timestamp").alias("at"))
    start = newest.select(F.unix_micros("at") - recent_days * 86_400_000_000).first()[0]
    recent = F.unix_micros("timestamp") > F.lit(start)
    return with_expected(readings.where(recent).select(*feed.READING), daily_courses(readings.where(~recent)))


def file_live_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each file reading beside the live feed's latest reading of the same sensor at that event time.

    Both kinds are put in one event-time order per sensor, live ones first among equal times; the largest live record so
    far, by time and arrival, is the one to compare with. So no pairs are formed, and a hot sensor is
    cut into buckets.
    """
    live = feed.distinct_live_readings(spark, folder).select(
        "sensor_id", "ts", F.struct("ts", *ARRIVAL, "temp").alias("live"))
    lines = files.file_readings(spark, folder).select("sensor_id", "ts", F.struct("file_name", "line_no", "temp").alias("line"))
    together = live.unionByName(lines, allowMissingColumns=True)
    bucketed, n = order_buckets(together, "ts", rows_per_bucket_setting(spark))
    kind = F.col("line").isNotNull()
    latest = running(bucketed.withColumn("_file", kind), feed.SENSOR_KEY, ["ts", "_file", "line", "live"],
                     [Measure("_live", "max", F.col("live"))], n).where("_file")
    return latest.select("line.file_name", "line.line_no", "sensor_id", "ts", "line.temp", F.col("_live.ts").alias("live_ts"),
                         F.col("_live.temp").alias("live_temp"), (F.col("line.temp") - F.col("_live.temp")).alias("difference"))


EDGES = regex.compile(r"^[\p{White_Space}﻿]+|[\p{White_Space}﻿]+$")
GAPS = regex.compile(r"[\p{White_Space}_-]+")


def plain_id(sensor_id: str) -> str:
    """A sensor id without differences of width, case and separators."""
    return GAPS.sub("_", EDGES.sub("", unicodedata.normalize("NFKC", sensor_id).upper()))


def plain_ids(ids: pd.Series) -> pd.Series:
    return ids.map(plain_id)


def sensor_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Each spelling of a sensor id with its number of readings and the most used spelling of that sensor."""
    counts = deliveries(spark, folder).groupBy("sensor_id").agg(F.count("*").alias("readings"))
    ship_package(spark)
    plain = F.pandas_udf(plain_ids, "string")  # runs once per spelling
    same = Window.partitionBy("_plain")
    best = F.min(F.struct((-F.col("readings")).alias("n"), "sensor_id")).over(same)
    return counts.withColumn("_plain", plain("sensor_id")).select("sensor_id", "readings", best["sensor_id"].alias("main_id"))


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor file with its line counts and the first file of the same content.

    Contents are compared by their number of lines and two independent sums over hashes of line number and text, which do
    not depend on the order of rows and are partial aggregates, however long a file is.
    """
    parsed = parse_reading_lines(files.file_lines(spark, folder), "value")
    line = [F.col("line_no"), F.col("value")]
    sums = [F.sum(F.xxhash64(*line).cast("decimal(20,0)")), F.sum(F.xxhash64(F.lit("second"), *reversed(line)).cast("decimal(20,0)"))]
    per_file = parsed.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"), F.count("*").alias("lines"), F.count(F.when(F.col("error").isNull(), 1)).alias("valid"),
        F.struct(F.count("*"), *sums).alias("_content"))
    first = F.min(F.struct("modified_at", "file_name")).over(Window.partitionBy("_content"))
    return per_file.select("file_name", "modified_at", "lines", "valid", first["file_name"].alias("original"))
