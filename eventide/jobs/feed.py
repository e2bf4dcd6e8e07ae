"""Jobs over the sensor message-queue feed (``sensor_feed``).

Each job takes a session and the folder holding the tables and returns its
result as a DataFrame. Records are the distinct (topic, partition, offset)
positions of the live ``sensor`` topic unless a job says otherwise; arrival
order is broker timestamp, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.readings import event_time, reading_text
from eventide.operators import count_windows as cw
from eventide.operators import event_time as et
from eventide.operators import rolling, windows
from eventide.operators.export import as_messages
from eventide.operators.routing import key_by as key_rows
from eventide.plans.ordering import order_buckets, rows_per_bucket_setting
from eventide.sources.feed import (ARRIVAL, POSITION, decoded, distinct_parsed, distinct_records,
                                   of_topics, only_valid, quarantined_readings, read_table,
                                   readings_with_errors, valid_readings)

LIVE = "sensor"
SENSOR_KEY = ["sensor_id"]
READING = ["partition", "offset", "sensor_id", "ts", "temp"]


def feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed records, read with the session time zone set to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, folder, "sensor_feed")


def live_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of the live topic, copies not yet removed."""
    return valid_readings(of_topics(feed_table(spark, folder), [LIVE]))


def live_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """All live records with parsed fields and ``error``, copies not yet removed."""
    return readings_with_errors(of_topics(feed_table(spark, folder), [LIVE]))


def distinct_live_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct live records with parsed fields and ``error``, parsed once."""
    return distinct_parsed(of_topics(feed_table(spark, folder), [LIVE]))


def distinct_live_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid live readings."""
    return only_valid(distinct_live_parsed(spark, folder))


def _live_size(spark, folder) -> DataFrame:
    """Raw live records: they size the buckets, and only a sample of them is parsed."""
    return of_topics(feed_table(spark, folder), [LIVE]).select(*POSITION, "timestamp", "value")


def keyed_live_readings(spark, folder, keys=SENSOR_KEY, lead="timestamp"):
    """Distinct valid live readings bucketed on ``lead``, ready for windows by key and bucket."""
    return rolling.keyed_frame(distinct_live_parsed(spark, folder), keys, lead,
                               rows_per_bucket_setting(spark), size_of=_live_size(spark, folder),
                               prepare=readings_with_errors)


def _global(spark, folder, records=None):
    """Distinct records bucketed on arrival time for whole-stream order.

    ``records`` must already be distinct; by default the distinct live readings.
    """
    recs = distinct_live_parsed(spark, folder) if records is None else records
    out, n = order_buckets(recs, "timestamp", rows_per_bucket_setting(spark),
                           size_of=_live_size(spark, folder), prepare=readings_with_errors)
    if "error" in out.columns:
        out = only_valid(out)
    return out, n


# ---------------------------------------------------------------- ingest


def feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of both topics keyed by record position, copies counted once.

    Output: topic, partition, offset, sensor_id, ts, temp, arrival. Records
    that do not parse are left out (see ``eventide.sources.feed.quarantined_readings``).
    """
    recs = only_valid(distinct_parsed(feed_table(spark, folder)))
    return recs.select(*POSITION, "sensor_id", "ts", "temp", F.col("timestamp").alias("arrival"))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both topics that fail the reading parse: position, raw text, reason.

    Together with ``feed_readings`` it covers every distinct record once.
    """
    recs = distinct_records(feed_table(spark, folder).select(*POSITION, "timestamp", "value"))
    return quarantined_readings(recs).select(*POSITION, "raw", "reason")


def value_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Each live record's value as text: partition, offset, value (null stays null)."""
    recs = distinct_records(of_topics(feed_table(spark, folder), [LIVE]).select(*POSITION, "value"))
    return decoded(recs, "text").select("partition", "offset", F.col("text").alias("value"))


def _positioned(spark, folder) -> DataFrame:
    """Distinct live records with a value, decoded once after de-duplication."""
    recs = of_topics(feed_table(spark, folder), [LIVE]).filter(F.col("value").isNotNull())
    recs = distinct_records(recs.select(*POSITION, "timestamp", "value"))
    return decoded(recs, "text").drop("value")


def position_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Each live record in the two positioned layouts: ``P,O,V`` and the envelope."""
    recs = _positioned(spark, folder)
    p, o, v = F.col("partition"), F.col("offset"), F.col("text")
    return recs.select("partition", "offset", cw.csv_text(p, o, v).alias("csv"),
                       cw.envelope_text(p, o, v).alias("envelope"))


def keyed_count_window(spark: SparkSession, folder: str) -> DataFrame:
    """Key each envelope by its position piece; every one-record window fires.

    ``out`` is position + payload + ``|||``. The key is unique per record, so
    the window needs no state and no shuffle beyond de-duplication.
    """
    recs = _positioned(spark, folder)
    f0, f1 = cw.envelope_pieces(cw.envelope_text(F.col("partition"), F.col("offset"), F.col("text")))
    pieces = recs.select("partition", "offset", "timestamp", f0.alias("f0"), f1.alias("f1"))
    windows_ = cw.tumbling_count_windows(pieces, ["f0"], ARRIVAL, F.concat("f0", "f1"), size=1)
    return windows_.select("partition", "offset", "out")


def _sequenced_envelopes(spark, folder) -> DataFrame:
    recs, n = _global(spark, folder, _positioned(spark, folder))
    f0, f1 = cw.envelope_pieces(cw.envelope_text(F.col("partition"), F.col("offset"), F.col("text")))
    recs = recs.withColumn("f0", f0).withColumn("f1", f1)
    return cw.global_sequence(recs, ARRIVAL, "seq", n)


def global_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive pairs of the whole stream, position then payload of each."""
    seq = _sequenced_envelopes(spark, folder)
    return cw.global_count_windows(seq, F.concat("f0", "f1"), 2)


def global_pairs_payload_first(spark: SparkSession, folder: str) -> DataFrame:
    """As ``global_pairs`` with payload before position.

    Keying the stream by payload first would not change which records share a
    window, so no key shuffle is done.
    """
    seq = _sequenced_envelopes(spark, folder)
    return cw.global_count_windows(seq, F.concat("f1", "f0"), 2)


def resumable_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number every live message with a value 1, 2, 3 in arrival order."""
    recs = of_topics(feed_table(spark, folder), [LIVE]).filter(F.col("value").isNotNull()) \
        .select(*POSITION, "timestamp")
    recs, n = _global(spark, folder, distinct_records(recs))
    return cw.global_sequence(recs, ARRIVAL, "count", n).select("partition", "offset", "count")


# --------------------------------------------------------------- keyed state


def jump_alerts(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Readings that jump by more than ``threshold`` from the sensor's previous one."""
    framed, n = keyed_live_readings(spark, folder)
    alerts = rolling.jump_alerts(framed, SENSOR_KEY, ARRIVAL, "temp", threshold, n)
    return alerts.select(*READING, reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")).alias("out"))


def jump_alerts_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The jump alerts as outgoing messages: no key, the alert text as value."""
    alerts = as_messages(jump_alerts(spark, folder), "out")
    return alerts.select(F.col("partition").alias("src_partition"),
                         F.col("offset").alias("src_offset"), "key", "value")


def keyed_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, number each reading 1, 2, 3 in arrival order."""
    framed, n = keyed_live_readings(spark, folder)
    return rolling.running_count(framed, SENSOR_KEY, ARRIVAL, "count", n) \
        .select("partition", "offset", "sensor_id", "count")


def partition_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per source partition, a running count of valid readings in offset order."""
    framed, n = keyed_live_readings(spark, folder, keys=["partition"], lead="offset")
    return rolling.running_count(framed, ["partition"], ["offset"], "count", n) \
        .select("partition", "offset", "count")


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running temperature sum, ts from the sensor's first reading."""
    framed, n = keyed_live_readings(spark, folder)
    return rolling.rolling_sum(framed, SENSOR_KEY, ARRIVAL, n_buckets=n).select(*READING)


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running maximum temperature, ts from the first reading."""
    framed, n = keyed_live_readings(spark, folder)
    return rolling.rolling_max(framed, SENSOR_KEY, ARRIVAL, n_buckets=n).select(*READING)


def rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the whole reading with the highest temperature so far."""
    framed, n = keyed_live_readings(spark, folder)
    return rolling.rolling_max_by(framed, SENSOR_KEY, ARRIVAL, n_buckets=n).select(*READING)


def sliding_count_window(spark: SparkSession, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, every ``slide``-th reading, the count of the last ``size``."""
    framed, n = keyed_live_readings(spark, folder)
    fired = rolling.sliding_count_window(framed, SENSOR_KEY, ARRIVAL, size, slide, n)
    return fired.select("sensor_id", "n", "partition", "offset", "count")


def readings_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct live readings brought together by sensor, otherwise unchanged."""
    recs = distinct_live_readings(spark, folder)
    return key_rows(recs, "sensor_id").select(*READING, "timestamp")


# --------------------------------------------------------------- export


def readings_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid live reading as its record text line."""
    recs = distinct_live_readings(spark, folder)
    return recs.select("partition", "offset",
                       reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")).alias("line"))


# --------------------------------------------------------------- event time

SIZE_S, DELAY_S, LATENESS_S = 5, 10, 5


def _watermarked(spark, folder):
    recs, n = _global(spark, folder)
    return et.with_watermarks(recs, ARRIVAL, "ts", DELAY_S, n)


def assign_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's event time and the watermark after it (10 s delay)."""
    wm = _watermarked(spark, folder)
    return wm.select("partition", "offset", event_time(F.col("ts")).alias("event_time"),
                     event_time(F.col("wm_after")).alias("watermark"))


def event_time_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per 5 s event-time window, late readings dropped, closed windows flagged."""
    wm = _watermarked(spark, folder)
    flagged = et.lateness(wm, SIZE_S)
    final = et.final_watermark(wm, "ts", DELAY_S)
    return et.window_counts(flagged, SIZE_S, final, keep="late")


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts accepting readings 5 s after close; ``updates`` counts re-emits."""
    flagged = et.lateness(_watermarked(spark, folder), SIZE_S, LATENESS_S)
    kept = flagged.filter(~F.col("dropped"))
    agg = kept.groupBy("ws").agg(F.count(F.lit(1)).alias("count"),
                                 F.sum(F.col("late").cast("bigint")).alias("updates"))
    return agg.select(event_time(F.col("ws")).alias("window_start"),
                      event_time(F.col("ws") + F.lit(SIZE_S)).alias("window_end"),
                      "count", F.col("updates").cast("bigint").alias("updates"))


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose window was still open when they arrived."""
    flagged = et.lateness(_watermarked(spark, folder), SIZE_S)
    return flagged.filter(~F.col("late")).select(
        *READING, event_time(F.col("ws")).alias("window_start"))


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived after their window closed, with the watermark then."""
    flagged = et.lateness(_watermarked(spark, folder), SIZE_S)
    return flagged.filter(F.col("late")).select(
        *READING, event_time(F.col("ws")).alias("window_start"),
        event_time(F.col("wm_before")).alias("watermark"))


def late_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: readings on time, late, and late but rescued by 5 s of lateness."""
    flagged = et.lateness(_watermarked(spark, folder), SIZE_S, LATENESS_S)
    return et.lateness_audit(flagged)


def partition_watermark_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts when the slowest expected partition holds the watermark."""
    recs = distinct_live_readings(spark, folder)
    expected = of_topics(read_table(spark, folder, "feed_partitions"), [LIVE])
    flagged, _ = et.partition_lateness(recs, expected, "partition", ARRIVAL, "ts", SIZE_S, DELAY_S,
                                       rows_per_bucket_setting(spark))
    agg = flagged.filter(~F.col("late")).groupBy("ws").agg(
        F.count(F.lit(1)).alias("count"), F.max("closed").alias("closed"))
    return agg.select(event_time(F.col("ws")).alias("window_start"),
                      event_time(F.col("ws") + F.lit(SIZE_S)).alias("window_end"),
                      "count", "closed")


def partition_watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time progress per topic partition and who holds each topic back."""
    recs = only_valid(distinct_parsed(feed_table(spark, folder)))
    parts = read_table(spark, folder, "feed_partitions")
    return et.partition_progress(recs, parts, "ts", DELAY_S)


def session_window(spark: SparkSession, folder: str, gap_s: int = 60) -> DataFrame:
    """Per sensor, event-time sessions split by gaps of more than ``gap_s``."""
    framed, n = keyed_live_readings(spark, folder, lead="ts")
    return windows.session_counts(framed, SENSOR_KEY, ["ts", "partition", "offset"], "ts", gap_s, n)


# --------------------------------------------------------------- arrival-time windows


def tumbling_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 20 s arrival window: largest ts and largest temp."""
    return windows.window_max(live_parsed(spark, folder), SENSOR_KEY, "timestamp", "20 seconds")


def sliding_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 20 s arrival windows every 10 s: largest ts and temp."""
    return windows.window_max(live_parsed(spark, folder), SENSOR_KEY, "timestamp",
                              "20 seconds", "10 seconds")


def sliding_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 20 s arrival windows every 2 s: maxima seeded with zero."""
    return windows.window_max(live_parsed(spark, folder), SENSOR_KEY, "timestamp",
                              "20 seconds", "2 seconds", zero_seeded=True)


def sliding_window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 10 s arrival windows every 2 s: labelled zero-seeded maxima."""
    agg = windows.window_max(live_parsed(spark, folder), SENSOR_KEY, "timestamp",
                             "10 seconds", "2 seconds", zero_seeded=True)
    label = F.concat(F.col("sensor_id"), F.lit("#("), F.col("sensor_id"), F.lit(")"))
    return agg.select("sensor_id", "window_start", label.alias("label"), "ts", "temp",
                      F.unix_millis("window_end").alias("window_end_ms"))


def sliding_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading once per 10 s arrival window (every 2 s) that holds it."""
    recs = distinct_live_readings(spark, folder)
    rows = windows.window_rows(recs, "timestamp", "10 seconds", "2 seconds")
    return rows.select(*READING, "window_start", "window_end")


def tumbling_offset_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """All sensors, 10 s arrival windows shifted by 2 s: ids in order, last reading."""
    recs = distinct_live_readings(spark, folder)
    return windows.tumbling_ordered_reduce(recs, "timestamp", 10, 2, ARRIVAL, "sensor_id")


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and sensor: how late readings arrive behind their event time.

    The report behind the choice of a watermark delay: counts, lag quantiles
    and the share of readings later than 10 s, 1 min and 1 h.
    """
    recs = only_valid(distinct_parsed(feed_table(spark, folder)))
    return et.arrival_lag(recs, ["topic", "sensor_id"])


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: delivered records, distinct positions, copies and retries.

    ``copies`` counts redelivered records (a position seen again); ``retries``
    counts distinct positions whose value already appeared at another offset
    of the same partition (a producer resend). Both come from partial
    aggregates, so a hot partition or value is pre-summed on every task.
    """
    raw = feed_table(spark, folder).select(*POSITION, "value")
    per_pos = raw.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_n"), F.first("value").alias("value"))
    per_value = per_pos.filter(F.col("value").isNotNull()).groupBy("topic", "partition", "value") \
        .agg(F.count(F.lit(1)).alias("_k"))
    retries = per_value.groupBy("topic", "partition").agg(F.sum(F.col("_k") - 1).alias("retries"))
    counts = per_pos.groupBy("topic", "partition").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("_n") - 1).alias("copies"))
    out = counts.join(retries, ["topic", "partition"], "left")
    return out.select("topic", "partition", "records", "positions", "copies",
                      F.coalesce("retries", F.lit(0)).cast("bigint").alias("retries"))
