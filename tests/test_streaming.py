"""Stream forms agree with batch forms, across micro-batch splits and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from eventide.streaming.keyed_state import keyed_running_stream
from frames import ARRIVAL, FX1, T0, readings


def run_stream(spark, frame, kind, chunks, restart_after=None):
    root = tempfile.mkdtemp(prefix="eventide-test-")
    src, out, ck = (os.path.join(root, p) for p in ("in", "out", "ck"))
    ordered = frame.orderBy(*ARRIVAL).collect()
    size = max(1, len(ordered) // chunks)

    def start():
        stream = spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(src)
        q = (keyed_running_stream(stream, kind, ARRIVAL).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
        q.awaitTermination()

    for i in range(0, len(ordered), size):
        spark.createDataFrame(ordered[i:i + size], frame.schema).coalesce(1) \
            .write.mode("append").parquet(src)
        if restart_after is not None and i // size == restart_after:
            start()
    start()
    return spark.read.parquet(out)


def test_replay_and_folder_ingest_once(spark):
    from eventide.streaming import jobs

    root = tempfile.mkdtemp(prefix="eventide-test-")
    watch = os.path.join(root, "in", "gw-1")
    os.makedirs(watch)
    # Made-up sensor files: a header, a byte-order mark, a carriage return and a cut line.
    with open(os.path.join(watch, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿sensor_1,1,2.5\nid,ts,temp\nsensor_2,3,4.0\r\nsensor_3,5\n")
    with open(os.path.join(watch, "b (1).csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("sensor_1,7,8.0\n\n")
    q = jobs.replay_folder(spark, os.path.join(root, "in"), os.path.join(root, "replay"), os.path.join(root, "ck1"))
    q.awaitTermination()
    import glob

    lines = []
    for part in glob.glob(os.path.join(root, "replay", "part-*")):
        with open(part, encoding="utf-8", newline="") as fh:
            lines += fh.read().split("\n")[:-1]
    lines.sort()
    assert lines == sorted(["source> ﻿sensor_1,1,2.5", "source> id,ts,temp", "source> sensor_2,3,4.0\r",
                            "source> sensor_3,5", "source> sensor_1,7,8.0", "source> "])
    out, bad, ck = (os.path.join(root, p) for p in ("readings", "bad", "ck2"))
    for _ in range(2):
        jobs.folder_ingest(spark, os.path.join(root, "in"), out, bad, ck).awaitTermination()
    got = sorted((r.file_name, r.line_no, r.sensor_id, r.ts, r.temp) for r in spark.read.parquet(out).collect())
    assert got == [("gw-1/a.csv", 1, "﻿sensor_1", 1, 2.5), ("gw-1/a.csv", 3, "sensor_2", 3, 4.0),
                   ("gw-1/b (1).csv", 1, "sensor_1", 7, 8.0)]
    assert spark.read.parquet(bad).count() == 3


def feed_batches(spark, src, batches):
    """Write each list of (offset, value) as one file of feed records, and yield a stream over all so far."""
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    for batch in batches:
        records = [("sensor", 0, o, T0 + dt.timedelta(seconds=o), v) for o, v in batch]
        spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(src)
        yield spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)


# Made-up records: a message without a value, copies within a batch and in a later one, and damaged lines.
BATCHES = [[(1, b"s,1,2.5"), (2, None), (3, b"bad"), (3, b"bad"), (4, b"s,2,3.5")],
           [(4, b"s,2,3.5"), (5, b"s,3,4.5"), (6, b"\xff,1"), (7, b"s,4,NaN")],
           [(1, b"s,1,2.5"), (8, b"s,5,1.0")]]


@pytest.mark.parametrize("size", [None, "2"])
def test_resumable_count_continues_after_restart(spark, size):
    from eventide.streaming import jobs

    root = tempfile.mkdtemp(prefix="eventide-test-")
    src, out, ck = (os.path.join(root, p) for p in ("in", "out", "ck"))
    if size:
        spark.conf.set("eventide.rowsPerBucket", size)
    try:
        for stream in feed_batches(spark, src, BATCHES):
            jobs.resumable_count(stream, out, ck, available_now=True).awaitTermination()
    finally:
        spark.conf.unset("eventide.rowsPerBucket")
    got = sorted((r.offset, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7)]


def test_feed_upsert_across_restarts(spark):
    from eventide.streaming import jobs

    root = tempfile.mkdtemp(prefix="eventide-test-")
    src, table, bad, ck = (os.path.join(root, p) for p in ("in", "table", "bad", "ck"))
    for stream in feed_batches(spark, src, BATCHES):
        jobs.feed_upsert(stream, table, bad, ck, available_now=True).awaitTermination()
    assert sorted((r.offset, r.ts) for r in spark.read.parquet(table).collect()) == [(1, 1), (4, 2), (5, 3), (7, 4), (8, 5)]
    kept = sorted((r.offset, None if r.raw is None else bytes(r.raw)) for r in spark.read.parquet(bad).collect())
    assert kept == [(2, None), (3, b"bad"), (6, b"\xff,1")]
    assert spark.read.parquet(bad).filter("reason is null").count() == 0


def test_merge_readings_is_idempotent(spark):
    from eventide.streaming.jobs import merge_readings

    table = os.path.join(tempfile.mkdtemp(prefix="eventide-test-"), "readings")
    rows = readings(spark, FX1).withColumn("topic", F.lit("sensor")) \
        .select("topic", "partition", "offset", "sensor_id", "ts", "temp")
    assert merge_readings(spark, rows, table) == 14
    assert merge_readings(spark, rows.union(rows), table) == 0
    more = rows.withColumn("offset", F.col("offset") + 100)
    assert merge_readings(spark, more.union(rows), table) == 14
    assert spark.read.parquet(table).count() == 28


def test_text_scan_and_running_word_stream(spark):
    from eventide.operators import words
    from eventide.sources.files import text_scan
    from eventide.streaming import jobs

    root = tempfile.mkdtemp(prefix="eventide-test-")
    src = os.path.join(root, "lines")
    os.makedirs(src)
    texts = [["hello world", "hello  you ?"], ["", "   ", "you hello"], ["Hello world\r"]]
    for i, lines in enumerate(texts):
        with open(os.path.join(src, f"c{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(os.path.join(src, f"c{i}.txt"), (1_700_000_000 + i, 1_700_000_000 + i))
    scanned = text_scan(spark, src)
    assert sorted((r.file_name, r.line_no, r.value) for r in scanned.collect()) == sorted(
        (f"c{i}.txt", j + 1, t) for i, lines in enumerate(texts) for j, t in enumerate(lines))
    batch_lines = scanned.select(F.col("modified_at").alias("received_at"),
                                 F.regexp_extract("file_name", r"c(\d)", 1).cast("long").alias("conn_id"),
                                 "line_no", "value")
    want = sorted(tuple(r) for r in words.running_word_count(
        words.tokens(batch_lines), ["received_at", "conn_id", "line_no", "pos"])
        .select("conn_id", "line_no", "pos", "word", "count").collect())
    stream = jobs.text_folder_stream(spark, src, max_files_per_trigger=1).select(
        F.col("modified_at").alias("received_at"),
        F.regexp_extract("file_name", r"c(\d)", 1).cast("long").alias("conn_id"), "line_no", "value")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    jobs.running_word_count_stream(stream).writeStream.format("parquet").option("checkpointLocation", ck) \
        .trigger(availableNow=True).start(out).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("conn_id", "line_no", "pos", "word", "count").collect())
    assert got == want


def test_late_split_stream_matches_batch(spark):
    from eventide.operators import event_time as et
    from eventide.streaming import jobs
    from frames import FX8

    frame = readings(spark, FX8 * 3, partitions=2).withColumn("topic", F.lit("sensor"))
    batch = et.lateness(et.with_watermarks(frame, ARRIVAL), 5)
    want_late = sorted((r.partition, r.offset) for r in batch.filter("late").collect())
    root = tempfile.mkdtemp(prefix="eventide-test-")
    src, out, ck = (os.path.join(root, p) for p in ("in", "out", "ck"))
    ordered = frame.orderBy(*ARRIVAL).collect()
    for i in range(0, len(ordered), 5):
        spark.createDataFrame(ordered[i:i + 5], frame.schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.late_split_stream(stream, out, ck, available_now=True).awaitTermination()
    late = sorted((r.partition, r.offset) for r in spark.read.parquet(os.path.join(out, "late")).collect())
    kept = spark.read.parquet(os.path.join(out, "kept")).count()
    assert late == want_late and late
    assert kept + len(late) == len(ordered)


def test_session_stream_matches_batch(spark):
    from eventide.operators import windows
    from eventide.sources.feed import distinct_parsed, only_valid
    from eventide.streaming import jobs
    from frames import BASE

    # Made-up feed records: a gap of exactly 60 s (joins), one of 61 s (splits),
    # a redelivered copy, a line that does not parse, and a far-future reading
    # whose watermark closes every earlier session.
    lines = [("sensor_1", 0), ("sensor_2", 5), ("sensor_1", 30), None, ("sensor_2", 66),
             ("sensor_1", 90), "bad,line", ("sensor_1", 200), ("sensor_1", 210), ("sensor_3", 10_000)]
    rows, offset = [], 0
    for item in lines:
        if item is None:
            rows.append(rows[-1])
            continue
        offset += 1
        text = item if isinstance(item, str) else f"{item[0]},{BASE + item[1]},20.5"
        rows.append(("sensor", 0, offset, T0 + dt.timedelta(seconds=offset), text.encode()))
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    records = spark.createDataFrame(rows, schema)

    batch = windows.session_counts(only_valid(distinct_parsed(records)).filter("sensor_id != 'sensor_3'"),
                                   ["sensor_id"], ["ts", "partition", "offset"], "ts", 60)
    want = sorted(tuple(r) for r in batch.collect())
    assert [r[3] for r in want] == [3, 2, 1, 1]

    root = tempfile.mkdtemp(prefix="eventide-test-")
    src, out, ck = (os.path.join(root, p) for p in ("in", "out", "ck"))
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    sessions = windows.session_counts_stream(jobs.reading_events(stream), ["sensor_id"], gap_s=60, delay_s=10)
    (sessions.writeStream.outputMode("append").format("parquet").option("checkpointLocation", ck)
     .trigger(availableNow=True).start(out).awaitTermination())
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*batch.columns).collect())
    assert got == want
