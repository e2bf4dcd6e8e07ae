"""Readings at the edges: final line ends, extreme times, damaged progress, odd file names."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventide.functions.readings import with_reading
from eventide.functions.text import parse_long
from eventide.jobs import feed
from eventide.sources.files import text_scan
from eventide.streaming import jobs
from eventide.streaming.jobs import written_table


def test_a_final_line_end_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([(x,) for x in ("5", "5\r", "5\n", "5\r\n", " 5")], "v string")
    assert [r[0] for r in rows.select(parse_long(F.col("v"))).collect()] == [5, None, None, None, None]
    text = spark.createDataFrame([("a,5\r,1.0",), ("a,5,1.0",)], "v string")
    assert [r["ts"] for r in with_reading(text, "v").collect()] == [None, 5]


@pytest.fixture(scope="module")
def feeds(spark, small, tmp_path_factory):
    """The feed, and the same feed with valid readings at extreme times appended after all others."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    records = spark.read.parquet(f"{small}/sensor_feed.parquet")
    late = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    extreme = [("sensor", 0, 10**9 + i, None, f"far_{i},{ts},1.0".encode(), late, 0)
               for i, ts in enumerate((1709510400000000, 2**63 - 1, -2**63))]
    records.union(spark.createDataFrame(extreme, records.schema)).write.parquet(f"{folder}/sensor_feed.parquet")
    spark.read.parquet(f"{small}/feed_partitions.parquet").write.parquet(f"{folder}/feed_partitions.parquet")
    return small, folder


@pytest.mark.parametrize("job", [feed.event_time_window_count, feed.allowed_lateness, feed.drop_late, feed.late_side_output,
                                 feed.late_data_audit, feed.session_window, feed.partition_watermark_windows, feed.arrival_lag_report])
def test_extreme_times_leave_other_rows_alone(spark, feeds, job):
    plain, extreme = (job(spark, folder) for folder in feeds)
    keep = [c for c in plain.columns if c != "closed"]  # the last watermark moves
    assert plain.count() > 0
    assert plain.select(keep).exceptAll(extreme.select(keep)).count() == 0


def test_only_a_missing_table_is_a_first_run(spark, tmp_path):
    assert written_table(spark, str(tmp_path / "none"), "a long") is None
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception) as error:
        written_table(spark, str(damaged), "a long").count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_file_names_are_kept(spark, tmp_path):
    for name in ("a+b.csv", "a b.csv", "a%2Bb.csv"):
        (tmp_path / name).write_text("x\n")
    assert {r["file_name"] for r in text_scan(spark, str(tmp_path)).collect()} == {"a+b.csv", "a b.csv", "a%2Bb.csv"}


def test_jobs_start_again_after_a_crash_in_their_first_write(spark, tmp_path):
    # Made-up records; the extreme time must not stop the late split either.
    lines = [("sensor", 0, k, dt.datetime(2024, 3, 4, 0, 0, k), f"s,{ts},1.5".encode()) for k, ts in enumerate((100, 90, 2**63 - 1, 120))]
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "in"))
    texts = tmp_path / "texts"
    texts.mkdir()
    (texts / "a.csv").write_text("s,1,2.5\ns,2,3.5\n")
    stream = lambda: spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    started = {
        "numbers": (lambda out, ck: jobs.resumable_count(stream(), out, ck, available_now=True), ["", "_totals"], "", 4),
        "readings": (lambda out, ck: jobs.feed_upsert(stream(), out, f"{ck}-bad", ck, available_now=True), [""], "", 4),
        "rolling": (lambda out, ck: jobs.rolling_fan_out_stream(jobs.text_folder_stream(spark, str(texts)), out, ck, available_now=True),
                    ["_carry"], "branch=sum", 2),
        "late": (lambda out, ck: jobs.late_split_stream(jobs.reading_events(stream()), out, ck, available_now=True), ["_carry", "kept"], "kept", 3),
    }
    for name, (start, left, result, n) in started.items():
        out = tmp_path / name
        for folder in left:  # what a write leaves behind when it is killed
            (out / folder / "batch=0" / "_temporary" / "0").mkdir(parents=True)
        start(str(out), str(tmp_path / f"{name}-ck")).awaitTermination()
        assert spark.read.option("recursiveFileLookup", "true").parquet(str(out / result)).where("true").count() >= n, name


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    # Made-up lines: marks, carriage returns, empty lines, long ones, and last lines with and without an end.
    texts = {"long.csv": "\n".join(f"{'x' * (k % 90)}{k}" for k in range(3000)), "marked.csv": "\ufeffa\r\n\nb,ü\n" + "y\n" * 2000,
             "open.csv": "\ufeffonly", "empty.csv": "", "end.csv": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = text_scan(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r["file_name"], r["line_no"], r["value"]) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(name, k, line) for name, text in texts.items() for k, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert rows == sorted(want)
