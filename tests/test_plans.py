"""Physical plans of the batch jobs: JVM-only, one shuffle for keyed state, pruned scans."""

import pytest

from eventide.jobs import feed, files, text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

BATCH_JOBS = [feed.jump_alerts, feed.keyed_running_count, feed.rolling_sum, feed.rolling_max,
              feed.rolling_max_by, feed.sliding_count_window, feed.partition_running_count,
              feed.resumable_count, feed.global_pairs, feed.assign_watermark, feed.event_time_window_count,
              feed.late_side_output, feed.partition_watermark_windows, feed.session_window,
              feed.tumbling_window_max, feed.sliding_window_aggregate, feed.tumbling_offset_reduce,
              files.rolling_fan_out, files.tag_selections, text.running_word_counts, text.word_totals]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_stay_in_the_jvm(spark, small, job):
    text_plan = plan(job(spark, small))
    assert not any(node in text_plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [feed.jump_alerts, feed.rolling_sum, feed.keyed_running_count,
                                 feed.sliding_count_window], ids=lambda j: j.__name__)
def test_keyed_jobs_collapse_copies_before_shuffling(spark, small, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text_plan = plan(job(spark, small))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # Two shuffles: one for de-duplication, with a map-side aggregate before it,
    # and one for the window by key. The map-side aggregate lists no functions
    # when every kept column is a grouping key (a plain distinct).
    assert text_plan.count("Exchange hashpartitioning") == 2
    lines = text_plan.splitlines()
    dedupe = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "offset" in line]
    assert dedupe
    below = lines[dedupe[0] + 1]
    assert "HashAggregate" in below
    above = lines[dedupe[0] - 1]
    assert "HashAggregate" in above


def test_scan_is_pruned_and_filtered(spark, small):
    text_plan = plan(feed.rolling_sum(spark, small))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,sensor)]" in text_plan
    scan = [line for line in text_plan.splitlines() if "FileScan parquet" in line][0]
    assert "key" not in scan.split("[", 1)[1].split("]", 1)[0].split(",")
    assert "timestampType" not in scan


def test_whole_stream_order_avoids_one_partition_when_bucketed(spark, small):
    """With several buckets no raw row goes through one partition.

    The only single-partition step left is the carry window over the per-bucket
    summary: one row per bucket (the last row of each), bounded by the bucket cap.
    """
    spark.conf.set("eventide.rowsPerBucket", "100")
    try:
        for job in (feed.assign_watermark, feed.resumable_count, feed.global_pairs):
            lines = plan(job(spark, small)).splitlines()
            for i, line in enumerate(lines):
                if "SinglePartition" in line:
                    below = "\n".join(lines[i + 1:i + 4])
                    assert "Filter _last" in below, job.__name__
    finally:
        spark.conf.unset("eventide.rowsPerBucket")
