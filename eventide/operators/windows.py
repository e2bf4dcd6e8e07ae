"""Time windows over a time column: tumbling, sliding, offset and session windows.

Windows align to the epoch (plus an optional offset) and empty windows emit
nothing. Processing-time jobs pass the arrival time as the time column; pass
``current_timestamp()`` for wall-clock behaviour on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.readings import bounded, event_time
from eventide.functions.text import is_positive_zero
from eventide.plans.ordering import Measure, running


# Sliding windows of one key that are joined from their panes in one group.
WINDOWS_PER_STRETCH = 1024


def window_rows(records: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Every record once per window that contains it, with window_start and window_end."""
    win = F.window(time_col, size, slide or size)
    return (records.withColumn("_w", win)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def _duration_us(text: str) -> int:
    amount, unit = text.split()
    scale = {"second": 1_000_000, "seconds": 1_000_000, "minute": 60_000_000, "minutes": 60_000_000,
             "hour": 3_600_000_000, "hours": 3_600_000_000}[unit]
    return int(amount) * scale


def java_max(col: str):
    """(aggregates, finisher) for a maximum in Java double order.

    Two primitive aggregates (the maximum and whether a +0.0 was seen) are
    cheaper than a maximum over a struct; the finisher turns a zero maximum
    into +0.0 when one was seen. NaN is already the largest value in Spark.
    """
    aggs = [F.max(col).alias(f"_mx_{col}"),
            F.max(is_positive_zero(F.col(col)).cast("int")).alias(f"_pz_{col}")]
    mx, pz = F.col(f"_mx_{col}"), F.col(f"_pz_{col}")
    return aggs, F.when((mx == 0.0) & (pz == 1), F.lit(0.0)).otherwise(mx)


def _join_panes(panes: DataFrame, keys: list[str], size_us: int, slide_us: int) -> DataFrame:
    """Sliding windows from panes (``keys``, ``_ws``, ``ts`` and the aggregates of ``java_max``), in the same columns.

    A window is made at the last pane it holds, from the few panes before that one, so nothing is kept per window. A key's
    windows are dealt into stretches by their start, and a pane goes to each stretch it has windows in: one, or two at a border.
    """
    reach, length = size_us - slide_us, WINDOWS_PER_STRETCH * slide_us
    pane = F.col("_ws")
    stretches = F.sequence(F.floor((pane - reach) / length), F.floor(pane / length))
    dealt = panes.withColumn("_stretch", F.explode(stretches))
    order = Window.partitionBy(*keys, "_stretch").orderBy("_ws")
    held = F.struct(pane.alias("at"), "ts", F.struct("_mx_temp", "_pz_temp").alias("top"))
    near = dealt.select(*keys, "_stretch", "_ws", F.collect_list(held).over(order.rangeBetween(-reach, 0)).alias("_near"),
                        F.lead("_ws").over(order).alias("_next"))
    first = F.greatest(pane - reach, F.col("_stretch") * length)
    last = F.least(pane, F.col("_next") - size_us, (F.col("_stretch") + 1) * length - slide_us)
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_us)))
    made = near.select(*keys, "_near", F.explode(starts).alias("_ws"))
    inside = made.withColumn("_in", F.filter("_near", lambda x: x["at"] >= F.col("_ws")))
    return (inside.select(*keys, "_ws", F.array_max("_in.ts").alias("ts"), F.array_max("_in.top").alias("_top"))
            .select(*keys, "_ws", "ts", "_top.*"))


def window_max(records: DataFrame, keys: list[str], time_col: str, size: str,
               slide: str | None = None, zero_seeded: bool = False) -> DataFrame:
    """Per key and window: the largest ``ts`` and the largest ``temp``, independently.

    Temperatures follow Java order (NaN on top, +0.0 above -0.0). With
    ``zero_seeded`` both maxima start from zero, so a window of negative
    readings gives 0 and 0.0. Max is idempotent, so duplicate rows do not need
    removing first, and the aggregate is computed partially before the shuffle.
    Rows with a null ``ts`` (records that did not parse) are ignored. When the size is a multiple of the slide, records are
    first reduced to panes as long as the slide, named by their start in epoch microseconds. So a record is
    shuffled once, not once for every window that holds it.
    """
    size_us, slide_us = _duration_us(size), _duration_us(slide or size)
    aggs, temp_max = java_max("temp")
    if size_us % slide_us == 0:
        t = F.unix_micros(F.col(time_col))
        agg = (records.select(*keys, "ts", "temp", (t - F.pmod(t, F.lit(slide_us))).alias("_ws"))
               .groupBy(*keys, "_ws").agg(F.max("ts").alias("ts"), *aggs))
        if size_us > slide_us:
            agg = _join_panes(agg.filter(F.col("ts").isNotNull()), keys, size_us, slide_us)
        agg = agg.select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                         F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
                         "ts", temp_max.alias("temp"))
    else:
        win = F.window(time_col, size, slide or size)
        agg = records.groupBy(*keys, win.alias("_w")).agg(F.max("ts").alias("ts"), *aggs)
        agg = agg.select(*keys, F.col("_w.start").alias("window_start"),
                         F.col("_w.end").alias("window_end"), "ts", temp_max.alias("temp"))
    # Records that did not parse have null fields; their groups are dropped
    # here, after the aggregate, where the filter cannot be pushed into the parse.
    agg = agg.filter(F.col("ts").isNotNull())
    if zero_seeded:
        agg = agg.withColumn("ts", F.greatest(F.col("ts"), F.lit(0).cast("bigint")))
        agg = agg.withColumn("temp", F.when(F.isnan("temp") | (F.col("temp") > 0), F.col("temp"))
                             .otherwise(F.lit(0.0)))
    return agg


def tumbling_ordered_reduce(records: DataFrame, time_col: str, size_s: int, offset_s: int,
                            order: list[str], text_col: str = "sensor_id", slice_s: float = 1.0) -> DataFrame:
    """Global tumbling windows shifted by ``offset_s``, folded in arrival order.

    Per window: ``text_col`` of its records concatenated in ``order`` with no
    separator, and ``ts`` and ``temp`` of its last record. ``order`` must start with a
    timestamp. Records are folded in slices of ``slice_s`` of it first, many at a time, and
    a window then joins its slices in order, so no task holds all records of a window.
    """
    win = F.window(time_col, f"{size_s} seconds", f"{size_s} seconds", f"{offset_s} seconds")
    pos = F.struct(*[F.col(c) for c in order])
    part = F.floor(F.unix_micros(order[0]) / F.lit(int(slice_s * 1_000_000)))
    slices = records.groupBy(win.alias("_w"), part.alias("_part")).agg(
        F.array_sort(F.collect_list(F.struct(pos.alias("o"), F.col(text_col).alias("t")))).alias("_items"),
        F.max(F.struct(pos.alias("o"), F.col("ts").alias("ts"), F.col("temp").alias("temp"))).alias("_last"))
    texts = slices.select("_w", F.struct("_part", F.array_join("_items.t", "").alias("t")).alias("_slice"), "_last")
    agg = texts.groupBy("_w").agg(F.array_sort(F.collect_list("_slice")).alias("_slices"), F.max("_last").alias("_last"))
    return agg.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        F.array_join(F.col("_slices.t"), "").alias("ids"),
        F.col("_last.ts").alias("ts"), F.col("_last.temp").alias("temp"))


def session_counts(records: DataFrame, keys: list[str], order: list[str], ts: str = "ts",
                   gap_s: int = 60, n_buckets: int = 1) -> DataFrame:
    """Per key, sessions of records whose consecutive times differ by at most ``gap_s``.

    One row per session: its first time as ``session_start``, its last time
    plus the gap as ``session_end``, and its record count. A gap of exactly
    ``gap_s`` still joins. ``order`` must start with ``ts`` and be unique per
    key (ties broken by position).

    Built as gaps and islands: a record opens a session when it is more than
    the gap after the key's previous record; every record then carries the
    time its session opened (a running maximum), and sessions are counted with
    a partial aggregate. With ``_bucket`` on ``ts`` a hot key's sessions are
    found bucket by bucket with carries, not in one task.
    """
    prev = running(records, keys, order, [Measure("_prev_ts", "prev", bounded(F.col(ts)))], n_buckets)
    opens = F.col("_prev_ts").isNull() | (bounded(F.col(ts)) - F.col("_prev_ts") > F.lit(gap_s))
    marked = prev.withColumn("_open", F.when(opens, bounded(F.col(ts))))
    started = running(marked, keys, order, [Measure("_start", "max", F.col("_open"))], n_buckets)
    agg = started.groupBy(*keys, "_start").agg(F.max(bounded(F.col(ts))).alias("_last"), F.count(F.lit(1)).alias("count"))
    return agg.select(*keys, event_time(F.col("_start")).alias("session_start"),
                      event_time(F.col("_last") + F.lit(gap_s)).alias("session_end"), "count")


def session_counts_stream(readings: DataFrame, keys: list[str], time_col: str = "event_time",
                          gap_s: int = 60, delay_s: int = 10) -> DataFrame:
    """The streaming form of ``session_counts``: emitted once a session can no longer grow.

    Spark's session window under a watermark, run in append mode: a session is
    written once the watermark (largest event time minus ``delay_s``) passes
    its end. Spark joins a record to a session only when it is *less* than the
    gap after it, so the gap is widened by one microsecond (the timestamp
    resolution) and a gap of exactly ``gap_s`` joins, as in the batch form;
    ``session_end`` is the last time plus ``gap_s``. Redelivered copies (equal
    position columns, when present) share their event time and are dropped
    within the watermark. Records behind the watermark are dropped, so the
    output equals the batch form when ``delay_s`` covers the input's disorder.
    """
    watermarked = readings.withWatermark(time_col, f"{delay_s} seconds")
    position = ["topic", "partition", "offset"]
    if set(position) <= set(readings.columns):
        watermarked = watermarked.dropDuplicatesWithinWatermark(position)
    sess = F.session_window(time_col, f"{gap_s} seconds 1 microsecond")
    agg = watermarked.groupBy(*keys, sess.alias("_s")).agg(F.count(F.lit(1)).alias("count"))
    end = F.col("_s.end") - F.expr("INTERVAL 1 MICROSECOND")
    return agg.select(*keys, F.col("_s.start").alias("session_start"), end.alias("session_end"), "count")
