"""Event time: watermarks, late records and event-time window counts (batch form).

The batch form replays a stream record by record in arrival order. After each
record the watermark is the largest event time seen so far minus a delay; a
record is late when its window's end is at or before the watermark left by the
previous record. Being behind the watermark alone is not late: the window must
have closed. An allowed lateness keeps a closed window open a while longer.

All times are epoch seconds (``ts``) in the arithmetic and are turned into
timestamps only for output; a time outside the timestamp range gives null there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans.ordering import Measure, join_small, order_buckets, running
from eventide.functions.readings import TS_LIMIT, bounded, event_time


def window_start(ts: str, size_s: int, offset_s: int = 0):
    """Start (epoch seconds) of the tumbling window of ``size_s`` holding ``ts``."""
    t = bounded(F.col(ts))
    return t - F.pmod(t - F.lit(offset_s), F.lit(size_s))


def with_watermarks(records: DataFrame, order: list, ts: str = "ts", delay_s: int = 10,
                    n_buckets: int = 1, start_max: int | None = None) -> DataFrame:
    """Add ``wm_before`` and ``wm_after`` (epoch seconds, null before any record).

    ``wm_after`` is the watermark after the record (largest ``ts`` so far, this
    one included, minus ``delay_s``); ``wm_before`` the one left by the records
    before it. The maximum is taken across all keys, as a single watermark.
    ``start_max`` is the largest ``ts`` seen before these records (the carry of
    a stream that continues).
    """
    ms = [Measure("_mx_before", "max_before", bounded(F.col(ts))), Measure("_mx", "max", bounded(F.col(ts)))]
    out = running(records, [], order, ms, n_buckets)
    before, after = F.col("_mx_before"), F.col("_mx")
    if start_max is not None:
        before, after = F.greatest(before, F.lit(start_max)), F.greatest(after, F.lit(start_max))
    return (out.withColumn("wm_before", before - F.lit(delay_s))
               .withColumn("wm_after", after - F.lit(delay_s))
               .drop("_mx_before", "_mx"))


def lateness(records: DataFrame, size_s: int = 5, allowed_s: int = 0, ts: str = "ts") -> DataFrame:
    """Add ``ws`` (window start, seconds), ``late`` and ``dropped``.

    Needs ``wm_before``. ``late``: the window had closed when the record came.
    ``dropped``: it had closed even counting ``allowed_s`` of allowed lateness.
    """
    ws = window_start(ts, size_s)
    end = ws + F.lit(size_s)
    wm = F.col("wm_before")
    late = F.coalesce(end <= wm, F.lit(False))
    dropped = F.coalesce(end + F.lit(allowed_s) <= wm, F.lit(False))
    return records.withColumn("ws", ws).withColumn("late", late).withColumn("dropped", dropped)


def final_watermark(records: DataFrame, ts: str = "ts", delay_s: int = 10):
    """The watermark after the last record (seconds), or None for no records."""
    top = records.agg(F.max(ts)).first()[0]
    return None if top is None else min(max(top, -TS_LIMIT), TS_LIMIT) - delay_s


def window_counts(flagged: DataFrame, size_s: int, final_wm, keep: str = "late") -> DataFrame:
    """Count kept records per window, with ``closed`` against the final watermark."""
    kept = flagged.filter(~F.col(keep))
    counts = kept.groupBy("ws").agg(F.count(F.lit(1)).alias("count"))
    closed = (F.col("ws") + F.lit(size_s) <= F.lit(final_wm)) if final_wm is not None else F.lit(False)
    return counts.select(
        event_time(F.col("ws")).alias("window_start"),
        event_time(F.col("ws") + F.lit(size_s)).alias("window_end"),
        F.col("count"),
        closed.alias("closed"),
    )


def lateness_audit(flagged: DataFrame) -> DataFrame:
    """Per window: total, on time, late, and late ones rescued by the allowed lateness.

    Needs the ``late`` and ``dropped`` flags of ``lateness`` with an allowed
    lateness.
    """
    return flagged.groupBy("ws").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("bigint").alias("on_time"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("late") & ~F.col("dropped"), 1).otherwise(0)).cast("bigint").alias("rescued"),
    ).select(event_time(F.col("ws")).alias("window_start"), "total", "on_time", "late", "rescued")


def partition_lateness(records: DataFrame, expected: DataFrame, part: str, order: list[str],
                       ts: str = "ts", size_s: int = 5, delay_s: int = 10,
                       rows_per_bucket: int | None = None) -> tuple[DataFrame, bool]:
    """Flag late records when every source partition keeps its own watermark.

    A partition's watermark is its largest event time so far minus ``delay_s``;
    the combined watermark is the smallest over the ``expected`` partitions and
    stays unset while any of them has no record yet.

    Instead of tracking a vector of watermarks record by record, the job asks,
    per window-closing level ``L = window end + delay``, *when* the slowest
    partition first reached ``L``:

    * ``m(p, k)`` = first record (in ``order``) of partition ``p`` whose time is
      in level cell ``k``; a suffix minimum over ``k`` gives ``F_p(q)``, the
      first record of ``p`` at or above level ``q``.
    * ``G(q) = max_p F_p(q)``. Because each ``F_p`` only grows with ``q``, this
      equals the largest ``F_p`` value among all per-partition steps that start
      below ``q`` -- a prefix maximum over one small table, with no
      partition-by-level grid.
    * A record is late when ``G`` of its window's level comes before it.

    Returns the records with ``ws``, ``late`` and ``closed`` columns, and
    whether the combined watermark was ever set.
    """
    unit = math.gcd(size_s, delay_s)
    key = F.struct(*[F.col(c) for c in order])
    exp = expected.select(F.col(part)).distinct()
    n_expected = exp.count()

    mine = records.join(F.broadcast(exp), part, "left_semi") if n_expected <= 1_000_000 \
        else records.join(exp, part, "left_semi")
    cell = F.floor(bounded(F.col(ts)) / F.lit(unit)).cast("bigint")
    cells = mine.groupBy(part, cell.alias("k")).agg(F.min(key).alias("m"))

    by_p = Window.partitionBy(part)
    suffix = F.min("m").over(by_p.orderBy(F.col("k").desc())
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = cells.select(part, "k", suffix.alias("s"),
                         F.lag("k").over(by_p.orderBy("k")).alias("start"))

    last = cells.groupBy(part).agg(F.max("k").alias("k_last"))
    reach = exp.join(last, part, "left").agg(
        F.min("k_last").alias("q_max"), F.count("k_last").alias("seen"), F.count(F.lit(1)).alias("all"))
    q_max, seen, total = reach.first()
    started = total > 0 and seen == total

    ws = window_start(ts, size_s)
    q_of = ((ws + F.lit(size_s + delay_s)) / F.lit(unit)).cast("bigint")
    flagged = records.withColumn("ws", ws).withColumn("_q", q_of)
    if not started:
        return (flagged.withColumn("late", F.lit(False)).withColumn("closed", F.lit(False))
                .drop("_q"), False)

    # Prefix maximum of step values by step start; queries sit before steps
    # that start at the same level, since a step covers levels above its start.
    min_long = -(2 ** 63)
    levels = flagged.select(F.col("_q").alias("pos")).distinct() \
        .select("pos", F.lit(None).cast(cells.schema["m"].dataType).alias("val"), F.lit(0).alias("kind"))
    step_rows = steps.select(F.coalesce("start", F.lit(min_long)).alias("pos"),
                             F.col("s").alias("val"), F.lit(1).alias("kind"))
    timeline = levels.unionByName(step_rows)
    bucketed, n = order_buckets(timeline, "pos", rows_per_bucket or 2_000_000)
    reached = running(bucketed, [], ["pos", "kind"], [Measure("g", "max", F.col("val"))], n)
    g = reached.filter(F.col("kind") == 0).select(F.col("pos").alias("_q"), "g")

    out = join_small(flagged, g, "_q", "left")
    reachable = F.col("_q") <= F.lit(q_max)
    late = F.coalesce(reachable & (F.col("g") < key), F.lit(False))
    return (out.withColumn("late", late).withColumn("closed", reachable)
            .drop("_q", "g"), True)


def partition_progress(records: DataFrame, partitions: DataFrame, ts: str = "ts",
                       delay_s: int = 10) -> DataFrame:
    """Event-time progress of each source partition and who holds its topic back.

    One row per ``partitions`` row (topic, partition): record count, largest
    event time, that minus ``delay_s`` as the partition watermark, the topic's
    watermark (smallest over its partitions; null while any has no records) and
    ``holding``: the partition has no records or sets the topic watermark.
    """
    per = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.max(ts).alias("_max"))
    grid = partitions.select("topic", "partition").distinct()
    rows = join_small(grid, per, ["topic", "partition"], "left")
    rows = rows.withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    rows = rows.withColumn("_wm", bounded(F.col("_max")) - F.lit(delay_s))
    by_topic = Window.partitionBy("topic")
    all_seen = F.min(F.col("_max").isNotNull().cast("int")).over(by_topic) == 1
    topic_wm = F.when(all_seen, F.min("_wm").over(by_topic))
    rows = rows.withColumn("_twm", topic_wm)
    holding = (F.col("records") == 0) | F.coalesce(F.col("_wm") == F.col("_twm"), F.lit(False))
    return rows.select(
        "topic", "partition", "records",
        event_time(F.col("_max")).alias("max_event_time"),
        event_time(F.col("_wm")).alias("watermark"),
        event_time(F.col("_twm")).alias("topic_watermark"),
        holding.alias("holding"),
    )


def arrival_lag(records: DataFrame, keys: list[str], ts: str = "ts", arrival: str = "timestamp",
                delays_s: tuple[int, ...] = (10, 60, 3600), accuracy: int = 10_000) -> DataFrame:
    """How far arrival trails event time, per key: the numbers behind a watermark delay.

    Per key: record count, approximate median, 99th percentile and maximum of
    the lag in seconds (arrival minus event time; negative when a clock runs
    ahead), and for each delay in ``delays_s`` the share of records that arrive
    more than that delay after their event time. Everything is a partial
    aggregate, so hot keys are pre-summed on every task.
    """
    arrived = F.unix_micros(F.col(arrival))
    exact = F.try_subtract(arrived, F.try_multiply(F.col(ts), F.lit(1_000_000))) / F.lit(1_000_000.0)
    # A time too large for microseconds leaves only the rounded difference.
    lag = F.coalesce(exact, arrived / F.lit(1_000_000.0) - F.col(ts))
    aggs = [F.count(F.lit(1)).alias("records"),
            F.percentile_approx(lag, [0.5, 0.99], accuracy).alias("_q"),
            F.max(lag).alias("max_lag_s")]
    aggs += [F.avg((lag > F.lit(d)).cast("double")).alias(f"share_over_{d}s") for d in delays_s]
    out = records.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "records", F.col("_q")[0].alias("median_lag_s"), F.col("_q")[1].alias("p99_lag_s"),
                      "max_lag_s", *[f"share_over_{d}s" for d in delays_s])
