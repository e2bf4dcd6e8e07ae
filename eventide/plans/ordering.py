"""Running aggregates over an explicit order, without single-task windows.

A stream's results depend on arrival order, which a DataFrame does not have.
The operators here take the order as columns and compute "so far" values
(counts, sums, maxima, previous values) the way a record-at-a-time engine
would, but as ordinary window functions.

Two things keep them scalable:

* **Buckets.** ``order_buckets`` cuts the leading order column into ranges of
  roughly equal row counts, using split points taken once from a seeded sample
  and applied as literals. A bucket is a contiguous stretch of the order
  for every key, so a window partitioned by ``(key, bucket)`` never holds more
  than one bucket's rows, however hot the key. With no key at all, the same
  buckets replace a window over the whole table.
* **Carry.** Each bucket's totals are summarised (one row per key and
  bucket), combined over earlier buckets with a small window, and joined back,
  so every row ends up with the value it would have had in one long scan.

When the input fits one bucket the carry step is skipped entirely.
"""

from __future__ import annotations

import math
import tempfile

import numpy as np
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
ROWS_PER_BUCKET = 2_000_000
BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` or a folder already set on the context. Only a
    local session with neither gets a fresh temporary folder; on a cluster the
    folder must be shared, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="eventide-checkpoint-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when its row count is under ``max_rows``."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def _numeric_order(df: DataFrame, col: str) -> Column:
    kind = dict(df.dtypes)[col]
    c = F.col(col)
    if kind.startswith("timestamp"):
        return F.unix_micros(c).cast("double")
    return c.cast("double")


MAX_BUCKETS = 100_000
SAMPLES_PER_BUCKET = 20


def order_buckets(df: DataFrame, col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                  out: str = BUCKET, size_of: DataFrame | None = None,
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, int]:
    """Add ``out``: the index of ``col``'s value among ranges of about equal row counts.

    Rows with equal ``col`` always share a bucket, and buckets rise with
    ``col``, so each bucket is a contiguous stretch of any order that starts
    with ``col``. Split points come from a seeded sample of about
    ``SAMPLES_PER_BUCKET`` values per bucket (as Spark's range partitioner
    samples), brought to the driver once and applied as literals, so the
    assignment is the same however often the plan runs. The bucket count is
    capped at ``MAX_BUCKETS``, which bounds the sample; beyond that buckets
    grow. ``size_of``, when given, is a cheaper frame whose row count stands in
    for ``df``'s (say, the raw table before parsing). With ``prepare``, which adds ``col`` to
    rows of ``size_of``, the sample is drawn there too, so that ``df`` is not computed just to be sampled.
    Returns the frame and the number of buckets.
    """
    n = (df if size_of is None else size_of).count()
    k = min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))
    if k == 1:
        return df.withColumn(out, F.lit(0)), 1
    fraction = min(1.0, SAMPLES_PER_BUCKET * k / max(1, n))
    if prepare is None:
        probe = df.select(_numeric_order(df, col).alias("_ord")).sample(False, fraction, seed=20240304)
    else:
        drawn = prepare(size_of.sample(False, fraction, seed=20240304))
        probe = drawn.select(_numeric_order(drawn, col).alias("_ord"))
    # The sample travels as one Arrow column (at most SAMPLES_PER_BUCKET *
    # MAX_BUCKETS doubles) and is sorted with NumPy.
    values = np.sort(probe.dropna().toArrow().column("_ord").to_numpy(zero_copy_only=False))
    if values.size == 0:
        return df.withColumn(out, F.lit(0)), 1
    picks = values[np.minimum(values.size - 1, (np.arange(1, k) * values.size) // k)]
    cuts = [float(c) for c in np.unique(picks) if c > values[0]] or [float(values[0])]
    # Bucket = number of cut points at or below the value, found by binary
    # search in the JVM.
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf] + cuts + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_ord", outputCol="_bucket_d")
    ranked = bucketizer.transform(df.withColumn("_ord", _numeric_order(df, col)))
    ranked = ranked.withColumn(out, F.col("_bucket_d").cast("int")).drop("_ord", "_bucket_d")
    return ranked, len(splits) - 1


@dataclass(frozen=True)
class Measure:
    """One running value.

    kind is one of:

    * ``count``: rows so far, this one included.
    * ``sum``: sum of ``expr`` so far.
    * ``max``: largest ``expr`` so far (any orderable type, structs included).
    * ``max_before``: largest ``expr`` among earlier rows only.
    * ``first``: ``expr`` of the key's first row.
    * ``prev``: ``expr`` of the key's previous row.
    * ``max_by``: the ``expr`` struct whose ``by`` is largest so far; among
      equal ``by`` the earliest row wins.
    """

    name: str
    kind: str
    expr: Column | None = None
    by: Column | None = None


def _local(m: Measure, w, run, before) -> Column:
    if m.kind == "count":
        return F.col("_rn").cast("bigint")
    if m.kind == "sum":
        return F.sum(m.expr).over(run)
    if m.kind == "max":
        return F.max(m.expr).over(run)
    if m.kind == "max_before":
        return F.max(m.expr).over(before)
    if m.kind == "first":
        return F.first(m.expr).over(run)
    if m.kind == "prev":
        return F.lag(m.expr).over(w)
    if m.kind == "max_by":
        ranked = F.struct(m.by.alias("by"), (-F.col(BUCKET)).alias("nb"),
                          (-F.col("_rn")).alias("nr"), m.expr.alias("val"))
        return F.max(ranked).over(run)
    raise ValueError(f"unknown running measure kind: {m.kind}")


def running(df: DataFrame, keys: list[str], order: list[Column | str],
            measures: list[Measure], n_buckets: int = 1) -> DataFrame:
    """Add one column per measure holding its value after each row.

    ``df`` must carry the ``_bucket`` column of ``order_buckets`` on the
    leading order column (a literal 0 when ``n_buckets`` is 1). Rows are
    ordered by ``order`` within each key; ``order`` must be unique per key.
    """
    added = BUCKET not in df.columns
    if added:
        df = df.withColumn(BUCKET, F.lit(0))
    # With one bucket the window is partitioned by the keys alone, so it reuses
    # a partitioning on the keys made upstream; with no keys it is one ordered
    # partition of at most one bucket's rows.
    part = list(keys) + [BUCKET] if n_buckets > 1 else list(keys)
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    base = df.withColumn("_rn", F.row_number().over(w))
    locals_ = [_local(m, w, run, before).alias(m.name) for m in measures]
    if n_buckets <= 1:
        out = base.select("*", *locals_)
        for m in measures:
            if m.kind == "max_by":
                out = out.withColumn(m.name, F.col(f"{m.name}.val"))
        return out.drop("_rn", *([BUCKET] if added else []))

    # Several buckets: each bucket's last row carries the bucket's totals.
    extra = []
    for m in measures:
        if m.kind == "max_before":
            extra.append(F.max(m.expr).over(run).alias(f"_in_{m.name}"))
        if m.kind == "prev":
            extra.append(m.expr.alias(f"_in_{m.name}"))
    is_last = F.lead(F.lit(1)).over(w).isNull().alias("_last")
    staged = cut_lineage(base.select("*", *locals_, *extra, is_last))

    cw = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    if not keys:
        cw = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for m in measures:
        if m.kind in ("count", "sum"):
            carry_cols.append(F.sum(F.col(m.name)).over(cw).alias(f"_c_{m.name}"))
        elif m.kind in ("max", "max_by"):
            carry_cols.append(F.max(F.col(m.name)).over(cw).alias(f"_c_{m.name}"))
        elif m.kind == "max_before":
            carry_cols.append(F.max(F.col(f"_in_{m.name}")).over(cw).alias(f"_c_{m.name}"))
        elif m.kind == "first":
            carry_cols.append(F.first(F.col(m.name)).over(cw).alias(f"_c_{m.name}"))
        elif m.kind == "prev":
            carry_cols.append(F.last(F.col(f"_in_{m.name}")).over(cw).alias(f"_c_{m.name}"))
    carry = staged.filter("_last").select(*part, *carry_cols)
    joined = join_small(staged, carry, part, "left")

    finals = {}
    for m in measures:
        c, loc = F.col(f"_c_{m.name}"), F.col(m.name)
        if m.kind == "count":
            finals[m.name] = F.coalesce(c, F.lit(0)) + loc
        elif m.kind == "sum":
            finals[m.name] = F.when(c.isNull(), loc).otherwise(c + loc)
        elif m.kind in ("max", "max_before"):
            finals[m.name] = F.greatest(c, loc)
        elif m.kind == "max_by":
            finals[m.name] = F.greatest(c, loc).getField("val")
        elif m.kind == "first":
            finals[m.name] = F.coalesce(c, loc)
        elif m.kind == "prev":
            finals[m.name] = F.when(loc.isNull() & (F.col("_rn") == 1), c).otherwise(loc)
    keep = list(df.columns) + [m.name for m in measures]
    return joined.select(*[finals[c].alias(c) if c in finals else F.col(c) for c in keep])


def rows_per_bucket_setting(spark: SparkSession) -> int:
    """Bucket size from the session setting ``eventide.rowsPerBucket``."""
    value = spark.conf.get("eventide.rowsPerBucket", None)
    return int(value) if value else ROWS_PER_BUCKET
