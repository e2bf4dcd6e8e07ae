"""Keyed running operators on a stream, with per-key state that never expires.

Structured Streaming rejects row-frame windows on streams and its update mode
emits one row per key per micro-batch, so operators that emit one row per
record keep their own state with ``applyInPandasWithState``. Within a
micro-batch a key's rows are gathered and sorted by the order columns, then
folded with NumPy; across micro-batches the source's order holds.

The state survives restarts through the query checkpoint. Results agree with
the batch forms in ``eventide.operators.rolling``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans.shipping import ship_package

STATE_SCHEMA = ("count long, total double, top_key long, first_ts long, "
                "best_sid string, best_ts long, best_temp double, last_temp double")


def java_double_key(x: np.ndarray) -> np.ndarray:
    """Map doubles to int64 keys that sort as Double.compare does.

    NaN becomes the largest key and +0.0 sorts above -0.0.
    """
    x = np.where(np.isnan(x), np.nan, x).astype(np.float64)
    bits = x.view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits)


def fold(pdf: pd.DataFrame, state: tuple | None, kind: str, threshold: float = 10.0):
    """Fold one key's sorted rows into the state; returns (rows, new state)."""
    temps = pdf["temp"].to_numpy(dtype=np.float64)
    ts = pdf["ts"].to_numpy(dtype=np.int64)
    sids = pdf["sensor_id"].to_numpy(dtype=object)
    n = len(pdf)
    count0, total0, top0, first_ts, best_sid, best_ts, best_temp, last_temp = \
        state if state else (0, 0.0, None, int(ts[0]), None, None, None, None)

    counts = count0 + np.arange(1, n + 1, dtype=np.int64)
    sums = np.cumsum(np.concatenate([[total0], temps]))[1:] if count0 else np.cumsum(temps)
    out = pdf[["partition", "offset", "sensor_id"]].copy()
    keys = java_double_key(temps)
    if top0 is not None:
        run_key = np.maximum.accumulate(np.concatenate([[top0], keys]))[1:]
    else:
        run_key = np.maximum.accumulate(keys)
    prior = np.concatenate([[top0 if top0 is not None else np.iinfo(np.int64).min], run_key[:-1]])
    new_best = keys > prior
    idx = np.maximum.accumulate(np.where(new_best, np.arange(n), -1))

    if kind == "count":
        out["count"] = counts
    elif kind == "sum":
        out["ts"], out["temp"] = first_ts, sums
    elif kind == "max":
        best_vals = np.where(idx >= 0, temps[np.maximum(idx, 0)], best_temp if best_temp is not None else np.nan)
        out["ts"], out["temp"] = first_ts, best_vals
    elif kind == "max_by":
        take = idx >= 0
        out["sensor_id"] = np.where(take, sids[np.maximum(idx, 0)], best_sid)
        out["ts"] = np.where(take, ts[np.maximum(idx, 0)], best_ts if best_ts is not None else 0)
        out["temp"] = np.where(take, temps[np.maximum(idx, 0)], best_temp if best_temp is not None else np.nan)
    elif kind == "jump":
        prev = np.concatenate([[last_temp if last_temp is not None else np.nan], temps[:-1]])
        has_prev = np.ones(n, dtype=bool)
        if last_temp is None:
            has_prev[0] = False
        with np.errstate(invalid="ignore"):
            diff = np.abs(temps - prev)
            alert = has_prev & ~np.isnan(diff) & (diff > threshold)
        out = pdf.loc[alert, ["partition", "offset", "sensor_id", "ts", "temp"]].copy()
    total = float(sums[-1])
    last_idx = int(idx[-1])
    if last_idx >= 0:
        best_sid, best_ts, best_temp = sids[last_idx], int(ts[last_idx]), float(temps[last_idx])
    new_state = (int(counts[-1]), total, int(run_key[-1]), first_ts, best_sid, best_ts,
                 best_temp, float(temps[-1]))
    return out, new_state


OUTPUTS = {
    "count": "partition int, offset long, sensor_id string, count long",
    "sum": "partition int, offset long, sensor_id string, ts long, temp double",
    "max": "partition int, offset long, sensor_id string, ts long, temp double",
    "max_by": "partition int, offset long, sensor_id string, ts long, temp double",
    "jump": "partition int, offset long, sensor_id string, ts long, temp double",
}


def keyed_running_stream(readings: DataFrame, kind: str, order: list[str],
                         key: str = "sensor_id", threshold: float = 10.0) -> DataFrame:
    """Per-key running values of a readings stream, one row per record.

    ``kind`` is ``count``, ``sum``, ``max``, ``max_by`` or ``jump`` (alerts for
    temperature jumps above ``threshold``). ``readings`` needs partition,
    offset, sensor_id, ts, temp and the ``order`` columns.
    """

    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        old = state.get if state.exists else None
        rows, new = fold(pdf.reset_index(drop=True), old, kind, threshold)
        state.update(new)
        yield rows

    ship_package(readings.sparkSession)
    cols = sorted({"partition", "offset", "sensor_id", "ts", "temp", key, *order})
    return readings.select(*cols).groupBy(key).applyInPandasWithState(
        step, OUTPUTS[kind], STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def user_keyed_stream(records: DataFrame, key: str, order: list[str], step, out_schema: str) -> DataFrame:
    """Run a user ``step(state, record) -> (state, outputs)`` per key on a stream.

    The state is any picklable value, kept per key in the state store (so it
    survives restarts through the checkpoint); ``None`` before the key's first
    record. Within a micro-batch a key's records are fed in ``order``.
    """
    import pickle

    ship_package(records.sparkSession)
    from pyspark.sql.types import StructType

    names = [f.name for f in StructType.fromDDL(out_schema).fields]

    def run(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        value = pickle.loads(state.get[0]) if state.exists else None
        out = []
        for rec in pdf.to_dict("records"):
            value, emitted = step(value, rec)
            out.extend([e.get(n) for n in names] for e in emitted)
        state.update((pickle.dumps(value),))
        yield pd.DataFrame(out, columns=names)

    return records.groupBy(key).applyInPandasWithState(
        run, out_schema, "state binary", "append", GroupStateTimeout.NoTimeout)
