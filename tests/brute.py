"""Plain-Python restatement of the jobs, record by record, for comparison.

Each function replays the input in arrival order with ordinary loops and
dictionaries, the way a single-threaded stream processor would, so it shares
no code or plan with the Spark jobs under test.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

TRIM = "".join(chr(c) for c in range(0x21))
LONG_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def parse(text):
    """(sensor_id, ts, temp) or None."""
    if text is None:
        return None
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 3:
        return None
    if not LONG_RE.fullmatch(parts[1]):
        return None
    ts = int(parts[1])
    if not -(2 ** 63) <= ts < 2 ** 63:
        return None
    t = parts[2].strip(TRIM)
    if not DOUBLE_RE.fullmatch(t):
        return None
    body = t.lstrip("+-")
    if body == "NaN":
        temp = math.nan
    elif body == "Infinity":
        temp = -math.inf if t.startswith("-") else math.inf
    else:
        temp = float(t)
    return parts[0], ts, temp


def java_double(x):
    """Double.toString."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    a = abs(x)
    digits, exp = _shortest(a)
    if 1e-3 <= a < 1e7:
        point = exp + 1
        if point <= 0:
            s = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            s = digits + "0" * (point - len(digits)) + ".0"
        else:
            s = digits[:point] + "." + digits[point:]
        return sign + s
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp}"


def _shortest(a):
    r = repr(a)
    if "e" in r:
        m, e = r.split("e")
        e = int(e)
    else:
        m, e = r, 0
    if "." in m:
        ip, fp = m.split(".")
    else:
        ip, fp = m, ""
    digits = (ip + fp).lstrip("0")
    lead_zeros = len(ip + fp) - len((ip + fp).lstrip("0"))
    exp = len(ip) - 1 + e - lead_zeros
    digits = digits.rstrip("0") or "0"
    return digits, exp


def reading_text(sid, ts, temp):
    return f"SensorReading{{sensorId='{sid}', timestamp={ts}, temp={java_double(temp)}}}"


def live_records(folder, need_value=False):
    """Distinct records of topic 'sensor' in arrival order."""
    seen, out = set(), []
    for r in load(folder, "sensor_feed"):
        if r["topic"] != "sensor":
            continue
        k = (r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        if need_value and r["value"] is None:
            continue
        out.append(r)
    out.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    return out


def live_readings(folder):
    out = []
    for r in live_records(folder):
        p = parse(decode(r["value"]))
        if p:
            out.append(dict(partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
                            sensor_id=p[0], ts=p[1], temp=p[2]))
    return out


def java_gt(a, b):
    """a > b in Double.compare order."""
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    if a == b == 0:
        return math.copysign(1, a) > math.copysign(1, b)
    return a > b


def jump_alerts(folder, threshold=10.0):
    last, out = {}, set()
    for r in live_readings(folder):
        prev = last.get(r["sensor_id"])
        if prev is not None:
            d = abs(r["temp"] - prev)
            if not math.isnan(d) and d > threshold:
                out.add((r["partition"], r["offset"], r["sensor_id"], r["ts"],
                         reading_text(r["sensor_id"], r["ts"], r["temp"])))
        last[r["sensor_id"]] = r["temp"]
    return out


def rolling(folder):
    """(partition, offset) -> dict(count, sum, max, first_ts, maxby)."""
    state, out = {}, {}
    for r in live_readings(folder):
        s = state.get(r["sensor_id"])
        if s is None:
            s = dict(count=0, sum=0.0, max=r["temp"], first_ts=r["ts"], maxby=(r["sensor_id"], r["ts"], r["temp"]))
            state[r["sensor_id"]] = s
        else:
            if java_gt(r["temp"], s["max"]):
                s["max"] = r["temp"]
            if java_gt(r["temp"], s["maxby"][2]):
                s["maxby"] = (r["sensor_id"], r["ts"], r["temp"])
        s["count"] += 1
        s["sum"] += r["temp"]
        out[(r["partition"], r["offset"])] = dict(s)
    return out


def global_watermarks(folder, delay=10):
    """Readings in arrival order with wm_before (seconds or None) and wm_after."""
    top, out = None, []
    for r in live_readings(folder):
        before = None if top is None else top - delay
        top = r["ts"] if top is None else max(top, r["ts"])
        out.append(dict(r, wm_before=before, wm_after=top - delay))
    return out


def window_counts(folder, size=5, delay=10, allowed=0):
    """ws -> [count kept (no lateness), total, late, accepted with lateness, updates]."""
    res = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in global_watermarks(folder, delay):
        ws = r["ts"] - (r["ts"] % size)
        end = ws + size
        late = r["wm_before"] is not None and end <= r["wm_before"]
        dropped = r["wm_before"] is not None and end + allowed <= r["wm_before"]
        c = res[ws]
        c[1] += 1
        if not late:
            c[0] += 1
        else:
            c[2] += 1
        if not dropped:
            c[3] += 1
            if late:
                c[4] += 1
    return res


def partition_windows(folder, size=5, delay=10):
    """ws -> (count kept, closed) with per-partition watermarks, slowest wins."""
    expected = {r["partition"] for r in load(folder, "feed_partitions") if r["topic"] == "sensor"}
    tops = {}
    res = defaultdict(int)
    for r in live_readings(folder):
        combined = None
        if expected and all(p in tops for p in expected):
            combined = min(tops[p] for p in expected) - delay
        ws = r["ts"] - (r["ts"] % size)
        if not (combined is not None and ws + size <= combined):
            res[ws] += 1
        if r["partition"] in expected:
            tops[r["partition"]] = max(tops.get(r["partition"], r["ts"]), r["ts"])
    final = None
    if expected and all(p in tops for p in expected):
        final = min(tops[p] for p in expected) - delay
    return {ws: (c, final is not None and ws + size <= final) for ws, c in res.items()}


def word_tokens(line):
    if line == "":
        return [""]
    s = line.rstrip(" ")
    if s == "":
        return []
    return s.split(" ")
