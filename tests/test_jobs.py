"""Jobs over the small tables against the record-by-record restatement in brute.py."""

import collections
import datetime as dt
import math

import pytest

import brute
from eventide.jobs import feed, files, text

UTC = dt.timezone.utc


def E(s):
    return dt.datetime.fromtimestamp(s, UTC).replace(tzinfo=None)


def norm(x):
    if isinstance(x, float):
        return "nan" if math.isnan(x) else round(x, 6)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    return x


def rows(df, *cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(params=["odd", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[None, "400"])
def buckets(spark, request):
    if request.param:
        spark.conf.set("eventide.rowsPerBucket", request.param)
    else:
        spark.conf.unset("eventide.rowsPerBucket")
    yield request.param
    spark.conf.unset("eventide.rowsPerBucket")


def test_keyed_state_jobs(spark, folder, buckets):
    exp = brute.jump_alerts(folder)
    got = rows(feed.jump_alerts(spark, folder), "partition", "offset", "sensor_id", "ts", "out")
    assert got == sorted(exp)
    roll = brute.rolling(folder)
    assert rows(feed.keyed_running_count(spark, folder), "partition", "offset", "count") == \
        sorted((k[0], k[1], v["count"]) for k, v in roll.items())
    assert rows(feed.rolling_sum(spark, folder), "partition", "offset", "ts", "temp") == \
        sorted((k[0], k[1], v["first_ts"], norm(v["sum"])) for k, v in roll.items())
    assert rows(feed.rolling_max(spark, folder), "partition", "offset", "ts", "temp") == \
        sorted((k[0], k[1], v["first_ts"], norm(v["max"])) for k, v in roll.items())
    assert rows(feed.rolling_max_by(spark, folder), "partition", "offset", "sensor_id", "ts", "temp") == \
        sorted((k[0], k[1]) + tuple(norm(x) for x in v["maxby"]) for k, v in roll.items())
    assert rows(feed.sliding_count_window(spark, folder), "partition", "offset", "n", "count") == \
        sorted((k[0], k[1], v["count"], min(v["count"], 5)) for k, v in roll.items() if v["count"] % 2 == 0)


def test_global_order_jobs(spark, folder, buckets):
    recs = brute.live_records(folder, need_value=True)
    assert rows(feed.resumable_count(spark, folder), "partition", "offset", "count") == \
        sorted((r["partition"], r["offset"], i + 1) for i, r in enumerate(recs))

    def env(r):
        return f"partition: {r['partition']}, offset: {r['offset']}# value: {brute.decode(r['value'])}"

    def pieces(e):
        p = e.split("#")
        return p[0], p[1]

    exp = [(i // 2 + 1, "".join(pieces(env(recs[i])) + pieces(env(recs[i + 1]))))
           for i in range(0, len(recs) - 1, 2)]
    assert rows(feed.global_pairs(spark, folder), "window_no", "out") == sorted(exp)
    wm = brute.global_watermarks(folder)
    assert rows(feed.assign_watermark(spark, folder), "partition", "offset", "event_time", "watermark") == \
        sorted((r["partition"], r["offset"], E(r["ts"]), E(r["wm_after"])) for r in wm)


def test_event_time_jobs(spark, folder):
    wc = brute.window_counts(folder, allowed=5)
    final = max(r["ts"] for r in brute.live_readings(folder)) - 10
    assert rows(feed.event_time_window_count(spark, folder), "window_start", "count", "closed") == \
        sorted((E(ws), c[0], ws + 5 <= final) for ws, c in wc.items() if c[0])
    assert rows(feed.allowed_lateness(spark, folder), "window_start", "count", "updates") == \
        sorted((E(ws), c[3], c[4]) for ws, c in wc.items() if c[3])
    assert rows(feed.late_data_audit(spark, folder), "window_start", "total", "on_time", "late", "rescued") == \
        sorted((E(ws), c[1], c[0], c[2], c[4]) for ws, c in wc.items())
    late = rows(feed.late_side_output(spark, folder), "partition", "offset")
    kept = rows(feed.drop_late(spark, folder), "partition", "offset")
    assert not set(late) & set(kept)
    assert len(late) + len(kept) == len(brute.live_readings(folder))
    pw = brute.partition_windows(folder)
    assert rows(feed.partition_watermark_windows(spark, folder), "window_start", "count", "closed") == \
        sorted((E(ws), c, cl) for ws, (c, cl) in pw.items())


def test_feed_ingest_and_quarantine(spark, folder):
    seen, good, bad = set(), set(), set()
    for r in brute.load(folder, "sensor_feed"):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        p = brute.parse(brute.decode(r["value"]))
        if p:
            good.add(k + (p[0], p[1], norm(p[2]), norm(r["timestamp"])))
        else:
            bad.add(k)
    got = set(rows(feed.feed_readings(spark, folder), "topic", "partition", "offset", "sensor_id", "ts", "temp",
                   "arrival"))
    assert got == good
    assert set(rows(feed.feed_quarantine(spark, folder), "topic", "partition", "offset")) == bad


def test_feed_tails(spark, folder):
    recs = brute.live_records(folder)
    assert rows(feed.value_tail(spark, folder), "partition", "offset", "value") == \
        sorted((r["partition"], r["offset"], brute.decode(r["value"])) for r in recs)
    assert rows(feed.readings_text(spark, folder), "partition", "offset", "line") == \
        sorted((r["partition"], r["offset"], brute.reading_text(r["sensor_id"], r["ts"], r["temp"]))
               for r in brute.live_readings(folder))


def test_text_jobs(spark, folder):
    lines = brute.load(folder, "socket_lines")
    cnt = collections.Counter(w for ln in lines for w in brute.word_tokens(ln["value"]))
    assert rows(text.word_totals(spark, folder), "word", "count") == sorted(cnt.items())
    seen, exp = collections.Counter(), []
    for ln in sorted(lines, key=lambda r: (r["received_at"], r["conn_id"], r["line_no"])):
        for i, w in enumerate(brute.word_tokens(ln["value"])):
            seen[w] += 1
            exp.append((ln["conn_id"], ln["line_no"], i, w, seen[w]))
    assert rows(text.running_word_counts(spark, folder), "conn_id", "line_no", "pos", "word", "count") == sorted(exp)


def test_file_jobs(spark, folder):
    lines = brute.load(folder, "sensor_files")
    parsed = [(ln["file_name"], ln["line_no"]) + brute.parse(ln["value"]) for ln in lines if brute.parse(ln["value"])]
    assert rows(files.file_readings(spark, folder), "file_name", "line_no", "sensor_id", "ts", "temp") == \
        sorted(tuple(norm(x) for x in p) for p in parsed)
    sel = rows(files.tag_selections(spark, folder), "selection", "file_name", "line_no")
    by = collections.Counter(s[0] for s in sel)
    red = sum(1 for p in parsed if p[2] == "sensor_1")
    assert by["red&black"] == len(parsed) and by["red"] == by["red&blue"] == red
    assert by["black"] == len(parsed) - red
    fan = rows(files.rolling_fan_out(spark, folder), "branch", "file_name", "line_no")
    assert len(fan) == 3 * len(parsed)


def micros(d):
    return int(d.replace(tzinfo=UTC).timestamp() * 1_000_000) if d.tzinfo is None else int(d.timestamp() * 1_000_000)


def test_arrival_windows_and_sessions(spark, folder, buckets):
    rs = brute.live_readings(folder)
    win = {}
    for r in rs:
        t = micros(r["timestamp"])
        s = t - ((t - 2_000_000) % 10_000_000)
        w = win.setdefault(s, ["", None, None])
        w[0] += r["sensor_id"]
        w[1], w[2] = r["ts"], r["temp"]
    got = {(micros(r.window_start), r.ids, r.ts, norm(r.temp)) for r in feed.tumbling_offset_reduce(spark, folder).collect()}
    assert got == {(s, v[0], v[1], norm(v[2])) for s, v in win.items()}
    exp = set()
    for r in rs:
        t = micros(r["timestamp"])
        for k in range(5):
            exp.add((r["partition"], r["offset"], t - t % 2_000_000 - k * 2_000_000))
    got = {(r.partition, r.offset, micros(r.window_start)) for r in feed.sliding_window_rows(spark, folder).collect()}
    assert got == exp
    by = collections.defaultdict(list)
    for r in rs:
        by[r["sensor_id"]].append(r["ts"])
    exp = set()
    for sid, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        c = 1
        for t in ts[1:]:
            if t - prev <= 60:
                c += 1
            else:
                exp.add((sid, E(start), E(prev + 60), c))
                start, c = t, 1
            prev = t
        exp.add((sid, E(start), E(prev + 60), c))
    got = {(r.sensor_id, r.session_start, r.session_end, r["count"]) for r in feed.session_window(spark, folder).collect()}
    assert got == exp


def test_partition_report(spark, folder):
    seen, recs = set(), []
    for r in brute.load(folder, "sensor_feed"):
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            p = brute.parse(brute.decode(r["value"]))
            if p:
                recs.append((r["topic"], r["partition"], p[1]))
    parts = {(r["topic"], r["partition"]) for r in brute.load(folder, "feed_partitions")}
    tops = collections.defaultdict(list)
    for t, p, ts in recs:
        tops[(t, p)].append(ts)
    exp = set()
    for t, p in parts:
        m = max(tops[(t, p)]) if tops[(t, p)] else None
        mine = [q for q in parts if q[0] == t]
        twm = min(max(tops[q]) - 10 for q in mine) if all(tops[q] for q in mine) else None
        exp.add((t, p, len(tops[(t, p)]), None if m is None else E(m), None if twm is None else E(twm),
                 m is None or m - 10 == twm))
    got = {(r.topic, r.partition, r.records, r.max_event_time, r.topic_watermark, r.holding)
           for r in feed.partition_watermark_report(spark, folder).collect()}
    assert got == exp


def test_rolling_fan_out(spark, folder, buckets):
    lines = sorted(brute.load(folder, "sensor_files"), key=lambda ln: (ln["modified_at"], ln["file_name"], ln["line_no"]))
    state, exp = {}, set()
    for ln in lines:
        p = brute.parse(ln["value"])
        if not p:
            continue
        sid, ts, temp = p
        s = state.get(sid)
        if s is None:
            s = state[sid] = dict(sum=0.0, max=temp, first=ts, best=(sid, ts, temp))
        else:
            if brute.java_gt(temp, s["max"]):
                s["max"] = temp
            if brute.java_gt(temp, s["best"][2]):
                s["best"] = (sid, ts, temp)
        s["sum"] += temp
        k = (ln["file_name"], ln["line_no"])
        exp.add(("sum",) + k + (sid, s["first"], norm(s["sum"])))
        exp.add(("max",) + k + (sid, s["first"], norm(s["max"])))
        exp.add(("maxBy",) + k + (s["best"][0], s["best"][1], norm(s["best"][2])))
    got = {(r.branch, r.file_name, r.line_no, r.sensor_id, r.ts, norm(r.temp))
           for r in files.rolling_fan_out(spark, folder).collect()}
    assert got == exp


def test_arrival_lag_report(spark, small):
    seen, lags = set(), collections.defaultdict(list)
    for r in brute.load(small, "sensor_feed"):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        p = brute.parse(brute.decode(r["value"]))
        if p:
            lags[(r["topic"], p[0])].append(r["timestamp"].timestamp() - p[1])
    got = {(r.topic, r.sensor_id): r for r in feed.arrival_lag_report(spark, small).collect()}
    assert set(got) == set(lags)
    for k, values in lags.items():
        row = got[k]
        assert row.records == len(values)
        assert abs(row.max_lag_s - max(values)) < 1e-6
        assert abs(row.share_over_60s - sum(v > 60 for v in values) / len(values)) < 1e-9
        ordered = sorted(values)
        assert ordered[0] - 1e-6 <= row.median_lag_s <= ordered[-1] + 1e-6


def test_delivery_report(spark, folder):
    raw = brute.load(folder, "sensor_feed")
    per_pos = collections.Counter((r["topic"], r["partition"], r["offset"]) for r in raw)
    value_of = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in raw}
    per_value = collections.Counter((t, p, value_of[(t, p, o)]) for (t, p, o) in per_pos if value_of[(t, p, o)] is not None)
    exp = {}
    for (t, p, o), n in per_pos.items():
        e = exp.setdefault((t, p), [0, 0, 0, 0])
        e[0] += n
        e[1] += 1
        e[2] += n - 1
    for (t, p, v), k in per_value.items():
        exp[(t, p)][3] += k - 1
    got = {(r.topic, r.partition): [r.records, r.positions, r.copies, r.retries]
           for r in feed.delivery_report(spark, folder).collect()}
    assert got == exp
