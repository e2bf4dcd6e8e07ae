"""Jobs over several sources against plain Python over the small tables."""

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import brute
from eventide.jobs import feed, history, text
from eventide.operators import history as ops
from test_jobs import norm, rows


@pytest.fixture(params=["odd", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[None, "400"])
def buckets(spark, request):
    if request.param:
        spark.conf.set("eventide.rowsPerBucket", request.param)
    yield
    spark.conf.unset("eventide.rowsPerBucket")


def delivered(folder):
    """(source, place, number) -> (reading, arrival), copies once."""
    out = {}
    for r in brute.load(folder, "sensor_feed"):
        if (reading := brute.parse(brute.decode(r["value"]))) is not None:
            out[r["topic"], r["partition"], r["offset"]] = reading, r["timestamp"]
    for r in brute.load(folder, "sensor_files"):
        if (reading := brute.parse(r["value"])) is not None:
            out["files", r["file_name"], r["line_no"]] = reading, r["modified_at"]
    return out


def merged(folder):
    seen = defaultdict(lambda: [Counter(), None])
    for (source, _, _), ((sensor, ts, temp), arrival) in delivered(folder).items():
        entry = seen[sensor, ts, "nan" if math.isnan(temp) else temp + 0.0]
        entry[0][source] += 1
        entry[1] = arrival if entry[1] is None else min(entry[1], arrival)
    return seen


def test_history_counts_every_delivery(spark, folder):
    want = sorted(((s, ts, norm(t), c["sensor"], c["sensor_backfill"], c["files"], norm(first)) for (s, ts, t), (c, first) in merged(folder).items()
                   if t != "nan"), key=str)
    got = [r for r in history.readings_history(spark, folder).collect()]
    names = ("sensor_id", "ts", "temp", "live", "backfill", "files", "first_seen")
    assert sorted((tuple(norm(r[c]) for c in names) for r in got if not math.isnan(r["temp"])), key=str) == want
    assert len(got) == len(merged(folder)) and sum(r["live"] + r["backfill"] + r["files"] for r in got) == len(delivered(folder))


def hours(folder):
    out = defaultdict(list)
    for sensor, ts, temp in merged(folder):
        if -62135596800 <= ts <= 253402300799:
            out[sensor, ts - ts % 3600].append(temp)
    return out


def test_hourly_summary(spark, folder):
    want = {}
    for (sensor, hour), temps in hours(folder).items():
        finite = [t for t in temps if t != "nan" and math.isfinite(t)]
        want[sensor, hour] = (len(temps), min(finite, default=None), max(finite, default=None),
                              float(sum(map(Fraction, finite)) / len(finite)) if finite else None)
    got = {(r["sensor_id"], int(r["hour_start"].replace(tzinfo=dt.timezone.utc).timestamp())): (r["readings"], r["min_temp"], r["max_temp"], r["mean_temp"])
           for r in history.hourly_summary(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][:3] == values[:3] and got[key][3] == (None if values[3] is None else pytest.approx(values[3], abs=1e-6))


def test_tables_do_not_depend_on_runs_or_order(spark, odd, tmp_path):
    everything = history.deliveries(spark, odd)
    odd_numbers = everything.where("number % 2 = 1")
    for name, runs in (("once", [everything]), ("late", [odd_numbers, everything, odd_numbers])):
        for run in runs:
            ops.update_history(spark, run, history.SOURCES, str(tmp_path / name))
    for table, batch in (("history", history.readings_history(spark, odd)), ("hours", history.hourly_summary(spark, odd))):
        for name in ("once", "late"):
            got = spark.read.parquet(str(tmp_path / name / table)).select(batch.columns)
            assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_a_run_rewrites_only_its_days(spark, tmp_path):
    rows_ = [("sensor", "0", i, dt.datetime(2024, 3, 4), "s", day * 86400 + i, 1.0) for i, day in enumerate((3, 3, 4))]
    frame = spark.createDataFrame(rows_, "source string, place string, number long, arrival timestamp, sensor_id string, ts long, temp double")
    ops.update_history(spark, frame, history.SOURCES, str(tmp_path))
    files = lambda day: {p.name for p in (tmp_path / "hours" / f"day={day}").iterdir()}
    before = files(3), files(4)
    ops.update_history(spark, frame.where("number = 2").withColumn("number", frame["number"] + 1), history.SOURCES, str(tmp_path))
    assert files(3) == before[0] and files(4) != before[1]
    assert [r["live"] for r in spark.read.parquet(str(tmp_path / "history")).orderBy("ts").collect()] == [1, 1, 2]


def by_event_time(folder, finite=False):
    sensors = defaultdict(list)
    for r in sorted(brute.live_readings(folder), key=lambda r: (r["ts"], r["timestamp"], r["partition"], r["offset"])):
        if not finite or math.isfinite(r["temp"]):
            sensors[r["sensor_id"]].append(r)
    return sensors


def test_jump_alert_review(spark, folder, buckets):
    live, true = {a[:2] for a in brute.jump_alerts(folder)}, set()
    for readings in by_event_time(folder).values():
        true |= {(b["partition"], b["offset"]) for a, b in zip(readings, readings[1:]) if abs(b["temp"] - a["temp"]) > 10.0}
    want = sorted([(*p, "confirmed") for p in live & true] + [(*p, "false_alarm") for p in live - true] + [(*p, "missed") for p in true - live])
    assert rows(history.jump_alert_review(spark, folder), "partition", "offset", "verdict") == want


def test_slow_rises(spark, folder, buckets):
    want = []
    for sensor, readings in by_event_time(folder, finite=True).items():
        rise = []
        for r in [*readings, dict(temp=-math.inf)]:
            if rise and r["temp"] < rise[-1]["temp"]:
                steps = [b["temp"] - a["temp"] for a, b in zip(rise, rise[1:])]
                if rise[-1]["temp"] - rise[0]["temp"] > 10.0 and max(steps) <= 10.0:
                    want.append((rise[0]["partition"], rise[0]["offset"], sensor, rise[0]["ts"], rise[-1]["ts"], len(rise)))
                rise = []
            rise.append(r)
    assert rows(history.slow_rises(spark, folder), "partition", "offset", "sensor_id", "start_ts", "end_ts", "readings") == sorted(want)


def test_file_live_comparison(spark, folder, buckets):
    live, want = by_event_time(folder), []
    for r in brute.load(folder, "sensor_files"):
        if (reading := brute.parse(r["value"])) is not None:
            earlier = [x for x in live[reading[0]] if x["ts"] <= reading[1]]
            last = earlier[-1] if earlier else dict(ts=None, temp=None)
            gap = None if last["ts"] is None else reading[2] - last["temp"]
            want.append(tuple(map(norm, (r["file_name"], r["line_no"], last["ts"], last["temp"], gap))))
    assert sorted((tuple(norm(r[c]) for c in ("file_name", "line_no", "live_ts", "live_temp", "difference"))
                   for r in history.file_live_comparison(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_sensor_spellings(spark, folder):
    counts = Counter(reading[0] for reading, _ in delivered(folder).values())
    plain = defaultdict(list)
    for sensor in counts:
        plain[history.plain_id(sensor)].append(sensor)
    want = sorted((s, counts[s], min(same, key=lambda x: (-counts[x], x.encode()))) for same in plain.values() for s in same)
    assert rows(history.sensor_spellings(spark, folder), "sensor_id", "readings", "main_id") == want
    assert history.plain_id(" sensor-1 ") == history.plain_id("SENSOR_１﻿") == "SENSOR_1" != history.plain_id("sensor_11")


def test_file_catalog(spark, folder):
    contents, when, valid = defaultdict(set), {}, Counter()
    for r in brute.load(folder, "sensor_files"):
        contents[r["file_name"]].add((r["line_no"], r["value"]))
        when[r["file_name"]] = max(when.get(r["file_name"], r["modified_at"]), r["modified_at"])
        valid[r["file_name"]] += brute.parse(r["value"]) is not None
    same = defaultdict(list)
    for name, lines in contents.items():
        same[frozenset(lines)].append(name)
    want = sorted((n, len(lines), valid[n], min(same[frozenset(lines)], key=lambda x: (when[x], x.encode()))) for n, lines in contents.items())
    assert rows(history.file_catalog(spark, folder), "file_name", "lines", "valid", "original") == want


def test_trending_words(spark, folder):
    counts = defaultdict(Counter)
    for r in brute.load(folder, "socket_lines"):
        counts[r["received_at"].replace(minute=0, second=0, microsecond=0)].update(w for w in brute.word_tokens(r["value"]) if w)
    want = []
    for hour, words in counts.items():
        before = counts.get(hour - dt.timedelta(hours=1), Counter())
        gains = sorted((before[w] - n, w.encode(), w, n) for w, n in words.items() if n > before[w])[:10]
        want += [(norm(hour), k, w, n, -g) for k, (g, _, w, n) in enumerate(gains, 1)]
    assert rows(text.trending_words(spark, folder), "hour_start", "rank", "word", "count", "gain") == sorted(want)


def test_live_alerts_of_the_review_are_the_alerts(spark, small):
    review = history.jump_alert_review(spark, small).where("verdict <> 'missed'").select(*feed.READING)
    alerts = feed.jump_alerts(spark, small).select(*feed.READING)
    assert review.count() == alerts.count() and review.exceptAll(alerts).count() == 0
