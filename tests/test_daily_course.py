"""The usual course of the day: planted waves are found, odd temperatures do no harm, recent ones teach nothing."""

import datetime as dt
import math
import statistics

import brute
from eventide.jobs import history
from eventide.operators.daily_course import daily_courses, with_expected


def wave(level, swing, ts, peak_h=15):
    return level + swing * math.cos(2 * math.pi * (ts / 86400 - peak_h / 24))


def test_planted_waves_are_found(spark):
    hours = range(0, 86400 * 10, 3600 * 5)
    past = [(f"s{k}", ts, wave(10.0 * k, 5.0, ts)) for k in range(5) for ts in hours]
    past += [("s1", 7200, 500.0), ("s2", 7200, math.nan), ("s3", 7200, math.inf), ("few", 15 * 3600, 45.0), ("none", 0, math.nan),
             ("huge", 0, 1.7e308), ("huge", 50, -1.7e308), ("huge", 2**63 - 1, 1.7e308)]
    schema = "sensor_id string, ts long, temp double"
    asked = [(s, ts, 0.0) for s in ("s0", "s1", "s2", "s3", "s4", "few", "none", "unknown", "huge") for ts in (0, 3 * 3600, -9 * 3600, -2**63)]
    got = {(r["sensor_id"], r["ts"]): r["expected"] for r in with_expected(
        spark.createDataFrame(asked, schema), daily_courses(spark.createDataFrame(past, schema))).collect()}
    assert len(got) == len(asked)
    for (sensor, ts), expected in got.items():
        if sensor in ("none", "unknown"):
            assert expected is None
        elif sensor == "huge":
            assert math.isfinite(expected)
        elif sensor == "few":  # its one reading, at the warmest hour, sets the level of the common wave
            assert abs(expected - wave(40.0, 5.0, ts % 86400)) < 1.5
        else:
            assert abs(expected - wave(10.0 * int(sensor[1]), 5.0, ts % 86400)) < 0.5


def test_no_history(spark):
    none = spark.createDataFrame([], "sensor_id string, ts long, temp double")
    asked = spark.createDataFrame([("a", 0, 1.0)], none.schema)
    assert [r["expected"] for r in with_expected(asked, daily_courses(none)).collect()] == [None]


def test_live_readings_against_their_median(spark, odd):
    records = {(r["partition"], r["offset"]): (r["timestamp"], reading) for r in brute.load(odd, "sensor_feed")
               if r["topic"] == "sensor" and (reading := brute.parse(brute.decode(r["value"]))) is not None}
    start = max(at for at, _ in records.values()) - dt.timedelta(days=7)
    past = {}
    for at, (sensor, _, temp) in records.values():
        if at <= start and math.isfinite(temp):
            past.setdefault(sensor, []).append(temp)
    got = {(r["partition"], r["offset"]): r for r in history.expected_temperature(spark, odd).collect()}
    assert got.keys() == {k for k, (at, _) in records.items() if at > start}
    assert all((r["expected"] is None) == (r["sensor_id"] not in past) for r in got.values())
    known = [(r["temp"], r["expected"], statistics.median(past[r["sensor_id"]])) for r in got.values()
             if math.isfinite(r["temp"]) and len(past.get(r["sensor_id"], ())) >= 50]
    assert sum(abs(t - e) for t, e, _ in known) <= 0.5 * sum(abs(t - m) for t, _, m in known)
