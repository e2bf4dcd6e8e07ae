"""Streams give the results of their batch forms however they are cut, stopped or broken off.

All records and lines are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from eventide.streaming import lines
from frames import BASE, T0

FEED = "topic string, partition int, offset long, timestamp timestamp, value binary"


def feed_rows():
    """Three partitions of one topic and one of another, with late readings, copies, damage and a null value."""
    rng, rows, at = random.Random(4), [], defaultdict(int)
    for i in range(240):
        topic, partition = ("other", 0) if i % 7 == 0 else ("sensor", i % 3)
        at[topic, partition] += 1
        late = rng.choice([0, 0, 0, 40]) + (12 if partition == 2 else 0)
        value = None if i == 50 else b"damaged" if i % 31 == 0 else f"s{i % 4},{BASE + i - late},{i % 13}.5".encode()
        rows.append((topic, partition, at[topic, partition], T0 + dt.timedelta(seconds=i), value))
        if i % 20 == 0:
            rows.append(rows[-1])
    far = 2**63 - 1
    return [*rows, ("sensor", 1, 10**6, T0 + dt.timedelta(seconds=500), f"far,{far},1.0".encode())]


def parsed(rows):
    out = []
    for topic, partition, offset, time, value in sorted({r for r in rows if r[4]}, key=lambda r: (r[3], r[1], r[2])):
        if value != b"damaged":
            sensor, ts, _ = value.decode().split(",")
            out.append((topic, partition, offset, sensor, int(ts)))
    return out


def partition_windows(rows, expected, size=5, delay=10):
    """Windows in the order in which the slowest partition closes them, record by record."""
    tops, counts, done = {}, defaultdict(int), {}
    for topic, partition, _, _, ts in parsed(rows):
        start = ts - ts % size
        if (topic, start) not in done:
            counts[topic, start] += 1
        tops[topic, partition] = max(ts, tops.get((topic, partition), ts))
        mine = [tops.get(p) for p in expected if p[0] == topic]
        if None not in mine:
            for key in [k for k in counts if k[0] == topic and k not in done and k[1] + size <= min(mine) - delay]:
                done[key] = counts[key]
            # A closed window takes no more records even if it had none.
            done.update({(topic, s): 0 for s in {x[4] - x[4] % size for x in parsed(rows) if x[0] == topic}
                         if s + size <= min(mine) - delay and (topic, s) not in done})
    return sorted((t, s - BASE, n) for (t, s), n in done.items() if n)


def in_pieces(spark, src, rows, schema, cuts):
    """A stream over all rows so far, after each of ``cuts``."""
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], schema).write.mode("append").parquet(src)
        yield spark.readStream.schema(schema).parquet(src)


LINES = "file_name string, line_no long, value string, modified_at timestamp"


def test_published_lines_survive_a_crash(spark, tmp_path):
    rows = [(f"gw:{i // 5}.csv", i % 5 + 1, "" if i % 9 == 0 else "x,1" if i % 4 == 0 else f"s,{i},{i}.25", T0 + dt.timedelta(seconds=i // 5))
            for i in range(40)]
    src, topic, bad, ck = (str(tmp_path / p) for p in ("in", "topic", "bad", "ck"))
    crashed = set()

    def publish(messages, batch_id):
        messages.write.mode("append").parquet(topic)
        if batch_id not in crashed:
            crashed.add(batch_id)
            raise OSError("killed after sending")

    for stream in in_pieces(spark, src, rows, LINES, [17]):
        with pytest.raises(StreamingQueryException):
            lines.publish_readings(stream, publish, bad, ck, available_now=True).awaitTermination()
        lines.publish_readings(stream, publish, bad, ck, available_now=True).awaitTermination()
    good = [r for r in rows if r[2].startswith("s,")]
    sent = spark.read.parquet(topic)
    assert sent.count() == 2 * len(good) and sent.where("key is not null").count() == 0
    got = {(r["file_name"], r["line_no"]): bytes(r["value"]).decode() for r in lines.without_repeats(sent).collect()}
    assert got == {(f, n): f"SensorReading{{sensorId='s', timestamp={v.split(',')[1]}, temp={v.split(',')[2]}}}" for f, n, v, _ in good}
    rejected = sorted((r["file_name"], r["line_no"], r["raw"]) for r in spark.read.parquet(bad).collect())
    assert rejected == sorted(r[:3] for r in rows if r not in good)


NUMBERS = "conn_id long, line_no long, value string, received_at timestamp"


def test_strict_integers_stop_and_resume(spark, tmp_path):
    values = ["1", "2", "x", "3", " 4", "5", "2147483648", "-7"]
    rows = [(k % 2, k, v, T0 + dt.timedelta(seconds=k)) for k, v in enumerate(values)]
    src, out, bad, ck = (str(tmp_path / p) for p in ("in", "out", "bad", "ck"))
    numbers = lambda: sorted((r["line_no"], r["number"]) for r in spark.read.parquet(out).collect())
    first, second = in_pieces(spark, src, rows, NUMBERS, [4]), None
    stream = next(first)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="conn_id=0, line_no=2.*'x'"):
            lines.ingest_integers(stream, out, bad, ck, strict=True, available_now=True).awaitTermination()
        assert numbers() == [(0, 1), (1, 2)]
    lines.ingest_integers(stream, out, bad, ck, available_now=True).awaitTermination()
    second = next(first)
    lines.ingest_integers(second, out, bad, ck, available_now=True).awaitTermination()
    assert numbers() == [(0, 1), (1, 2), (3, 3), (5, 5), (7, -7)]
    assert sorted((r["line_no"], r["raw"]) for r in spark.read.parquet(bad).collect()) == [(2, "x"), (4, " 4"), (6, "2147483648")]
