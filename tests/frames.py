"""Small frames built by the tests (readings in a given arrival order)."""

from __future__ import annotations

import datetime as dt

BASE = 1547718000
T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def readings(spark, rows, partitions=None):
    """rows: (sensor_id, seconds after BASE, temp); seq = position, arrival rises with it."""
    out = []
    for i, (sid, t, temp) in enumerate(rows, start=1):
        part = 0 if partitions is None else (i - 1) % partitions
        out.append((part, i, T0 + dt.timedelta(seconds=i), sid, BASE + t, float(temp)))
    return spark.createDataFrame(
        out, "partition int, offset long, timestamp timestamp, sensor_id string, ts long, temp double")


FX1 = [("sensor_1", 199, 31.8), ("sensor_1", 300, 31.88), ("sensor_1", 100, 33.8),
       ("sensor_2", 199, 32.8), ("sensor_3", 199, 33.8), ("sensor_4", 199, 34.8),
       ("sensor_5", 199, 35.8), ("sensor_6", 201, 36.4), ("sensor_6", 201, 36.4),
       ("sensor_7", 202, 37.7), ("sensor_9", 199, 39.8), ("sensor_10", 300, 40.1),
       ("sensor_10", 205, 40.1), ("sensor_10", 105, 40.18)]

FX3_T = [199, 199, 199, 198, 198, 199, 194, 193, 204, 205, 210]
FX3_TEMP = [31.8, 31.8, 31.8, 31.8, 31.8, 31.8, 23.8, 23.7, 66.8, 35.4, 43.6]
FX3 = [("sensor_1", t, v) for t, v in zip(FX3_T, FX3_TEMP)]

FX8 = [("sensor_1", t, 20.0) for t in [199, 210, 196, 197, 213, 201, 201, 230]]

FX4 = [("sensor_1", 199, 31.8), ("sensor_1", 209, 34.5), ("sensor_1", 210, 67.8),
       ("sensor_2", 209, 34.5), ("sensor_2", 210, 32.5), ("sensor_3", 210, 34.5),
       ("sensor_4", 210, 34.5)]

ARRIVAL = ["timestamp", "partition", "offset"]
