"""The reading parse and the reading text form.

A reading travels as ``sensor_id,epoch_seconds,temperature`` text.
``with_reading`` turns such a text column into typed fields plus a rejection reason, so that
ingest jobs can keep good rows and quarantine the rest in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import java_double_text, java_trim, parse_long, trimmed_double

# Reasons recorded with quarantined records.
REASON_NULL = "null value"
REASON_FIELDS = "fewer than three fields"
REASON_TS = "timestamp is not a 64-bit integer"
REASON_TEMP = "temperature is not a number"


def with_reading(df, text_col: str):
    """Add sensor_id, ts, temp and error parsed from ``text_col``.

    The text is split on ``,`` with no quoting. Field 1 is the sensor id, kept
    exactly; field 2 the event time in epoch seconds (sign and digits, 64-bit);
    field 3 the temperature after trimming code points <= U+0020. Further fields
    are ignored. ``error`` is null for a valid reading and names the first
    failure otherwise, in which case the typed fields are null.

    Written as three projections so that each piece is computed once per row:
    Spark keeps a projection apart when merging it would repeat an expensive
    expression. The result is the single row of an ``inline``: Spark would copy the parse
    into a filter on these columns, once per mention, and move it below a de-duplication, but
    it leaves a filter on generated columns where it stands.
    """
    keep = list(df.columns)
    parts = df.select(*keep, F.split(F.col(text_col), ",", 4).alias("_parts"))
    fields = parts.select(
        *keep,
        F.col(text_col).isNull().alias("_null"),
        F.size("_parts").alias("_n"),
        F.get("_parts", 0).alias("_id"),
        parse_long(F.get("_parts", 1)).alias("_ts"),
        java_trim(F.get("_parts", 2)).alias("_tt"),
    )
    typed = fields.select(*keep, "_null", "_n", "_id", "_ts", trimmed_double(F.col("_tt")).alias("_temp"))
    error = (
        F.when(F.col("_null"), F.lit(REASON_NULL))
        .when(F.col("_n") < 3, F.lit(REASON_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(REASON_TS))
        .when(F.col("_temp").isNull(), F.lit(REASON_TEMP))
    )
    with_error = typed.select(*keep, "_id", "_ts", "_temp", error.alias("error"))
    ok = F.col("error").isNull()
    return with_error.select(*keep, F.inline(F.array(F.struct(
        F.when(ok, F.col("_id")).alias("sensor_id"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_temp")).alias("temp"),
        "error",
    ))))


def reading_text(sensor_id: Column, ts: Column, temp: Column) -> Column:
    """The record text ``SensorReading{sensorId='X', timestamp=N, temp=D}``.

    ``D`` is written as Java's Double.toString writes it.
    """
    return F.concat(
        F.lit("SensorReading{sensorId='"),
        sensor_id,
        F.lit("', timestamp="),
        ts.cast("string"),
        F.lit(", temp="),
        java_double_text(temp),
        F.lit("}"),
    )


# Far beyond what a timestamp holds, and far enough from the 64-bit limits for sums with window sizes and delays.
TS_LIMIT = 2**62


def bounded(ts_seconds: Column) -> Column:
    """Epoch seconds held within ``TS_LIMIT``, so that one extreme reading cannot overflow a job."""
    return F.least(F.greatest(ts_seconds, F.lit(-TS_LIMIT)), F.lit(TS_LIMIT))


def event_time(ts_seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null when outside the timestamp range."""
    in_range = ts_seconds.between(-62135596800, 253402300799)
    return F.when(in_range, F.timestamp_seconds(ts_seconds))
