"""Export of readings as record text and as outgoing message-queue records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.readings import reading_text


def render_readings(readings: DataFrame, out: str = "line") -> DataFrame:
    """Add the record text ``SensorReading{sensorId='X', timestamp=N, temp=D}``."""
    return readings.withColumn(out, reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")))


def as_messages(df: DataFrame, text_col: str) -> DataFrame:
    """Outgoing records: no key, the UTF-8 bytes of ``text_col`` as the value."""
    return df.withColumn("key", F.lit(None).cast("binary")) \
        .withColumn("value", F.encode(F.col(text_col), "UTF-8"))
