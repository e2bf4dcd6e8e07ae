"""Message-queue records: reading them, de-duplicating them, decoding them.

Records have Spark's Kafka source schema (``key, value, topic, partition,
offset, timestamp, timestampType``), whether they come from a live topic via
``kafka_stream`` or from an archived table of the same shape.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.readings import with_reading
from eventide.functions.text import utf8_text

# Columns that identify one record: a redelivered copy repeats all three.
POSITION = ["topic", "partition", "offset"]
# Arrival order across partitions: broker time, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kafka_source_options(servers: str, topics: str | Iterable[str], group_id: str | None = None,
                         starting_offsets: str = "latest", heartbeat_ms: int | None = None,
                         session_timeout_ms: int | None = None, **options: str) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription.

    Consumer settings go through the ``kafka.`` prefix; Spark keeps the read
    positions in the query checkpoint rather than in consumer-group commits.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting_offsets}
    if group_id:
        opts["kafka.group.id"] = group_id
    if heartbeat_ms is not None:
        opts["kafka.heartbeat.interval.ms"] = str(heartbeat_ms)
    if session_timeout_ms is not None:
        opts["kafka.session.timeout.ms"] = str(session_timeout_ms)
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def kafka_stream(spark: SparkSession, servers: str, topics: str | Iterable[str],
                 group_id: str | None = None, starting_offsets: str = "latest",
                 heartbeat_ms: int | None = None, session_timeout_ms: int | None = None,
                 **options: str) -> DataFrame:
    """Subscribe to topics as a streaming DataFrame with the Kafka record schema."""
    opts = kafka_source_options(servers, topics, group_id, starting_offsets, heartbeat_ms,
                                session_timeout_ms, **options)
    return spark.readStream.format("kafka").options(**opts).load()


def of_topics(records: DataFrame, topics: Iterable[str] = ("sensor",)) -> DataFrame:
    """Keep records of the given topics."""
    return records.filter(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame, cluster: list[str] | None = None,
                     keys: list[str] = POSITION) -> DataFrame:
    """One row per record position; redelivered copies count once.

    Copies of a record are identical rows, and every column a job keeps is
    derived from the record, so the de-duplication is a ``distinct`` over all
    columns: a hash aggregate that runs partially before its shuffle, so
    copies of one record collapse on every task even when a single record is
    redelivered very often. ``keys`` names the columns that identify a record
    and must be among the columns. With ``cluster``, rows are instead
    hash-partitioned on those columns first and de-duplicated within that
    partitioning, saving a shuffle before a window on the same columns, at the
    price of moving every copy.
    """
    missing = [k for k in keys if k not in records.columns]
    if missing:
        raise ValueError(f"record columns missing: {missing}")
    # Floating-point grouping keys are normalised (-0.0 becomes 0.0), so
    # doubles ride along as an aggregate instead; copies agree, so max() is
    # the value itself.
    floats = [f.name for f in records.schema.fields if f.dataType.typeName() in ("double", "float")]
    group = [c for c in records.columns if c not in floats]
    source = records.repartition(*cluster) if cluster else records
    if not floats:
        return source.distinct()
    out = source.groupBy(*group).agg(*[F.max(c).alias(c) for c in floats])
    return out.select(*records.columns)


def decoded(records: DataFrame, out: str = "text") -> DataFrame:
    """Add the message value decoded as UTF-8 text (null stays null)."""
    return records.withColumn(out, utf8_text(F.col("value")))


def parsed_readings(records: DataFrame) -> DataFrame:
    """Decode and parse every record: adds sensor_id, ts, temp and error.

    ``error`` is null for valid readings; the raw value is kept for quarantine.
    """
    return with_reading(decoded(records, "_text"), "_text")


def readings_with_errors(records: DataFrame,
                         columns: list[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Every record with position, arrival, the parsed fields and ``error``."""
    return parsed_readings(records).select(*columns, "sensor_id", "ts", "temp", "error")


def distinct_parsed(records: DataFrame,
                    columns: list[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Distinct records, parsed once: ``readings_with_errors`` after de-duplication.

    Copies are dropped on the raw columns (position, arrival time and value
    bytes), so the map-side aggregate collapses them before any parsing and
    the parse runs on distinct records only.
    """
    raw = records.select(*POSITION, "timestamp", "value")
    return readings_with_errors(distinct_records(raw), columns)


def only_valid(parsed: DataFrame) -> DataFrame:
    """Keep rows whose ``error`` is null and drop the column."""
    return parsed.filter(F.col("error").isNull()).drop("error")


def valid_readings(records: DataFrame,
                   columns: list[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """The records that parse as readings, with position and arrival columns."""
    return only_valid(readings_with_errors(records, columns))


def quarantined_readings(records: DataFrame) -> DataFrame:
    """The records that do not parse, with position, raw text and reason."""
    parsed = parsed_readings(records).filter(F.col("error").isNotNull())
    return parsed.select("topic", "partition", "offset", "timestamp",
                         F.col("_text").alias("raw"), F.col("error").alias("reason"))
