"""Connector settings (no broker or socket is contacted)."""

from eventide.sources.feed import kafka_source_options
from eventide.streaming.jobs import socket_options


def test_kafka_source_options():
    # Made-up broker address and consumer group for the test.
    opts = kafka_source_options("broker-1:9092,broker-2:9092", ["sensor", "sensor_backfill"], group_id="ingest",
                                starting_offsets="latest", heartbeat_ms=3000, session_timeout_ms=10000,
                                maxOffsetsPerTrigger=5000)
    assert opts == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "sensor,sensor_backfill",
        "startingOffsets": "latest",
        "kafka.group.id": "ingest",
        "kafka.heartbeat.interval.ms": "3000",
        "kafka.session.timeout.ms": "10000",
        "maxOffsetsPerTrigger": "5000",
    }


def test_socket_options():
    assert socket_options("gateway.local", 7777) == {"host": "gateway.local", "port": "7777",
                                                     "includeTimestamp": "true"}
