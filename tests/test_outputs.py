"""Output jobs write what the in-memory jobs return, and ingest covers its input."""

import glob
import os
import tempfile

import pytest

from eventide.jobs import feed, outputs, text
from eventide.operators.ingest import BadRecordError


def test_ingest_outputs_cover_input(spark, small):
    root = tempfile.mkdtemp(prefix="eventide-test-")
    outputs.ingest_files(spark, small, os.path.join(root, "r"), os.path.join(root, "q"))
    good = spark.read.parquet(os.path.join(root, "r")).count()
    bad = spark.read.parquet(os.path.join(root, "q")).count()
    assert good + bad == spark.read.parquet(f"{small}/sensor_files.parquet").count()
    with pytest.raises(BadRecordError):
        outputs.ingest_files(spark, small, os.path.join(root, "r2"), os.path.join(root, "q2"), strict=True)
    table = os.path.join(root, "readings")
    added = outputs.ingest_feed(spark, small, table, os.path.join(root, "fq"))
    assert added == feed.feed_readings(spark, small).count()
    assert outputs.ingest_feed(spark, small, table, os.path.join(root, "fq")) == 0


def lines_in(folder):
    """Lines as written (only \\n ends a line; tokens may hold \\r)."""
    out = []
    for part in glob.glob(os.path.join(folder, "part-*")):
        with open(part, encoding="utf-8", newline="") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_text_outputs(spark, small):
    root = tempfile.mkdtemp(prefix="eventide-test-")
    outputs.word_totals_text(spark, small, os.path.join(root, "words"))
    want = sorted(f"({r.word},{r['count']})" for r in text.word_totals(spark, small).collect())
    assert sorted(lines_in(os.path.join(root, "words"))) == want
    outputs.export_readings(spark, small, os.path.join(root, "lines"), os.path.join(root, "q"))
    assert sorted(lines_in(os.path.join(root, "lines"))) == \
        sorted(r.line for r in feed.readings_text(spark, small).collect())
