"""Turn a documents table into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``folder``
holds the tables ``labels`` and ``benchmark``, and returns a DataFrame. All but the last return
documents with their columns unchanged. :func:`run` writes what each step keeps and reads it
again, so a lost executor never repeats more than one step.

Null or empty texts fail the quality rules; an empty table passes through all steps.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import decontamination, near_duplicates, packing, personal_data, quality
from eventide.plans.ordering import checkpoint_dir
from eventide.sources.feed import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, once.

    A document without an id always stays.
    """
    named = near_duplicates.group_near_duplicates(docs)
    copies = named.where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    # Rows that share an id and a text are one document.
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return kept.withColumn("_row", F.row_number().over(same)).where("_row = 1").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    redacted = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack: a row per piece, with its token ids and its place in a sequence."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents table, writing each result to the shared checkpoint folder."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
