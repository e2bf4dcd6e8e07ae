"""Text files read as lines with their file name and line number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def relative_name(path_col: str, root: str) -> Column:
    """A file's decoded path below ``root``."""
    prefix = _escape(root.rstrip("/").lstrip("/") + "/")
    return F.regexp_replace(F.expr(f"try_url_decode(replace({path_col}, '+', '%2B'))"), r"^(file:)?/*" + prefix, "")


def lines_of(files: DataFrame, root: str, path_col: str = "path", text_col: str = "value") -> DataFrame:
    """Split whole-file rows into lines: file_name (relative to ``root``), line_no, value.

    Only ``\\n`` ends a line, so carriage returns and byte-order marks stay in
    the text; the empty piece after a final ``\\n`` is no line.
    """
    rel = relative_name(path_col, root)
    rest = [c for c in files.columns if c not in (path_col, text_col)]
    # Split once per file: expressions beside a generator are evaluated per
    # output row, which would re-split the whole file for every line.
    per_file = files.select(rel.alias("file_name"), *rest,
                            F.split(F.col(text_col), "\n", -1).alias("_pieces"))
    per_file = per_file.withColumn("_n", F.size("_pieces"))
    exploded = per_file.select("file_name", *rest, F.posexplode("_pieces").alias("_i", "value"), "_n")
    kept = exploded.filter((F.col("_i") < F.col("_n") - 1) | (F.col("value") != ""))
    return kept.withColumn("line_no", (F.col("_i") + 1).cast("bigint")).drop("_i", "_n")


def text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every text file under ``root``: file_name, line_no, value, modified_at.

    Files are read in splits by many tasks. A first pass counts the lines of each split, so a line's number is the
    lines of earlier splits plus its place in its own. Only ``\\n`` ends a line. The reader removes a byte-order mark; where
    the lines of a file are three bytes short of its size, it is put back.
    """
    meta = {"path": "file_path", "split": "file_block_start", "size": "file_size", "modified_at": "file_modification_time"}
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
             .select("value", *[F.col(f"_metadata.{field}").alias(name) for name, field in meta.items()],
                     F.monotonically_increasing_id().alias("id")))
    per_split = lines.groupBy("path", "split").agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("size").alias("size"))
    file = Window.partitionBy("path")
    earlier = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its end, which leaves one byte less.
    marked = (F.max("size").over(file) - F.sum("bytes").over(file)).isin(2, 3)
    starts = per_split.select("path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), marked.alias("marked"))
    numbered = lines.join(starts, ["path", "split"]).withColumn("line_no", F.col("before") + F.col("id") - F.col("first") + 1)
    value = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return numbered.select(relative_name("path", root).alias("file_name"), "line_no", value.alias("value"), "modified_at")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in text)
