"""Jobs over sensor text files (``sensor_files``: one row per line of a file).

Lines keep their text exactly as stored (byte-order marks, carriage returns,
blank and comment lines). Order is file modification time, then file name,
then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.readings import reading_text
from eventide.operators import ingest, rolling, routing
from eventide.operators.export import as_messages
from eventide.plans.ordering import Measure, running, rows_per_bucket_setting
from eventide.functions.text import java_order_key
from eventide.sources.feed import read_table

LINE_POS = ["file_name", "line_no"]
FILE_ORDER = ["modified_at", "file_name", "line_no"]
READING_COLS = ["sensor_id", "ts", "temp"]
SELECTIONS = {"red&black": ["red", "black"], "red&blue": ["red", "blue"],
              "black": ["black"], "red": ["red"]}

# The characters Java's trim() removes (U+0000..U+0020), as a SQL expression.
_SQL_TRIM_CHARS = "||".join(f"chr({c})" for c in range(0x21))

# The valid readings of sensor_files, written in SQL (DuckDB dialect) as an
# independent statement of the reading parse.
FILE_READINGS_SQL = rf"""
WITH parts AS (
  SELECT file_name, line_no, string_split(value, ',') AS p FROM sensor_files
), fields AS (
  SELECT file_name, line_no, p[1] AS sensor_id, p[2] AS ts_text,
         trim(p[3], {_SQL_TRIM_CHARS}) AS temp_text
  FROM parts WHERE len(p) >= 3
)
SELECT file_name, line_no, sensor_id, TRY_CAST(ts_text AS BIGINT) AS ts,
       CASE WHEN regexp_full_match(temp_text, '[+-]?NaN') THEN 'NaN'::DOUBLE
            WHEN temp_text IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
            WHEN temp_text = '-Infinity' THEN '-Infinity'::DOUBLE
            ELSE TRY_CAST(temp_text AS DOUBLE) END AS temp
FROM fields
WHERE regexp_full_match(ts_text, '[+-]?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
  AND regexp_full_match(temp_text, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
"""

# The (sensor_id, temp) pair of every valid line, in SQL (DuckDB dialect).
ID_TEMP_PAIRS_SQL = f"SELECT file_name, line_no, sensor_id, temp FROM ({FILE_READINGS_SQL}) AS r"

# The four tag selections, in SQL (DuckDB dialect): sensor_1 is red and blue,
# every other sensor black; a line appears once in each selection it matches.
TAG_SELECTIONS_SQL = f"""
WITH r AS ({FILE_READINGS_SQL})
SELECT 'red&black' AS selection, file_name, line_no, sensor_id, ts, temp FROM r
UNION ALL SELECT 'red&blue', file_name, line_no, sensor_id, ts, temp FROM r WHERE sensor_id = 'sensor_1'
UNION ALL SELECT 'black', file_name, line_no, sensor_id, ts, temp FROM r WHERE sensor_id <> 'sensor_1'
UNION ALL SELECT 'red', file_name, line_no, sensor_id, ts, temp FROM r WHERE sensor_id = 'sensor_1'
"""

# Black and red selections merged back into one stream: every valid line once.
TAG_CONNECT_SQL = f"""
WITH r AS ({FILE_READINGS_SQL})
SELECT file_name, line_no, sensor_id, ts, temp FROM r WHERE sensor_id <> 'sensor_1'
UNION ALL SELECT file_name, line_no, sensor_id, ts, temp FROM r WHERE sensor_id = 'sensor_1'
"""

# Every file line labelled as printed by the replay job, in SQL (DuckDB dialect).
REPLAY_LINES_SQL = "SELECT file_name, line_no, 'source> ' || value AS out FROM sensor_files"


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lines of the sensor files."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, folder, "sensor_files")


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with sensor_id, ts, temp and error from the reading parse."""
    return ingest.parse_reading_lines(file_lines(spark, folder), "value")


def file_readings(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Valid readings of the files: file_name, line_no, sensor_id, ts, temp.

    In strict mode the first invalid line (in file order) raises
    ``BadRecordError`` instead.
    """
    parsed = parsed_lines(spark, folder)
    if strict:
        ingest.require_valid(parsed, FILE_ORDER, "value")
    good, _ = ingest.split_valid(parsed, LINE_POS, "value", READING_COLS)
    return good


def file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines with file, line number, text and reason."""
    _, bad = ingest.split_valid(parsed_lines(spark, folder), LINE_POS, "value", READING_COLS)
    return bad


def replay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line labelled ``source> `` followed by its exact text."""
    lines = file_lines(spark, folder)
    return lines.select(*LINE_POS, routing.labelled(F.col("value"), "source").alias("out"))


def id_temp_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading mapped to its (sensor_id, temp) pair."""
    return file_readings(spark, folder).select(*LINE_POS, "sensor_id", "temp")


def tag_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged red+blue (sensor_1) or black, in four tag selections."""
    tagged = routing.tag_rows(file_readings(spark, folder))
    return routing.selections(tagged, SELECTIONS).select("selection", *LINE_POS, *READING_COLS)


def tag_connect(spark: SparkSession, folder: str) -> DataFrame:
    """The black and the red selections mapped to one reading stream."""
    tagged = routing.tag_rows(file_readings(spark, folder))

    def as_reading(d: DataFrame) -> DataFrame:
        return d.select(*LINE_POS, *READING_COLS)

    return routing.connect(routing.select_tags(tagged, ["black"]),
                           routing.select_tags(tagged, ["red"]), as_reading, as_reading)


def rolling_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum, max and max-by per sensor, as three labelled outputs.

    All three come from one windowed pass; each input line then yields one row
    per branch.
    """
    good, _ = ingest.split_valid(parsed_lines(spark, folder), LINE_POS, "value",
                                 ["modified_at", *READING_COLS])
    framed, n = rolling.keyed_frame(good, ["sensor_id"], "modified_at", rows_per_bucket_setting(spark))
    ms = [
        Measure("_sum", "sum", F.col("temp")),
        Measure("_max", "max", java_order_key(F.col("temp"))),
        Measure("_first_ts", "first", F.col("ts")),
        Measure("_best", "max_by", F.struct("sensor_id", "ts", "temp"), by=java_order_key(F.col("temp"))),
    ]
    out = running(framed, ["sensor_id"], FILE_ORDER, ms, n)
    branches = F.array(
        F.struct(F.lit("sum").alias("branch"), F.col("sensor_id").alias("sid"),
                 F.col("_first_ts").alias("bts"), F.col("_sum").alias("btemp")),
        F.struct(F.lit("max").alias("branch"), F.col("sensor_id").alias("sid"),
                 F.col("_first_ts").alias("bts"), F.col("_max.v").alias("btemp")),
        F.struct(F.lit("maxBy").alias("branch"), F.col("_best.sensor_id").alias("sid"),
                 F.col("_best.ts").alias("bts"), F.col("_best.temp").alias("btemp")),
    )
    rows = out.select(*LINE_POS, F.inline(branches))
    return rows.select("branch", *LINE_POS, F.col("sid").alias("sensor_id"),
                       F.col("bts").alias("ts"), F.col("btemp").alias("temp"))


def export_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings rendered as record text, as outgoing messages with no key."""
    good = file_readings(spark, folder)
    text = good.withColumn("_text", reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")))
    return as_messages(text, "_text").select(*LINE_POS, "key", "value")
