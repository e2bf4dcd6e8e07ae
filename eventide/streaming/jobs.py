"""Stream jobs: the continuous forms of the feed, file and text jobs.

Every job here takes a streaming DataFrame (or a folder to watch) and returns
a started ``StreamingQuery`` or a streaming DataFrame. State and read
positions live in the checkpoint folder given by the caller, so a stopped job
resumes where it left off. Writes from ``foreachBatch`` go to one folder per
batch id and are overwritten on retry, so a replayed batch never duplicates
output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.readings import bounded, event_time, with_reading
from eventide.operators import words
from eventide.operators.count_windows import global_sequence
from eventide.plans.ordering import join_small, order_buckets, rows_per_bucket_setting
from eventide.sources.feed import POSITION, parsed_readings, readings_with_errors
from eventide.sources.files import lines_of


# ---------------------------------------------------------------- sources


def written_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    A missing path is a first run, and so is one where a write broke off before its first file was finished: read with a
    given schema, it has no rows. Any other failure to read saved progress is raised, since
    starting anew would repeat or restart results.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Watch ``folder`` for new text files; one row per line with file and line number.

    Each new file is read whole (``wholetext``), so lines can be numbered in
    file order; a file is picked up once, tracked by the query checkpoint.
    Output: file_name (path relative to ``folder``), line_no, value,
    modified_at. Lines keep their ``\\r`` and byte-order marks. A micro-batch takes
    files up to a number or up to a size in bytes; with many small files,
    a size keeps the number of micro-batches in proportion to the text.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = reader.load(folder).select(
        F.col("value"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
    return lines_of(files, folder).select("file_name", "line_no", "value", "modified_at")


def socket_options(host: str, port: int) -> dict[str, str]:
    """Options of Spark's socket source: one reader, arrival time included."""
    return {"host": host, "port": str(port), "includeTimestamp": "true"}


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as an unbounded stream (one reader, not replayable)."""
    return (spark.readStream.format("socket").options(**socket_options(host, port)).load()
            .withColumnRenamed("timestamp", "received_at"))


# ---------------------------------------------------------------- jobs


def word_totals_stream(lines: DataFrame, checkpoint: str, sink) -> StreamingQuery:
    """Running word totals; after each batch the changed totals go to ``sink``.

    ``sink(batch_df, batch_id)`` receives (word, count) rows of the words that
    changed in that batch. Totals are kept in the state store and survive
    restarts; the count follows the batch word count exactly.
    """
    totals = words.word_count(lines, "value")
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink).start())


def window_counts_stream(readings: DataFrame, time_col: str = "event_time", size: str = "5 seconds",
                         delay: str = "10 seconds") -> DataFrame:
    """Counts per event-time window over all keys, emitted once the watermark passes.

    Run it in append mode: each window is written once, when Spark's watermark
    (largest event time minus ``delay``) reaches its end. Records of windows
    that have closed are dropped by the engine.
    """
    win = F.window(time_col, size)
    watermarked = readings.withWatermark(time_col, delay)
    if set(POSITION) <= set(readings.columns):
        # Redelivered copies share their event time, so they meet within the watermark.
        watermarked = watermarked.dropDuplicatesWithinWatermark(POSITION)
    return (watermarked.groupBy(win.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))


def reading_events(records: DataFrame) -> DataFrame:
    """Valid readings of a record stream with an ``event_time`` timestamp column."""
    parsed = readings_with_errors(records).filter(F.col("error").isNull()).drop("error")
    return parsed.withColumn("event_time", event_time(F.col("ts")))


def folder_ingest(spark: SparkSession, watch: str, readings_out: str, quarantine_out: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest every new sensor file once: valid readings and a quarantine, appended.

    Both outputs are Parquet file sinks of one streaming query each batch
    writes through ``foreachBatch`` into a folder named by batch id, so a
    retried batch replaces its own output. Restarting from ``checkpoint``
    neither repeats nor skips files.
    """
    lines = text_folder_stream(spark, watch, max_files_per_trigger, max_bytes_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = with_reading(batch, "value").persist()
        try:
            good = parsed.filter(F.col("error").isNull()).select("file_name", "line_no", "sensor_id", "ts", "temp")
            bad = parsed.filter(F.col("error").isNotNull()).select(
                "file_name", "line_no", F.col("value").alias("raw"), F.col("error").alias("reason"))
            good.write.mode("overwrite").parquet(f"{readings_out}/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine_out}/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merge_readings(spark: SparkSession, new_rows: DataFrame, table: str) -> int:
    """Merge readings into a Parquet table keyed by (topic, partition, offset).

    Rows already in the table (replays, redeliveries) are skipped, so running
    it again over the same input adds nothing. Only the part of the table in
    the batch's offset range per partition is read for the check. Returns the
    number of rows added.
    """
    incoming = new_rows.dropDuplicates(POSITION)
    existing = written_table(spark, table, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in incoming.schema))
    if existing is not None:
        bounds = incoming.groupBy("topic", "partition").agg(
            F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
        near = join_small(existing, bounds, ["topic", "partition"], "inner") \
            .filter(F.col("offset").between(F.col("_lo"), F.col("_hi"))).select(*POSITION)
        incoming = incoming.join(near, POSITION, "left_anti")
    incoming = incoming.persist()
    try:
        added = incoming.count()
        if added:
            incoming.write.mode("append").partitionBy("topic").parquet(table)
        return added
    finally:
        incoming.unpersist()


def feed_upsert(records: DataFrame, table: str, quarantine: str, checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    """Ingest a message-queue stream into the readings table, quarantining bad records.

    Source positions are saved in ``checkpoint``; after a stop the query resumes
    from them, and ``merge_readings`` makes any replayed batch add nothing. The
    quarantine keeps position, arrival, the raw value's bytes and the reason; a copy
    redelivered in a later batch is quarantined there again.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_readings(batch).persist()
        try:
            good = parsed.filter(F.col("error").isNull()).select(
                *POSITION, "sensor_id", "ts", "temp", F.col("timestamp").alias("arrival"))
            merge_readings(spark, good, table)
            parsed.filter(F.col("error").isNotNull()) \
                .select(*POSITION, "timestamp", F.col("value").alias("raw"), F.col("error").alias("reason")) \
                .dropDuplicates(POSITION).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def resumable_count(records: DataFrame, out: str, checkpoint: str,
                    order: list[str] = ("timestamp", "partition", "offset"),
                    available_now: bool = False) -> StreamingQuery:
    """Number every message with a value 1, 2, 3 across restarts (count saved with positions).

    Each batch is numbered with the batch form, starting after the total saved
    by the previous batch. Totals are stored per batch id next to the output, so
    a retried batch gets the same numbers and a restart continues the count. A
    message that an earlier batch numbered keeps that number. A large batch is numbered
    in buckets of its first order column, spread over tasks.
    """
    spark = records.sparkSession
    totals = f"{out}/_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        saved = written_table(spark, totals, "batch_id long, total long, batch long")
        start = 0 if saved is None else saved.filter(F.col("batch_id") < batch_id).agg(F.max("total")).first()[0] or 0
        fresh = batch.filter(F.col("value").isNotNull()).select(*dict.fromkeys([*POSITION, *order])).distinct()
        numbered = written_table(spark, out, "topic string, partition int, offset long, count long, batch long")
        if numbered is not None:
            earlier = numbered.filter(F.col("batch") < batch_id).select(*POSITION)
            fresh = fresh.join(earlier, POSITION, "left_anti")
        bucketed, n = order_buckets(fresh, order[0], rows_per_bucket_setting(spark))
        seq = global_sequence(bucketed, list(order), "count", n)
        seq = seq.withColumn("count", F.col("count") + F.lit(start)).select(*POSITION, "count")
        seq = seq.persist()
        try:
            seq.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            top = seq.agg(F.max("count")).first()[0] or start
            spark.createDataFrame([(batch_id, int(top))], "batch_id long, total long") \
                .write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")
        finally:
            seq.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def replay_folder(spark: SparkSession, watch: str, out: str, checkpoint: str,
                  label: str = "source") -> StreamingQuery:
    """Read a folder of text files once as a bounded stream and write every line labelled.

    The available-now trigger processes the files present at start, then stops.
    """
    from eventide.sources.sinks import stream_text

    lines = text_folder_stream(spark, watch)
    return stream_text(lines, F.col("value"), out, checkpoint, label, available_now=True)


def publish_jump_alerts(records: DataFrame, servers: str, topic: str, checkpoint: str,
                        threshold: float = 10.0) -> StreamingQuery:
    """Detect temperature jumps on a record stream and publish them as record text.

    Each sensor's last temperature is kept in the query's state store, so a
    restart from ``checkpoint`` gives the same alerts as an unbroken run.
    """
    from eventide.functions.readings import reading_text
    from eventide.operators.export import as_messages
    from eventide.sources.sinks import stream_kafka
    from eventide.streaming.keyed_state import keyed_running_stream

    readings = readings_with_errors(records).filter(F.col("error").isNull()).drop("error")
    alerts = keyed_running_stream(readings, "jump", ["timestamp", "partition", "offset"],
                                  threshold=threshold)
    text = alerts.withColumn("_text", reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")))
    return stream_kafka(as_messages(text, "_text"), servers, topic, checkpoint)


def running_word_count_stream(lines: DataFrame, order: list[str] = ("received_at", "conn_id", "line_no")
                              ) -> DataFrame:
    """Each token of a line stream with the count of its word so far (append mode).

    Per-word counts live in the state store between micro-batches; within a
    batch a word's tokens are numbered in line order.
    """
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    toks = words.tokens(lines, "value").select(*order, "pos", "word")
    keys = list(order) + ["pos"]

    def step(key, chunks, state):
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(keys, kind="stable")
        seen = state.get[0] if state.exists else 0
        counts = seen + pd.RangeIndex(1, len(pdf) + 1).to_numpy()
        state.update((int(counts[-1]),))
        yield pdf.assign(count=counts)[["conn_id", "line_no", "pos", "word", "count"]]

    return toks.groupBy("word").applyInPandasWithState(
        step, "conn_id long, line_no long, pos int, word string, count long", "count long", "append",
        GroupStateTimeout.NoTimeout)


def rolling_fan_out_stream(lines: DataFrame, out: str, checkpoint: str,
                           order: list[str] = ("modified_at", "file_name", "line_no"),
                           available_now: bool = False) -> StreamingQuery:
    """Per-sensor running sum, max and max-by of a line stream, as three outputs.

    Each micro-batch is computed once with the batch operators, starting from a
    per-sensor carry (sum, max, first ts, best reading) saved by the previous
    batch, and written to ``out/branch=<name>/batch=<id>``; the new carry goes to
    ``out/_carry/batch=<id>``. A retried batch rewrites the same folders from the
    same carry, so output is exactly once.
    """
    from eventide.functions.text import java_order_key
    from eventide.operators.routing import fan_out
    from eventide.plans.ordering import Measure, running
    from eventide.streaming.progress import Progress

    spark = lines.sparkSession
    saved = Progress(spark, out)
    order = list(order)
    carry_schema = ("sensor_id string, c_sum double, c_max struct<v: double, pz: boolean>, c_first bigint, "
                    "c_best struct<sensor_id: string, ts: bigint, temp: double>, "
                    "c_best_key struct<v: double, pz: boolean>")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = with_reading(batch, "value").filter(F.col("error").isNull())
        key = java_order_key(F.col("temp"))
        ms = [Measure("_sum", "sum", F.col("temp")), Measure("_max", "max", key),
              Measure("_first", "first", F.col("ts")),
              Measure("_best", "max_by", F.struct("sensor_id", "ts", "temp"), by=key)]
        local = running(parsed, ["sensor_id"], order, ms)
        carry = saved.before(batch_id, "_carry", carry_schema)
        rows = join_small(local, carry, "sensor_id", "left")
        # On equal temperatures the carried (earlier) reading wins.
        take_carry = F.col("c_best_key").isNotNull() & \
            (F.col("c_best_key") >= java_order_key(F.col("_best.temp")))
        rows = rows.select(
            *order, "sensor_id",
            F.when(F.col("c_sum").isNull(), F.col("_sum")).otherwise(F.col("c_sum") + F.col("_sum")).alias("sum"),
            F.greatest(F.col("c_max"), F.col("_max")).alias("max"),
            F.coalesce(F.col("c_first"), F.col("_first")).alias("first"),
            F.when(take_carry, F.col("c_best")).otherwise(F.col("_best")).alias("best"),
        ).persist()
        try:
            branches = {
                "sum": lambda d: d.select("file_name", "line_no", "sensor_id", F.col("first").alias("ts"),
                                          F.col("sum").alias("temp")),
                "max": lambda d: d.select("file_name", "line_no", "sensor_id", F.col("first").alias("ts"),
                                          F.col("max.v").alias("temp")),
                "maxBy": lambda d: d.select("file_name", "line_no", F.col("best.sensor_id").alias("sensor_id"),
                                            F.col("best.ts").alias("ts"), F.col("best.temp").alias("temp")),
            }

            def save(name: str, frame: DataFrame) -> None:
                frame.write.mode("overwrite").parquet(f"{out}/branch={name}/batch={batch_id}")

            fan_out(rows, branches, save)
            # The new carry: each sensor's values after its last row of this batch.
            last = rows.groupBy("sensor_id").agg(F.max(F.struct(
                F.struct(*[F.col(c) for c in order]).alias("o"), "sum", "max", "first", "best")).alias("l"))
            fresh = last.select("sensor_id", F.col("l.sum").alias("c_sum"), F.col("l.max").alias("c_max"),
                                F.col("l.first").alias("c_first"), F.col("l.best").alias("c_best"),
                                java_order_key(F.col("l.best.temp")).alias("c_best_key"))
            kept = carry.join(fresh.select("sensor_id"), "sensor_id", "left_anti")
            saved.save(batch_id, "_carry", fresh.unionByName(kept))
        finally:
            rows.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def late_split_stream(readings: DataFrame, out: str, checkpoint: str,
                      order: list[str] = ("timestamp", "partition", "offset"), size_s: int = 5,
                      delay_s: int = 10, available_now: bool = False) -> StreamingQuery:
    """Route late readings of a stream to their own sink, beside the kept ones.

    The watermark moves record by record as in the batch form, continuing from
    the largest event time saved by the previous micro-batch. Each batch writes
    ``out/kept/batch=<id>`` (with window starts), ``out/late/batch=<id>`` (with
    the watermark they missed) and ``out/counts/batch=<id>`` (kept records per
    window in that batch; a window's count is the sum over batches). Spark's
    own watermark only counts the rows it drops, so this keeps them.
    """
    from eventide.operators import event_time as et

    spark = readings.sparkSession
    carry_dir = f"{out}/_carry"

    def previous_max(batch_id: int):
        saved = written_table(spark, carry_dir, "top long, batch long")
        if saved is None:
            return None
        row = saved.filter(F.col("batch") < batch_id).orderBy(F.col("batch").desc()).select("top").first()
        return None if row is None else row[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        start = previous_max(batch_id)
        recs = batch.dropDuplicates(POSITION) if set(POSITION) <= set(batch.columns) else batch
        flagged = et.lateness(et.with_watermarks(recs, list(order), "ts", delay_s, 1, start), size_s).persist()
        try:
            cols = ["partition", "offset", "sensor_id", "ts", "temp", event_time(F.col("ws")).alias("window_start")]
            flagged.filter(~F.col("late")).select(*cols).write.mode("overwrite").parquet(f"{out}/kept/batch={batch_id}")
            flagged.filter(F.col("late")).select(*cols, event_time(F.col("wm_before")).alias("watermark")) \
                .write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
            flagged.filter(~F.col("late")).groupBy("ws").agg(F.count(F.lit(1)).alias("count")) \
                .select(event_time(F.col("ws")).alias("window_start"), "count") \
                .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
            top = flagged.agg(F.max(bounded(F.col("ts")))).first()[0]
            top = top if start is None or (top is not None and top > start) else start
            spark.createDataFrame([(batch_id, top)], "batch long, top long").drop("batch") \
                .write.mode("overwrite").parquet(f"{carry_dir}/batch={batch_id}")
        finally:
            flagged.unpersist()

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def allowed_lateness_stream(readings: DataFrame, time_col: str = "event_time", size: str = "5 seconds",
                            delay_s: int = 10, allowed_s: int = 5) -> DataFrame:
    """Window counts that keep accepting records ``allowed_s`` after a window closes.

    Write it in update mode: Spark's watermark is widened by the allowed
    lateness, and every micro-batch that adds records to an open window emits
    the window's updated count.
    """
    return window_counts_stream(readings, time_col, size, f"{delay_s + allowed_s} seconds")
