"""Readings of several sources as one history: merged, kept up to date in a table, and summarised by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.readings import event_time

IDENTITY = ["sensor_id", "ts", "temp"]
# Where a delivery comes from: a source's name, its partition or file, and the offset or line number there.
DELIVERY = ["source", "place", "number"]
DAY_S, HOUR_S = 86_400, 3_600
# Days from 1970 to the ends of the years 1 and 9999; times beyond them are kept with the last day on their side.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
# Temperatures below this are summed as decimals, exactly.
EXACT_BELOW = 1e15


def merged_history(deliveries: DataFrame, sources: dict[str, str]) -> DataFrame:
    """One row per distinct reading (sensor_id, ts, temp), with how often each source delivered it.

    ``deliveries`` has a row per delivered reading: ``DELIVERY``, arrival, sensor_id, ts and temp. ``sources`` maps output columns to
    names of sources. Grouping treats all NaN alike, and -0.0 as 0.0. ``first_seen`` is the earliest arrival.
    All of it is a partial aggregate, so a reading delivered very often is summed on every task first.
    """
    counts = [F.count(F.when(F.col("source") == name, 1)).alias(column) for column, name in sources.items()]
    return deliveries.groupBy(*IDENTITY).agg(*counts, F.min("arrival").alias("first_seen"))


def hourly_summary(history: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of event time: number of distinct readings, and least, greatest and mean finite temperature.

    The mean is rounded to six decimals and does not depend on the order of rows. Hours outside the years 1 to 9999 are left out.
    """
    temp, ts = F.col("temp"), F.col("ts")
    usable = (history.where(event_time(ts).isNotNull())
              .withColumn("hour_start", F.timestamp_seconds(ts - F.pmod(ts, F.lit(HOUR_S))))
              .withColumn("temp", F.when(~F.isnan(temp) & (F.abs(temp) < float("inf")), temp)))
    exact = F.sum(F.when(F.abs(temp) < EXACT_BELOW, temp).cast("decimal(27,12)")) / F.count("temp")
    mean = F.when(F.max(F.abs(temp)) < EXACT_BELOW, exact.cast("double")).otherwise(F.avg("temp"))
    return usable.groupBy("sensor_id", "hour_start").agg(
        F.count("*").alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.round(mean, 6).alias("mean_temp"))


def _by_day(deliveries: DataFrame) -> DataFrame:
    day = F.floor(F.col("ts") / DAY_S)
    return deliveries.withColumn("day", F.least(F.greatest(day, F.lit(FIRST_DAY)), F.lit(LAST_DAY)).cast("int"))


def update_history(spark: SparkSession, deliveries: DataFrame, sources: dict[str, str], root: str) -> None:
    """Take deliveries into the tables ``deliveries``, ``history`` and ``hours`` under ``root``.

    A delivery that was taken in before is recognised by its place in its source. The other two tables are computed anew from
    all deliveries, but only for days on which the given ones fall. So neither the order of runs nor repeated ones
    matter, and a run that broke off is mended by running it again.
    """
    ledger, schema = f"{root}/deliveries", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _by_day(deliveries).schema)
    given = _by_day(deliveries).dropDuplicates(DELIVERY).persist()
    try:
        touched = given.select("day").distinct()
        spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(ledger)  # so that it exists
        taken = spark.read.schema(schema).parquet(ledger).join(touched, "day", "left_semi").select("day", *DELIVERY)
        given.join(taken, ["day", *DELIVERY], "left_anti").write.mode("append").partitionBy("day").parquet(ledger)

        current = spark.read.schema(schema).parquet(ledger).join(touched, "day", "left_semi")
        history = _by_day(merged_history(current, sources)).persist()
        for name, table in (("history", history), ("hours", _by_day(hourly_summary(history).withColumn(
                "ts", F.unix_seconds("hour_start"))).drop("ts"))):
            # Only the days in ``table`` are replaced.
            (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/{name}"))
        history.unpersist()
    finally:
        given.unpersist()
