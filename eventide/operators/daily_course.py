"""The usual course of the day of each sensor: a level and one wave a day, fitted to past readings.

Everything is a mergeable aggregate per sensor, so a sensor with very many readings is summed on every task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.plans.ordering import cut_lineage

DAY_S = 86_400
# Readings further from the median than this many interquartile ranges are taken for faults. A wave stays within one.
FAR = 1.5
# How many readings the common wave of all sensors counts for in the fit of one.
PRIOR_READINGS = 4.0
# Sensors with fewer readings have no say in the common wave.
SETTLED = 24


def _phase(ts: Column) -> Column:
    return F.pmod(ts, F.lit(DAY_S)) * F.lit(2 * 3.141592653589793 / DAY_S)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < float("inf"))


def _wave(cosine: Column | float, sine: Column | float) -> tuple[Column, Column]:
    """Least-squares cosine and sine parts of a sensor's wave, drawn towards the given ones."""
    n, drawn = F.col("n"), F.lit(PRIOR_READINGS / 2)  # a cosine's square is 1/2 on average
    cc, ss, cs = n * F.col("cc") + drawn, n * F.col("ss") + drawn, n * F.col("cs")
    c, s = n * F.col("ct") + drawn * cosine, n * F.col("st") + drawn * sine
    whole = cc * ss - cs * cs  # positive, as both squares have a part of their own
    return (c * ss - s * cs) / whole, (s * cc - c * cs) / whole


def daily_courses(readings: DataFrame) -> DataFrame:
    """Per ``sensor_id`` with a finite ``temp``: median, and level, cosine and sine of its course over the UTC day.

    Sensors with few readings get the common wave around their own level. Readings far from the median are left out of the fit.
    """
    finite = readings.where(_finite(F.col("temp"))).select("sensor_id", "ts", "temp")
    quartiles = finite.groupBy("sensor_id").agg(F.percentile_approx("temp", [0.25, 0.5, 0.75], 1000).alias("q"))
    off = F.col("temp") - F.col("q")[1]
    near = finite.join(quartiles, "sensor_id").where(F.abs(off) <= FAR * (F.col("q")[2] - F.col("q")[0])).select(
        "sensor_id", F.col("q")[1].alias("median"), off.alias("t"), F.cos(_phase(F.col("ts"))).alias("c"), F.sin(_phase(F.col("ts"))).alias("s"))
    sums = cut_lineage(near.groupBy("sensor_id", "median").agg(
        F.count("*").alias("n"), *[F.avg(x).alias(f"mean_{x}") for x in "tcs"],
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("cc", "ss", "cs", "ct", "st")]))  # one row per sensor
    cosine, sine = _wave(F.lit(0.0), F.lit(0.0))
    common = sums.where(F.col("n") >= SETTLED).agg(*[F.percentile_approx(x, 0.5).alias(name) for name, x in (("c", cosine), ("s", sine))]).first()
    cosine, sine = _wave(F.lit(common["c"] or 0.0), F.lit(common["s"] or 0.0))
    level = F.col("median") + F.col("mean_t") - F.col("cosine") * F.col("mean_c") - F.col("sine") * F.col("mean_s")
    return (sums.withColumns({"cosine": cosine, "sine": sine})
            .select("sensor_id", "median", level.alias("level"), "cosine", "sine"))


def with_expected(readings: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``expected``, the temperature that a sensor's course has at ``ts``; null for a sensor without a course."""
    phase = _phase(F.col("ts"))
    fitted = F.col("level") + F.col("cosine") * F.cos(phase) + F.col("sine") * F.sin(phase)
    # Temperatures near the largest double overflow in the fit.
    expected = F.when(_finite(fitted), fitted).otherwise(F.col("median"))
    return readings.join(courses, "sensor_id", "left").select(*[readings[c] for c in readings.columns], expected.alias("expected"))
