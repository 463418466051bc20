"""Even time series from irregular readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("temperature", "humidity")


def minute_series(readings: DataFrame, longest_gap: int = 10, block_minutes: int = 120) -> DataFrame:
    """Per sensor one row for each minute with a reading, and for the empty minutes of short gaps.

    A gap is short if its ends are at most ``longest_gap`` minutes apart. ``n_readings`` is 0 in an empty
    minute. A metric is the minute's mean. Without any it lies on the line between the sensor's nearest
    minutes that have one, if these are at most ``longest_gap`` apart, and is null otherwise.

    Readings are averaged by minute first. A sensor's minutes are then worked on in blocks of
    ``block_minutes``. Each block also gets the last ``longest_gap`` minutes of the block before and the
    first of the one after, which is all that its own minutes can depend on. So no task needs a sensor's
    whole history.
    """
    if block_minutes < longest_gap:
        raise ValueError("block_minutes must be at least longest_gap")
    timed = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    by_minute = timed.groupBy("sensor_id", F.floor(F.unix_seconds("event_time") / 60).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(metric).alias(metric) for metric in METRICS])

    def block(minute: Column) -> Column:
        return F.floor(minute / block_minutes)

    shared = by_minute.select("*", F.explode(F.array_distinct(F.array(
        *[block(F.col("m") + shift) for shift in (-longest_gap, 0, longest_gap)]))).alias("block"))
    here = Window.partitionBy("sensor_id", "block").orderBy("m")
    up_to, after = here.rowsBetween(Window.unboundedPreceding, 0), here.rowsBetween(1, Window.unboundedFollowing)
    known = {metric: F.when(F.col(metric).isNotNull(), F.struct("m", F.col(metric).alias("mean"))) for metric in METRICS}
    placed = shared.select(
        "sensor_id", "block", "m", "n", F.lead("m").over(here).alias("next_m"),
        *[F.last(known[metric], ignorenulls=True).over(up_to).alias(f"{metric}_before") for metric in METRICS],
        *[F.first(known[metric], ignorenulls=True).over(after).alias(f"{metric}_after") for metric in METRICS])
    last = F.when(F.col("next_m") - F.col("m") <= longest_gap, F.col("next_m") - 1).otherwise(F.col("m"))
    filled = placed.select("*", F.explode(F.sequence("m", last)).alias("minute")).where(block(F.col("minute")) == F.col("block"))

    def value(metric: str) -> Column:
        before, after = F.col(f"{metric}_before"), F.col(f"{metric}_after")
        span = after["m"] - before["m"]
        between = before["mean"] + (after["mean"] - before["mean"]) * (F.col("minute") - before["m"]) / span
        return F.when(before["m"] == F.col("minute"), before["mean"]).when(span <= longest_gap, between)

    return filled.select(
        "sensor_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute"),
        F.when(F.col("minute") == F.col("m"), F.col("n")).otherwise(0).alias("n_readings"),
        *[value(metric).alias(metric) for metric in METRICS])
