"""Sensor clocks that run fast or slow, seen from how long readings take to the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climawatch import settings

METRICS = ("temperature", "humidity")


def readings_by_second(readings: DataFrame) -> DataFrame:
    """Timed readings summed by sensor, event second and ``lag_s``, the whole seconds they took to the broker.

    Medians of the lag and window averages both follow from these sums, so no sensor's readings have to meet
    in one task.
    """
    lag = F.expr("(unix_micros(timestamp) - unix_micros(event_time)) div 1000000")
    return readings.where(F.col("event_time").isNotNull()).groupBy("sensor_id", "event_time", lag.alias("lag_s")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(metric).alias(f"{metric}_sum") for metric in METRICS],
        *[F.count(metric).alias(f"{metric}_n") for metric in METRICS])


def clock_shifts(by_second: DataFrame, tolerance: int = settings.WATERMARK_SECONDS) -> DataFrame:
    """The sensors whose clock is wrong, with ``clock_shift_s``, the seconds to add to their event times.

    That is the lower median of a sensor's lags, if it is over ``tolerance`` seconds in either direction. A median of
    whole seconds equals the exact median cut to whole seconds. Readings without a sensor come from unknown clocks.
    """
    lags = by_second.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", "lag_s").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("sensor_id")
    up_to = own.orderBy("lag_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = lags.select("sensor_id", "lag_s", (2 * F.sum("n").over(up_to) >= F.sum("n").over(own)).alias("reached"))
    medians = reached.where("reached").groupBy("sensor_id").agg(F.min("lag_s").alias("clock_shift_s"))
    return medians.where(F.abs("clock_shift_s") > tolerance)


def with_corrected_times(by_second: DataFrame, shifts: DataFrame) -> DataFrame:
    """The sums with their event times set right; ``clock_shift_s`` is 0 for a right clock.

    A time that would leave the years 1 to 9999 becomes null.
    """
    placed = by_second.join(shifts, "sensor_id", "left").withColumn("clock_shift_s", F.coalesce("clock_shift_s", F.lit(0)))
    second = F.unix_seconds("event_time") + F.col("clock_shift_s")
    possible = second.between(settings.MIN_EPOCH_SECOND, settings.MAX_EPOCH_SECOND)
    return placed.withColumn("event_time", F.when(possible, F.timestamp_seconds(second)))
