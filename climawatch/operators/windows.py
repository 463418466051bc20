"""Sliding event-time windows and their per-sensor averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climawatch import settings


def assign_windows(
    readings: DataFrame,
    time_col: str = "event_time",
    duration: str = settings.WINDOW_DURATION,
    slide: str = settings.WINDOW_SLIDE,
) -> DataFrame:
    """One row per (reading, window) holding it; readings without a time join none.

    Windows are epoch-aligned ``[start, start + duration)`` and start every
    ``slide``, so with the defaults each reading gets exactly two rows.
    """
    timed = readings.where(F.col(time_col).isNotNull())
    w = F.window(time_col, duration, slide)
    return timed.select(
        "*", w.start.alias("window_start"), w.end.alias("window_end")
    )


def window_averages(
    readings: DataFrame,
    time_col: str = "event_time",
    keys: tuple[str, ...] = ("sensor_id",),
    duration: str = settings.WINDOW_DURATION,
    slide: str = settings.WINDOW_SLIDE,
    watermark: str | None = None,
) -> DataFrame:
    """Unrounded mean temperature and humidity per window and sensor.

    A null sensor id is a group of its own and ``avg`` skips null metrics.
    Spark aggregates partially before the shuffle, so a sensor holding a large
    share of the readings sends one partial row per task, not its readings.
    With ``watermark`` set, the same plan runs as a stateful stream.
    """
    src = readings
    if watermark is not None:
        src = src.withWatermark(time_col, watermark)
    grouped = src.groupBy(F.window(time_col, duration, slide).alias("window"), *keys)
    agg = grouped.agg(
        F.avg("temperature").alias("t_avg"),
        F.avg("humidity").alias("h_avg"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        "t_avg",
        "h_avg",
    )
