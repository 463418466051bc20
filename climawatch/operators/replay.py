"""Event-time watermarks replayed in arrival order, as a live stream would see them.

A stream's watermark at any moment is the greatest event time seen so far
minus the delay. These operators compute it for every record or batch of a
landed table with a two-level prefix maximum: a window inside each broker-time
block, plus a prefix over the small per-block table. No task ever holds more
than one block, and the per-block table grows with the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climawatch.functions import payload
from climawatch import settings

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def _delay(seconds: int) -> Column:
    return F.expr(f"INTERVAL {seconds} SECONDS")


# Block widths, in milliseconds, that nest exactly inside a broker second.
BLOCK_MILLIS_CHOICES = [1000, 500, 250, 200, 125, 100, 50, 40, 25, 20, 10, 8, 5, 4, 2, 1]


def block_millis_for(records: DataFrame, rows_per_block: int = 2_000_000) -> int:
    """Widest block that keeps the busiest broker second's blocks near ``rows_per_block``.

    Counts rows per broker second (one aggregation over the timestamp column,
    no payload parsing) and assumes a busy second spreads its rows over its
    milliseconds. Quiet data keeps whole-second blocks.
    """
    per_second = records.groupBy(F.floor(F.unix_millis("timestamp") / F.lit(1000))).count()
    peak = per_second.agg(F.max("count")).first()[0] or 0
    for width in BLOCK_MILLIS_CHOICES:
        if peak * width / 1000 <= rows_per_block:
            return width
    return 1


def with_arrival_watermark(
    readings: DataFrame,
    delay_seconds: int = settings.WATERMARK_SECONDS,
    block_millis: int = 1000,
) -> DataFrame:
    """Add ``watermark``: greatest event_time of strictly earlier records minus the delay.

    Records are ordered by (timestamp, partition, offset), the order a
    consumer receives them; the first record has no watermark. Copies must
    be removed first. The running maximum has three levels: a window inside
    each block of ``block_millis`` of broker time, a window over the blocks of
    each broker second, and a prefix over seconds. The block and second
    tables grow with the time span, not with the rows; lowering
    ``block_millis`` (it must divide 1000) splits a burst second over tasks.
    """
    if block_millis < 1 or 1000 % block_millis:
        raise ValueError("block_millis must divide 1000")
    millis = F.unix_millis("timestamp")
    staged = readings.select(
        "*",
        F.floor(millis / F.lit(block_millis)).cast("bigint").alias("_block"),
        F.floor(millis / F.lit(1000)).cast("bigint").alias("_second"),
    )
    w_rows = Window.partitionBy("_block").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in_block", F.max("event_time").over(w_rows))
    blocks = staged.groupBy("_second", "_block").agg(F.max("event_time").alias("_block_max"))
    w_blocks = Window.partitionBy("_second").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_in_second", F.max("_block_max").over(w_blocks))
    seconds = blocks.groupBy("_second").agg(F.max("_block_max").alias("_second_max"))
    w_seconds = Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.select("_second", F.max("_second_max").over(w_seconds).alias("_before_second"))
    # Both state tables have one row per block or second; adaptive execution
    # broadcasts them when they turn out small and keeps a shuffle join otherwise.
    state = blocks.join(seconds, "_second").select(
        "_block", F.greatest("_in_second", "_before_second").alias("_before_block")
    )
    joined = staged.join(state, "_block", "left")
    prior = F.greatest("_in_block", "_before_block")
    return joined.withColumn("watermark", prior - _delay(delay_seconds)).drop(
        "_block", "_second", "_in_block", "_before_block"
    )


def minute_groups(readings: DataFrame) -> DataFrame:
    """Readings reduced to one row per (broker minute, sensor, window) in a single pass.

    Each record adds a marker row (null window) that carries the record count
    and greatest event time of its minute, plus one row per window it falls in
    with the metric sums and counts. A group of contributions shares its
    minute and window, so it is judged late or not as a whole; everything
    after this aggregation works on rows bounded by minutes x sensors x windows.
    """
    secs = F.unix_seconds("event_time")
    first = secs - F.pmod(secs, F.lit(settings.SLIDE_SECONDS))
    starts = F.when(
        F.col("event_time").isNotNull(),
        F.array(F.timestamp_seconds(first - settings.SLIDE_SECONDS), F.timestamp_seconds(first)),
    ).otherwise(F.array().cast("array<timestamp>"))
    slots = F.concat(F.array(F.lit(None).cast("timestamp")), starts)
    exploded = readings.select(
        payload.utc_floor("timestamp", 60).alias("minute"),
        "sensor_id", "event_time", "temperature", "humidity",
        F.explode(slots).alias("window_start"),
    )
    return exploded.groupBy("minute", "sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("event_time").alias("max_event_time"),
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_n"),
    )


def minute_batches(groups: DataFrame, delay_seconds: int = settings.WATERMARK_SECONDS) -> DataFrame:
    """One row per broker minute with records, as one micro-batch per minute.

    Columns: minute, n_records, max_event_time (greatest event time in this
    and all earlier minutes), watermark (that minus the delay) and
    prev_watermark (the watermark after the previous minute, which is what
    this minute's input is judged against). The table has one row per minute.
    """
    markers = groups.where(F.col("window_start").isNull())
    per_minute = markers.groupBy("minute").agg(
        F.sum("n").alias("n_records"), F.max("max_event_time").alias("_max")
    )
    running = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_max = per_minute.select(
        "minute", "n_records", F.max("_max").over(running).alias("max_event_time")
    ).withColumn("watermark", F.col("max_event_time") - _delay(delay_seconds))
    return with_max.withColumn("prev_watermark", F.lag("watermark").over(Window.orderBy("minute")))


def judged_groups(groups: DataFrame, batches: DataFrame) -> DataFrame:
    """Window contribution groups with ``late``: the minute's input watermark had closed the window."""
    minutes = batches.select("minute", "prev_watermark")
    contributions = groups.where(F.col("window_start").isNotNull()).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {settings.WINDOW_SECONDS} SECONDS")
    )
    late = F.coalesce(F.col("window_end") <= F.col("prev_watermark"), F.lit(False))
    # One row per broker minute; adaptive execution picks a broadcast join
    # from its measured size.
    return contributions.join(minutes, "minute").withColumn("late", late)
