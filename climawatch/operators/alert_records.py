"""Decoding and deduplication of records read back from the alerts topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climawatch import settings
from climawatch.functions import payload

# Pattern of the window bounds inside a published alert.
ALERT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def decode_alerts(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed alert columns from each record's JSON value; absent fields are null.

    Columns named in ``extra`` (such as the raw ``value``) are carried along.
    """
    text = payload.as_text("value")
    staged = records.select(
        "topic", "partition", "offset", "timestamp", *extra,
        payload.as_text("key").alias("key"),
        F.from_json(text, settings.ALERT_PAYLOAD_DDL).alias("_a"),
    )
    return staged.select(
        "topic", "partition", "offset", "timestamp", *extra, "key",
        F.try_to_timestamp(F.col("_a.window.start"), F.lit(ALERT_TIME_PATTERN)).alias("window_start"),
        F.try_to_timestamp(F.col("_a.window.end"), F.lit(ALERT_TIME_PATTERN)).alias("window_end"),
        F.col("_a.sensor_id").alias("sensor_id"),
        F.col("_a.t_avg").alias("t_avg"),
        F.col("_a.h_avg").alias("h_avg"),
        F.col("_a.code").alias("code"),
        F.col("_a.message").alias("message"),
    )


def first_publications(records: DataFrame) -> DataFrame:
    """One row per distinct value: its earliest record by (timestamp, partition, offset).

    Replays carry the same value under a fresh key. Columns: the earliest
    record's columns plus ``n_records``, how many records carry the value.
    """
    order = F.struct("timestamp", "partition", "offset")
    rest = [c for c in records.columns if c != "value"]
    firsts = records.groupBy("value").agg(
        F.min_by(F.struct(*rest), order).alias("_first"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return firsts.select("value", "_first.*", "n_records")
