"""Streaming DataFrames of the alerting pipeline; they start nothing by themselves.

Each function takes a stream of raw records (from ``sources.streams``) and
returns a streaming DataFrame; the same operators run in batch on tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from climawatch import settings
from climawatch.functions import encode, payload
from climawatch.operators import decode, rules as rule_ops, windows

CLEAN_COLUMNS = [
    "key", "topic", "partition", "offset", "timestampType",
    "event_time", "temperature", "humidity", "sensor_id",
]
AVERAGE_COLUMNS = ["window_start", "window_end", "sensor_id", "t_avg", "h_avg"]
ALERT_COLUMNS = AVERAGE_COLUMNS + ["code", "message"]


def clean_readings(records: DataFrame) -> DataFrame:
    """Decoded readings, one per record, with the key as text and the record metadata."""
    decoded = decode.decode_readings(
        records.withColumn("key", payload.as_text("key")),
        keep=["key", "topic", "partition", "offset", "timestampType", "value"],
    )
    return decoded.select(*CLEAN_COLUMNS)


def window_averages(records: DataFrame, watermark: str | None = settings.WATERMARK_DELAY) -> DataFrame:
    """Per-sensor sliding-window averages with an event-time watermark, or with none (stateful)."""
    readings = decode.decode_readings(records, keep=[])
    return windows.window_averages(readings, watermark=watermark)


def rule_pairs(records: DataFrame, rules: DataFrame, watermark: str = settings.WATERMARK_DELAY) -> DataFrame:
    """Each closed window average paired with every rule (append mode)."""
    return rule_ops.pair_with_rules(window_averages(records, watermark), rules)


def alerts(records: DataFrame, rules: DataFrame, watermark: str = settings.WATERMARK_DELAY) -> DataFrame:
    """Alert rows for each closed window and matching rule (append mode)."""
    return rule_ops.match_rules(window_averages(records, watermark), rules).select(*ALERT_COLUMNS)


def encoded_alerts(
    records: DataFrame, rules: DataFrame, include_sensor: bool = False,
    watermark: str = settings.WATERMARK_DELAY,
) -> DataFrame:
    """Keyed JSON alert records for the alerts topic: a fresh UUID key and the payload."""
    return alerts(records, rules, watermark).select(
        encode.random_key().alias("key"), encode.alert_value(include_sensor).alias("value")
    )
