"""Decoding of message-log records into text and typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climawatch.functions import payload

METADATA = ["topic", "partition", "offset", "timestamp", "timestampType"]


def decode_record_bytes(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text next to the record metadata.

    Nothing is trimmed or re-encoded: a JSON-encoded key keeps its quotes,
    an empty value stays empty and null stays null.
    """
    return records.select(
        payload.as_text("key").alias("key"),
        payload.as_text("value").alias("value"),
        *METADATA,
    )


def decode_readings(records: DataFrame, keep: list[str] | None = None, flag_objects: bool = False) -> DataFrame:
    """Typed readings, one row per record, never an error.

    Adds ``epoch_seconds``, ``event_time``, ``temperature``, ``humidity`` and
    ``sensor_id`` to the columns named in ``keep`` (default: all record
    columns). A payload that is not one complete JSON object gives nulls; an
    integer field is null unless it holds a 32-bit JSON integer; the sensor is
    read from ``number_of_sensors`` only; the event time is the payload epoch
    cut to a whole second and never the broker time. ``flag_objects`` adds ``is_object``:
    whether the payload is one complete JSON object.
    """
    keep = list(records.columns) if keep is None else keep
    text = payload.as_text("value")
    staged = records.select(*keep, payload.marked_payload(text).alias("_marked"))
    found = payload.sole_object(F.col("_marked"))
    epoch_text = found["timestamp"]
    flags = [found.isNotNull().alias("is_object")] if flag_objects else []
    fields = F.struct(
        *flags,
        payload.epoch_seconds(epoch_text).alias("epoch_seconds"),
        payload.event_time(epoch_text).alias("event_time"),
        found["temperature"].alias("temperature"),
        found["humidity"].alias("humidity"),
        found["number_of_sensors"].alias("sensor_id"),
    )
    # The one-element generator keeps later filters on the decoded fields
    # (such as the not-null event time of window assignment) above the parse,
    # so each payload is parsed once instead of once per pushed predicate.
    return staged.select(*keep, F.inline(F.array(fields)))


def parse_readings(records: DataFrame) -> DataFrame:
    """Decoded readings with the identifying record metadata only."""
    decoded = decode_readings(records, keep=["topic", "partition", "offset"])
    return decoded.select(
        "topic", "partition", "offset", "event_time", "temperature", "humidity", "sensor_id"
    )


def event_times(records: DataFrame) -> DataFrame:
    """Epoch seconds and event time of each record's payload."""
    decoded = decode_readings(records, keep=["topic", "partition", "offset"])
    return decoded.select("topic", "partition", "offset", "epoch_seconds", "event_time")


def payload_status(records: DataFrame) -> DataFrame:
    """Decoded readings plus ``has_payload`` and ``is_object`` flags of the raw value."""
    text = payload.as_text("value")
    flagged = records.withColumn("has_payload", text.isNotNull() & (F.length(text) > 0))
    return decode_readings(flagged, flag_objects=True)
