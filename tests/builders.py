"""Small record tables built inside tests.

Payloads, keys and sensors here are made up for the tests; times are seconds
after 2024-01-01T00:00:00Z unless a test says otherwise.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession

BASE = 1704067200
RECORD_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
DEFAULT_RULES = [
    (1, 0, 40, -999, -999, 101, "It's too dry"),
    (2, 60, 100, -999, -999, 102, "It's too wet"),
    (3, -999, -999, -300, 30, 103, "It's too cold"),
    (4, -999, -999, 40, 300, 104, "It's too hot"),
]
RULE_DDL = (
    "id bigint, humidity_min int, humidity_max int, temperature_min int, "
    "temperature_max int, code int, message string"
)


def utc(seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc).replace(tzinfo=None)


def payload(t=None, temperature=None, humidity=None, sensor=None) -> str:
    body = {}
    if t is not None:
        body["timestamp"] = BASE + t
    if temperature is not None:
        body["temperature"] = temperature
    if humidity is not None:
        body["humidity"] = humidity
    if sensor is not None:
        body["number_of_sensors"] = sensor
    return json.dumps(body)


def records(spark: SparkSession, values: list, broker_times: list | None = None,
            keys: list | None = None, partition: int = 0) -> DataFrame:
    """Records holding the given payload texts, offsets 0.. in one partition."""
    rows = []
    for i, v in enumerate(values):
        ts = utc(BASE + (broker_times[i] if broker_times else i))
        key = keys[i] if keys else f'"k-{i}"'
        rows.append((
            None if key is None else key.encode(),
            None if v is None else v.encode(),
            "sensor-readings", partition, i, ts, 0,
        ))
    return spark.createDataFrame(rows, RECORD_DDL)


def rules(spark: SparkSession, rows=DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(rows, RULE_DDL)
