"""Encoding readings into the producer's wire format and writing them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climawatch.functions import encode
from climawatch.sources import tables


def encode_readings(samples: DataFrame) -> DataFrame:
    """One record per sample: a JSON-encoded random UUID key and the JSON payload.

    Expects ``timestamp`` (epoch seconds), ``temperature``, ``humidity`` and
    ``number_of_sensors``; exact copies stay separate records.
    """
    return samples.select(
        encode.quoted_random_key().alias("key"), encode.reading_value().alias("value")
    )


def write_to_topic(records: DataFrame, bootstrap_servers: str, topic: str,
                   options: dict[str, str] | None = None) -> None:
    """Write (key, value) records to a topic in one batch job."""
    writer = (
        records.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor samples waiting to be sent, encoded as readings-topic records."""
    return encode_readings(tables.sensor_samples(spark, tables_dir))
