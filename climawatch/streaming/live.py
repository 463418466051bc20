"""The long-running jobs against a broker. Each returns its started query, which runs until it is stopped.

They need the ``spark-sql-kafka-0-10`` package. Connection settings are passed in ``options``. A job
started again with the same checkpoint goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climawatch import settings
from climawatch.sources import streams
from climawatch.streaming import pipelines, runner

READINGS_TOPIC = "sensor-readings"
ALERTS_TOPIC = "sensor-alerts"


def publish_alerts(
    spark: SparkSession, bootstrap_servers: str, rules: DataFrame, checkpoint: str,
    interval: str = settings.PUBLISH_INTERVAL, options: dict[str, str] | None = None,
    source_options: dict[str, str] | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Match the readings topic with ``rules`` and publish alerts, one micro-batch every ``interval``.

    ``options`` go to both topics, ``source_options`` (such as ``maxOffsetsPerTrigger``) to the readings only.
    """
    records = streams.kafka_records(spark, bootstrap_servers, READINGS_TOPIC,
                                    options={**(options or {}), **(source_options or {})})
    runner.use_rocksdb_state(spark)
    with runner.state_partitions(spark, state_partitions):
        return runner.start_kafka(pipelines.encoded_alerts(records, rules), bootstrap_servers, ALERTS_TOPIC,
                                  checkpoint, trigger=interval, options=options)


def land_alerts(
    spark: SparkSession, bootstrap_servers: str, path: str, checkpoint: str,
    interval: str = settings.PUBLISH_INTERVAL, options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Read the alerts topic back into files, going on past alerts that the broker no longer holds."""
    records = streams.kafka_records(spark, bootstrap_servers, ALERTS_TOPIC, fail_on_data_loss=False, options=options)
    return runner.start_to_files(records, path, checkpoint, trigger=interval)
