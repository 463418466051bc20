"""Streaming readers of message-log records.

``kafka_records`` subscribes to a topic; ``file_records`` replays landed
record files with the same schema, which is how the jobs are exercised
without a broker. Both return the seven record columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climawatch import settings


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    options: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a topic subscription; caller options (security, limits) win."""
    merged = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    merged.update(options or {})
    return merged


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``.

    Security settings (``kafka.security.protocol``, ``kafka.sasl.*``) and
    throughput limits (``maxOffsetsPerTrigger``, ``minPartitions``) are passed
    in ``options``; nothing is hard-coded. ``fail_on_data_loss=False`` makes a
    consumer continue past offsets that the broker no longer holds. Needs the
    ``spark-sql-kafka-0-10`` package on the classpath.
    """
    opts = kafka_source_options(bootstrap_servers, topic, starting_offsets, fail_on_data_loss, options)
    return spark.readStream.format("kafka").options(**opts).load().select(*settings.RECORD_COLUMNS)


def file_records(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed record files (Parquet) from ``folder`` as they appear.

    The file source remembers processed files in the checkpoint, so a rerun
    reads only new files, as a topic consumer reads only new offsets.
    """
    reader = (
        spark.readStream.schema(settings.RECORD_DDL)
        .option("pathGlobFilter", file_glob)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream one landed table of a tables folder, stored as one file or as a folder of files.

    The path is a pattern for the table itself: the source then lists that one file, or all
    files of that folder. All files present form one micro-batch.
    """
    return spark.readStream.schema(settings.RECORD_DDL).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
