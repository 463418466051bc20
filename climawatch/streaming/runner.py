"""Starting, draining and stopping streaming queries.

Every query gets its own checkpoint folder, which holds the source offsets
(or processed files), the event-time watermark and the aggregation state, so
a restarted query resumes where it stopped and never re-reads consumed input.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Rows of a first micro-batch that one state partition takes, when each may be a group of its own.
ROWS_PER_PARTITION = 250_000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB (on local disk, spilling) unless a provider is set.

    The default store keeps all state on the JVM heap; with many sensors and
    windows RocksDB keeps executor memory flat. It applies to new checkpoints.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start queries inside this block with ``n`` shuffle (and state) partitions.

    A stateful stream fixes its partition count at the first start of its
    checkpoint, from ``spark.sql.shuffle.partitions``. The default here is one
    partition per core of the cluster, which sizes state stores and tasks to
    the executors instead of a fixed 200. The session setting is restored
    once the queries have started (each query keeps its own copy).
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """State partitions for a stream whose first micro-batch has ``rows`` rows: at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = "availableNow",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start writing ``stream`` to files; the file sink commits each batch exactly once."""
    writer = stream.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``handler``.

    A batch is replayed with the same id after a failure, so handlers write
    per-batch output that a replay overwrites rather than duplicates.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return _trigger(writer, trigger).start()


def start_console(stream: DataFrame, checkpoint: str, mode: str = "append", truncate: bool = True,
                  trigger: str | None = "availableNow") -> StreamingQuery:
    """Print each micro-batch, for looking at a stage of the pipeline."""
    writer = (
        stream.writeStream.format("console").outputMode(mode)
        .option("truncate", str(truncate).lower()).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def kafka_sink_options(bootstrap_servers: str, topic: str, checkpoint: str,
                       options: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a topic writer; caller options (security settings) win."""
    merged = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "checkpointLocation": checkpoint}
    merged.update(options or {})
    return merged


def start_kafka(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish (key, value) string records to a topic, at least once.

    Security settings go in ``options`` (``kafka.security.protocol``,
    ``kafka.sasl.mechanism``, ``kafka.sasl.jaas.config``); nothing is hard-coded.
    """
    opts = kafka_sink_options(bootstrap_servers, topic, checkpoint, options)
    writer = records.select("key", "value").writeStream.format("kafka").options(**opts)
    return _trigger(writer, trigger).start()


def drain(query: StreamingQuery) -> None:
    """Wait for a drain (available-now) query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
