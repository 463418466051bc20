"""Streaming behaviour on scripted record files: lateness, restarts and idempotent merges."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

from climawatch.sources import streams
from climawatch.streaming import pipelines, runner
from climawatch.workspace import new_location
from tests import builders

# One made-up sensor; (t, temperature) per batch file.
BATCHES = [
    [(10, 20), (40, 22)],
    [(100, 44)],
    [(20, 24), (45, 26), (70, 42)],
    [(25, 99), (50, 99), (80, 46)],
    [(300, 35)],
]

SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _write_file(folder, index, rows, first_offset):
    os.makedirs(folder, exist_ok=True)
    values = [builders.payload(t, temp, 50, 9).encode() for t, temp in rows]
    n = len(values)
    table = pa.table({
        "key": [f'"k{first_offset + i}"'.encode() for i in range(n)], "value": values,
        "topic": ["sensor-readings"] * n, "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": [datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)] * n,
        "timestampType": pa.array([0] * n, pa.int32()),
    }, schema=SCHEMA)
    path = os.path.join(folder, f"batch-{index}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _appended(spark, out):
    rows = spark.read.parquet(out).collect()
    return sorted((int(r.window_start.replace(tzinfo=datetime.timezone.utc).timestamp()) - builders.BASE, r.t_avg) for r in rows)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_late_data_in_one_run(spark):
    base = new_location(spark, "late-data")
    folder = _local(f"{base}/in")
    offset = 0
    for i, rows in enumerate(BATCHES):
        _write_file(folder, i, rows, offset)
        offset += len(rows)
    stream = pipelines.window_averages(streams.file_records(spark, folder, max_files_per_trigger=1))
    runner.drain(runner.start_to_files(stream, f"{base}/out", f"{base}/cp"))
    assert _appended(spark, f"{base}/out") == [(-30, 20.0), (0, 23.0), (30, 30.0), (60, 44.0), (90, 44.0)]


def test_restart_after_each_file(spark):
    base = new_location(spark, "restart")
    folder = _local(f"{base}/in")
    offset = 0
    for i, rows in enumerate(BATCHES):
        _write_file(folder, i, rows, offset)
        offset += len(rows)
        stream = pipelines.window_averages(streams.file_records(spark, folder))
        runner.drain(runner.start_to_files(stream, f"{base}/out", f"{base}/cp"))
    assert _appended(spark, f"{base}/out") == [(-30, 20.0), (0, 21.0), (30, 22.0), (60, 44.0), (90, 44.0)]


def test_topic_option_maps():
    src = streams.kafka_source_options(
        "broker:9092", "sensor-alerts", fail_on_data_loss=False,
        options={"kafka.security.protocol": "SASL_SSL", "maxOffsetsPerTrigger": "1000"},
    )
    assert src == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "sensor-alerts", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "kafka.security.protocol": "SASL_SSL", "maxOffsetsPerTrigger": "1000",
    }
    sink = runner.kafka_sink_options("broker:9092", "sensor-alerts", "/cp", {"kafka.sasl.mechanism": "PLAIN"})
    assert sink == {"kafka.bootstrap.servers": "broker:9092", "topic": "sensor-alerts",
                    "checkpointLocation": "/cp", "kafka.sasl.mechanism": "PLAIN"}


def test_console_preview_drains(spark, tiny):
    base = new_location(spark, "console")
    stream = pipelines.clean_readings(streams.table_records(spark, tiny, "reading_records"))
    query = runner.start_console(stream, f"{base}/cp", truncate=False)
    runner.drain(query)
    assert query.lastProgress["numInputRows"] > 0
