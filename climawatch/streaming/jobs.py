"""Streaming jobs over landed record files, each taking ``(spark, tables_dir)``.

A job streams a landed table as a record source (one micro-batch for the
files present), drains it with its own checkpoint into a sink under the
session's checkpoint folder and returns the sink's contents as a batch
DataFrame. Against a broker, swap ``sources.streams.table_records`` for
``sources.streams.kafka_records`` and the file sink for ``runner.start_kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch import settings
from climawatch.functions import payload
from climawatch.operators.rules import match_rules
from climawatch.operators.decode import decode_readings
from climawatch.plans.alerting import (
    SENSOR_ALERTS_SQL, STATE_COLUMNS, WINDOW_AVERAGES_SQL, collapse_alert_keys, latest_state,
)
from climawatch.plans.monitoring import HOURLY_SUMMARY_SQL, hourly_rollup
from climawatch.plans import sequences as seq_plans
from climawatch.plans.decoding import DECODED_READINGS_SQL
from climawatch.sources import streams, tables as landed
from climawatch.streaming import alert_changes, landing, pipelines, runner, silences, tables
from climawatch.workspace import new_location

READINGS = "reading_records"

# The alerts table: all alerts of a window and sensor are replaced together.
ALERT_GROUP = ["window_start", "sensor_id"]
ALERT_TABLE_COLUMNS = ["window_start", "sensor_id", "code", "window_end", "t_avg", "h_avg", "message", "n_rules"]

# DuckDB SQL for ``clean_readings_stream``.
CLEAN_READINGS_STREAM_SQL = f"""
SELECT decode(key) AS key, topic, "partition", "offset", timestampType, event_time, temperature, humidity, sensor_id
FROM ({DECODED_READINGS_SQL})
"""

# DuckDB SQL for ``sensor_sessions_stream``: sessions closed by the final watermark.
CLOSED_SESSIONS_SQL = f"""
SELECT * FROM ({seq_plans.SENSOR_SESSIONS_SQL})
WHERE session_end <= (SELECT max(event_time) FROM ({DECODED_READINGS_SQL})) - INTERVAL 10 SECOND
"""

# DuckDB SQL for ``hourly_sensor_summary_stream``: hours closed by the final watermark.
CLOSED_HOURS_SQL = f"""
SELECT * FROM ({HOURLY_SUMMARY_SQL})
WHERE hour + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM ({DECODED_READINGS_SQL})) - INTERVAL 10 SECOND
"""

# DuckDB SQL for ``alert_state_changes``: a code's runs of windows, by each sensor's closed windows in order.
ALERT_STATE_CHANGES_SQL = f"""
WITH closed AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY window_start) AS place FROM ({WINDOW_AVERAGES_SQL})
  WHERE window_end <= (SELECT max(event_time) FROM ({DECODED_READINGS_SQL})) - INTERVAL 10 SECOND),
firing AS (
  SELECT DISTINCT c.sensor_id, c.place, a.code FROM closed c
  JOIN ({SENSOR_ALERTS_SQL}) a ON a.window_start = c.window_start AND a.sensor_id IS NOT DISTINCT FROM c.sensor_id),
runs AS (
  SELECT sensor_id, code, min(place) AS first_place, max(place) AS last_place
  FROM (SELECT *, place - row_number() OVER (PARTITION BY sensor_id, code ORDER BY place) AS run FROM firing)
  GROUP BY sensor_id, code, run),
changes AS (
  SELECT sensor_id, code, first_place AS place, 'raised' AS change FROM runs
  UNION ALL SELECT sensor_id, code, last_place + 1, 'cleared' FROM runs)
SELECT h.sensor_id, h.code, c.window_start, h.change, c.t_avg, c.h_avg
FROM changes h JOIN closed c ON c.place = h.place AND c.sensor_id IS NOT DISTINCT FROM h.sensor_id
"""

# DuckDB SQL for ``alert_readback``: the alerts topic as it is.
ALERT_READBACK_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType FROM alert_records
"""

# DuckDB SQL for ``land_reading_records``: one row per (topic, partition, offset).
LANDED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM reading_records
"""

# DuckDB SQL for ``stream_dedupe_readings``.
STREAM_DEDUPE_READINGS_SQL = f"""
WITH d AS (SELECT decode(key) AS key, topic, "partition", "offset", event_time, sensor_id, temperature, humidity
           FROM ({DECODED_READINGS_SQL}))
SELECT * FROM d WHERE key IS NULL QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
UNION ALL
SELECT * FROM d WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") = 1
"""

# DuckDB SQL for ``silent_sensor_alerts``.
SILENT_SENSORS_SQL = f"""
WITH arrivals AS (SELECT * FROM ({DECODED_READINGS_SQL})),
pauses AS (
  SELECT sensor_id, t AS silent_since, lead(t) OVER (PARTITION BY sensor_id ORDER BY t) AS back_at
  FROM (SELECT DISTINCT sensor_id, "timestamp" AS t FROM arrivals WHERE sensor_id IS NOT NULL))
SELECT p.sensor_id, silent_since, back_at, count(DISTINCT (a.topic, a."partition", a."offset")) FILTER (a."offset" IS NOT NULL) AS n_backfilled
FROM pauses p LEFT JOIN arrivals a
  ON a.sensor_id = p.sensor_id AND a."timestamp" >= back_at AND event_time > silent_since AND event_time < back_at - INTERVAL 10 SECOND
WHERE coalesce(back_at, (SELECT max("timestamp") FROM arrivals)) - silent_since > INTERVAL 120 SECOND
GROUP BY ALL
"""


def _readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.table_records(spark, tables_dir, READINGS)


def _drain_to_files(spark: SparkSession, name: str, stream: DataFrame, mode: str = "append",
                    trigger: str | None = "availableNow", location: str | None = None) -> DataFrame:
    """Process what is there and return all that was ever written.

    ``location`` holds the output and the checkpoint. A run with the location of an earlier
    one, also in a new process, goes on where that one stopped.
    """
    runner.use_rocksdb_state(spark)
    base = location or new_location(spark, name)
    with runner.state_partitions(spark):
        query = runner.start_to_files(stream, f"{base}/out", f"{base}/checkpoint", mode=mode, trigger=trigger)
    runner.drain(query)
    return spark.read.schema(stream.schema).parquet(f"{base}/out")


def clean_readings_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Raw reading records streamed into decoded readings, one row per record."""
    return _drain_to_files(spark, "clean_readings_stream", pipelines.clean_readings(_readings_stream(spark, tables_dir)), location=location)


def alerts_append_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Alert rows of closed windows, appended once each as the watermark passes."""
    rules = landed.alert_rules(spark, tables_dir)
    return _drain_to_files(spark, "alerts_append_stream", pipelines.alerts(_readings_stream(spark, tables_dir), rules), location=location)


def rule_pairs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed window averages paired with every rule, before the range filter."""
    rules = landed.alert_rules(spark, tables_dir)
    return _drain_to_files(spark, "rule_pairs_stream", pipelines.rule_pairs(_readings_stream(spark, tables_dir), rules))


def readings_to_alerts_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The main job: readings stream in, keyed JSON alert records out.

    Against a broker the same stream goes to ``runner.start_kafka`` with a
    30-second processing-time trigger; here it drains into files.
    """
    rules = landed.alert_rules(spark, tables_dir)
    encoded = pipelines.encoded_alerts(_readings_stream(spark, tables_dir), rules)
    return _drain_to_files(spark, "readings_to_alerts_stream", encoded, location=location)


def encoded_alerts_drain(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Drain the readings backlog present at start into encoded alerts, then stop."""
    rules = landed.alert_rules(spark, tables_dir)
    encoded = pipelines.encoded_alerts(_readings_stream(spark, tables_dir), rules)
    return _drain_to_files(spark, "encoded_alerts_drain", encoded, trigger="availableNow", location=location)


def periodic_trigger_publish(spark: SparkSession, tables_dir: str,
                             interval: str = settings.PUBLISH_INTERVAL) -> DataFrame:
    """Publish alerts on a processing-time trigger, one micro-batch per interval.

    Runs until everything available has been processed, then stops; a live
    deployment leaves the query running against the topic.
    """
    runner.use_rocksdb_state(spark)
    rules = landed.alert_rules(spark, tables_dir)
    encoded = pipelines.encoded_alerts(_readings_stream(spark, tables_dir), rules)
    base = new_location(spark, "periodic_trigger_publish")
    with runner.state_partitions(spark):
        query = runner.start_to_files(encoded, f"{base}/out", f"{base}/checkpoint", trigger=interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(encoded.schema).parquet(f"{base}/out")


def alert_state_changes(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """When each sensor's alerts begin and end, published as records and read back from them."""
    rules = landed.alert_rules(spark, tables_dir)
    records = alert_changes.encode_changes(alert_changes.alert_changes(_readings_stream(spark, tables_dir), rules))
    return alert_changes.decode_changes(_drain_to_files(spark, "alert_state_changes", records, location=location))


def silent_sensor_alerts(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """When sensors fell silent and came back, published as records, with the readings delivered after each silence."""
    base = location or new_location(spark, "silent_sensor_alerts")
    runner.drain(runner.start_batches(
        _readings_stream(spark, tables_dir), lambda batch, batch_id: silences.notice_batch(spark, batch, base, batch_id),
        f"{base}/checkpoint"))
    records = spark.read.schema("key string, value string").parquet(f"{base}/out")
    return silences.silences(records, spark.read.schema(silences.DELAYED_DDL).parquet(f"{base}/delayed"))


def alert_readback(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Consumer of the alerts topic: every record once, key and value left as bytes."""
    stream = streams.table_records(spark, tables_dir, "alert_records")
    return _drain_to_files(spark, "alert_readback", stream, location=location)


def window_averages_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running window averages in update mode; the last emitted row per window and sensor."""
    runner.use_rocksdb_state(spark)
    base = new_location(spark, "window_averages_update_stream")
    stream = pipelines.window_averages(_readings_stream(spark, tables_dir))

    def keep(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, f"{base}/out", batch_id)

    with runner.state_partitions(spark):
        query = runner.start_batches(stream, keep, f"{base}/checkpoint", mode="update")
    runner.drain(query)
    emitted = tables.read_batches(spark, f"{base}/out", schema=stream.schema)
    latest = Window.partitionBy("window_start", "sensor_id").orderBy(F.desc("batch"))
    ranked = emitted.withColumn("_n", F.row_number().over(latest))
    return ranked.where("_n = 1").select(*pipelines.AVERAGE_COLUMNS)


def window_average_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table of current window averages, merged from each update-mode micro-batch."""
    runner.use_rocksdb_state(spark)
    base = new_location(spark, "window_average_upsert")
    table = f"{base}/table"
    stream = pipelines.window_averages(_readings_stream(spark, tables_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(spark, batch, table, ["window_start", "sensor_id"], batch_id)

    with runner.state_partitions(spark):
        query = runner.start_batches(stream, merge, f"{base}/checkpoint", mode="update")
    runner.drain(query)
    return tables.latest_version(spark, table, ["window_start", "sensor_id"]).select(*pipelines.AVERAGE_COLUMNS)


def alert_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alerts table keyed by (window_start, sensor_id, code), merged idempotently.

    Window averages stream in update mode; each micro-batch's changed windows
    are matched against the rules and replace every earlier alert of the same
    (window_start, sensor_id), so a code that stops matching leaves the table.
    """
    runner.use_rocksdb_state(spark)
    base = new_location(spark, "alert_table_upsert")
    table = f"{base}/table"
    rules = landed.alert_rules(spark, tables_dir)
    stream = pipelines.window_averages(_readings_stream(spark, tables_dir))

    with runner.state_partitions(spark):
        query = runner.start_batches(
            stream, lambda batch, batch_id: merge_alerts(spark, batch, rules, table, batch_id), f"{base}/checkpoint", mode="update")
    runner.drain(query)
    return tables.latest_version(spark, table, ALERT_GROUP).select(*ALERT_TABLE_COLUMNS)


def merge_alerts(spark: SparkSession, averages: DataFrame, rules: DataFrame, table: str, batch_id: int) -> None:
    """Replace the alerts of the windows in ``averages`` in a merged alerts table."""
    averages = averages.persist()
    alerts = collapse_alert_keys(match_rules(averages, rules))
    tables.replace_groups(spark, alerts, averages.select(*ALERT_GROUP), table, ALERT_GROUP, batch_id)
    averages.unpersist()


def land_reading_records(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Land the raw readings topic into a table, each record once, bytes untouched.

    A copy that arrives in a later micro-batch or run is left out too, see ``landing``.
    """
    base = location or new_location(spark, "land_reading_records")
    stream = _readings_stream(spark, tables_dir)
    runner.drain(runner.start_batches(
        stream, lambda batch, batch_id: landing.land_batch(spark, batch, base, batch_id), f"{base}/checkpoint"))
    return tables.read_batches(spark, f"{base}/out", schema=stream.schema).select(*settings.RECORD_COLUMNS)


def stream_dedupe_readings(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Readings deduplicated by message key across the whole stream.

    A record without a key is a message of its own, known by its place in the topic, so
    only its exact copies are left out. Of the records of a message in the micro-batch that
    first brings it, the one with the smallest (partition, offset) is kept. The stream's state
    holds each message with the time of that micro-batch; in later ones it is not new any more.
    A task sorts the messages of its state partition, so a larger backlog at the first start
    gets more partitions.
    """
    runner.use_rocksdb_state(spark)
    base = location or new_location(spark, "stream_dedupe_readings")
    columns = ["key", "topic", "partition", "offset", "event_time", "sensor_id", "temperature", "humidity"]
    place = F.when(F.col("key").isNull(), F.concat_ws("/", "topic", "partition", "offset"))
    records = _readings_stream(spark, tables_dir).withColumn("key", payload.as_text("key"))
    readings = decode_readings(records, keep=["key", "topic", "partition", "offset"]).select(
        *columns, place.alias("place"), F.current_timestamp().alias("arrived"))
    first = readings.groupBy("key", "place").agg(F.min(F.struct(
        "arrived", "partition", "offset", "topic", "event_time", "sensor_id", "temperature", "humidity")).alias("kept"))
    new = first.where(F.col("kept.arrived") == F.current_timestamp()).select("key", "kept.*").select(*columns)

    def keep(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, f"{base}/out", batch_id)

    backlog = landed.read_table(spark, tables_dir, READINGS).count()
    with runner.state_partitions(spark, runner.partitions_for(spark, backlog)):
        query = runner.start_batches(new, keep, f"{base}/checkpoint", mode="update")
    runner.drain(query)
    return tables.read_batches(spark, f"{base}/out", schema=new.schema).select(*columns)


class ResumableAlertStream:
    """An alert stream over a folder of record files that can be stopped and resumed.

    Each ``drain`` processes the files that arrived since the last one and
    stops; offsets (processed files), the watermark and the window state stay
    in the checkpoint, so no record is read twice and no window is emitted
    twice, and windows still open at a stop keep their earlier readings.
    """

    def __init__(self, spark: SparkSession, source_folder: str, rules: DataFrame,
                 watermark: str = settings.WATERMARK_DELAY):
        self.spark = spark
        self.source_folder = source_folder
        self.rules = rules
        self.watermark = watermark
        base = new_location(spark, "resumable-alerts")
        self.out = f"{base}/out"
        self.checkpoint = f"{base}/checkpoint"
        runner.use_rocksdb_state(spark)

    def _stream(self) -> DataFrame:
        records = streams.file_records(self.spark, self.source_folder)
        return pipelines.alerts(records, self.rules, self.watermark)

    def drain(self) -> None:
        with runner.state_partitions(self.spark):
            query = runner.start_to_files(self._stream(), self.out, self.checkpoint)
        runner.drain(query)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._stream().schema).parquet(self.out)


def sensor_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per sensor from the readings stream, each appended once it closes.

    A session is appended when the watermark (greatest event time minus 10 s)
    passes its end (last reading plus the 120 s gap); open sessions wait.
    """
    readings = decode_readings(_readings_stream(spark, tables_dir), keep=[])
    return _drain_to_files(spark, "sensor_sessions_stream", seq_plans.sessions_stream(readings))


def hourly_sensor_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-sensor rollup from the readings stream, each hour appended once it closes.

    An hour is appended when the watermark (greatest event time minus 10 s)
    reaches its end; later readings for it are dropped as late.
    """
    readings = decode_readings(_readings_stream(spark, tables_dir), keep=[])
    rollup = hourly_rollup(readings, watermark=settings.WATERMARK_DELAY)
    return _drain_to_files(spark, "hourly_sensor_summary_stream", rollup)


def latest_sensor_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per sensor, kept by upsert from the update-mode window stream.

    Each micro-batch's changed windows are matched against the rules; per
    sensor the latest window of the batch replaces the stored one when it is
    at least as new, so replays and out-of-order batches never move a sensor
    back in time.
    """
    runner.use_rocksdb_state(spark)
    base = new_location(spark, "latest_sensor_state_stream")
    table = f"{base}/table"
    newest_by = ("window_start", "batch")
    rules = landed.alert_rules(spark, tables_dir)
    stream = pipelines.window_averages(_readings_stream(spark, tables_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(spark, latest_state(batch, rules), table, ["sensor_id"], batch_id, newest_by)

    with runner.state_partitions(spark):
        query = runner.start_batches(stream, upsert, f"{base}/checkpoint", mode="update")
    runner.drain(query)
    return tables.latest_version(spark, table, ["sensor_id"], newest_by=newest_by).select(*STATE_COLUMNS)
