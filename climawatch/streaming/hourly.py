"""The alert stream fed with landed records hour by hour, with rules that may change and a log of every hour.

The records of one hour (UTC) of broker time are one micro-batch, drained before the next hour is fed. Everything is
kept in one location: the fed records, the stream's checkpoint, the alerts, the rules that each micro-batch used and the
log. A run with the location of an earlier one goes on with the first hour that isn't in the log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climawatch import settings
from climawatch.operators.rules import match_rules
from climawatch.plans.decoding import DECODED_READINGS_SQL
from climawatch.sources import streams, tables as landed
from climawatch.streaming import pipelines, runner, tables
from climawatch.workspace import new_location

HOUR = 3600
LOG_DDL = ("batch_hour timestamp, n_records bigint, watermark timestamp, n_late_groups bigint, n_closed bigint, "
           "n_open bigint, n_alerts bigint")

# DuckDB SQL for the hourly micro-batches: ``marks`` (the watermark after and before each), ``parts`` (readings in
# their windows, late or taken in) and ``closed`` (groups with the hour after which they closed, null while open).
HOURLY_BATCHES_SQL = f"""
WITH readings AS (
  SELECT date_trunc('hour', "timestamp") AS batch_hour, event_time, sensor_id, temperature, humidity FROM ({DECODED_READINGS_SQL})),
hours AS (
  SELECT batch_hour, count(*) AS n_records, max(max(event_time)) OVER (ORDER BY batch_hour) - INTERVAL 10 SECOND AS watermark
  FROM readings GROUP BY batch_hour),
marks AS (SELECT *, lag(watermark) OVER (ORDER BY batch_hour) AS before FROM hours),
parts AS (
  SELECT r.*, make_timestamp((CAST(epoch(event_time) AS BIGINT) // 30 - hop) * 30000000) AS window_start,
         window_start + INTERVAL 60 SECOND AS window_end, coalesce(window_end <= before, false) AS late
  FROM readings r JOIN marks USING (batch_hour) CROSS JOIN (VALUES (0), (1)) AS hops(hop) WHERE event_time IS NOT NULL),
taken AS (
  SELECT window_start, window_end, sensor_id, min(batch_hour) AS opened, avg(temperature) AS t_avg, avg(humidity) AS h_avg
  FROM parts WHERE NOT late GROUP BY ALL),
closed AS (SELECT t.*, (SELECT min(batch_hour) FROM hours WHERE watermark >= t.window_end) AS batch_hour FROM taken t)
"""

# DuckDB SQL for ``alert_stream_metrics``.
ALERT_STREAM_METRICS_SQL = f"""
{HOURLY_BATCHES_SQL}
SELECT batch_hour, n_records, watermark,
       (SELECT count(*) FROM (SELECT DISTINCT window_start, sensor_id FROM parts p WHERE late AND p.batch_hour = m.batch_hour)) AS n_late_groups,
       (SELECT count(*) FROM closed c WHERE c.batch_hour = m.batch_hour) AS n_closed,
       (SELECT count(*) FROM closed c WHERE opened <= m.batch_hour AND (c.batch_hour IS NULL OR c.batch_hour > m.batch_hour)) AS n_open,
       (SELECT count(*) FROM closed c JOIN alert_rules r ON (temperature_min < t_avg AND t_avg < temperature_max)
                                                        OR (humidity_min < h_avg AND h_avg < humidity_max)
        WHERE c.batch_hour = m.batch_hour) AS n_alerts
FROM marks m
"""


def hour_start(hour: int):
    return F.timestamp_seconds(F.lit(hour * HOUR))


def _batches(spark: SparkSession, table: str) -> set[int]:
    """The batches that a table holds; each has at least one row."""
    try:
        return {r.batch for r in spark.read.parquet(table).select("batch").distinct().collect()}
    except AnalysisException:  # nothing was written yet
        return set()


def rules_of_batch(spark: SparkSession, table: str, batch_id: int, current: Callable[[], DataFrame]) -> DataFrame:
    """The rules of a micro-batch: those recorded for it in ``table`` or else the ``current`` ones, which are recorded."""
    path = f"{table}/batch={batch_id}"
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # the micro-batch runs for the first time
        current().coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def feed_hours(spark: SparkSession, records: DataFrame, base: str) -> Iterator[int]:
    """Write one hour's records after the other where ``fed_records`` finds them, and give the hour's number since 1970.

    The caller drains its stream and writes the hour into the table ``log`` before it asks for the next one. Hours
    in the log are left out; one that was fed but not logged is given again without writing it anew.
    """
    hours = records.select(F.floor(F.unix_seconds("timestamp") / HOUR).alias("hour")).distinct().collect()
    fed, logged = _batches(spark, f"{base}/fed"), _batches(spark, f"{base}/log")
    for hour in sorted({r.hour for r in hours} - logged):
        if hour not in fed:
            inside = (F.col("timestamp") >= hour_start(hour)) & (F.col("timestamp") < hour_start(hour + 1))
            records.where(inside).select(*settings.RECORD_COLUMNS).write.mode("overwrite").parquet(f"{base}/records/hour-{hour}")
            tables.write_batch(spark.range(1), f"{base}/fed", hour)
        yield hour


def fed_records(spark: SparkSession, base: str) -> DataFrame:
    """The stream of the records that ``feed_hours`` writes."""
    return streams.file_records(spark, f"{base}/records/*")


def _log_hour(spark: SparkSession, query: StreamingQuery, base: str, hour: int) -> None:
    """Write what the stream did with an hour's records: one micro-batch that reads them and one that closes windows.

    Where an earlier run ended between these and this row, the counts are unknown and stay null.
    """
    steps = [p for p in query.recentProgress if p.stateOperators]
    counts, watermark = dict.fromkeys(("n_records", "n_late_groups", "n_closed", "n_open", "n_alerts")), None
    if steps:
        states = [p.stateOperators[0] for p in steps]
        alerts = spark.read.parquet(f"{base}/alerts").where(F.col("batch").isin([p.batchId for p in steps]))
        counts = {
            "n_records": sum(p.numInputRows for p in steps),
            "n_late_groups": sum(s.numRowsDroppedByWatermark for s in states),
            "n_closed": sum(s.numRowsRemoved for s in states),
            "n_open": states[-1].numRowsTotal,
            "n_alerts": alerts.count(),
        }
        watermark = steps[-1].eventTime.get("watermark")
    # A stream without any event time yet reports the epoch as its watermark.
    mark = F.to_timestamp(F.lit(watermark))
    row = spark.range(1).select(
        hour_start(hour).alias("batch_hour"), F.when(F.unix_seconds(mark) != 0, mark).alias("watermark"),
        *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])
    tables.write_batch(row, f"{base}/log", hour)


def run_by_hour(spark: SparkSession, records: DataFrame, rules_at: Callable[[int], DataFrame], base: str) -> None:
    """Feed landed records to the alert stream, hour by hour, and keep its alerts and log under ``base``.

    ``rules_at`` gives the rules to use from an epoch second on; every micro-batch asks anew, so changed rules apply
    from the next one. A repeated micro-batch uses the rules recorded for it.
    """
    runner.use_rocksdb_state(spark)
    for hour in feed_hours(spark, records, base):
        def match_closed(closed: DataFrame, batch_id: int, hour: int = hour) -> None:
            closed = closed.persist()
            rules = rules_of_batch(spark, f"{base}/rules", batch_id, lambda: rules_at(hour * HOUR))
            alerts = match_rules(closed, rules).withColumn("batch_hour", hour_start(hour))
            tables.write_batch(alerts, f"{base}/alerts", batch_id)
            closed.unpersist()

        averages = pipelines.window_averages(fed_records(spark, base))
        with runner.state_partitions(spark):
            query = runner.start_batches(averages, match_closed, f"{base}/checkpoint")
        runner.drain(query)
        _log_hour(spark, query, base, hour)


def alert_stream_metrics(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """What the alert stream did with each hour's records: read, dropped as late, closed, left open and alerted."""
    base = location or new_location(spark, "alert_stream_metrics")
    rules = landed.alert_rules(spark, tables_dir)
    run_by_hour(spark, landed.read_table(spark, tables_dir, "reading_records"), lambda second: rules, base)
    return hourly_log(spark, base)


def hourly_log(spark: SparkSession, base: str) -> DataFrame:
    """The log of ``run_by_hour``, one row per hour."""
    return _kept(spark, f"{base}/log", LOG_DDL)


def hourly_alerts(spark: SparkSession, base: str, columns: str) -> DataFrame:
    """The alerts of ``run_by_hour`` with the given columns (as DDL), among them those of the rules."""
    return _kept(spark, f"{base}/alerts", columns)


def _kept(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """A table's rows, or none where no record was ever fed."""
    empty = spark.createDataFrame([], columns)
    try:
        return tables.read_batches(spark, table, empty.schema).select(*empty.columns)
    except AnalysisException:
        return empty
