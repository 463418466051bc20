"""Batch monitoring of the readings topic: volumes, lags, coverage and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch.functions import payload
from climawatch import settings
from climawatch.operators import decode, stats, windows
from climawatch.plans.decoding import DECODED_READINGS_SQL
from climawatch.sources import tables

# DuckDB SQL for ``offset_gaps``.
OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM (SELECT topic, "partition", "offset" FROM reading_records
      UNION ALL SELECT topic, "partition", "offset" FROM alert_records)
GROUP BY topic, "partition"
"""

# DuckDB SQL for ``ingest_rate``.
INGEST_RATE_SQL = """
SELECT topic, "partition", date_trunc('minute', timezone('UTC', "timestamp")) AS minute,
       count(*) AS n_records, sum(coalesce(octet_length(value), 0)) AS n_bytes
FROM reading_records GROUP BY ALL
"""

# DuckDB SQL for ``delivery_lag_stats``.
DELIVERY_LAG_SQL = f"""
SELECT sensor_id, count(*) AS n, min(lag_s) AS min_lag_s,
       quantile_disc(lag_s, 0.5) AS median_lag_s, max(lag_s) AS max_lag_s,
       avg(CASE WHEN lag_s > 10 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT sensor_id, (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag_s
      FROM ({DECODED_READINGS_SQL}) WHERE event_time IS NOT NULL)
GROUP BY sensor_id
"""

# DuckDB SQL for ``top_sensors_by_readings``.
TOP_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, sensor_id) AS INTEGER) AS rank, sensor_id, n_records,
       n_records / (SELECT count(*) FROM reading_records) AS share
FROM (SELECT sensor_id, count(*) AS n_records FROM ({DECODED_READINGS_SQL})
      WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
QUALIFY rank <= 20
"""

# DuckDB SQL for ``sensor_activity``.
SENSOR_ACTIVITY_SQL = f"""
SELECT sensor_id, count(*) AS n_records, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time,
       count(*) FILTER (WHERE temperature IS NULL OR humidity IS NULL) AS n_missing_metric,
       max("timestamp") AS last_broker_time
FROM ({DECODED_READINGS_SQL}) GROUP BY sensor_id
"""

# DuckDB SQL for ``hourly_sensor_summary``.
HOURLY_SUMMARY_SQL = f"""
SELECT sensor_id, date_trunc('hour', event_time) AS hour, count(*) AS n_readings,
       min(temperature) AS t_min, max(temperature) AS t_max, avg(temperature) AS t_avg,
       min(humidity) AS h_min, max(humidity) AS h_max, avg(humidity) AS h_avg
FROM ({DECODED_READINGS_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

# DuckDB SQL for ``heavy_hitter_sensors`` (exact counts meet the error bound).
HEAVY_HITTERS_SQL = f"""
SELECT sensor_id, count(*) AS approx_count,
       count(*) / (SELECT count(*) FROM reading_records) AS approx_share
FROM ({DECODED_READINGS_SQL}) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reading_records)
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_readings(tables.reading_records(spark, tables_dir))


def _total_rows(records: DataFrame) -> DataFrame:
    """A one-row table holding the row count, safe to broadcast."""
    return F.broadcast(records.agg(F.count(F.lit(1)).alias("_total")))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets and missing offsets."""
    ids = ["topic", "partition", "offset"]
    both = tables.reading_records(spark, tables_dir).select(*ids).unionByName(
        tables.alert_records(spark, tables_dir).select(*ids)
    )
    per = both.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_offsets"),
    )
    return per.withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets"))


def ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per topic partition and broker minute."""
    records = tables.reading_records(spark, tables_dir)
    return records.groupBy(
        "topic", "partition", payload.utc_floor("timestamp", 60).alias("minute")
    ).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
    )


def delivery_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: time from event to broker, with the lower median and late share."""
    readings = _readings(spark, tables_dir).where(F.col("event_time").isNotNull())
    lags = readings.select(
        "sensor_id",
        ((F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1_000_000.0).alias("lag_s"),
    )
    summary = stats.lower_median_summary(lags, ["sensor_id"], "lag_s", late_above=settings.WATERMARK_SECONDS)
    return summary.select(
        "sensor_id", "n",
        F.col("min").alias("min_lag_s"),
        F.col("median").alias("median_lag_s"),
        F.col("max").alias("max_lag_s"),
        (F.col("n_late") / F.col("n")).alias("late_share"),
    )


def _sensor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = tables.reading_records(spark, tables_dir)
    counts = (
        decode.decode_readings(records, keep=[])
        .where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return counts.crossJoin(_total_rows(records))


def top_sensors_by_readings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k sensors sending the most records, with their share of all records."""
    top = _sensor_counts(spark, tables_dir).orderBy(F.desc("n_records"), F.asc("sensor_id")).limit(k)
    order = Window.orderBy(F.desc("n_records"), F.asc("sensor_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "sensor_id", "n_records",
        (F.col("n_records") / F.col("_total")).alias("share"),
    )


def heavy_hitter_sensors(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Sensors sending at least ``share`` of all records, with their counts.

    The counts are exact: a hash aggregation with map-side combining reduces
    each task's rows to one per sensor before the shuffle, so even a sensor
    with a third of the records costs one partial row per task.
    """
    counts = _sensor_counts(spark, tables_dir)
    hitters = counts.where(F.col("n_records") >= F.lit(share) * F.col("_total"))
    return hitters.select(
        "sensor_id",
        F.col("n_records").alias("approx_count"),
        (F.col("n_records") / F.col("_total")).alias("approx_share"),
    )


def sensor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: first and last event, records, missing metrics, last broker time."""
    readings = _readings(spark, tables_dir)
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.when(F.col("temperature").isNull() | F.col("humidity").isNull(), 1)).alias("n_missing_metric"),
        F.max("timestamp").alias("last_broker_time"),
    )


def hourly_rollup(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per sensor and event hour: count, min, max and mean of both metrics.

    Uses a one-hour event-time window, so with ``watermark`` set the same plan
    runs as a stream that appends each hour once the watermark closes it.
    """
    src = readings.where(F.col("event_time").isNotNull())
    if watermark is not None:
        src = src.withWatermark("event_time", watermark)
    agg = src.groupBy("sensor_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
        F.avg("temperature").alias("t_avg"),
        F.min("humidity").alias("h_min"),
        F.max("humidity").alias("h_max"),
        F.avg("humidity").alias("h_avg"),
    )
    return agg.select(
        "sensor_id", F.col("w.start").alias("hour"), "n_readings",
        "t_min", "t_max", "t_avg", "h_min", "h_max", "h_avg",
    )


def hourly_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-sensor rollup of counts, ranges and means."""
    return hourly_rollup(_readings(spark, tables_dir))


def approx_sensor_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per sensor.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation combines partially and a hot sensor never gathers its values
    in one place; rank error is at most 1 / accuracy.
    """
    readings = _readings(spark, tables_dir).where(F.col("temperature").isNotNull())
    agg = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "sensor_id", "n",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
    )


def approx_distinct_sensors_per_window(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct reporting sensors per sliding window (HyperLogLog++)."""
    placed = windows.assign_windows(_readings(spark, tables_dir).where(F.col("sensor_id").isNotNull()))
    return placed.groupBy("window_start", "window_end").agg(
        F.approx_count_distinct("sensor_id", rsd).alias("n_sensors_approx")
    )
