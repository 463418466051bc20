"""Batch jobs over the alerts topic as a consumer reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.functions import payload
from climawatch.operators import alert_records, alert_audit, stats
from climawatch.operators.joins import bounded_broadcast
from climawatch.plans import alerting
from climawatch.sources import tables
from climawatch.workspace import materialize

# DuckDB SQL that decodes alert records: the rules of ``decode_alerts``.
DECODED_ALERTS_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(key) AS key, value,
       try_strptime(replace(json_extract_string(decode(value), '$.window.start'), 'Z', ''), '%Y-%m-%dT%H:%M:%S.%g') AS window_start,
       try_strptime(replace(json_extract_string(decode(value), '$.window.end'), 'Z', ''), '%Y-%m-%dT%H:%M:%S.%g') AS window_end,
       TRY_CAST(json_extract_string(decode(value), '$.sensor_id') AS INTEGER) AS sensor_id,
       TRY_CAST(json_extract_string(decode(value), '$.t_avg') AS DOUBLE) AS t_avg,
       TRY_CAST(json_extract_string(decode(value), '$.h_avg') AS DOUBLE) AS h_avg,
       TRY_CAST(json_extract_string(decode(value), '$.code') AS INTEGER) AS code,
       json_extract_string(decode(value), '$.message') AS message
FROM alert_records
"""

# DuckDB SQL for ``alert_readback_decoded``.
ALERT_READBACK_DECODED_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", key, window_start, window_end, sensor_id,
       t_avg, h_avg, code, message
FROM ({DECODED_ALERTS_SQL})
"""

# DuckDB SQL for ``dedupe_alert_replays``.
DEDUPE_ALERT_REPLAYS_SQL = """
SELECT decode(value) AS value,
       decode(arg_min(key, ("timestamp", "partition", "offset"))) AS first_key,
       timezone('UTC', min("timestamp")) AS first_published, count(*) AS n_records
FROM alert_records GROUP BY value
"""

# DuckDB SQL for ``alert_latency``.
ALERT_LATENCY_SQL = f"""
SELECT code, count(*) AS n, min(delay_s) AS min_delay_s, quantile_disc(delay_s, 0.5) AS median_delay_s,
       max(delay_s) AS max_delay_s
FROM (
  SELECT code, (epoch_us("timestamp") - epoch_us(window_end)) / 1000000.0 AS delay_s
  FROM ({DECODED_ALERTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1)
GROUP BY code
"""

# DuckDB SQL for ``alert_code_counts_hourly``.
ALERT_CODE_COUNTS_SQL = f"""
SELECT date_trunc('hour', window_start) AS hour, code, count(DISTINCT value) AS n_alerts,
       count(*) AS n_records, code IN (SELECT code FROM alert_rules WHERE code IS NOT NULL) AS known
FROM ({DECODED_ALERTS_SQL}) GROUP BY ALL
"""

# DuckDB SQL for ``audit_published_alerts``.
AUDITED_ALERTS_SQL = f"""
WITH kept AS (
  SELECT * FROM ({DECODED_ALERTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1),
fired AS (
  SELECT DISTINCT window_start, coalesce(CAST(sensor_id AS VARCHAR), 'unknown') AS sensor, sensor_id, code, t_avg, h_avg
  FROM ({alerting.SENSOR_ALERTS_SQL})),
averages AS (SELECT DISTINCT window_start, sensor_id FROM ({alerting.WINDOW_AVERAGES_SQL})),
counts AS (
  SELECT k.value, count(DISTINCT f.sensor) AS n_sensors,
         count(DISTINCT CASE WHEN f.t_avg IS NOT DISTINCT FROM k.t_avg AND f.h_avg IS NOT DISTINCT FROM k.h_avg THEN f.sensor END) AS n_exact
  FROM kept k JOIN fired f ON f.window_start = k.window_start AND f.code = k.code AND (k.sensor_id IS NULL OR f.sensor_id = k.sensor_id)
  GROUP BY k.value),
read AS (
  SELECT DISTINCT k.value FROM kept k
  JOIN averages a ON a.window_start = k.window_start AND (k.sensor_id IS NULL OR a.sensor_id = k.sensor_id))
SELECT key, window_start, sensor_id, code, coalesce(n_sensors, 0) AS n_sensors, coalesce(n_exact, 0) AS n_exact,
       CASE WHEN code IS NULL OR code NOT IN (SELECT code FROM alert_rules WHERE code IS NOT NULL) THEN 'no_rule'
            WHEN value NOT IN (SELECT value FROM read) THEN 'no_readings'
            WHEN n_sensors > 0 THEN 'upheld' ELSE 'unfounded' END AS verdict
FROM kept LEFT JOIN counts USING (value)
"""


def alert_readback_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records decoded into typed alert columns, replays included."""
    return alert_records.decode_alerts(tables.alert_records(spark, tables_dir))


def dedupe_alert_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct alert payload with its first key and publication time."""
    firsts = alert_records.first_publications(tables.alert_records(spark, tables_dir))
    return firsts.select(
        payload.as_text("value").alias("value"),
        payload.as_text("key").alias("first_key"),
        F.col("timestamp").alias("first_published"),
        "n_records",
    )


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert code: delay from window end to first publication (min, lower median, max).

    ``n`` counts all of the code's alerts, also those whose window can't be read and that have no delay.
    """
    firsts = alert_records.first_publications(tables.alert_records(spark, tables_dir)).drop("n_records")
    decoded = alert_records.decode_alerts(firsts)
    delays = materialize(decoded.select(
        "code",
        ((F.unix_micros("timestamp") - F.unix_micros("window_end")) / 1_000_000.0).alias("delay_s"),
    ))
    summary = stats.lower_median_summary(delays, ["code"], "delay_s").drop("n").withColumnRenamed("code", "own_code")
    counts = delays.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(summary, F.col("code").eqNullSafe(F.col("own_code")), "left").select(
        "code", "n",
        F.col("min").alias("min_delay_s"),
        F.col("median").alias("median_delay_s"),
        F.col("max").alias("max_delay_s"),
    )


def alert_code_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per window hour and code, replays counted once, flagged when a rule has the code."""
    records = tables.alert_records(spark, tables_dir)
    decoded = alert_records.decode_alerts(records, extra=("value",))
    counts = decoded.groupBy(payload.utc_floor("window_start", 3600).alias("hour"), "code").agg(
        F.count_distinct("value").alias("n_alerts"),
        F.count(F.lit(1)).alias("n_records"),
    )
    rule_codes = tables.alert_rules(spark, tables_dir).where(F.col("code").isNotNull())
    codes = bounded_broadcast(rule_codes.select("code").distinct().withColumn("known", F.lit(True)))
    joined = counts.join(codes, "code", "left")
    return joined.select(
        "hour", "code", "n_alerts", "n_records", F.coalesce("known", F.lit(False)).alias("known")
    )


def audit_published_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which published alerts the recorded readings and the present rules uphold, replays counted once."""
    firsts = alert_records.first_publications(tables.alert_records(spark, tables_dir)).drop("n_records")
    return alert_audit.audit_alerts(
        alert_records.decode_alerts(firsts), alerting.window_averages(spark, tables_dir), tables.alert_rules(spark, tables_dir))
