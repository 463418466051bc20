"""Batch alerting over the whole readings table: averages, rule matches, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch import settings
from climawatch.functions import encode, payload
from climawatch.operators import decode, rules as rule_ops, sequences, windows
from climawatch.plans.decoding import DECODED_READINGS_SQL
from climawatch.sources import tables
from climawatch.workspace import materialize

AVERAGE_COLUMNS = ["window_start", "window_end", "sensor_id", "t_avg", "h_avg"]
ALERT_COLUMNS = AVERAGE_COLUMNS + ["code", "message"]

# DuckDB SQL for ``window_averages``: mean metrics per sensor and sliding window.
WINDOW_AVERAGES_SQL = f"""
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       sensor_id, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM (
  SELECT ((CAST(epoch(event_time) AS BIGINT) // 30) - hop) * 30 AS ws, sensor_id, temperature, humidity
  FROM ({DECODED_READINGS_SQL}) CROSS JOIN (VALUES (0), (1)) AS hops(hop)
  WHERE event_time IS NOT NULL)
GROUP BY ws, sensor_id
"""

# DuckDB SQL for ``rule_pairs``: every average with every rule.
RULE_PAIRS_SQL = f"""
SELECT a.*, r.* FROM ({WINDOW_AVERAGES_SQL}) a CROSS JOIN alert_rules r
"""

# DuckDB SQL for ``rule_hits``: matching pairs with the metric that matched.
RULE_HITS_SQL = f"""
SELECT window_start, window_end, sensor_id, t_avg, h_avg, id, code, message,
       coalesce(temperature_min < t_avg AND t_avg < temperature_max, false) AS temperature_hit,
       coalesce(humidity_min < h_avg AND h_avg < humidity_max, false) AS humidity_hit
FROM ({RULE_PAIRS_SQL})
WHERE (temperature_min < t_avg AND t_avg < temperature_max)
   OR (humidity_min < h_avg AND h_avg < humidity_max)
"""

# DuckDB SQL for ``sensor_alerts``.
SENSOR_ALERTS_SQL = f"""
SELECT window_start, window_end, sensor_id, t_avg, h_avg, code, message FROM ({RULE_HITS_SQL})
"""

# DuckDB SQL for ``alerts_append_stream``: alerts of windows closed by the watermark.
CLOSED_WINDOW_ALERTS_SQL = f"""
SELECT * FROM ({SENSOR_ALERTS_SQL})
WHERE window_end <= (SELECT max(event_time) FROM ({DECODED_READINGS_SQL})) - INTERVAL 10 SECOND
"""

# DuckDB SQL for ``rule_pairs_stream``: pairs of windows closed by the watermark.
CLOSED_WINDOW_PAIRS_SQL = f"""
SELECT * FROM ({RULE_PAIRS_SQL})
WHERE window_end <= (SELECT max(event_time) FROM ({DECODED_READINGS_SQL})) - INTERVAL 10 SECOND
"""

# DuckDB SQL for ``rule_dimension_check``.
RULE_DIMENSIONS_SQL = """
SELECT id, code, message,
       coalesce(humidity_min < humidity_max, false) AS humidity_live,
       coalesce(temperature_min < temperature_max, false) AS temperature_live,
       coalesce(humidity_min < humidity_max, false) OR coalesce(temperature_min < temperature_max, false) AS can_fire
FROM alert_rules
"""


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings of the whole readings table, copies and retries included."""
    return decode.decode_readings(tables.reading_records(spark, tables_dir))


def window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and humidity per sensor and sliding window over all readings."""
    return windows.window_averages(readings(spark, tables_dir))


def alerts_from_averages(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert rows: one per (window, sensor, matching rule), rule text unchanged."""
    return rule_ops.match_rules(averages, rules).select(*ALERT_COLUMNS)


def sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensors broke which rule in which sliding window, over the whole table."""
    rules = tables.alert_rules(spark, tables_dir)
    return alerts_from_averages(window_averages(spark, tables_dir), rules)


def rule_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window average paired with every rule, before the range filter."""
    rules = tables.alert_rules(spark, tables_dir)
    return rule_ops.pair_with_rules(window_averages(spark, tables_dir), rules)


def rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range join of averages and rules with the rule id and which metric matched."""
    rules = tables.alert_rules(spark, tables_dir)
    matched = rule_ops.match_rules(window_averages(spark, tables_dir), rules, with_hits=True)
    return matched.select(
        *AVERAGE_COLUMNS, "id", "code", "message", "temperature_hit", "humidity_hit"
    )


def rule_dimension_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lint of the rule table: live metric ranges and rules that can never fire."""
    return rule_ops.rule_liveness(tables.alert_rules(spark, tables_dir))


def encode_alerts(alerts: DataFrame, include_sensor: bool = False) -> DataFrame:
    """Alert rows as (key, value) records for the alerts topic."""
    return alerts.select(
        encode.random_key().alias("key"),
        encode.alert_value(include_sensor).alias("value"),
    )


def alert_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert of the whole readings table as a keyed JSON record."""
    return encode_alerts(sensor_alerts(spark, tables_dir))


def alerts_with_sensor_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts encoded with the sensor id inside the JSON payload."""
    return encode_alerts(sensor_alerts(spark, tables_dir), include_sensor=True)


# DuckDB SQL for ``alert_episodes``.
ALERT_EPISODES_SQL = f"""
SELECT sensor_id, code, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 60 SECOND AS episode_end, count(*) AS n_windows
FROM (SELECT *, epoch(window_start) // 30
                - row_number() OVER (PARTITION BY sensor_id, code ORDER BY window_start) AS grp
      FROM (SELECT DISTINCT sensor_id, code, window_start FROM ({SENSOR_ALERTS_SQL})))
GROUP BY sensor_id, code, grp
"""

# DuckDB SQL for ``sensor_alert_summary``.
SENSOR_ALERT_SUMMARY_SQL = f"""
WITH av AS (SELECT sensor_id, count(*) AS n_windows FROM ({WINDOW_AVERAGES_SQL}) GROUP BY sensor_id),
al AS (SELECT sensor_id, count(DISTINCT window_start) AS n_alert_windows, count(*) AS n_alerts,
              count(DISTINCT code) AS n_codes FROM ({SENSOR_ALERTS_SQL}) GROUP BY sensor_id)
SELECT av.sensor_id, n_windows, coalesce(n_alert_windows, 0) AS n_alert_windows,
       coalesce(n_alerts, 0) AS n_alerts, coalesce(n_codes, 0) AS n_codes
FROM av LEFT JOIN al ON av.sensor_id IS NOT DISTINCT FROM al.sensor_id
"""

# DuckDB SQL for ``rule_hit_counts``.
RULE_HIT_COUNTS_SQL = f"""
SELECT r.id, r.code, count(h.id) AS n_hits,
       count(DISTINCT h.sensor_id) + max(CASE WHEN h.id IS NOT NULL AND h.sensor_id IS NULL THEN 1 ELSE 0 END) AS n_sensors,
       count(h.id) / (SELECT count(*) FROM ({WINDOW_AVERAGES_SQL})) AS hit_share
FROM alert_rules r LEFT JOIN ({RULE_HITS_SQL}) h ON r.id = h.id
GROUP BY r.id, r.code
"""

# DuckDB SQL for ``latest_sensor_state``.
LATEST_SENSOR_STATE_SQL = f"""
WITH latest AS (SELECT * FROM ({WINDOW_AVERAGES_SQL})
                QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY window_start DESC) = 1)
SELECT l.sensor_id, l.window_start, l.window_end, l.t_avg, l.h_avg,
       coalesce((SELECT list_sort(list(DISTINCT a.code)) FROM ({SENSOR_ALERTS_SQL}) a
                 WHERE a.sensor_id IS NOT DISTINCT FROM l.sensor_id AND a.window_start = l.window_start),
                []::INTEGER[]) AS codes
FROM latest l
"""

# DuckDB SQL for ``top_alert_windows``.
TOP_ALERT_WINDOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_sensors DESC, n_alerts DESC, window_start) AS INTEGER) AS rank,
       window_start, n_sensors, n_alerts
FROM (SELECT window_start,
             count(DISTINCT sensor_id) + max(CASE WHEN sensor_id IS NULL THEN 1 ELSE 0 END) AS n_sensors,
             count(*) AS n_alerts
      FROM ({SENSOR_ALERTS_SQL}) GROUP BY window_start)
QUALIFY rank <= 10
"""

# DuckDB SQL for ``alert_table_upsert``.
ALERT_TABLE_SQL = f"""
SELECT window_start, sensor_id, code, any_value(window_end) AS window_end, any_value(t_avg) AS t_avg,
       any_value(h_avg) AS h_avg, min(message) AS message, count(*) AS n_rules
FROM ({SENSOR_ALERTS_SQL}) GROUP BY window_start, sensor_id, code
"""


# DuckDB SQL for ``alerts_by_location``.
ALERTS_BY_LOCATION_SQL = f"""
WITH places AS (
  SELECT sensor_id, event_time, "partition", "offset",
         trim(regexp_replace(json_extract_string(v, '$.location'), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS location
  FROM ({DECODED_READINGS_SQL})
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND json_type(v, '$.location') = 'VARCHAR'),
slots AS (
  SELECT sensor_id, make_timestamp((CAST(epoch(event_time) AS BIGINT) // 30 + 1) * 30000000) AS known_from,
         arg_max(location, (event_time, "partition", "offset")) AS location
  FROM places WHERE location <> '' GROUP BY ALL)
SELECT s.location, date_trunc('hour', a.window_start) AS hour, a.code, count(*) AS n_alerts,
       count(DISTINCT a.sensor_id) + max(CASE WHEN a.sensor_id IS NULL THEN 1 ELSE 0 END) AS n_sensors
FROM ({SENSOR_ALERTS_SQL}) a ASOF LEFT JOIN slots s ON a.sensor_id = s.sensor_id AND a.window_end >= s.known_from
GROUP BY ALL
"""


def _distinct_with_null(col: str):
    """Distinct values of ``col`` with null counted as one value of its own."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive alerting windows of one sensor and code merged into episodes.

    The input is already reduced to distinct (sensor, code, window) triples,
    at most one per 30 s of history for each pair, so the ordered window over
    a pair is bounded by the time span and not by the volume of readings.
    """
    alerts = sensor_alerts(spark, tables_dir).select("sensor_id", "code", "window_start").distinct()
    order = Window.partitionBy("sensor_id", "code").orderBy("window_start")
    slot = F.floor(F.unix_seconds("window_start") / 30)
    grouped = alerts.select("*", (slot - F.row_number().over(order)).alias("_grp"))
    episodes = grouped.groupBy("sensor_id", "code", "_grp").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("_last_start"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    return episodes.select(
        "sensor_id", "code", "episode_start",
        (F.col("_last_start") + F.expr("INTERVAL 60 SECONDS")).alias("episode_end"),
        "n_windows",
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def sensor_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: windows evaluated, windows that alerted, alerts and distinct codes."""
    averages = materialize(window_averages(spark, tables_dir))
    alerts = alerts_from_averages(averages, tables.alert_rules(spark, tables_dir))
    per_sensor = averages.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_windows"))
    alerted = alerts.groupBy("sensor_id").agg(
        F.count_distinct("window_start").alias("n_alert_windows"),
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_distinct("code").alias("n_codes"),
    )
    joined = _null_safe_join(per_sensor, alerted, ["sensor_id"], "left")
    return joined.select(
        "sensor_id", "n_windows",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_alert_windows", "n_alerts", "n_codes")],
    )


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: how many averages it matches, on how many sensors, and the share of all averages."""
    rules = tables.alert_rules(spark, tables_dir)
    averages = materialize(window_averages(spark, tables_dir))
    hits = rule_ops.match_rules(averages, rules).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_hits"), _distinct_with_null("sensor_id").alias("n_sensors")
    )
    total = F.broadcast(averages.agg(F.count(F.lit(1)).alias("_total")))
    joined = rules.select("id", "code").join(hits, "id", "left").crossJoin(total)
    return joined.select(
        "id", "code",
        F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
        F.coalesce("n_sensors", F.lit(0)).cast("bigint").alias("n_sensors"),
        (F.coalesce("n_hits", F.lit(0)) / F.col("_total")).alias("hit_share"),
    )


def alerts_by_location(spark: SparkSession, tables_dir: str, pieces: int | None = None) -> DataFrame:
    """Hourly alerts per location and code, each sensor being where it last reported to be before the window's end.

    Windows end on whole slides, so of each sensor's reports only the last in every slide is kept. Alerts and
    reports are then sorted together and scanned in pieces, which spreads a busy sensor over many tasks.
    """
    records = tables.reading_records(spark, tables_dir).withColumn(
        "location", payload.reported_location(payload.as_text("value")))
    decoded = materialize(decode.decode_readings(records, keep=["partition", "offset", "location"]).where(
        F.col("event_time").isNotNull()).drop("epoch_seconds"))
    alerts = alerts_from_averages(windows.window_averages(decoded), tables.alert_rules(spark, tables_dir))
    slide = F.floor(F.unix_seconds("event_time") / settings.SLIDE_SECONDS)
    reports = decoded.where(F.col("sensor_id").isNotNull() & F.col("location").isNotNull()).groupBy(
        "sensor_id", (slide + 1).alias("slide")).agg(
        F.max_by("location", F.struct("event_time", "partition", "offset")).alias("location"))
    alerting = alerts.select("sensor_id", F.floor(F.unix_seconds("window_end") / settings.SLIDE_SECONDS).alias("slide"),
                             payload.utc_floor("window_start", 3600).alias("hour"), "code")
    # A report counts from the end of its slide on, so it comes before the alerts of windows that end there.
    both = reports.withColumn("is_alert", F.lit(False)).unionByName(
        alerting.withColumn("is_alert", F.lit(True)), allowMissingColumns=True)
    order = ["slide", "is_alert"]
    located = sequences.with_last_known(
        sequences.in_pieces(both, ["sensor_id", *order], pieces), "sensor_id", order, "location", "place")
    return located.where("is_alert").groupBy(F.col("place").alias("location"), "hour", "code").agg(
        F.count(F.lit(1)).alias("n_alerts"), _distinct_with_null("sensor_id").cast("bigint").alias("n_sensors"))


STATE_COLUMNS = ["sensor_id", "window_start", "window_end", "t_avg", "h_avg", "codes"]


def latest_state(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each sensor's latest window average and the sorted codes that window triggers."""
    latest = materialize(averages.groupBy("sensor_id").agg(
        F.max_by(F.struct("window_start", "window_end", "t_avg", "h_avg"), "window_start").alias("_w")
    ).select("sensor_id", "_w.*"))
    matched = rule_ops.match_rules(latest, rules)
    codes = matched.groupBy("sensor_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    joined = _null_safe_join(latest, codes, ["sensor_id"], "left")
    return joined.select(
        "sensor_id", "window_start", "window_end", "t_avg", "h_avg",
        F.coalesce("codes", F.array().cast("array<int>")).alias("codes"),
    )


def latest_sensor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's latest window average and the sorted codes that window triggers."""
    return latest_state(window_averages(spark, tables_dir), tables.alert_rules(spark, tables_dir))


def top_alert_windows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k sliding windows in which the most sensors alerted."""
    per_window = sensor_alerts(spark, tables_dir).groupBy("window_start").agg(
        _distinct_with_null("sensor_id").cast("bigint").alias("n_sensors"),
        F.count(F.lit(1)).alias("n_alerts"),
    )
    order = [F.desc("n_sensors"), F.desc("n_alerts"), F.asc("window_start")]
    top = per_window.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "window_start", "n_sensors", "n_alerts",
    )


def collapse_alert_keys(alerts: DataFrame) -> DataFrame:
    """One alert per (window_start, sensor_id, code): least message, count of rules.

    Rules sharing a code give one row; ``min`` keeps the least message by code
    point and skips nulls, so a null message only survives when all are null.
    """
    return alerts.groupBy("window_start", "sensor_id", "code").agg(
        F.first("window_end").alias("window_end"),
        F.first("t_avg").alias("t_avg"),
        F.first("h_avg").alias("h_avg"),
        F.min("message").alias("message"),
        F.count(F.lit(1)).alias("n_rules"),
    )
