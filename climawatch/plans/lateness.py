"""Late data: which contributions a live stream under the 10 s watermark drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.operators import clocks, corrections, decode, dedupe, replay, rules as rule_ops, windows
from climawatch.plans.alerting import ALERT_COLUMNS, AVERAGE_COLUMNS, CLOSED_WINDOW_ALERTS_SQL, WINDOW_AVERAGES_SQL
from climawatch.plans.decoding import DECODED_READINGS_SQL
from climawatch.sources import tables
from climawatch.streaming import tables as merged
from climawatch.workspace import materialize, new_location

# DuckDB SQL for ``late_readings``.
LATE_READINGS_SQL = f"""
WITH d AS (
  SELECT * FROM ({DECODED_READINGS_SQL.replace("FROM reading_records", 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_records)')})
), wm AS (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM d)
SELECT topic, "partition", "offset", sensor_id, event_time,
       make_timestamp(((CAST(epoch(event_time) AS BIGINT) // 30) - hop) * 30 * 1000000) AS window_start, watermark
FROM wm CROSS JOIN (VALUES (0), (1)) AS hops(hop)
WHERE event_time IS NOT NULL
  AND make_timestamp((((CAST(epoch(event_time) AS BIGINT) // 30) - hop) * 30 + 60) * 1000000) <= watermark
"""

# DuckDB SQL for the per-minute batches and their watermarks.
MINUTE_BATCHES_SQL = f"""
SELECT minute, n_records, max_event_time, max_event_time - INTERVAL 10 SECOND AS watermark,
       lag(max_event_time - INTERVAL 10 SECOND) OVER (ORDER BY minute) AS prev_watermark
FROM (SELECT minute, n_records, max(mx) OVER (ORDER BY minute) AS max_event_time
      FROM (SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS n_records, max(event_time) AS mx
            FROM ({DECODED_READINGS_SQL}) GROUP BY 1))
"""

# DuckDB SQL for the window contributions of every record, judged by their minute batch.
JUDGED_CONTRIBUTIONS_SQL = f"""
SELECT c.*, coalesce(c.window_end <= b.prev_watermark, false) AS late
FROM (SELECT d.*, date_trunc('minute', d."timestamp") AS minute,
             make_timestamp(((CAST(epoch(event_time) AS BIGINT) // 30) - hop) * 30 * 1000000) AS window_start,
             make_timestamp((((CAST(epoch(event_time) AS BIGINT) // 30) - hop) * 30 + 60) * 1000000) AS window_end
      FROM ({DECODED_READINGS_SQL}) d CROSS JOIN (VALUES (0), (1)) AS hops(hop)
      WHERE event_time IS NOT NULL) c
JOIN ({MINUTE_BATCHES_SQL}) b USING (minute)
"""

# DuckDB SQL for ``watermark_by_minute``.
WATERMARK_BY_MINUTE_SQL = f"""
SELECT b.minute, b.n_records, b.max_event_time, b.watermark,
       coalesce((SELECT count(*) FROM ({JUDGED_CONTRIBUTIONS_SQL}) j WHERE j.minute = b.minute AND j.late), 0) AS n_dropped
FROM ({MINUTE_BATCHES_SQL}) b
"""

# DuckDB SQL for ``microbatch_alerts_by_minute``.
MICROBATCH_ALERTS_SQL = f"""
WITH acc AS (SELECT window_start, window_end, sensor_id, avg(temperature) AS t_avg, avg(humidity) AS h_avg
             FROM ({JUDGED_CONTRIBUTIONS_SQL}) WHERE NOT late GROUP BY ALL),
closed AS (SELECT * FROM acc
           WHERE window_end <= (SELECT max(watermark) FROM ({MINUTE_BATCHES_SQL})))
SELECT window_start, window_end, sensor_id, t_avg, h_avg, code, message
FROM closed JOIN alert_rules r
  ON (r.temperature_min < t_avg AND t_avg < r.temperature_max) OR (r.humidity_min < h_avg AND h_avg < r.humidity_max)
"""


# DuckDB SQL for ``alert_corrections``.
ALERT_CORRECTIONS_SQL = f"""
WITH live AS (SELECT window_start, sensor_id, code, any_value(t_avg) AS t, any_value(h_avg) AS h FROM ({MICROBATCH_ALERTS_SQL}) GROUP BY ALL),
complete AS (SELECT window_start, sensor_id, code, any_value(t_avg) AS t, any_value(h_avg) AS h FROM ({CLOSED_WINDOW_ALERTS_SQL}) GROUP BY ALL)
SELECT coalesce(l.window_start, c.window_start) AS window_start, coalesce(l.sensor_id, c.sensor_id) AS sensor_id,
       coalesce(l.code, c.code) AS code,
       CASE WHEN l.code IS NULL THEN 'missed' WHEN c.code IS NULL THEN 'withdrawn' ELSE 'revised' END AS status,
       l.t AS live_t_avg, l.h AS live_h_avg, c.t AS t_avg, c.h AS h_avg
FROM live l FULL JOIN complete c
  ON l.window_start = c.window_start AND l.sensor_id IS NOT DISTINCT FROM c.sensor_id AND l.code = c.code
WHERE l.code IS NULL OR c.code IS NULL OR l.t IS DISTINCT FROM c.t OR l.h IS DISTINCT FROM c.h
"""

# DuckDB SQL for ``alerts_with_corrected_clocks``.
CORRECTED_CLOCK_ALERTS_SQL = f"""
WITH clocks AS (
  SELECT sensor_id, CAST(trunc(quantile_disc(epoch_us("timestamp") - epoch_us(event_time), 0.5) / 1000000) AS BIGINT) AS error
  FROM ({DECODED_READINGS_SQL}) WHERE event_time IS NOT NULL AND sensor_id IS NOT NULL
  GROUP BY sensor_id HAVING abs(error) > 10),
shifted AS (
  SELECT d.* REPLACE (d.event_time + to_seconds(coalesce(error, 0)) AS event_time)
  FROM ({DECODED_READINGS_SQL}) d LEFT JOIN clocks c ON d.sensor_id = c.sensor_id)
SELECT a.window_start, a.window_end, a.sensor_id, coalesce(c.error, 0) AS clock_shift_s, t_avg, h_avg, id, code, message
FROM ({WINDOW_AVERAGES_SQL.replace(f"({DECODED_READINGS_SQL})", "shifted")}) a
LEFT JOIN clocks c ON a.sensor_id = c.sensor_id
JOIN alert_rules ON (temperature_min < t_avg AND t_avg < temperature_max) OR (humidity_min < h_avg AND h_avg < humidity_max)
"""


def late_readings(spark: SparkSession, tables_dir: str, block_millis: int | None = None) -> DataFrame:
    """Window contributions that a record-by-record stream would drop as late.

    ``block_millis`` defaults to a width chosen from the busiest broker second.
    """
    raw = tables.reading_records(spark, tables_dir)
    width = block_millis or replay.block_millis_for(raw)
    decoded = decode.decode_readings(raw, keep=["topic", "partition", "offset", "timestamp"])
    readings = materialize(dedupe.drop_copies(
        decoded.select("topic", "partition", "offset", "timestamp", "sensor_id", "event_time")))
    marked = replay.with_arrival_watermark(readings, block_millis=width)
    placed = windows.assign_windows(marked)
    dropped = placed.where(F.col("window_end") <= F.col("watermark"))
    return dropped.select("topic", "partition", "offset", "sensor_id", "event_time", "window_start", "watermark")


def _minute_replay(spark: SparkSession, tables_dir: str):
    readings = decode.decode_readings(
        tables.reading_records(spark, tables_dir),
        keep=["timestamp"],
    )
    groups = materialize(replay.minute_groups(readings))
    batches = replay.minute_batches(groups)
    return batches, replay.judged_groups(groups, batches)


def watermark_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker minute: records, running max event time, watermark and late contributions."""
    batches, judged = _minute_replay(spark, tables_dir)
    dropped = judged.where("late").groupBy("minute").agg(F.sum("n").alias("n_dropped"))
    joined = batches.join(dropped, "minute", "left")
    return joined.select(
        "minute", "n_records", "max_event_time", "watermark",
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _closed_averages(groups: DataFrame, batches: DataFrame) -> DataFrame:
    """Window averages of the given contributions, for windows that the final watermark has passed."""
    averages = groups.groupBy("window_start", "window_end", "sensor_id").agg(
        (F.sum("t_sum") / F.sum("t_n")).alias("t_avg"),
        (F.sum("h_sum") / F.sum("h_n")).alias("h_avg"),
    )
    final = F.broadcast(batches.agg(F.max("watermark").alias("_final")))
    return averages.crossJoin(final).where(F.col("window_end") <= F.col("_final")).drop("_final")


def microbatch_alerts_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts as a live run with one micro-batch per broker minute would emit them.

    Contributions judged late against the previous batch's watermark are
    dropped; a window is emitted once, when the final watermark has passed its
    end, with the averages of its accepted contributions.
    """
    batches, judged = _minute_replay(spark, tables_dir)
    closed = _closed_averages(judged.where(~F.col("late")), batches)
    return rule_ops.match_rules(closed, tables.alert_rules(spark, tables_dir)).select(*ALERT_COLUMNS)


ALERT_KEY = ["window_start", "sensor_id", "code"]
AVERAGES = ["t_avg", "h_avg"]


def correct_alert_table(spark: SparkSession, table: str, complete: DataFrame) -> DataFrame:
    """Bring a stored alerts table up to date with the complete alerts; return what differed.

    The table is kept as its changes (see ``streaming.tables``). Missed and revised alerts are written,
    withdrawn ones leave the table. Afterwards it equals ``complete``, so a rerun finds and changes nothing.
    """
    stored = merged.latest_version(spark, table, ALERT_KEY)
    found = materialize(corrections.differences(stored, complete, ALERT_KEY, AVERAGES))
    if not found.isEmpty():
        merged.replace_groups(spark, found.where("after IS NOT NULL").select(*ALERT_KEY, "after.*"), found, table,
                              ALERT_KEY, merged.next_batch(spark, table))
    return found


def alert_corrections(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Which alerts a live run missed, raised wrongly or based on incomplete averages, once late data is in.

    The live alerts are written as a table at ``location``, unless an earlier run left one there, and corrected.
    """
    table = location or new_location(spark, "alert_corrections")
    rules = tables.alert_rules(spark, tables_dir)
    batches, judged = _minute_replay(spark, tables_dir)
    if merged.latest_version(spark, table, ALERT_KEY) is None:
        live = rule_ops.match_rules(_closed_averages(judged.where(~F.col("late")), batches), rules)
        merged.merge_batch(spark, live.select(*ALERT_KEY, *AVERAGES).distinct(), table, ALERT_KEY, 0)
    complete = rule_ops.match_rules(_closed_averages(judged, batches), rules).select(*ALERT_KEY, *AVERAGES).distinct()
    found = correct_alert_table(spark, table, complete)
    return found.select(*ALERT_KEY, "status", *[F.col(f"before.{c}").alias(f"live_{c}") for c in AVERAGES], "after.*")


def alerts_with_corrected_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with wrong sensor clocks set right, over all windows.

    A live stream drops the readings of a slow clock as late, and files those of a fast one in the wrong windows.
    Here they count in the windows in which they were measured.
    """
    readings = decode.decode_readings(tables.reading_records(spark, tables_dir), keep=["timestamp"])
    by_second = materialize(clocks.readings_by_second(readings))
    corrected = clocks.with_corrected_times(by_second, clocks.clock_shifts(by_second))
    averages = windows.assign_windows(corrected).groupBy("window_start", "window_end", "sensor_id", "clock_shift_s").agg(
        (F.sum("temperature_sum") / F.sum("temperature_n")).alias("t_avg"),
        (F.sum("humidity_sum") / F.sum("humidity_n")).alias("h_avg"))
    alerts = rule_ops.match_rules(averages, tables.alert_rules(spark, tables_dir))
    return alerts.select(*AVERAGE_COLUMNS[:3], "clock_shift_s", *AVERAGE_COLUMNS[3:], "id", "code", "message")
