"""The merged alerts table as it stood at earlier times, for looking back after later readings have changed it.

Records are merged into the table hour by hour of broker time. Each hour's changes stay beside the earlier ones, so the
table can be read as it stood at the end of any hour until the retention of that state ends.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.plans.alerting import ALERT_TABLE_SQL
from climawatch.sources import tables as landed
from climawatch.streaming import hourly, pipelines, runner, tables
from climawatch.streaming.jobs import ALERT_GROUP, ALERT_TABLE_COLUMNS, merge_alerts
from climawatch.workspace import new_location

HISTORY_DDL = ("as_of timestamp, window_start timestamp, sensor_id int, code int, window_end timestamp, t_avg double, "
               "h_avg double, message string, n_rules bigint")
REVIEW_TIMES = [datetime.datetime(2026, 6, 1, hour, tzinfo=datetime.timezone.utc) for hour in (2, 4, 6)]

# DuckDB SQL for ``alert_table_history``: at each time the table of the records that had arrived.
ALERT_TABLE_HISTORY_SQL = " UNION ALL ".join(f"""
SELECT TIMESTAMP '{at:%Y-%m-%d %H:%M:%S}' AS as_of, * FROM (
  WITH reading_records AS (SELECT * FROM memory.main.reading_records WHERE "timestamp" < TIMESTAMPTZ '{at:%Y-%m-%d %H:%M:%S}+00')
  SELECT * FROM ({ALERT_TABLE_SQL}))""" for at in REVIEW_TIMES)


def keep_alert_table(spark: SparkSession, records: DataFrame, rules: DataFrame, base: str,
                     retention_hours: int | None = None, lateness: str | None = None) -> None:
    """Merge landed records into the alerts table under ``base``, hour by hour; a later run goes on with new hours.

    A reading changes its windows' alerts however late it comes, so the stream's state keeps the sums of every window.
    With ``lateness`` (such as "7 days") it forgets windows, and ignores readings, that are older than that. States
    older than ``retention_hours`` before the last hour can't be read any more, and the changes only they need
    are deleted where this run wrote them; those of earlier runs are left to the storage's own retention.
    """
    runner.use_rocksdb_state(spark)
    written: set[int] = set()
    for hour in hourly.feed_hours(spark, records, base):
        def merge(averages: DataFrame, batch_id: int) -> None:
            merge_alerts(spark, averages, rules, f"{base}/table", batch_id)
            written.add(batch_id)

        averages = pipelines.window_averages(hourly.fed_records(spark, base), lateness)
        with runner.state_partitions(spark):
            query = runner.start_batches(averages, merge, f"{base}/checkpoint", mode="update")
        runner.drain(query)
        kept_from = None if retention_hours is None else hour + 1 - retention_hours
        state = spark.range(1).select(F.lit(tables.next_batch(spark, f"{base}/table")).cast("bigint").alias("before"),
                                      F.lit(kept_from).cast("bigint").alias("kept_from"))
        tables.write_batch(state, f"{base}/log", hour)
        if kept_from is not None:
            oldest = _state_at(spark, base, kept_from)
            if oldest is not None:
                tables.drop_history(spark, f"{base}/table", oldest - 1, written)


def _state_at(spark: SparkSession, base: str, hour: int) -> int | None:
    """The batch before which the table stood so when ``hour`` began, or None where it had no records or isn't kept."""
    try:
        log = spark.read.parquet(f"{base}/log")
    except AnalysisException:  # no record was ever merged
        return None
    before, kept_from = log.agg(F.max(F.when(F.col("batch") < hour, F.col("before"))), F.max("kept_from")).first()
    return None if kept_from is not None and hour < kept_from else before


def alert_table_as_of(spark: SparkSession, base: str, at: datetime.datetime) -> DataFrame:
    """The alerts table as it stood at ``at`` (with a time zone), which counts as the beginning of its hour.

    It has no rows at times before the first record and at those whose retention has ended.
    """
    hour = int(at.timestamp()) // hourly.HOUR
    before = _state_at(spark, base, hour)
    if before is None:
        return spark.createDataFrame([], HISTORY_DDL)
    table = tables.latest_version(spark, f"{base}/table", ALERT_GROUP, before=before)
    return table.select(hourly.hour_start(hour).alias("as_of"), *ALERT_TABLE_COLUMNS)


def alert_table_history(spark: SparkSession, tables_dir: str, times: Sequence[datetime.datetime] = REVIEW_TIMES,
                        location: str | None = None) -> DataFrame:
    """The merged alerts table as it stood at each of ``times``, windows still open included."""
    base = location or new_location(spark, "alert_table_history")
    keep_alert_table(spark, landed.read_table(spark, tables_dir, "reading_records"),
                     landed.alert_rules(spark, tables_dir), base)
    return reduce(DataFrame.unionByName, [alert_table_as_of(spark, base, at) for at in times])
