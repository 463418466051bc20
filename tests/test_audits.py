"""Corrected clocks, audited alerts and silent sensors, on the given tables and on rows made up here."""

import json

import pytest
from pyspark.sql import functions as F

from climawatch.operators import alert_audit, clocks
from climawatch.plans import alert_topic, alerting, lateness
from climawatch.streaming import jobs
from climawatch.workspace import new_location
from tests import builders, oracle


@pytest.mark.parametrize("job, sql", [
    (lateness.alerts_with_corrected_clocks, lateness.CORRECTED_CLOCK_ALERTS_SQL),
    (alert_topic.audit_published_alerts, alert_topic.AUDITED_ALERTS_SQL),
    (jobs.silent_sensor_alerts, jobs.SILENT_SENSORS_SQL),
])
def test_results_equal_sql(spark, tiny, odd, job, sql):
    for folder in (tiny, odd):
        assert oracle.assert_same(job(spark, folder), sql, folder) > 0


# Clocks

def test_shifts_are_median_lags_beyond_the_tolerance(spark):
    lags = {1: [3600.9, 3600.2, 5.0], 2: [10.9, 10.9], 3: [-20.9, -20.1, 0.0], 4: [11.0, 12.0], None: [500.0]}
    rows = [(s, 100.0 * i, 100 * i + lag) for s, own in lags.items() for i, lag in enumerate(own)]
    readings = spark.createDataFrame(rows, "sensor_id int, e double, t double").select(
        "sensor_id", F.timestamp_seconds("e").alias("event_time"), F.timestamp_seconds("t").alias("timestamp"),
        F.lit(1).alias("temperature"), F.lit(None).cast("int").alias("humidity"))
    by_second = clocks.readings_by_second(readings)
    shifts = clocks.clock_shifts(by_second)
    assert {r.sensor_id: r.clock_shift_s for r in shifts.collect()} == {1: 3600, 3: -20, 4: 11}
    moved = clocks.with_corrected_times(by_second, shifts).select("sensor_id", F.unix_seconds("event_time"), "clock_shift_s").collect()
    assert sorted(map(tuple, moved), key=str) == sorted(
        [(s, 100 * i + shift, shift) for s, own in lags.items() for shift in [{1: 3600, 3: -20, 4: 11}.get(s, 0)]
         for i in range(len(own))], key=str)


def test_late_sensors_alert_in_their_own_windows(spark):
    folder = new_location(spark, "slow-clock")
    values = [builders.payload(60 * i, 45, 50, sensor) for i in range(5) for sensor in (1, 2)]
    arrivals = [60 * i + delay for i in range(5) for delay in (1, 901)]  # sensor 2 is 15 minutes slow
    builders.records(spark, values, arrivals).write.parquet(f"{folder}/reading_records.parquet")
    builders.rules(spark).write.parquet(f"{folder}/alert_rules.parquet")
    found = lateness.alerts_with_corrected_clocks(spark, folder)
    before = alerting.sensor_alerts(spark, folder)
    right = ["window_start", "window_end", "sensor_id", "t_avg", "h_avg", "code", "message"]
    assert found.where("sensor_id = 1").select(right).exceptAll(before.where("sensor_id = 1")).count() == 0
    moved = before.where("sensor_id = 2").withColumn("window_start", F.col("window_start") + F.expr("INTERVAL 901 SECONDS"))
    starts = [{r[0] for r in rows.select(F.floor(F.unix_seconds("window_start") / 30)).collect()}
              for rows in (found.where("sensor_id = 2 AND clock_shift_s = 901"), moved)]
    assert starts[0] == starts[1] and starts[0]


# Published alerts

def test_every_verdict(spark):
    averages = spark.createDataFrame(  # made-up averages of one window; 104 fires above 40, 103 below 30
        [(0, 1, 45.0, 50.0), (0, 2, 45.0, 50.0), (0, None, 41.0, None), (0, 3, 35.0, 50.0)],
        "window_start int, sensor_id int, t_avg double, h_avg double")
    alerts = {  # key: (window, sensor, code, averages), expected
        "all": ((0, None, 104, 45.0, 50.0), (3, 2, "upheld")),
        "null humidity": ((0, None, 104, 41.0, None), (3, 1, "upheld")),
        "named": ((0, 1, 104, 44.0, 50.0), (1, 0, "upheld")),
        "named, quiet": ((0, 3, 104, 35.0, 50.0), (0, 0, "unfounded")),
        "other code": ((0, None, 103, 45.0, 50.0), (0, 0, "unfounded")),
        "no such sensor": ((0, 9, 104, 45.0, 50.0), (0, 0, "no_readings")),
        "no such window": ((30, None, 104, 45.0, 50.0), (0, 0, "no_readings")),
        "no such rule": ((0, None, 999, 45.0, 50.0), (0, 0, "no_rule")),
        "unreadable": ((None,) * 5, (0, 0, "no_rule")),
    }
    table = spark.createDataFrame([(key, *own) for key, (own, _) in alerts.items()],
                                  "key string, window_start int, sensor_id int, code int, t_avg double, h_avg double")
    found = alert_audit.audit_alerts(table, averages, builders.rules(spark)).collect()
    assert {r.key: (r.n_sensors, r.n_exact, r.verdict) for r in found} == {key: want for key, (_, want) in alerts.items()}
    assert len(found) == len(alerts)


# Silent sensors

def test_silences_are_noticed_once_whatever_the_batches(spark):
    arrivals = [  # made-up (sensor, event second, arrival second)
        (1, 0, 0), (2, 0, 0), (1, 120, 120), (None, 200, 200), (1, 241, 241), (2, 100, 500), (2, 480, 500), (2, 495, 500),
        (2, 499, 501), (1, 600, 600), (2, 110, 620), (3, 620, 620), (None, 741, 741)]
    values = [builders.payload(event, 20, 50, sensor) for sensor, event, _ in arrivals]
    records = builders.records(spark, values, [at for *_, at in arrivals])
    expected = {(1, 120, 241, 0), (1, 241, 600, 0), (1, 600, None, 0), (2, 0, 500, 3), (3, 620, None, 0), (2, 620, None, 0)}
    for cuts in ([13], [1, 4, 5, 6, 9, 10, 13]):
        folder, location, first = new_location(spark, "arrivals"), new_location(spark, "silences"), 0
        for last in cuts:
            records.where(F.col("offset").between(first, last - 1)).coalesce(1).write.mode("append").parquet(
                f"{folder}/reading_records.parquet")
            found = jobs.silent_sensor_alerts(spark, folder, location)
            first = last
        seconds = [F.unix_seconds(c) - builders.BASE for c in ("silent_since", "back_at")]
        assert sorted(map(tuple, found.select("sensor_id", *seconds, "n_backfilled").collect()), key=str) == sorted(expected, key=str)
        notices = [(r.key, *json.loads(r.value).values()) for r in spark.read.parquet(f"{location}/out").collect()]
        assert len(notices) == len(set(notices)) == 6 + 3  # each begins once, and three have ended
