"""The alert stream fed by the hour, on readings made up here."""

import datetime

import pytest
from climawatch.streaming import alert_history, hourly
from climawatch.workspace import new_location
from tests import builders, oracle

HOUR = 3600
ALERTS = "batch_hour timestamp, window_start timestamp, sensor_id int, t_avg double, id bigint, version int"


def test_results_equal_sql(spark, odd):
    assert oracle.assert_same(hourly.alert_stream_metrics(spark, odd), hourly.ALERT_STREAM_METRICS_SQL, odd) == 8
    history = alert_history.alert_table_history(spark, odd)
    assert oracle.assert_same(history, alert_history.ALERT_TABLE_HISTORY_SQL, odd) > 0


def readings(spark):
    """Hot readings (rule 4) in three hours; the second hour brings one that is late and one for an open window."""
    times = [(10, 10), (HOUR - 5, HOUR - 5), (20, HOUR + 1), (HOUR - 2, HOUR + 2), (HOUR + 300, HOUR + 300),
             (2 * HOUR + 9, 2 * HOUR + 9)]
    return builders.records(spark, [builders.payload(t, 50 + i, 50, 1) for i, (t, _) in enumerate(times)],
                            broker_times=[broker for _, broker in times])


def test_a_repeated_batch_uses_its_recorded_rules(spark):
    table = new_location(spark, "rules-test")
    hourly.rules_of_batch(spark, table, 3, lambda: builders.rules(spark))
    repeated = hourly.rules_of_batch(spark, table, 3, lambda: builders.rules(spark).where("id = 1"))
    assert repeated.count() == 4
    assert hourly.rules_of_batch(spark, table, 4, lambda: builders.rules(spark).where("id = 1")).count() == 1


def test_no_records_give_an_empty_log(spark):
    base = new_location(spark, "hourly-test")
    hourly.run_by_hour(spark, builders.records(spark, []), lambda second: builders.rules(spark), base)
    assert hourly.hourly_log(spark, base).count() == 0
    assert hourly.hourly_alerts(spark, base, ALERTS).count() == 0


def hour_of(n):
    return datetime.datetime.fromtimestamp(builders.BASE + n * HOUR, datetime.timezone.utc)
