"""Minute series, as-of locations, rule histories, corrections, alert changes and repairs on rows made up here."""

import json
import random

import pytest
from pyspark.sql import functions as F

from climawatch.functions import payload
from climawatch.operators import corrections, series
from climawatch.plans import alerting, lateness
from climawatch.streaming import jobs
from climawatch.workspace import new_location
from tests import builders, oracle


@pytest.mark.parametrize("job, sql", [
    (alerting.alerts_by_location, alerting.ALERTS_BY_LOCATION_SQL),
    (lateness.alert_corrections, lateness.ALERT_CORRECTIONS_SQL),
    (jobs.alert_state_changes, jobs.ALERT_STATE_CHANGES_SQL),
])
def test_results_equal_sql(spark, tiny, odd, job, sql):
    for folder in (tiny, odd):
        assert oracle.assert_same(job(spark, folder), sql, folder) > 0


# Minute series

def plain_series(rows, longest=10):
    """One sensor's series by a loop over its minutes; rows are (second, temperature or None)."""
    minutes = {}
    for second, value in rows:
        minutes.setdefault(second // 60, []).append(value)
    means = {m: sum(v for v in vs if v is not None) / n for m, vs in minutes.items() if (n := sum(v is not None for v in vs))}
    kept, earlier = set(minutes), sorted(minutes)
    for a, b in zip(earlier, earlier[1:]):
        if b - a <= longest:
            kept |= set(range(a, b))
    found = []
    for m in sorted(kept):
        value = means.get(m)
        before, after = [x for x in means if x < m], [x for x in means if x > m]
        if value is None and before and after and min(after) - max(before) <= longest:
            a, b = max(before), min(after)
            value = means[a] + (means[b] - means[a]) * (m - a) / (b - a)
        found.append((m, len(minutes.get(m, [])), value if value is None else round(value, 9)))
    return found


@pytest.mark.parametrize("block", [10, 17, 120])
def test_series_equals_a_loop_whatever_the_blocks(spark, block):
    rng = random.Random(block)
    rows = {sensor: [(rng.choice([-1, 1]) * rng.randrange(60 * 300), rng.choice([None, rng.randrange(-40, 90)]))
                     for _ in range(120)] for sensor in (1, 2, 3)}
    table = spark.createDataFrame([(s, t, v) for s, own in rows.items() for t, v in own], "sensor_id int, t long, temperature int")
    table = table.select("sensor_id", F.timestamp_seconds("t").alias("event_time"), "temperature", F.lit(None).cast("int").alias("humidity"))
    found = series.minute_series(table, block_minutes=block).select(
        "sensor_id", F.floor(F.unix_seconds("minute") / 60), "n_readings", F.round("temperature", 9), "humidity").collect()
    assert all(r[4] is None for r in found)
    for sensor, own in rows.items():
        assert sorted((r[1], r[2], r[3]) for r in found if r[0] == sensor) == plain_series(own)


# Locations


def test_locations_are_texts_without_spare_blanks(spark):
    values = {'{"location": "  Hall\\t 2 \\n"}': "Hall 2", '{"location": "\\u00c9tage"}': "Étage", '{"location": " "}': None,
              '{"location": 7}': None, '{"location": null}': None, '{"a": {"location": "x"}}': None, "no json": None}
    table = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.place for r in table.select("v", payload.reported_location(F.col("v")).alias("place")).collect()} == values


# Rule history


# Corrections

def test_differences_treat_nulls_as_equal(spark):
    ddl = "k int, v double"
    before = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, None), (4, None), (5, 5.0)], ddl)
    after = spark.createDataFrame([(1, 1.0), (2, 2.5), (None, None), (4, 4.0), (6, None)], ddl)
    found = corrections.differences(before, after, ["k"], ["v"]).collect()
    assert sorted((r.k, r.status) for r in found) == [(2, "revised"), (4, "revised"), (5, "withdrawn"), (6, "missed")]


def test_corrected_table_is_complete_and_a_rerun_changes_nothing(spark, odd):
    location = new_location(spark, "corrected")
    assert lateness.alert_corrections(spark, odd, location).count() > 0
    assert lateness.alert_corrections(spark, odd, location).count() == 0
    table = lateness.merged.latest_version(spark, location, lateness.ALERT_KEY)
    complete = f"SELECT DISTINCT window_start, sensor_id, code, t_avg, h_avg FROM ({alerting.CLOSED_WINDOW_ALERTS_SQL})"
    assert oracle.assert_same(table.select(*lateness.ALERT_KEY, *lateness.AVERAGES), complete, odd) > 0


# Alert changes

def test_a_restarted_stream_repeats_no_notice(spark):
    temperatures = [45, 45, 20, 35, 45, 45, 45, 35, 35, 20]  # one made-up reading every minute
    values = [builders.payload(60 * i, t, 50, 9) for i, t in enumerate(temperatures)]
    records = builders.records(spark, values + [builders.payload(7200, 35, 50, 8)])
    folders = [new_location(spark, name) for name in ("at-once", "in-parts")]
    for folder in folders:
        builders.rules(spark).write.parquet(f"{folder}/alert_rules.parquet")
    records.write.parquet(f"{folders[0]}/reading_records.parquet")
    at_once = jobs.alert_state_changes(spark, folders[0]).collect()
    location = new_location(spark, "alert-changes")
    for first, last in ((0, 2), (2, 6), (6, 6), (6, 11)):
        records.where(F.col("offset").between(first, last - 1)).write.mode("append").parquet(f"{folders[1]}/reading_records.parquet")
        in_parts = jobs.alert_state_changes(spark, folders[1], location).collect()
    assert sorted(in_parts) == sorted(at_once)
    for code in (103, 104):
        changes = [r.change for r in sorted(at_once, key=lambda r: r.window_start) if r.code == code]
        assert changes == (["raised", "cleared"] * len(changes))[:len(changes)] != []


# Repairs
