
import pytest

from climawatch.operators import decode, rules as rule_ops, windows
from climawatch.plans import alerting
from tests import builders, oracle

# Golden batch: (sensor, t, temperature, humidity); t in seconds after the base.
GOLDEN = [
    (1, 5, 26, 20), (1, 20, 28, 30), (1, 35, 45, 85), (2, 30, 30, 40), (3, 59, 40, 60),
    (4, 60, None, 70), (5, 10, 35, 0), (6, 10, 35, 100), (None, 10, 41, 50),
    (7, None, 25, 15), (8, 10, None, None),
]


def _golden_averages(spark):
    recs = builders.records(spark, [builders.payload(t, tt, h, s) for s, t, tt, h in GOLDEN])
    return windows.window_averages(decode.decode_readings(recs)).persist()


def _start(t):
    return builders.utc(builders.BASE + t)


def test_golden_batch(spark):
    averages = _golden_averages(spark)
    rules = builders.rules(spark)
    assert averages.count() == 17
    assert rule_ops.pair_with_rules(averages, rules).count() == 68
    got = sorted(
        (r.sensor_id if r.sensor_id is not None else -1, r.window_start, r.t_avg, r.h_avg, r.code)
        for r in alerting.alerts_from_averages(averages, rules).collect()
    )
    want = sorted([
        (-1, _start(-30), 41.0, 50.0, 104), (-1, _start(0), 41.0, 50.0, 104),
        (1, _start(-30), 27.0, 25.0, 101), (1, _start(-30), 27.0, 25.0, 103),
        (1, _start(30), 45.0, 85.0, 102), (1, _start(30), 45.0, 85.0, 104),
        (4, _start(30), None, 70.0, 102), (4, _start(60), None, 70.0, 102),
    ], key=lambda r: (r[0], r[1], r[4]))
    assert sorted(got, key=lambda r: (r[0], r[1], r[4])) == want


def test_edge_rules(spark):
    averages = spark.createDataFrame(
        [(45.0, 50.0), (35.0, 70.0), (45.0, 70.0), (25.0, 50.0)], "t_avg double, h_avg double"
    )
    edge = builders.rules(spark, [
        (201, 60, 100, 40, 300, 201, "or"),
        (202, -999, -999, -999, 30, 202, "ordinary lower bound"),
        (203, -999, -999, 40, -999, 203, "not unbounded"),
        (204, None, None, None, 30, 204, "null bound"),
    ])
    hits = rule_ops.match_rules(averages, edge).groupBy("code").count().collect()
    assert {r.code: r["count"] for r in hits} == {201: 3, 202: 1}


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
def test_range_join_fallback_equals_broadcast(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    averages = alerting.window_averages(spark, folder).persist()
    rules = spark.read.parquet(f"{folder}/alert_rules.parquet")
    cols = ["window_start", "sensor_id", "id", "temperature_hit", "humidity_hit"]
    broadcast = rule_ops.match_rules(averages, rules, with_hits=True).select(*cols)
    bucketed = rule_ops.match_rules(averages, rules, with_hits=True, max_broadcast=0).select(*cols)
    assert broadcast.exceptAll(bucketed).count() == 0
    assert bucketed.exceptAll(broadcast).count() == 0


def test_rule_liveness(spark):
    rules = builders.rules(spark, [
        (1, -999, -999, 10, 20, 1, "t"), (2, 55, 45, None, 5, 2, "none"), (3, 30, 30, -999, 22, 3, "t2"),
    ])
    got = {r.id: (r.humidity_live, r.temperature_live, r.can_fire) for r in rule_ops.rule_liveness(rules).collect()}
    assert got == {1: (False, True, True), 2: (False, False, False), 3: (False, True, True)}


def test_alert_queries_match_duckdb(spark, tiny, odd):
    pairs = [
        (alerting.window_averages, alerting.WINDOW_AVERAGES_SQL),
        (alerting.sensor_alerts, alerting.SENSOR_ALERTS_SQL),
        (alerting.rule_hits, alerting.RULE_HITS_SQL),
        (alerting.rule_dimension_check, alerting.RULE_DIMENSIONS_SQL),
        (alerting.alert_episodes, alerting.ALERT_EPISODES_SQL),
        (alerting.sensor_alert_summary, alerting.SENSOR_ALERT_SUMMARY_SQL),
        (alerting.rule_hit_counts, alerting.RULE_HIT_COUNTS_SQL),
        (alerting.latest_sensor_state, alerting.LATEST_SENSOR_STATE_SQL),
        (alerting.top_alert_windows, alerting.TOP_ALERT_WINDOWS_SQL),
    ]
    for folder in (tiny, odd):
        for job, sql in pairs:
            oracle.assert_same(job(spark, folder), sql, folder)


def test_rule_pairs_count(spark, tiny):
    n_avg = alerting.window_averages(spark, tiny).count()
    n_rules = spark.read.parquet(f"{tiny}/alert_rules.parquet").count()
    assert alerting.rule_pairs(spark, tiny).count() == n_avg * n_rules


def test_flagship_plan_shape(spark, tiny):
    spark.catalog.clearCache()
    plan = alerting.sensor_alerts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "PythonUDF" not in plan
