"""Property checks: generated payloads against a plain-Python decoder, and join identities."""

import decimal
import json

from hypothesis import HealthCheck, Phase, given, settings, strategies as st
from pyspark.sql import functions as F

from climawatch.operators import decode, rules as rule_ops, windows
from climawatch.plans import alerting
from tests import builders

INT32 = (-(2 ** 31), 2 ** 31 - 1)
MIN_S, MAX_S = -62135596800, 253402300799


def _reject_constant(name):
    raise ValueError(name)


def python_decode(text):
    """The decoding rules restated in plain Python; the event time as epoch seconds."""
    nothing = (None, None, None, None)
    if text is None or text == "":
        return nothing
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return nothing
    if not isinstance(obj, dict):
        return nothing

    def as_int(v):
        ok = isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1]
        return v if ok else None

    raw = obj.get("timestamp")
    secs = None
    if isinstance(raw, bool) or raw is None:
        secs = None
    elif isinstance(raw, (int, float)):
        secs = int(raw) if abs(raw) < 1e300 else None
    elif isinstance(raw, str):
        try:
            secs = int(decimal.Decimal(raw.strip()))
        except (decimal.InvalidOperation, ValueError, OverflowError):
            secs = None
    event_second = secs if secs is not None and MIN_S <= secs <= MAX_S else None
    return (event_second, as_int(obj.get("temperature")), as_int(obj.get("humidity")),
            as_int(obj.get("number_of_sensors")))


epochs = st.one_of(
    st.integers(min_value=-10 ** 12, max_value=10 ** 12),
    st.floats(min_value=-1e11, max_value=1e11, allow_nan=False),
    st.sampled_from([1e18, 1780272012.999999, -0.5, 0, MIN_S, MIN_S - 1, MAX_S, MAX_S + 1]),
    st.decimals(min_value=-10 ** 10, max_value=10 ** 10, places=6, allow_nan=False).map(str),
    st.sampled_from(["noon", "", "NaN", "1e5", " 17 "]),
    st.none(), st.booleans(),
)
metrics = st.one_of(
    st.integers(min_value=-(2 ** 33), max_value=2 ** 33),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.integers(min_value=-50, max_value=150).map(str),
    st.none(), st.booleans(),
)
fields = st.fixed_dictionaries({}, optional={
    "timestamp": epochs, "temperature": metrics, "humidity": metrics,
    "number_of_sensors": metrics, "sensor": metrics,
    "location": st.text(max_size=8), "fw": st.text(max_size=4),
})


def _render(payload, how):
    text = json.dumps(payload, ensure_ascii=(how == 0), separators=(",", ":") if how == 1 else (", ", ": "))
    if how == 2 and len(text) > 2:
        return text[: len(text) // 2]
    return text


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.tuples(fields, st.integers(min_value=0, max_value=3)), min_size=150, max_size=250))
def test_decoding_agrees_with_plain_python(spark, cases):
    texts = [_render(p, how) for p, how in cases] + ["null", "[1]", "{'timestamp': 1}", '{"timestamp": NaN}']
    decoded = decode.decode_readings(builders.records(spark, texts), keep=["offset"])
    # Compare event times as epoch seconds: Python datetimes cannot hold the
    # earliest valid instants in every local zone.
    got = decoded.select("offset", F.unix_seconds("event_time").alias("event_second"),
                         "temperature", "humidity", "sensor_id").orderBy("offset").collect()
    for text, row in zip(texts, got):
        assert (row.event_second, row.temperature, row.humidity, row.sensor_id) == python_decode(text), text


def test_pairs_filtered_equal_range_join(spark, odd):
    averages = alerting.window_averages(spark, odd)
    rules = spark.read.parquet(f"{odd}/alert_rules.parquet")
    pairs = rule_ops.pair_with_rules(averages, rules).where(rule_ops.rule_matches())
    joined = rule_ops.match_rules(averages, rules)
    assert pairs.exceptAll(joined).count() == 0 and joined.exceptAll(pairs).count() == 0


def test_two_windows_per_timed_reading(spark, odd):
    readings = decode.decode_readings(spark.read.parquet(f"{odd}/reading_records.parquet"))
    placed = windows.assign_windows(readings)
    per_record = placed.groupBy("topic", "partition", "offset", "event_time").agg(
        F.count(F.lit(1)).alias("n"), F.min("window_start").alias("first"), F.max("window_start").alias("last")
    )
    copies = readings.where(F.col("event_time").isNotNull()).groupBy("topic", "partition", "offset").count()
    checked = per_record.join(copies, ["topic", "partition", "offset"])
    bad = checked.where(
        (F.col("n") != 2 * F.col("count"))
        | (F.unix_seconds("last") - F.unix_seconds("first") != 30)
        | (F.unix_seconds("first") % 30 != 0)
        | ~((F.col("first") <= F.col("event_time")) & (F.col("event_time") < F.col("last") + F.expr("INTERVAL 30 SECONDS")))
    )
    assert bad.count() == 0
    assert placed.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).count() == 0
