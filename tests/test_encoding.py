import json
import re

from pyspark.sql import functions as F

from climawatch.operators import decode
from climawatch.plans import alerting, publishing
from climawatch.sources import rules as rule_source
from tests import builders

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_alert_payload_format(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        alerts = spark.createDataFrame(
            [(builders.utc(builders.BASE - 30), builders.utc(builders.BASE + 30), 7, 27.0, 25.0, 101, "It's too dry"),
             (builders.utc(builders.BASE), builders.utc(builders.BASE + 60), None, None, 70.0, 102, "Trop humide – vérifier")],
            "window_start timestamp, window_end timestamp, sensor_id int, t_avg double, h_avg double, code int, message string",
        )
        rows = alerting.encode_alerts(alerts).collect()
        with_sensor = alerting.encode_alerts(alerts, include_sensor=True).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(UUID4.match(r.key) for r in rows)
    assert len({r.key for r in rows}) == 2
    first = json.loads(rows[0].value)
    assert rows[0].value.startswith('{"window":{"start":"2023-12-31T23:59:30.000Z","end":"2024-01-01T00:00:30.000Z"}')
    assert first == {"window": {"start": "2023-12-31T23:59:30.000Z", "end": "2024-01-01T00:00:30.000Z"},
                     "t_avg": 27.0, "h_avg": 25.0, "code": 101, "message": "It's too dry"}
    assert "t_avg" not in json.loads(rows[1].value)
    assert json.loads(with_sensor[0].value)["sensor_id"] == 7
    assert "sensor_id" not in json.loads(with_sensor[1].value)


def test_published_readings_decode_back(spark, tiny):
    samples = spark.read.parquet(f"{tiny}/sensor_samples.parquet")
    encoded = publishing.encode_readings(samples).persist()
    keys = [r.key for r in encoded.select("key").collect()]
    assert len(keys) == samples.count() == len(set(keys))
    assert all(k.startswith('"') and k.endswith('"') and UUID4.match(k[1:-1]) for k in keys)
    records = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    decoded = decode.decode_readings(records, keep=["value"]).select(
        F.get_json_object(F.col("value").cast("string"), "$.timestamp").cast("double").alias("ts"),
        "event_time", "temperature", "humidity", "sensor_id",
    )
    want = samples.select(
        F.col("timestamp").alias("ts"),
        F.when(F.col("timestamp").isNotNull(), F.timestamp_seconds(F.col("timestamp").cast("bigint"))).alias("event_time"),
        "temperature", "humidity", F.col("number_of_sensors").alias("sensor_id"),
    )
    assert decoded.exceptAll(want).count() == 0 and want.exceptAll(decoded).count() == 0


def test_rules_csv_round_trip(spark, tmp_path):
    # Made-up rules with awkward message text.
    rows = [
        (1, 0, 35, -999, -999, 310, "Air too dry"),
        (2, None, None, None, 15, 333, 'Cold, "quoted"  twice '),
        (3, 55, 45, -999, -999, 322, "Température trop élevée – capteur"),
        (4, 0, 10, -999, -999, 312, None),
    ]
    table = builders.rules(spark, rows)
    rule_source.write_rules_csv(table, str(tmp_path / "rules"))
    loaded = rule_source.load_rules_csv(spark, str(tmp_path / "rules"))
    assert [f.dataType.simpleString() for f in loaded.schema.fields] == ["int"] * 6 + ["string"]
    assert sorted(tuple(r) for r in loaded.collect()) == sorted(rows, key=lambda r: r[0])
