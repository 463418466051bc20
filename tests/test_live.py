"""The broker jobs, with files in place of the topics."""

from climawatch.sources import streams, tables
from climawatch.streaming import live, runner
from climawatch.workspace import new_location


def test_alerts_are_published_every_interval_until_stopped(spark, tiny, monkeypatch):
    base, seen = new_location(spark, "live"), {}

    def topic(session, servers, name, options):
        seen.update(source=name, source_options=options)
        return streams.table_records(session, tiny, "reading_records")

    def publish(records, servers, name, checkpoint, trigger, options):
        seen.update(sink=name, trigger=trigger, sink_options=options)
        return runner.start_to_files(records, f"{base}/out", checkpoint, trigger="1 second")

    monkeypatch.setattr(streams, "kafka_records", topic)
    monkeypatch.setattr(runner, "start_kafka", publish)
    query = live.publish_alerts(spark, "broker:9092", tables.alert_rules(spark, tiny), f"{base}/checkpoint",
                                options={"a": "1"}, source_options={"b": "2"}, state_partitions=4)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(f"{base}/out").count() > 0
    assert seen == {"source": "sensor-readings", "source_options": {"a": "1", "b": "2"}, "sink": "sensor-alerts",
                    "trigger": "30 seconds", "sink_options": {"a": "1"}}


def test_alerts_are_landed_past_lost_offsets(spark, tiny, monkeypatch):
    base, seen = new_location(spark, "landed-alerts"), {}

    def topic(session, servers, name, fail_on_data_loss, options):
        seen.update(name=name, fail_on_data_loss=fail_on_data_loss)
        return streams.table_records(session, tiny, "alert_records")

    monkeypatch.setattr(streams, "kafka_records", topic)
    query = live.land_alerts(spark, "broker:9092", f"{base}/out", f"{base}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert seen == {"name": "sensor-alerts", "fail_on_data_loss": False}
    assert spark.read.parquet(f"{base}/out").count() == tables.read_table(spark, tiny, "alert_records").count()
