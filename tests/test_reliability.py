"""Tables in several files, empty results, repeated times and payloads that only look like JSON objects."""

import pytest
from pyspark.sql import functions as F

from climawatch.functions import payload
from climawatch.operators import rules as rule_ops
from climawatch.plans import alert_topic
from climawatch.streaming import jobs, landing, runner
from climawatch.workspace import new_location
from tests import builders


@pytest.fixture(scope="module")
def several_files(spark, data_root):
    """The smallest tables with each record table as a folder of five files."""
    folder = new_location(spark, "several-files")
    for name, parts in (("reading_records", 5), ("alert_records", 5), ("alert_rules", 1)):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(parts).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.clean_readings_stream, jobs.alerts_append_stream, jobs.alert_readback, jobs.land_reading_records,
    jobs.window_averages_update_stream, jobs.alert_table_upsert, jobs.sensor_sessions_stream,
])
def test_streams_read_tables_of_several_files(spark, tiny, several_files, job):
    one, several = job(spark, tiny), job(spark, several_files)
    assert one.count() == several.count() > 0
    numbers = [c for c, t in one.dtypes if t in ("double", "bytes")]
    kept = [F.round(c, 6).alias(c) if c in numbers else F.col(c) for c in one.columns]
    assert one.select(kept).exceptAll(several.select(kept)).count() == 0


def test_encoded_alerts_are_those_of_the_alert_stream(spark, tiny):
    encoded = jobs.readings_to_alerts_stream(spark, tiny)
    codes = encoded.groupBy(F.get_json_object("value", "$.code").cast("int").alias("code")).count()
    expected = jobs.alerts_append_stream(spark, tiny).groupBy("code").count()
    assert sorted(codes.collect()) == sorted(expected.collect()) != []


def test_second_run_reads_only_new_files(spark, several_files):
    location, folder = new_location(spark, "resumed"), new_location(spark, "growing")
    records = spark.read.parquet(f"{several_files}/reading_records.parquet")
    first, second = records.where("offset % 2 = 0"), records.where("offset % 2 = 1")
    first.write.parquet(f"{folder}/reading_records.parquet")
    seen = jobs.clean_readings_stream(spark, folder, location=location).count()
    assert seen == first.count()
    assert jobs.clean_readings_stream(spark, folder, location=location).count() == seen
    second.write.mode("append").parquet(f"{folder}/reading_records.parquet")
    assert jobs.clean_readings_stream(spark, folder, location=location).count() == records.count()


def test_copies_in_different_runs_land_once(spark, several_files):
    location, folder = new_location(spark, "landed"), new_location(spark, "copied")
    records = spark.read.parquet(f"{several_files}/reading_records.parquet")
    for _ in range(2):
        records.write.mode("append").parquet(f"{folder}/reading_records.parquet")
        landed = jobs.land_reading_records(spark, folder, location=location)
    assert landed.count() == records.select("topic", "partition", "offset").distinct().count()


def test_messages_seen_in_earlier_runs_are_not_new(spark, several_files):
    location, folder = new_location(spark, "seen"), new_location(spark, "retried")
    records = spark.read.parquet(f"{several_files}/reading_records.parquet")
    retries = records.withColumn("offset", F.when(F.col("key").isNull(), F.col("offset")).otherwise(F.col("offset") + 10**9))
    for part in (records, retries):
        part.write.mode("append").parquet(f"{folder}/reading_records.parquet")
        found = jobs.stream_dedupe_readings(spark, folder, location=location)
        assert found.where("offset >= 1000000000").count() == 0
        assert found.count() == jobs.stream_dedupe_readings(spark, several_files).count() > 0


def test_larger_backlogs_get_more_state_partitions(spark, tiny, monkeypatch):
    location, rows = new_location(spark, "backlog"), spark.read.parquet(f"{tiny}/reading_records.parquet").count()
    expected = jobs.stream_dedupe_readings(spark, tiny)
    monkeypatch.setattr(runner, "ROWS_PER_PARTITION", rows // 10)
    found = jobs.stream_dedupe_readings(spark, tiny, location=location)
    state = spark.read.format("state-metadata").load(f"{location}/checkpoint").first()
    assert state.numPartitions == -(-rows // (rows // 10)) > spark.sparkContext.defaultParallelism
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0


# Made-up payloads: each is no single JSON object, or has an epoch that is no plain number.
@pytest.mark.parametrize("text", [
    '{"temperature":1}{"x":1}', '{"temperature":1} junk}', '{"temperature":1}] junk}', "{'temperature':1}",
    '{"temperature":1,"location":"a\tb"}', '{"temperature":1},{"humidity":2}', "null", "[1]", '{"temperature":1', "",
])
def test_only_one_whole_object_is_a_payload(spark, text):
    frame = spark.createDataFrame([(text,)], "v string")
    assert frame.select(payload.reading_payload(F.col("v")).isNull()).first()[0]


def test_epochs_are_plain_numbers(spark):
    texts = ["12.5", "12.5d", "1f", "0x10", "1e3", "-3", "NaN", ""]
    frame = spark.createDataFrame([(t,) for t in texts], "v string")
    found = [r[0] for r in frame.select(payload.epoch_seconds(F.col("v"))).collect()]
    assert found == [12.5, None, None, None, 1000.0, -3.0, None, None]


def test_pairs_with_more_rules_than_may_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rule_ops, "broadcast_rules", lambda rules: None)
    averages = spark.createDataFrame([(1.0,), (2.0,)], "t_avg double")
    assert rule_ops.pair_with_rules(averages, builders.rules(spark)).count() == 8


def test_landed_offsets_are_kept_as_ranges(spark):
    # Made-up offsets of two partitions around the border of a block, in batches that overlap.
    edge, folder = landing.BLOCK, new_location(spark, "ranges")
    batches = [[(0, edge - 2), (0, edge - 1), (0, 5)], [(0, edge), (0, edge - 1), (1, 5), (0, 5)], [(0, 6), (0, 4), (1, 5), (1, 9)], []]
    seen = set()
    for number, batch in enumerate(batches * 2):
        rows = [(None, b"x", "t", partition, offset, None, 0) for partition, offset in batch * 2]
        for _ in range(2):  # a replayed batch changes nothing
            landing.land_batch(spark, spark.createDataFrame(rows, builders.RECORD_DDL), folder, number)
        written = spark.read.parquet(f"{folder}/out/batch={number}").collect()
        assert sorted((r.partition, r.offset) for r in written) == sorted(set(batch) - seen)
        seen |= set(batch)
    ranges = spark.read.parquet(f"{folder}/ranges/batch=7").collect()
    assert sorted((r.partition, r["first"], r["last"]) for r in ranges) == [(0, 4, 6), (0, edge - 2, edge), (1, 5, 5), (1, 9, 9)]


def test_alerts_without_a_window_count_as_alerts(spark):
    folder = new_location(spark, "latency")
    values = ['{"window":{"end":"2024-01-01T00:00:00.000Z"},"code":1}', '{"code":1}', '{"code":2}']
    builders.records(spark, values).write.parquet(f"{folder}/alert_records.parquet")
    found = {r.code: (r.n, r.median_delay_s) for r in alert_topic.alert_latency(spark, folder).collect()}
    assert found == {1: (2, 0.0), 2: (1, None)}
