from climawatch.sources import tables
from climawatch.streaming import runner


def test_small_scan_is_spread_and_large_scan_left_alone(spark, tiny):
    cores = spark.sparkContext.defaultParallelism
    small = tables.spread_small_scan(spark.read.parquet(f"{tiny}/reading_records.parquet"))
    assert small.rdd.getNumPartitions() == cores
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert tables.spread_small_scan(wide) is wide


def test_state_partitions_restores_the_session_setting(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with runner.state_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
