"""Landed tables in a folder of Parquet files, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer input splits than cores over all cores.

    A large table already arrives in thousands of splits and is returned as
    it is. A small file written as one row group is read by a single task,
    which would then also do all the JSON decoding before the first shuffle;
    a round-robin exchange of the raw rows lets every core decode.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def append_new(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys (never null) a stored table lacks, and return the whole table.

    Spark adds all files of a job at its end, so a failed run leaves the table as it was.
    """
    spark = rows.sparkSession
    try:
        rows = rows.join(spark.read.parquet(path).select(*keys), list(keys), "left_anti").select(rows.columns)
    except AnalysisException:  # the first run
        pass
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def reading_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings topic as landed; the largest table and the one every job decodes."""
    return spread_small_scan(read_table(spark, tables_dir, "reading_records"))


def alert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "alert_records"))


def alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_rules")


def sensor_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_samples")
