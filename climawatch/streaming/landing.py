"""Landing a topic's records once each, however often copies of them arrive.

What has landed is kept as ranges of offsets per topic partition. Offsets follow each other, so the ranges grow
in number with the gaps between them and not with the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch.operators.dedupe import RECORD_ID
from climawatch.streaming import tables

TOPIC_PARTITION = ["topic", "partition"]
# Offsets are compared with the ranges, and joined to ranges, in blocks of this size.
BLOCK = 1 << 20


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of consecutive offsets (``first`` to ``last``) among distinct records; none passes the end of a block."""
    in_order = Window.partitionBy(*TOPIC_PARTITION, "block").orderBy("offset")
    placed = records.select(*RECORD_ID, _block("offset").alias("block"))
    runs = placed.withColumn("run", F.col("offset") - F.row_number().over(in_order))
    return runs.groupBy(*TOPIC_PARTITION, "block", "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")).drop("block", "run")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    before = Window.partitionBy(*TOPIC_PARTITION).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    up_to = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("begins", begins).withColumn("number", F.sum("begins").over(up_to))
    return numbered.groupBy(*TOPIC_PARTITION, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def not_landed(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset is in no range."""
    known = ranges.select(*[F.col(c).alias(f"own_{c}") for c in TOPIC_PARTITION], "first", "last",
                          F.explode(F.sequence(_block("first"), _block("last"))).alias("block"))
    same = [F.col(c) == F.col(f"own_{c}") for c in TOPIC_PARTITION] + [
        _block("offset") == F.col("block"), F.col("offset").between(F.col("first"), F.col("last"))]
    return records.join(known, reduce(Column.__and__, same), "left_anti")


def land_batch(spark: SparkSession, batch: DataFrame, location: str, batch_id: int) -> None:
    """Write the records of a micro-batch that no earlier one landed, then the ranges landed so far.

    Each batch reads the ranges of the one before, so a replayed batch gives the same files again.
    """
    landed, ranges = f"{location}/out", f"{location}/ranges"
    records = batch.dropDuplicates(RECORD_ID)
    earlier = spark.read.parquet(f"{ranges}/batch={batch_id - 1}") if batch_id else None
    tables.write_batch(records if earlier is None else not_landed(records, earlier), landed, batch_id)
    new = offset_ranges(spark.read.schema(batch.schema).parquet(f"{landed}/batch={batch_id}"))
    tables.write_batch(joined_ranges(new if earlier is None else new.unionByName(earlier)), ranges, batch_id)
