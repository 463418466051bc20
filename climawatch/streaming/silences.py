"""Notices when a sensor falls silent and when it is back, by the time its records reach the broker.

Each micro-batch leaves, per sensor, the time of its last record and whether its silence was noticed. The next
batch goes on from there, so a restarted stream repeats no notice, and a sensor that never returns is noticed as soon
as other records show that the time has passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch import settings
from climawatch.functions import encode, payload
from climawatch.operators import sequences
from climawatch.operators.decode import decode_readings
from climawatch.operators.dedupe import RECORD_ID
from climawatch.streaming import tables

# The longest pause between two records of a sensor that is no silence, in seconds.
LONGEST_PAUSE = 120
SEEN_DDL = "sensor_id int, last timestamp, noticed boolean"
NOTICE_DDL = "sensor_id int, change string, silent_since timestamp, back_at timestamp"
DELAYED_DDL = "sensor_id int, topic string, partition int, offset bigint, timestamp timestamp, event_time timestamp"


def _is_silence(since: Column, until: Column) -> Column:
    return F.unix_micros(until) - F.unix_micros(since) > LONGEST_PAUSE * 1_000_000


def silence_notices(arrivals: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The notices that new arrivals (sensor_id, timestamp) give rise to, and the changed rows of ``seen``.

    Arrivals are first reduced to the first and last of each sensor and minute. Those up to a sensor's last known record
    change nothing. The row of ``seen`` with a null sensor holds the time of records that name no sensor.
    """
    spans = arrivals.groupBy("sensor_id", payload.utc_floor("timestamp", 60).alias("minute")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    known = seen.select(F.col("sensor_id").alias("own_id"), F.col("last").alias("known"), "noticed")
    newer = spans.where("sensor_id IS NOT NULL").join(known, F.col("sensor_id") == F.col("own_id"), "left").where(
        "known IS NULL OR last > known")
    before = F.coalesce(F.lag("last").over(Window.partitionBy("sensor_id").orderBy("minute")), "known")
    ended = newer.select("sensor_id", before.alias("silent_since"), F.col("first").alias("back_at"), F.coalesce(
        F.col("noticed") & (before == F.col("known")), F.lit(False)).alias("noticed"))
    ended = ended.where(_is_silence(F.col("silent_since"), F.col("back_at")))

    latest = seen.withColumn("is_new", F.lit(False)).unionByName(
        spans.select("sensor_id", "last", F.lit(False).alias("noticed"), F.lit(True).alias("is_new")))
    latest = latest.groupBy("sensor_id").agg(
        F.max(F.struct("last", "noticed")).alias("state"), F.max("is_new").alias("is_new")).select("sensor_id", "state.*", "is_new")
    clock = latest.agg(F.max("last").alias("clock"))
    overdue = F.col("sensor_id").isNotNull() & ~F.col("noticed") & _is_silence(F.col("last"), F.col("clock"))
    checked = latest.crossJoin(F.broadcast(clock)).withColumn("overdue", overdue)  # one row

    never = F.lit(None).cast("timestamp").alias("back_at")
    begun = ended.where(~F.col("noticed")).select("sensor_id", "silent_since").unionByName(
        checked.where("overdue").select("sensor_id", F.col("last").alias("silent_since")))
    notices = begun.select("sensor_id", F.lit("silent").alias("change"), "silent_since", never).unionByName(
        ended.select("sensor_id", F.lit("back").alias("change"), "silent_since", "back_at"))
    changed = checked.where("is_new OR overdue").select("sensor_id", "last", (F.col("noticed") | F.col("overdue")).alias("noticed"))
    return notices, changed


def notice_batch(spark: SparkSession, batch: DataFrame, location: str, batch_id: int) -> None:
    """Write one micro-batch's notices as keyed records for the alerts topic, and what the next one needs.

    Readings that reached the broker late are kept too, with their place in the topic: they tell later whether a silent
    sensor went on measuring. A replayed batch writes the same files again.
    """
    readings = decode_readings(batch, keep=[*RECORD_ID, "timestamp"]).select(
        "sensor_id", *RECORD_ID, "timestamp", "event_time").persist()
    seen = tables.latest_version(spark, f"{location}/seen", ["sensor_id"], before=batch_id)
    notices, changed = silence_notices(readings, spark.createDataFrame([], SEEN_DDL) if seen is None else seen)
    records = notices.select(F.col("sensor_id").cast("string").alias("key"),
                             F.to_json(F.struct("*"), encode.JSON_UTC_OPTIONS).alias("value"))
    tables.write_batch(records, f"{location}/out", batch_id)
    late = F.col("event_time") < F.col("timestamp") - F.expr(f"INTERVAL {settings.WATERMARK_SECONDS} SECONDS")
    tables.write_batch(readings.where(F.col("sensor_id").isNotNull() & late), f"{location}/delayed", batch_id)
    tables.merge_batch(spark, changed, f"{location}/seen", ["sensor_id"], batch_id)
    readings.unpersist()


def silences(records: DataFrame, delayed: DataFrame, pieces: int | None = None) -> DataFrame:
    """One row per published silence, with the number of its readings that were delivered after it.

    A sensor's silences don't overlap, so a delayed reading can only belong to the last one that began before it was
    measured. Both are sorted together and scanned in pieces, which spreads a busy sensor over many tasks.
    """
    notices = records.select(F.from_json("value", NOTICE_DDL, encode.JSON_UTC_OPTIONS).alias("notice")).select("notice.*")
    found = notices.groupBy("sensor_id", "silent_since").agg(F.max("back_at").alias("back_at"))
    begins = found.select("sensor_id", F.col("silent_since").alias("at"), F.lit(True).alias("begins"),
                          F.struct("silent_since", "back_at").alias("silence"))
    both = delayed.withColumnRenamed("event_time", "at").withColumn("begins", F.lit(False)).unionByName(
        begins, allowMissingColumns=True)
    order = ["at", "begins"]
    placed = sequences.with_last_known(
        sequences.in_pieces(both, ["sensor_id", *order], pieces), "sensor_id", order, "silence", "within").where("NOT begins")
    filled = placed.select("*", "within.*").where(
        (F.col("timestamp") >= F.col("back_at"))
        & (F.col("at") < F.col("back_at") - F.expr(f"INTERVAL {settings.WATERMARK_SECONDS} SECONDS")))
    counts = filled.select("sensor_id", "silent_since", *RECORD_ID).distinct().groupBy("sensor_id", "silent_since").agg(
        F.count(F.lit(1)).alias("n_backfilled"))
    return found.join(counts, ["sensor_id", "silent_since"], "left").select(
        "sensor_id", "silent_since", "back_at", F.coalesce("n_backfilled", F.lit(0)).alias("n_backfilled"))
