"""Exact order statistics that stay balanced when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climawatch.workspace import materialize


def lower_median_summary(
    df: DataFrame, keys: list[str], value: str, late_above: float | None = None, bucket_width: float = 1.0
) -> DataFrame:
    """Per key: ``n``, ``min``, lower ``median`` and ``max`` of ``value`` (nulls skipped).

    The lower median is the value at position ceil(n / 2) of the ascending values. Values
    are counted, then counted again in buckets of ``bucket_width``. The buckets tell in which
    of them a key's median lies, and only that one is ordered value by value. No step holds
    more of a key than its buckets, whose number depends on the range of values alone.
    With ``late_above`` set, ``n_late`` counts values strictly above it.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    counted = materialize(counted.withColumn("_bucket", F.floor(F.col(value) / bucket_width)))
    late = F.lit(0) if late_above is None else F.when(F.col(value) > late_above, F.col("_c")).otherwise(0)
    buckets = counted.groupBy(*keys, "_bucket").agg(
        F.sum("_c").alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"), F.sum(late).alias("_late"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = buckets.select("*", (F.ceil(F.sum("_n").over(by_key) / 2)
                                  - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_rank"))
    here = F.col("_rank").between(1, F.col("_n"))
    summary = ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.min("_min").alias("min"), F.max("_max").alias("max"), F.sum("_late").alias("n_late"),
        F.max(F.when(here, F.col("_bucket"))).alias("_bucket"), F.max(F.when(here, F.col("_rank"))).alias("_rank"))
    picked = summary.select("n", "min", "max", "n_late", "_rank", F.col("_bucket").alias("_own_bucket"),
                            *[F.col(k).alias(f"_own_{k}") for k in keys])
    same = F.col("_bucket") == F.col("_own_bucket")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_own_{k}"))
    up_to = by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counted.join(picked, same).withColumn("_reached", F.sum("_c").over(up_to)).where("_reached >= _rank")
    kept = ["n", "min", "max"] + ([] if late_above is None else ["n_late"])
    return reached.groupBy(*keys).agg(F.min(value).alias("median"), *[F.first(c).alias(c) for c in kept])
