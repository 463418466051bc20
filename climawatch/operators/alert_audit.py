"""Checking published alerts against the readings and rules that should have caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climawatch.operators.joins import bounded_broadcast
from climawatch.operators.rules import match_or_none
from climawatch.workspace import materialize

# The scope of an alert that names no sensor.
ANY_SENSOR = "any"


def _scope_counts(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """How many sensors fired a code in a window with the same averages, for each sensor and for all together.

    Rows with a null code stand for sensors with an average there and no alert.
    """
    fired = match_or_none(averages, rules).select("window_start", "sensor_id", "code", "t_avg", "h_avg").distinct()
    scopes = F.array_compact(F.array(F.lit(ANY_SENSOR), F.col("sensor_id").cast("string")))
    return fired.select("*", F.explode(scopes).alias("scope")).groupBy("window_start", "scope", "code", "t_avg", "h_avg").agg(
        F.count(F.lit(1)).alias("n"))


def audit_alerts(alerts: DataFrame, averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge each decoded alert by the averages of its window.

    An alert speaks of the sensor that it names or, without one, of all sensors. ``n_sensors`` of them fire its code in its
    window, ``n_exact`` of these with exactly the published averages. ``verdict`` is the first of these that holds:
    ``no_rule`` (no rule has the code), ``no_readings`` (none of its sensors has an average there), ``upheld`` (some
    sensor fires) and ``unfounded``.

    Sensors are counted before the join, so an alert without a sensor meets a few counts and not each sensor's row.
    """
    counts = materialize(_scope_counts(averages, rules))
    in_window = counts.groupBy("window_start", "scope").agg(F.lit(True).alias("has_readings"))
    firing = counts.where(F.col("code").isNotNull())
    of_code = firing.groupBy("window_start", "scope", "code").agg(F.sum("n").alias("n_sensors"))
    exact = firing.select("window_start", "scope", "code", F.col("t_avg").alias("own_t"), F.col("h_avg").alias("own_h"),
                          F.col("n").alias("n_exact"))
    codes = bounded_broadcast(rules.where(F.col("code").isNotNull()).select("code").distinct().withColumn("has_rule", F.lit(True)))

    scoped = alerts.withColumn("scope", F.coalesce(F.col("sensor_id").cast("string"), F.lit(ANY_SENSOR)))
    counted = scoped.join(codes, "code", "left").join(in_window, ["window_start", "scope"], "left").join(
        of_code, ["window_start", "scope", "code"], "left").alias("a")
    same = F.col("t_avg").eqNullSafe(F.col("own_t")) & F.col("h_avg").eqNullSafe(F.col("own_h"))
    for key in ("window_start", "scope", "code"):
        same &= F.col(f"a.{key}") == F.col(f"e.{key}")
    judged = counted.join(exact.alias("e"), same, "left")
    verdict = F.when(F.col("has_rule").isNull(), "no_rule").when(F.col("has_readings").isNull(), "no_readings").when(
        F.col("n_sensors") > 0, "upheld").otherwise("unfounded")
    return judged.select("key", "a.window_start", "sensor_id", "a.code", F.coalesce("n_sensors", F.lit(0)).alias("n_sensors"),
                         F.coalesce("n_exact", F.lit(0)).alias("n_exact"), verdict.alias("verdict"))
