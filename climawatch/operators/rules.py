"""Matching window averages against a table of open-range rules.

A rule fires on a window when ``temperature_min < t_avg < temperature_max``
or ``humidity_min < h_avg < humidity_max``. Bounds are strict, a comparison
with null is false, and -999 is an ordinary number, so ``(-999, -999)`` is an
empty range that disables a metric. All matching rules fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climawatch import settings


def _inside(value: str, low: str, high: str) -> Column:
    return (F.col(low) < F.col(value)) & (F.col(value) < F.col(high))


def temperature_hit() -> Column:
    """Average temperature strictly inside the rule's temperature range."""
    return _inside("t_avg", "temperature_min", "temperature_max")


def humidity_hit() -> Column:
    """Average humidity strictly inside the rule's humidity range."""
    return _inside("h_avg", "humidity_min", "humidity_max")


def rule_matches() -> Column:
    """The rule predicate; null operands make a side false, never true."""
    return temperature_hit() | humidity_hit()


def broadcast_rules(rules: DataFrame, max_rows: int = settings.MAX_BROADCAST_RULES) -> DataFrame | None:
    """The rule table marked for broadcast, or None when it is too large.

    The row count is checked first: a broadcast copy goes to every executor,
    so only a table of proven, bounded size may take that path.
    """
    n = rules.count()
    return F.broadcast(rules) if n <= max_rows else None


def pair_with_rules(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every window average paired with every rule, unfiltered.

    The output is averages x rules rows by definition. A rule table within the broadcast
    limit goes to every task, so the averages are not shuffled; a larger one is joined
    without that hint.
    """
    small = broadcast_rules(rules)
    return averages.crossJoin(rules if small is None else small)


def _levels(rules: DataFrame, low: str, high: str) -> int:
    """Number of dyadic levels needed to cover the widest live range."""
    widest = (
        rules.where(F.col(low) < F.col(high))
        .agg(F.max(F.floor(high).cast("bigint") - F.floor(low).cast("bigint") + 1).alias("w"))
        .first()["w"]
    )
    return max(1, int(widest).bit_length() + 1) if widest else 1


def _range_nodes(rules: DataFrame, low: str, high: str, levels: int) -> DataFrame:
    """Canonical dyadic cover of each rule's integer range ``[floor(low), floor(high)]``.

    At level k a node i covers integers ``[i * 2^k, (i + 1) * 2^k - 1]``; the
    cover uses at most two nodes per level, so a rule becomes O(log range) rows.
    """
    live = rules.where(F.col(low) < F.col(high))
    a = F.floor(low).cast("bigint")
    b = F.floor(high).cast("bigint")
    lv = live.select("*", a.alias("_a"), b.alias("_b"), F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_lvl"))
    first = -F.expr("shiftright(-_a, _lvl)")
    last = F.expr("shiftright(_b + 1, _lvl)") - 1
    lv = lv.select("*", first.alias("_first"), last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    lo_node = F.when((F.col("_first") % 2 != 0) | (F.col("_first") == F.col("_last")), F.col("_first"))
    hi_node = F.when(
        ((F.col("_last") % 2 == 0) | (F.col("_first") == F.col("_last"))) & (F.col("_last") != F.col("_first")),
        F.col("_last"),
    )
    nodes = lv.select("*", F.explode(F.array_compact(F.array(lo_node, hi_node))).alias("_node"))
    return nodes.drop("_first", "_last", "_a", "_b")


def _value_nodes(averages: DataFrame, value: str, levels: int) -> DataFrame:
    x = F.floor(value).try_cast("bigint")
    with_lvl = averages.where(x.isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_lvl")
    )
    return with_lvl.select("*", F.expr(f"shiftright(CAST(floor({value}) AS BIGINT), _lvl)").alias("_node"))


def _range_join(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Exact rule matching for rule tables too large to broadcast.

    Each metric is joined on the dyadic nodes of its integer part (an equi-join
    that Spark shuffles evenly), then the exact strict predicate is applied.
    A pair matching on both metrics is kept from the temperature side only.
    """
    parts = []
    for value, low, high, extra in (
        ("t_avg", "temperature_min", "temperature_max", None),
        ("h_avg", "humidity_min", "humidity_max", ~F.coalesce(temperature_hit(), F.lit(False))),
    ):
        levels = _levels(rules, low, high)
        joined = _value_nodes(averages, value, levels).join(
            _range_nodes(rules, low, high, levels), ["_lvl", "_node"]
        )
        hit = _inside(value, low, high)
        if extra is not None:
            hit = hit & extra
        parts.append(joined.where(hit).drop("_lvl", "_node"))
    return parts[0].unionByName(parts[1])


def match_rules(
    averages: DataFrame, rules: DataFrame, with_hits: bool = False,
    max_broadcast: int = settings.MAX_BROADCAST_RULES,
) -> DataFrame:
    """One row per (average, matching rule): the averages' columns then the rule's.

    Small rule tables (the usual case) are broadcast and joined with the range
    predicate as a broadcast nested-loop join, with no shuffle of the averages.
    Larger tables use an exact dyadic range join. ``with_hits`` adds the
    ``temperature_hit`` and ``humidity_hit`` flags, false when an operand is null.
    """
    small = broadcast_rules(rules, max_broadcast)
    if small is not None:
        matched = averages.join(small, rule_matches(), "inner")
    else:
        matched = _range_join(averages, rules)
    if with_hits:
        matched = matched.select(
            "*",
            F.coalesce(temperature_hit(), F.lit(False)).alias("temperature_hit"),
            F.coalesce(humidity_hit(), F.lit(False)).alias("humidity_hit"),
        )
    return matched


def match_or_none(
    averages: DataFrame, rules: DataFrame, max_broadcast: int = settings.MAX_BROADCAST_RULES
) -> DataFrame:
    """The averages with the ``code`` of each matching rule, and every average at least once, then with a null code.

    Works on streams. Rule tables past the broadcast limit use the range join beside the plain averages.
    """
    none = F.lit(None).cast("int").alias("code")
    small = broadcast_rules(rules, max_broadcast)
    if small is None:
        matched = _range_join(averages, rules).select(*averages.columns, "code")
        return averages.select("*", none).unionByName(matched)
    return averages.join(small, rule_matches(), "left").select(*averages.columns, "code")




def rule_liveness(rules: DataFrame) -> DataFrame:
    """Which metric ranges of each rule can ever hold an average.

    A range is live when both bounds are set and ``min < max``; a pair of
    -999s, equal bounds, an inverted pair or a null bound is not.
    """
    h = F.coalesce(F.col("humidity_min") < F.col("humidity_max"), F.lit(False))
    t = F.coalesce(F.col("temperature_min") < F.col("temperature_max"), F.lit(False))
    return rules.select(
        "id", "code", "message",
        h.alias("humidity_live"),
        t.alias("temperature_live"),
        (h | t).alias("can_fire"),
    )
