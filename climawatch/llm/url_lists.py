"""Block lists as they stood when a page was fetched.

List changes (a domain added or removed on a date) become validity intervals.
An as-of join then finds, for each capture, the entries for its host or a parent
domain that were active on the day of the fetch, in UTC.

Captures are reduced to distinct hosts and days before the join, so a host with
a large share of all captures costs no more there than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climawatch.llm.html_text import page_host

#: The hosts below one domain are dealt to so many parts of the join: nearly all hosts lie below a few top domains.
PARTS = 16


def validity_intervals(changes: DataFrame) -> DataFrame:
    """list, domain, valid_from and valid_to (exclusive; null: still valid) from dated changes.

    ``changes`` has list, domain, action ("add" or "remove") and changed_on (a date). Of an
    addition and a removal on one day the removal counts. Repeated changes and removals
    without an addition have no effect; rows with a null are left out.
    """
    clean = changes.select("list", F.lower(F.trim("domain", F.lit("."))).alias("domain"), "action", "changed_on")
    daily = clean.dropna().filter(F.col("action").isin("add", "remove")).groupBy("list", "domain", "changed_on").agg(
        F.max("action").alias("action"))  # "remove" sorts after "add"
    by_date = Window.partitionBy("list", "domain").orderBy("changed_on")
    turns = daily.withColumn("before", F.lag("action").over(by_date)).filter(
        F.col("action") != F.coalesce("before", F.lit("remove")))
    return turns.withColumn("valid_to", F.lead("changed_on").over(by_date)).filter("action = 'add'").select(
        "list", "domain", F.col("changed_on").alias("valid_from"), "valid_to")


def parent_domains(host: Column) -> Column:
    """The host and every domain above it; an IP address is only itself."""
    parts = F.split(F.trim(host, F.lit(".")), r"\.")
    above = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    return F.when(host.rlike(r"^[0-9.]+$|^\["), F.array(host)).otherwise(above)


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Tell for each capture whether a list named its host when it was fetched.

    ``captures`` has url and fetched_at; its other columns stay, but for any with the new names. Adds blocked, matched_domain
    (the longest active entry) and lists (sorted names of all lists with an active entry, else
    empty). A capture without a host or time is not blocked. Repeated captures stay.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in captures.columns if c not in ("blocked", "matched_domain", "lists")]).alias("capture")
    placed = captures.select(own, page_host(F.col("url")).alias("host"),
                             F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("day"))
    days = placed.filter("host <> '' and day is not null").select("host", "day").distinct()
    wanted = days.select("host", "day", F.pmod(F.xxhash64("host"), F.lit(PARTS)).alias("part"),
                         F.explode(parent_domains(F.col("host"))).alias("domain"))
    entries = validity_intervals(changes).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<long>")))
    active = wanted.join(entries, ["domain", "part"]).filter(
        (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    found = active.groupBy("host", "day").agg(
        F.max_by("domain", F.length("domain")).alias("matched_domain"),
        F.array_sort(F.collect_set("list")).alias("lists"))
    return placed.join(found, ["host", "day"], "left").select(
        "capture.*", F.col("lists").isNotNull().alias("blocked"), "matched_domain",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
