"""Active shoppers over any range of days, from one small stored summary per day.

A summary holds a distinct-count sketch of a day's users for all events, for cart
events and for purchases.  Sketches merge: a range is the union of its days, and
late events are added to the summary of the day on which they happened, without
reading older events.  Adding the same events twice changes nothing, so an
update can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import publish, tag_table

SUMMARIES = "shop_daily_shoppers"
# Standard error about 0.8 percent, 16 KB a sketch at most; counts of some thousands are nearly exact.
SKETCH_BITS = 14
GROUPS = {"shoppers": None, "carters": "cart", "buyers": "purchase"}
RANGE_DAYS = (1, 7, 30)


def daily_summaries(events: DataFrame) -> DataFrame:
    """(day, shoppers, carters, buyers): the sketches of each day with a clean event."""
    user = {name: F.col("user_id") if kind is None else F.when(F.col("event_type") == kind, F.col("user_id")) for name, kind in GROUPS.items()}
    sketches = [F.hll_sketch_agg(column, F.lit(SKETCH_BITS)).alias(name) for name, column in user.items()]
    return events.groupBy(F.col("event_date").alias("day")).agg(*sketches)


def refresh_daily_summaries(events: DataFrame, root: str, name: str = SUMMARIES) -> DataFrame:
    """Publishes the summaries of all ``events``."""
    publish(daily_summaries(events), name, root)
    tag_table(events.sparkSession, name, "Distinct-count sketches of each day's users, to count shoppers over any range of days", {"layer": "gold"})
    return events.sparkSession.read.table(name)


def add_to_daily_summaries(new_events: DataFrame, root: str, name: str = SUMMARIES) -> DataFrame:
    """Adds ``new_events``, late ones included, to the stored summaries of their days."""
    spark = new_events.sparkSession
    both = spark.read.table(name).unionByName(daily_summaries(new_events))
    publish(both.groupBy("day").agg(*(F.hll_union_agg(group).alias(group) for group in GROUPS)), name, root)
    return spark.read.table(name)


def ranges_ending_daily(summaries: DataFrame, lengths: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """(last_day, days): for every day with a summary, the ranges of ``lengths`` days that end on it."""
    return summaries.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, lengths))).alias("days"))


def active_shoppers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Number of different users in each of ``ranges`` (last_day, days), estimated from ``summaries`` alone."""
    asked = ranges.select("last_day", "days").distinct()
    days = asked.select("*", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")).alias("day"))
    unions = days.join(summaries, "day").groupBy("last_day", "days").agg(*(F.hll_union_agg(group).alias(group) for group in GROUPS))
    # A range without any day on record has nobody in it.
    counts = [F.coalesce(F.hll_sketch_estimate(group), F.lit(0)).cast("double").alias(group) for group in GROUPS]
    return asked.join(unions, ["last_day", "days"], "left").select("last_day", F.col("days").cast("int").alias("days"), *counts)
