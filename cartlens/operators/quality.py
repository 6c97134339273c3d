"""Data-quality read-outs of the cleaning job: per file, per repeat, per user id text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import utc_date
from cartlens.operators.cleaning import RAW_PREFIX, passes_all, split_repeated, typed_events
from cartlens.schemas import RAW_FIELDS
from cartlens.sources.tables import checkpointed


def rows_per_file(events: DataFrame) -> DataFrame:
    """Clean events per source file; files without clean rows do not appear."""
    return events.groupBy("source_file").agg(F.count(F.lit(1)).alias("clean_rows"))


def landing_file_profile(raw: DataFrame) -> DataFrame:
    """Raw and clean row counts and the clean event-time range of every landed file.

    One aggregation over the typed raw rows; ``days_behind`` is the number of
    days from the first clean event's UTC date to the file's UTC landing date.
    """
    typed = typed_events(raw).withColumn("_ok", passes_all())
    clean_ts = F.when(F.col("_ok"), F.col("event_ts"))
    grouped = typed.groupBy("source_file").agg(
        F.min("file_modified_at").alias("file_modified_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_ok").alias("clean_rows"),
        F.min(clean_ts).alias("min_event_ts"),
        F.max(clean_ts).alias("max_event_ts"),
    )
    return grouped.select(
        "source_file",
        "file_modified_at",
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("rejected_rows"),
        "min_event_ts",
        "max_event_ts",
        F.datediff(utc_date(F.col("file_modified_at")), utc_date(F.col("min_event_ts"))).alias("days_behind"),
    )


def repeated_event_counts(raw: DataFrame) -> DataFrame:
    """Clean rows whose nine raw fields arrived more than once, with copies and files.

    NULL equals NULL in the grouping.  The cleaning job keeps every copy; this
    only describes them.
    """
    repeated, _ = split_repeated(raw)
    passing = typed_events(repeated).filter(passes_all())
    keys = [F.col(RAW_PREFIX + name).alias(name) for name in RAW_FIELDS]
    # Collapse to one row per (row text, file) first, then count files per row text.
    per_file = passing.groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_file.groupBy(*RAW_FIELDS).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("source_file").alias("first_file"),
    )
    return grouped.filter(F.col("copies") > 1)


def session_id_text_splits(raw: DataFrame) -> DataFrame:
    """User and token pairs split into several sessions by different user id texts.

    First collapses clean rows to one row per (user, token, id text), then
    groups the few texts of each pair; no group ever holds raw rows.
    """
    passing = typed_events(raw).filter(passes_all())
    per_text = passing.groupBy(
        "user_id", "user_session", F.trim(F.col(RAW_PREFIX + "user_id")).alias("id_text")
    ).agg(F.count(F.lit(1)).alias("events"))
    # Within one pair, each id text hashes to exactly one session key.
    grouped = per_text.groupBy("user_id", "user_session").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.array_sort(F.collect_list("id_text")).alias("id_texts"),
        F.sum("events").alias("events"),
    )
    return grouped.filter(F.col("sessions") > 1).select("user_id", "user_session", "sessions", "id_texts", "events")


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    """Clean events per UTC day and type, with exact distinct sessions, users and products."""
    return events.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
    )


def heavy_users(sessions: DataFrame, factor: float = 50.0) -> DataFrame:
    """Users whose clean event volume is at least ``factor`` times the median user's.

    Crawler-like accounts inflate view counts and dilute conversion; this lists
    them with their share of all events so reports can be read with and
    without them.  The median is an approximate percentile over per-user
    totals; only that one number and the grand total reach the driver.
    """
    per_user = checkpointed(sessions.groupBy("user_id").agg(
        F.sum("event_count").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.max("event_count").alias("largest_session_events"),
        F.max("duration_seconds").alias("longest_session_seconds"),
    ))
    stats = per_user.agg(F.percentile_approx("events", 0.5).alias("median"), F.sum("events").alias("total")).first()
    if stats is None or stats["total"] is None:
        return per_user.limit(0).withColumn("event_share", F.lit(None).cast("double"))
    heavy = per_user.filter(F.col("events") >= F.lit(float(factor) * stats["median"]))
    return heavy.withColumn("event_share", F.col("events") / F.lit(float(stats["total"])))
