"""How late files change session labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.cleaning import CLEAN_COLUMNS, enforce_rules, typed_events

DEFAULT_CUTOFF = "2025-01-15 00:00:00"


def late_file_label_changes(raw: DataFrame, cutoff: str | datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Cart sessions whose abandonment label differs between files landed before ``cutoff`` and all files.

    The label is 1 for an abandoned cart, 0 for a cart with a purchase and NULL
    without a cart (or without the session).  Both the before and after labels
    come from one aggregation over the clean events, split by each row's file
    landing time, so there is no join and one shuffle.  ``cutoff`` is a UTC
    instant.
    """
    if isinstance(cutoff, str):
        cut = F.try_to_timestamp(F.lit(cutoff + " UTC"), F.lit("yyyy-MM-dd HH:mm:ss z"))
    else:
        cut = F.lit(cutoff)
    events = enforce_rules(typed_events(raw)).select(*CLEAN_COLUMNS, "file_modified_at")
    early = F.col("file_modified_at") < cut
    cart, purchase = F.col("event_type") == "cart", F.col("event_type") == "purchase"
    grouped = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count_if(cart & early).alias("carts_before"),
        F.count_if(purchase & early).alias("purchases_before"),
        F.count_if(cart).alias("carts_after"),
        F.count_if(purchase).alias("purchases_after"),
        F.count_if(~early).alias("late_events"),
    )

    def label(carts: str, purchases: str):
        return F.when(F.col(carts) > 0, F.when(F.col(purchases) > 0, F.lit(0)).otherwise(F.lit(1))).cast("int")

    labelled = grouped.select(
        "session_id",
        "user_id",
        label("carts_before", "purchases_before").alias("label_before"),
        label("carts_after", "purchases_after").alias("label_after"),
        "late_events",
    )
    return labelled.filter(~F.col("label_before").eqNullSafe(F.col("label_after")))
