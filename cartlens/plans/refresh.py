"""Batch refresh of the stored session, feature and report tables.

Sessions are recomputed from *all* clean events, so an event of any age lands
in its session and flips its label and reports.  The sessions table is
written once and read back by everything derived from it, instead of each
report re-running the session rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlens.operators.cleaning import clean_events, rejected_events, without_redeliveries
from cartlens.operators.features import cart_features
from cartlens.operators.reports import funnel, monthly_conversion, ordered_report, outcome_prices, segment_abandonment
from cartlens.operators.sessions import SAME_PASS, summarize_sessions
from cartlens.schemas import LABEL
from cartlens.sources.tables import publish, shuffle_tasks, tag_table

SESSIONS = "shop_sessions"
CART_FEATURES = "shop_cart_features"
FUNNEL = "shop_funnel"
SEGMENTS = "shop_segment_abandonment"
MONTHLY = "shop_monthly_trend"
OUTCOME_PRICES = "shop_outcome_prices"
QUARANTINE = "shop_rejected_events"
CLEAN_EVENTS = "shop_clean_events"
UNIQUE_EVENTS = "shop_unique_events"


def refresh_quarantine(raw: DataFrame, root: str, name: str = QUARANTINE) -> DataFrame:
    """Publishes the raw rows failing any quality rule, with the rules each one fails."""
    spark = raw.sparkSession
    publish(rejected_events(raw), name, root)
    tag_table(
        spark,
        name,
        "Raw event rows failing at least one quality rule, with the failed rule names",
        {"layer": "bronze", "quality": "quarantine"},
    )
    return spark.read.table(name)


def refresh_clean_events(raw: DataFrame, root: str, name: str = CLEAN_EVENTS) -> DataFrame:
    """Publishes all clean events as a batch (the streaming job appends the same rows incrementally)."""
    spark = raw.sparkSession
    publish(clean_events(raw), name, root)
    tag_table(
        spark,
        name,
        "Events to analyse: typed, normalised, all quality rules met; an event delivered twice is here twice",
        {"layer": "silver", "quality": "silver"},
    )
    return spark.read.table(name)


def remove_redelivered_events(raw: DataFrame, root: str, name: str = UNIQUE_EVENTS) -> DataFrame:
    """Publishes the clean events without re-delivered copies, apart from the table that keeps all copies."""
    spark = raw.sparkSession
    publish(without_redeliveries(raw).drop("source_file_path", "processing_timestamp"), name, root)
    tag_table(
        spark,
        name,
        "Events to count: as the clean events, but an event delivered again by another file is here once",
        {"layer": "silver", "quality": "silver"},
    )
    return spark.read.table(name)


def refresh_sessions(
    clean: DataFrame, root: str, name: str = SESSIONS, first_touch: str = SAME_PASS, tasks: int | None = None
) -> DataFrame:
    """Recomputes and publishes the sessions table; returns the stored table."""
    spark = clean.sparkSession
    publish(summarize_sessions(clean, first_touch, tasks), name, root)
    tag_table(
        spark,
        name,
        "What each visitor did in a session; changes when late events of the session arrive",
        {"layer": "silver", "grain": "one_row_per_session"},
    )
    return spark.read.table(name)


def refresh_cart_features(sessions: DataFrame, root: str, name: str = CART_FEATURES) -> DataFrame:
    """Publishes the model-ready table and tags its target column."""
    spark = sessions.sparkSession
    publish(cart_features(sessions), name, root)
    tag_table(
        spark,
        name,
        "Training table for the abandonment models: sessions that filled a cart, with the outcome as label",
        {"layer": "silver", "grain": "one_row_per_cart_session", "target": LABEL},
    )
    return spark.read.table(name)


def _publish_report(report: DataFrame, root: str, name: str, comment: str) -> DataFrame:
    spark = report.sparkSession
    publish(report, name, root)
    tag_table(spark, name, comment, {"layer": "gold", "quality": "gold"})
    return spark.read.table(name)


def refresh_funnel(sessions: DataFrame, root: str, name: str = FUNNEL) -> DataFrame:
    return _publish_report(funnel(sessions), root, name, "How many sessions view, fill a cart and buy, with the rate of each step")


def refresh_segment_abandonment(clean: DataFrame, root: str, name: str = SEGMENTS) -> DataFrame:
    return _publish_report(
        segment_abandonment(clean), root, name, "Where carted products are taken out again: rates by category, brand and price band"
    )


def refresh_monthly_trend(sessions: DataFrame, root: str, name: str = MONTHLY) -> DataFrame:
    """Publishes the monthly trend; read back in month order."""
    stored = _publish_report(monthly_conversion(sessions), root, name, "Conversion by the month in which sessions began; recent months may still change")
    return ordered_report(stored, "cohort_month")


def refresh_outcome_prices(clean: DataFrame, root: str, name: str = OUTCOME_PRICES) -> DataFrame:
    """Publishes the outcome price report; read back by outcome, then most events first."""
    stored = _publish_report(
        outcome_prices(clean), root, name, "What is bought against what is taken out of carts, with mean prices"
    )
    return ordered_report(stored, "event_type", stored["events"].desc())


def refresh_all(raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Refreshes every stored table from the raw events in dependency order; returns them by name.

    The sessions table is computed once and every session-based table reads
    the stored copy.
    """
    clean = refresh_clean_events(raw, root)
    sessions = refresh_sessions(clean, root, tasks=shuffle_tasks(clean))
    return {
        QUARANTINE: refresh_quarantine(raw, root),
        CLEAN_EVENTS: clean,
        SESSIONS: sessions,
        CART_FEATURES: refresh_cart_features(sessions, root),
        FUNNEL: refresh_funnel(sessions, root),
        SEGMENTS: refresh_segment_abandonment(clean, root),
        MONTHLY: refresh_monthly_trend(sessions, root),
        OUTCOME_PRICES: refresh_outcome_prices(clean, root),
    }
