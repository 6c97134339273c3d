"""Totals that must agree between related queries, on the tables with repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators import cleaning, features, quality, reports


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_every_raw_row_is_clean_or_quarantined(spark, odd):
    raw = jobs.raw_events(spark, odd)
    n = raw.count()
    clean_n = jobs.clean(spark, odd).count()
    assert clean_n + cleaning.rejected_events(raw).count() == n
    counts = jobs.rule_violation_counts(spark, odd).collect()
    assert all(r.failing_rows + r.passing_rows == n for r in counts)
    assert total(jobs.rows_per_file(spark, odd), "clean_rows") == clean_n
    profile = jobs.landing_file_profile(spark, odd)
    assert total(profile, "raw_rows") == n and total(profile, "clean_rows") == clean_n
    assert total(jobs.daily_event_type_counts(spark, odd), "events") == clean_n


def test_session_totals_agree(spark, odd):
    clean_n = jobs.clean(spark, odd).count()
    sessions = jobs.session_table(spark, odd).cache()
    try:
        n_sessions = sessions.count()
        assert total(sessions, "event_count") == clean_n
        assert sessions.filter(
            F.col("event_count") != F.col("view_count") + F.col("cart_count") + F.col("remove_count") + F.col("purchase_count")
        ).count() == 0
        assert sessions.filter(F.col("is_abandoned_cart") != (F.col("has_cart") & ~F.col("has_purchase"))).count() == 0
        overall = reports.funnel(sessions).first()
        by_time = reports.funnel_by_start_time(sessions)
        daily = reports.daily_funnel(sessions)
        for col in ("sessions", "view_sessions", "cart_sessions", "purchase_sessions"):
            assert total(by_time, col) == overall[col] == total(daily, col)
        assert total(reports.monthly_conversion(sessions), "sessions") == n_sessions
        assert total(jobs.user_funnel(spark, odd), "sessions") == n_sessions
        assert total(reports.session_length_profile(sessions), "sessions") == n_sessions
        cart = features.cart_features(sessions)
        n_cart = cart.count()
        assert n_cart == overall["cart_sessions"]
        assert total(reports.abandoned_cart_value_monthly(sessions), "cart_sessions") == n_cart
        leak = {r.label_abandonment: r for r in features.leakage_audit(cart).collect()}
        assert leak[1].revealing_rows == 0 and leak[1].event_count_reveals == 0
        assert sum(r.rows for r in leak.values()) == n_cart
    finally:
        sessions.unpersist()


def test_segment_reports_agree(spark, odd):
    clean = jobs.clean(spark, odd)
    overall = reports.segment_abandonment(clean)
    monthly = reports.segment_abandonment_monthly(clean)
    for col in ("carts", "removals", "purchases"):
        assert total(overall, col) == total(monthly, col) == total(reports.product_abandonment(clean), col)


def test_repeats_and_id_splits(spark, odd):
    raw = jobs.raw_events(spark, odd)
    repeats = quality.repeated_event_counts(raw)
    assert repeats.filter((F.col("copies") < 2) | (F.col("files") > F.col("copies"))).count() == 0
    splits = quality.session_id_text_splits(raw).collect()
    assert all(r.sessions >= 2 and r.id_texts == sorted(r.id_texts) and len(r.id_texts) == r.sessions for r in splits)


def test_late_changes_really_change(spark, odd):
    changes = jobs.late_file_label_changes(spark, odd)
    assert changes.filter(F.col("label_before").eqNullSafe(F.col("label_after"))).count() == 0
    assert changes.filter(F.col("label_after").isNotNull() & (F.col("late_events") == 0)).count() == 0
