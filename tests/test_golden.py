"""End-to-end checks on a small hand-worked shop: two files, the second one late."""

from decimal import Decimal

from pyspark.sql import functions as F

from cartlens.operators import cleaning, features, quality, reports, sessions
from cartlens.plans.late_data import late_file_label_changes
from tests.helpers import golden_raw


def by_token(df):
    return {r["token"]: r for r in df.collect()}


def test_rules_and_quarantine(spark):
    raw = golden_raw(spark, with_late=False)
    counts = {r["rule"]: r["failing_rows"] for r in cleaning.rule_violation_counts(raw).collect()}
    assert counts == {"valid_time": 1, "valid_event_type": 2, "valid_product": 1, "valid_user": 1,
                      "session_present": 1, "valid_price": 2}
    clean = cleaning.clean_events(raw)
    rejected = cleaning.rejected_events(raw)
    assert clean.count() == 8 and rejected.count() == 7
    last = rejected.filter(F.col("price") == "-1").first()
    assert last["failed_rules"] == ["valid_event_type", "valid_price"]


def test_sessions_after_both_files(spark):
    clean = cleaning.clean_events(golden_raw(spark))
    s = sessions.summarize_sessions(clean).join(
        clean.select("session_id", F.col("user_session").alias("token")).distinct(), "session_id"
    )
    rows = by_token(s)
    assert set(rows) == {"s1", "s2", "s3", "s4"}
    s1, s2, s3, s4 = rows["s1"], rows["s2"], rows["s3"], rows["s4"]
    assert (s1.duration_seconds, s2.duration_seconds, s3.duration_seconds, s4.duration_seconds) == (300, 120, 600, 0)
    assert (s3.view_count, s3.cart_count, s3.remove_count, s3.purchase_count, s3.event_count) == (1, 2, 1, 0, 4)
    assert (s2.distinct_products, s2.distinct_categories, s2.distinct_brands) == (1, 0, 1)
    assert (s3.distinct_products, s3.distinct_categories, s3.distinct_brands) == (2, 2, 1)
    assert s3.avg_event_price == Decimal("87.500000") and s3.max_event_price == Decimal("100.00")
    assert s3.cart_value_events == Decimal("200.00") and s3.purchase_value == Decimal("0.00")
    assert (s1.first_category, s1.first_price_range) == ("home", "01_bajo_<10")
    assert (s2.first_category, s2.first_price_range) == ("unknown", "02_medio_10_49.99")
    assert s3.first_category == "toys" or s3.first_category == "audio"
    assert (s1.start_hour, s1.is_weekend, s1.cohort_month) == (10, True, "2024-01")
    assert (s2.start_hour, s2.is_weekend, s2.cohort_month) == (23, False, "2024-01")
    assert [r.is_abandoned_cart for r in (s1, s2, s3)] == [False, False, True]
    assert not s4.has_cart and s4.has_purchase


def test_late_file_flips_label_and_funnel(spark):
    early = sessions.summarize_sessions(cleaning.clean_events(golden_raw(spark, with_late=False)))
    late = sessions.summarize_sessions(cleaning.clean_events(golden_raw(spark)))
    f_early = reports.funnel(early).first()
    f_late = reports.funnel(late).first()
    assert tuple(f_early)[:4] == (4, 2, 3, 2) and tuple(f_early)[4:] == (1.5, 0.6667, 1.0)
    assert tuple(f_late)[:4] == (4, 2, 3, 3) and tuple(f_late)[4:] == (1.5, 1.0, 1.5)
    labels = {r.session_id: r.label_abandonment for r in features.cart_features(late).collect()}
    assert sorted(labels.values()) == [0, 0, 1]


def test_reports(spark):
    clean = cleaning.clean_events(golden_raw(spark))
    seg = {(r[0], r[1], r[2][:2]): tuple(r[3:]) for r in reports.segment_abandonment(clean).collect()}
    assert seg == {
        ("home", "acme", "01"): (1, 0, 1, 0.0, 1.0),
        ("unknown", "unknown", "02"): (1, 0, 1, 0.0, 1.0),
        ("toys", "bolt", "03"): (0, 0, 1, None, None),
        ("audio", "bolt", "04"): (2, 1, 0, 0.5, 0.0),
    }
    s = sessions.summarize_sessions(clean)
    trend = [tuple(r) for r in reports.monthly_conversion(s).orderBy("cohort_month").collect()]
    assert trend == [("2024-01", 2, 1, 2, 2.0), ("2024-02", 2, 1, 1, 1.0)]
    prices = {(r[0], r[1]): (r[3], r[4]) for r in reports.outcome_prices(clean).collect()}
    assert prices == {
        ("purchase", "home"): (1, Decimal("9.99")),
        ("purchase", "unknown"): (1, Decimal("10.00")),
        ("purchase", "toys"): (1, Decimal("50.00")),
        ("remove_from_cart", "audio"): (1, Decimal("100.00")),
    }
    weights = features.with_class_weights(features.cart_features(s))
    assert sorted({(r.label_abandonment, r.weight) for r in weights.collect()}) == [(0, 0.75), (1, 1.5)]


def test_quality_readouts(spark):
    raw = golden_raw(spark)
    per_file = {r.source_file: r.clean_rows for r in quality.rows_per_file(cleaning.clean_events(raw)).collect()}
    assert per_file == {"a.csv": 8, "b.csv": 2}
    repeats = quality.repeated_event_counts(raw).collect()
    assert len(repeats) == 1 and repeats[0].copies == 2 and repeats[0].files == 1
    profile = {r.source_file: r for r in quality.landing_file_profile(raw).collect()}
    assert profile["a.csv"].raw_rows == 15 and profile["a.csv"].rejected_rows == 7
    assert profile["b.csv"].days_behind == 9


def test_late_file_label_changes(spark):
    changes = late_file_label_changes(golden_raw(spark), "2024-02-08 00:00:00").collect()
    got = sorted((r.label_before, r.label_after, r.late_events) for r in changes)
    # s2 bought late; s3 only got a late removal, so its label stays.
    assert got == [(1, 0, 1)]


def test_heavy_users(spark):
    from tests.helpers import RAW_SCHEMA

    # Made-up shop: one account sends far more events than the others.
    rows = [("2024-05-01 10:00:%02d UTC" % (i % 60), "view", "1", "1", "a", "b", "5", "1", "t1", "f.csv", None) for i in range(120)]
    rows += [("2024-05-01 11:00:00 UTC", "view", "2", "1", "a", "b", "5", str(u), "t", "f.csv", None) for u in range(2, 12)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    heavy = quality.heavy_users(sessions.summarize_sessions(cleaning.clean_events(df)), factor=50).collect()
    assert [(r.user_id, r.events) for r in heavy] == [(1, 120)]
    assert abs(heavy[0].event_share - 120 / 130) < 1e-12


def test_top_abandoned_segments_order(spark):
    segments = reports.segment_abandonment(cleaning.clean_events(golden_raw(spark)))
    top = [tuple(r) for r in reports.top_abandoned_segments(segments, min_carts=0, k=2).collect()]
    assert top == [("audio", 0.5, 0.0, 2), ("home", 0.0, 1.0, 1)]
    assert reports.top_abandoned_segments(segments, min_carts=1).count() == 1
