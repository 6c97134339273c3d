from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators import sessions
from cartlens.plans import training
from tests.test_models import planted


@pytest.fixture(scope="module")
def feature_rows(spark):
    """Made-up cart sessions with the carried columns of the feature table."""
    base = planted(spark, n=800, seed=5)
    month = F.when(F.pmod(F.xxhash64("session_id"), F.lit(4)) == 0, "2025-02").otherwise("2025-01")
    return base.select(
        "*",
        month.alias("cohort_month"),
        F.abs(F.xxhash64("session_id") % 50).alias("user_id"),
        F.lit(datetime(2025, 1, 5, 12, 0)).cast("timestamp").alias("session_start"),
    )


def test_training_run_flags_one_best_and_logs(spark, feature_rows, workdir):
    out = training.train_abandonment_models(feature_rows, f"{workdir}/runs").collect()
    assert sorted(r.model for r in out) == ["Logistic Regression", "Random Forest"]
    assert sum(r.is_best for r in out) == 1
    for r in out:
        assert all(0.0 <= getattr(r, m) <= 1.0 for m in ("auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1"))
        assert r.auc_roc > 0.5
    best = max(out, key=lambda r: (r.auc_roc, r.model == "Logistic Regression"))
    assert best.is_best
    runs = spark.read.parquet(f"{workdir}/runs").collect()
    assert len(runs) == 2 and {r.run_name for r in runs} == {"logistic_regression_abandono", "random_forest_abandono"}


def test_log_runs_appends_new_ids(spark, workdir):
    comparison = spark.createDataFrame(
        [("Logistic Regression", 0.7, 0.8, 0.6, 0.9, 0.5, 0.64), ("Random Forest", 0.8, 0.9, 0.7, 0.95, 0.6, 0.73)],
        "model string, auc_roc double, auc_pr double, accuracy double, precision double, recall double, f1 double",
    )
    first = training.log_runs(comparison, f"{workdir}/runs").collect()
    second = training.log_runs(comparison, f"{workdir}/runs").collect()
    assert len(first) == len(second) == 2
    assert not {r.run_id for r in first} & {r.run_id for r in second}
    assert spark.read.parquet(f"{workdir}/runs").count() == 4
    params = {r.model: r.params for r in first}
    assert params["Random Forest"] == {"modelo": "RandomForestClassifier", "numTrees": "100", "maxDepth": "8", "seed": "42", "weightCol": "weight"}
    assert params["Logistic Regression"] == {"modelo": "LogisticRegression", "maxIter": "50", "weightCol": "weight"}


def test_temporal_split_trains_on_earlier_months(spark, feature_rows):
    out = training.temporal_split_evaluation(feature_rows).collect()
    months = feature_rows.groupBy("cohort_month").count().collect()
    sizes = {r.cohort_month: r["count"] for r in months}
    assert {r.test_month for r in out} == {"2025-02"}
    assert all(r.test_rows == sizes["2025-02"] and r.train_rows == sizes["2025-01"] for r in out)


def test_high_risk_list_shrinks_as_threshold_rises(spark, feature_rows):
    low = {r.session_id for r in training.high_risk_sessions(feature_rows, 0.3).collect()}
    high = {r.session_id for r in training.high_risk_sessions(feature_rows, 0.7).collect()}
    assert high <= low and len(low) > len(high) > 0


def test_first_touch_table_against_brute_force(spark, data_root):
    clean = jobs.clean(spark, f"{data_root}/sf0.01")
    got = {r.session_id: r for r in sessions.session_first_touch_table(clean).collect()}
    pdf = clean.select("session_id", "event_ts", "category_level_1", "price_band").toPandas()
    firsts = pdf[pdf.event_ts == pdf.groupby("session_id").event_ts.transform("min")]
    for sid, group in firsts.groupby("session_id"):
        row = got[sid]
        assert pd.Timestamp(row.first_event_ts) == group.event_ts.iloc[0]
        assert row.tied_events == len(group)
        assert (row.first_category, row.first_price_range) in set(zip(group.category_level_1, group.price_band))
    assert len(got) == pdf.session_id.nunique()
