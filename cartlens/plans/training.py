"""Training runs: fit both classifiers, evaluate on hold-out rows, record and compare them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators import evaluation, models
from cartlens.operators.features import with_class_weights
from cartlens.schemas import FOREST, LABEL, LOGISTIC
from cartlens.sources.tables import checkpointed

METRICS = ("auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1")
RUN_COLUMNS = ("run_id", "run_name", "model", "params", *METRICS, "logged_at")


def _params_map(model: Column) -> Column:
    def literal_map(params: dict[str, str]) -> Column:
        return F.create_map(*[F.lit(x) for kv in params.items() for x in kv])

    return (
        F.when(model == LOGISTIC, literal_map(models.LOGISTIC_PARAMS))
        .when(model == FOREST, literal_map(models.FOREST_PARAMS))
        .otherwise(F.create_map().cast("map<string,string>"))
    )


def _run_name(model: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, run in models.RUN_NAMES.items():
        out = F.when(model == name, F.lit(run)).otherwise(out)
    return out


def log_runs(comparison: DataFrame, runs_path: str) -> DataFrame:
    """Appends one run record per model row of ``comparison`` to the runs table at ``runs_path``.

    Returns exactly the records this call wrote (read back by a batch tag),
    since run ids are generated when the records are written.
    """
    batch = uuid.uuid4().hex
    records = comparison.select(
        F.expr("uuid()").alias("run_id"),
        _run_name(F.col("model")).alias("run_name"),
        "model",
        _params_map(F.col("model")).alias("params"),
        "auc_roc",
        "auc_pr",
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.current_timestamp().alias("logged_at"),
        F.lit(batch).alias("log_batch"),
    )
    records.write.mode("append").partitionBy("log_batch").parquet(runs_path)
    stored = comparison.sparkSession.read.parquet(runs_path)
    return stored.filter(F.col("log_batch") == batch).select(*RUN_COLUMNS)


def evaluate(trained: models.TrainedModels) -> DataFrame:
    """Six hold-out metrics per model; the scores are stored, as ranking and class metrics both read them."""
    scored = checkpointed(models.scored_rows(trained.by_name(), trained.test))
    return evaluation.compare_models(scored)


def _logged_and_ranked(trained: models.TrainedModels, runs_path: str | None) -> DataFrame:
    # Materialise the small comparison once: logging and ranking both read it.
    comparison = checkpointed(evaluate(trained))
    if runs_path:
        log_runs(comparison, runs_path)
    return evaluation.flag_best(comparison).select("model", *METRICS, "is_best")


def train_abandonment_models(features: DataFrame, runs_path: str | None = None) -> DataFrame:
    """Fits both classifiers on the 80% split, evaluates on the 20% hold-out, logs and ranks them."""
    return _logged_and_ranked(models.train_on_split(features), runs_path)


def train_early_warning_models(first_cart: DataFrame, runs_path: str | None = None) -> DataFrame:
    """The same training on what is known at a session's first cart event, with the sizes of the split.

    Its metrics tell how well an offer made while the shopper is still there can be aimed.
    """
    trained = models.train_on_split(first_cart)
    train_rows, test_rows = trained.train.count(), trained.test.count()
    sizes = {"sessions": train_rows + test_rows, "train_rows": train_rows, "test_rows": test_rows}
    return _logged_and_ranked(trained, runs_path).select(
        "model", *[F.lit(n).cast("bigint").alias(name) for name, n in sizes.items()], *METRICS, "is_best"
    )


def temporal_split_evaluation(features: DataFrame) -> DataFrame:
    """Trains on all cohort months but the latest and evaluates on the latest."""
    rows = checkpointed(models.model_rows(features, extra=("cohort_month",)))
    latest = rows.agg(F.max("cohort_month")).first()[0]
    if latest is None:
        raise ValueError("no cart sessions to evaluate")
    train = rows.filter(F.col("cohort_month") < latest).drop("cohort_month")
    test = rows.filter(F.col("cohort_month") == latest).drop("cohort_month")
    # Two scalars; the split sizes are reported with the metrics.
    sizes = rows.agg(
        F.count_if(F.col("cohort_month") < latest).alias("train_rows"),
        F.count_if(F.col("cohort_month") == latest).alias("test_rows"),
    ).first()
    trained = models.fit_models(train, test)
    metrics = evaluate(trained)
    return metrics.select(
        "model",
        F.lit(latest).alias("test_month"),
        F.lit(sizes["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("bigint").alias("test_rows"),
        "auc_roc",
        "auc_pr",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def high_risk_sessions(features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scores every cart session with the forest trained on the split; keeps probability >= threshold."""
    features = checkpointed(features)
    trained = models.train_on_split(features, which=(FOREST,))
    rows = features.select(
        "session_id",
        F.col(LABEL).cast("int").alias(LABEL),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in models.NUMERIC_INPUTS],
        *models.CATEGORICAL_INPUTS,
        "user_id",
        "session_start",
        F.col("cart_value_events").cast("double").alias("_cart_value"),
    )
    scored = models.score(trained.forest, rows, keep=("session_id", "user_id", "session_start", "_cart_value"))
    return scored.filter(F.col("probability") >= threshold).select(
        "session_id", "user_id", "session_start", F.col("_cart_value").alias("cart_value_events"), "probability"
    )


def class_weight_table(features: DataFrame) -> DataFrame:
    """The weight of each session; the labels are stored first, as counting and weighting both read them."""
    return with_class_weights(checkpointed(features.select("session_id", LABEL))).select("session_id", LABEL, "weight")


__all__: Sequence[str] = (
    "class_weight_table",
    "evaluate",
    "high_risk_sessions",
    "log_runs",
    "temporal_split_evaluation",
    "train_abandonment_models",
    "train_early_warning_models",
)
