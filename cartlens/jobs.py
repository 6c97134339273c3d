"""Runnable jobs over a folder of shop tables.

Every job takes a ``SparkSession`` and the folder holding the shop's Parquet
tables (``shop_events``, ``landing_lines``, ``model_scores``) and returns a
DataFrame.  Jobs that publish tables write them under ``out_root``; by default
that is a ``cartlens`` folder inside the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import baskets, cleaning, evaluation, features, fields, models, quality, reports, sessions, shoppers
from cartlens.plans import activity, late_data, refresh, training
from cartlens.sources import landing
from cartlens.sources.tables import checkpointed, read_raw_events, shared_folder, shuffle_tasks

SHOP_EVENTS = "shop_events"
LANDING_LINES = "landing_lines"
MODEL_SCORES = "model_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def default_root(spark: SparkSession) -> str:
    return shared_folder(spark) + "/cartlens"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, SHOP_EVENTS))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(raw_events(spark, data_dir))


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.summarize_sessions(clean(spark, data_dir), tasks=shuffle_tasks(raw_events(spark, data_dir)))


def cart_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cart_features(session_table(spark, data_dir))


# Field profiles -------------------------------------------------------------


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.event_time_values(raw_events(spark, data_dir))


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.id_values(raw_events(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.price_values(raw_events(spark, data_dir))


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.text_field_values(raw_events(spark, data_dir))


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.session_key_values(raw_events(spark, data_dir))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.category_level_values(raw_events(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.price_band_values(raw_events(spark, data_dir))


def event_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.event_calendar_values(raw_events(spark, data_dir))


# Cleaning and quality -------------------------------------------------------


def rejected_events(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the raw rows breaking any rule to the quarantine table and returns it."""
    return refresh.refresh_quarantine(raw_events(spark, data_dir), out_root or default_root(spark))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rule_violation_counts(raw_events(spark, data_dir))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_per_file(clean(spark, data_dir))


def landing_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_file_profile(raw_events(spark, data_dir))


def repeated_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_event_counts(raw_events(spark, data_dir))


def session_id_text_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_id_text_splits(raw_events(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str, factor: float = 50.0) -> DataFrame:
    return quality.heavy_users(session_table(spark, data_dir), factor)


def daily_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_event_type_counts(clean(spark, data_dir))


# Sessions -------------------------------------------------------------------


def session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_spans(clean(spark, data_dir))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_event_count_table(clean(spark, data_dir))


def session_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_diversity_table(clean(spark, data_dir))


def session_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_price_table(clean(spark, data_dir))


def session_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_value_table(clean(spark, data_dir))


def session_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_flag_table(clean(spark, data_dir))


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_first_touch_table(clean(spark, data_dir))


def session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_calendar_table(clean(spark, data_dir))


def session_timeline(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    return sessions.session_timeline(clean(spark, data_dir), bucket_seconds)


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.user_funnel(session_table(spark, data_dir))


def refresh_sessions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Recomputes the sessions table from all clean events and publishes it."""
    tasks = shuffle_tasks(raw_events(spark, data_dir))
    return refresh.refresh_sessions(clean(spark, data_dir), out_root or default_root(spark), tasks=tasks)


# Reports --------------------------------------------------------------------


def refresh_funnel(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes sessions, then the funnel computed from the stored sessions."""
    root = out_root or default_root(spark)
    stored = refresh_sessions(spark, data_dir, root)
    return refresh.refresh_funnel(stored, root)


def refresh_segment_abandonment(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return refresh.refresh_segment_abandonment(clean(spark, data_dir), out_root or default_root(spark))


def refresh_monthly_trend(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or default_root(spark)
    stored = refresh_sessions(spark, data_dir, root)
    return refresh.refresh_monthly_trend(stored, root)


def refresh_outcome_prices(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return refresh.refresh_outcome_prices(clean(spark, data_dir), out_root or default_root(spark))


def refresh_cart_features(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or default_root(spark)
    stored = refresh_sessions(spark, data_dir, root)
    return refresh.refresh_cart_features(stored, root)


def top_abandoned_segments(spark: SparkSession, data_dir: str, min_carts: int = 1000, k: int = 15) -> DataFrame:
    return reports.top_abandoned_segments(reports.segment_abandonment(clean(spark, data_dir)), min_carts, k)


def funnel_by_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_start_time(session_table(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_funnel(session_table(spark, data_dir))


def segment_abandonment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_abandonment_monthly(clean(spark, data_dir))


def abandoned_cart_value_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.abandoned_cart_value_monthly(session_table(spark, data_dir))


def product_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_abandonment(clean(spark, data_dir))


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_effect(clean(spark, data_dir))


def session_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_length_profile(session_table(spark, data_dir))


# Feature table read-outs ----------------------------------------------------


def cohort_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cohort_label_rate(cart_feature_table(spark, data_dir)).orderBy("cohort_month")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_balance(cart_feature_table(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.leakage_audit(cart_feature_table(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_features(cart_feature_table(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.class_weight_table(cart_feature_table(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    rows = cart_feature_table(spark, data_dir)
    return rows.select("session_id", features.split_column("session_id", train, seed).alias("split"))


# Evaluation of stored model scores ------------------------------------------


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, MODEL_SCORES))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.ranking_metrics(model_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(model_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(model_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(model_scores(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_metrics(model_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compare_models(model_scores(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_model(evaluation.compare_models(model_scores(spark, data_dir)))


def log_training_runs(spark: SparkSession, data_dir: str, runs_path: str | None = None) -> DataFrame:
    """Appends one run record per scored model to the runs table and returns them."""
    comparison = checkpointed(evaluation.compare_models(model_scores(spark, data_dir)))
    return training.log_runs(comparison, runs_path or default_root(spark) + "/training_runs")


# Feature encoding and models ------------------------------------------------


def _all_rows_prep(spark: SparkSession, data_dir: str):
    rows = checkpointed(models.model_rows(cart_feature_table(spark, data_dir)))
    return models.preprocessing().fit(rows), rows


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.category_indexes(cart_feature_table(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    prep, rows = _all_rows_prep(spark, data_dir)
    return models.one_hot_slots(prep, rows)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    prep, rows = _all_rows_prep(spark, data_dir)
    return models.feature_arrays(prep, rows)


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    prep, _ = _all_rows_prep(spark, data_dir)
    return models.feature_slots(spark, prep)


def _trained(spark: SparkSession, data_dir: str, which=(models.LOGISTIC, models.FOREST)) -> models.TrainedModels:
    return models.train_on_split(cart_feature_table(spark, data_dir), which=which)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = _trained(spark, data_dir, (models.LOGISTIC,))
    return models.score(trained.logistic, trained.test)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = _trained(spark, data_dir, (models.FOREST,))
    return models.score(trained.forest, trained.test)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_importances(spark, _trained(spark, data_dir, (models.FOREST,)))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.logistic_coefficients(spark, _trained(spark, data_dir, (models.LOGISTIC,)))


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return models.top_features(feature_importances(spark, data_dir), k)


def high_risk_sessions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return training.high_risk_sessions(cart_feature_table(spark, data_dir), threshold)


def train_abandonment_models(spark: SparkSession, data_dir: str, runs_path: str | None = None) -> DataFrame:
    features_table = cart_feature_table(spark, data_dir)
    return training.train_abandonment_models(features_table, runs_path or default_root(spark) + "/training_runs")


def temporal_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.temporal_split_evaluation(cart_feature_table(spark, data_dir))


# Landing file checks --------------------------------------------------------


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, LANDING_LINES))


def validate_landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.validate_landing_headers(landing_lines(spark, data_dir))


def malformed_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.malformed_landing_lines(landing_lines(spark, data_dir))


# Late data ------------------------------------------------------------------


def late_file_label_changes(spark: SparkSession, data_dir: str, cutoff: str = late_data.DEFAULT_CUTOFF) -> DataFrame:
    return late_data.late_file_label_changes(raw_events(spark, data_dir), cutoff)


# Carts and baskets ----------------------------------------------------------


def products_carted_together(spark: SparkSession, data_dir: str, min_sessions: int = 2) -> DataFrame:
    return baskets.products_carted_together(clean(spark, data_dir), min_sessions)


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.time_to_purchase(clean(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.open_carts(clean(spark, data_dir))


def active_shoppers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes the daily summaries, then counts shoppers over the usual ranges from them."""
    summaries = activity.refresh_daily_summaries(clean(spark, data_dir), out_root or default_root(spark))
    return activity.active_shoppers(summaries, activity.ranges_ending_daily(summaries))


# After the session ----------------------------------------------------------


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.user_retention(clean(spark, data_dir))


def recovered_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.recovered_carts(clean(spark, data_dir))


def features_at_first_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_at_first_cart(checkpointed(clean(spark, data_dir)), shuffle_tasks(raw_events(spark, data_dir)))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.input_drift(checkpointed(cart_feature_table(spark, data_dir)))


def remove_redelivered_events(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return refresh.remove_redelivered_events(raw_events(spark, data_dir), out_root or default_root(spark))


def train_early_warning_models(spark: SparkSession, data_dir: str, runs_path: str | None = None) -> DataFrame:
    first_cart = features_at_first_cart(spark, data_dir)
    return training.train_early_warning_models(first_cart, runs_path or default_root(spark) + "/early_warning_runs")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = models.calibrate_scores(model_scores(spark, data_dir))
    return scored.select("score_id", "model", "session_id", "label", "probability", "calibrated")
