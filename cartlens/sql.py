"""DuckDB reference SQL of the queries whose result SQL can state exactly.

Each statement reads the shop tables registered as views under their own
names (``shop_events``, ``landing_lines``, ``model_scores``).  The statements
live beside the code of the queries they describe; tests compare each query
with its statement.  Queries whose result is open (first touch among tied
events, trained models, run ids, file paths) have none.
"""

from __future__ import annotations

from cartlens.operators import baskets_sql, cleaning_sql, evaluation_sql, features_sql, fields_sql, quality_sql, reports_sql, sessions_sql, shoppers_sql
from cartlens.plans import late_data_sql
from cartlens.sources import landing_sql


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return {
        "rejected_events": cleaning_sql.REJECTED_EVENTS_SQL,
        "rule_violation_counts": cleaning_sql.RULE_VIOLATION_COUNTS_SQL,
        "parse_event_time": fields_sql.EVENT_TIME_VALUES_SQL,
        "parse_ids": fields_sql.ID_VALUES_SQL,
        "parse_price": fields_sql.PRICE_VALUES_SQL,
        "price_bands": fields_sql.PRICE_BAND_VALUES_SQL,
        "normalize_text_fields": fields_sql.TEXT_FIELD_VALUES_SQL,
        "session_keys": fields_sql.SESSION_KEY_VALUES_SQL,
        "category_levels": fields_sql.CATEGORY_LEVEL_VALUES_SQL,
        "event_calendar_parts": fields_sql.EVENT_CALENDAR_VALUES_SQL,
        "session_spans": sessions_sql.SESSION_SPANS_SQL,
        "session_event_counts": sessions_sql.SESSION_EVENT_COUNTS_SQL,
        "session_diversity": sessions_sql.SESSION_DIVERSITY_SQL,
        "session_price_stats": sessions_sql.SESSION_PRICE_STATS_SQL,
        "session_values": sessions_sql.SESSION_VALUES_SQL,
        "session_funnel_flags": sessions_sql.SESSION_FUNNEL_FLAGS_SQL,
        "session_calendar": sessions_sql.SESSION_CALENDAR_SQL,
        "user_funnel": sessions_sql.USER_FUNNEL_SQL,
        "user_retention": shoppers_sql.USER_RETENTION_SQL,
        "recovered_carts": shoppers_sql.RECOVERED_CARTS_SQL,
        "products_carted_together": baskets_sql.PRODUCTS_CARTED_TOGETHER_SQL,
        "open_carts": baskets_sql.OPEN_CARTS_SQL,
        "time_to_purchase": baskets_sql.TIME_TO_PURCHASE_SQL,
        "refresh_funnel": reports_sql.FUNNEL_SQL,
        "funnel_by_start_time": reports_sql.FUNNEL_BY_START_TIME_SQL,
        "daily_funnel": reports_sql.DAILY_FUNNEL_SQL,
        "refresh_monthly_trend": reports_sql.MONTHLY_CONVERSION_SQL,
        "refresh_segment_abandonment": reports_sql.SEGMENT_ABANDONMENT_SQL,
        "segment_abandonment_monthly": reports_sql.SEGMENT_ABANDONMENT_MONTHLY_SQL,
        "refresh_outcome_prices": reports_sql.OUTCOME_PRICES_SQL,
        "abandoned_cart_value_monthly": reports_sql.ABANDONED_CART_VALUE_MONTHLY_SQL,
        "product_abandonment": reports_sql.PRODUCT_ABANDONMENT_SQL,
        "top_abandoned_segments": reports_sql.TOP_ABANDONED_SEGMENTS_SQL,
        "discount_effect": reports_sql.DISCOUNT_EFFECT_SQL,
        "session_length_profile": reports_sql.SESSION_LENGTH_PROFILE_SQL,
        "rows_per_file": quality_sql.ROWS_PER_FILE_SQL,
        "landing_file_profile": quality_sql.LANDING_FILE_PROFILE_SQL,
        "repeated_event_counts": quality_sql.REPEATED_EVENT_COUNTS_SQL,
        "session_id_text_splits": quality_sql.SESSION_ID_TEXT_SPLITS_SQL,
        "daily_event_type_counts": quality_sql.DAILY_EVENT_TYPE_COUNTS_SQL,
        "class_balance": features_sql.CLASS_BALANCE_SQL,
        "cohort_label_rate": features_sql.COHORT_LABEL_RATE_SQL,
        "leakage_audit": features_sql.LEAKAGE_AUDIT_SQL,
        "class_weights": features_sql.CLASS_WEIGHTS_SQL,
        "confusion_matrix": evaluation_sql.CONFUSION_MATRIX_SQL,
        "classification_metrics": evaluation_sql.CLASSIFICATION_METRICS_SQL,
        "ranking_metrics": evaluation_sql.RANKING_METRICS_SQL,
        "compare_models": evaluation_sql.COMPARE_MODELS_SQL,
        "best_model": evaluation_sql.BEST_MODEL_SQL,
        "roc_curve": evaluation_sql.ROC_CURVE_SQL,
        "threshold_metrics": evaluation_sql.THRESHOLD_METRICS_SQL,
        "validate_landing_headers": landing_sql.VALIDATE_LANDING_HEADERS_SQL,
        "malformed_landing_lines": landing_sql.MALFORMED_LANDING_LINES_SQL,
        "late_file_label_changes": late_data_sql.LATE_FILE_LABEL_CHANGES_SQL,
    }
