"""Model-ready cart-session features, class balance, weights and the split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.sessions import summarize_sessions
from cartlens.schemas import CATEGORICAL_INPUTS, LABEL, LEAKING_COLUMNS, NUMERIC_INPUTS


def cart_features(sessions: DataFrame) -> DataFrame:
    """One row per session with a cart; label 1 when the cart was abandoned.

    Purchase count, purchase value and the stage flags stay out: they define
    the label.
    """
    return sessions.filter(F.col("has_cart")).select(
        "session_id",
        "user_id",
        "session_start",
        "cohort_month",
        F.col("is_abandoned_cart").cast("int").alias(LABEL),
        "duration_seconds",
        "event_count",
        "view_count",
        "cart_count",
        "remove_count",
        "distinct_products",
        "distinct_categories",
        "distinct_brands",
        F.col("avg_event_price").cast("double").alias("avg_event_price"),
        F.col("max_event_price").cast("double").alias("max_event_price"),
        F.col("cart_value_events").cast("double").alias("cart_value_events"),
        "start_hour",
        F.col("is_weekend").cast("int").alias("is_weekend"),
        "first_category",
        "first_price_range",
    )


def features_at_first_cart(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Model inputs of each cart session as known at its first cart event; the label still looks at the whole session.

    Sessions that bought something before their first cart event are left out,
    and purchases at that very instant don't count as known.  ``tasks`` is that of
    ``summarize_sessions``.
    """
    purchase = F.col("event_type") == "purchase"
    carts = events.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == "cart", F.col("event_ts"))).alias("cart_ts"),
        F.min(F.when(purchase, F.col("event_ts"))).alias("purchase_ts"),
    )
    carts = carts.filter(F.col("cart_ts").isNotNull() & (F.col("purchase_ts").isNull() | (F.col("purchase_ts") >= F.col("cart_ts"))))
    known = events.join(carts, "session_id").filter((F.col("event_ts") <= F.col("cart_ts")) & ~purchase)
    inputs = cart_features(summarize_sessions(known.select(*events.columns), tasks=tasks)).drop(LABEL, "event_count")
    labelled = inputs.join(carts, "session_id").withColumn(LABEL, F.col("purchase_ts").isNull().cast("int"))
    first = ["session_id", "user_id", "session_start", "cart_ts", "cohort_month", LABEL]
    return labelled.select(*first, *[c for c in inputs.columns if c not in first])


def class_balance(features: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label, all rows, and each label's share."""
    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The window holds one row per label value.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, "rows", total.alias("total_rows"), (F.col("rows") / total).alias("share"))


def cohort_label_rate(features: DataFrame) -> DataFrame:
    """Cart sessions and mean label per cohort month."""
    return features.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.avg(F.col(LABEL).cast("double")).alias("label_rate")
    )


def leakage_audit(features: DataFrame) -> DataFrame:
    """Rows per label whose inputs prove a purchase.

    More distinct products than view, cart and removal events together needs a
    purchase event; so does an event count above those three counts.
    """
    non_purchase = F.col("view_count") + F.col("cart_count") + F.col("remove_count")
    return features.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("distinct_products") > non_purchase).alias("revealing_rows"),
        F.count_if(F.col("event_count") > non_purchase).alias("event_count_reveals"),
    )


def fill_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS, value: float = 0.0) -> DataFrame:
    """Replaces NULLs in numeric input columns with ``value``."""
    return df.na.fill(value, subset=list(cols))


def select_features(
    features: DataFrame,
    numeric: Sequence[str] = NUMERIC_INPUTS,
    categorical: Sequence[str] = CATEGORICAL_INPUTS,
    label: str = LABEL,
    keys: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Model inputs as doubles (NULL becomes 0) plus categorical inputs and the label.

    Refuses any input that gives the label away.
    """
    leaking = sorted(set(numeric).union(categorical).intersection(LEAKING_COLUMNS) | ({label} & set(numeric)))
    if leaking:
        raise ValueError(f"inputs reveal the label and are refused: {leaking}")
    doubles = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]
    return features.select(*keys, F.col(label).cast("int").alias(label), *doubles, *categorical)


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Row count per label value; at most two rows reach the driver."""
    rows = df.groupBy(label).count().collect()
    return {int(r[label]): int(r["count"]) for r in rows if r[label] is not None}


def with_class_weights(
    df: DataFrame, label: str = LABEL, weight: str = "weight", counts: dict[int, int] | None = None
) -> DataFrame:
    """Adds ``weight = n / (2 * n_c)`` for each row's label c.

    ``counts`` (rows per label) is taken from ``df`` unless given.  Fails with a
    clear error when a label is missing instead of dividing by zero.
    """
    counts = class_counts(df, label) if counts is None else counts
    if set(counts) != {0, 1}:
        raise ValueError(f"class weights need rows of both labels 0 and 1, got counts {counts}")
    n = counts[0] + counts[1]
    w0, w1 = n / (2.0 * counts[0]), n / (2.0 * counts[1])
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


def split_column(key: str = "session_id", train: float = 0.8, seed: int = 42) -> F.Column:
    """'train' or 'test' from a seeded hash of the key.

    The assignment depends only on the key and the seed, never on partitioning
    or row order, so it repeats on every run.
    """
    if not 0.0 < train < 1.0:
        raise ValueError("train fraction must be between 0 and 1")
    bits = 1 << 52
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(bits)) / float(bits)
    return F.when(unit < train, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str = "session_id", train: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded, unstratified split into training and hold-out rows."""
    tagged = df.withColumn("_split", split_column(key, train, seed))
    return (
        tagged.filter(F.col("_split") == "train").drop("_split"),
        tagged.filter(F.col("_split") == "test").drop("_split"),
    )
