"""Conversion and abandonment reports over sessions and clean events.

Every report is one ``groupBy`` (or a global aggregate) of ``count_if`` /
``sum`` measures, so partial aggregation collapses each input partition to one
row per group before the shuffle; the shuffled volume is bounded by the number
of groups, not by the input size, and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import month_label, rounded_rate, utc_date
from cartlens.schemas import EVENT_TYPES


def _funnel_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_view").alias("view_sessions"),
        F.count_if("has_cart").alias("cart_sessions"),
        F.count_if("has_purchase").alias("purchase_sessions"),
    ]


def _funnel_rates() -> list[Column]:
    v, c, p = F.col("view_sessions"), F.col("cart_sessions"), F.col("purchase_sessions")
    return [
        rounded_rate(c, v).alias("view_to_cart_rate"),
        rounded_rate(p, c).alias("cart_to_purchase_rate"),
        rounded_rate(p, v).alias("conversion_rate"),
    ]


def funnel(sessions: DataFrame, by: tuple[str | Column, ...] = ()) -> DataFrame:
    """Sessions reaching each stage and the three stage rates, overall or per group.

    Stages are not nested and event order is ignored, so rates may exceed 1.
    """
    grouped = sessions.groupBy(*by).agg(*_funnel_measures()) if by else sessions.agg(*_funnel_measures())
    keys = [c for c in grouped.columns if c not in ("sessions", "view_sessions", "cart_sessions", "purchase_sessions")]
    return grouped.select(*keys, "sessions", "view_sessions", "cart_sessions", "purchase_sessions", *_funnel_rates())


def funnel_by_start_time(sessions: DataFrame) -> DataFrame:
    """Funnel per weekend flag and UTC start hour."""
    return funnel(sessions, by=("is_weekend", "start_hour"))


def daily_funnel(sessions: DataFrame) -> DataFrame:
    """Funnel per UTC date of session start, with abandoned sessions."""
    grouped = sessions.groupBy(utc_date(F.col("session_start")).alias("session_date")).agg(
        *_funnel_measures(), F.count_if("is_abandoned_cart").alias("abandoned_sessions")
    )
    return grouped.select(
        "session_date",
        "sessions",
        "view_sessions",
        "cart_sessions",
        "purchase_sessions",
        "abandoned_sessions",
        *_funnel_rates(),
    )


def monthly_conversion(sessions: DataFrame) -> DataFrame:
    """Per cohort month: sessions, with a view, with a purchase, and purchase/view."""
    grouped = sessions.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_view").alias("view_sessions"),
        F.count_if("has_purchase").alias("purchase_sessions"),
    )
    return grouped.select(
        "cohort_month",
        "sessions",
        "view_sessions",
        "purchase_sessions",
        rounded_rate(F.col("purchase_sessions"), F.col("view_sessions")).alias("conversion_rate"),
    )


def _segment_measures() -> list[Column]:
    return [
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == "remove_from_cart").alias("removals"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    ]


def _segment_rates() -> list[Column]:
    return [
        rounded_rate(F.col("removals"), F.col("carts")).alias("removal_rate"),
        rounded_rate(F.col("purchases"), F.col("carts")).alias("purchase_rate"),
    ]


SEGMENT_KEYS = ("category_level_1", "brand", "price_band")


def segment_abandonment(events: DataFrame, by: tuple[str, ...] = SEGMENT_KEYS) -> DataFrame:
    """Cart, removal and purchase event counts and rates per segment.

    Counted per event (repeats each time); a segment with only views appears
    with zero counts and NULL rates.
    """
    grouped = events.groupBy(*by).agg(*_segment_measures())
    return grouped.select(*by, "carts", "removals", "purchases", *_segment_rates())


def segment_abandonment_monthly(events: DataFrame) -> DataFrame:
    """The segment report per UTC event month."""
    with_month = events.withColumn("event_month", month_label(F.col("event_date")))
    return segment_abandonment(with_month, by=("event_month", *SEGMENT_KEYS))


def outcome_prices(events: DataFrame, outcomes: tuple[str, ...] = ("purchase", "remove_from_cart")) -> DataFrame:
    """Event count and mean price (half-up to 6 places, then to 2) per outcome, category and band."""
    unknown = set(outcomes) - set(EVENT_TYPES)
    if unknown:
        raise ValueError(f"not event types: {sorted(unknown)}")
    grouped = (
        events.filter(F.col("event_type").isin(*outcomes))
        .groupBy("event_type", "category_level_1", "price_band")
        .agg(F.count(F.lit(1)).alias("events"), F.avg("price").alias("_avg"))
    )
    return grouped.select(
        "event_type", "category_level_1", "price_band", "events", F.round("_avg", 2).alias("avg_price")
    )


def top_abandoned_segments(segments: DataFrame, min_carts: int = 1000, k: int = 15) -> DataFrame:
    """The ``k`` segments with the highest removal rate among those with more than ``min_carts`` carts.

    Ties are broken on the segment keys so the read-out is repeatable.
    """
    return (
        segments.filter(F.col("carts") > min_carts)
        .orderBy(
            F.col("removal_rate").desc_nulls_last(),
            F.col("category_level_1").asc_nulls_last(),
            F.col("brand").asc_nulls_last(),
            F.col("price_band").asc_nulls_last(),
        )
        .limit(k)
        .select("category_level_1", "removal_rate", "purchase_rate", "carts")
    )


def abandoned_cart_value_monthly(sessions: DataFrame) -> DataFrame:
    """Money left in abandoned carts per cohort month, and the abandoning share of cart sessions."""
    zero = F.lit(0).cast("decimal(28,2)")
    abandoned = F.col("is_abandoned_cart")
    grouped = (
        sessions.filter(F.col("has_cart"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count_if(abandoned).alias("abandoned_sessions"),
            F.sum(F.when(abandoned, F.col("cart_value_events")).otherwise(zero)).alias("abandoned_value"),
            F.sum(F.when(~abandoned, F.col("purchase_value")).otherwise(zero)).alias("purchased_value"),
        )
    )
    return grouped.select(
        "cohort_month",
        "cart_sessions",
        "abandoned_sessions",
        F.col("abandoned_value").cast("decimal(38,2)").alias("abandoned_value"),
        F.col("purchased_value").cast("decimal(38,2)").alias("purchased_value"),
        rounded_rate(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_share"),
    )


def product_abandonment(events: DataFrame) -> DataFrame:
    """Per product: cart, removal and purchase events, sessions that carted it, and the two rates.

    The distinct session count is aggregated first by (product, session), so a
    best-selling product is spread over many tasks.
    """
    grouped = events.groupBy("product_id").agg(
        *_segment_measures(),
        F.count_distinct(F.when(F.col("event_type") == "cart", F.col("session_id"))).alias("cart_sessions"),
    )
    return grouped.select("product_id", "carts", "removals", "purchases", "cart_sessions", *_segment_rates())


def discount_effect(events: DataFrame) -> DataFrame:
    """Products offered at more than one price: carts and purchases at the highest and the lowest price.

    Events are first counted per (product, price); a product has only a few
    prices, so the per-product window below holds a handful of rows however
    popular the product is.  Rates are purchases over carts at that price,
    rounded half-up to 4 places, NULL without carts.
    """
    per_price = events.groupBy("product_id", "price").agg(
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count(F.lit(1)).alias("events"),
    )
    by_product = Window.partitionBy("product_id")
    ranked = per_price.select(
        "*",
        F.max("price").over(by_product).alias("_regular"),
        F.min("price").over(by_product).alias("_discounted"),
        F.count(F.lit(1)).over(by_product).alias("prices"),
    ).filter(F.col("prices") > 1)
    at_regular = F.col("price") == F.col("_regular")
    at_discount = F.col("price") == F.col("_discounted")
    grouped = ranked.groupBy("product_id").agg(
        F.max("prices").alias("prices"),
        F.max("_regular").alias("regular_price"),
        F.max("_discounted").alias("discounted_price"),
        F.sum(F.when(at_regular, F.col("carts")).otherwise(0)).alias("regular_carts"),
        F.sum(F.when(at_regular, F.col("purchases")).otherwise(0)).alias("regular_purchases"),
        F.sum(F.when(at_discount, F.col("carts")).otherwise(0)).alias("discounted_carts"),
        F.sum(F.when(at_discount, F.col("purchases")).otherwise(0)).alias("discounted_purchases"),
    )
    return grouped.select(
        "product_id",
        "prices",
        "regular_price",
        "discounted_price",
        "regular_carts",
        "regular_purchases",
        "discounted_carts",
        "discounted_purchases",
        rounded_rate(F.col("regular_purchases"), F.col("regular_carts")).alias("regular_purchase_rate"),
        rounded_rate(F.col("discounted_purchases"), F.col("discounted_carts")).alias("discounted_purchase_rate"),
    )


# Session length bands, in length order; the labels sort in the same order.
LENGTH_BANDS = ("1_zero", "2_under_1m", "3_1m_to_5m", "4_5m_to_30m", "5_30m_to_2h", "6_2h_or_more")
# Upper edges in seconds of the second to fifth band.
LENGTH_EDGES = (60, 300, 1800, 7200)


def length_band(seconds: Column) -> Column:
    """Band label of a session duration in seconds."""
    out = F.when(seconds == 0, F.lit(LENGTH_BANDS[0]))
    for edge, label in zip(LENGTH_EDGES, LENGTH_BANDS[1:-1]):
        out = out.when(seconds < edge, F.lit(label))
    return out.otherwise(F.lit(LENGTH_BANDS[-1]))


def session_length_profile(sessions: DataFrame) -> DataFrame:
    """Sessions per duration band with cart, purchase and abandonment counts and shares."""
    grouped = sessions.groupBy(length_band(F.col("duration_seconds")).alias("length_band")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_cart").alias("cart_sessions"),
        F.count_if("has_purchase").alias("purchase_sessions"),
        F.count_if("is_abandoned_cart").alias("abandoned_sessions"),
        F.sum("event_count").alias("events"),
    )
    return grouped.select(
        "length_band",
        "sessions",
        "cart_sessions",
        "purchase_sessions",
        "abandoned_sessions",
        "events",
        rounded_rate(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_share"),
        rounded_rate(F.col("purchase_sessions"), F.col("sessions")).alias("purchase_share"),
    )


def ordered_report(report: DataFrame, *keys: str | Column) -> DataFrame:
    """Applies a report's reading order; stored reports carry no order."""
    return report.orderBy(*keys)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)
