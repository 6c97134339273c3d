"""Roll clean events up into one row per shop session.

A session is the set of clean events sharing ``session_id`` (a hash of the raw
user id text and the front end's token); there is no inactivity gap.  The
rollup deals events out by session and product and aggregates them, then
gathers these fewer rows by session.  A session holding a large share of all
rows is thus spread over many tasks first.  The three exact distinct counts mark
the first row of each value in sorted order, which spills instead of holding
sets, and every task takes a share of a shuffle rather than a whole scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import is_weekend, month_label, utc_date, utc_hour
from cartlens.schemas import PRICE_BANDS, SESSION_COLUMNS


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def session_span(ts: str = "event_ts") -> dict[str, Column]:
    """Start, end, and whole seconds between them (never below 0)."""
    start, end = F.min(ts), F.max(ts)
    return {
        "session_start": start,
        "session_end": end,
        "duration_seconds": F.greatest(F.lit(0).cast("bigint"), F.unix_seconds(end) - F.unix_seconds(start)),
    }


def session_event_counts() -> dict[str, Column]:
    """All events and one count per event type."""
    return {
        "event_count": F.count(F.lit(1)),
        "view_count": F.count_if(_is("view")),
        "cart_count": F.count_if(_is("cart")),
        "remove_count": F.count_if(_is("remove_from_cart")),
        "purchase_count": F.count_if(_is("purchase")),
    }


def session_diversity() -> dict[str, Column]:
    """Exact distinct products, non-NULL category ids and normalised brands."""
    return {
        "distinct_products": F.count_distinct("product_id"),
        "distinct_categories": F.count_distinct("category_id"),
        "distinct_brands": F.count_distinct("brand"),
    }


def session_price_stats() -> dict[str, Column]:
    """Mean (decimal, half-up to 6 places) and highest price over all events."""
    return {"avg_event_price": F.avg("price"), "max_event_price": F.max("price")}


def session_values() -> dict[str, Column]:
    """Sum of cart prices and of purchase prices, 0.00 when there are none."""
    zero = F.lit(0).cast("decimal(18,2)")
    return {
        "cart_value_events": F.sum(F.when(_is("cart"), F.col("price")).otherwise(zero)),
        "purchase_value": F.sum(F.when(_is("purchase"), F.col("price")).otherwise(zero)),
    }


def session_funnel_flags() -> dict[str, Column]:
    """Reached view, cart, purchase; abandoned means a cart and no purchase."""
    has_cart = F.count_if(_is("cart")) > 0
    has_purchase = F.count_if(_is("purchase")) > 0
    return {
        "has_view": F.count_if(_is("view")) > 0,
        "has_cart": has_cart,
        "has_purchase": has_purchase,
        "is_abandoned_cart": has_cart & ~has_purchase,
    }


def session_first_touch(order: str = "event_ts") -> dict[str, Column]:
    """Category level 1 and price band of one earliest event, both from that event."""
    first = F.min_by(F.struct("category_level_1", "price_band"), F.col(order))
    return {"first_category": first["category_level_1"], "first_price_range": first["price_band"]}


def session_calendar(start: Column) -> dict[str, Column]:
    """Start hour, weekend flag and cohort month of the session start, in UTC."""
    day = utc_date(start)
    return {"start_hour": utc_hour(start), "is_weekend": is_weekend(day), "cohort_month": month_label(day)}


SAME_PASS = "same_pass"
SEPARATE_PASS = "separate_pass"


def _dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` to so many tasks, or as many as the session says."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _session_products(events: DataFrame, tasks: int | None) -> DataFrame:
    """One row per session, product and spelling of its category and brand, with measures that add up to those of the session.

    ``first`` is the earliest instant in microseconds times 8, plus the place of
    that event's price band, so both are found by one minimum.
    """
    band = F.coalesce(F.array_position(F.array(*map(F.lit, PRICE_BANDS)), F.col("price_band")), F.lit(0))
    keys = ["session_id", "user_id", "product_id", "category_id", "brand", "category_level_1"]
    narrow = events.select(*keys, "event_type", "event_ts", "price", (F.unix_micros("event_ts") * 8 + band).alias("first"))
    # Rows are dealt out before they are aggregated, so no task gathers what a whole scan holds.
    return _dealt(narrow, tasks, "session_id", "product_id").groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("event_ts").alias("last"),
        *[c.alias(n) for n, c in session_event_counts().items()],
        F.sum("price").alias("prices"),
        F.count("price").alias("priced"),
        F.max("price").alias("max_event_price"),
        *[c.alias(n) for n, c in session_values().items()],
    )


def _distinct_marks(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds for each (name, column) a ``name`` that is 1 on one row per session and value of ``column``, else 0."""
    for name, column in columns.items():
        place = F.row_number().over(Window.partitionBy("session_id", "user_id", column).orderBy(column))
        rows = rows.withColumn(name, ((place == 1) & F.col(column).isNotNull()).cast("int"))
    return rows


def _rolled_up(events: DataFrame, tasks: int | None) -> DataFrame:
    """The measures of each session, by way of its products."""
    # All rows of a session's product are in one task here, so a long session's products are counted by many.
    products = _distinct_marks(_session_products(events, tasks), {"distinct_products": "product_id"}).drop("product_id")
    marked = _distinct_marks(_dealt(products, tasks, "session_id"), {"distinct_categories": "category_id", "distinct_brands": "brand"})
    added = [*session_event_counts(), *session_diversity(), "priced"]
    totals = marked.groupBy("session_id", "user_id").agg(
        F.min("first").alias("first"),
        F.min_by("category_level_1", "first").alias("first_category"),
        F.max("last").alias("session_end"),
        *[F.sum(c).alias(c) for c in added],
        F.sum("prices").cast("decimal(28,2)").alias("prices"),
        F.max("max_event_price").alias("max_event_price"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in session_values()],
    )
    band = F.pmod("first", F.lit(8))
    start, end = F.timestamp_micros(F.expr("(first - pmod(first, 8)) div 8")), F.col("session_end")
    has = {stage: F.col(f"{stage}_count") > 0 for stage in ("view", "cart", "purchase")}
    return totals.select(
        "*",
        start.alias("session_start"),
        F.greatest(F.lit(0).cast("bigint"), F.unix_seconds(end) - F.unix_seconds(start)).alias("duration_seconds"),
        F.try_divide("prices", F.col("priced")).cast("decimal(22,6)").alias("avg_event_price"),
        *[reached.alias(f"has_{stage}") for stage, reached in has.items()],
        (has["cart"] & ~has["purchase"]).alias("is_abandoned_cart"),
        F.get(F.array(*map(F.lit, PRICE_BANDS)), (band - 1).cast("int")).alias("first_price_range"),
    )


def summarize_sessions(events: DataFrame, first_touch: str = SAME_PASS, tasks: int | None = None) -> DataFrame:
    """One row per session with every measure of the sessions table.

    ``tasks`` is the number of tasks that share the events in the first plan below;
    ``shuffle_tasks`` tells it for a large table.  By default the session's settings do.

    ``first_touch`` chooses how the entry point is found:

    * ``same_pass`` (default): ``events`` is read once and first rolled up by
      session and product, which spreads a long session over many tasks.  Its
      products are then counted in sorted order, so no set is held in memory.
    * ``separate_pass``: all other measures in a hash aggregation, the first
      touch in a second, narrow aggregation over four columns, joined on the
      session key.  It reads ``events`` twice, so use it only when ``events`` is a
      stored table.
    """
    if first_touch == SAME_PASS:
        rolled = _rolled_up(events, tasks)
    elif first_touch == SEPARATE_PASS:
        measures: dict[str, Column] = {}
        for group in (
            session_span(),
            session_event_counts(),
            session_diversity(),
            session_price_stats(),
            session_values(),
            session_funnel_flags(),
        ):
            measures.update(group)
        # The user id is a function of the session key (both come from the same raw text).
        main = events.groupBy("session_id").agg(
            F.min("user_id").alias("user_id"), *[c.alias(n) for n, c in measures.items()]
        )
        first = events.groupBy("session_id").agg(*[c.alias(n) for n, c in session_first_touch().items()])
        # Sessions are many, so neither side may be broadcast.
        rolled = main.join(first.hint("merge"), "session_id")
    else:
        raise ValueError(f"first_touch must be {SAME_PASS!r} or {SEPARATE_PASS!r}")
    calendar = session_calendar(F.col("session_start"))
    return rolled.select("*", *[c.alias(n) for n, c in calendar.items()]).select(*SESSION_COLUMNS)


def _aspect(events: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return events.groupBy("session_id").agg(*[c.alias(n) for n, c in measures.items()])


def session_spans(events: DataFrame) -> DataFrame:
    """Session user, start, end and duration."""
    return events.groupBy("session_id", "user_id").agg(*[c.alias(n) for n, c in session_span().items()])


def session_event_count_table(events: DataFrame) -> DataFrame:
    return _aspect(events, session_event_counts())


def session_diversity_table(events: DataFrame) -> DataFrame:
    return _aspect(events, session_diversity())


def session_price_table(events: DataFrame) -> DataFrame:
    return _aspect(events, session_price_stats())


def session_value_table(events: DataFrame) -> DataFrame:
    return _aspect(events, session_values())


def session_flag_table(events: DataFrame) -> DataFrame:
    return _aspect(events, session_funnel_flags())


def session_calendar_table(events: DataFrame) -> DataFrame:
    """Start hour, weekend flag and cohort month, from each session's earliest event."""
    starts = events.groupBy("session_id").agg(F.min("event_ts").alias("_start"))
    calendar = session_calendar(F.col("_start"))
    return starts.select("session_id", *[c.alias(n) for n, c in calendar.items()])


def session_first_touch_table(events: DataFrame) -> DataFrame:
    """Entry point of each session and how many events share its first instant.

    Two aggregations: the first, keyed by (session, instant), collapses events
    that share a second and spreads a long session over many tasks; the second
    picks each session's earliest instant from the partial rows.
    """
    per_instant = events.groupBy("session_id", "event_ts").agg(
        F.count(F.lit(1)).alias("tied_events"),
        F.min_by(F.struct("category_level_1", "price_band"), F.col("price_band")).alias("touch"),
    )
    first = F.min_by(F.struct("event_ts", "tied_events", "touch"), F.col("event_ts"))
    picked = per_instant.groupBy("session_id").agg(first.alias("f"))
    return picked.select(
        "session_id",
        F.col("f.event_ts").alias("first_event_ts"),
        F.col("f.touch.category_level_1").alias("first_category"),
        F.col("f.touch.price_band").alias("first_price_range"),
        F.col("f.tied_events").alias("tied_events"),
    )


def user_funnel(sessions: DataFrame) -> DataFrame:
    """Per parsed user id: sessions by funnel outcome, events, spend and activity span."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_cart").alias("cart_sessions"),
        F.count_if("has_purchase").alias("purchase_sessions"),
        F.count_if("is_abandoned_cart").alias("abandoned_sessions"),
        F.sum("event_count").alias("events"),
        F.sum("purchase_value").cast("decimal(38,2)").alias("spend"),
        F.min("session_start").alias("first_seen"),
        F.max("session_end").alias("last_seen"),
    )


def session_timeline(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every clean event with its position in the session and the seconds since the previous one.

    Events are ordered inside (session, time bucket) windows, so a session that
    holds a large share of all rows is spread over its buckets instead of
    landing in one task.  A small per-(session, bucket) table (count and
    latest instant, one row per bucket) bridges bucket edges: the first event
    of a bucket measures its gap from the latest event of the session's
    previous non-empty bucket, and positions continue from the events before
    it.  Events sharing an instant have gap 0; their order among themselves is
    open.  The first event of a session has gap NULL and position 1.
    """
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    cols = ["session_id", "event_ts", "event_type", "product_id", "price"]
    bucketed = events.select(*cols, F.floor(F.unix_seconds("event_ts") / bucket_seconds).alias("_bucket"))
    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy("event_ts", "event_type", "product_id", "price")
    ordered = bucketed.select(
        "*",
        F.row_number().over(in_bucket).alias("_pos"),
        F.lag("event_ts").over(in_bucket).alias("_prev_ts"),
    )
    per_bucket = bucketed.groupBy("session_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max("event_ts").alias("_last_ts")
    )
    # One row per session and bucket: a session's buckets are bounded by its time span.
    across = Window.partitionBy("session_id").orderBy("_bucket")
    bridges = per_bucket.select(
        "session_id",
        "_bucket",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last_ts").over(across).alias("_prev_bucket_ts"),
    )
    joined = ordered.join(bridges, ["session_id", "_bucket"])
    previous = F.coalesce(F.col("_prev_ts"), F.col("_prev_bucket_ts"))
    return joined.select(
        "session_id",
        (F.col("_before") + F.col("_pos")).cast("bigint").alias("seq"),
        "event_ts",
        "event_type",
        "product_id",
        "price",
        (F.unix_seconds("event_ts") - F.unix_seconds(previous)).alias("gap_seconds"),
    )
