"""What shoppers put together in their carts, what a cart holds now, and how long carted products wait to be bought."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.tables import checkpointed

BLOCK = 256
CART_LIFETIME_DAYS = 30


def _is(*types: str) -> Column:
    return F.col("event_type").isin(*types)


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_a, product_b) once for each basket that holds both, the smaller id first.

    ``baskets`` has one row per session_id and product_id.  The products of a large
    basket are dealt to blocks of about ``block``, and every two blocks meet under
    a key of their own, so its pairs are spread over many tasks.
    """
    sizes = baskets.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "session_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    rows = dealt.select("session_id", F.col("own").alias("row"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("column"), F.col("product_id").alias("a"))
    columns = dealt.select("session_id", F.explode(F.sequence(F.lit(0), "own")).alias("row"), F.col("own").alias("column"), F.col("product_id").alias("b"))
    met = rows.join(columns, ["session_id", "row", "column"]).filter((F.col("row") < F.col("column")) | (F.col("a") < F.col("b")))
    return met.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


def _shared_by_large(products: DataFrame) -> DataFrame:
    """One basket for every two large baskets: the products that both hold, by ``large``, the large baskets of each product."""
    first = products.select("product_id", "large", F.posexplode("large").alias("at", "one"))
    others = F.slice("large", F.col("at") + 2, F.size("large"))
    return first.select("product_id", "one", F.explode(others).alias("other")).select(F.struct("one", "other").alias("session_id"), "product_id")


def products_carted_together(events: DataFrame, min_sessions: int = 2, block: int = BLOCK, large: int | None = None) -> DataFrame:
    """Pairs of products that at least ``min_sessions`` sessions put in the cart or bought, with their lift.

    A product in fewer sessions than that can't be in such a pair, so it is left out
    before pairs are made.  Lift is the number of shared baskets over the number
    expected if shoppers chose the two independently.

    The pairs of a basket grow with its square, and most pairs of a very large one
    are in no other.  So a basket with more than ``large`` products (by default the
    square root of the number of all products in baskets) makes no pairs of its own.  It
    counts for the pairs of smaller baskets and for those it shares with another large one.
    """
    baskets = checkpointed(events.filter(_is("cart", "purchase")).select("session_id", "product_id").distinct())
    total, rows = baskets.agg(F.count_distinct("session_id"), F.count(F.lit(1))).first()
    # A pair that needs one basket only may be in a large one alone.
    limit = rows if min_sessions < 2 else max(block, math.isqrt(rows)) if large is None else large
    big = checkpointed(baskets.groupBy("session_id").agg(F.count(F.lit(1)).alias("products")).filter(F.col("products") > limit).select("session_id"))
    marked = baskets.join(big.withColumn("big", F.lit(True)), "session_id", "left")
    in_large = F.sort_array(F.collect_list(F.when(F.col("big"), F.col("session_id"))))
    support = checkpointed(marked.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"), in_large.alias("large")))
    frequent = support.filter(F.col("sessions") >= min_sessions)
    small = marked.filter(F.col("big").isNull()).join(frequent.select("product_id"), "product_id", "left_semi")
    shared = basket_pairs(_shared_by_large(frequent.filter(F.size("large") > 1)), block)
    pairs = basket_pairs(small, block).withColumn("small", F.lit(1)).union(shared.withColumn("small", F.lit(0)))
    both = pairs.groupBy("product_a", "product_b").agg(F.sum("small").alias("small")).filter(F.col("small") >= min_sessions - big.count())
    for side in "ab":
        both = both.join(frequent.toDF(f"product_{side}", f"sessions_{side}", f"large_{side}"), f"product_{side}")
    both = both.withColumn("sessions_both", F.col("small") + F.size(F.array_intersect("large_a", "large_b"))).filter(F.col("sessions_both") >= min_sessions)
    lift = F.col("sessions_both").cast("double") * total / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return both.select("product_a", "product_b", "sessions_both", "sessions_a", "sessions_b", lift.alias("lift"))


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Share of carted products still not bought after so many minutes, by the month in which they were first carted.

    A case is a user and a product.  One that isn't bought counts as waiting until
    the end of the data and no longer (the Kaplan-Meier estimate), so recent carts do
    not make shoppers look undecided.  A month has at most one row per minute of the data's span.
    """
    case = ["user_id", "product_id"]
    narrow = checkpointed(events.select(*case, "event_type", "event_ts"))
    end = narrow.agg(F.max("event_ts")).first()[0]
    carted = narrow.filter(_is("cart")).groupBy(*case).agg(F.min("event_ts").alias("start"))
    bought = narrow.filter(_is("purchase")).select(*case, "event_ts").distinct()
    first = carted.join(bought, case).filter("event_ts >= start").groupBy(*case).agg(F.min("event_ts").alias("bought_ts"))
    waited = F.unix_micros(F.coalesce("bought_ts", F.lit(end))) - F.unix_micros("start")
    cases = carted.join(first, case, "left").select(
        F.date_format("start", "yyyy-MM").alias("cart_month"), F.floor(waited / 60_000_000).alias("minutes"), F.col("bought_ts").isNotNull().alias("done")
    )
    counts = cases.groupBy("cart_month", "minutes").agg(F.count(F.lit(1)).alias("cases"), F.count_if("done").alias("bought"))
    month = Window.partitionBy("cart_month")
    at_risk = F.sum("cases").over(month.orderBy(F.desc("minutes")).rowsBetween(Window.unboundedPreceding, 0))
    kept = counts.withColumn("at_risk", at_risk).filter("bought > 0")
    so_far = month.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    return kept.select("cart_month", "minutes", "at_risk", "bought", F.product(1 - F.col("bought") / F.col("at_risk")).over(so_far).alias("open_share"))


def cart_marks(events: DataFrame) -> DataFrame:
    """(user_id, product_id, added, out_ts, seen_ts): what decides whether a product is in a cart, in a form that can be merged.

    ``added`` is the latest cart event with its lowest price (negated, so that the
    greatest struct wins), ``out_ts`` the latest removal or purchase.  One row
    without a user has the latest event of all.
    """
    added = F.max(F.when(_is("cart"), F.struct(F.col("event_ts").alias("ts"), (-F.col("price")).alias("minus_price"))))
    out = F.max(F.when(~_is("cart"), F.col("event_ts")))
    marks = events.filter(_is("cart", "remove_from_cart", "purchase")).groupBy("user_id", "product_id").agg(added.alias("added"), out.alias("out_ts"))
    return marks.unionByName(events.agg(F.max("event_ts").alias("seen_ts")), allowMissingColumns=True)


def open_carts_sql(marks: str, lifetime_days: int = CART_LIFETIME_DAYS) -> str:
    """A query for the products in carts now, over ``marks``, a relation that holds cart marks of any number of batches."""
    return f"""SELECT user_id, product_id, added.ts AS added_ts, CAST(-added.minus_price AS DECIMAL(18,2)) AS price
        FROM (SELECT user_id, product_id, max(added) AS added, max(out_ts) AS out_ts
              FROM {marks} WHERE user_id IS NOT NULL GROUP BY user_id, product_id)
        WHERE (out_ts IS NULL OR added.ts > out_ts)
          AND added.ts > (SELECT max(seen_ts) FROM {marks}) - INTERVAL {int(lifetime_days)} DAYS"""


def open_carts(events: DataFrame, lifetime_days: int = CART_LIFETIME_DAYS) -> DataFrame:
    """What every shopper's cart holds at the end of ``events``, with the time and price of the latest cart event.

    A removal or purchase empties a place in the cart unless a later cart event fills it again.
    """
    return events.sparkSession.sql(open_carts_sql("{marks}", lifetime_days), marks=checkpointed(cart_marks(events)))
