"""Baskets, open carts, waiting times and active shoppers; all events are made up for the tests."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from cartlens import jobs
from cartlens.operators import baskets
from cartlens.plans import activity

EVENTS = "session_id string, user_id long, product_id long, event_type string, event_ts timestamp, price decimal(18,2), event_date date"
START = datetime(2024, 1, 1)


def events(spark, rows):
    """Clean events of (session, user, product, type, minutes after the start, price)."""
    made = [(s, u, p, t, START + timedelta(minutes=m), Decimal(c), (START + timedelta(minutes=m)).date()) for s, u, p, t, m, c in rows]
    return spark.createDataFrame(made, EVENTS)


@pytest.mark.parametrize("block", [256, 3])
def test_pairs_of_large_and_small_baskets_equal_brute_force(spark, block):
    draw = random.Random(1)
    held = {f"s{i}": {draw.randrange(40) for _ in range(draw.choice([1, 2, 5, 30]))} for i in range(40)}
    rows = [(s, 1, p, kind, 0, 1) for s, products in held.items() for p in products for kind in ("cart", "purchase")]
    rows += [("s0", 1, 99, "view", 0, 1), ("s1", 1, 99, "remove_from_cart", 0, 1)]
    pairs = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    alone = Counter(p for products in held.values() for p in products)
    for support in (2, 5):
        found = baskets.products_carted_together(events(spark, rows), support, block).collect()
        assert {(r.product_a, r.product_b): r.sessions_both for r in found} == {k: n for k, n in pairs.items() if n >= support}
        for r in found:
            assert (r.sessions_a, r.sessions_b) == (alone[r.product_a], alone[r.product_b])
            assert r.lift == pytest.approx(r.sessions_both * len(held) / (r.sessions_a * r.sessions_b))


@pytest.mark.parametrize("large", [0, 4, 8])
def test_large_baskets_count_like_any_other(spark, large):
    # Baskets of 1 to 12 products drawn from 15, made up for the test.
    held = {f"s{n}": {(n * k * k + k) % 15 for k in range(1 + n % 12)} for n in range(24)}
    rows = [(s, 1, p, "cart", 0, 1) for s, products in held.items() for p in products]
    pairs = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    for support in (1, 2, 4):
        found = baskets.products_carted_together(events(spark, rows), support, large=large).collect()
        assert {(r.product_a, r.product_b): r.sessions_both for r in found} == {k: n for k, n in pairs.items() if n >= support}


def test_large_baskets_only_make_pairs_that_they_share(spark, monkeypatch):
    made, pairs = [], baskets.basket_pairs
    monkeypatch.setattr(baskets, "basket_pairs", lambda *given: made.append(pairs(*given)) or made[-1])
    # Every product is in two sessions, but only products 0 to 4 are together in two; made up for the test.
    rows = [("a", 1, p, "cart", 0, 1) for p in range(900)] + [("b", 1, p, "cart", 0, 1) for p in range(5)]
    rows += [(f"s{p}", 1, p, "cart", 0, 1) for p in range(5, 900)]
    assert baskets.products_carted_together(events(spark, rows)).count() == 10
    assert sum(df.count() for df in made) == 10


def test_open_cases_count_until_the_end_of_the_data(spark):
    rows = [
        ("a", 1, 1, "cart", 0, 1), ("b", 1, 1, "purchase", 1, 1), ("a", 1, 1, "purchase", 9, 1),
        ("a", 2, 1, "purchase", 0, 1), ("a", 2, 1, "cart", 5, 1), ("a", 2, 1, "cart", 6, 1), ("a", 2, 1, "purchase", 8, 1),
        ("a", 3, 1, "cart", 7, 1), ("a", 3, 2, "view", 9, 1),
    ]
    found = baskets.time_to_purchase(events(spark, rows)).orderBy("minutes").collect()
    assert [(r.cart_month, r.minutes, r.at_risk, r.bought) for r in found] == [("2024-01", 1, 3, 1), ("2024-01", 3, 1, 1)]
    assert [r.open_share for r in found] == [pytest.approx(2 / 3), 0.0]


def test_removal_at_the_same_instant_wins_and_old_carts_expire(spark):
    day = 24 * 60
    rows = [
        ("a", 1, 1, "cart", 40 * day, 5), ("b", 1, 1, "cart", 40 * day, 4), ("b", 1, 1, "remove_from_cart", 39 * day, 4),
        ("a", 1, 2, "cart", 40 * day, 5), ("a", 1, 2, "purchase", 40 * day, 5),
        ("a", 1, 3, "cart", 11 * day, 5), ("a", 1, 4, "cart", 11 * day + 1, 5), ("a", 2, 9, "view", 41 * day, 5),
    ]
    found = {(r.user_id, r.product_id): r.price for r in baskets.open_carts(events(spark, rows)).collect()}
    assert found == {(1, 1): 4, (1, 4): 5}


def test_active_shoppers_are_within_five_percent(spark, data_root, workdir):
    clean = jobs.clean(spark, f"{data_root}/sf0.01")
    found = {(r.last_day, r.days): r for r in jobs.active_shoppers(spark, f"{data_root}/sf0.01", workdir).collect()}
    seen = clean.select("event_date", "event_type", "user_id").distinct().collect()
    days = {r.event_date for r in seen}
    assert set(found) == {(day, n) for day in days for n in (1, 7, 30)}
    for (day, n), row in found.items():
        if day.day % 9 == 0:
            inside = [r for r in seen if day - timedelta(days=n) < r.event_date <= day]
            for group, kind in activity.GROUPS.items():
                exact = len({r.user_id for r in inside if kind in (None, r.event_type)})
                assert abs(row[group] - exact) <= 0.05 * exact


def test_late_events_join_the_summary_of_their_day(spark, workdir):
    name = "daily_" + os.path.basename(workdir).replace("-", "_")
    day = 24 * 60
    first = events(spark, [("a", u, 1, "view", 0, 1) for u in range(50)] + [("a", 1, 1, "cart", 3 * day, 1)])
    late = events(spark, [("a", u, 1, "purchase", 0, 1) for u in range(40, 60)] + [("a", 5, 1, "view", day, 1)])
    activity.refresh_daily_summaries(first, workdir, name)
    for _ in range(2):
        stored = activity.add_to_daily_summaries(late, workdir, name)
    asked = spark.createDataFrame([(START.date(), 1), ((START + timedelta(days=3)).date(), 4), (datetime(2023, 5, 5).date(), 7)], "last_day date, days int")
    found = {r.days: (round(r.shoppers), round(r.carters), round(r.buyers)) for r in activity.active_shoppers(stored, asked).collect()}
    assert found == {1: (60, 0, 20), 4: (60, 1, 20), 7: (0, 0, 0)}
