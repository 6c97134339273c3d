"""Property checks of the cleaning and session rollup against a plain-Python brute force."""

import hashlib
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlens.operators import cleaning, sessions
from tests.helpers import RAW_SCHEMA

BASE = datetime(2024, 12, 30, 22, 0, 0)

# Made-up raw field values, clean and dirty.
times = st.integers(0, 6 * 3600).map(lambda s: (BASE + timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S") + " UTC") | st.sampled_from(["n/a", None, "2024-12-31 10:00:00"])
types = st.sampled_from(["view", "cart", "remove_from_cart", "purchase", " CART ", "View", "click", None])
ids = st.sampled_from(["1", "2", "007", "7", " 3 ", "x", "", None, "1e3"])
prices = st.sampled_from(["9.99", "9.995", "10", "50", "100.5", "0", "-1", "abc", None, " 12.345 "])
brands = st.sampled_from(["Acme", "acme", " ACME ", "", None, "bolt"])
codes = st.sampled_from(["home.kitchen", "toys", "", None, "a..b", "Audio.headset"])
tokens = st.sampled_from(["s1", "S1", " s2 ", "", None])
rows = st.lists(st.tuples(times, types, ids, ids, codes, brands, prices, ids, tokens), min_size=1, max_size=40)


def parse_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    return int(t) if body.isdigit() else None


def parse_price(text):
    if text is None:
        return None
    try:
        return Decimal(text.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except Exception:
        return None


def brute_sessions(raw):
    groups = defaultdict(list)
    for r in raw:
        t = r[0].strip(" ") if r[0] else None
        ts = datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S") if t and t.endswith(" UTC") and len(t) == 23 else None
        et = r[1].strip(" ").lower() if r[1] is not None else None
        pid, uid, price = parse_id(r[2]), parse_id(r[7]), parse_price(r[6])
        token = r[8].strip(" ") if r[8] is not None else None
        token = token or None
        if ts is None or et not in ("view", "cart", "remove_from_cart", "purchase") or pid is None or uid is None or token is None or price is None or price <= 0:
            continue
        key = hashlib.sha256("|".join(x.strip(" ") for x in (r[7], r[8]) if x is not None).encode()).hexdigest()
        groups[key].append((ts, et, pid, parse_id(r[3]), (r[5] or "").strip(" ").lower() or "unknown", price))
    out = {}
    for key, evs in groups.items():
        kinds = [e[1] for e in evs]
        start = min(e[0] for e in evs)
        out[key] = {
            "event_count": len(evs),
            "view_count": kinds.count("view"),
            "cart_count": kinds.count("cart"),
            "remove_count": kinds.count("remove_from_cart"),
            "purchase_count": kinds.count("purchase"),
            "distinct_products": len({e[2] for e in evs}),
            "distinct_categories": len({e[3] for e in evs if e[3] is not None}),
            "distinct_brands": len({e[4] for e in evs}),
            "duration_seconds": int((max(e[0] for e in evs) - start).total_seconds()),
            "cart_value_events": sum((e[5] for e in evs if e[1] == "cart"), Decimal("0.00")),
            "is_abandoned_cart": "cart" in kinds and "purchase" not in kinds,
            "start_hour": start.hour,
            "cohort_month": start.strftime("%Y-%m"),
        }
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_rollup_matches_brute_force(spark, raw):
    df = spark.createDataFrame([r + ("f.csv", datetime(2025, 1, 1)) for r in raw], RAW_SCHEMA)
    got = {r.session_id: r for r in sessions.summarize_sessions(cleaning.clean_events(df)).collect()}
    expect = brute_sessions(raw)
    assert set(got) == set(expect)
    for key, want in expect.items():
        row = got[key]
        for col, value in want.items():
            assert row[col] == value, (col, row[col], value)
        assert row.event_count == row.view_count + row.cart_count + row.remove_count + row.purchase_count
    # Clean and quarantined rows partition the raw rows.
    assert cleaning.clean_events(df).count() + cleaning.rejected_events(df).count() == len(raw)
