from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlens.functions import (
    category_levels,
    normalize_event_type,
    normalize_label,
    normalize_token,
    parse_event_time,
    parse_id,
    parse_price,
    price_band,
    rounded_rate,
    session_key,
    utc_date,
    utc_hour,
)


def one(spark, column, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(column(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-03-01 10:00:00 UTC", "2020-03-01 10:00:00"),
        ("  2020-03-01 10:00:00 UTC  ", "2020-03-01 10:00:00"),
        ("2020-03-01 10:00:00 PST", "2020-03-01 18:00:00"),
        ("2020-03-01 10:00:00 +02:00", "2020-03-01 08:00:00"),
        ("2020-03-01 10:00:00 -05:00", "2020-03-01 15:00:00"),
        ("2020-03-01 10:00:00", None),
        ("2020-02-30 10:00:00 UTC", None),
        ("2020-3-01 10:00:00 UTC", None),
        ("2020-03-01 10:00:00.250 UTC", None),
        ("2020-03-01T10:00:00Z", None),
        ("2020-03-01 10:00:00 UTC trailing", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    got = one(spark, parse_event_time, text)
    assert (got.strftime("%Y-%m-%d %H:%M:%S") if got else None) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("7", 7), ("007", 7), (" 7 ", 7), ("+7", 7), ("-7", -7), ("12.0", None), ("1e3", None), ("x", None), ("", None),
     ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None)],
)
def test_parse_id(spark, text, expected):
    assert one(spark, parse_id, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("9.995", Decimal("10.00")), ("0.004", Decimal("0.00")), ("1e2", Decimal("100.00")), (" 12 ", Decimal("12.00")),
     ("1,5", None), ("abc", None), ("", None), ("-1", Decimal("-1.00"))],
)
def test_parse_price(spark, text, expected):
    assert one(spark, parse_price, text) == expected


def test_price_bands(spark):
    rows = spark.createDataFrame([(x,) for x in ["9.99", "9.995", "10", "49.99", "50", "99.99", "100", "0", "-3", None]], "p string")
    got = [r[0] for r in rows.select(price_band(parse_price("p"))).collect()]
    assert got == ["01_bajo_<10", "02_medio_10_49.99", "02_medio_10_49.99", "02_medio_10_49.99", "03_alto_50_99.99",
                   "03_alto_50_99.99", "04_premium_>=100", "01_bajo_<10", "01_bajo_<10", None]
    assert sorted(got[:7]) == got[:7]


def test_text_normalisation(spark):
    assert one(spark, normalize_event_type, "  CART ") == "cart"
    assert one(spark, normalize_event_type, None) is None
    assert one(spark, normalize_label, " ÉCLAIR ") == "éclair"
    assert one(spark, normalize_label, "   ") == "unknown"
    assert one(spark, normalize_label, None) == "unknown"
    assert one(spark, normalize_token, " AbC ") == "AbC"
    assert one(spark, normalize_token, "  ") is None
    # Tabs are not trimmed.
    assert one(spark, normalize_token, "\tx") == "\tx"


def test_category_levels(spark):
    df = spark.createDataFrame([(x,) for x in ["a..b", ".a", "a.", "unknown", "a.b.c"]], "c string")
    levels = df.select(*category_levels(F.col("c"))).collect()
    assert [tuple(r) for r in levels] == [("a", ""), ("", "a"), ("a", ""), ("unknown", None), ("a", "b")]


def test_session_key_hashes_raw_text(spark):
    import hashlib

    df = spark.createDataFrame([("7", " s1 "), ("007", "s1"), (None, None), ("7", None)], "u string, t string")
    got = [r[0] for r in df.select(session_key("u", "t")).collect()]
    expect = [hashlib.sha256(x.encode()).hexdigest() for x in ["7|s1", "007|s1", "", "7"]]
    assert got == expect


def test_rounded_rate(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (5, 0), (3, 2)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_rate(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0713, 0.3333, None, 1.5]


def test_utc_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-06 02:30:00 UTC",)], "t string").select(parse_event_time("t").alias("ts"))
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).first()
        assert str(row["d"]) == "2024-01-06" and row["h"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_band_and_level_parameters(spark):
    df = spark.createDataFrame([("5",), ("25",), ("a.b.c",)], "x string")
    bands = [r[0] for r in df.select(price_band(parse_price("x"), edges=(10,), labels=("low", "high"))).collect()]
    assert bands == ["low", "high", None]
    levels = df.select(*category_levels(F.col("x"), depth=3)).collect()
    assert tuple(levels[2]) == ("a", "b", "c") and levels[0][1] is None
    with pytest.raises(ValueError):
        price_band("x", edges=(10, 5), labels=("a", "b", "c"))
