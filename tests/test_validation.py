"""Tests for row validation and type conversion in the staging and fact tables."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions.money import is_price_outlier, mean_to_cents, price_bounds
from ordermart.functions.times import calendar_attributes, is_in_dates
from ordermart.functions.validation import fact_rejection_reason
from ordermart.operators.orders import filter_valid_orders
from ordermart.schemas import PRICE
from tests.rows import make_df, jan, make_lake_df, make_order, values

# Synthetic field overrides for a valid order (most deliberately invalid) and the expected rejection reason.
CASES = [
    ({}, None),
    (
        {"customer_id": None, "order_timestamp": None, "price": None, "quantity": None},
        None,
    ),
    ({"country": "\U0001f600" * 8}, None),
    ({"country": "US       "}, "text_too_long"),
    ({"payment_method": "x" * 33, "price": float("nan")}, "text_too_long"),
    ({"price": float("nan")}, "bad_price"),
    ({"price": float("-inf"), "quantity": 2**40}, "bad_price"),
    ({"price": 99_999_999.995}, "bad_price"),
    ({"price": -99_999_999.995}, "bad_price"),
    ({"price": 99_999_999.994}, None),
    ({"price": 0.0, "quantity": -(2**31)}, None),
    ({"quantity": 2**31, "order_timestamp": "soon"}, "bad_quantity"),
    ({"order_timestamp": ""}, "bad_timestamp"),
    ({"order_timestamp": "2026-01-05"}, "bad_timestamp"),
    ({"order_timestamp": "2026-01-05 12:00:00"}, "bad_timestamp"),
    ({"order_timestamp": "2026-01-05T12:00:00\n"}, "bad_timestamp"),
    ({"order_timestamp": "2026-01-05T12:00:00.5"}, "bad_timestamp"),
    ({"order_timestamp": "2026-01-05T24:00:00"}, "bad_timestamp"),
    ({"order_timestamp": "2026-02-29T12:00:00"}, "bad_timestamp"),
    ({"order_timestamp": "0000-01-05T12:00:00"}, "bad_timestamp"),
    ({"order_timestamp": "0001-01-01T00:00:00"}, None),
    ({"price": 10_000_000.0, "quantity": 1000}, "amount_overflow"),
    ({"price": 9_999_999.995, "quantity": -1000}, "amount_overflow"),
    ({"price": 9_999_999.994, "quantity": 1000}, None),
    ({"price": 4.655, "quantity": 2**31 - 1}, "amount_overflow"),
    ({"price": 4.654, "quantity": 2**31 - 1}, None),
    ({"price": 99_999_999.0, "quantity": None}, None),
]


@pytest.fixture(scope="module")
def reasons(spark) -> dict[str, str | None]:
    df = make_lake_df(
        spark,
        *(make_order(str(n), **overrides) for n, (overrides, _) in enumerate(CASES)),
    )
    return dict(df.select("order_id", fact_rejection_reason()).collect())


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[str(overrides) for overrides, _ in CASES]
)
def test_rejection_reason_is_first_failed_rule(reasons, number):
    assert reasons[str(number)] == CASES[number][1]


def test_prices_round_from_shortest_decimal_representation(spark):
    rng = random.Random(0)
    prices = [1.005, 2.675, -1.005, 0.004999, 5e-324]
    prices += [round(rng.uniform(-1e6, 1e6), rng.randint(0, 5)) for _ in range(2000)]
    df = make_lake_df(
        spark, *(make_order(f"{n:04d}", price=price) for n, price in enumerate(prices))
    )
    rounded = [
        price for _, price in values(filter_valid_orders(df), "order_id", "price")
    ]
    assert rounded == [
        Decimal(repr(p)).quantize(Decimal("0.01"), ROUND_HALF_UP) for p in prices
    ]


def test_order_time_ignores_the_session_time_zone(spread_spark):
    dst_gap_timestamp = "2026-09-27T03:00:00"
    df = make_lake_df(spread_spark, make_order("a", order_timestamp=dst_gap_timestamp))
    assert values(
        filter_valid_orders(df), "order_time", "order_date", "total_amount"
    ) == [(datetime(2026, 9, 27, 3), date(2026, 9, 27), Decimal("20.00"))]


def test_day_of_week_starts_at_zero_on_sunday(spark):
    week_df = make_df(spark, "day date", [(date(2026, 3, n),) for n in range(1, 8)])
    calendar_df = week_df.withColumns(calendar_attributes("day"))
    assert values(calendar_df, "day", "day_of_week", "is_weekend") == [
        (date(2026, 3, n + 1), n, n in (0, 6)) for n in range(7)
    ]


def test_mean_rounds_half_a_cent_away_from_zero(spark):
    raw_prices = [("up", "0.01"), ("up", "0.02"), ("down", "-0.01"), ("down", "-0.02")]
    rows = [(key, Decimal(price)) for key, price in raw_prices] + [("none", None)]
    prices_df = make_df(spark, "key string, price decimal(10,2)", rows)
    means_df = prices_df.groupBy("key").agg(mean_to_cents("price", PRICE))
    assert dict(means_df.collect()) == {
        "up": Decimal("0.02"),
        "down": Decimal("-0.02"),
        "none": None,
    }


def test_mean_just_under_half_a_cent_rounds_down(spark):
    price_col = F.when(F.col("id") < 50_000, Decimal("0.01")).otherwise(0).cast(PRICE)
    assert spark.range(100_001).agg(mean_to_cents(price_col, PRICE)).first()[0] == 0


def test_price_outlier_detection_is_exact_at_bounds(spark):
    ref_prices = [
        Decimal(text) for text in ("0.01", "0.015", "0.03", "0.10", "0.105", "0.30")
    ]
    pairs = [
        (Decimal(cents) / 100, ref_price)
        for cents in range(-1, 95)
        for ref_price in ref_prices
    ]
    df = make_df(spark, "price decimal(10,2), usual decimal(11,3)", pairs)
    outliers_df = df.withColumns(price_bounds(F.col("usual")))
    outliers_df = outliers_df.filter(is_price_outlier(F.col("price")))
    expected = [
        (price, ref_price)
        for price, ref_price in pairs
        if price > 3 * ref_price or 3 * price < ref_price
    ]
    assert values(outliers_df, "price", "usual") == sorted(expected)


@pytest.mark.parametrize("days", [[], [None], [jan(1)], [jan(2), None]])
def test_date_filter_and_its_negation_cover_all_rows(spark, days):
    all_days = [jan(1), jan(2), None]
    df = make_df(spark, "day date", [(day,) for day in all_days])
    assert values(df.filter(is_in_dates("day", days)), "day") == days
    assert values(df.filter(~is_in_dates("day", days)), "day") == [
        d for d in all_days if d not in days
    ]
