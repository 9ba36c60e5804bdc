"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ordermart.reports import queries
from tests.rows import read_snapshot_rows


@pytest.fixture(
    scope="module", params=["large_snapshot", "awkward_snapshot", "empty_snapshot"]
)
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(snapshot) -> list:
    return read_snapshot_rows(snapshot, "fact_orders")


def test_active_customer_counts_are_within_five_percent(spark, snapshot, fact):
    ids_by_period = defaultdict(list)
    for row in fact:
        if row.customer_id is not None and (day := row.order_date):
            for period in (
                ("day", day),
                ("month", day.replace(day=1)),
                ("total", None),
            ):
                ids_by_period[period].append(row.customer_id)
    estimates = queries.approx_active_customers(spark, snapshot).collect()
    assert Counter(row[:2] for row in estimates) == Counter(ids_by_period.keys())
    for grain, period_start, row_count, approx_count in estimates:
        exact_count = len(set(ids_by_period[grain, period_start]))
        assert row_count == len(ids_by_period[grain, period_start])
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, snapshot, fact):
    amounts_by_group = defaultdict(list)
    for row in fact:
        if row.order_date and row.total_amount is not None:
            amounts_by_group[row.order_date.replace(day=1), row.payment_method].append(
                row.total_amount
            )
    estimates = queries.approx_order_value_quantiles(spark, snapshot).collect()
    assert Counter(row[:2] for row in estimates) == Counter(amounts_by_group.keys())
    for month, method, row_count, *quantiles in estimates:
        amounts = sorted(amounts_by_group[month, method])
        assert row_count == len(amounts) and quantiles == sorted(quantiles)
        for level, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(amounts, quantile)
            upper_rank = bisect_right(amounts, quantile)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (level + 0.001) * row_count + 1
                and upper_rank >= (level - 0.001) * row_count - 1
            )


def test_all_heavy_hitters_are_found_with_bounded_count_error(spark, snapshot, fact):
    estimates = queries.approx_heavy_hitters(spark, snapshot).collect()
    for column in ("customer_id", "product_id"):
        exact_counts = Counter(
            key for row in fact if (key := getattr(row, column)) is not None
        )
        total, column_estimates = exact_counts.total(), [
            row for row in estimates if row.column_name == column
        ]
        heavy_hitters = {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        }
        assert heavy_hitters <= {row.key_value for row in column_estimates}
        for row in column_estimates:
            assert (
                row.total_rows == total and exact_counts[row.key_value] >= 0.004 * total
            )
            assert (
                abs(row.estimated_rows - exact_counts[row.key_value]) <= 0.001 * total
            )


def test_known_order_screen_has_no_false_negatives_and_few_false_positives(
    spark, snapshot, fact
):
    known_ids = {row.order_id for row in fact}
    incoming_ids = {
        row.order_id for row in read_snapshot_rows(snapshot, "lake_orders")
    } - {None}
    screened_rows = queries.approx_known_order_screen(spark, snapshot).collect()
    assert sorted(row.order_id for row in screened_rows) == sorted(incoming_ids)
    assert all(row.maybe_known for row in screened_rows if row.order_id in known_ids)
    false_positive_flags = [
        row.maybe_known for row in screened_rows if row.order_id not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
