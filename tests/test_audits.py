"""Test audit and repair queries against hand-computed results and their intended outcomes."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermart.dates import DateRange
from ordermart.plans.staging import load_backfill, load_incremental
from ordermart.plans.star import transform_staging
from ordermart.quality.deliveries import backfill_plan, reconcile_loads
from ordermart.registry import QUERIES
from ordermart.schemas import FACT_ORDERS, STAGING_ORDERS, STAR_TABLES
from ordermart.sources.snapshot import branch_warehouse, copy_lake
from tests.rows import make_fact_row, jan, make_order, values
from tests.shops import write_snapshot


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on a snapshot containing only the given rows."""
    return lambda name, **tables: QUERIES[name](spark, write_snapshot(tmp_path, tables))


def to_staging_rows(*orders: dict) -> list[dict]:
    return [{**row, "price": Decimal(row["price"])} for row in orders]


def run(
    run_id: str, day: int, hours: tuple, status: str = "success", job: str = "north"
) -> dict:
    start, end = (hour and datetime(2026, 1, day, hour) for hour in hours)
    return {
        "run_id": run_id,
        "dag_name": job,
        "start_time": start,
        "end_time": end,
        "status": status,
    }


def test_watermark_is_latest_valid_order_date(ask):
    rows = to_staging_rows(
        make_order("a", 3),
        make_order("b", 7),
        make_order("c", order_timestamp="2026-01-09 12:00"),
    )
    assert values(ask("staging_watermark", staging_orders=rows)) == [(jan(7),)]


def test_staging_audit_covers_all_partitions_and_rows(ask):
    staged_once = make_order("once", 1)
    staged_twice = make_order("twice", 2)
    partial_staged = make_order("part", 3)
    partial_missing = make_order("rest", 3)
    resent = make_order("resent", 5)
    unstaged = make_order("unstaged", 8)
    lake_rows = [
        staged_once,
        staged_twice,
        partial_staged,
        partial_missing,
        make_order("none", 4),
        make_order("unfit", 7, country="x" * 9),
    ]
    lake_rows += [resent, {**resent, "partition_date": jan(6)}]
    lake_rows += [unstaged, {**unstaged, "partition_date": jan(9)}]
    staging_rows = to_staging_rows(
        staged_once, staged_twice, staged_twice, partial_staged, resent
    )
    assert values(
        ask("staging_load_audit", lake_orders=lake_rows, staging_orders=staging_rows)
    ) == [
        (jan(1), 1, 0, 1, 0, 0, 0, 0, "complete"),
        (jan(2), 1, 0, 1, 0, 0, 0, 1, "repeated"),
        (jan(3), 2, 0, 2, 0, 0, 1, 0, "partial"),
        (jan(4), 1, 0, 1, 0, 0, 1, 0, "absent"),
        (jan(5), 1, 0, 0, 1, 1, 0, 0, "uncertain"),
        (jan(6), 1, 0, 0, 1, 1, 0, 0, "uncertain"),
        (jan(7), 1, 1, 0, 0, 0, 0, 0, "unloadable"),
        (jan(8), 1, 0, 0, 1, 0, 1, 0, "absent"),
        (jan(9), 1, 0, 0, 1, 0, 1, 0, "absent"),
    ]


def test_backfill_plan_includes_staged_days_and_days_skipped_by_new_watermark(ask):
    future_dated = make_order("ahead", 2, order_timestamp="2026-01-06T12:00:00")
    lake_rows = [
        make_order("booked", 1),
        future_dated,
        *(make_order(f"day {day}", day) for day in (4, 5, 7)),
    ]
    tables = {"lake_orders": lake_rows, "staging_orders": to_staging_rows(lake_rows[2])}
    assert values(
        ask("backfill_plan", **tables, fact_orders=[make_fact_row("booked", 1)])
    ) == [
        (jan(2), jan(2), 1, Decimal(20), 0),
        (jan(4), jan(5), 1, Decimal(20), 1),
    ]
    assert ask(
        "backfill_plan",
        **tables,
        fact_orders=[make_fact_row("booked"), make_fact_row("ahead")],
    ).isEmpty()


def test_backfill_plan_loads_all_orders_in_one_pass(spark, medium_snapshot):
    lake = copy_lake(spark, medium_snapshot)
    warehouse = branch_warehouse(spark, medium_snapshot, STAGING_ORDERS, *STAR_TABLES)

    def read_tables() -> tuple:
        return lake.read(), warehouse.read(STAGING_ORDERS), warehouse.read(FACT_ORDERS)

    for start, end in values(backfill_plan(*read_tables()), "start_date", "end_date"):
        load_backfill(lake, warehouse, DateRange(start, end), str(start))
        transform_staging(warehouse, str(start))
    load_incremental(lake, warehouse, "daily")
    transform_staging(warehouse, "daily")
    assert backfill_plan(*read_tables()).isEmpty()
    assert (
        reconcile_loads(*read_tables())
        .filter("unloaded_rows + staged_rows > 0")
        .isEmpty()
    )


def test_near_match_keys_are_normalized_on_both_sides(ask):
    key_variants = [
        "CUST_A",
        "cust_a",
        "cust_a",
        "CUST_A ",
        "CUST_A\xa0",
        "CUST _A",
        "b",
        "B",
        None,
    ]
    matches_df = ask(
        "misspelt_keys",
        fact_orders=[
            make_fact_row("a", customer_id=variant) for variant in key_variants
        ],
        dim_customer=[
            {"customer_id": key} for key in ("CUST_A", "CUST_A", "b", "B", None)
        ],
        dim_product=[{"product_id": "\tPROD_0001"}],
    )
    assert values(matches_df) == [
        ("customer_id", "CUST_A ", "CUST_A", 1, Decimal(20)),
        ("customer_id", "CUST_A\xa0", "CUST_A", 1, Decimal(20)),
        ("customer_id", "cust_a", "CUST_A", 2, Decimal(40)),
        ("product_id", "prod_0001", "\tPROD_0001", 9, Decimal(180)),
    ]


def test_volume_check_compares_to_median_of_prior_delivered_days(ask):
    volumes = {1: 10, 2: 20, 4: 7, 5: 21, 20: 1}
    lake_rows = [
        make_order("a", day) for day, count in volumes.items() for _ in range(count)
    ]
    daily_results = values(ask("lake_volume_check", lake_orders=lake_rows))
    assert daily_results[:5] + daily_results[-1:] == [
        (jan(1), 10, None, "first"),
        (jan(2), 20, 10, "usual"),
        (jan(3), 0, 15, "missing"),
        (jan(4), 7, 15, "low"),
        (jan(5), 21, 10, "high"),
        (jan(20), 1, None, "first"),
    ]


def test_missed_run_days_span_first_job_run_to_last_log_date(ask):
    log = [
        run("a", 1, (6, 7)),
        run("b", 3, (6, None), "failed"),
        run("c", 3, (7, 8), "failed"),
    ]
    log += [
        run("d", 4, (6, 7), "failed"),
        run("e", 4, (7, 8)),
        run("f", 5, (6, 7), job="south"),
    ]
    assert values(ask("missed_run_days", run_log=log)) == [
        ("north", jan(2), 0),
        ("north", jan(3), 2),
        ("north", jan(5), 0),
    ]


def test_runs_overlap_only_when_started_during_another_run_of_same_job(ask):
    hours = {
        "long": (1, 9),
        "inside": (2, 5),
        "third": (3, None),
        "after": (5, 6),
        "next": (9, 10),
    }
    log = [
        *(run(run_id, 1, span) for run_id, span in hours.items()),
        run("x", 1, (2, 3), job="south"),
    ]
    overlaps = values(
        ask("overlapping_runs", run_log=log), "run_id", "runs_in_progress"
    )
    assert overlaps == [("after", 1), ("inside", 1), ("third", 2)]


def test_pruning_keeps_rows_with_missing_dimension_keys(ask):
    rows = [
        make_order("done", 1),
        make_order("buyer", 1, customer_id="new"),
        make_order("date", 2),
    ]
    rows += [
        make_order("product", 1, product_id="new"),
        make_order("unnamed", 1, customer_id=None),
    ]
    retained_df = ask(
        "staging_prune",
        staging_orders=to_staging_rows(
            *rows, make_order("latest", 3), make_order("unbooked", 1)
        ),
        fact_orders=[make_fact_row(row["order_id"]) for row in rows]
        + [make_fact_row("latest")],
        dim_customer=rows[:1],
        dim_product=rows[:1],
        dim_date=[{"date_key": jan(1)}, {"date_key": jan(3)}],
    )
    assert values(retained_df, "order_id") == [
        "buyer",
        "date",
        "latest",
        "product",
        "unbooked",
    ]


def test_dim_product_repair_keeps_existing_price_or_falls_back_to_mean(ask):
    prices = [("frozen", 7), ("frozen", 5), ("unpriced", None), (None, 1)]
    sales = [("frozen", 9), ("unpriced", 3), ("new", 1), ("new", 2)]
    repaired_df = ask(
        "dim_product_repair",
        dim_product=[{"product_id": key, "avg_price": price} for key, price in prices],
        fact_orders=[
            make_fact_row("a", product_id=key, price=price) for key, price in sales
        ],
    )
    assert values(repaired_df) == [
        ("frozen", 5),
        ("new", Decimal("1.5")),
        ("unpriced", 3),
    ]


def test_dim_date_repair_adds_missing_fact_dates(ask):
    fact_rows = [
        make_fact_row("a", 1),
        make_fact_row("b", order_date=date(2025, 12, 28)),
        make_fact_row("c", None),
    ]
    assert values(
        ask("dim_date_repair", dim_date=[{"date_key": jan(1)}], fact_orders=fact_rows)
    ) == [
        (date(2025, 12, 28), 0, 12, 4, 2025, True),
        (jan(1), None, None, None, None, None),
    ]


def test_metrics_reconciliation_classifies_every_date(ask):
    def make_metrics_row(day: int | None, revenue: str = "20") -> dict:
        measures = {
            "total_orders": 1,
            "revenue": Decimal(revenue),
            "avg_order_value": 20,
        }
        return {"metric_date": day and jan(day), **measures}

    metrics_rows = [
        *map(make_metrics_row, (1, 3, 3, 5, None)),
        make_metrics_row(2, "20.01"),
    ]
    fact_rows = [make_fact_row("a", day) for day in (1, 2, 3, 4, None)]
    reconciliation_df = ask(
        "metrics_reconciliation",
        daily_sales_metrics=metrics_rows,
        fact_orders=fact_rows,
    )
    assert values(reconciliation_df, "metric_date", "state", "key_fault") == [
        (jan(1), "current", False),
        (jan(2), "stale", False),
        (jan(3), "repeated", True),
        (jan(4), "missing", False),
        (jan(5), "orphaned", False),
        (None, "current", True),
    ]
