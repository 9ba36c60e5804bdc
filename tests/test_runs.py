"""Test runs end to end: the quality gate, the audit log and recovery from a crash at any write."""

import logging
from decimal import Decimal

import pytest

from ordermart.dates import today, utc_now
from ordermart.errors import InvalidRequestError, MissingDaysError, QualityGateError
from ordermart.plans import audit
from ordermart.plans.rebuilds import CleansedRun
from ordermart.plans.recovery import RecoveryRun
from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.quality.gate import enforce_gate
from ordermart.reports.queries import daily_sales_series
from ordermart.schemas import (
    DAILY_SALES_METRICS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    REJECTED_FACT_ROWS,
    REJECTED_LAKE_ROWS,
    REJECTED_STAGING_ROWS,
    RUN_LOG,
    STAGING_ORDERS,
)
from ordermart.sources.table import Table
from ordermart.sources.warehouse import Warehouse
from tests.rows import (
    make_fact_row,
    write_to_lake,
    make_fact_df,
    jan,
    make_order,
    values,
)


def test_date_range_determines_run_mode():
    assert RunRequest.from_dates() == RunRequest(today())
    assert RunRequest.from_dates(jan(1), jan(3)) == RunRequest(
        jan(3), backfill_from=jan(1)
    )
    for start, end in ((jan(1), None), (None, jan(1)), (jan(2), jan(1))):
        with pytest.raises(InvalidRequestError):
            RunRequest.from_dates(start, end)


@pytest.mark.parametrize(
    ("rows", "check", "message"),
    [
        (
            [make_fact_row(None), make_fact_row("a"), make_fact_row("a")],
            "null_order_ids",
            "observed 1",
        ),
        (
            [make_fact_row("a", 1), make_fact_row("a", 2)],
            "duplicate_order_ids",
            "'a' x2",
        ),
        ([make_fact_row("a", 4)], "rows_loaded", "observed 0"),
        ([], "rows_loaded", "observed 0"),
    ],
)
def test_quality_gate_raises_on_first_failed_check(spark, rows, check, message):
    with pytest.raises(QualityGateError, match=message) as exc_info:
        enforce_gate(make_fact_df(spark, *rows), jan(5))
    assert exc_info.value.check_name == check


def test_quality_gate_only_warns_on_refunds_and_defaults_to_today(spark, caplog):
    refund = make_fact_row("a", order_date=today(), total_amount=Decimal("-1.00"))
    with caplog.at_level(logging.WARNING):
        check_results = enforce_gate(make_fact_df(spark, refund))
    assert [check.passed for check in check_results] == [True, True, True, False]
    assert "non_positive_amounts" in caplog.text


def test_quality_gate_failure_keeps_loaded_rows_and_previous_metrics(lake, warehouse):
    write_to_lake(lake, make_order("a", 1), make_order("b", 1))
    WarehouseRun(lake, warehouse, RunRequest(jan(1))).execute().raise_if_failed()
    write_to_lake(
        lake, make_order("twice", 2), make_order("twice", 2), make_order("c", 2)
    )
    result = WarehouseRun(lake, warehouse, RunRequest(jan(2))).execute()

    assert isinstance(result.failure, QualityGateError)
    assert warehouse.read(FACT_ORDERS).count() == 5
    assert values(warehouse.read(DAILY_SALES_METRICS)) == [
        (jan(1), 2, Decimal(40), Decimal(20))
    ]
    assert values(
        daily_sales_series(warehouse.spark, warehouse.root), "metric_date"
    ) == [jan(1)]
    run_log_df = warehouse.read(RUN_LOG).filter("start_time < end_time")
    assert values(run_log_df, "rows_processed", "status") == [
        (2, "success"),
        (3, "failed"),
    ]


def test_run_counts_existing_and_new_duplicates_but_not_resent_orders(
    spark, lake, warehouse
):
    warehouse.store(
        FACT_ORDERS,
        make_fact_df(spark, *[make_fact_row("old", 1)] * 3, make_fact_row("resent", 1)),
    )
    write_to_lake(
        lake,
        make_order("old", 2),
        *[make_order("resent", 2), make_order("new", 2)] * 2,
        make_order("once", 2)
    )
    failure = WarehouseRun(lake, warehouse, RunRequest(jan(2))).execute().failure
    assert str(failure).endswith("observed 2, such as 'old' x3, 'new' x2")


def test_audit_row_count_overflow_is_logged_and_stored_as_null(warehouse, caplog):
    progress = audit.RunProgress(
        "run", "job", jan(1), None, utc_now(), rows_processed=2**31
    )
    audit.log_run(warehouse, progress, audit.SUCCESS)
    assert values(warehouse.read(RUN_LOG), "rows_processed") == [None]
    assert "processed 2147483648 rows" in caplog.text


def test_recovery_republishes_metrics_after_interruption(spark, warehouse, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    warehouse.store(
        FACT_ORDERS,
        make_fact_df(
            spark, make_fact_row("a", 1), make_fact_row("a", 2), make_fact_row(None, 1)
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        original_replace = Table.replace
        patch.setattr(
            Table,
            "replace",
            lambda t, *a: (interrupt if t.spec == FACT_ORDERS else original_replace)(
                t, *a
            ),
        )
        RecoveryRun(warehouse, jan(2)).execute()
    assert warehouse.read(FACT_ORDERS).count() == 3

    assert RecoveryRun(warehouse, jan(2)).execute().failure.check_name == "rows_loaded"
    assert warehouse.read(DAILY_SALES_METRICS).isEmpty()
    RecoveryRun(warehouse, jan(1)).execute().raise_if_failed()
    assert values(warehouse.read(DAILY_SALES_METRICS)) == [
        (jan(1), 1, Decimal(20), Decimal(20))
    ]
    assert values(warehouse.read(REJECTED_FACT_ROWS), "reason") == [
        "duplicate_order_id",
        "null_order_id",
    ]
    assert values(warehouse.read(RUN_LOG), "status") == ["failed", "success"]


def test_backfill_with_missing_day_logs_failure_and_loads_nothing(lake, warehouse):
    write_to_lake(lake, make_order("a", 1))
    result = WarehouseRun(
        lake, warehouse, RunRequest.from_dates(jan(1), jan(2))
    ).execute()
    assert isinstance(result.failure, MissingDaysError)
    assert warehouse.read(STAGING_ORDERS).isEmpty()
    assert values(warehouse.read(RUN_LOG), "rows_processed", "status") == [
        (0, "failed")
    ]


def test_run_is_idempotent_when_interrupted_after_each_write(
    lake, warehouse, monkeypatch
):
    invalid_orders = [
        make_order("x", 2, price=float("inf")),
        make_order("y", 2, order_timestamp="never"),
    ]
    write_to_lake(
        lake,
        make_order("a", 1),
        make_order("b", 2),
        make_order("b", 2),
        make_order(None, 2),
        *invalid_orders
    )
    failure_points = [STAGING_ORDERS, REJECTED_STAGING_ROWS, DIM_PRODUCT, FACT_ORDERS]
    original_append = Table.append

    def append_then_interrupt(table, df, load_id):
        original_append(table, df, load_id)
        if failure_points and table.spec == failure_points[0]:
            failure_points.pop(0)
            raise KeyboardInterrupt

    monkeypatch.setattr(Table, "append", append_then_interrupt)
    for _ in range(len(failure_points)):
        with pytest.raises(KeyboardInterrupt):
            WarehouseRun(lake, warehouse, RunRequest(jan(2))).execute()
    result = WarehouseRun(lake, warehouse, RunRequest(jan(2))).execute()

    assert values(warehouse.read(FACT_ORDERS), "order_id") == ["a", "b", "b", None]
    assert values(warehouse.read(RUN_LOG), "run_id", "rows_processed") == [
        (result.run_id, 5)
    ]
    other_specs = (STAGING_ORDERS, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
    other_specs += (REJECTED_LAKE_ROWS, REJECTED_STAGING_ROWS)
    assert [warehouse.read(spec).count() for spec in other_specs] == [5, 1, 1, 2, 1, 1]


def test_rerun_repopulates_recreated_tables(spark, lake, warehouse):
    write_to_lake(lake, make_order("a", 1))
    WarehouseRun(lake, warehouse, RunRequest(jan(1))).execute().raise_if_failed()
    Warehouse.create(spark, warehouse.root, drop=True)
    WarehouseRun(lake, warehouse, RunRequest(jan(1))).execute().raise_if_failed()
    assert values(warehouse.read(FACT_ORDERS), "order_id") == ["a"]
    assert values(warehouse.read(RUN_LOG), "rows_processed") == [1]


def test_unexpected_error_is_logged_and_retry_resumes(lake, warehouse, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is unreachable")

    write_to_lake(lake, make_order("a", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "ordermart.plans.star.append_fact_and_find_repeats", raise_storage_error
        )
        WarehouseRun(lake, warehouse, RunRequest(jan(1))).execute()
    WarehouseRun(lake, warehouse, RunRequest(jan(1))).execute().raise_if_failed()
    assert values(warehouse.read(RUN_LOG), "status") == ["failed", "success"]
    assert (
        warehouse.read(STAGING_ORDERS).count()
        == warehouse.read(FACT_ORDERS).count()
        == 1
    )


def test_cleansing_keeps_or_quarantines_every_row(lake, warehouse):
    refund = make_order("refund", 2, price=-1.0)
    invalid_order = make_order("unfit", 1, order_timestamp="")
    write_to_lake(
        lake,
        make_order("a", 2),
        make_order("a", 1),
        make_order("a", 1),
        make_order(None, 1),
        refund,
        invalid_order,
    )
    CleansedRun(lake, warehouse).execute().raise_if_failed()
    assert values(warehouse.read(FACT_ORDERS), "order_id", "order_date") == [
        ("a", jan(1)),
        ("refund", jan(2)),
    ]
    assert values(warehouse.read(REJECTED_LAKE_ROWS), "reason") == [
        "bad_timestamp",
        "duplicate_order_id",
        "duplicate_order_id",
        "null_order_id",
    ]
