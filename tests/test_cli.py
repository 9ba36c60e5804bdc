"""End-to-end CLI tests, from initializing an empty directory to displaying the dashboard."""

import shlex
from datetime import datetime

import pytest

from ordermart.cli import main
from ordermart.schemas import (
    DAILY_SALES_METRICS,
    DIM_DATE,
    ERASURE_REQUESTS,
    FACT_ORDERS,
    ORDER_UPLOADS,
    RUN_LOG,
    STAGING_ORDERS,
)
from ordermart.sources.lake import Lake
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.totals import current_daily_metrics
from tests.rows import write_to_lake, jan, make_order, table, values, write_orders

TWO_DAY_ARGS = "--start 2026-01-01 --end 2026-01-02"


@pytest.fixture
def shop(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "shop"))


def status(warehouse: Warehouse, command: str) -> int:
    return main([warehouse.root, *shlex.split(command)])


def run(warehouse: Warehouse, *commands: str) -> None:
    for command in commands:
        assert status(warehouse, command) == 0, command


def write_two_days_to_lake(spark, root: str, orders_per_day: int) -> None:
    order_keys = [(day, index) for day in (1, 2) for index in range(orders_per_day)]
    write_to_lake(
        Lake(spark, root),
        *(make_order(f"{day}-{n}", day, product_id=f"p{n}") for day, n in order_keys),
    )


def test_new_warehouse_loads_and_reports_end_to_end(spark, shop, tmp_path, capsys):
    write_two_days_to_lake(spark, shop.root, 50)
    run(shop, "init", f"run {TWO_DAY_ARGS}", "dashboard")
    metrics_df = shop.read(DAILY_SALES_METRICS)
    assert values(metrics_df, "metric_date", "total_orders") == [
        (jan(1), 50),
        (jan(2), 50),
    ]
    assert values(shop.read(RUN_LOG), "rows_processed", "status") == [(100, "success")]
    assert "revenue_per_order" in capsys.readouterr().out

    run(shop, f"query top_products_by_revenue --count 3 --output {tmp_path}/best")
    assert spark.read.parquet(f"{tmp_path}/best").count() == 3
    run(shop, "query lake_load_plan", "sql 'SELECT count(*) + 23 FROM fact_orders'")
    stdout = capsys.readouterr().out
    assert "passed" in stdout and "123" in stdout

    run(shop, "train daily_revenue --cutoff 2026-01-01")
    assert "predicted_revenue" in capsys.readouterr().out

    old_staging_dir = shop.table(STAGING_ORDERS).folder()
    run(shop, "prune", "obsolete")
    assert shop.read(STAGING_ORDERS).count() == 50
    assert old_staging_dir in capsys.readouterr().out.splitlines()


def test_failed_check_passes_after_repair(shop, tmp_path):
    file = write_orders(
        tmp_path / "day.parquet", [make_order("twice"), make_order("twice")]
    )
    run(shop, "init", f"upload {file} --date 2026-01-05", "load", "transform")
    assert status(shop, "check --date 2026-01-05") == 1
    run(shop, "repair", "check --date 2026-01-05", "metrics")
    assert values(shop.read(FACT_ORDERS), "order_id") == ["twice"]
    assert values(shop.read(DAILY_SALES_METRICS), "total_orders") == [1]


def test_cleanse_logs_rejected_row_count_and_reason(shop, tmp_path, caplog):
    file = write_orders(
        tmp_path / "day.parquet", [make_order("a"), make_order(None), make_order(None)]
    )
    run(shop, "init", f"upload {file} --date 2026-01-05", "cleanse")
    assert "set aside 2 rows: null_order_id" in caplog.text


def test_correction_updates_order_date_and_extends_dim_date(spark, shop, tmp_path):
    file = write_orders(tmp_path / "day.parquet", [make_order("a", 5)])
    corrected_order = make_order("a", 6, uploaded_at=datetime(2026, 2, 1))
    table(spark, ORDER_UPLOADS, [corrected_order]).write.parquet(f"{tmp_path}/uploads")
    run(shop, "init", f"upload {file} --date 2026-01-05", "rebuild")
    run(shop, f"correct {tmp_path}/uploads", "compact")
    assert values(shop.read(FACT_ORDERS), "order_date") == [jan(6)]
    assert values(shop.read(DIM_DATE), "date_key") == [jan(5), jan(6)]


def test_stream_produces_metrics_and_requires_restart_after_upload(
    spark, shop, tmp_path, capsys
):
    write_two_days_to_lake(spark, shop.root, 77)
    run(shop, "init", "stream daily_metrics", "live daily_metrics")
    assert capsys.readouterr().out.count("|77 ") == 2

    file = write_orders(tmp_path / "day.parquet", [make_order("corrected", 2)])
    run(shop, f"upload {file} --date 2026-01-02")
    assert status(shop, "stream daily_metrics") == 1
    run(shop, "stream daily_metrics --restart")
    assert values(current_daily_metrics(shop), "total_orders") == [1, 77]


def test_query_and_erase_use_custom_lake_path(spark, shop, tmp_path):
    lake_root = str(tmp_path / "elsewhere")
    write_two_days_to_lake(spark, lake_root, 3)
    run(
        shop,
        "init",
        f"--lake {lake_root} query lake_load_plan --output {tmp_path}/plan",
    )
    assert values(spark.read.parquet(f"{tmp_path}/plan"), "state") == ["pending"] * 2

    table(spark, ERASURE_REQUESTS, [make_order(None)]).write.parquet(
        f"{tmp_path}/requests"
    )
    run(shop, f"--lake {lake_root} erase {tmp_path}/requests")
    assert values(Lake(spark, lake_root).read(), "customer_id") == [None] * 6


@pytest.mark.parametrize(
    "command",
    [
        "run --start 2026-01-01",
        "load --start 2026-01-02 --end 2026-01-01",
        f"load {TWO_DAY_ARGS}",
        "query repeat_customers --count 3",
        "sql 'SELECT assert_true(false)'",
        "recover --date 2026-01-01",
    ],
)
def test_invalid_request_exits_with_status_one(shop, command):
    run(shop, "init")
    assert status(shop, command) == 1


def test_run_fails_on_uninitialized_warehouse(shop):
    assert status(shop, "run") == 1
