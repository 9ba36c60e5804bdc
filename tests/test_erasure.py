"""Test that erasure removes the requested customer IDs from every file and preserves all orders."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart.plans.erasure import erase_customers
from ordermart.plans.metrics import daily_metrics
from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.schemas import (
    DIM_CUSTOMER,
    ERASURE_REQUESTS,
    FACT_ORDERS,
    ORDER_UPLOADS,
    REJECTED_LAKE_ROWS,
    STAGING_ORDERS,
)
from ordermart.sources.lake import Lake
from ordermart.sources.snapshot import branch_warehouse, copy_lake, read_table
from tests.rows import write_to_lake, jan, make_order, table, values


def list_parquet_files(*roots: str) -> set[Path]:
    return {
        path
        for root in roots
        for path in Path(root.removeprefix("file:")).rglob("*.parquet")
    }


def read_customer_ids(paths: set[Path]) -> set[str]:
    tables = (pq.ParquetFile(path).read().to_pydict() for path in paths)
    return {key for columns in tables for key in columns.get("customer_id", [])} - {
        None
    }


def test_erasure_removes_ids_from_all_files_and_is_idempotent(spark, awkward_snapshot):
    specs = (ORDER_UPLOADS, STAGING_ORDERS, FACT_ORDERS, DIM_CUSTOMER)
    lake = copy_lake(spark, awkward_snapshot)
    warehouse = branch_warehouse(spark, awkward_snapshot, *specs)
    requests_df = read_table(spark, awkward_snapshot, ERASURE_REQUESTS)
    metrics_before = values(daily_metrics(warehouse.read(FACT_ORDERS)))

    erase_customers(lake, warehouse, requests_df)
    files_after_erasure = list_parquet_files(lake.root, warehouse.root)
    assert "cust_00002" in read_customer_ids(files_after_erasure)
    assert read_customer_ids(files_after_erasure).isdisjoint(
        values(requests_df, "customer_id")
    )
    assert values(daily_metrics(warehouse.read(FACT_ORDERS))) == metrics_before
    erase_customers(lake, warehouse, requests_df)
    assert list_parquet_files(lake.root, warehouse.root) == files_after_erasure


def test_erasure_interrupted_during_partition_swap_loses_no_orders(
    spark, lake, warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_to_lake(
        lake,
        make_order("a", 1),
        make_order("b", 1, customer_id="stays"),
        make_order("unfit", 1, price=1e30),
    )
    WarehouseRun(lake, warehouse, RunRequest(jan(1))).execute().raise_if_failed()
    requests_df = table(spark, ERASURE_REQUESTS, [{"customer_id": "cust_00001"}])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Lake, "publish", raise_interrupt)
        patch.setattr("ordermart.sources.table.distinct_days", raise_interrupt)
        erase_customers(lake, warehouse, requests_df)
    # Simulate the worst case: old partitions are deleted before their replacements are in place.
    for path in list_parquet_files(lake.root, warehouse.table(FACT_ORDERS).folder()):
        path.unlink()

    erase_customers(lake, warehouse, requests_df)
    expected = [("a", None), ("b", "stays"), ("unfit", None)]
    assert values(lake.read(), "order_id", "customer_id") == expected
    assert (
        values(warehouse.read(FACT_ORDERS), "order_id", "customer_id") == expected[:2]
    )
    assert (
        values(warehouse.read(REJECTED_LAKE_ROWS), "order_id", "customer_id")
        == expected[2:]
    )
    active_files = list_parquet_files(warehouse.root) - list_parquet_files(
        *warehouse.obsolete_folders()
    )
    assert read_customer_ids(active_files) == {"stays"}
