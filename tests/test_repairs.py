"""Test corrections and repairs on a persisted, partitioned fact table."""

from datetime import datetime

from ordermart.plans.rebuilds import rebuild_history
from ordermart.plans.repairs import merge_corrections, repair_fact
from ordermart.plans.staging import stage_orders
from ordermart.plans.star import transform_staging
from ordermart.schemas import (
    FACT_ORDERS,
    ORDER_UPLOADS,
    REJECTED_FACT_ROWS,
    REJECTED_UPLOAD_ROWS,
    STAR_TABLES,
)
from ordermart.sources.warehouse import Warehouse
from tests.rows import (
    make_fact_row,
    make_fact_df,
    jan,
    make_lake_df,
    make_order,
    table,
    values,
)


def make_upload_row(order_id: str | None, day: int, hour: int = 0, **overrides) -> dict:
    return make_order(
        order_id, day, uploaded_at=datetime(2026, 2, 1, hour), **overrides
    )


def test_corrections_upsert_orders_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    fact_table = warehouse.table(FACT_ORDERS)
    rows = (
        make_fact_row("moved", 1),
        make_fact_row("moved", 2),
        make_fact_row("b", 1),
        make_fact_row(None, 2),
        make_fact_row("c", 9),
    )
    fact_table.append(make_fact_df(spark, *rows), "old")
    unaffected_files = {
        file for file in fact_table.read().inputFiles() if "2026-01-09" in file
    }
    versions = make_upload_row("moved", 3, hour=2, quantity=5), make_upload_row(
        "moved", 4, hour=1
    )
    uploads_df = table(
        spark,
        ORDER_UPLOADS,
        [*versions, make_upload_row("new", 1), make_upload_row(None, 1)],
    )

    outcomes_df = merge_corrections(warehouse, uploads_df, "fix")
    assert values(outcomes_df) == [("moved", "updated"), ("new", "inserted")]
    merged_rows = values(fact_table.read(), "order_id", "order_date", "quantity")
    assert merged_rows == [
        ("b", jan(1), 2),
        ("c", jan(9), 2),
        ("moved", jan(3), 5),
        ("new", jan(1), 2),
        (None, jan(2), 2),
    ]
    assert unaffected_files <= set(fact_table.read().inputFiles())
    assert values(warehouse.read(REJECTED_UPLOAD_ROWS), "reason") == ["null_order_id"]

    merge_corrections(warehouse, uploads_df, "again")
    assert (
        values(fact_table.read(), "order_id", "order_date", "quantity") == merged_rows
    )


def test_repair_loses_no_rows_and_is_idempotent(spark, warehouse):
    fact_table = warehouse.table(FACT_ORDERS)
    input_df = make_fact_df(
        spark,
        make_fact_row("a", 2),
        make_fact_row("a", 1),
        make_fact_row("a", 1),
        make_fact_row(None),
    )
    fact_table.append(input_df, "old")
    assert values(repair_fact(warehouse, "first")) == [("a", 3)]
    assert values(repair_fact(warehouse, "second")) == []
    assert values(fact_table.read(), "order_id", "order_date") == [("a", jan(1))]
    quarantined_df = warehouse.read(REJECTED_FACT_ROWS).drop("reason")
    assert values(fact_table.read().union(quarantined_df)) == values(input_df)


def test_rebuild_matches_incremental_daily_loads(spark, warehouse, tmp_path):
    orders_by_day = {
        1: [
            make_order("a", 1, country="DE"),
            make_order("a", 1, price=11.01),
            make_order(None, 1),
        ],
        2: [
            make_order("a", 2, product_id="prod_0002", customer_id="cust_00002"),
            make_order(
                "late",
                2,
                order_timestamp="2025-12-01T00:00:00",
                country="MX",
                price=99.0,
            ),
            make_order(None, 2, product_id="prod_0002", price=None),
        ],
    }
    for day, rows in orders_by_day.items():
        stage_orders(warehouse, make_lake_df(spark, *rows), str(day), replace=True)
        transform_staging(warehouse, str(day))
    rebuilt = Warehouse.create(spark, str(tmp_path / "rebuilt"))
    rebuild_history(rebuilt, make_lake_df(spark, *orders_by_day[1], *orders_by_day[2]))
    for spec in STAR_TABLES:
        assert values(rebuilt.read(spec)) == values(warehouse.read(spec))
