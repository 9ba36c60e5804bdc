"""Test staging loads and star schema transforms on small datasets."""

from decimal import Decimal

import pytest

from ordermart.dates import DateRange
from ordermart.errors import InvalidRequestError, MissingDaysError
from ordermart.plans.metrics import daily_metrics, merge_metrics, refresh_metrics
from ordermart.plans.staging import (
    LoadReport,
    load_backfill,
    load_incremental,
    stage_orders,
)
from ordermart.plans.star import transform_staging
from ordermart.schemas import (
    DAILY_SALES_METRICS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    REJECTED_LAKE_ROWS,
    REJECTED_STAGING_ROWS,
    STAGING_ORDERS,
)
from tests.rows import (
    make_fact_row,
    write_to_lake,
    make_fact_df,
    jan,
    make_lake_df,
    make_order,
    values,
)


def read_staged_ids(warehouse) -> list:
    return values(warehouse.read(STAGING_ORDERS), "order_id")


def load_and_transform(warehouse, load_id, *rows):
    stage_orders(warehouse, make_lake_df(warehouse.spark, *rows), load_id)
    transform_staging(warehouse, load_id)


def test_incremental_load_reads_only_partitions_after_watermark(lake, warehouse):
    write_to_lake(
        lake,
        make_order("a", 1),
        make_order("c", 3),
        make_order("unfit", 3, price=float("nan")),
    )
    assert load_incremental(lake, warehouse, "first") == LoadReport((jan(1), jan(3)), 2)
    assert values(warehouse.read(REJECTED_LAKE_ROWS), "order_id", "reason") == [
        ("unfit", "bad_price")
    ]

    files_before = warehouse.read(STAGING_ORDERS).inputFiles()
    write_to_lake(lake, make_order("late file", 2))
    assert load_incremental(lake, warehouse, "second") == LoadReport((), 0)
    assert warehouse.read(STAGING_ORDERS).inputFiles() == files_before

    write_to_lake(
        lake, make_order("late row", 4, order_timestamp="2026-01-01T00:00:00")
    )
    assert load_incremental(lake, warehouse, "third") == LoadReport((jan(4),), 1)
    assert read_staged_ids(warehouse) == ["a", "c", "late row"]


def test_backfill_overwrites_staging_and_rewinds_watermark(lake, warehouse):
    write_to_lake(lake, *(make_order(str(day), day) for day in range(1, 6)))
    load_incremental(lake, warehouse, "all")
    load_backfill(lake, warehouse, DateRange(jan(2), jan(3)), "range")
    assert read_staged_ids(warehouse) == ["2", "3"]
    assert load_incremental(lake, warehouse, "catch up").days == (jan(4), jan(5))


def test_invalid_backfill_fails_before_modifying_staging(lake, warehouse):
    write_to_lake(lake, make_order("a", 1), make_order("c", 3))
    load_incremental(lake, warehouse, "all")
    with pytest.raises(MissingDaysError, match="2026-01-02"):
        load_backfill(lake, warehouse, DateRange(jan(1), jan(2)), "gap")
    with pytest.raises(InvalidRequestError):
        DateRange(jan(3), jan(1))
    assert read_staged_ids(warehouse) == ["a", "c"]


def test_dimensions_keep_first_loaded_values(warehouse):
    load_and_transform(
        warehouse,
        "first",
        make_order("b", 6, country="DE", price=10.01),
        make_order("a", 5, country="FR"),
    )
    load_and_transform(
        warehouse, "second", make_order("earlier", 1, country="MX", price=99.0)
    )
    assert values(warehouse.read(DIM_CUSTOMER)) == [("cust_00001", "FR", jan(5))]
    assert values(warehouse.read(DIM_PRODUCT)) == [("prod_0001", Decimal("10.01"))]
    assert values(warehouse.read(DIM_DATE), "date_key") == [jan(1), jan(5), jan(6)]


def test_fact_load_keeps_duplicates_of_new_ids_and_always_appends_null_ids(warehouse):
    undated_order = make_order("undated", order_timestamp=None)
    invalid_order = make_order("unfit", order_timestamp="yesterday")
    load_and_transform(
        warehouse,
        "first",
        make_order("a"),
        make_order("a"),
        make_order(None),
        undated_order,
        invalid_order,
    )
    assert values(warehouse.read(REJECTED_STAGING_ROWS), "reason") == ["bad_timestamp"]
    load_and_transform(
        warehouse, "second", make_order("a", 9, quantity=7), make_order("A")
    )
    assert values(
        warehouse.read(FACT_ORDERS), "order_id", "order_date", "quantity"
    ) == [
        ("A", jan(5), 2),
        ("a", jan(5), 2),
        ("a", jan(5), 2),
        ("undated", None, 2),
        (None, jan(5), 2),
        (None, jan(5), 2),
    ]


def test_merged_metrics_match_full_refresh(spark, warehouse):
    fact_table = warehouse.table(FACT_ORDERS)
    fact_table.append(
        make_fact_df(
            spark,
            make_fact_row("a", 1),
            make_fact_row("b", 2),
            make_fact_row("c", None),
        ),
        "old",
    )
    refresh_metrics(warehouse, fact_table.read())
    fact_table.append(
        make_fact_df(
            spark,
            make_fact_row("d", 2),
            make_fact_row("e", 3),
            make_fact_row(None, None),
        ),
        "new",
    )
    for _ in range(2):
        assert set(merge_metrics(warehouse, "new")) == {jan(2), jan(3), None}
        assert values(warehouse.read(DAILY_SALES_METRICS)) == values(
            daily_metrics(fact_table.read())
        )
