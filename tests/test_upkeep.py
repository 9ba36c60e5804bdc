"""Tests that pruning, compaction and key repairs do not affect later runs or reports."""

import pytest
from pyspark.sql import functions as F

from ordermart.plans.queries import fact_compaction
from ordermart.plans.repairs import repair_star
from ordermart.plans.staging import load_incremental
from ordermart.plans.star import transform_staging
from ordermart.plans.upkeep import compact_fact, list_data_files, prune_staging
from ordermart.quality.constraints import find_foreign_key_orphans, primary_key_report
from ordermart.schemas import DIMENSIONS, FACT_ORDERS, STAGING_ORDERS, STAR_TABLES
from ordermart.sources.snapshot import branch_warehouse, read_table
from tests.rows import (
    make_fact_row,
    write_to_lake,
    make_fact_df,
    jan,
    make_order,
    values,
)


def test_pruning_preserves_watermark_and_rows_missing_from_fact(lake, warehouse):
    write_to_lake(
        lake,
        make_order("old", 1),
        make_order("unfit", 1, order_timestamp=""),
        make_order("latest", 2),
    )
    load_incremental(lake, warehouse, "load")
    transform_staging(warehouse, "load")
    prune_staging(warehouse)
    assert values(warehouse.read(STAGING_ORDERS), "order_id") == ["latest", "unfit"]
    assert load_incremental(lake, warehouse, "next").days == ()


def test_pruning_does_not_change_transform_output(spark, medium_snapshot):
    tables = (STAGING_ORDERS, *STAR_TABLES)
    unpruned, pruned = (
        branch_warehouse(spark, medium_snapshot, *tables) for _ in range(2)
    )
    prune_staging(pruned)
    assert (
        pruned.read(STAGING_ORDERS).count()
        < 0.8 * unpruned.read(STAGING_ORDERS).count()
    )
    for warehouse in (unpruned, pruned):
        transform_staging(warehouse, "load")
    for spec in STAR_TABLES:
        assert values(pruned.read(spec)) == values(unpruned.read(spec))


def test_compaction_uses_target_file_size_and_resumes_after_interruption(
    spark, warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    fact = warehouse.table(FACT_ORDERS)
    for load_id in range(5):
        fact.append(
            make_fact_df(spark, *(make_fact_row(f"{load_id}-{n}") for n in range(20))),
            str(load_id),
        )
    rows_before = values(fact.read_with_load_id())
    total_bytes = sum(values(list_data_files(fact), "length"))
    assert compact_fact(warehouse, total_bytes // 6) == []
    assert (
        compact_fact(warehouse, total_bytes // 2 + 1) == [jan(5)]
        and list_data_files(fact).count() == 2
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("ordermart.sources.table.distinct_days", raise_interrupt)
        compact_fact(warehouse)
    compact_fact(warehouse)
    fact.append(make_fact_df(spark), "accepted again")
    assert (
        list_data_files(fact).count() == 1
        and values(fact.read_with_load_id()) == rows_before
    )


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(spark, warehouse):
    fact = warehouse.table(FACT_ORDERS)
    assert compact_fact(warehouse) == []
    fact.append(
        make_fact_df(
            spark,
            make_fact_row("a", 1),
            make_fact_row("b", 2),
            make_fact_row("c", None),
        ),
        "first",
    )
    fact.append(
        make_fact_df(spark, make_fact_row("a", 1), make_fact_row("d", None)), "late"
    )
    rows_before = values(fact.read_with_load_id())

    assert set(compact_fact(warehouse)) == {jan(1), None}
    files = sorted(fact.read().inputFiles())
    assert len(files) == 3 and values(fact.read_with_load_id()) == rows_before
    assert compact_fact(warehouse) == [] and sorted(fact.read().inputFiles()) == files


@pytest.mark.parametrize("shop", ["awkward_snapshot", "empty_snapshot"])
def test_fact_compaction_merges_multiple_loads_into_one_file_per_partition(
    spark, request, shop
):
    snapshot = request.getfixturevalue(shop)
    orders_by_date = read_table(spark, snapshot, FACT_ORDERS).groupBy("order_date")
    expected_df = orders_by_date.agg(
        F.count("*"), F.sum("total_amount"), F.lit(2), F.lit(1)
    )
    assert values(fact_compaction(spark, snapshot)) == values(expected_df)


def test_primary_and_foreign_key_constraints_pass_after_repair(spark, small_snapshot):
    warehouse = branch_warehouse(spark, small_snapshot, *STAR_TABLES)

    def check_key_constraints() -> tuple[bool, bool]:
        report_df = primary_key_report(
            (spec, warehouse.read(spec)) for spec in STAR_TABLES
        )
        orphans_df = find_foreign_key_orphans(
            *map(warehouse.read, (FACT_ORDERS, *DIMENSIONS))
        )
        return all(values(report_df, "passed")), orphans_df.isEmpty()

    assert check_key_constraints() == (False, False)
    repair_star(warehouse, "repair")
    assert check_key_constraints() == (True, True)
