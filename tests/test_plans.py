"""Test the scans, shuffles and output ordering of the core reports."""

import re
from datetime import datetime
from functools import partial
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ordermart.functions.times import is_in_dates
from ordermart.operators.joins import join_lookup
from ordermart.operators.orders import filter_valid_orders
from ordermart.plans.repairs import merge_corrections
from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.registry import QUERIES
from ordermart.schemas import FACT_ORDERS, ORDER_UPLOADS
from ordermart.sources.lake import Lake
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.loads import StarLoader
from ordermart.streaming.monitors import check_batch
from ordermart.streaming.sessions import SESSION_CHANGES, compute_session_changes
from tests.rows import (
    make_fact_row,
    write_to_lake,
    make_fact_df,
    jan,
    make_lake_df,
    make_order,
    table,
    values,
)

HISTORY_ROWS = 20_000


@pytest.fixture
def rows_shuffled(spark):
    """Return a function that sums Spark's shuffle write records across all jobs run by a call."""

    def get_shuffle_write_records(stage_id: int) -> int:
        try:
            return (
                spark._jsc.sc()
                .statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
        except Py4JJavaError as error:
            # In a long session, Spark immediately evicts skipped stages from the status store.
            assert "No stage with id" in str(error)
            return 0

    def count_shuffled_rows(action) -> int:
        sc, job_group = spark.sparkContext, str(uuid4())
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(map(get_shuffle_write_records, stage_ids))

    return count_shuffled_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_products_by_revenue", {"product_id", "total_amount"}),
        ("repeat_customers", {"customer_id"}),
        ("duplicate_order_ids", {"order_id"}),
        ("quality_gate", {"order_id", "order_date", "total_amount"}),
        (
            "customer_analytics",
            {"order_id", "customer_id", "order_date", "total_amount"},
        ),
    ],
)
def test_single_scan_prunes_columns_and_aggregates_before_shuffle(
    spark, small_snapshot, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, small_snapshot))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_" in plan


@pytest.mark.parametrize(
    "name", ["top_products_report", "top_products_by_revenue", "run_history"]
)
def test_top_n_queries_avoid_global_sort(spark, small_snapshot, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_snapshot))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_snapshot, plan_of
):
    plan = plan_of(QUERIES["top_products_per_country"](spark, small_snapshot))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_date_filter_prunes_fact_partitions(spark, warehouse, plan_of):
    fact_df = warehouse.store(
        FACT_ORDERS, make_fact_df(spark, make_fact_row("a", 1), make_fact_row("b", 2))
    )
    plan = plan_of(fact_df.filter(is_in_dates("order_date", [jan(1)])))
    assert re.search(r"PartitionFilters: \[[^\]]*2026-01-01", plan)


def test_large_lookup_is_not_broadcast_and_each_side_shuffles_once(
    spread_spark, plan_of
):
    df = spread_spark.range(1000).select((F.col("id") % 2).alias("id"))
    plan = plan_of(
        join_lookup(df, spread_spark.range(1000).withColumn("x", F.lit(1)), "id")
    )
    assert "Broadcast" not in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("customer_analytics", "lifetime_value", True),
        ("repeat_customers", "orders", True),
        ("duplicate_order_ids", "occurrences", True),
        ("top_products_report", "total_revenue", True),
        ("top_products_by_revenue", "total_revenue", True),
        ("run_history", "start_time", True),
        ("daily_sales_series", "metric_date", False),
        ("daily_sales_trend", "metric_date", False),
    ],
)
def test_reports_are_sorted_with_nulls_last(
    spread_spark, awkward_snapshot, name, column, descending
):
    actual = [
        row[column] for row in QUERIES[name](spread_spark, awkward_snapshot).collect()
    ]
    sorted_non_null = sorted(
        (value for value in actual if value is not None), reverse=descending
    )
    assert sorted_non_null and actual[: len(sorted_non_null)] == sorted_non_null


def test_run_shuffles_existing_order_ids_once(spread_spark, tmp_path, rows_shuffled):
    warehouse = Warehouse.create(spread_spark, str(tmp_path))
    lake = Lake(spread_spark, warehouse.root)
    existing_rows = [
        make_fact_row(str(i // 2 * 2 if i < 9 else i), 1) for i in range(HISTORY_ROWS)
    ]
    warehouse.store(FACT_ORDERS, make_fact_df(spread_spark, *existing_rows))
    write_to_lake(lake, make_order("new", 2), make_order("77", 2))
    run = WarehouseRun(lake, warehouse, RunRequest(jan(2)))
    assert rows_shuffled(run.execute) == pytest.approx(HISTORY_ROWS, rel=0.01)


def test_corrections_shuffle_unchanged_rows_only_to_rewrite_their_partition(
    spread_spark, tmp_path, rows_shuffled
):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    existing_rows = [make_fact_row(str(i), 1 + i % 2) for i in range(HISTORY_ROWS)]
    warehouse.store(FACT_ORDERS, make_fact_df(spread_spark, *existing_rows))
    corrections = [
        make_order(order_id, 3, uploaded_at=datetime(2026, 2, 1))
        for order_id in ("77", "new")
    ]
    merge = partial(
        merge_corrections,
        warehouse,
        table(spread_spark, ORDER_UPLOADS, corrections),
        "fix",
    )
    assert rows_shuffled(merge) == pytest.approx(HISTORY_ROWS / 2, rel=0.01)
    counts_df = warehouse.read(FACT_ORDERS).groupBy("order_date").count()
    assert values(counts_df) == [
        (jan(1), HISTORY_ROWS / 2),
        (jan(2), HISTORY_ROWS / 2 - 1),
        (jan(3), 2),
    ]


@pytest.mark.parametrize("stream", ["star_load", "quality_monitor"])
def test_micro_batch_does_not_shuffle_previously_seen_ids(
    spread_spark, tmp_path, rows_shuffled, stream
):
    warehouse = Warehouse.create(spread_spark, str(tmp_path))
    loader = StarLoader(warehouse)
    process_batch = (
        loader.load if stream == "star_load" else partial(check_batch, warehouse)
    )
    process_batch(
        make_lake_df(
            spread_spark, *(make_order(str(i), 1) for i in range(HISTORY_ROWS))
        ),
        "1",
    )
    batch_df = make_lake_df(spread_spark, make_order("new", 2), make_order("77", 2))
    assert (
        0
        < rows_shuffled(lambda: (process_batch(batch_df, "2"), loader.compact("3")))
        < HISTORY_ROWS / 100
    )


def test_session_micro_batch_prunes_partitions_it_cannot_affect(
    spark, warehouse, plan_of
):
    def compute_changes_for_day(day: int):
        orders_df = filter_valid_orders(make_lake_df(spark, make_order("a", day)))
        return compute_session_changes(orders_df, warehouse.read(SESSION_CHANGES))

    warehouse.store(SESSION_CHANGES, compute_changes_for_day(1))
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2026-01-09", plan_of(compute_changes_for_day(9))
    )
