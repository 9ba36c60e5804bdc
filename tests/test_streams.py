"""Test that streams produce the same tables regardless of file order, batching and failures."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.quality.constraints import find_foreign_key_orphans
from ordermart.registry import QUERIES, STREAMS
from ordermart.schemas import (
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDERS,
    REJECTED_LAKE_ROWS,
    STAGING_ORDERS,
)
from ordermart.sources.lake import Lake
from ordermart.sources.snapshot import branch_warehouse, create_scratch_lake
from ordermart.sources.warehouse import Warehouse
from ordermart.stated import get_expected_sql
from ordermart.streaming.feed import Feed
from ordermart.streaming.loads import ingest_staging, load_star
from ordermart.streaming.sessions import current_sessions
from ordermart.streaming.totals import CUSTOMER_PROFILES
from tests.compare import assert_matches_sql
from tests.rows import (
    make_fact_row,
    write_to_lake,
    make_fact_df,
    make_lake_df,
    make_order,
    values,
)
from tests.shops import write_snapshot

# Synthetic orders, some deliberately corrupt. The oldest day arrives last and restates the others.
ORDER_BATCHES = [
    [
        make_order("noon", 2),
        make_order("one o'clock", 2, order_timestamp="2026-01-02T13:00:00"),
        make_order("too late to join", 2, order_timestamp="2026-01-02T13:30:01"),
        make_order(None, 2),
        *(
            make_order(f"r{n}", 2, customer_id=None, product_id=f"p{n}", price=50.0)
            for n in range(10)
        ),
    ],
    [
        make_order("noon", 3, quantity=7),
        make_order("twice", 3, price=99.0),
        make_order("twice", 3, price=99.0),
        make_order("undated", 3, order_timestamp=None, country=None, price=-1.0),
        make_order("unloadable", 3, price=float("nan")),
    ],
    [
        make_order("first", 1, country="DE"),
        make_order("bridge", 1, order_timestamp="2026-01-02T12:30:00", quantity=9),
        make_order("twice", 1, order_timestamp="2026-01-03T12:00:00", price=99.0),
        make_order("malformed", 1, order_timestamp="yesterday"),
    ],
]
PRODUCT_PRICES = [{"product_id": "prod_0001", "avg_price": 10}]


class FailingFeed(Feed):
    """Stream config that fails after writing a micro-batch but before the checkpoint commit."""

    def start(self, name, stream_df, write_batch, *args, **kwargs):
        def write_then_fail(batch_df, load_id):
            write_batch(batch_df, load_id)
            raise OSError("the machine is gone")

        return super().start(name, stream_df, write_then_fail, *args, **kwargs)


def run_with_failures(config: Feed, name: str) -> Warehouse:
    *earlier_batches, last_batch = ORDER_BATCHES
    for batch in earlier_batches:
        write_to_lake(config.lake, *batch)
        STREAMS[name].start(config).awaitTermination()
    write_to_lake(config.lake, *last_batch)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        STREAMS[name].start(FailingFeed(**vars(config))).awaitTermination()
    for _ in ("the repeated batch", "a start without new files"):
        STREAMS[name].start(config).awaitTermination()
    return config.warehouse


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    tables = {"lake_orders": sum(ORDER_BATCHES, []), "dim_product": PRODUCT_PRICES}
    return write_snapshot(tmp_path_factory.mktemp("delivered"), tables)


@pytest.fixture(scope="module")
def streamed(spark, snapshot, start):
    """Map each stream name to a future of its warehouse after all batches are processed."""

    def run_stream(name: str) -> Warehouse:
        warehouse = branch_warehouse(spark, snapshot, DIM_PRODUCT)
        return run_with_failures(
            Feed(create_scratch_lake(spark), warehouse, compact_every=2), name
        )

    return {name: start(run_stream, name) for name in STREAMS}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_query_over_entire_lake(streamed, snapshot, name):
    result_df = STREAMS[name].read(streamed[name].result())
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, snapshot, get_expected_sql(QUERIES[f"stream_{name}"]))


def test_late_order_merges_two_sessions(streamed):
    sessions_df = current_sessions(streamed["order_sessions"].result())
    merged_session = (datetime(2026, 1, 2, 12), datetime(2026, 1, 2, 13), 3)
    assert merged_session in values(
        sessions_df, "session_start", "session_end", "total_orders"
    )


def test_rejected_rows_are_quarantined_exactly_once(streamed):
    def get_rejection_reasons(name: str) -> list[str]:
        return values(streamed[name].result().read(REJECTED_LAKE_ROWS), "reason")

    assert get_rejection_reasons("staging_ingest") == ["bad_price"]
    assert get_rejection_reasons("star_load") == [
        "bad_price",
        "bad_timestamp",
        "null_order_id",
    ]


def test_star_stream_preserves_referential_integrity(streamed):
    tables = map(streamed["star_load"].result().read, (FACT_ORDERS, *DIMENSIONS))
    assert find_foreign_key_orphans(*tables).isEmpty()


def test_compaction_drops_superseded_rows(streamed):
    profiles_df = streamed["customer_profiles"].result().read(CUSTOMER_PROFILES)
    assert values(profiles_df, "total_orders") == [7, 10]


def test_stream_with_trigger_interval_ingests_files_until_stopped(lake, warehouse):
    write_to_lake(lake, make_order("a", 2), make_order("b", 3))
    query = ingest_staging(Feed(lake, warehouse, interval="1 second", max_files=1))
    try:
        query.processAllAvailable()
        write_to_lake(lake, make_order("late", 2), name="more.parquet")
        write_to_lake(lake, make_order("backup", 2), name="orders.parquet.bak")
        query.processAllAvailable()
    finally:
        query.stop()
    staged_df = warehouse.table(STAGING_ORDERS).read_with_load_id()
    assert values(staged_df, "order_id") == ["a", "b", "late"]
    assert len(set(values(staged_df, "load_id"))) == 3


def test_overwritten_partition_fails_stream_until_restarted(spark, warehouse, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake, 100% made up"))
    for name in ("first", "second"):
        write_to_lake(lake, make_order(name, 1), name=f"{name} file.parquet")
        ingest_staging(Feed(lake, warehouse)).awaitTermination()
    lake.publish(
        make_lake_df(spark, make_order("first", 1), make_order("corrected", 1))
    )
    with pytest.raises(StreamingQueryException, match="date=2026-01-01 was replaced"):
        ingest_staging(Feed(lake, warehouse)).awaitTermination()
    assert values(warehouse.read(STAGING_ORDERS), "order_id") == ["first", "second"]

    ingest_staging(Feed(lake, warehouse, restart=True)).awaitTermination()
    assert values(warehouse.read(STAGING_ORDERS), "order_id") == ["corrected", "first"]
    assert f"{warehouse.root}/_streams/staging_ingest" in warehouse.obsolete_folders()


@pytest.mark.parametrize("name", ["staging_ingest", "star_load", "quality_monitor"])
def test_stream_repopulates_recreated_tables(spark, lake, warehouse, name):
    write_to_lake(lake, make_order("a", 1), make_order("b", 2))
    STREAMS[name].start(Feed(lake, warehouse)).awaitTermination()
    before = values(STREAMS[name].read(warehouse))
    Warehouse.create(spark, warehouse.root, drop=True)
    STREAMS[name].start(Feed(lake, warehouse)).awaitTermination()
    assert len(before) == 2 and values(STREAMS[name].read(warehouse)) == before


def test_star_stream_detects_external_changes_to_fact_table(spark, lake, warehouse):
    write_to_lake(lake, make_order("removed", 1))
    load_star(Feed(lake, warehouse)).awaitTermination()
    warehouse.store(FACT_ORDERS, make_fact_df(spark, make_fact_row("backfilled", 1)))
    write_to_lake(lake, make_order("removed", 2), make_order("backfilled", 2))
    load_star(Feed(lake, warehouse)).awaitTermination()
    assert values(warehouse.read(FACT_ORDERS), "order_id") == ["backfilled", "removed"]
