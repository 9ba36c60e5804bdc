"""Test publishing, uploading and listing daily lake partitions."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.errors import InvalidRequestError, SchemaMismatchError
from ordermart.plans.uploads import upload_file
from ordermart.quality.queries import lake_partition_listing
from ordermart.schemas import RAW_ORDER
from ordermart.sources.lake import check_schema
from tests.rows import (
    write_to_lake,
    jan,
    make_lake_df,
    make_order,
    values,
    write_orders,
)


def test_republishing_overwrites_only_matching_partition(spark, lake):
    lake.publish(
        make_lake_df(spark, make_order("a", 1), make_order("b", 2), make_order("c", 2))
    )
    lake.publish(make_lake_df(spark, make_order("d", 2)))
    assert values(lake.read(), "order_id", "partition_date") == [
        ("a", jan(1)),
        ("d", jan(2)),
    ]


def test_empty_lake_has_no_partitions_or_rows(spark, lake):
    assert lake.days() == []
    assert lake.read().dtypes == make_lake_df(spark).dtypes
    assert lake.read().count() == 0


def test_files_outside_partition_layout_are_ignored(lake):
    write_to_lake(lake, make_order("good", 1), make_order("later", 3))
    for invalid_path in (
        "date=2026-01-01/orders.parquet.bak",
        "date=2026-01-01/old/orders.parquet",
        "date=2026-01-02/_SUCCESS",
        "date=2026-02-30/orders.parquet",
        "date=latest/orders.parquet",
        "orders.parquet",
    ):
        write_orders(Path(lake.folder) / invalid_path, [make_order("stray")])
    assert lake.days() == [jan(1), jan(3)]
    assert lake.days(after=jan(1)) == [jan(3)]
    assert values(lake.read(), "order_id") == ["good", "later"]


def test_partition_listing_scans_live_lake_directories(spark, lake):
    lake.publish(make_lake_df(spark, make_order("a", 1)))
    for invalid_path in (
        "date=2026-01-02/orders.parquet.bak",
        "date=latest/orders.parquet",
    ):
        write_orders(Path(lake.folder) / invalid_path, [make_order("stray")])
    assert values(lake_partition_listing(spark, lake.root), "folder", "state") == [
        ("date=2026-01-01", "ready"),
        ("date=2026-01-02", "no_file"),
        ("date=latest", "malformed"),
    ]


def test_read_scans_only_requested_partitions(lake):
    write_to_lake(lake, make_order("a", 1), make_order("b", 2))
    assert [Path(file).parent.name for file in lake.read([jan(2)]).inputFiles()] == [
        "date=2026-01-02"
    ]


def test_upload_overwrites_or_creates_partition(lake, tmp_path):
    write_to_lake(lake, make_order("a", 1), make_order("b", 2))
    file = write_orders(tmp_path / "corrected.parquet", [make_order("new", 9)])
    upload_file(lake, file, jan(2))
    upload_file(lake, file, jan(3))
    assert values(lake.read(), "partition_date", "order_id") == [
        (jan(1), "a"),
        (jan(2), "new"),
        (jan(3), "new"),
    ]


def test_invalid_uploads_leave_lake_unchanged(lake, tmp_path):
    write_to_lake(lake, make_order("a", 1))
    invalid_file = tmp_path / "wrong.parquet"
    pq.write_table(pa.table({"order_id": ["a"], "price": ["9.99"]}), invalid_file)
    with pytest.raises(
        SchemaMismatchError, match="customer_id is missing.*price is string"
    ):
        upload_file(lake, str(invalid_file), jan(1))
    with pytest.raises(InvalidRequestError, match="no orders"):
        upload_file(lake, write_orders(tmp_path / "empty.parquet", []), jan(1))
    assert values(lake.read(), "order_id") == ["a"]


def test_schema_check_fails_on_type_mismatch_in_single_file(spark, lake):
    write_to_lake(lake, make_order("a", 1), make_order("b", 2))
    check_schema(spark, lake.paths(), RAW_ORDER)
    pq.write_table(
        pa.table({"price": ["9.99"]}), f"{lake.folder}/date=2026-01-02/more.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        check_schema(spark, lake.paths(), RAW_ORDER)
