"""Read-only snapshots of the shop's tables.

A snapshot is either an export with one `NAME.parquet` per table or the root of a live lake and
warehouse. Reports read it in place. Jobs that modify tables run on an isolated *branch*, which
references the snapshot's data and stores only the job's writes. This allows dry runs against a
fact table of any size without copying or modifying it.
"""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.dates import DateRange
from ordermart.errors import InvalidRequestError
from ordermart.schemas import LAKE_ORDERS, TableSpec
from ordermart.sources import files
from ordermart.sources.lake import Lake
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.table import Table, read_parquet
from ordermart.sources.warehouse import Warehouse


class SplitSnapshot(str):
    """The root path of a live warehouse whose lake has a separate root."""

    lake_root: str

    def __new__(cls, root: str, lake_root: str) -> Self:
        snapshot = super().__new__(cls, root)
        snapshot.lake_root = lake_root
        return snapshot


def table_paths(spark: SparkSession, snapshot: str, spec: TableSpec) -> list[str]:
    """Return the data paths of a snapshot table."""
    lake = spec == LAKE_ORDERS and get_live_lake(spark, snapshot)
    return lake.paths() if lake else [_table_path(spark, snapshot, spec)]


def read_table(spark: SparkSession, snapshot: str, spec: TableSpec) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    lake = spec == LAKE_ORDERS and get_live_lake(spark, snapshot)
    return (
        lake.read()
        if lake
        else read_parquet(spark, spec, _table_path(spark, snapshot, spec))
    )


def read_tables(
    spark: SparkSession, snapshot: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple snapshot tables in the given order."""
    return [read_table(spark, snapshot, spec) for spec in specs]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch storage."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def branch_warehouse(
    spark: SparkSession, snapshot: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse with shallow clones of the given snapshot tables."""
    warehouse = create_scratch_warehouse(spark)
    for spec in specs:
        warehouse.table(spec).inherit(_table_path(spark, snapshot, spec))
    return warehouse


def copy_lake(
    spark: SparkSession, snapshot: str, date_range: DateRange | None = None
) -> Lake:
    """Copy the snapshot's orders to a scratch lake, optionally filtered to `date_range`."""
    orders_df = read_table(spark, snapshot, LAKE_ORDERS)
    if date_range:
        orders_df = orders_df.filter(
            F.col("partition_date").between(date_range.start, date_range.end)
        )
    lake = create_scratch_lake(spark)
    lake.publish(orders_df)
    return lake


def get_live_lake(spark: SparkSession, snapshot: str) -> Lake | None:
    """Return the snapshot's partitioned lake, or None if its orders are not stored in one."""
    if isinstance(snapshot, SplitSnapshot):
        return Lake(spark, snapshot.lake_root)
    lake = Lake(spark, snapshot)
    is_export = files.exists(spark, f"{snapshot}/{LAKE_ORDERS.name}.parquet")
    return lake if not is_export and lake.exists() else None


def get_or_copy_lake(
    spark: SparkSession, snapshot: str, date_range: DateRange | None = None
) -> Lake:
    """Return the snapshot's live lake for read-only use, falling back to `copy_lake`."""
    return get_live_lake(spark, snapshot) or copy_lake(spark, snapshot, date_range)


def _table_path(spark: SparkSession, snapshot: str, spec: TableSpec) -> str:
    export_path = f"{snapshot}/{spec.name}.parquet"
    paths = (
        [export_path]
        if files.exists(spark, export_path)
        else Table(spark, snapshot, spec).paths()
    )
    if len(paths) != 1:
        raise InvalidRequestError(f"{snapshot} holds no table {spec.name} of its own")
    return paths[0]
