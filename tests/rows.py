"""Helpers for building small test tables. All orders, customers and products are synthetic."""

from collections import namedtuple
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.schemas import (
    FACT_ORDERS,
    LAKE_ORDERS,
    RAW_ORDER,
    TableSpec,
    to_struct_type,
)
from ordermart.sources.lake import Lake


def jan(day: int) -> date:
    return date(2026, 1, day)


def make_order(order_id: str | None, day: int = 5, **overrides) -> dict:
    """Build a valid lake row with its timestamp and partition on the given day of January 2026."""
    return {
        "order_id": order_id,
        "customer_id": "cust_00001",
        "product_id": "prod_0001",
        "order_timestamp": f"{jan(day)}T12:00:00",
        "price": 10.0,
        "quantity": 2,
        "payment_method": "paypal",
        "country": "US",
        "partition_date": jan(day),
        **overrides,
    }


def make_fact_row(order_id: str | None, day: int | None = 5, **overrides) -> dict:
    """Build the fact row corresponding to an order from `make_order`."""
    return {
        "order_id": order_id,
        "customer_id": "cust_00001",
        "product_id": "prod_0001",
        "order_date": day and jan(day),
        "quantity": 2,
        "price": Decimal("10.00"),
        "total_amount": Decimal("20.00"),
        "payment_method": "paypal",
        **overrides,
    }


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec.schema, rows), spec.schema)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as "key string, value int"."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_lake_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, LAKE_ORDERS, rows)


def make_fact_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, FACT_ORDERS, rows)


def write_orders(path: Path, rows: Iterable[Mapping]) -> str:
    """Write a Parquet file with the eight raw order columns, simulating a storefront upload."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(to_struct_type(RAW_ORDER), rows), path)
    return str(path)


def write_to_lake(lake: Lake, *rows: Mapping, name: str = "orders.parquet") -> None:
    """Write the rows to the lake, one file per date partition."""
    for day in sorted({row["partition_date"] for row in rows}):
        partition_rows = (row for row in rows if row["partition_date"] == day)
        write_orders(Path(lake.folder) / f"date={day}" / name, partition_rows)


def read_snapshot_rows(snapshot_dir: str, name: str) -> list:
    """Read a snapshot table as named tuples, without Spark."""
    arrow_table = pq.read_table(f"{snapshot_dir}/{name}.parquet")
    return list(
        map(
            namedtuple(name, arrow_table.column_names),
            *arrow_table.to_pydict().values(),
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples (or scalars if one column is named), sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
