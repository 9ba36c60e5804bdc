"""Schemas, keys and partitioning for the lake and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
DAY_REVENUE = DecimalType(14, 2)
REVENUE = DecimalType(22, 2)
GRAND_TOTAL = DecimalType(24, 2)

# Documented values and ranges for an order's payment method, country, unit price and quantity.
PAYMENT_METHODS = ("credit_card", "paypal", "debit_card", "stripe", "apple_pay")
COUNTRIES = ("US", "UK", "CA", "DE", "FR", "AU", "IN", "BR", "SG", "MX")
PRICE_RANGE = (5, 500)
QUANTITY_RANGE = (1, 10)

# Maximum string length, in code points, for each staging column.
TEXT_LIMITS = {
    "order_id": 64,
    "customer_id": 32,
    "product_id": 32,
    "order_timestamp": 32,
    "payment_method": 32,
    "country": 8,
}
# Maximum string length, in code points, for each audit log column.
RUN_TEXT_LIMITS = {"run_id": 64, "dag_name": 128, "status": 16}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types, primary key (not enforced) and date partition column."""

    name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @classmethod
    def for_rows(cls, name: str, df: DataFrame) -> Self:
        """Create an unpartitioned table spec from a DataFrame's schema."""
        return cls(name, {field.name: field.dataType for field in df.schema})

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return to_struct_type(self.types)


def to_struct_type(types: Mapping[str, DataType]) -> StructType:
    """Build a StructType of nullable fields from a mapping of column names to types."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


RAW_ORDER = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "product_id": TEXT,
    "order_timestamp": TEXT,
    "price": DOUBLE,
    "quantity": BIGINT,
    "payment_method": TEXT,
    "country": TEXT,
}
ORDER_COLUMNS = list(RAW_ORDER)

LAKE_ORDERS = TableSpec("lake_orders", {**RAW_ORDER, "partition_date": DATE})
ORDER_UPLOADS = TableSpec(
    "order_uploads", {**LAKE_ORDERS.types, "uploaded_at": TIMESTAMP}
)
LAKE_OBJECTS = TableSpec(
    "lake_objects", {"object_key": TEXT, "last_modified": TIMESTAMP}
)
ERASURE_REQUESTS = TableSpec(
    "erasure_requests", {"customer_id": TEXT, "requested_at": TIMESTAMP}
)

STAGING_ORDERS = TableSpec(
    "staging_orders", {**RAW_ORDER, "price": PRICE, "quantity": INT}
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {"customer_id": TEXT, "country": TEXT, "first_seen_date": DATE},
    key=("customer_id",),
)
DIM_PRODUCT = TableSpec(
    "dim_product", {"product_id": TEXT, "avg_price": PRICE}, key=("product_id",)
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": DATE,
        "day_of_week": INT,
        "month": INT,
        "quarter": INT,
        "year": INT,
        "is_weekend": BOOLEAN,
    },
    key=("date_key",),
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "product_id": TEXT,
        "order_date": DATE,
        "quantity": INT,
        "price": PRICE,
        "total_amount": AMOUNT,
        "payment_method": TEXT,
    },
    key=("order_id",),
    partition_by="order_date",
)
DAILY_SALES_METRICS = TableSpec(
    "daily_sales_metrics",
    {
        "metric_date": DATE,
        "total_orders": INT,
        "revenue": DAY_REVENUE,
        "avg_order_value": PRICE,
    },
    key=("metric_date",),
)
RUN_LOG = TableSpec(
    "run_log",
    {
        "run_id": TEXT,
        "dag_name": TEXT,
        "start_time": TIMESTAMP,
        "end_time": TIMESTAMP,
        "rows_processed": INT,
        "status": TEXT,
    },
    key=("run_id",),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
STAR_TABLES = (*DIMENSIONS, FACT_ORDERS)
WAREHOUSE_TABLES = (STAGING_ORDERS, *STAR_TABLES, DAILY_SALES_METRICS, RUN_LOG)

# Checkpoints of completed stages, used to resume an interrupted run.
RUN_PROGRESS = TableSpec(
    "run_progress",
    {
        "run_id": TEXT,
        "dag_name": TEXT,
        "run_day": DATE,
        "backfill_from": DATE,
        "start_time": TIMESTAMP,
        "stage": INT,
        "rows_processed": BIGINT,
    },
    key=("run_id", "stage"),
)

# Quarantine tables: rejected rows, stored unchanged with the rejection reason.
REJECTED_LAKE_ROWS = TableSpec(
    "rejected_lake_rows", {**LAKE_ORDERS.types, "reason": TEXT}
)
REJECTED_UPLOAD_ROWS = TableSpec(
    "rejected_upload_rows", {**ORDER_UPLOADS.types, "reason": TEXT}
)
REJECTED_STAGING_ROWS = TableSpec(
    "rejected_staging_rows", {**STAGING_ORDERS.types, "reason": TEXT}
)
REJECTED_FACT_ROWS = TableSpec(
    "rejected_fact_rows", {**FACT_ORDERS.types, "reason": TEXT}
)
QUARANTINE_TABLES = (
    REJECTED_LAKE_ROWS,
    REJECTED_UPLOAD_ROWS,
    REJECTED_STAGING_ROWS,
    REJECTED_FACT_ROWS,
)
