"""Builders for complete test snapshots. All rows are synthetic, and many are deliberately invalid."""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ordermart import schemas
from ordermart.schemas import COUNTRIES, PAYMENT_METHODS
from tests.rows import make_arrow_table, make_fact_row, jan, make_order

SNAPSHOT_TABLES = (
    schemas.LAKE_ORDERS,
    schemas.ORDER_UPLOADS,
    schemas.LAKE_OBJECTS,
    schemas.STAGING_ORDERS,
    *schemas.STAR_TABLES,
    schemas.RUN_LOG,
    schemas.DAILY_SALES_METRICS,
    schemas.ERASURE_REQUESTS,
)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = (None, "", " ", "us", "US ", "é", "e\u0301", "～", "\U0001f600")
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2026-01-05 12:00:00",
    "2026-01-05T12:00:00\n",
    "2026-01-05T12:00:00Z",
    "2026-01-05T24:00:00",
    "2026-01-05T23:59:60",
    "2025-02-29T12:00:00",
    "2024-02-29T23:59:59",
    "0000-01-05T12:00:00",
    "1582-10-10T12:00:00",
    "٢026-01-05T12:00:00",
)
EDGE_CASE_PRICES = (
    None,
    0.0,
    -0.0,
    -3.5,
    0.005,
    1.005,
    99_999_999.994,
    99_999_999.995,
    1e300,
)
NON_FINITE_VALUES = (float("nan"), float("inf"))
EDGE_CASE_QUANTITIES = (None, 0, -1, 2**31 - 1, -(2**31))
EDGE_CASE_OBJECT_KEYS = (
    "orders/date=2026-01-05/orders.parquet",
    "orders/date=2026-01-05/old/orders.parquet",
    "orders/date=2026-01-06/orders.parquet\n",
    "orders/date=2026-01-07/",
    "orders/date=2026-01-08",
    "orders/date=2026-02-30/orders.parquet",
    "orders/date=0000-01-01/orders.parquet",
    "orders/date=2026-01-09\n/orders.parquet",
    "orders//orders.parquet",
    "Orders/date=2026-01-05/orders.parquet",
)
_LAKE_DAYS = [jan(day) for day in (*range(1, 11), 20, 31)] + [
    date(2026, 2, 2),
    date(2026, 3, 1),
]


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a snapshot with the given rows and return its path. Omitted tables are written empty."""
    for spec in SNAPSHOT_TABLES:
        arrow_table = make_arrow_table(spec.schema, tables.get(spec.name, []))
        pq.write_table(arrow_table, snapshot_dir / f"{spec.name}.parquet")
    return str(snapshot_dir)


def make_valid_shop() -> dict[str, list[dict]]:
    """Build shop data that passes the pipeline's data quality checks."""
    march_overrides = {
        "order_timestamp": "2026-03-01T08:00:00",
        "partition_date": date(2026, 3, 1),
    }
    lake_rows = [
        make_order(f"{day}-{n}", day, price=n + 0.5)
        for day in range(1, 11)
        for n in range(3)
    ]
    return {
        "lake_orders": [*lake_rows, make_order("march", **march_overrides)],
        "fact_orders": [make_fact_row("1-0", 1)],
    }


def make_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Build shop data with edge cases in every column, many ties and skew (1/3 of rows on one key)."""
    generator = _RandomRowGenerator(seed)
    lake_rows = [generator.lake_row() for _ in range(900)]
    lake_rows += generator.sample(lake_rows, 60) + [
        {**row, "order_id": generator.order_id()} for row in lake_rows[:60]
    ]
    upload_rows = [
        {**row, "partition_date": day, "uploaded_at": datetime(2026, 3, 2, hour)}
        for day, hour in ((jan(2), 1), (jan(2), 2), (jan(9), 1), (jan(15), 3))
        for row in [r for r in lake_rows if r["partition_date"] == day][::hour]
        + generator.sample(lake_rows, 20)
    ]
    staging_rows = [generator.staging_row() for _ in range(200)]
    fact_rows = [generator.fact_row() for _ in range(1500)]
    return {
        "lake_orders": lake_rows,
        "order_uploads": upload_rows,
        "lake_objects": [
            {"object_key": key, "last_modified": datetime(2026, 1, 1, hour)}
            for hour, key in enumerate(EDGE_CASE_OBJECT_KEYS)
        ],
        "staging_orders": staging_rows + staging_rows[:30],
        "fact_orders": fact_rows + fact_rows[:80],
        "dim_customer": [generator.customer_row() for _ in range(50)],
        "dim_product": [generator.product_row() for _ in range(20)],
        "dim_date": [_make_date_row(jan(day)) for day in range(1, 9)] + [{"year": 1}],
        "run_log": [generator.run_row(run_number) for run_number in range(150)],
        "daily_sales_metrics": [generator.metrics_row() for _ in range(25)]
        + [{"metric_date": jan(31)}],
        "erasure_requests": [
            {"customer_id": key, "requested_at": datetime(2026, 2, 1)}
            for key in (
                "cust_00001",
                "cust_00007",
                "cust_00007",
                "nobody",
                *EDGE_CASE_STRINGS[:6],
            )
        ],
    }


def _make_date_row(day: date) -> dict:
    return {
        "date_key": day,
        "day_of_week": day.isoweekday() % 7,
        "month": day.month,
        "quarter": None if day.day == 8 else 1,
        "year": day.year,
        "is_weekend": day.isoweekday() > 5,
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        number = 1 if self.random() < 1 / 3 else self.randint(1, cardinality)
        return self.mostly(f"{prefix}{number:05d}", EDGE_CASE_STRINGS)

    def order_id(self) -> str | None:
        return self.key("order_", 2500)

    def cents(self) -> Decimal | None:
        edge_cases = (
            None,
            Decimal(0),
            Decimal("-0.01"),
            Decimal("0.01"),
            Decimal("99999999.99"),
        )
        return self.mostly(
            Decimal(self.choice((500, 501, 1000, 1500, 1501, 4500))) / 100, edge_cases
        )

    def past_day(self) -> date | None:
        return self.mostly(jan(12) - timedelta(self.choice(range(0, 130, 7))), (None,))

    def purchase(self) -> dict:
        return {
            "order_id": self.order_id(),
            "customer_id": self.key("cust_", 60),
            "product_id": self.key("prod_", 25),
            "quantity": self.mostly(self.randint(1, 3), EDGE_CASE_QUANTITIES),
            "payment_method": self.mostly(
                self.choice(PAYMENT_METHODS), EDGE_CASE_STRINGS
            ),
            "country": self.mostly(self.choice(COUNTRIES[:3]), EDGE_CASE_STRINGS),
        }

    def timestamp(self, day: date) -> str | None:
        seconds = self.choice((0, 30, 60, 61, 1800, 1861, 3600, 5401, 86_340, 86_399))
        base_time = datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)
        arrival_delay = timedelta(self.mostly(0, (1, 9, -2)))
        return self.mostly(
            (base_time - arrival_delay).isoformat(), EDGE_CASE_TIMESTAMPS
        )

    def lake_row(self) -> dict:
        day = self.choice(_LAKE_DAYS)
        row = {
            **self.purchase(),
            "order_timestamp": self.timestamp(day),
            "partition_date": day,
        }
        row["price"] = self.mostly(
            self.choice((5.0, 15.01, 45.0)), EDGE_CASE_PRICES + NON_FINITE_VALUES
        )
        overflow_overrides = (
            {"quantity": 2**31},
            {"country": "x" * 9},
            {"order_id": "\U0001f600" * 65},
        )
        return {**row, **self.mostly({}, overflow_overrides)}

    def staging_row(self) -> dict:
        timestamp = self.timestamp(jan(self.randint(2, 6)))
        return {**self.purchase(), "order_timestamp": timestamp, "price": self.cents()}

    def fact_row(self) -> dict:
        row = {**self.purchase(), "order_date": self.past_day(), "price": self.cents()}
        amount = (row["price"] or Decimal(0)) * min(abs(row["quantity"] or 0), 3)
        edge_cases = (None, Decimal("-7.77"), Decimal("9999999999.99"))
        return {**row, "total_amount": self.mostly(amount, edge_cases)}

    def customer_row(self) -> dict:
        return {**self.purchase(), "first_seen_date": self.past_day()}

    def product_row(self) -> dict:
        return {"product_id": self.key("prod_", 25), "avg_price": self.cents()}

    def metrics_row(self) -> dict:
        total_orders = self.choice((None, 1, 2))
        return {
            "metric_date": self.past_day(),
            "total_orders": total_orders,
            "revenue": self.cents(),
        }

    def run_row(self, run_number: int) -> dict:
        start_time = datetime(2026, 1, self.randint(1, 20), 6)
        return {
            "run_id": f"{self.choice(EDGE_CASE_STRINGS[1:])}{run_number}",
            "dag_name": self.mostly(
                self.choice(("north", "south")), EDGE_CASE_STRINGS[1:]
            ),
            "start_time": start_time,
            "end_time": self.mostly(
                start_time + timedelta(seconds=self.uniform(-9, 90)), (None,)
            ),
            "rows_processed": self.mostly(self.randrange(1000), (None, 2**31 - 1)),
            "status": self.choice(("success", "failed", "Success")),
        }
