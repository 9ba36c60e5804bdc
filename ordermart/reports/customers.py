"""Customer-level reports: lifetime metrics, RFM scores and country history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import customer_totals, sum_or_zero
from ordermart.functions.money import mean_to_cents
from ordermart.functions.times import date_literal
from ordermart.operators.dedup import find_duplicate_keys
from ordermart.operators.ordered import with_previous_row, with_running_totals
from ordermart.operators.orders import filter_not_null, filter_valid_orders
from ordermart.schemas import AMOUNT, INT, REVENUE, TEXT, TIMESTAMP, TableSpec
from ordermart.sources.scratch import materialize

COUNTRY_HISTORY = TableSpec(
    "customer_country_history",
    {
        "customer_id": TEXT,
        "version": INT,
        "country": TEXT,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
    },
    key=("customer_id", "version"),
)
SCORE_BANDS = 5


def customer_analytics(fact: DataFrame) -> DataFrame:
    """Return each customer's orders, value, first/last order date and type, highest value first."""
    order_count, lifetime_value, *dates_and_type = customer_totals()
    avg_order_value = mean_to_cents("total_amount", AMOUNT).alias("avg_order_value")
    return (
        fact.groupBy("customer_id")
        .agg(order_count, lifetime_value, avg_order_value, *dates_and_type)
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc_nulls_last("customer_id"))
    )


def repeat_customers(fact: DataFrame) -> DataFrame:
    """Return customers with multiple fact rows (null order ids included), highest count first."""
    order_counts = find_duplicate_keys(fact, "customer_id", "orders")
    return order_counts.orderBy(F.desc("orders"), F.asc_nulls_last("customer_id"))


def rfm_measures(fact: DataFrame) -> DataFrame:
    """Compute each customer's recency (days since last order), frequency and monetary value."""
    totals = materialize(
        filter_not_null(fact, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("order_id").alias("frequency"),
            sum_or_zero("total_amount").alias("monetary"),
        )
    )
    as_of_date = totals.agg(F.max("last_order_date")).first()[0]
    recency = F.datediff(date_literal(as_of_date), "last_order_date").alias(
        "recency_days"
    )
    return totals.select("customer_id", recency, "frequency", "monetary")


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers with a strictly worse value.

    Avoids ranking individual customers. Cumulative counts over the distinct values give the exact
    lower bound of each score, and these fifteen thresholds are applied to all customers.
    """
    customers = rfm_measures(fact)
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = customers.select(
        *(expr.cast(REVENUE).alias(name) for name, expr in measures.items())
    )
    counts = (
        values.unpivot([], list(measures), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative = with_running_totals(
        counts, ["score"], ["merit"], no_better=F.col("count")
    )
    count_below = F.col("no_better") - F.col("count")
    band = 1 + F.call_function(
        "div", count_below * SCORE_BANDS, F.lit(max(customers.count(), 1))
    )
    thresholds = cumulative.groupBy("score", band).agg(F.min("merit")).collect()

    def build_score_column(name: str) -> Column:
        bands = [
            F.when(measures[name] >= cutoff, band)
            for key, band, cutoff in thresholds
            if key == name
        ]
        return F.array_max(F.array(F.lit(1), *bands)).alias(name)

    return customers.select("*", *map(build_score_column, measures))


def country_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's order country, without gaps or overlaps."""
    partition_cols = ["customer_id"]
    order_cols = ["valid_from"]
    events = (
        filter_not_null(
            filter_valid_orders(raw), "customer_id", "country", "order_time"
        )
        .groupBy("customer_id", F.col("order_time").alias("valid_from"))
        .agg(F.min("country").alias("country"))
    )
    is_change = ~F.col("country").eqNullSafe(F.col("previous.country"))
    changes = with_previous_row(
        events, partition_cols, order_cols, ["country"], where=is_change
    ).drop("previous")
    periods = with_running_totals(changes, partition_cols, order_cols, version=F.lit(1))
    period_ends = periods.select("customer_id", F.col("version") - 1, "valid_from")
    join_keys = list(COUNTRY_HISTORY.key)
    history = periods.join(period_ends.toDF(*join_keys, "valid_to"), join_keys, "left")
    return history.withColumn("version", F.col("version").cast(INT)).select(
        *COUNTRY_HISTORY.columns
    )
