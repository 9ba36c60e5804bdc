"""Customer activity over time.

Each report first aggregates the fact table to one row per customer and day. This limits each
customer's window partition to one row per calendar day, regardless of order volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.operators.calendar import fill_missing_dates
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import GRAND_TOTAL, INT, REVENUE
from ordermart.sources.scratch import materialize

ACTIVE_WINDOWS = (1, 7, 28)


def aggregate_customer_days(fact: DataFrame) -> DataFrame:
    """Aggregate `revenue` by `customer_id` and `order_date`."""
    grouped = filter_not_null(fact, "customer_id", "order_date").groupBy(
        "customer_id", "order_date"
    )
    return grouped.agg(sum_or_zero("total_amount").alias("revenue"))


def purchase_timeline(fact: DataFrame) -> DataFrame:
    """Number each customer's order dates, with days since the last one and cumulative revenue."""
    window = Window.partitionBy("customer_id").orderBy("order_date")
    return aggregate_customer_days(fact).select(
        "customer_id",
        "order_date",
        F.row_number().over(window).alias("visit_no"),
        F.datediff("order_date", F.lag("order_date").over(window)).alias(
            "days_since_previous"
        ),
        "revenue",
        F.sum("revenue").over(window).cast(GRAND_TOTAL).alias("value_to_date"),
    )


def new_and_returning(fact: DataFrame) -> DataFrame:
    """Split daily customer counts and revenue into new (first order date) and returning."""
    first_order_date = F.min("order_date").over(Window.partitionBy("customer_id"))
    is_new = F.col("is_new")
    revenue = F.col("revenue")
    return (
        aggregate_customer_days(fact)
        .withColumn("is_new", F.col("order_date") == first_order_date)
        .groupBy("order_date")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
            sum_or_zero(F.when(is_new, revenue)).cast(REVENUE).alias("new_revenue"),
            sum_or_zero(F.when(~is_new, revenue))
            .cast(REVENUE)
            .alias("returning_revenue"),
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by first order month."""
    monthly_orders = fact.withColumn("order_date", F.trunc("order_date", "month"))
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = materialize(
        aggregate_customer_days(monthly_orders)
        .withColumnRenamed("order_date", "month")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    age = F.months_between(activity.agg(F.max("month")).scalar(), "cohort_month").cast(
        INT
    )
    month_spine = (
        activity.filter(F.col("month") == F.col("cohort_month"))
        .select(
            "cohort_month",
            F.col("active_customers").alias("cohort_size"),
            age.alias("age"),
        )
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .withColumn("month", F.add_months("cohort_month", "months_since"))
    )
    return (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .fillna(0)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            F.col("revenue").cast(REVENUE),
        )
    )


def rolling_active_customers(
    fact: DataFrame, windows: tuple[int, ...] = ACTIVE_WINDOWS
) -> DataFrame:
    """Compute exact distinct customer counts over trailing n-day windows for each calendar day.

    On any day, a customer is counted only through their latest order date. Each order date thus
    opens an interval that ends at the next one, so the intervals can be pre-aggregated before
    they are exploded into days.
    """
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    interval_days = F.least(F.datediff(next_date, "order_date"), F.lit(max(windows)))
    intervals = aggregate_customer_days(fact).withColumn("lasts", interval_days)
    interval_counts = materialize(intervals.groupBy("order_date", "lasts").count())
    age = F.col("age")
    daily = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .groupBy(F.date_add("order_date", age).alias("metric_date"))
        .agg(
            *(
                sum_or_zero(F.when(age < n, F.col("count"))).alias(f"active_{n}d")
                for n in windows
            )
        )
        .filter(
            F.col("metric_date") <= interval_counts.agg(F.max("order_date")).scalar()
        )
    )
    return fill_missing_dates(daily, "metric_date")
