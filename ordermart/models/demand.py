"""Per-product demand smoothing and price elasticity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import date_literal
from ordermart.operators.orders import filter_not_null
from ordermart.sources.scratch import materialize

SMOOTHING_FACTOR = 0.3
_EPSILON = 1e-6


def compute_smoothed_demand(
    fact: DataFrame, alpha: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Return weekly units per product and the exponentially smoothed level (next week's forecast).

    Weeks start on Monday. Each product's series runs from its first week to the latest week in
    the data. The recurrence is evaluated only over weeks with sales, with at most one entry per
    calendar week. In the weeks without sales that follow, the level simply decays.
    """
    weekly = materialize(
        filter_not_null(fact, "product_id", "order_date")
        .filter(F.col("quantity") > 0)
        .groupBy("product_id", F.trunc("order_date", "week").alias("week"))
        .agg(F.sum("quantity").alias("units"))
    )
    end_date = F.date_add(date_literal(weekly.agg(F.max("week")).first()[0]), 7)
    sales = F.col("sales")

    def weeks_until_next(index: Column) -> Column:
        next_week = F.coalesce(F.get(sales, index + 1).week, end_date)
        return (F.datediff(next_week, F.get(sales, index).week) / 7).cast("int")

    def append_level(levels: Column, sale: Column) -> Column:
        last_index = F.size(levels) - 1
        decayed = F.get(levels, last_index) * F.pow(
            F.lit(1 - alpha), weeks_until_next(last_index)
        )
        return F.array_append(
            levels, F.coalesce(alpha * sale.units + decayed, sale.units)
        )

    index = F.col("place")
    week_offset = F.col("quiet_weeks")
    return (
        weekly.groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("week", "units"))).alias("sales"))
        .withColumn(
            "levels", F.aggregate(sales, F.array().cast("array<double>"), append_level)
        )
        .select("product_id", sales, F.posexplode("levels").alias("place", "level"))
        .withColumn(
            "quiet_weeks", F.explode(F.sequence(F.lit(0), weeks_until_next(index) - 1))
        )
        .select(
            "product_id",
            F.date_add(F.get(sales, index).week, week_offset * 7).alias("week_start"),
            F.when(week_offset == 0, F.get(sales, index).units)
            .otherwise(0)
            .alias("units"),
            (F.col("level") * F.pow(F.lit(1 - alpha), week_offset)).alias(
                "demand_level"
            ),
        )
    )


def estimate_price_elasticity(fact: DataFrame) -> DataFrame:
    """Regress ln(quantity) on ln(price) by least squares for products sold at multiple prices."""
    sales = filter_not_null(fact, "product_id").filter(
        (F.col("price") > 0) & (F.col("quantity") > 0)
    )
    x, y = F.ln("price"), F.ln("quantity")
    is_constant = F.min("quantity") == F.max("quantity")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(y, x))
    intercept = F.when(is_constant, F.ln(F.min("quantity"))).otherwise(
        F.regr_intercept(y, x)
    )
    coefficients = sales.groupBy("product_id").agg(
        F.count("*").alias("row_count"),
        _zero_if_negligible(slope).alias("elasticity"),
        _zero_if_negligible(intercept).alias("intercept"),
        (F.min("price") < F.max("price")).alias("several_prices"),
    )
    return coefficients.filter("several_prices").drop("several_prices")


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
