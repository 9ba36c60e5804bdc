"""Daily revenue forecasting per payment method.

Trend and weekly seasonality are fitted on total revenue. Only the recent level is estimated per
payment method, so methods with little history benefit from the pooled estimates. Seasonality and
levels use medians so that promotional spikes do not inflate the forecast.
"""

import statistics
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.schemas import DOUBLE
from ordermart.sources.scratch import materialize

FORECAST_DAYS = 14
_LEVEL_DAYS = 28
# Keeps every factor, and the ratio of any two, within the range of a double.
_MAX_EXPONENT = 300.0


def forecast_revenue(
    fact: DataFrame, cutoff: date, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Fit on rows up to `cutoff` and return predicted and actual revenue for the days after it."""
    day = F.col("day")
    daily = materialize(
        fact.filter(F.col("order_date") <= cutoff + timedelta(horizon))
        .groupBy("payment_method", F.datediff("order_date", F.lit(cutoff)).alias("day"))
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
    factor_on = _fit_trend_and_seasonality(daily.filter(day <= 0))
    recent_entry = F.when(day > -_LEVEL_DAYS, F.struct(day, "revenue"))
    methods = daily.groupBy("payment_method").agg(
        F.min(day).alias("first_day"),
        F.map_from_entries(F.collect_list(recent_entry)).alias("revenues"),
    )

    def revenue_on(offset: Column) -> Column:
        return F.coalesce(F.try_element_at("revenues", offset), F.lit(0))

    lookback = F.sequence(F.greatest("first_day", F.lit(1 - _LEVEL_DAYS)), F.lit(0))
    levels = F.array_sort(
        F.transform(lookback, lambda offset: revenue_on(offset) / factor_on(offset))
    )
    median_level = F.greatest(
        F.get(levels, F.shiftright(F.size(lookback), 1)), F.lit(0.0)
    )
    return (
        methods.filter(F.col("first_day") <= 0)
        .withColumn("level", median_level)
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "payment_method",
            F.date_add(F.lit(cutoff), day).alias("metric_date"),
            (F.col("level") * factor_on(day)).alias("predicted_revenue"),
            revenue_on(day).alias("actual_revenue"),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error divided by total actual revenue (WAPE)."""
    error = F.sum(F.abs(F.col("predicted_revenue") - F.col("actual_revenue")))
    relative_error = F.try_divide(error, F.sum("actual_revenue")).alias(
        "relative_error"
    )
    return forecast.agg(relative_error).first().asDict()


def _fit_trend_and_seasonality(history: DataFrame) -> Callable[[Column], Column]:
    """Return a function mapping a day offset from the cutoff to trend times weekly seasonality."""
    totals = history.groupBy("day").agg(
        F.ln(F.sum("revenue").cast(DOUBLE)).alias("log_revenue")
    )
    slope = totals.agg(F.regr_slope("log_revenue", "day")).first()[0] or 0.0
    detrended = F.median(F.col("log_revenue") - slope * F.col("day"))
    weekday_medians = dict(
        totals.dropna().groupBy(F.pmod("day", F.lit(7))).agg(detrended).collect()
    )
    baseline = statistics.median(weekday_medians.values()) if weekday_medians else 0.0
    seasonality = F.lit(
        [weekday_medians.get(weekday, baseline) - baseline for weekday in range(7)]
    )

    def factor_on(offset: Column) -> Column:
        exponent = slope * offset + F.get(seasonality, F.pmod(offset, F.lit(7)))
        return F.exp(
            F.signum(exponent) * F.least(F.abs(exponent), F.lit(_MAX_EXPONENT))
        )

    return factor_on
