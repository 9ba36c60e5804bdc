"""Training jobs that fit on orders up to a cutoff, store predictions and report metrics.

Metrics are computed on fact rows after the cutoff, so they are meaningful only if the cutoff is
at least one prediction horizon in the past.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.models import outlook, recommendations, revenue
from ordermart.models.segments import fit_segments
from ordermart.models.tracking import TrainingRun
from ordermart.reports.customers import rfm_measures
from ordermart.sources.warehouse import Warehouse


def segment_customers(
    warehouse: Warehouse, fact: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Compute each customer's RFM measures and `segment`, using all rows if no cutoff is given."""
    run = TrainingRun(warehouse, "customer_segments")
    rfm = rfm_measures(fact.filter(F.col("order_date") <= cutoff) if cutoff else fact)
    if rfm.isEmpty():
        return run.store(rfm.withColumn("segment", F.lit(0)))
    model = fit_segments(rfm)
    model.save(run.folder)
    return run.store(model.transform(rfm).select(*rfm.columns, "segment"))


def predict_repeat_purchases(
    warehouse: Warehouse, fact: DataFrame, cutoff: date
) -> DataFrame:
    """Return each customer's `probability` of ordering within 30 days and the actual outcome."""
    run = TrainingRun(warehouse, "repeat_purchase_outlook")
    training_set, scoring_set = outlook.build_training_and_scoring_sets(fact, cutoff)
    model = outlook.RepeatPurchaseModel.fit(training_set)
    model.save(run.folder)
    columns = ["customer_id", "history_rows", "probability", "ordered_again"]
    predictions = run.store(model.predict(scoring_set).select(*columns))
    run.report(outlook.evaluate_repeat_predictions(predictions))
    return predictions


def predict_spend(warehouse: Warehouse, fact: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's 30-day `predicted_spend` with their past and actual spend."""
    run = TrainingRun(warehouse, "customer_spend_outlook")
    training_set, scoring_set = outlook.build_training_and_scoring_sets(fact, cutoff)
    model = outlook.SpendModel.fit(training_set)
    model.save(run.folder)
    columns = ["customer_id", "past_spend", "predicted_spend", "actual_spend"]
    predictions = run.store(model.predict(scoring_set).select(*columns))
    run.report(outlook.evaluate_spend_predictions(predictions))
    return predictions


def recommend_products(
    warehouse: Warehouse, fact: DataFrame, cutoff: date
) -> DataFrame:
    """Recommend ten products to each customer, excluding those already purchased."""
    run = TrainingRun(warehouse, "product_recommendations")
    predictions = run.store(recommendations.recommend(fact, cutoff))
    run.report(recommendations.evaluate_recommendations(predictions, fact, cutoff))
    return predictions


def forecast_daily_revenue(
    warehouse: Warehouse, fact: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast two weeks of daily revenue per payment method."""
    run = TrainingRun(warehouse, "daily_revenue_forecast")
    forecast = run.store(revenue.forecast_revenue(fact, cutoff))
    run.report(revenue.evaluate_forecast(forecast))
    return forecast
