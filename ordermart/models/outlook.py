"""Repeat purchase and spend prediction for each customer.

Both models use a time-based split: training features are computed as of one horizon before the
cutoff, and labels come from the period between then and the cutoff. No data after the cutoff
leaks into either model.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import DOUBLE, REVENUE
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

HORIZON_DAYS = 30
_HALF_LIVES = (15, 60)
_REG_PARAM = 0.001
# Approximately the log of the maximum value that a revenue column can hold.
_MAX_LOG_SPEND = 46.0


def build_training_and_scoring_sets(
    fact: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build a training set as of one horizon before `cutoff` and a scoring set as of `cutoff`.

    Each customer has features (`traits`), `history_rows` and `past_spend` from rows up to the
    as-of date, and the labels `ordered_again` and `actual_spend` from the next `horizon` days.
    The fact table is scanned once.
    """
    daily_orders = (
        filter_not_null(fact, "customer_id")
        .filter(F.col("order_date") <= cutoff + timedelta(horizon))
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("rows"), sum_or_zero("total_amount").alias("spend"))
        .withColumn("as_of", F.explode(F.lit([cutoff - timedelta(horizon), cutoff])))
        .withColumn("age", F.datediff("as_of", "order_date"))
        .filter(F.col("age") >= -horizon)
    )
    is_past, spend = F.col("age") >= 0, F.col("spend")
    aggregated = daily_orders.groupBy("customer_id", "as_of").agg(
        F.array(*map(F.log1p, _feature_aggregates())).alias("traits"),
        F.sum(F.when(is_past, F.col("rows"))).alias("history_rows"),
        F.sum(F.when(is_past, spend)).cast(REVENUE).alias("past_spend"),
        F.bool_or(~is_past).alias("ordered_again"),
        sum_or_zero(F.when(~is_past, spend)).cast(REVENUE).alias("actual_spend"),
    )
    customers = materialize(filter_not_null(aggregated, "history_rows"))
    return customers.filter(F.col("as_of") < cutoff), customers.filter(
        F.col("as_of") == cutoff
    )


def _feature_aggregates() -> list[Column]:
    """Return frequency, recency and spend aggregates over a customer's past order days."""
    age = F.when(F.col("age") >= 0, F.col("age"))
    spend = F.when(age.isNotNull(), F.greatest(F.col("spend").cast(DOUBLE), F.lit(0.0)))
    frequency = F.count(age)
    recency = F.min(age)
    tenure = F.max(age)
    relative_recency = recency * frequency / (tenure + 1)
    weights = [F.pow(F.lit(0.5), age / half_life) for half_life in _HALF_LIVES]
    decayed_sums = [F.sum(weight * value) for weight in weights for value in (1, spend)]
    return [frequency, recency, tenure, relative_recency, F.avg(spend), *decayed_sums]


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """A logistic regression for the `probability` that a customer orders within the horizon."""

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, customers: DataFrame) -> Self:
        return cls(
            _fit_glm(customers, F.col("ordered_again"), "binomial", "probability")
        )

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, customers: DataFrame) -> DataFrame:
        return self.regression.transform(_with_features(customers)).drop("features")


@dataclass(frozen=True)
class SpendModel:
    """A two-part model for `predicted_spend`: order probability times spend given an order."""

    repeat: RepeatPurchaseModel
    log_spend: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, customers: DataFrame) -> Self:
        paying_customers = customers.filter(F.col("actual_spend") > 0)
        submodels = run_concurrently(
            customers.sparkSession,
            lambda: RepeatPurchaseModel.fit(customers),
            lambda: _fit_glm(
                paying_customers, F.log1p("actual_spend"), "gaussian", "log_spend"
            ),
        )
        return cls(*submodels)

    @classmethod
    def load(cls, path: str) -> Self:
        log_spend = GeneralizedLinearRegressionModel.load(f"{path}/log_spend")
        return cls(RepeatPurchaseModel.load(f"{path}/repeat"), log_spend)

    def save(self, path: str) -> None:
        self.repeat.save(f"{path}/repeat")
        self.log_spend.save(f"{path}/log_spend")

    def predict(self, customers: DataFrame) -> DataFrame:
        scored = self.log_spend.transform(
            _with_features(self.repeat.predict(customers))
        )
        clamped_log_spend = F.least(
            F.greatest("log_spend", F.lit(0.0)), F.lit(_MAX_LOG_SPEND)
        )
        predicted_spend = F.col("probability") * F.expm1(clamped_log_spend)
        return scored.select(
            *customers.columns, predicted_spend.alias("predicted_spend")
        )


def evaluate_repeat_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC and the Brier scores of the model and the best constant baseline."""
    labelled = predictions.select(
        "probability", F.col("ordered_again").cast(DOUBLE).alias("label")
    )
    errors = labelled.agg(
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("squared_error"),
        F.var_pop("label").alias("constant_squared_error"),
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return {"roc_area": roc_auc, **errors.first().asDict()}


def evaluate_spend_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a baseline predicting the mean spend."""
    actual = F.col("actual_spend").cast(DOUBLE)
    mean = predictions.agg(F.avg(actual)).first()[0] or 0.0
    errors = predictions.agg(
        F.avg(F.abs(F.col("predicted_spend") - actual)).alias("absolute_error"),
        F.avg(F.abs(mean - actual)).alias("constant_absolute_error"),
    )
    return errors.first().asDict()


def _with_features(customers: DataFrame) -> DataFrame:
    return customers.withColumn("features", array_to_vector(F.col("traits")))


def _fit_glm(
    customers: DataFrame, label: Column, family: str, prediction_col: str
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM by iteratively reweighted least squares.

    With so few features, this takes only a few passes. Two all-zero feature rows labelled 0 and 1
    act as a weak prior. They keep the fit defined when a new shop has no training examples or
    only one label value.
    """
    examples = customers.select("traits", label.cast(DOUBLE).alias("label"))
    zeros = F.array_repeat(F.lit(0.0), len(_feature_aggregates()))
    prior = customers.sparkSession.range(2, numPartitions=1).select(
        zeros, F.col("id").cast(DOUBLE)
    )
    regression = GeneralizedLinearRegression(
        family=family, predictionCol=prediction_col, regParam=_REG_PARAM, tol=1e-4
    )
    return regression.fit(_with_features(examples.union(prior)))
