"""Test models against holdout data and brute-force results, and on edge-case and empty snapshots."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ordermart.models import jobs, outlook
from ordermart.models.anomalies import score_anomalies
from ordermart.models.queries import CUTOFF
from ordermart.models.revenue import forecast_revenue
from ordermart.models.tracking import MODEL_QUALITY
from ordermart.operators.orders import filter_valid_orders
from ordermart.registry import QUERIES
from ordermart.schemas import (
    COUNTRIES,
    DIM_CUSTOMER,
    FACT_ORDERS,
    LAKE_ORDERS,
    PAYMENT_METHODS,
)
from ordermart.sources.snapshot import read_table
from tests.rows import (
    make_fact_row,
    make_fact_df,
    make_lake_df,
    make_order,
    read_snapshot_rows,
    table,
    values,
)
from tests.shops import write_snapshot

# Key columns of each forecasting query, followed by its prediction column.
PREDICTION_COLUMNS = {
    "repeat_purchase_model": ["customer_id", "probability"],
    "customer_spend_forecast": ["customer_id", "predicted_spend"],
    "product_recommendations": ["customer_id", "product_id", "score"],
    "daily_revenue_forecast": ["payment_method", "metric_date", "predicted_revenue"],
}
MODELS = [
    *PREDICTION_COLUMNS,
    "customer_segments",
    "product_rank",
    "order_anomaly_scores",
]


@pytest.fixture(scope="module")
def snapshots(
    medium_snapshot, large_snapshot, awkward_snapshot, empty_snapshot, tmp_path_factory
):
    fact_rows = read_snapshot_rows(medium_snapshot, "fact_orders")
    history = [
        row._asdict()
        for row in fact_rows
        if row.order_date and row.order_date <= CUTOFF
    ]
    return {
        "sample": medium_snapshot,
        "history": write_snapshot(
            tmp_path_factory.mktemp("history"), {"fact_orders": history}
        ),
        "large": large_snapshot,
        "awkward": awkward_snapshot,
        "empty": empty_snapshot,
    }


@pytest.fixture(scope="module")
def result(spark, snapshots, start):
    """Return a lookup of output by model and snapshot. Each case is fitted once, concurrently."""

    def fit(name: str, snapshot_name: str) -> pd.DataFrame:
        df = QUERIES[name](spark, snapshots[snapshot_name])
        return pd.DataFrame(df.collect(), columns=df.columns, dtype=object)

    cases = [
        (name, snapshot_name)
        for snapshot_name in ("sample", "awkward", "empty")
        for name in MODELS
    ]
    cases += [(name, "history") for name in PREDICTION_COLUMNS]
    cases += [("daily_revenue_forecast", "large"), ("product_recommendations", "large")]
    futures = {case: start(fit, *case) for case in cases}
    return lambda name, snapshot_name="sample": futures[name, snapshot_name].result()


def get_purchased_products(
    snapshot: str, is_history: bool = True
) -> dict[str, set[str]]:
    purchases = defaultdict(set)
    for row in read_snapshot_rows(snapshot, "fact_orders"):
        has_required_fields = None not in (
            row.customer_id,
            row.product_id,
            row.order_date,
        )
        if has_required_fields and (row.order_date <= CUTOFF) == is_history:
            purchases[row.customer_id].add(row.product_id)
    return purchases


@pytest.mark.parametrize("name", MODELS)
def test_empty_snapshot_returns_no_rows(result, name):
    assert result(name, "empty").empty
    assert list(result(name, "empty").columns) == list(result(name).columns)


@pytest.mark.parametrize(("name", "columns"), PREDICTION_COLUMNS.items())
def test_orders_after_cutoff_do_not_leak_into_predictions(result, name, columns):
    def get_predictions(snapshot_name: str) -> dict:
        return {
            tuple(row[:-1]): row[-1]
            for row in result(name, snapshot_name)[columns].to_numpy()
        }

    assert get_predictions("history") == pytest.approx(
        get_predictions("sample"), rel=1e-6
    )


@pytest.mark.parametrize(("name", "columns"), PREDICTION_COLUMNS.items())
def test_edge_case_inputs_produce_finite_predictions(result, name, columns):
    predictions_pdf = result(name, "awkward")
    assert (
        not predictions_pdf.empty and not predictions_pdf.duplicated(columns[:-1]).any()
    )
    assert all(
        math.isfinite(value) and value >= 0 for value in predictions_pdf[columns[-1]]
    )


def test_customer_forecasts_include_exact_history_and_actuals(result, snapshots):
    history = defaultdict(list)
    holdout = defaultdict(list)
    for row in read_snapshot_rows(snapshots["awkward"], "fact_orders"):
        if row.customer_id is not None and row.order_date:
            if row.order_date <= CUTOFF + timedelta(30):
                period = history if row.order_date <= CUTOFF else holdout
                period[row.customer_id].append(row.total_amount or 0)
    repeat_rows = result("repeat_purchase_model", "awkward").to_numpy()
    spend_rows = result("customer_spend_forecast", "awkward").to_numpy()
    assert {
        key: (order_count, ordered_again)
        for key, order_count, _, ordered_again in repeat_rows
    } == {key: (len(history[key]), bool(holdout[key])) for key in history}
    assert {
        key: (past_spend, actual_spend)
        for key, past_spend, _, actual_spend in spend_rows
    } == {key: (sum(history[key]), sum(holdout[key])) for key in history}


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(result):
    predictions_pdf = result("repeat_purchase_model")
    probabilities = predictions_pdf.probability.astype(float)
    labels = predictions_pdf.ordered_again.astype(bool)
    u_statistic = (
        probabilities.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    assert u_statistic / (labels.sum() * (~labels).sum()) >= 0.8
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_spend_forecast_outperforms_mean_baseline(result):
    forecast_pdf = result("customer_spend_forecast")
    predicted = forecast_pdf.predicted_spend.astype(float)
    actual = forecast_pdf.actual_spend.astype(float)
    assert predicted.rank().corr(actual.rank()) >= 0.45
    assert (predicted - actual).abs().mean() < (actual.mean() - actual).abs().mean()


def test_revenue_forecast_wape_is_within_thirty_percent(result):
    forecast_pdf = result("daily_revenue_forecast", "large")
    predicted = forecast_pdf.predicted_revenue.astype(float)
    actual = forecast_pdf.actual_revenue.astype(float)
    assert (predicted - actual).abs().sum() <= 0.3 * actual.sum()


def test_revenue_forecast_tracks_exponential_growth(spark):
    def make_daily_row(offset: int) -> dict:
        amount = Decimal(f"{1000 * 1.1**offset:.2f}")
        return make_fact_row(
            "a", order_date=CUTOFF + timedelta(offset), total_amount=amount
        )

    forecast_df = forecast_revenue(
        make_fact_df(spark, *map(make_daily_row, range(-27, 1))), CUTOFF
    )
    expected = [1000 * 1.1**offset for offset in range(1, 15)]
    assert values(forecast_df, "predicted_revenue") == pytest.approx(expected, rel=1e-3)


def test_revenue_forecast_covers_every_payment_method_and_day(result, snapshots):
    fact_rows = [
        row
        for row in read_snapshot_rows(snapshots["awkward"], "fact_orders")
        if row.order_date
    ]
    revenue = defaultdict(Decimal)
    for row in fact_rows:
        revenue[row.payment_method, row.order_date] += row.total_amount or 0
    methods = {method for method, day in revenue if day <= CUTOFF}
    expected_keys = [
        (method, CUTOFF + timedelta(n)) for method in methods for n in range(1, 15)
    ]
    rows = result("daily_revenue_forecast", "awkward").to_numpy()
    assert {(method, day): actual for method, day, _, actual in rows} == {
        key: revenue[key] for key in expected_keys
    }


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_recommendations_are_complete_ranked_and_exclude_past_purchases(
    result, snapshots, shop
):
    purchases = get_purchased_products(snapshots[shop])
    catalogue = set().union(*purchases.values())
    recommendations = defaultdict(list)
    for customer, rank, product, score in result(
        "product_recommendations", shop
    ).to_numpy():
        recommendations[customer].append((-score, product, rank))
    assert recommendations.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        ranks = [rank for *_, rank in sorted(recommendations[customer])]
        assert ranks == list(range(1, min(10, len(catalogue - purchased)) + 1))
        assert {
            product for _, product, _ in recommendations[customer]
        } <= catalogue - purchased


@pytest.mark.parametrize("shop", ["sample", "large"])
def test_recommendations_outperform_popularity_baseline(result, snapshots, shop):
    history = get_purchased_products(snapshots[shop])
    holdout = get_purchased_products(snapshots[shop], False)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_recs = {
        key: [p for p in best_sellers[: len(purchased) + 10] if p not in purchased][:10]
        for key, purchased in history.items()
    }
    model_recs = (
        result("product_recommendations", shop)
        .groupby("customer_id")
        .product_id.agg(list)
    )

    def count_hits(recs) -> int:
        return sum(
            not holdout[customer].isdisjoint(recs[customer]) for customer in history
        )

    assert count_hits(model_recs) > 2 * count_hits(baseline_recs)


def test_segments_form_compact_clusters(result):
    segments_pdf = result("customer_segments")
    log_rfm = np.log1p(
        segments_pdf[["recency_days", "frequency", "monetary"]].to_numpy(float).clip(0)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = segments_pdf.segment.to_numpy(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_segments_include_exact_rfm_values(result, snapshots):
    orders = defaultdict(list)
    for row in read_snapshot_rows(snapshots["awkward"], "fact_orders"):
        if row.customer_id is not None and row.order_date:
            orders[row.customer_id].append(row)
    last_order_dates = {
        key: max(row.order_date for row in rows) for key, rows in orders.items()
    }
    segments_pdf = result("customer_segments", "awkward")
    assert sorted(segments_pdf.customer_id) == sorted(orders)
    for key, recency, frequency, monetary, segment in segments_pdf.to_numpy():
        assert recency == (max(last_order_dates.values()) - last_order_dates[key]).days
        assert frequency == sum(row.order_id is not None for row in orders[key])
        assert monetary == sum(row.total_amount or 0 for row in orders[key])
        assert segment in range(5)


def test_identical_customers_share_segment_and_model_is_saved(spark, warehouse):
    fact_df = make_fact_df(
        spark, make_fact_row("a"), make_fact_row("b", customer_id="cust_00002")
    )
    segments_df = jobs.segment_customers(warehouse, fact_df)
    (model_dir,) = Path(warehouse.root, "models", "customer_segments").iterdir()
    rescored_df = PipelineModel.load(str(model_dir)).transform(
        segments_df.drop("segment")
    )
    assert values(segments_df, "segment") == values(rescored_df, "segment") == [0, 0]


def test_saved_spend_model_reproduces_predictions_and_metrics_are_recorded(
    spark, warehouse, snapshots
):
    fact_df = read_table(spark, snapshots["awkward"], FACT_ORDERS)
    predictions_df = jobs.predict_spend(warehouse, fact_df, CUTOFF)
    (model_dir,) = Path(warehouse.root, "models", "customer_spend_outlook").iterdir()
    _, scoring_df = outlook.build_training_and_scoring_sets(fact_df, CUTOFF)
    rescored_df = outlook.SpendModel.load(str(model_dir)).predict(scoring_df)
    assert values(rescored_df, "predicted_spend") == pytest.approx(
        values(predictions_df, "predicted_spend")
    )
    measures = values(
        warehouse.read(MODEL_QUALITY).where(F.col("value") > 0), "measure"
    )
    assert measures == ["absolute_error", "constant_absolute_error"]


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_product_rank_matches_exact_pagerank_solution(spark, result, snapshots, shop):
    orders_df = filter_valid_orders(read_table(spark, snapshots[shop], LAKE_ORDERS))
    purchases = values(
        orders_df.select("customer_id", "order_time", "product_id").dropna().distinct()
    )
    product_index = {
        product: n
        for n, product in enumerate(sorted({purchase[2] for purchase in purchases}))
    }
    transitions = np.zeros((len(product_index), len(product_index)))
    for (customer, _, source), (next_customer, _, target) in pairwise(purchases):
        transitions[product_index[target], product_index[source]] += (
            customer == next_customer and source != target
        )
    ranks_pdf = result("product_rank", shop).sort_values("product_id")
    assert list(ranks_pdf.product_id) == list(product_index) and list(
        ranks_pdf.in_weight
    ) == list(transitions.sum(axis=1))

    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(product_index)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    expected = np.linalg.solve(
        coefficients, np.full(len(product_index), 0.15 / len(product_index))
    )
    assert list(ranks_pdf.score) == pytest.approx(expected, rel=1e-8)


def test_anomalies_are_labeled_with_main_signal(spark):
    # Mix one synthetic anomaly per signal in with normal orders.
    anomalies = {
        "price": {"price": 1000.0},
        "quantity": {"quantity": 500},
        "time": {"order_timestamp": "2026-01-05T03:00:00"},
        "country": {"country": "BR"},
        "payment_method": {"payment_method": "stripe"},
    }
    all_overrides = {
        name: value
        for overrides in anomalies.values()
        for name, value in overrides.items()
    }
    anomalous_orders = [
        make_order(signal, **overrides) for signal, overrides in anomalies.items()
    ]
    raw_df = make_lake_df(
        spark,
        *[make_order("usual")] * 200,
        *anomalous_orders,
        make_order("everything", **all_overrides),
    )
    customers_df = table(
        spark, DIM_CUSTOMER, [{"customer_id": "cust_00001", "country": "US"}]
    )
    rows = score_anomalies(
        raw_df, make_fact_df(spark, make_fact_row("old")), customers_df
    ).collect()
    rows_by_id = {row.order_id: row for row in rows}
    assert len(rows) == 206 and rows_by_id["usual"].score == 0
    assert [rows_by_id[signal].main_signal for signal in anomalies] == list(anomalies)
    assert {row.order_id for row in rows if row.needs_review} == {
        "everything",
        "price",
        "quantity",
    }


def test_frequent_anomalies_are_still_flagged(spark):
    # Each synthetic anomaly makes up 10% of the lake rows.
    anomalous_orders = [
        make_order("negative", price=-5.0),
        make_order("cents", price=1000.0),
        make_order("bulk", quantity=99),
    ]
    raw_df = make_lake_df(spark, *[make_order("usual")] * 140, *anomalous_orders * 20)
    scores_df = score_anomalies(
        raw_df,
        make_fact_df(spark, *[make_fact_row("old")] * 500),
        table(spark, DIM_CUSTOMER, []),
    )
    assert values(scores_df.where("NOT needs_review"), "order_id") == ["usual"] * 140


def test_all_severe_anomalies_are_flagged_with_few_false_positives(result):
    scores_pdf = result("order_anomaly_scores")
    price = scores_pdf.price.astype(float)
    quantity = scores_pdf.quantity.astype(float)
    is_anomaly = (price <= 0) | (price > 2000) | (quantity <= 0) | (quantity > 50)
    is_anomaly |= ~scores_pdf.country.isin([*COUNTRIES, None])
    is_anomaly |= ~scores_pdf.payment_method.isin([*PAYMENT_METHODS, None])
    assert is_anomaly.any() and scores_pdf.needs_review[is_anomaly].all()
    assert scores_pdf.needs_review[~is_anomaly].mean() < 0.015


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_every_lake_row_has_finite_anomaly_score(result, snapshots, shop):
    scores = result("order_anomaly_scores", shop).score
    assert len(scores) == len(read_snapshot_rows(snapshots[shop], "lake_orders"))
    assert all(math.isfinite(score) and score >= 0 for score in scores)
