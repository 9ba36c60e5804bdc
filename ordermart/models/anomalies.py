"""Score lake orders for manual review using empirical tail probabilities (Li et al., 2022).

The warehouse provides a baseline for each product and customer. Relative to those baselines, each
order is binned on each of five signals. The tail probability is the fraction of lake orders that
are at least as extreme on a signal, and its negative logarithm is the *surprisal*.
A widespread fault would look normal in the lake, so for price and quantity the fact table's tail
probability is used where it is smaller, and invalid values are always flagged for review.

An order's score is the sum of its surprisals, or 0 if it is typical on every signal. Null values
carry no information about behaviour, so they contribute nothing.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import parse_time
from ordermart.operators.dimensions import get_customer_attributes
from ordermart.operators.joins import join_lookup, join_lookups
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import (
    COUNTRIES,
    DOUBLE,
    INT,
    PAYMENT_METHODS,
    PRICE_RANGE,
    QUANTITY_RANGE,
)
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

SIGNALS = ("price", "quantity", "time", "country", "payment_method")
# Flag an order for review if it is as rare as 1 in 10,000 across all signals, or 1 in 100 on
# price or quantity alone, since those determine the order amount.
REVIEW_SCORE_THRESHOLD = math.log(10_000)
REVIEW_AMOUNT_SURPRISAL_THRESHOLD = math.log(100)
# The last bin of every signal holds invalid values.
_INVALID_BIN = 24
_AMOUNT_SIGNALS = ("price", "quantity")


def score_anomalies(
    raw: DataFrame, fact: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Add `score`, `main_signal` and `needs_review` to every lake row, including invalid rows."""
    median_prices, customer_profiles = run_concurrently(
        raw.sparkSession,
        lambda: materialize(_compute_median_prices(fact)),
        lambda: materialize(_build_customer_profiles(fact, dim_customer)),
    )
    enriched = join_lookups(
        raw, product_id=median_prices, customer_id=customer_profiles
    )
    bins = F.struct(
        *(expr.cast(INT).alias(signal) for signal, expr in _signal_bins().items())
    )
    binned = materialize(enriched.select(*raw.columns, bins.alias("bands")))

    history = join_lookup(
        fact.select("product_id", *_AMOUNT_SIGNALS), median_prices, "product_id"
    )
    history = history.withColumn("price", F.col("price").cast(DOUBLE))
    history_bins = history.select(
        *(_signal_bins()[name].cast(INT).alias(name) for name in _AMOUNT_SIGNALS)
    )
    surprisals, history_surprisals = run_concurrently(
        raw.sparkSession,
        lambda: _fit_surprisals(binned.select("bands.*")),
        lambda: _fit_surprisals(history_bins),
    )
    for signal, history_values in history_surprisals.items():
        surprisals[signal] = np.maximum(surprisals[signal], history_values).tolist()
    surprisal_cols = [
        F.get(F.lit(surprisals[name]), F.col("bands")[name]) for name in SIGNALS
    ]
    scored = binned.withColumn("surprises", F.array(*map(F.zeroifnull, surprisal_cols)))
    price, quantity, *others = (F.col("surprises")[i] for i in range(len(SIGNALS)))
    score = sum(others, price + quantity)
    max_position = F.array_position("surprises", F.array_max("surprises")).cast(INT)
    needs_review = (score >= REVIEW_SCORE_THRESHOLD) | (
        F.greatest(price, quantity) >= REVIEW_AMOUNT_SURPRISAL_THRESHOLD
    )
    needs_review |= F.greatest(*(F.col("bands")[name] for name in SIGNALS)).eqNullSafe(
        _INVALID_BIN
    )
    return scored.select(
        *raw.columns,
        score.alias("score"),
        F.when(score > 0, F.element_at(F.lit(list(SIGNALS)), max_position)).alias(
            "main_signal"
        ),
        needs_review.alias("needs_review"),
    )


def _fit_surprisals(bins: DataFrame) -> dict[str, list[float]]:
    """Compute the surprisal of each bin for each signal.

    Higher bins are more extreme, except for `time`, where less frequent hours are more extreme.
    """
    unpivoted = filter_not_null(
        bins.unpivot([], bins.columns, "signal", "band"), "band"
    )
    histograms = {signal: np.zeros(_INVALID_BIN + 1) for signal in bins.columns}
    for signal, bin_index, count in (
        unpivoted.groupBy("signal", "band").count().collect()
    ):
        histograms[signal][bin_index] = count
    surprisals = {}
    for signal, counts in histograms.items():
        extremeness = -counts if signal == "time" else np.arange(len(counts))
        tail_counts = np.array(
            [counts[extremeness >= level].sum() for level in extremeness]
        )
        surprisals[signal] = np.log(max(counts.sum(), 1) / tail_counts.clip(1)).tolist()
    return surprisals


def _compute_median_prices(fact: DataFrame) -> DataFrame:
    priced_orders = filter_not_null(fact, "product_id").filter(F.col("price") > 0)
    median = F.percentile_approx(F.col("price").cast(DOUBLE), 0.5, 100)
    return priced_orders.groupBy("product_id").agg(median.alias("usual_price"))


def _build_customer_profiles(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return each customer's `home_country` and most frequently used payment method."""
    grouped = filter_not_null(fact, "customer_id", "payment_method").groupBy(
        "customer_id", "payment_method"
    )
    top_method = F.max(F.struct("count", "payment_method"))["payment_method"]
    methods = (
        grouped.count().groupBy("customer_id").agg(top_method.alias("usual_method"))
    )
    countries = get_customer_attributes(dim_customer).select("customer_id", "country")
    return countries.toDF("customer_id", "home_country").join(
        methods, "customer_id", "full"
    )


def _signal_bins() -> dict[str, Column]:
    """Return the binning expression for each signal.

    Price is binned by its absolute log2 ratio to the median, and time by hour. Quantity has one
    bin per unit up to the documented maximum, and log2 bins above it.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    timestamp = F.col("order_timestamp")
    (min_price, max_price), (_, max_quantity) = PRICE_RANGE, QUANTITY_RANGE
    # For products with no history, the baseline is the price clamped to the documented range.
    clamped_price = F.greatest(F.lit(min_price), F.least(price, F.lit(max_price)))
    price_bin = F.rint(
        F.abs(F.log2(price) - F.log2(F.coalesce("usual_price", clamped_price)))
    )
    bulk_bin = max_quantity + F.ceil(F.log2(quantity / max_quantity))
    return {
        "price": F.when(price.isNull(), None)
        .when(F.isnan(price) | (price <= 0), _INVALID_BIN)
        .otherwise(F.least(price_bin, F.lit(_INVALID_BIN))),
        "quantity": F.when(quantity <= 0, _INVALID_BIN)
        .when(quantity > max_quantity, F.least(bulk_bin, F.lit(_INVALID_BIN)))
        .otherwise(quantity),
        "time": F.when(
            timestamp.isNotNull(),
            F.coalesce(F.hour(parse_time(timestamp)), F.lit(_INVALID_BIN)),
        ),
        "country": _profile_mismatch_bin("country", "home_country", COUNTRIES),
        "payment_method": _profile_mismatch_bin(
            "payment_method", "usual_method", PAYMENT_METHODS
        ),
    }


def _profile_mismatch_bin(
    column: str, profile_col: str, allowed_values: tuple[str, ...]
) -> Column:
    """Return 0 if the value matches the customer's profile, 1 if not, or null with no profile.

    Values outside `allowed_values` go to the invalid bin.
    """
    mismatch = (F.col(column) != F.col(profile_col)).cast(INT)
    return F.when(~F.col(column).isin(*allowed_values), _INVALID_BIN).otherwise(
        mismatch
    )
