"""Reconcile the published daily metrics with the fact table and check their primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import first_by
from ordermart.plans.metrics import daily_metrics

_METRIC_ALIASES = {
    "total_orders": "orders",
    "revenue": "revenue",
    "avg_order_value": "avg",
}


def reconcile_metrics(metrics: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the published and expected metrics for each date, with a reconciliation `state`.

    The state is the first match among 'missing' (not published), 'orphaned' (not in the fact),
    'repeated', 'stale' (a metric differs) and 'current'. For a duplicate date, the row that sorts
    first by metric values is shown. `key_fault` flags a duplicate or null published date.
    """
    published = metrics.groupBy(F.col("metric_date").alias("published_date")).agg(
        F.count("*").alias("rows"), first_by(*_METRIC_ALIASES).alias("first")
    )
    expected = daily_metrics(fact, F.lit(True).alias("in_fact"))
    joined = published.join(
        expected, F.col("published_date").eqNullSafe(F.col("metric_date")), "full"
    )

    row_count = F.coalesce("rows", F.lit(0))
    first_row = F.col("first")
    metrics_match = F.struct(
        *(first_row[name].alias(name) for name in _METRIC_ALIASES)
    ) == F.struct(*_METRIC_ALIASES)
    state = (
        F.when(row_count == 0, "missing")
        .when(F.isnull("in_fact"), "orphaned")
        .when(row_count > 1, "repeated")
        .when(metrics_match, "current")
        .otherwise("stale")
    )
    return joined.select(
        F.coalesce("published_date", "metric_date").alias("metric_date"),
        row_count.alias("published_rows"),
        *(
            first_row[name].alias(f"published_{alias}")
            for name, alias in _METRIC_ALIASES.items()
        ),
        *(
            F.col(name).alias(f"expected_{alias}")
            for name, alias in _METRIC_ALIASES.items()
        ),
        state.alias("state"),
        ((row_count > 1) | ((row_count > 0) & F.isnull("published_date"))).alias(
            "key_fault"
        ),
    )
