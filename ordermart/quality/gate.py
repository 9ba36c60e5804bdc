"""The quality gate: four checks that determine whether a run may publish its metrics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermart.dates import today
from ordermart.errors import QualityGateError
from ordermart.functions.aggregates import sum_or_zero
from ordermart.functions.times import date_literal
from ordermart.operators.dedup import find_duplicate_keys
from ordermart.schemas import BIGINT
from ordermart.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"

# Checks in evaluation order: name, severity, and whether a nonzero count is expected.
CHECKS = (
    ("null_order_ids", ERROR, False),
    ("duplicate_order_ids", ERROR, False),
    ("rows_loaded", ERROR, True),
    ("non_positive_amounts", WARN, False),
)
_MAX_IDS_IN_MESSAGE = 20


def build_gate_report(fact: DataFrame, run_day: date | None = None) -> DataFrame:
    """Return one row per check, computed in a single scan. `run_day` defaults to today.

    `stops_run` marks the first failed check of severity 'error'.
    """
    id_counts = fact.groupBy("order_id").agg(
        F.count("*").alias("rows"), *_row_count_exprs(run_day)
    )
    observed = id_counts.agg(
        sum_or_zero(F.when(F.isnull("order_id"), F.col("rows"))).alias(
            "null_order_ids"
        ),
        F.count_if(F.col("rows") > 1).alias("duplicate_order_ids"),
        sum_or_zero("rows_loaded").alias("rows_loaded"),
        sum_or_zero("non_positive_amounts").alias("non_positive_amounts"),
    )
    return _verdicts(observed)


def enforce_gate(
    fact: DataFrame, run_day: date | None = None, duplicates: DataFrame | None = None
) -> list[Row]:
    """Log each check result and raise `QualityGateError` for the first error-level failure.

    Otherwise returns the four check results. Order ids are shuffled once, or not at all if the
    caller passes precomputed `duplicates`, as returned by `duplicate_order_ids`.
    """
    if duplicates is None:
        duplicates = find_duplicate_keys(fact, "order_id", "occurrences")
    with scratch_scope(fact.sparkSession):
        duplicates = materialize(duplicates)
        top_duplicates = _sort_by_occurrences(duplicates).take(_MAX_IDS_IN_MESSAGE)
        duplicate_count = (
            duplicates.count()
            if len(top_duplicates) == _MAX_IDS_IN_MESSAGE
            else len(top_duplicates)
        )
    observed = fact.agg(
        F.count_if(F.isnull("order_id")).alias("null_order_ids"),
        *_row_count_exprs(run_day),
    )
    observed = observed.withColumn(
        "duplicate_order_ids", F.lit(duplicate_count).cast(BIGINT)
    )
    results = _verdicts(observed).collect()
    for check in results:
        level = logging.INFO if check.passed else logging.WARNING
        log.log(
            level,
            "%s (%s) observed %d",
            check.check_name,
            check.severity,
            check.observed,
        )
    for check in results:
        if check.stops_run:
            examples = ", ".join(
                f"{row.order_id!r} x{row.occurrences}" for row in top_duplicates
            )
            detail = (
                f", such as {examples}"
                if check.check_name == "duplicate_order_ids"
                else ""
            )
            raise QualityGateError(check.check_name, check.observed, detail)
    return results


def duplicate_order_ids(fact: DataFrame) -> DataFrame:
    """Return duplicate order ids, most frequent first. Null ids count as one id."""
    return _sort_by_occurrences(find_duplicate_keys(fact, "order_id", "occurrences"))


def _sort_by_occurrences(duplicates: DataFrame) -> DataFrame:
    return duplicates.orderBy(F.desc("occurrences"), F.asc_nulls_last("order_id"))


def _row_count_exprs(run_day: date | None) -> list[Column]:
    return [
        F.count_if(F.col("order_date") == date_literal(run_day or today())).alias(
            "rows_loaded"
        ),
        F.count_if(F.col("total_amount") <= 0).alias("non_positive_amounts"),
    ]


def _verdicts(observed: DataFrame) -> DataFrame:
    results = []
    has_prior_error = F.lit(False)
    for check_order, (name, severity, expects_rows) in enumerate(CHECKS, start=1):
        passed = (F.col(name) > 0) == expects_rows
        is_error = ~passed & (severity == ERROR)
        results.append(
            F.struct(
                F.lit(check_order).alias("check_order"),
                F.lit(name).alias("check_name"),
                F.lit(severity).alias("severity"),
                F.col(name).alias("observed"),
                passed.alias("passed"),
                (is_error & ~has_prior_error).alias("stops_run"),
            )
        )
        has_prior_error |= is_error
    return observed.select(F.inline(F.array(*results)))
