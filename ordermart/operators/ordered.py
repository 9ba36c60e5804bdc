"""Lag, running totals and ranks over groups that may be too large for one task.

A window sends a whole group to one task. Here the rows are range-partitioned by group and sort
order instead, so a large group spans many ranges. Each range is processed independently, and its
boundary rows then propagate values from one range to the next. There are at most two boundary
rows per shuffle partition, regardless of input size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.operators.joins import get_shuffle_partitions
from ordermart.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_RANGE = "_range"
_IS_RANGE_START = "_opens_range"
_IS_RANGE_END = "_closes_range"


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the group's preceding row, null for the first row.

    `order_by` must be unique within a group. `where` filters the result and may refer to
    `previous`; it is applied before materializing, except to boundary rows.
    """
    predicate = F.lit(True) if where is None else where
    current = F.struct(*columns)
    per_range = _compute_per_range(
        df,
        keys,
        order_by,
        {"previous": F.lag(current).over(_range_window(keys, order_by))},
    )
    is_boundary = F.col(_IS_RANGE_START) | F.col(_IS_RANGE_END)
    # Range boundaries are nondeterministic, so materialize the result before reading it twice.
    per_range = materialize(per_range.filter(is_boundary | predicate))
    cross_range_lag = F.lag(current).over(Window.partitionBy(*keys).orderBy(*order_by))
    range_starts = (
        per_range.filter(is_boundary)
        .withColumn("previous", cross_range_lag)
        .filter(_IS_RANGE_START)
    )
    combined = per_range.filter(~F.col(_IS_RANGE_START)).union(range_starts)
    return combined.filter(predicate).select(*df.columns, "previous")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add an inclusive running total per group for each non-null value, named after its keyword.

    `order_by` must be unique within a group. If `keys` is empty, all rows form one group.
    """
    running_window = _range_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = {
        name: F.sum(value).over(running_window) for name, value in values.items()
    }
    per_range = materialize(_compute_per_range(df, keys, order_by, partial_sums))
    per_range = per_range.withColumn("_group", F.struct(F.lit(0), *keys))

    boundary_rows = per_range.filter(F.col(_IS_RANGE_START) | F.col(_IS_RANGE_END))
    group_window = Window.partitionBy("_group").orderBy(_RANGE)
    prior_ranges = group_window.rangeBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.sum(F.when(F.col(_IS_RANGE_END), F.col(n))).over(prior_ranges).alias(n)
        for n in values
    ]
    offsets = boundary_rows.withColumn("_carried", F.struct(*offset_cols))
    offsets = offsets.filter(_IS_RANGE_START).select(_RANGE, "_group", "_carried")

    def add_offset(name: str) -> Column:
        total = F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
        return total.cast(per_range.schema[name].dataType).alias(name)

    # There is one offset per shuffle partition, so the table is always small enough to broadcast.
    joined = per_range.join(F.broadcast(offsets), [_RANGE, "_group"], "left")
    return joined.select(*df.columns, *map(add_offset, values))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a large group causes no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _range_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return Window.partitionBy(_RANGE, *keys).orderBy(*order_by)


def _compute_per_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Compute `columns` with one task per range, and flag each range's first and last row."""
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE, F.spark_partition_id()
    )
    window = Window.partitionBy(_RANGE).orderBy(*keys, *order_by)
    boundary_flags = {
        _IS_RANGE_START: F.lag(_RANGE).over(window).isNull(),
        _IS_RANGE_END: F.lead(_RANGE).over(window).isNull(),
    }
    partitioned = ranged.repartitionById(
        get_shuffle_partitions(df.sparkSession), _RANGE
    )
    return partitioned.withColumns(boundary_flags).withColumns(columns)
