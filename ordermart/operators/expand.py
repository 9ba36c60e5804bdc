"""Expand rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import get_shuffle_partitions

_BLOCK_ROWS = 10_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    To avoid skew, large counts are split into blocks that are repartitioned before being exploded.
    """
    starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_BLOCK_ROWS))
    blocks = df.filter(F.col(count_col) > 0).withColumn("_start", F.explode(starts))
    indices = F.sequence(
        "_start", F.least(F.col("_start") + (_BLOCK_ROWS - 1), F.col(count_col))
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    return repartitioned.withColumn(index_col, F.explode(indices)).drop("_start")
