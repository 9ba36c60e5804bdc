"""Calendar tables with one row per day. Their size depends on the date range, not order volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.dates import DateRange
from ordermart.sources.scratch import materialize


def build_calendar(
    spark: SparkSession, date_range: DateRange, date_col: str
) -> DataFrame:
    """Return one row for each day in `date_range`."""
    bounds = spark.range(1).select(
        F.lit(date_range.start).alias("first"), F.lit(date_range.end).alias("last")
    )
    return _explode_date_range(bounds, date_col)


def fill_missing_dates(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a zero-filled row for each missing date between the earliest and latest dates."""
    daily = materialize(daily)
    bounds = daily.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return _explode_date_range(bounds, date_col).join(daily, date_col, "left").fillna(0)


def distinct_days(df: DataFrame, date_col: str) -> list[date | None]:
    """Collect the distinct dates in `date_col`, including None if the column contains nulls."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def _explode_date_range(bounds: DataFrame, date_col: str) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias(
        "offset"
    )
    return bounds.select("first", offsets).select(
        F.date_add("first", "offset").alias(date_col)
    )
