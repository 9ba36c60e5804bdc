"""Upload late-arriving or corrected daily files to the lake."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.errors import InvalidRequestError
from ordermart.schemas import LAKE_ORDERS, RAW_ORDER, to_struct_type
from ordermart.sources.lake import Lake, check_schema


def upload_file(lake: Lake, path: str, partition_date: date) -> None:
    """Create or overwrite one date partition with the orders in a Parquet file."""
    check_schema(lake.spark, [path], RAW_ORDER)
    orders = lake.spark.read.schema(to_struct_type(RAW_ORDER)).parquet(path)
    if orders.isEmpty():
        raise InvalidRequestError(f"{path} holds no orders")
    lake.publish(orders.withColumn("partition_date", F.lit(partition_date)))


def apply_uploads(lake: Lake, uploads: DataFrame) -> None:
    """Apply multiple uploads in one job, equivalent to applying them in chronological order."""
    lake.publish(get_latest_uploads(uploads))


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the rows of the latest upload for each partition date, in the lake schema."""
    # One row per calendar day, so it is always small enough to broadcast.
    latest_times = uploads.groupBy("partition_date").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    latest_uploads = uploads.join(
        F.broadcast(latest_times), ["partition_date", "uploaded_at"], "semi"
    )
    return latest_uploads.select(*LAKE_ORDERS.columns)
