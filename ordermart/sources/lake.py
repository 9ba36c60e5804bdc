"""The order data lake: raw Parquet files partitioned by date as `orders/date=YYYY-MM-DD/`."""

import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ordermart.errors import SchemaMismatchError
from ordermart.schemas import (
    DATE,
    ORDER_COLUMNS,
    RAW_ORDER,
    TEXT,
    TIMESTAMP,
    to_struct_type,
)
from ordermart.sources import files

_DATE_PARTITION_PATTERN = re.compile(r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})")
_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_MAX_CONCURRENT_LISTINGS = 8


@dataclass(frozen=True)
class Lake:
    """The data lake under `root`.

    Only `*.parquet` files directly inside a valid date partition are treated as data. Backups,
    marker files, subdirectories and partitions with invalid dates are ignored.
    """

    spark: SparkSession
    root: str

    @property
    def folder(self) -> str:
        return f"{self.root}/orders"

    def exists(self) -> bool:
        return files.exists(self.spark, self.folder)

    def days(self, after: date | None = None) -> list[date]:
        """List the partition dates that have data files, in order, without opening any file."""
        dates = filter(
            None, map(_parse_partition_date, files.list_dir(self.spark, self.folder))
        )
        return self.held_among([day for day in dates if after is None or day > after])

    def held_among(self, dates: Sequence[date]) -> list[date]:
        """Return the `dates` that have data files.

        Each check is a separate storage request, so they run concurrently.
        """
        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            return list(compress(dates, pool.map(self._holds, dates)))

    def paths(self, dates: Iterable[date] | None = None) -> list[str]:
        """Return a data file glob for each of `dates` (default: all partitions)."""
        return [
            self._files_of(day) for day in (self.days() if dates is None else dates)
        ]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read raw orders for `dates` (default: all), including a `partition_date` column."""
        paths = self.paths(dates)
        reader = self.spark.read.schema(to_struct_type({**RAW_ORDER, "date": DATE}))
        if paths:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*paths).withColumnRenamed("date", "partition_date")

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read raw orders as a file stream, with at most `max_files` files per micro-batch."""
        reader = self.spark.readStream.schema(
            to_struct_type({**RAW_ORDER, "date": TEXT})
        )
        # By default Spark ignores files a week older than the newest, which can skip late copies.
        reader = reader.options(basePath=self.folder, maxFileAge="36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        partition_date = F.col("date").try_cast(DATE).alias("partition_date")
        df = reader.parquet(self._files_of(_DATE_GLOB)).select(
            *ORDER_COLUMNS, partition_date
        )
        return df.filter(F.year("partition_date") > 0)

    def objects(self) -> DataFrame:
        """List each file's `object_key` and `last_modified`, skipping empty and hidden files."""
        files_df = self.spark.read.format("binaryFile").load(
            self.folder, recursiveFileLookup=True
        )
        rel_path = F.substr(
            "path", F.lit(len(files.qualify_path(self.spark, self.folder)) + 1)
        )
        return files_df.select(
            F.concat(F.lit("orders"), rel_path).alias("object_key"),
            F.col("modificationTime").cast(TIMESTAMP).alias("last_modified"),
        )

    def publish(self, orders_df: DataFrame) -> None:
        """Write orders unchanged, overwriting only the date partitions present in `orders_df`."""
        (
            orders_df.select(*ORDER_COLUMNS, F.col("partition_date").alias("date"))
            .hint("rebalance", "date")
            .write.partitionBy("date")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self.folder)
        )

    def _holds(self, day: date) -> bool:
        return files.glob_exists(self.spark, self._files_of(day))

    def _files_of(self, day: date | str) -> str:
        return f"{self.folder}/date={day}/*.parquet"


def check_schema(
    spark: SparkSession, paths: list[str], types: Mapping[str, DataType]
) -> None:
    """Raise `SchemaMismatchError` if external Parquet files lack the expected columns or types.

    Only the file footers are read, on the executors.
    """
    if not paths:
        return
    try:
        actual_types = dict(
            spark.read.option("mergeSchema", True).parquet(*paths).dtypes
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            "the files hold a column under different types"
        ) from error
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype.simpleString()}"
        for name, dtype in types.items()
        if actual_types.get(name) != dtype.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _parse_partition_date(folder_name: str) -> date | None:
    match = _DATE_PARTITION_PATTERN.fullmatch(folder_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
