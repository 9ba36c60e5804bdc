"""Tables bucketed by key, so that key lookups do not shuffle the table."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import get_shuffle_partitions
from ordermart.schemas import TEXT
from ordermart.sources import files
from ordermart.sources.table import LOAD_ID, Table


class BucketedTable(Table):
    """A stream's key index. The bucket count is fixed at the initial shuffle partition count.

    Spark only supports bucketing through its catalog, so the directory is temporarily registered
    as an external table while planning a read or running a write.
    """

    def read_with_load_id(self) -> DataFrame:
        if self.folder() is None:
            return super().read_with_load_id()
        with self._in_catalog(self.folder(), {}) as table_name:
            return self.spark.table(table_name).select(*self.spec.columns, LOAD_ID)

    def look_up(self, keys_df: DataFrame, load_id: str) -> DataFrame:
        """Return rows matching the distinct keys in `keys_df`, excluding those from `load_id`.

        Only `keys_df` is shuffled.
        """
        lookup_keys_df = keys_df.select(*self.spec.key).hint("shuffle_hash")
        return self.rows_without(load_id).join(
            lookup_keys_df, list(self.spec.key), "semi"
        )

    def compact(self, load_id: str, *agg_exprs: Column) -> None:
        """Compact rows written before `load_id` to one row per key and one file per bucket."""
        self.replace(self.rows_without(load_id).groupBy(*self.spec.key).agg(*agg_exprs))

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by key so that a write produces one file per bucket."""
        return df.repartition(self._bucket_count(), *map(F.col, self.spec.key))

    def _write(
        self, df: DataFrame, path: str, mode: str, options: Mapping[str, object]
    ) -> None:
        with self._in_catalog(path, options) as table_name:
            df.write.insertInto(table_name)

    def _bucket_count(self) -> int:
        if not self._names_in("_buckets"):
            self._mark(f"_buckets/{get_shuffle_partitions(self.spark)}")
        return int(self._names_in("_buckets")[0])

    @contextmanager
    def _in_catalog(self, path: str, options: Mapping[str, object]) -> Iterator[str]:
        table_name = f"{self.spec.name}_{uuid4().hex}"
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        files.touch(self.spark, f"{path}/_created")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.spec.schema.add(LOAD_ID, TEXT).toDDL()}) USING parquet "
            + (f"OPTIONS ({options_sql}) " if options_sql else "")
            + f"CLUSTERED BY ({', '.join(self.spec.key)}) INTO {self._bucket_count()} BUCKETS "
            + "LOCATION :folder",
            {"folder": files.qualify_path(self.spark, path)},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
