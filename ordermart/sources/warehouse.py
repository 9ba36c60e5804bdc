"""The warehouse: staging, the star schema, metrics and the audit log under one root directory."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import InvalidRequestError
from ordermart.schemas import RUN_PROGRESS, WAREHOUSE_TABLES, TableSpec
from ordermart.session import run_concurrently
from ordermart.sources import files
from ordermart.sources.table import Table, new_load_id


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, including the quarantine and result tables written by jobs."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str, drop: bool = False) -> Self:
        """Create any missing core tables, or recreate all seven if `drop` is set."""
        warehouse = cls(spark, root)
        progress_table = warehouse.table(RUN_PROGRESS)
        if drop and progress_table.folder():
            # Clear progress so the next run does not resume from stages whose output was dropped.
            progress_table.clear()
        if drop:
            # Invalidate checkpoints so streams reprocess the files whose rows were dropped.
            files.touch(spark, f"{root}/_streams/_drops/{new_load_id()}")
        tables = map(warehouse.table, WAREHOUSE_TABLES)
        run_concurrently(
            spark, *(table.clear for table in tables if drop or table.folder() is None)
        )
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse.

        Fails if any core table is missing, so a mistyped path is not treated as an empty warehouse.
        """
        warehouse = cls(spark, root)
        missing = [
            spec.name for spec in WAREHOUSE_TABLES if not warehouse.table(spec).folder()
        ]
        if missing:
            raise InvalidRequestError(f"{root} lacks the tables {', '.join(missing)}")
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.table(spec).replace(df)
        return self.read(spec)

    def quarantine(self, spec: TableSpec, rejected_df: DataFrame, load_id: str) -> None:
        """Append rejected rows, rebalancing to avoid small files since each task has only a few."""
        self.table(spec).append(rejected_df.hint("rebalance"), load_id)

    def stream_generation(self, stream_name: str, restart: bool = False) -> int:
        """Count a stream's resets (restarts and table drops), recording a new one if `restart`."""
        marker_dirs = (
            f"{self.root}/_streams/_restarts/{stream_name}",
            f"{self.root}/_streams/_drops",
        )
        if restart:
            files.touch(self.spark, f"{marker_dirs[0]}/{new_load_id()}")
        return sum(
            len(files.list_dir(self.spark, marker_dir)) for marker_dir in marker_dirs
        )

    def stream_checkpoint(self, stream_name: str, generation: int) -> str:
        """Return the checkpoint location for the given generation of a stream."""
        return f"{self.root}/_streams/{stream_name}" + (
            f".{generation}" if generation else ""
        )

    def obsolete_folders(self) -> list[str]:
        """List directories no table or stream still needs. The library never deletes them."""
        names = files.list_dir(self.spark, self.root)
        tables = (self.table(TableSpec(name, {})) for name in names)
        obsolete_dirs = [path for table in tables for path in table.obsolete_folders()]
        for name in files.list_dir(self.spark, f"{self.root}/_streams"):
            stream_name, _, generation = name.partition(".")
            if not name.startswith("_") and int(
                generation or 0
            ) < self.stream_generation(stream_name):
                obsolete_dirs.append(f"{self.root}/_streams/{name}")
        return obsolete_dirs

    def summarize(self, specs: Iterable[TableSpec], *agg_exprs: Column) -> DataFrame:
        """Return one row per table with its `table_name` and `agg_exprs` over its load IDs."""
        summaries = (
            self.table(spec)
            .read_with_load_id()
            .agg(F.lit(spec.name).alias("table_name"), *agg_exprs)
            for spec in specs
        )
        return reduce(DataFrame.union, summaries)
