"""A Parquet table with idempotent writes that are safe to retry after a failure.

A table is a plain Parquet directory such as `fact_orders/v00000002/order_date=2026-01-05/`. Two
conventions substitute for transactions:

* every row is tagged with the `load_id` that wrote it, so a retry can identify its own rows;
* an overwrite goes to a new version directory and is only visible once marked complete.

Only one writer per table is supported at a time.
"""

import dataclasses
import re
import secrets
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import IncompleteWriteError
from ordermart.functions.times import is_in_dates
from ordermart.operators.calendar import distinct_days
from ordermart.schemas import TEXT, TableSpec
from ordermart.session import run_concurrently
from ordermart.sources import files

LOAD_ID = "load_id"
# Per-version metadata: the inherited Parquet path, and the partitions that override it.
_INHERITED = "_inherited"
_REPLACED = "_replaced"
# Spark's partition name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_load_id() -> str:
    """Generate a unique load ID. Reuse an ID only to retry the same load."""
    return str(uuid4())


class Table:
    """A versioned table defined by `spec` under `root`. Reads as empty until first written."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._home = f"{root}/{spec.name}"

    def folder(self) -> str | None:
        """Return the current version's directory, or None if the table does not exist."""
        committed_versions = self._names_in("_complete")
        return f"{self._home}/{committed_versions[-1]}" if committed_versions else None

    def paths(self) -> list[str]:
        """Return the current version's directory, if any, followed by any inherited path."""
        version_dir = self.folder()
        return (
            [version_dir, *files.read_lines(self.spark, f"{version_dir}/{_INHERITED}")]
            if version_dir
            else []
        )

    def read(self) -> DataFrame:
        """Read all rows with the declared columns."""
        return self.read_with_load_id().drop(LOAD_ID)

    def read_with_load_id(self) -> DataFrame:
        """Read all rows with their `load_id`, which is null for inherited rows."""
        paths = self.paths()
        schema = self.spec.schema.add(LOAD_ID, TEXT)
        version_df = (
            self.spark.read.schema(schema).parquet(*paths[:1]).selectExpr(*schema.names)
        )
        if len(paths) <= 1:
            return version_df
        inherited_df = read_parquet(self.spark, self.spec, paths[1])
        if replaced := files.list_dir(self.spark, f"{paths[0]}/{_REPLACED}"):
            dates = [
                None if name == _NULL_PARTITION else date.fromisoformat(name)
                for name in replaced
            ]
            inherited_df = inherited_df.filter(
                ~is_in_dates(self.spec.partition_by, dates)
            )
        return version_df.unionByName(inherited_df, allowMissingColumns=True)

    def rows_of(self, load_id: str) -> DataFrame:
        """Return the rows written by `load_id`."""
        return self.read_with_load_id().filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)

    def rows_without(self, load_id: str) -> DataFrame:
        """Return all rows except those written by any attempt of `load_id`."""
        return (
            self.read_with_load_id()
            .filter(~F.col(LOAD_ID).eqNullSafe(load_id))
            .drop(LOAD_ID)
        )

    def clear(self) -> None:
        """Truncate the table by committing an empty version with the declared schema."""
        self.replace(self.spark.read.schema(self.spec.schema).parquet())

    def inherit(self, path: str | None) -> None:
        """Commit a metadata-only version that references the Parquet data at `path`, if given."""
        self._refuse_unfinished_swap()
        version = self._next_version()
        sources = [files.qualify_path(self.spark, path)] if path else []
        files.write_lines(self.spark, f"{self._home}/{version}/{_INHERITED}", sources)
        self.switch_to(version)

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Atomically overwrite the table. `df` may read from this table."""
        self.switch_to(self.write_version(df, load_id))

    def write_version(self, df: DataFrame, load_id: str | None = None) -> str:
        """Write an uncommitted version and return its name for `switch_to`."""
        self._refuse_unfinished_swap()
        version = self._next_version()
        self._write(
            self._stored_form(df, load_id), f"{self._home}/{version}", "error", {}
        )
        return version

    def switch_to(self, version: str) -> None:
        """Commit a written version, making it current."""
        self._mark(f"_complete/{version}")

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append a load's rows idempotently. A retry writes only the missing rows."""
        self._refuse_unfinished_swap()
        df = self._typed(df)
        if (
            self._is_marked(f"_attempted/{load_id}")
            and not self.rows_of(load_id).isEmpty()
        ):
            df = df.exceptAll(self.rows_of(load_id))
        self._mark(f"_attempted/{load_id}")
        version_dir = self.folder()
        if version_dir is None:
            self.replace(df, load_id)
            return
        # Use a unique attempt ID, or Hadoop would also commit a killed job's leftover output.
        write_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._write(
            self._stored_form(df, load_id), version_dir, "append", write_options
        )

    def replace_days(
        self,
        df: DataFrame,
        dates: Collection[date | None],
        load_id: str,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions for `dates` with `df`, leaving other partitions unchanged.

        Spark swaps partition directories one at a time, so the new data is staged first and a
        retry completes the swap from that copy. Until then other writes are rejected, because the
        staged copy would be missing their rows. `repartition_fn` can control the file layout.
        """
        if self._is_marked(f"_swapped/{load_id}"):
            return
        self._refuse_unfinished_swap(unless=load_id)
        if self.folder() is None:
            self.clear()
        (version_dir, *inherited_paths), partition_col = (
            self.paths(),
            self.spec.partition_by,
        )
        staged_df = self._saved_once(df, load_id)
        self._mark(f"_swapping/{load_id}")
        write_options = {"partitionOverwriteMode": "dynamic"}
        self._write(
            (repartition_fn or self._by_day)(staged_df),
            version_dir,
            "overwrite",
            write_options,
        )
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        written_dates = set(distinct_days(staged_df, partition_col))
        stale_paths = (
            f"{version_dir}/{partition_col}={day or _NULL_PARTITION}"
            for day in set(dates) - written_dates
        )
        empty_df = staged_df.drop(partition_col).limit(0)
        run_concurrently(
            self.spark,
            *(partial(empty_df.write.parquet, p, "overwrite") for p in stale_paths),
        )
        if inherited_paths:
            for day in written_dates.union(dates):
                files.touch(
                    self.spark, f"{version_dir}/{_REPLACED}/{day or _NULL_PARTITION}"
                )
        self._mark(f"_swapped/{load_id}")

    def finish_swaps(self, load_prefix: str) -> None:
        """Resume interrupted `replace_days` calls matching `load_prefix` from their staged data.

        Only safe for jobs that never empty a partition.
        """
        for load_id in self._unfinished_swaps():
            if load_id.startswith(load_prefix):
                self.replace_days(self.read().limit(0), (), load_id)

    def obsolete_folders(self) -> list[str]:
        """List superseded versions and applied staging copies for retention cleanup."""
        applied = set(self._names_in("_swapped")) & set(self._names_in("_rewrites"))
        names = self._names_in("_complete")[:-1] + [
            f"_rewrites/{name}" for name in sorted(applied)
        ]
        return [f"{self._home}/{name}" for name in names if self._is_marked(name)]

    def _unfinished_swaps(self) -> set[str]:
        return set(self._names_in("_swapping")) - set(self._names_in("_swapped"))

    def _refuse_unfinished_swap(self, unless: str | None = None) -> None:
        if pending_loads := self._unfinished_swaps() - {unless}:
            raise IncompleteWriteError(
                f"retry load {min(pending_loads)} of {self.spec.name} first"
            )

    def _saved_once(self, df: DataFrame, load_id: str) -> DataFrame:
        unpartitioned_spec = dataclasses.replace(
            self.spec, name=load_id, partition_by=None
        )
        staging_table = Table(self.spark, f"{self._home}/_rewrites", unpartitioned_spec)
        if staging_table.folder() is None:
            staging_table.replace(df, load_id)
        return staging_table.read_with_load_id()

    def _next_version(self) -> str:
        """Return the next unused version name, skipping any left by failed writes."""
        versions = [
            int(name[1:])
            for name in self._names_in("")
            if re.fullmatch("v[0-9]+", name)
        ]
        return f"v{max(versions, default=0) + 1:08d}"

    def _names_in(self, subdir: str) -> list[str]:
        return files.list_dir(self.spark, f"{self._home}/{subdir}")

    def _mark(self, marker: str) -> None:
        files.touch(self.spark, f"{self._home}/{marker}")

    def _is_marked(self, marker: str) -> bool:
        return files.exists(self.spark, f"{self._home}/{marker}")

    def _typed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the declared columns cast to their declared types, followed by `extra_cols`."""
        types = self.spec.types.items()
        casts = [
            f"CAST(`{name}` AS {dtype.simpleString()}) AS `{name}`"
            for name, dtype in types
        ]
        return df.selectExpr(*casts, *extra_cols)

    def _stored_form(self, df: DataFrame, load_id: str | None) -> DataFrame:
        """Cast and rebalance `df` for writing, adding a `load_id` column only if it is missing."""
        if LOAD_ID not in df.columns:
            df = df.withColumn(LOAD_ID, F.lit(load_id).cast(TEXT))
        return self._by_day(self._typed(df, LOAD_ID))

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file and large ones are split across tasks."""
        return (
            df.hint("rebalance", self.spec.partition_by)
            if self.spec.partition_by
            else df
        )

    def _write(
        self, df: DataFrame, path: str, mode: str, options: Mapping[str, object]
    ) -> None:
        df.write.options(**options).parquet(path, mode, self.spec.partition_by)


def read_parquet(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a Parquet file or directory with a table's declared schema."""
    return spark.read.schema(spec.schema).parquet(path).selectExpr(*spec.columns)
