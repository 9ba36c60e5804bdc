"""Configure and start streaming queries from the lake to warehouse tables."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.errors import PartitionReplacedError
from ordermart.operators.orders import filter_valid_orders
from ordermart.schemas import QUARANTINE_TABLES, WAREHOUSE_TABLES, TableSpec
from ordermart.sources import files
from ordermart.sources.lake import Lake
from ordermart.sources.scratch import scratch_scope
from ordermart.sources.table import LOAD_ID
from ordermart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """Source, sink and trigger settings for a stream.

    With a trigger `interval` such as "5 minutes", the stream runs until stopped. Without one, it
    processes the available files and terminates. `max_files` limits the micro-batch size.
    Changelog tables are compacted every `compact_every` batches. With `restart`, the stream
    rolls back its output and reprocesses the lake from the beginning.
    """

    lake: Lake
    warehouse: Warehouse
    interval: str | None = None
    max_files: int | None = None
    compact_every: int = 32
    restart: bool = False

    def raw(self) -> DataFrame:
        """Return a stream of raw lake rows."""
        return self.lake.stream(self.max_files)

    def orders(self) -> DataFrame:
        """Return a stream of valid orders."""
        return filter_valid_orders(self.raw())

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, str], object],
        output_tables: Sequence[TableSpec],
        compact_fn: Callable[[str], object] | None = None,
        ignores_resends: bool = False,
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch and its load ID to `write_fn`.

        The checkpoint is stored in the warehouse under `name`. Load IDs sort in batch order and
        are stable across retries, which gives exactly-once writes. When compaction is due,
        `compact_fn` is called with the load ID before `write_fn`.

        After a restart or a drop of the warehouse tables, the stream uses a new checkpoint and
        first deletes its rows from `output_tables`. Unless `ignores_resends` is set, it fails
        with `PartitionReplacedError` rather than double-count an overwritten partition.
        """
        spark = self.warehouse.spark
        generation = self.warehouse.stream_generation(name, self.restart)
        checkpoint_dir = self.warehouse.stream_checkpoint(name, generation)
        if generation and not files.exists(spark, checkpoint_dir):
            self._take_back(name, output_tables)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not ignores_resends:
                _check_no_replaced_partitions(spark, checkpoint_dir, batch_id)
            load_id = f"{name}-{generation:03d}{batch_id:09d}"
            with scratch_scope(spark):
                if compact_fn and batch_id > 0 and batch_id % self.compact_every == 0:
                    compact_fn(load_id)
                write_fn(batch_df, load_id)

        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def _take_back(self, name: str, specs: Sequence[TableSpec]) -> None:
        is_from_stream = F.coalesce(F.col(LOAD_ID).startswith(f"{name}-"), F.lit(False))
        for table in map(self.warehouse.table, specs):
            if table.spec in (*WAREHOUSE_TABLES, *QUARANTINE_TABLES):
                table.replace(table.read_with_load_id().filter(~is_from_stream))
            else:
                table.inherit(None)


StreamJob = Callable[[Feed], StreamingQuery]


def _check_no_replaced_partitions(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> None:
    """Raise if a partition has new files in this batch and is missing a previously read file."""
    log_entries = list(_read_source_log(spark, checkpoint_dir, batch_id))
    batch_partitions = {
        dirname(path) for path, log_batch_id in log_entries if log_batch_id == batch_id
    }
    for path, log_batch_id in log_entries:
        if (
            log_batch_id < batch_id
            and dirname(path) in batch_partitions
            and not files.exists(spark, path)
        ):
            raise PartitionReplacedError(
                f"{dirname(path)} was replaced after this stream had read it; restart the stream"
            )


def _read_source_log(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> Iterator[tuple[str, int]]:
    """Yield (path, batch ID) pairs from Spark's file source log, up to and including `batch_id`.

    Each log file has a version header followed by one JSON line per source file.
    """
    for log_batch_id in reversed(range(batch_id + 1)):
        compacted_lines = files.read_lines(
            spark, f"{checkpoint_dir}/sources/0/{log_batch_id}.compact"
        )
        lines = compacted_lines or files.read_lines(
            spark, f"{checkpoint_dir}/sources/0/{log_batch_id}"
        )
        for entry in map(json.loads, lines[1:]):
            yield unquote(entry["path"]), entry["batchId"]
        if compacted_lines:
            return
