"""Keyed tables maintained by streaming upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ordered import top_n_per_group
from ordermart.schemas import TableSpec
from ordermart.sources.table import LOAD_ID
from ordermart.sources.warehouse import Warehouse


class LiveTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the changed rows.

    Parquet has no in-place updates, and rewriting every customer on each batch would be too slow.
    Instead, each batch appends its changed rows and reads return the latest row per key.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._log = warehouse.table(spec)

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are still pushed down."""
        return self._latest(self._log.read_with_load_id())

    def upsert(self, updates_df: DataFrame, load_id: str) -> None:
        """Upsert `updates_df`, which must have one row per key. Key matching is null-safe."""
        self._log.append(updates_df, load_id)

    def compact(self, load_id: str) -> None:
        """Drop superseded rows from the batches before `load_id`."""
        history_df = self._log.read_with_load_id().filter(
            ~F.col(LOAD_ID).eqNullSafe(load_id)
        )
        self._log.replace(self._latest(history_df))

    def _latest(self, log_df: DataFrame) -> DataFrame:
        order_by = [F.desc_nulls_last(LOAD_ID)]
        return top_n_per_group(log_df, self._log.spec.key, order_by, 1, "age").drop(
            "age", LOAD_ID
        )
