"""Track fitted models and their holdout metrics in the warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import DOUBLE, TEXT, TableSpec
from ordermart.sources.table import new_load_id
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_QUALITY = TableSpec(
    "model_quality",
    {"model": TEXT, "training_id": TEXT, "measure": TEXT, "value": DOUBLE},
    key=("training_id", "measure"),
)


@dataclass(frozen=True)
class TrainingRun:
    """A training run of model `name`. Each has its own directory, so no model is overwritten."""

    warehouse: Warehouse
    name: str
    training_id: str = field(default_factory=new_load_id)

    @property
    def folder(self) -> str:
        return f"{self.warehouse.root}/models/{self.name}/{self.training_id}"

    def store(self, predictions: DataFrame) -> DataFrame:
        """Overwrite the table named after the model with `predictions` and read it back."""
        return self.warehouse.store(
            TableSpec.for_rows(self.name, predictions), predictions
        )

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log evaluation metrics and append them to `MODEL_QUALITY`."""
        log.info("%s: %s", self.name, dict(metrics))
        values = F.array(*(F.lit(value).cast(DOUBLE) for value in metrics.values()))
        metric_entries = F.explode(F.map_from_arrays(F.lit(list(metrics)), values))
        single_row = self.warehouse.spark.range(1, numPartitions=1)
        metric_rows = single_row.select(
            F.lit(self.name), F.lit(self.training_id), metric_entries
        )
        table = self.warehouse.table(MODEL_QUALITY)
        table.append(metric_rows.toDF(*MODEL_QUALITY.columns), self.training_id)
