"""Recover a warehouse that fails the quality gate on every run so it can publish again."""

from datetime import date

from ordermart.plans.audit import RunStage
from ordermart.plans.repairs import repair_star
from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.sources.lake import Lake
from ordermart.sources.warehouse import Warehouse

RECOVERY_JOB = "warehouse_recovery"


class RecoveryRun(WarehouseRun):
    """A run that repairs star schema keys instead of loading data, then validates and publishes.

    Regular runs never modify existing rows, so one null or duplicate order id fails the quality
    gate indefinitely. Like any run, this one is logged, and it resumes after an interruption
    without duplicating quarantined rows.
    """

    def __init__(self, warehouse: Warehouse, run_day: date):
        placeholder_lake = Lake(warehouse.spark, warehouse.root)
        super().__init__(
            placeholder_lake, warehouse, RunRequest(run_day, job=RECOVERY_JOB)
        )

    def store_stages(self, through: RunStage) -> None:
        if self.progress.stage < through:
            repair_star(self.warehouse, self.run_id)
            self.reach(RunStage.FACT)
