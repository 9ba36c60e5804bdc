"""An order data lake, star-schema warehouse and reports built on Apache Spark."""

from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.session import build_session
from ordermart.sources.lake import Lake
from ordermart.sources.warehouse import Warehouse

__all__ = ["Lake", "RunRequest", "Warehouse", "WarehouseRun", "build_session"]
__version__ = "0.2.0"
