"""Scratch storage in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import OrderMartError
from ordermart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    Its contents are deleted when the enclosing `scratch_scope` or the application exits.
    """
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def new_app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that lasts until the application exits, regardless of scope."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `session` if given.

    This truncates lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and Spark plans their joins using the table's actual size.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving row order and arbitrary column names."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so long-running jobs do not leak storage."""
    with files.temporary_folder(spark, _get_scratch_root(spark)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    return _scope.get() or _get_app_scratch_dir(spark)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        _app_scratch_dirs[checkpoint_dir] = files.create_app_temp_dir(
            spark, checkpoint_dir
        )
    return _app_scratch_dirs[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise OrderMartError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ordermart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
