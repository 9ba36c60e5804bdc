"""Shared Spark helpers for corpus operators: input handling, materialization and Arrow tasks."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.arrays import runs
from ordermart.sources import files
from ordermart.sources.scratch import (
    new_app_scratch_path,
    new_scratch_path,
    scratch_scope,
)

Batches = Iterator[pa.RecordBatch]

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task holds several off-heap copies of an Arrow batch, so lower the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory, which contains one `NAME.parquet` per table."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def select_text_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_columns)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`.

    Rows with a null id are dropped because results could not reference them. For duplicate ids,
    the row with the greatest `text` is kept, breaking ties by the greatest remaining columns.
    Only the ids are shuffled unless duplicates exist.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs_with_id
    extra_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max(F.struct("text", *extra_columns)).alias("row")
    )
    return store(deduplicated.select("doc_id", "row.*").select(*docs.columns))


def store(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize `df` to shared storage, using small Arrow batches and eager shuffle cleanup."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    with _override_conf(spark, _MATERIALIZE_CONF):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(step: Callable[..., DataFrame], df: DataFrame, *args) -> DataFrame:
    """Materialize the result of `step(df, *args)` and delete its intermediate scratch data."""
    path = new_scratch_path(df.sparkSession, "step")
    with scratch_scope(df.sparkSession):
        return store(step(df, *args), path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow`, shipping this library first so executors do not need it installed."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def align_batches_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch so no run of equal integer `key` values spans batches. Runs must fit in memory."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        starts, _ = runs(buffered[key].to_numpy())
        if len(starts) > 1:
            yield buffered.slice(0, starts[-1])
            buffered = buffered.slice(starts[-1])
    if buffered is not None and buffered.num_rows:
        yield buffered


@contextmanager
def _override_conf(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config, restoring only changed keys so contexts can overlap across threads."""
    original = {name: spark.conf.get(name) for name in wanted}
    changed = [name for name in wanted if original[name] != wanted[name]]
    for name in changed:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name in changed:
            spark.conf.set(name, original[name])


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        # If the library was submitted as an archive, the executors already have it.
        if package.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            path = f"{new_app_scratch_path(spark, package.name)}.zip"
            files.write_bytes(spark, path, zip_buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
