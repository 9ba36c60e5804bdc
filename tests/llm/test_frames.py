"""Tests for DataFrame materialization: memory use and restoring the caller's session config."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.llm.frames import map_batches, store
from tests.rows import values


def test_store_limits_arrow_batch_size_for_long_texts(spark):
    def count_rows(batches):
        return (pa.record_batch({"texts": [batch.num_rows]}) for batch in batches)

    long_texts_df = (
        spark.newSession().range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20))
    )
    batch_sizes = values(
        store(map_batches(long_texts_df.toDF("text"), count_rows, "texts long")),
        "texts",
    )
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 5


def test_store_restores_session_config_on_failure(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "99m")
    with pytest.raises(PySparkException):
        store(session.range(1).select((1 / F.col("id")).alias("inverse")))
    assert session.conf.get(config_key) == "99m"
