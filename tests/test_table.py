"""Tests for table write idempotency and failure recovery."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.errors import InvalidRequestError, IncompleteWriteError
from ordermart.schemas import FACT_ORDERS, WAREHOUSE_TABLES
from ordermart.sources import scratch
from ordermart.sources.table import Table
from ordermart.sources.warehouse import Warehouse
from tests.rows import make_fact_row, make_fact_df, jan, values


@pytest.fixture
def fact(warehouse) -> Table:
    return warehouse.table(FACT_ORDERS)


def list_data_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def inject_failure(df):
    return df.withColumn("customer_id", F.raise_error("lost executor").cast("string"))


def test_append_partitions_by_date_and_keeps_null_dates(spark, fact):
    fact.append(
        make_fact_df(spark, make_fact_row("a", 1), make_fact_row("b", None)), "first"
    )
    assert values(fact.read(), "order_id", "order_date") == [("a", jan(1)), ("b", None)]
    assert fact.read().dtypes == make_fact_df(spark).dtypes
    assert (Path(fact.folder()) / "order_date=2026-01-01").is_dir()


def test_append_is_idempotent_per_load_id(spark, fact):
    df = make_fact_df(
        spark, make_fact_row(None), make_fact_row(None), make_fact_row("a")
    )
    fact.append(df, "first")
    fact.append(df, "first")
    assert values(fact.read(), "order_id") == ["a", None, None]
    fact.append(df, "second")
    assert fact.rows_of("second").count() == fact.rows_without("second").count() == 3


def test_retry_completes_partially_committed_load(spark, fact):
    fact.append(make_fact_df(spark, make_fact_row(None, 1)), "load")
    fact.append(
        make_fact_df(
            spark, make_fact_row(None, 1), make_fact_row(None, 1), make_fact_row("b", 2)
        ),
        "load",
    )
    assert values(fact.read(), "order_id") == ["b", None, None]


def test_failed_writes_leave_table_unchanged(spark, fact):
    fact.replace(make_fact_df(spark, make_fact_row("old")))
    for write in (fact.replace, fact.append):
        with pytest.raises((Py4JJavaError, PySparkException)):
            write(inject_failure(make_fact_df(spark, make_fact_row("new"))), "load")
        assert values(fact.read(), "order_id") == ["old"]
    fact.replace(fact.read().withColumn("order_id", F.upper("order_id")))
    assert values(fact.read(), "order_id") == ["OLD"]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, fact):
    fact.append(
        make_fact_df(
            spark,
            make_fact_row("a", 1),
            make_fact_row("b", 2),
            make_fact_row("c", None),
        ),
        "first",
    )
    first_day_files = list_data_files(f"{fact.folder()}/order_date=2026-01-01")
    fact.replace_days(
        make_fact_df(spark, make_fact_row("B", 2), make_fact_row("C", None)),
        [jan(2), None],
        "fix",
    )
    assert values(fact.read(), "order_id") == ["B", "C", "a"]
    assert first_day_files <= list_data_files(fact.folder())


def test_partition_overwrite_can_clear_a_partition(spark, fact):
    fact.append(
        make_fact_df(
            spark, make_fact_row("a", 1), make_fact_row("b", 2), make_fact_row("c", 3)
        ),
        "first",
    )
    fact.replace_days(
        make_fact_df(spark, make_fact_row("b", 3)), [jan(2), jan(3)], "fix"
    )
    assert values(fact.read(), "order_id", "order_date") == [
        ("a", jan(1)),
        ("b", jan(3)),
    ]


def test_clearing_partitions_does_not_rewrite_others(spark, fact):
    fact.append(
        make_fact_df(
            spark,
            make_fact_row("a", 1),
            make_fact_row("b", 2),
            make_fact_row("c", None),
        ),
        "first",
    )
    first_day_files = list_data_files(f"{fact.folder()}/order_date=2026-01-01")
    fact.replace_days(make_fact_df(spark), [jan(2), None], "fix")
    assert values(fact.read(), "order_id") == ["a"]
    assert first_day_files <= list_data_files(fact.folder())


def test_interrupted_partition_overwrite_resumes_from_staged_copy(
    spark, fact, monkeypatch
):
    fact.append(
        make_fact_df(spark, make_fact_row("a", 1), make_fact_row("b", 1)), "first"
    )

    def read_with_uppercase_ids():
        return fact.read().withColumn("order_id", F.upper("order_id"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("ordermart.sources.table.distinct_days", raise_interrupt)
        fact.replace_days(read_with_uppercase_ids(), [jan(1)], "fix")
    # Simulate the worst case: the old partition is deleted before its replacement is in place.
    for path in list_data_files(fact.folder()):
        path.unlink()
    with pytest.raises(IncompleteWriteError, match="retry load fix"):
        fact.append(make_fact_df(spark, make_fact_row("meanwhile", 1)), "next")
    fact.replace_days(read_with_uppercase_ids(), [jan(1)], "fix")
    assert values(fact.read(), "order_id") == ["A", "B"]


def test_inherited_files_are_read_but_never_copied_or_changed(spark, fact, tmp_path):
    export_path = str(tmp_path / "export")
    make_fact_df(spark, make_fact_row("a", 1), make_fact_row("b", 2)).write.parquet(
        export_path
    )
    exported_files = list_data_files(export_path)
    fact.inherit(export_path)
    assert not list_data_files(fact.folder())
    fact.append(make_fact_df(spark, make_fact_row("c", 2)), "load")
    assert values(fact.read_with_load_id(), "order_id", "load_id") == [
        ("a", None),
        ("b", None),
        ("c", "load"),
    ]
    fact.replace_days(make_fact_df(spark, make_fact_row("B", 2)), [jan(2)], "fix")
    assert values(fact.read(), "order_id") == ["B", "a"]
    assert values(spark.read.parquet(fact.folder()), "order_id") == ["B"]
    assert list_data_files(export_path) == exported_files


def test_obsolete_folders_lists_only_superseded_folders(spark, fact):
    original_dir = fact.folder()
    fact.replace(make_fact_df(spark, make_fact_row("a")))
    assert fact.obsolete_folders() == [original_dir]


def test_create_preserves_rows_unless_drop_is_set(spark, warehouse, fact):
    fact.append(make_fact_df(spark, make_fact_row("a")), "load")
    assert Warehouse.create(spark, warehouse.root).read(FACT_ORDERS).count() == 1
    empty_warehouse = Warehouse.create(spark, warehouse.root, drop=True)
    assert (
        values(
            empty_warehouse.summarize(WAREHOUSE_TABLES, F.count("*").alias("n")), "n"
        )
        == [0] * 7
    )


def test_open_rejects_nonexistent_warehouse(spark, tmp_path):
    with pytest.raises(InvalidRequestError, match="lacks the tables"):
        Warehouse.open(spark, str(tmp_path / "nowhere"))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_path = Path(
            scratch.new_scratch_path(spark, "inner").removeprefix("file:")
        )
        spark.range(3).write.parquet(str(inner_path))
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_DIR_KEY, spark.sparkContext.getCheckpointDir()
    )
    assert inner_path.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not inner_path.exists()
    assert outer_df.count() == 3
