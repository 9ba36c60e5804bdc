"""Maintenance jobs that keep runs fast as data grows, without changing report or load results."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import date_literal, is_in_dates, parse_date, parse_time
from ordermart.operators.joins import (
    find_common_keys,
    join_lookups,
    get_shuffle_partitions,
)
from ordermart.plans.staging import watermark
from ordermart.schemas import DATE, FACT_ORDERS, INT, STAGING_ORDERS, STAR_TABLES
from ordermart.sources.scratch import materialize, scratch_scope
from ordermart.sources.table import Table, new_load_id
from ordermart.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20

_LOAD_PREFIX = "compaction-"


def prune_staging(warehouse: Warehouse) -> None:
    """Delete fully processed rows from staging so that later transforms do not rescan them.

    A row is deleted if its order id is in the fact table and its customer, product and date are in
    the dimensions. Rows on the watermark date are kept so the next load starts at the same point.
    """
    staging = warehouse.table(STAGING_ORDERS)
    order_date = parse_time(F.col("order_timestamp")).cast(DATE)
    staged = staging.read_with_load_id().withColumn("date_key", order_date)
    watermark_date = date_literal(watermark(staged).first().watermark)
    should_keep = F.isnull("order_id") | (F.col("date_key") == watermark_date)
    lookups = {}
    with scratch_scope(warehouse.spark):
        for spec in STAR_TABLES:
            (key,) = spec.key
            existing_keys = materialize(
                find_common_keys(warehouse.read(spec), staged, key)
            )
            lookups[key] = existing_keys.withColumn(spec.name, F.lit(True))
            should_keep |= F.isnotnull(key) & F.isnull(spec.name)
        staging.replace(join_lookups(staged, **lookups).filter(should_keep))


def compact_fact(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[date | None]:
    """Compact the date partitions that have more files than needed at `target_bytes` per file.

    Returns the compacted dates. Load ids are preserved. If interrupted, call again to resume.
    """
    fact = warehouse.table(FACT_ORDERS)
    fact.finish_swaps(_LOAD_PREFIX)
    target_files = F.ceil(F.sum("length") / target_bytes).alias("needed")
    file_stats = (
        list_data_files(fact)
        .groupBy("order_date")
        .agg(target_files, F.count("*").alias("files"))
    )
    files_per_day = dict(file_stats.filter("files > needed").drop("files").collect())
    if files_per_day:
        df = fact.read_with_load_id().filter(is_in_dates("order_date", files_per_day))
        fact.replace_days(
            df,
            files_per_day,
            _LOAD_PREFIX + new_load_id(),
            partial(_repartition_for_compaction, files_per_day),
        )
    return list(files_per_day)


def _repartition_for_compaction(
    files_of_day: dict[date | None, int], rows: DataFrame
) -> DataFrame:
    """Repartition each day's rows across as many tasks as its target file count."""
    date_keys = [str(day or "") for day in files_of_day]
    date_key = F.coalesce(F.col("order_date").cast("string"), F.lit(""))
    num_files = F.map_from_arrays(F.lit(date_keys), F.lit(list(files_of_day.values())))[
        date_key
    ]
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), *files_of_day.values()
    )
    salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_files)
    return rows.repartitionById(
        num_partitions, F.pmod(F.hash(date_key) + salt, F.lit(num_partitions)).cast(INT)
    )


def list_data_files(fact: Table) -> DataFrame:
    """Return the `order_date` and `length` of each data file without reading its contents."""
    files = fact.spark.read.format("binaryFile").load(
        fact.folder(), recursiveFileLookup=True
    )
    order_date = parse_date(F.regexp_extract("path", "=([^/=]*)/[^/]*$", 1))
    return files.select(order_date.alias("order_date"), "length")
