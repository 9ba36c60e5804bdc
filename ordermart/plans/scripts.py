"""Run user-supplied Spark SQL against the warehouse tables as a single transaction.

A script reads the tables through views. Inserts go to scratch tables, which the views then
include, and are committed to the warehouse only after the last statement succeeds.

Statements are submitted one at a time. A `BEGIN ... END` block would avoid splitting the script,
but Spark collects the result of every query in such a block into memory, regardless of size.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import InvalidRequestError, ScriptError
from ordermart.functions.times import is_in_dates
from ordermart.operators.calendar import distinct_days
from ordermart.operators.joins import estimate_size_bytes
from ordermart.schemas import (
    DATE,
    QUARANTINE_TABLES,
    RUN_TEXT_LIMITS,
    TEXT_LIMITS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from ordermart.sources import files
from ordermart.sources.scratch import checkpoint, new_scratch_path
from ordermart.sources.table import LOAD_ID, Table, new_load_id, read_parquet
from ordermart.sources.warehouse import Warehouse

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(
    rf"(?:\s|{_COMMENT})*((?:{_COMMENT}|{_QUOTED}|[^;])*)", re.DOTALL
)
_TABLE_DDL = re.compile(
    r"(?:create|drop|alter)\s+table\s+(?:if\s+(?:not\s+)?exists\s+)?`?(\w+)"
)
_TABLE_SPECS = {spec.name: spec for spec in (*WAREHOUSE_TABLES, *QUARANTINE_TABLES)}
_LENGTH_LIMITS = {**TEXT_LIMITS, **RUN_TEXT_LIMITS}


def run_sql(
    warehouse: Warehouse,
    sql: str,
    args: Mapping[str, Any] | None = None,
    fetch: bool = True,
) -> DataFrame | None:
    """Run one or more SQL statements, binding `args` to their `:name` parameter markers.

    Tables are referenced by unqualified name and modified with `INSERT INTO`, `INSERT OVERWRITE`
    and `TRUNCATE TABLE`. Every statement is fully executed, whether or not its result is fetched.
    The first that fails or exceeds a column's length limit raises `ScriptError`, leaving all
    tables unchanged.

    With `fetch`, the last statement's result is returned without collecting it to the driver. Each
    call uses an isolated session, so the views, tables and settings it creates do not outlive it.
    A script that would redefine a warehouse table is rejected before any statement runs.
    """
    statements, result = split_statements(sql), None
    for statement in statements:
        if (ddl_match := _TABLE_DDL.match(statement.lower())) and ddl_match[
            1
        ] in _TABLE_SPECS:
            raise InvalidRequestError(
                f"{ddl_match[1]} has a declared schema; TRUNCATE it instead"
            )
    with _isolated_session(warehouse.spark) as session:
        tables = (
            Table(session, warehouse.root, spec) for spec in _TABLE_SPECS.values()
        )
        pending_tables = {table.spec.name: _PendingTable(table) for table in tables}
        for statement_no, statement in enumerate(statements, start=1):
            try:
                result = _execute(session, pending_tables, statement, dict(args or {}))
                if result is not None and fetch and statement_no == len(statements):
                    result = checkpoint(result)
                elif result is not None:
                    result.write.format("noop").mode("overwrite").save()
            except (PySparkException, Py4JJavaError, InvalidRequestError) as error:
                raise ScriptError(statement_no, error) from error
        _publish(list(pending_tables.values()))
    return result if fetch else None


def run_sql_file(
    warehouse: Warehouse,
    path: Path,
    args: Mapping[str, Any] | None = None,
    fetch: bool = False,
) -> DataFrame | None:
    """Run the statements in a UTF-8 file with `run_sql`."""
    return run_sql(warehouse, path.read_text(encoding="utf-8"), args, fetch)


def split_statements(sql: str) -> list[str]:
    """Split SQL on semicolons that are outside quotes and comments."""
    return [statement.strip() for statement in _STATEMENT.findall(sql) if statement]


class _PendingTable:
    """A table's uncommitted state: remaining stored rows (`kept`) and inserted rows (`added`)."""

    def __init__(self, table: Table):
        self.table, self.load_id = table, new_load_id()
        self.kept = table.read_with_load_id()
        self.added = None
        self.has_removals = False
        self._show()

    def rows(self) -> DataFrame:
        return self.kept if self.added is None else self.kept.unionByName(self.added)

    def add(self, df: DataFrame) -> None:
        df = df.withColumn(LOAD_ID, F.lit(self.load_id))
        self.added = df if self.added is None else self.added.union(df)
        self._show()

    def remove(self, predicate: Column) -> None:
        self.kept, self.has_removals = self.kept.filter(~predicate), True
        self.added = None if self.added is None else self.added.filter(~predicate)
        self._show()

    def _show(self) -> None:
        self.rows().drop(LOAD_ID).createOrReplaceTempView(self.table.spec.name)


class _WriteTarget(NamedTuple):
    """A target table's name, its offsets in the statement, and the plan node that writes to it."""

    name: str
    start: int
    end: int
    node: Any


def _execute(
    session: SparkSession,
    pending_tables: Mapping[str, _PendingTable],
    statement: str,
    args: dict,
) -> DataFrame | None:
    """Execute a statement and return its result, or None if it has no output columns."""
    statement = re.sub(
        r"(?i)\Atruncate\s+(?!table\s)(?=\S)", "TRUNCATE TABLE ", statement
    )
    plan = session._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    targets = sorted(_find_write_targets(plan), key=lambda target: -target.start)
    if targets and plan.nodeName() == "TruncateTable":
        pending_tables[targets[0].name].remove(F.lit(True))
        return None

    scratch_paths = [new_scratch_path(session, "inserted") for _ in targets]
    for target, path in zip(targets, scratch_paths):
        scratch_table = _create_empty_table(session, _TABLE_SPECS[target.name], path)
        statement = statement[: target.start] + scratch_table + statement[target.end :]
    result = session.sql(statement, args)
    for target, path in reversed(list(zip(targets, scratch_paths))):
        spec = _TABLE_SPECS[target.name]
        inserted = read_parquet(session, spec, path)
        _validate_text_lengths(spec, inserted)
        if target.node.overwrite():
            pending_tables[target.name].remove(
                _build_overwrite_predicate(spec, target, inserted)
            )
        pending_tables[target.name].add(inserted)
    return result if result.columns else None


def _find_write_targets(plan: Any) -> Iterator[_WriteTarget]:
    """Yield a target for each write to a warehouse table in a parsed logical plan."""
    if plan.nodeName() in ("InsertIntoStatement", "TruncateTable"):
        target = plan.table()
        if target.nodeName() in ("UnresolvedRelation", "UnresolvedTable"):
            name = target.multipartIdentifier().mkString(".").lower()
            origin = target.origin()
            if name in _TABLE_SPECS:
                yield _WriteTarget(
                    name, origin.startIndex().get(), origin.stopIndex().get() + 1, plan
                )
    for index in range(plan.children().size()):
        yield from _find_write_targets(plan.children().apply(index))


def _build_overwrite_predicate(
    spec: TableSpec, target: _WriteTarget, inserted: DataFrame
) -> Column:
    """Match the rows `INSERT OVERWRITE` replaces: a static partition, dynamic partitions or all."""
    partition_values = target.node.partitionSpec().values()
    if partition_values.nonEmpty() and partition_values.head().isDefined():
        return F.col(spec.partition_by).eqNullSafe(
            F.lit(partition_values.head().get()).cast(DATE)
        )
    mode = inserted.sparkSession.conf.get("spark.sql.sources.partitionOverwriteMode")
    if spec.partition_by and mode.lower() == "dynamic":
        return is_in_dates(
            spec.partition_by, distinct_days(inserted, spec.partition_by)
        )
    return F.lit(True)


def _validate_text_lengths(spec: TableSpec, df: DataFrame) -> None:
    """Enforce column length limits, except on quarantine tables.

    Unlike Spark's VARCHAR check, this counts trailing spaces.
    """
    columns = [
        name
        for name in spec.columns
        if name in _LENGTH_LIMITS and spec in WAREHOUSE_TABLES
    ]
    max_lengths = (
        df.agg(*(F.max(F.length(name)) for name in columns)).first() if columns else ()
    )
    for name, length in zip(columns, max_lengths):
        if (length or 0) > _LENGTH_LIMITS[name]:
            raise InvalidRequestError(
                f"{spec.name}.{name} takes {_LENGTH_LIMITS[name]} characters at most"
            )


def _publish(pending_tables: list[_PendingTable]) -> None:
    """Commit pending changes so that any failed write job leaves all tables unchanged.

    New versions become visible only after all jobs finish, but an append is visible immediately.
    So only one append runs, as the last job: to the largest table with insert-only changes.
    """
    changed = [p for p in pending_tables if p.has_removals or p.added is not None]
    insert_only = (p for p in changed if not p.has_removals)
    to_append = max(
        insert_only, key=lambda p: estimate_size_bytes(p.kept), default=None
    )
    versions = [
        (p.table, p.table.write_version(p.rows()))
        for p in changed
        if p is not to_append
    ]
    if to_append:
        to_append.table.append(to_append.added.drop(LOAD_ID), to_append.load_id)
    for table, version in versions:
        table.switch_to(version)


def _create_empty_table(session: SparkSession, spec: TableSpec, path: str) -> str:
    name = f"{spec.name}_{uuid4().hex}"
    partition_clause = (
        f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
    )
    files.touch(session, f"{path}/_created")
    session.sql(
        f"CREATE TABLE {name} ({spec.schema.toDDL()}) USING parquet {partition_clause} LOCATION :path",
        {"path": path},
    )
    return name


@contextmanager
def _isolated_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a new session with the same config and a temporary database that is dropped on exit."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    database = f"ordermart_{uuid4().hex}"
    path = new_scratch_path(spark, "sql")
    session.sql(f"CREATE DATABASE {database} LOCATION :folder", {"folder": path})
    session.catalog.setCurrentDatabase(database)
    # Discover partitions from the directory layout so they need no catalog entries.
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    try:
        yield session
    finally:
        session.sql(f"DROP DATABASE {database} CASCADE")
