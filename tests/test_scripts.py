"""Test running user-supplied SQL scripts against the warehouse tables."""

import pytest

from ordermart.errors import InvalidRequestError, ScriptError
from ordermart.plans.scripts import run_sql, run_sql_file, split_statements
from ordermart.schemas import DIM_PRODUCT, FACT_ORDERS
from ordermart.sources.snapshot import branch_warehouse, read_table
from ordermart.sources.table import Table
from tests.rows import make_fact_row, make_fact_df, jan, values


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """-- first; still a comment
        SELECT 'a;b', "it's;", `c;d` /* e; */ ;;
        /* nothing; */ SELECT 'x\\';' ; -- done;"""
    assert split_statements(script) == [
        """SELECT 'a;b', "it's;", `c;d` /* e; */""",
        "SELECT 'x\\';'",
    ]


def test_later_statements_see_earlier_writes(spark, warehouse):
    warehouse.table(FACT_ORDERS).append(
        make_fact_df(spark, make_fact_row("a", 1)), "load"
    )
    result_df = run_sql(
        warehouse,
        """
        INSERT INTO fact_orders (order_id, order_date) VALUES (:id, DATE '2026-01-02');
        INSERT INTO dim_product VALUES ('stale', 1);
        TRUNCATE TABLE dim_product;
        INSERT INTO dim_product SELECT order_id, price FROM fact_orders;
        SELECT product_id FROM dim_product
        """,
        {"id": "b'; --"},
    )
    assert values(result_df, "product_id") == ["a", "b'; --"]
    assert values(warehouse.read(DIM_PRODUCT), "product_id") == ["a", "b'; --"]
    assert values(warehouse.read(FACT_ORDERS), "order_date") == [jan(1), jan(2)]


def test_script_cleans_up_catalog_even_on_failure(spark, warehouse, tmp_path):
    script_path = tmp_path / "script.sql"
    script_path.write_text(
        "CREATE TEMPORARY VIEW mine AS SELECT 1; SELECT * FROM mine;"
    )
    assert run_sql_file(warehouse, script_path) is None
    with pytest.raises(ScriptError, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(warehouse, "INSERT INTO dim_product SELECT * FROM mine")
    assert not spark.catalog.tableExists("mine")
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]
    assert warehouse.table(DIM_PRODUCT).paths()


def test_ddl_on_declared_table_rejects_entire_script(warehouse):
    with pytest.raises(InvalidRequestError, match="dim_date has a declared schema"):
        run_sql(
            warehouse,
            "INSERT INTO dim_product VALUES ('a', 1); DROP TABLE IF EXISTS dim_date",
        )
    assert warehouse.read(DIM_PRODUCT).isEmpty()


def test_script_on_branch_does_not_modify_snapshot(spark, spotless_snapshot):
    branch = branch_warehouse(spark, spotless_snapshot, FACT_ORDERS)
    run_sql(branch, "INSERT OVERWRITE fact_orders (order_id) VALUES ('mine')")
    assert values(branch.read(FACT_ORDERS), "order_id") == ["mine"]
    assert values(read_table(spark, spotless_snapshot, FACT_ORDERS), "order_id") == [
        "1-0"
    ]


@pytest.mark.parametrize(
    "failing",
    [
        "INSERT OVERWRITE fact_orders (quantity) SELECT CAST(order_id AS INT) FROM fact_orders",
        "SELECT assert_true(count(*) = 0) FROM dim_product; TRUNCATE fact_orders",
        "SELECT assert_true(order_id IS NULL) FROM fact_orders",
        "INSERT INTO dim_customer (country) VALUES ('US' || space(7))",
        "INSERT INTO run_log (status) VALUES (repeat('x', 17))",
        "SELEKT 1",
    ],
)
def test_failed_statement_leaves_all_tables_unchanged(spark, warehouse, failing):
    before = values(
        warehouse.store(
            FACT_ORDERS,
            make_fact_df(spark, make_fact_row("a", 1), make_fact_row("b", 2)),
        )
    )
    with pytest.raises(ScriptError, match="statement 2 failed"):
        run_sql(warehouse, f"INSERT INTO dim_product VALUES ('early', 1); {failing}")
    assert (
        values(warehouse.read(FACT_ORDERS)) == before
        and warehouse.read(DIM_PRODUCT).isEmpty()
    )


@pytest.mark.parametrize("unwritable", [DIM_PRODUCT, FACT_ORDERS])
def test_write_failure_on_one_table_leaves_both_unchanged(
    spark, warehouse, monkeypatch, unwritable
):
    script = """
        INSERT INTO dim_product VALUES ('p', 1);
        INSERT INTO fact_orders (order_id) VALUES ('b')
    """
    warehouse.store(FACT_ORDERS, make_fact_df(spark, make_fact_row("a", 1)))
    fact_dir = warehouse.table(FACT_ORDERS).folder()
    original_write = Table._write

    def write_or_fail(table: Table, *args) -> None:
        if table.spec == unwritable:
            raise OSError("the store is full")
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write", write_or_fail)
        run_sql(warehouse, script)
    assert [warehouse.read(spec).count() for spec in (DIM_PRODUCT, FACT_ORDERS)] == [
        0,
        1,
    ]
    run_sql(warehouse, script)
    assert [warehouse.read(spec).count() for spec in (DIM_PRODUCT, FACT_ORDERS)] == [
        1,
        2,
    ]
    assert warehouse.table(FACT_ORDERS).folder() == fact_dir


def test_write_targets_are_detected_in_all_insert_forms(spark, warehouse):
    fact_table = warehouse.table(FACT_ORDERS)
    fact_table.append(
        make_fact_df(
            spark,
            make_fact_row("a", 1),
            make_fact_row("b", 2),
            make_fact_row("c", None),
        ),
        "load",
    )
    result_df = run_sql(
        warehouse,
        """
        WITH made AS (SELECT '\U0001f600 dim_product')
          INSERT INTO `DIM_PRODUCT` SELECT *, 1 FROM made;
        FROM fact_orders
          INSERT INTO dim_product SELECT order_id, 2 WHERE order_id = 'c'
          INSERT OVERWRITE fact_orders PARTITION (order_date = '2026-01-02') (order_id)
            SELECT upper(order_id) WHERE order_id = 'b';
        SET spark.sql.sources.partitionOverwriteMode = dynamic;
        INSERT OVERWRITE fact_orders (order_id, order_date) VALUES ('A', DATE '2026-01-01');
        SELECT order_id FROM fact_orders ORDER BY order_id DESC
        """,
    )
    assert [row.order_id for row in result_df.collect()] == ["c", "B", "A"]
    assert values(fact_table.read(), "order_id", "order_date") == [
        ("A", jan(1)),
        ("B", jan(2)),
        ("c", None),
    ]
    assert values(fact_table.rows_of("load"), "order_id") == ["c"]
    assert values(warehouse.read(DIM_PRODUCT), "product_id") == [
        "c",
        "\U0001f600 dim_product",
    ]
