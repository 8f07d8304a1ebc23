"""Tests for running SQL queries and scripts against a warehouse."""

import pytest

from tallyhouse.plans import sql
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, make_line, collect_rows


@pytest.fixture
def run(warehouse, tmp_path):
    def run_script(text: str, **options):
        path = tmp_path / "script.sql"
        path.write_text(text, encoding="utf-8")
        return sql.run_sql_script(warehouse, str(path), **options)

    return run_script


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = r"""
        -- it's a comment; with a quote
        SELECT 'a;b', 'it\'s;', `c;d`;;
        /* another; one */ select 2 -- trailing; words
        ;
        -- only comments; to the end"""
    assert sql.split_statements(script) == [
        r"SELECT 'a;b', 'it\'s;', `c;d`",
        "select 2 -- trailing; words",
    ]


def test_script_commits_each_change_before_next_statement(run, warehouse):
    script = """
        drop table if exists Names;
        CREATE TABLE names -- the first version
        AS SELECT 'Zoë' AS name;
        create table if not exists names as select 'ignored' as name;
        Insert Into names VALUES ('Åke');
        WITH shouted AS (SELECT upper(name) FROM names) SELECT * FROM shouted"""
    for _ in range(2):
        table_exists = []
        results = run(
            script,
            deliver=lambda _: table_exists.append("names" in warehouse.snapshot()),
        )
        assert table_exists == [False, True, True, True, True]
        assert [
            result.keyword for result in results
        ] == "DROP CREATE CREATE INSERT WITH".split()
        assert [result.row_count for result in results] == [None, None, None, None, 2]
        assert_same_rows(results[-1].rows, [("ZOË",), ("ÅKE",)])


@pytest.mark.parametrize(
    "failing",
    [
        "SELECT raise_error('made-up failure')",
        "SELECT missing FROM before",
        "CREATE TABLE before AS SELECT 2 AS n",
        "DROP TABLE missing",
    ],
)
def test_script_stops_at_first_failure(run, warehouse, failing):
    with pytest.raises(sql.ScriptError, match="Statement 2"):
        run(
            f"CREATE TABLE before AS SELECT 1 AS n; {failing}; CREATE TABLE after AS SELECT 1 AS n"
        )
    assert list(warehouse.snapshot().tables) == ["before"]
    assert collect_rows(warehouse.table("before")) == [(1,)]


@pytest.mark.parametrize(
    "script, rows",
    [
        ("CREATE TABLE t USING parquet AS SELECT 1 AS x", [(1,)]),
        ("CREATE TABLE t (x INT)", []),
        ("CREATE TABLE t (x INT); INSERT INTO t VALUES (1)", [(1,)]),
        ("CREATE TABLE t (x INT, y INT); INSERT INTO t (y, x) VALUES (3, 4)", [(4, 3)]),
        (
            "create table t(x decimal(3, 1)) using parquet; insert into t(`X`)select 2",
            [(2,)],
        ),
        ("CREATE TABLE t (x INT, y DATE); INSERT INTO t (x) VALUES (2)", [(2, None)]),
        (
            "CREATE TABLE t (x INT -- (one)\n); INSERT INTO t (x -- y\n) (SELECT 5)",
            [(5,)],
        ),
        ("CREATE TABLE t (x INT); INSERT INTO t (SELECT 5)", [(5,)]),
        (
            "CREATE TABLE t (x INT, y INT); INSERT INTO t BY NAME SELECT 7 AS y",
            [(None, 7)],
        ),
        (
            "CREATE TABLE t AS SELECT 1 AS x; INSERT OVERWRITE t SELECT x + 1 FROM t",
            [(2,)],
        ),
        (
            "CREATE OR REPLACE TEMP VIEW v AS SELECT 8 AS x; CREATE TABLE t AS FROM v",
            [(8,)],
        ),
    ],
)
def test_changes_are_persisted_only_in_warehouse(spark, run, warehouse, script, rows):
    run(script)
    assert collect_rows(Warehouse(spark, warehouse.root.path).table("t")) == rows
    assert all(table.isTemporary for table in spark.catalog.listTables())


@pytest.mark.parametrize(
    "statement",
    [
        "ALTER TABLE a RENAME TO b",
        "UPDATE a SET x = 2",
        "DELETE FROM a",
        "TRUNCATE TABLE a",
        "DROP VIEW a",
        "CREATE OR REPLACE TEMP VIEW a AS SELECT 2 AS x",
        "CREATE TABLE b USING csv AS SELECT 2 AS x",
        "CREATE TABLE default.b AS SELECT 2 AS x",
        "CREATE TABLE b (x INT) PARTITIONED BY (x)",
        "CREATE TABLE b (x INT NOT NULL)",
        "WITH w AS (SELECT 2) INSERT INTO a SELECT * FROM w",
        "EXECUTE IMMEDIATE 'INSERT INTO a VALUES (2)'",
        "INSERT INTO a (missing) VALUES (2)",
        "INSERT INTO a (x, x) VALUES (2, 3)",
    ],
)
def test_rejects_changes_that_cannot_be_persisted(spark, run, warehouse, statement):
    with pytest.raises(sql.ScriptError, match="Statement 2"):
        run(f"CREATE TABLE a AS SELECT 1 AS x; {statement}")
    assert list(warehouse.snapshot().tables) == ["a"]
    assert (
        collect_rows(warehouse.table("a")) == collect_rows(spark.table("a")) == [(1,)]
    )
    assert not spark.catalog.tableExists("b")


def test_parameter_binding_prevents_sql_injection(spark):
    # The SQL injection payload must be compared as a string literal.
    payload = "x' OR '1'='1"
    tables = {
        "stg_retail": make_df(
            spark, [make_line(country=payload, invoice="7"), make_line()]
        )
    }
    for marker, args in [(":country", {"country": payload}), ("?", [payload])]:
        query = f"SELECT invoice FROM stg_retail WHERE country = {marker}"
        assert collect_rows(sql.query_warehouse(spark, tables, query, args)) == [("7",)]
