"""Run parameterized Spark SQL queries and multi-statement scripts against the warehouse."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Spark parses the SQL. These patterns only identify statement boundaries and target tables.
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT = r"--[^\n]*(?:\n|\Z)|/\*(?:[^*]|\*(?!/))*\*/"
_TOKEN_SEPARATOR = rf"(?:\s|{_COMMENT})"
_STATEMENT = re.compile(
    rf"{_TOKEN_SEPARATOR}*((?:{_QUOTED}|{_COMMENT}|[^;])*)", re.DOTALL
)


def _compile_statement_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern``, where a space is a required token separator and ``~`` an optional one."""
    pattern = pattern.replace("<table>", r"`?(?P<table>\w+)\b`?")
    pattern = pattern.replace(" ", f"{_TOKEN_SEPARATOR}+").replace(
        "~", f"{_TOKEN_SEPARATOR}*"
    )
    return re.compile(pattern, re.IGNORECASE | re.DOTALL)


_IDENTIFIER = r"(?:\w+|`[^`]+`)"
_CREATE_TABLE_PREFIX = (
    r"CREATE (?P<replace>OR REPLACE )?TABLE (?P<keep>IF NOT EXISTS )?<table>"
)
_CREATE_AS = _compile_statement_pattern(
    rf"{_CREATE_TABLE_PREFIX} (?:USING PARQUET )?AS\b(?P<query>.+)"
)
_CREATE_EMPTY = _compile_statement_pattern(
    rf"{_CREATE_TABLE_PREFIX}~\((?P<columns>.+?)\)~(?:USING PARQUET~)?"
)
_INSERT = _compile_statement_pattern(
    r"INSERT (?:INTO|(?P<overwrite>OVERWRITE)) (?:TABLE )?<table>(?!\.)"
    rf"(?:~\((?P<columns>~{_IDENTIFIER}~(?:,~{_IDENTIFIER}~)*)\)| (?P<by_name>BY NAME))?(?P<query>.+)"
)
_DROP = _compile_statement_pattern(r"DROP TABLE (?P<optional>IF EXISTS )?<table>~")
_CREATE_TEMP_VIEW = _compile_statement_pattern(
    r"CREATE (?:OR REPLACE )?TEMP(?:ORARY)? VIEW <table>.+"
)
_SESSION_ONLY = _compile_statement_pattern(
    r"(?:DECLARE|DESC|DESCRIBE|EXPLAIN|RESET|SET|SHOW)\b.*"
)


class ScriptError(RuntimeError):
    """Raised when a statement fails. Earlier statements are committed; later ones have not run."""


@dataclass(frozen=True)
class StatementResult:
    """The outcome of a statement. ``rows`` and ``row_count`` are set if it has a result set."""

    number: int
    keyword: str
    rows: DataFrame | None = None
    row_count: int | None = None


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view with the same name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def query_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    args: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a query over named tables, such as a snapshot's ``all_tables()``.

    ``args`` are bound to ``:name`` or ``?`` parameter markers, never interpolated into the SQL.
    """
    register_temp_views(tables)
    if args is not None:
        args = dict(args) if isinstance(args, Mapping) else list(args)
    return spark.sql(query, args)


def split_statements(script: str) -> list[str]:
    """Split a script into statements, dropping leading comments and empty statements."""
    return [text.strip() for text in _STATEMENT.findall(script) if text]


def run_sql_script(
    warehouse: Warehouse,
    path: str,
    deliver: Callable[[StatementResult], None] | None = None,
) -> list[StatementResult]:
    """Run the statements in a UTF-8 file in order, stopping at the first failure.

    These statements modify the warehouse, and each is committed before the next one starts::

        CREATE [OR REPLACE] TABLE [IF NOT EXISTS] name [USING parquet] AS query
        CREATE [OR REPLACE] TABLE [IF NOT EXISTS] name (column type, ...) [USING parquet]
        INSERT {INTO | OVERWRITE} name [(column, ...) | BY NAME] query
        DROP TABLE [IF EXISTS] name

    Queries, temporary views, variables, settings and metadata commands pass through to Spark. Any
    other DDL or DML would not be persisted, so it is rejected before it runs. The ``deliver``
    callback receives each statement's result as soon as it completes.
    """
    folder, file_name = Folder.holding(warehouse.spark, path)
    register_temp_views(warehouse.snapshot().all_tables())
    results = []
    for number, statement in enumerate(
        split_statements(folder.read_text(file_name)), start=1
    ):
        keyword = re.match(r"\W*(\w*)", statement)[1].upper()
        label = f"Statement {number} ({keyword}) of {file_name}"
        try:
            df = _execute(warehouse, statement)
        except Exception as error:
            raise ScriptError(f"{label} failed: {error}") from error
        result = StatementResult(
            number, keyword, df, None if df is None else df.count()
        )
        log.info("%s: %s", label, "done" if df is None else f"{result.row_count} rows")
        results.append(result)
        if deliver:
            deliver(result)
    return results


def _execute(warehouse: Warehouse, statement: str) -> DataFrame | None:
    spark = warehouse.spark
    for pattern, handler in _WRITE_HANDLERS:
        if match := pattern.fullmatch(statement):
            table = match["table"].lower()
            with warehouse.change() as change:
                handler(change, table, match)
            if table in change:
                change.table(table).createOrReplaceTempView(table)
            elif table in change.base:
                spark.catalog.dropTempView(table)
            return None

    view_match = _CREATE_TEMP_VIEW.fullmatch(statement)
    if view_match and view_match["table"].lower() in warehouse.snapshot():
        raise ValueError(f"A temporary view would hide the table {view_match['table']}")
    is_passthrough = view_match or _SESSION_ONLY.fullmatch(statement)
    result = spark.sql(statement) if is_passthrough else _query(spark, statement)
    return materialize(result) if result.columns else None


def _query(spark: SparkSession, query: str) -> DataFrame:
    """Run a query, wrapped in parentheses so Spark's parser rejects any other statement type."""
    try:
        return spark.sql(f"({query}\n)")
    except ParseException as error:
        reason = "It is neither a valid query nor a change that the warehouse can store"
        raise ValueError(f"{reason}: {error}") from error


def _create(change: Transaction, table: str, statement: re.Match) -> None:
    if table in change and not statement["replace"]:
        if not statement["keep"]:
            raise ValueError(f"Table {table} already exists")
    elif statement.re is _CREATE_AS:
        change.replace(table, _query(change.spark, statement["query"]))
    else:
        schema = StructType.fromDDL(statement["columns"])
        if not all(field.nullable for field in schema):
            raise ValueError("The warehouse cannot store a NOT NULL constraint")
        change.replace(table, change.spark.createDataFrame([], schema).limit(0))


def _insert(change: Transaction, table: str, statement: re.Match) -> None:
    schema = change.table(table).schema
    df = _query(change.spark, statement["query"])
    if column_list := statement["columns"]:
        columns = [
            name.strip("`")
            for name in re.findall(f"{_COMMENT}|({_IDENTIFIER})", column_list)
            if name
        ]
    else:
        columns = df.columns if statement["by_name"] else schema.names
    matched_columns = {name.lower() for name in columns} & {
        name.lower() for name in schema.names
    }
    if not len(matched_columns) == len(columns) == len(df.columns):
        raise ValueError(
            f"Cannot put {len(df.columns)} values into {columns} of {schema.names}"
        )
    # DataFrame.to() reorders and casts the columns, and fills missing ones with null.
    write = change.replace if statement["overwrite"] else change.append
    write(table, df.toDF(*columns).to(schema), change.tables[table].split_by)


def _drop(change: Transaction, table: str, statement: re.Match) -> None:
    if table not in change and not statement["optional"]:
        raise LookupError(f"There is no table {table} to drop")
    change.drop(table)


_WRITE_HANDLERS = (
    (_CREATE_AS, _create),
    (_CREATE_EMPTY, _create),
    (_INSERT, _insert),
    (_DROP, _drop),
)
