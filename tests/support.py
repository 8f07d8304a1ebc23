"""Test data builders and assertion helpers. All records are synthetic."""

import csv
import io
import math
import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.star import VirtualStar

INPUT_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "invoice_files": schemas.INVOICE_FILES,
    "invoice_feed": schemas.INVOICE_FEED,
    "invoice_restatements": schemas.INVOICE_RESTATEMENTS,
    "category_rules": schemas.CATEGORY_RULES,
    "product_labels": schemas.PRODUCT_LABELS,
    "purchase_orders": schemas.PURCHASE_ORDERS,
    "stock_lots": schemas.STOCK_LOTS,
}
FEED_START = datetime(2025, 9, 1, tzinfo=timezone.utc)


def make_line(**overrides) -> dict:
    """Build a valid raw invoice line worth 1.00. Keyword arguments override or add columns."""
    row = {
        "invoice": "1",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-01-15 10:00:00",
        "price": "1",
        "customer_id": 1,
        "country": "Norland",
        **overrides,
    }
    return {
        **row,
        "price": None if row["price"] is None else Decimal(str(row["price"])),
    }


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list, schema: StructType | str = schemas.INVOICE_LINES
):
    """Create a DataFrame from dicts or tuples, using the raw invoice line schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).coalesce(2)


def make_sales_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return clean_sales(make_df(spark, lines))


def make_star(spark: SparkSession, lines: list[dict]) -> VirtualStar:
    return VirtualStar(make_sales_df(spark, lines))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""

    def sort_rows(rows: DataFrame | list) -> list:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def recorded_plans() -> Iterator[list[tuple[SparkSession, str]]]:
    """Record the session and plan of each checkpoint, collect or write in a ``with`` block."""
    plans = []

    def wrap_action(action: Callable, get_df: Callable) -> Callable:
        def record_and_run(target, *args, **kwargs):
            df = get_df(target)
            plans.append((df.sparkSession, get_physical_plan(df)))
            return action(target, *args, **kwargs)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names, get_df in [
            (ClassicDataFrame, ["checkpoint", "collect"], lambda df: df),
            (DataFrameWriter, ["parquet", "text"], lambda writer: writer._df),
        ]:
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name), get_df))
        yield plans


def write_tables(folder: Path, **tables: list) -> Path:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


@contextmanager
def _connect_duckdb(folder: Path) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for table_path in folder.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


def run_in_duckdb(folder: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``folder`` and return its column names and rows."""
    with _connect_duckdb(folder) as connection:
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def get_duckdb_column_types(folder: Path, query: str) -> list[str]:
    """Return the column types of a DuckDB query on ``folder`` as Spark SQL type names."""
    with _connect_duckdb(folder) as connection:
        schema = pa.table(connection.sql(query).limit(0)).schema
    return [field.dataType.simpleString() for field in from_arrow_schema(schema)]


def generate_edge_case_lines(count: int, seed: int) -> list[dict]:
    """Generate lines with nulls, duplicates, ties, near-duplicate text and customer/product skew."""
    rng = random.Random(seed)
    codes = ["HOT"] * 6 + [
        "hot",
        " HOT",
        "",
        None,
        "99",
        "100",
        "É1",
        "a",
        "B",
        f"NEW{seed}",
    ]
    descriptions = [
        None,
        None,
        "",
        " ",
        "Xmas mug",
        "XMAS  MUG ",
        '7" FRAME, RED',
        "L\\R wallet",
    ]
    descriptions += ["Straße sign", "100% cotton", "crêpe\xa0pan", "x" * 3000 + " toy"]
    invalid_dates = [
        None,
        "",
        "3/7/2024 9:05",
        "2024-3-7",
        "2024-02-30",
        "2024-05-05 10:00Z",
    ]
    lines = []
    while len(lines) < count:
        day = date(2025, 8, 31) - timedelta(days=rng.randrange(45) * 23)
        valid_dates = [f"{day}", f"{day}T25:61", f"{day} 09:00:00.5", f"{day} 23:59:59"]
        invoice_header = {
            "invoice": rng.choice([""] * 9 + ["C", "c", " C"])
            + str(rng.randrange(count // 5)),
            "invoice_date": rng.choice(
                invalid_dates if rng.random() < 0.1 else valid_dates
            ),
            "customer_id": rng.choice(
                [7] * 9 + [None, -3, 0, 2**40, 50 + seed, *range(10, 22)]
            ),
            "country": rng.choice(
                ["Norland"] * 3 + ["norland", "Côte Sud", "", None, None]
            ),
        }
        for _ in range(rng.randrange(1, 9)):
            row = make_line(
                **invoice_header,
                stock_code=rng.choice(codes),
                description=rng.choice(descriptions),
                quantity=rng.choice([1, 1, 2, 2, 3, 3, 6, 12, 24, 0, -3, None]),
                price=rng.choice(
                    ["2.5"] * 6 + ["0.145", "0.001", "25", "0", "-1", None]
                ),
            )
            if rng.random() < 0.04:
                row["invoice"] = rng.choice([None, ""])
            lines += [row] * rng.choice([1] * 9 + [3])
    return lines[:count]


def generate_edge_case_feed(count: int, seed: int) -> list[dict]:
    """Generate an out-of-order feed of edge-case lines over 80 days, with 10% duplicated."""
    rng = random.Random(seed)
    timestamps = [FEED_START + timedelta(hours=12 * step) for step in range(160)]
    feed = [
        {"line_id": index, "posted_at": rng.choice(timestamps), **row}
        for index, row in enumerate(generate_edge_case_lines(count, seed))
    ]
    feed += rng.sample(feed, count // 10)
    rng.shuffle(feed)
    return feed


def generate_edge_case_restatements(count: int, seed: int) -> list[dict]:
    """Generate multiple revisions per invoice, some voided, with about 10% of rows duplicated."""
    rng = random.Random(seed)
    rows = [
        {
            **row,
            "change_id": seed * count + index,
            "revision": rng.randrange(1, 4),
            "voided": rng.random() < 0.08,
            "posted_at": FEED_START + timedelta(hours=rng.randrange(500)),
        }
        for index, row in enumerate(generate_edge_case_lines(count, seed))
        if row["invoice"] is not None
    ]
    return rows + rng.sample(rows, count // 10)


_STOCKED_CODES = ["HOT"] * 4 + ["hot", "", None, "99", "100", "É1", "UNSOLD"]
_UNIT_COSTS = [
    None,
    *map(Decimal, ["1.25"] * 6 + ["0.3333"] * 6 + ["0.005", "0", "-1"]),
]


def generate_edge_case_purchase_orders(count: int, seed: int) -> list[dict]:
    """Generate open, under-delivered, early, late and invalid orders, many with tied dates."""
    rng, orders = random.Random(seed), []
    for order_id in rng.sample(range(10 * count), count):
        order_date = date(2025, 8, 31) - timedelta(days=30 * rng.randrange(36))
        delivery_dates = [
            None,
            *(order_date + timedelta(days=n) for n in (-365, 0, 7, 7, 20, 30, 30, 61)),
        ]
        quantities = [None, -2, 0, 5, 5, 5, 12, 12, 12, 40]
        orders.append(
            {
                "order_id": order_id,
                "stock_code": rng.choice(_STOCKED_CODES),
                "supplier_id": rng.choice([17] * 4 + [None, 2**40, rng.randrange(40)]),
                "ordered_on": rng.choice([order_date] * 9 + [None]),
                "promised_on": rng.choice(delivery_dates),
                "ordered_qty": rng.choice(quantities),
                "unit_cost": rng.choice(_UNIT_COSTS),
                "received_on": rng.choice(delivery_dates),
                "received_qty": rng.choice(quantities),
            }
        )
    return orders


def generate_edge_case_stock_lots(count: int, seed: int) -> list[dict]:
    """Generate empty, negative-quantity, uncosted and expired lots, many with tied expiry dates."""
    rng = random.Random(seed)
    expiry_dates = [
        None,
        *(date(2025, 8, 31) + timedelta(days=n) for n in (-9, 0, 1, 30, 90, 200, 900)),
    ]
    return [
        {
            "lot_id": lot_id,
            "stock_code": rng.choice(_STOCKED_CODES),
            "depot": rng.choice(["North", None]),
            "on_hand": rng.choice([None, -4, 0, 1, 3, 3, 10, 10, 90]),
            "unit_cost": rng.choice(_UNIT_COSTS),
            "best_before": rng.choice(expiry_dates),
        }
        for lot_id in rng.sample(range(10 * count), count)
    ]
