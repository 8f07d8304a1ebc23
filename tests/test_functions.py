"""Test column expressions against hand-computed values and Python reference results."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.functions import dates, lines, money
from tests.support import make_df, collect_rows


def evaluate(spark, expression, schema: str, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        result
        for (result,) in collect_rows(make_df(spark, rows, schema).select(expression))
    ]


def assert_evaluates_to(spark, expression, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_parse_iso_date_requires_full_match(spark):
    valid_suffixes = [
        "",
        " 09:05",
        "T09:05",
        " 09:05:07",
        " 09:05:07.123456789012",
        " 99:99",
    ]
    invalid_dates = [
        "3/7/2024 9:05",
        "2024-3-7",
        "2024-03",
        "2024",
        "2024-02-30",
        "",
        "soon",
        None,
    ]
    invalid_dates += [" 2024-03-07", "2024-03-07 ", "2024-03-07\n", "2024-03-07 09:05Z"]
    invalid_dates += [
        "2024-03-07 9:05",
        "2024-03-07 09:05:07.",
        "٢٠٢٤-03-07",
        "0000-01-01",
    ]
    cases = {
        f"2024-03-07{time}": date(2024, 3, 7) for time in valid_suffixes
    } | dict.fromkeys(invalid_dates)
    assert_evaluates_to(
        spark, dates.parse_iso_date(F.col("text")), "text string", cases
    )


def test_calendar_columns_match_python_datetime(spark):
    days = [date(2009, 12, 20) + timedelta(days=offset) for offset in range(6000)]
    calendar = struct(
        *(col.alias(name) for name, col in dates.calendar_columns("day").items())
    )
    for day, row in zip(days, evaluate(spark, calendar, "day date", days)):
        assert (row.week_number, row.month_name) == (int(f"{day:%W}"), f"{day:%B}")
        assert (row.quarter, row.is_weekend) == (
            (day.month + 2) // 3,
            day.weekday() > 4,
        )


def test_months_before_rolls_day_overflow_into_next_month(spark):
    cases = {
        date(2025, 8, 31): date(2025, 3, 3),
        date(2011, 12, 9): date(2011, 6, 9),
        date(2011, 12, 31): date(2011, 7, 1),
        date(2012, 8, 30): date(2012, 3, 1),
    }
    assert_evaluates_to(spark, dates.months_before(F.col("day"), 6), "day date", cases)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 9, 1, 23, 59, 59, 999_999, timezone.utc),
        datetime(2025, 9, 2, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    ]
    cases = {timestamp: timestamp.date() for timestamp in timestamps}
    assert_evaluates_to(spark, dates.to_utc_date("at"), "at timestamp", cases)


def test_line_value_rounds_half_away_from_zero(spark):
    cases = {
        (3, Decimal("0.145")): Decimal("0.44"),
        (-3, Decimal("0.145")): Decimal("-0.44"),
        (1, Decimal("0.001")): Decimal("0.00"),
        (None, Decimal(1)): None,
        (10**16 - 1, Decimal(1)): Decimal(10**16 - 1),
    }
    expression = money.line_value(F.col("quantity"), F.col("price"))
    assert_evaluates_to(
        spark, expression, "quantity bigint, price decimal(12,4)", cases
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_sum_line_amounts_is_exact_beyond_bigint_range(spark, sign):
    rng = random.Random(1)
    pence = [10**18 - 1] * 50 + [rng.randrange(-(10**12), 10**12) for _ in range(200)]
    amounts = [(Decimal(sign * value).scaleb(-2),) for value in pence] + [(None,)]
    total_df = make_df(spark, amounts, "amount decimal(18,2)").agg(
        money.sum_line_amounts("amount")
    )
    assert collect_rows(total_df) == [(Decimal(sign * sum(pence)).scaleb(-2),)]
    assert total_df.dtypes[0][1] == money.TOTAL_AMOUNT_TYPE


@pytest.mark.parametrize("places", [0, 1, 2])
def test_percent_rounds_half_up(spark, places):
    scale = 10**places
    cases = {
        (part, 20_000): math.floor(
            Fraction(part * 100 * scale, 20_000) + Fraction(1, 2)
        )
        / scale
        for part in range(20_001)
    }
    expression = money.percent(F.col("part"), F.col("whole"), places)
    assert_evaluates_to(
        spark, expression, "part bigint, whole bigint", cases | {(0, 0): None}
    )


def test_cancellation_prefix_ignores_case_but_not_whitespace(spark):
    cases = {
        "C1": True,
        "c1": True,
        " C1": False,
        "": False,
        "Ç1": False,
        "1C": False,
        None: None,
    }
    assert_evaluates_to(spark, lines.is_cancellation(), "invoice string", cases)
    cases = {"R%1": True, "r%": True, "R1": False, "R": False}
    assert_evaluates_to(spark, lines.is_cancellation("r%"), "invoice string", cases)
