"""Test named queries on small synthetic inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.queries.catalog import named_queries
from tests.support import (
    FEED_START,
    assert_same_rows,
    make_line,
    collect_rows,
    write_tables,
)

RULES = [(1, "default", "MUG", "Kitchen"), (2, "default", "TOY", "Novelty")]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, lines: list[dict], **tables: list):
        write_tables(
            tmp_path, **{"invoice_lines": lines, "category_rules": RULES, **tables}
        )
        return named_queries()[name].run(spark, str(tmp_path))

    return run_query


def make_sale(
    code: str | None, day: str | None, quantity: int = 1, price=1, **overrides
) -> dict:
    return make_line(
        stock_code=code, invoice_date=day, quantity=quantity, price=price, **overrides
    )


def make_delivery(
    order_id: int, day: int, units: int, cost: str | None, **overrides
) -> dict:
    receipt = {"received_on": date(2024, 1, day), "received_qty": units}
    unit_cost = cost and Decimal(cost)
    return {
        "order_id": order_id,
        "stock_code": "A",
        "unit_cost": unit_cost,
        **receipt,
        **overrides,
    }


def make_lot(
    lot_id: int,
    code: str,
    units: int,
    cost: str | None,
    best_before: date | None = None,
) -> tuple:
    return lot_id, code, "North", units, cost and Decimal(cost), best_before


def test_revenue_bridge(run):
    prior_year = [
        make_sale("KEPT", "2024-08-31", 10, 2),
        make_sale("LOST", "2024-01-01", 1, 7),
    ]
    current_year = [
        make_sale("KEPT", "2025-08-31", 15, 3),
        make_sale("NEW", "2024-09-01", 1, 4),
    ]
    result = run(
        "revenue_bridge",
        [make_sale("KEPT", "2023-09-01", 99), *prior_year, *current_year],
    )
    assert collect_rows(result) == [("Kitchen", 27, 4, -7, 10, 15, 49)]


def test_reorder_points(run):
    # One week of 26 units and 25 zero-demand weeks: mean 1, stddev 5, safety stock ceil(1.645 * 5 * 2) = 17.
    result = run(
        "reorder_points",
        [make_sale("A", "2025-08-31", 20), make_sale("A", "2025-08-25", 6)],
    )
    assert collect_rows(result) == [("A", 1.0, 5.0, 17, 21)]


def test_finds_duplicate_exports(run):
    files = [
        (5, "a.csv", b"abc"),
        (2, "b.csv", b"abc"),
        (9, "a.csv", b"abc"),
        (1, "a.csv", b"ab"),
    ]
    result = run("resent_exports", [], invoice_files=files)
    assert_same_rows(result, [(5, "a.csv", 3, 2, 3), (9, "a.csv", 3, 2, 3)])


def test_dashboard_cube_counts_distinct_invoices_per_cell(run):
    overrides = {"customer_id": 2, "country": "Sudland", "description": "TOY"}
    lines = [
        make_sale("A", "2024-01-01"),
        make_sale("B", "2025-01-01", 2, **overrides),
        make_sale(None, None, 4),
    ]
    cube_df = run("dashboard_cube", lines)
    filtered_df = cube_df.where(
        "grouped_by IN ('all', 'year', 'country', 'country,category_bucket')"
    )
    assert_same_rows(
        filtered_df.drop("customer_segment"),
        [
            ("all", None, None, None, Decimal("7.00"), 1, 2),
            ("year", 2024, None, None, 1, 1, 1),
            ("year", 2025, None, None, 2, 1, 1),
            ("country", None, "Norland", None, 5, 1, 1),
            ("country", None, "Sudland", None, 2, 1, 1),
            ("country,category_bucket", None, "Norland", "Kitchen", 1, 1, 1),
            ("country,category_bucket", None, "Sudland", "Novelty", 2, 1, 1),
        ],
    )


def test_cohort_retention(run):
    first_purchases = [
        make_sale("A", "2024-12-31", customer_id=customer) for customer in (1, 2, 3)
    ]
    result = run(
        "cohort_retention",
        [*first_purchases, make_sale("A", "2025-02-01", 5), make_sale("A", None, 9)],
    )
    cohort_month = date(2024, 12, 1)
    assert_same_rows(
        result, [(cohort_month, 0, 3, 3, 100.0, 3), (cohort_month, 2, 3, 1, 33.33, 5)]
    )


def test_net_revenue_by_month(run):
    credits = [
        make_sale("A", "2024-01-20", -2, invoice="C1"),
        make_sale("A", "2024-02-01", 3, invoice="c2"),
    ]
    null_customer_credit = make_sale(
        "A", "2024-01-20", -50, invoice="C3", customer_id=None
    )
    result = run(
        "net_revenue_by_month",
        [make_sale("A", "2024-01-05", 10), *credits, null_customer_credit],
    )
    assert_same_rows(result, [(2024, 1, 10, 2, 8), (2024, 2, 0, 3, -3)])


def test_staging_profile(run):
    result = run(
        "staging_profile",
        [make_line(country=name) for name in ("X", "X", "x ", "", None)],
    )
    profile = {name: stats for name, *stats in collect_rows(result)}
    assert profile["country"] == [5, 1, 3, 2, 2] and profile["quantity"] == [
        5,
        0,
        1,
        5,
        0,
    ]


def test_duplicate_line_audit(run):
    lines = [make_line(price=2)] * 3 + [
        make_line(price=2, invoice_date="2024-01-15"),
        make_line(invoice="2"),
    ]
    assert collect_rows(run("duplicate_line_audit", lines)) == [("1", 4, 8, 2, 4)]


def test_category_rule_audit(run):
    lines = [
        make_line(description="toy mug", price=3),
        make_line(stock_code="B", description="SMUGGLER"),
    ]
    assert_same_rows(
        run("category_rule_audit", lines),
        [(1, "default", "MUG", 2, 2, 4, False), (2, "default", "TOY", 1, 0, 0, True)],
    )


def test_revenue_reconciliation(run):
    lines = [
        make_sale("A", "2024-01-01", 1),
        make_sale(None, "2024-01-01", 2),
        make_sale("A", None, 4),
    ]
    complete_scopes = [
        (scope, 3, 7, 0, 0) for scope in ("ods", "fact", "with_customer")
    ]
    partial_scopes = [("with_product", 2, 5, 1, 2), ("with_date", 2, 3, 1, 4)]
    combined_scope = ("with_product_and_date", 1, 1, 2, 6)
    assert_same_rows(
        run("revenue_reconciliation", lines),
        [*complete_scopes, *partial_scopes, combined_scope],
    )


def test_cleaning_audit_counts_only_first_rejection_reason(run):
    invalid_lines = [
        make_line(invoice=None, price=0),
        make_line(invoice="c1", customer_id=None),
        make_line(price=None),
    ]
    result = run(
        "cleaning_audit",
        [*invalid_lines, make_line(quantity=0, price=0), make_line(invoice=" C1")],
    )
    assert dict(collect_rows(result)) == {
        "stg_retail row count": 5,
        "no_invoice": 1,
        "cancelled": 1,
        "no_customer": 0,
        "bad_quantity": 1,
        "bad_price": 1,
        "ods_retail row count": 1,
    }


def test_dimension_upserts_report_changes(run):
    lines = [
        make_line(stock_code=code, customer_id=n, price=n)
        for n, code in enumerate("BBBBBC", 1)
    ]
    incoming_lines = [make_line(stock_code="C", description="TOY")] * 2 + [
        make_line(price=100)
    ]
    feed = [
        {**row, "line_id": n, "posted_at": FEED_START}
        for n, row in enumerate(incoming_lines)
    ]
    assert_same_rows(
        run("upsert_dim_product", lines, invoice_feed=feed),
        [
            (1, "B", "MUG", "Kitchen", "unchanged"),
            (2, "C", "TOY", "Novelty", "updated"),
            (3, "A", "MUG", "Kitchen", "inserted"),
        ],
    )
    customers_df = run("upsert_dim_customer", lines, invoice_feed=feed)
    changed_df = customers_df.where("customer_segment != previous_segment").drop(
        "country", "customer_key"
    )
    assert_same_rows(
        changed_df, [(1, "Mid Value", "Low Value"), (6, "Low Value", "Mid Value")]
    )


def test_abc_class_migration(run):
    prior_year = [
        make_sale(code, "2024-06-01", units)
        for code, units in [("X", 80), ("Y", 15), ("Z", 5)]
    ]
    current_year = [make_sale("Y", "2025-06-01", 7), make_sale("N", "2025-06-01", 3)]
    result = run("abc_class_migration", prior_year + current_year)
    transitions = [
        ("A", "none", 1, 0),
        ("B", "A", 1, 7),
        ("C", "none", 1, 0),
        ("none", "C", 1, 3),
    ]
    assert_same_rows(result, [(2025, *transition) for transition in transitions])


def test_discontinue_candidates(run):
    slow_moving_lines = [
        make_sale("SLOW", "2025-03-03", 3),
        make_sale("SLOW", "2025-04-01", -1, invoice="C1"),
    ]
    other_lines = [make_sale("A", "2025-08-31", 95), make_sale("DEAD", "2025-03-02", 2)]
    result = run("discontinue_candidates", other_lines + slow_moving_lines)
    assert_same_rows(
        result,
        [
            ("DEAD", 2, date(2025, 3, 2), 0, True, 0.0),
            ("SLOW", 3, date(2025, 3, 3), 3, False, 50.0),
        ],
    )


def test_category_seasonal_index(run):
    lines = [make_sale("A", "2024-01-31", 2), make_sale("A", "2024-03-01", 4)]
    result = run("category_seasonal_index", lines)
    months = [(1, 2.0, 1.0, False), (2, 0.0, 0.0, False), (3, 4.0, 2.0, True)]
    assert_same_rows(result, [("Kitchen", *month) for month in months])


def test_demand_variability(run):
    lines = [
        make_sale("A", "2024-01-01", 4),
        make_sale("A", "2024-02-01", 4),
        make_sale("B", "2024-01-01", 2),
    ]
    assert_same_rows(
        run("demand_variability", lines),
        [("A", "A - Top 80%", 2, 2, 4.0, 0.0), ("B", "C - Bottom 5%", 2, 1, 1.0, 1.0)],
    )


def test_product_country_dependence(run):
    lines = [
        make_line(),
        make_line(),
        make_line(country="Sudland"),
        make_line(customer_id=2, country=None),
    ]
    result = run("product_country_dependence", lines)
    assert collect_rows(result) == [("A", 4, 2, "Norland", 75.0, 0.625)]


def test_product_margin_uses_fifo_costing(run):
    orders = [
        make_delivery(3, 1, 4, "1"),
        make_delivery(2, 9, 2, None),
        make_delivery(1, 9, 3, "0.3325"),
    ]
    lines = [make_sale("A", "2024-01-05", 6, 2), make_sale("A", "2024-02-05", 5, 2)]
    assert_same_rows(
        run("product_margin", lines, purchase_orders=orders),
        [
            ("A", date(2024, 1, 1), 6, 12, 0, Decimal("4.67"), Decimal("7.33")),
            ("A", date(2024, 2, 1), 5, 10, 4, Decimal("0.33"), None),
        ],
    )


def test_stock_cover(run):
    # The demand window is 182 days: 3 March through 31 August inclusive.
    lines = [
        make_sale("A", "2025-08-31", 91),
        make_sale("A", "2025-03-02", 9),
        make_sale("OLD", "2024-01-01", 25),
    ]
    lots = [
        make_lot(1, "A", 3, "0.335"),
        make_lot(2, "A", 7, "-1"),
        make_lot(3, "A", -9, "1"),
    ]
    lots.append(make_lot(4, "N", 1, "0"))
    assert_same_rows(
        run("stock_cover", lines, stock_lots=lots),
        [
            ("A", "A - Top 80%", 10, Decimal("1.01"), 7, 91, 20.0),
            ("N", None, 1, 0, 0, 0, None),
        ],
    )


def test_expiring_stock_does_not_carry_forward_unsold_units(run):
    # At one unit per day, cumulative demand is 10 by 10 September and 20 by 20 September.
    aug_31 = date(2025, 8, 31)
    sep_10 = date(2025, 9, 10)
    sep_20 = date(2025, 9, 20)
    lots = [
        make_lot(4, "A", 5, "2", aug_31),
        make_lot(3, "A", 9, None, sep_10),
        make_lot(2, "A", 6, "1", sep_10),
    ]
    lots.append(make_lot(1, "A", 12, "0.5", sep_20))
    result = run("expiring_stock", [make_sale("A", "2025-08-31", 182)], stock_lots=lots)
    assert_same_rows(
        result.select("lot_id", "expected_sold", "at_risk_qty", "at_risk_value"),
        [(4, 0, 5, 10), (2, 6, 0, 0), (3, 4, 5, None), (1, 10, 2, 1)],
    )


def test_supplier_scorecard(run):
    terms = {
        "ordered_on": date(2024, 1, 2),
        "promised_on": date(2024, 1, 10),
        "ordered_qty": 5,
    }
    orders = [
        make_delivery(1, 10, 5, "1", **terms),
        make_delivery(2, 4, 4, "1", **terms),
        make_delivery(3, 22, 5, "0", **terms),
        make_delivery(4, 1, 5, "1", **terms),
        {"order_id": 5, **terms},
        {"order_id": 6, "supplier_id": 8, "ordered_on": date(2024, 1, 10)},
    ]
    assert_same_rows(
        run("supplier_scorecard", [], purchase_orders=orders),
        [(None, 5, 1, 14, 8, 20, 5, 20.0), (8, 1, 1, 0, None, None, 0, None)],
    )


def test_replenishment_plan(run):
    # Same demand as test_reorder_points. Over 56 days, mean demand is 8 and safety stock is 24.
    slow_delivery = make_delivery(
        1, 30, 9, "1", ordered_on=date(2024, 1, 1), supplier_id=5
    )
    fast_delivery = make_delivery(
        2, 27, 9, "1", ordered_on=date(2024, 1, 1), supplier_id=6
    )
    orders = [
        slow_delivery,
        fast_delivery,
        {"order_id": 3, "stock_code": "A", "ordered_qty": 4},
    ]
    lots = [
        make_lot(1, "A", 17, "1", date(2025, 9, 28)),
        make_lot(2, "A", 99, "1", date(2025, 9, 27)),
    ]
    lines = [make_sale("A", "2025-08-31", 26), make_sale("SERVICE", "2025-08-31", 5)]
    result = run("replenishment_plan", lines, purchase_orders=orders, stock_lots=lots)
    assert collect_rows(result) == [("A", 5, 28, 4, 17, 21, 11)]


def test_report_raises_on_line_value_overflow(run):
    with pytest.raises(Exception, match="too large to be counted"):
        run("kpi_totals", [make_line(quantity=10**17), make_line()]).collect()
