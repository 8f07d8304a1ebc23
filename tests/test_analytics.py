"""Test error-prone analytics business rules on small synthetic inputs."""

from datetime import date

import pytest

from tallyhouse.analytics import (
    cancellations,
    customers,
    dashboard,
    pareto,
    pricing,
)
from tallyhouse.operators import categories, dimensions
from tallyhouse.operators.star import build_star, slice_sales
from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    collect_rows,
    make_sales_df,
    make_star,
)


def make_star_with_revenues(spark, *revenues):
    lines = [
        make_line(stock_code=f"P{index}", price=price)
        for index, price in enumerate(revenues)
    ]
    return make_star(spark, lines)


@pytest.mark.parametrize(
    ("revenues", "shares", "classes"),
    [
        ((50, 20, 20, 10), (50, 90, 90, 100), "ABBC"),
        ((90, 10), (90, 100), "BC"),
        ((80_004, 19_996), (80, 100), "AC"),
        ((80_005, 19_995), (80.01, 100), "BC"),
        (("0.001", "0.001"), (None, None), "CC"),
    ],
)
def test_abc_class_uses_rounded_cumulative_share_including_ties(
    spark, revenues, shares, classes
):
    ranking = pareto.abc_analysis(
        make_star_with_revenues(spark, *revenues), limit=None
    ).collect()
    assert tuple(row.cumulative_pct for row in ranking) == shares
    assert "".join(row.abc_class[0] for row in ranking) == classes


def test_pareto_headline_is_empty_without_class_a(spark):
    assert pareto.pareto_headline(make_star_with_revenues(spark, 90, 10)).isEmpty()


def test_customers_with_tied_spend_fill_larger_ntiles_first(spark):
    sales_df = make_sales_df(
        spark, [make_line(customer_id=customer_id) for customer_id in range(12)]
    )
    customers_df = dimensions.build_dim_customer(sales_df).orderBy("customer_key")
    assert (
        "".join(row.customer_segment[0] for row in customers_df.collect())
        == "LLLLLLLMMMHH"
    )


@pytest.mark.parametrize("further_rules", [0, 5000])
def test_categorization_uses_first_rule_with_substring_match(spark, further_rules):
    unused_rules = [
        categories.Rule(100 + n, f"%_{n}", "Unused") for n in range(further_rules)
    ]
    rules = [*unused_rules, *categories.DEFAULT_RULES]
    expected = {
        "steam iron": "Kitchen",
        "gift bag": "Gifts",
        "WALLET": "Home & Garden",
        "x" * 5000 + "toy": "Novelty",
        "anvil": "Other",
        None: "Other",
    }
    products_df = make_df(spark, [(text,) for text in expected], "description string")
    assert (
        dict(collect_rows(categories.categorize_products(products_df, rules)))
        == expected
    )


def test_default_rules_match_rules_table(spark, data_root):
    rules_df = spark.read.parquet(str(data_root / "sf0.001" / "category_rules.parquet"))
    stored_rules = [rule[1:] for rule in categories.load_rules(rules_df)]
    assert stored_rules == [rule[1:] for rule in categories.DEFAULT_RULES]


def test_reports_exclude_only_sales_missing_required_join_keys(spark):
    lines = [
        make_line(price=1),
        make_line(price=10, stock_code=None),
        make_line(price=100, invoice_date="?"),
    ]
    star = make_star(spark, lines)
    assert collect_rows(dashboard.kpi_totals(star)) == [(111, 1, 1)]
    assert collect_rows(dashboard.category_revenue(star)) == [("Kitchen", 101)]
    assert collect_rows(dashboard.monthly_revenue(star), "revenue") == [(11,)]
    assert collect_rows(dashboard.category_revenue_by_year(star)) == [
        (2024, "Kitchen", 1)
    ]


def test_revenue_is_attributed_to_most_frequent_country_and_description(spark):
    lines = [make_line(country="Spain")] * 2 + [
        make_line(country="France", description="CUP", price=9)
    ]
    star = make_star(spark, [*lines, make_line(stock_code="B", country="Spain")])
    assert collect_rows(dashboard.top_countries(star)) == [("Spain", 12)]
    assert collect_rows(dashboard.top_products(star)) == [("MUG", 12)]


def test_cancellation_matches_latest_sale_on_or_before_its_date(spark):
    sale_dates = {
        "1": "2024-01-01",
        "2": "2024-03-05 18:00",
        "10": "2024-03-05",
        "3": "2024-03-06",
    }
    cancellation_dates = {
        "C1": "2024-03-05 09:00",
        "C2": "2024-02-01",
        "C3": "2023-12-31",
        "C4": "?",
    }
    invoice_dates = {**sale_dates, "9": None, **cancellation_dates}
    lines_df = make_df(
        spark,
        [
            make_line(invoice=invoice, invoice_date=day)
            for invoice, day in invoice_dates.items()
        ],
    )
    assert_same_rows(
        cancellations.match_cancellations(lines_df).select(
            "invoice", "sale_invoice", "days_after"
        ),
        [("C1", "2", 0), ("C2", "1", 31), ("C3", None, None), ("C4", None, None)],
    )


def test_price_outliers_differ_from_lower_median_by_more_than_5x(spark):
    prices = ["0.3999", "0.4", 2, 2, 2, 3, 3, 3, 10, "10.0001"]
    outliers_df = pricing.price_outliers(
        make_sales_df(spark, [make_line(price=price) for price in prices])
    )
    actual = [
        (str(row.price), str(row.revenue_effect)) for row in outliers_df.collect()
    ]
    assert sorted(actual) == [("0.3999", "-1.60"), ("10.0001", "8.00")]


def test_returning_to_previous_country_creates_new_scd2_version(spark):
    daily_countries = enumerate(["Spain", "Spain", None, "France", "Spain"], start=1)
    lines = [
        make_line(invoice_date=f"2024-01-0{day}", country=country)
        for day, country in daily_countries
    ]
    assert sorted(
        collect_rows(customers.customer_country_history(make_sales_df(spark, lines)))
    ) == [
        (1, 1, "Spain", date(2024, 1, 1), date(2024, 1, 4), False),
        (1, 2, "France", date(2024, 1, 4), date(2024, 1, 5), False),
        (1, 3, "Spain", date(2024, 1, 5), None, True),
    ]


def test_slice_sales_rejects_unknown_attribute(spark):
    with pytest.raises(ValueError, match="colour"):
        slice_sales(make_star(spark, [make_line()]), ["colour"])
