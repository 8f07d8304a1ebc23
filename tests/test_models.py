"""Tests for the ML models on synthetic retail data with known patterns and edge cases.

Each model must recover the patterns on holdout data, produce the same labels as a brute-force
reference, and make the same predictions when data after its cutoff changes (no leakage).
"""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallyhouse import schemas
from tallyhouse.ml.cancellation_risk import predict_cancellations
from tallyhouse.ml.categories import learn_product_categories
from tallyhouse.ml.customer_clusters import cluster_customers
from tallyhouse.ml.demand import forecast_coming_demand, forecast_product_demand
from tallyhouse.ml.recommendations import recommend_products
from tallyhouse.ml.repurchase import predict_repurchase
from tallyhouse.ml.themes import discover_product_themes
from tallyhouse.operators.categories import Rule, categorize_products
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.queries.starting_points import load_categorized_star
from tallyhouse.session import run_concurrently
from tallyhouse.sources import inputs
from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    generate_edge_case_lines,
    collect_rows,
    make_sales_df,
    make_star,
)

END_DATE = date(2025, 8, 31)

# Four ranges of twelve products, each defined as (product types, materials).
PRODUCT_RANGES = {
    "Pantry": (["LADLE", "WHISK"], ["STEEL", "ENAMEL"]),
    "Wear": (["SCARF", "SHAWL"], ["WOOL", "SILK"]),
    "Music": (["KAZOO", "FLUTE"], ["BRASS", "BAMBOO"]),
    "Drinks": (["MUG", "CUP"], ["STEEL", "ENAMEL", "WOOL", "SILK", "BRASS", "BAMBOO"]),
}


@pytest.fixture(scope="module")
def shop() -> list[dict]:
    """Invoice lines with one range per customer, churn, a summer peak and often-cancelled items."""
    rng = random.Random(1)
    lines = generate_edge_case_lines(200, seed=1)
    for customer in range(100, 400):
        range_id = customer % 4
        mean_gap_days = rng.choice([20, 45, 150])
        days_ago = rng.randrange(300, 900)
        churn_days_ago = rng.choice([0, 0, rng.randrange(600)])
        while days_ago >= churn_days_ago:
            day = END_DATE - timedelta(days=days_ago)
            order = {"invoice": f"{customer}-{days_ago}", "customer_id": customer}
            for product in rng.sample(range(12), 2):
                units = rng.randrange(1, 5) * (
                    8 if range_id == 0 and 5 <= day.month <= 9 else 1
                )
                sale = {
                    **order,
                    "stock_code": f"{range_id}-{product}",
                    "quantity": units,
                }
                lines.append(make_line(**sale, invoice_date=str(day)))
                if rng.random() < (0.5 if product < 2 else 0.02):
                    cancel_date = day + timedelta(days=rng.choice([0, 5, 30, 31]))
                    lines.append(
                        make_line(
                            **{**sale, "invoice": "C1"}, invoice_date=str(cancel_date)
                        )
                    )
            days_ago -= rng.randrange(1, 2 * mean_gap_days)
    return [*lines, make_line(invoice_date=str(END_DATE))]


@pytest.fixture(scope="module")
def dated(spark, shop) -> list:
    return make_sales_df(spark, shop).dropna(subset="invoice_date").collect()


def replace_lines_after_cutoff(lines: list[dict], cutoff: date) -> list[dict]:
    """Replace all lines after the cutoff with a single sale on ``END_DATE``."""
    history = [row for row in lines if (row["invoice_date"] or "")[:10] <= str(cutoff)]
    return [*history, make_line(invoice_date=str(END_DATE), quantity=10**6)]


def run_on_both_datasets(spark, model, lines: list[dict], other_lines: list[dict]):
    return run_concurrently(
        spark,
        lambda: model(make_sales_df(spark, lines)),
        lambda: model(make_sales_df(spark, other_lines)),
    )


def assert_same_predictions(actual_df, expected_df, *columns: str) -> None:
    actual, expected = (
        {row[:-1]: row[-1] for row in collect_rows(df, *columns)}
        for df in (actual_df, expected_df)
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def area_under_curve(rows: list[tuple[float, bool]]) -> float:
    positive, negative = (
        np.array([s for s, y in rows if y == label]) for label in (True, False)
    )
    return float(np.mean(np.sign(positive[:, None] - negative) + 1) / 2)


def test_forecast_beats_mean_baseline_without_leakage(spark, shop, dated):
    masked_lines = replace_lines_after_cutoff(shop, date(2025, 5, 31))
    result, masked_result = run_on_both_datasets(
        spark, forecast_product_demand, shop, masked_lines
    )
    assert_same_predictions(
        result.rows, masked_result.rows, "stock_code", "month_start", "forecast_qty"
    )
    assert result.metrics["forecast_error"] < result.metrics["baseline_error"]

    monthly_units = Counter()
    prior_year_units = Counter()
    for sale in (sale for sale in dated if sale.stock_code is not None):
        monthly_units[
            sale.stock_code, sale.invoice_date.replace(day=1)
        ] += sale.quantity
        if date(2024, 6, 1) <= sale.invoice_date < date(2025, 6, 1):
            prior_year_units[sale.stock_code] += sale.quantity
    expected = [
        (code, month, monthly_units[code, month], units / 12)
        for code, units in prior_year_units.items()
        for month in (date(2025, month_number, 1) for month_number in (6, 7, 8))
    ]
    assert_same_rows(result.rows.drop("forecast_qty"), expected)

    forecast_df = forecast_coming_demand(make_sales_df(spark, masked_lines[:-1]))
    assert_same_predictions(
        forecast_df, result.rows, "stock_code", "month_start", "forecast_qty"
    )


def test_predicts_repurchase_without_leakage(spark, shop, dated):
    cutoff = END_DATE - timedelta(days=90)
    result, masked_result = run_on_both_datasets(
        spark, predict_repurchase, shop, replace_lines_after_cutoff(shop, cutoff)
    )
    assert_same_predictions(
        result.rows, masked_result.rows, "customer_id", "probability"
    )
    auc = area_under_curve(collect_rows(result.rows, "probability", "bought_again"))
    assert result.metrics["auc"] == pytest.approx(auc) and auc > 0.8

    purchase_ages = defaultdict(list)
    for sale in dated:
        purchase_ages[sale.customer_id].append((cutoff - sale.invoice_date).days)
    expected = [
        (customer, min(age for age in ages if age >= 0), min(ages) < 0)
        for customer, ages in purchase_ages.items()
        if max(ages) >= 0
    ]
    assert_same_rows(result.rows.drop("probability"), expected)


def test_cancellation_risk_ignores_cancellations_after_cutoff(spark, shop, dated):
    cutoff = END_DATE - timedelta(days=120)
    cancellations = [
        row
        for row in shop
        if row["invoice"] == "C1" and "-" in (row["stock_code"] or "")
    ]
    post_cutoff_ids = {
        id(row) for row in cancellations if row["invoice_date"] > str(cutoff)
    }
    result, masked_result = run_concurrently(
        spark,
        lambda: predict_cancellations(make_df(spark, shop)),
        lambda: predict_cancellations(
            make_df(spark, [r for r in shop if id(r) not in post_cutoff_ids])
        ),
    )
    key_columns = ("customer_id", "stock_code", "sale_date")
    assert_same_predictions(result.rows, masked_result.rows, *key_columns, "risk")
    assert area_under_curve(collect_rows(result.rows, "risk", "was_cancelled")) > 0.75

    cancelled_keys = {
        (r["customer_id"], r["stock_code"], r["invoice_date"]) for r in cancellations
    }
    expected = {
        (customer, code, day): any(
            (customer, code, str(day + timedelta(days=lag))) in cancelled_keys
            for lag in range(31)
        )
        for customer, code, day in (
            (s.customer_id, s.stock_code, s.invoice_date) for s in dated
        )
        if "-" in (code or "") and 1 <= (day - cutoff).days <= 90
    }
    labelled_df = result.rows.where("stock_code LIKE '%-%'").drop("risk")
    assert_same_rows(labelled_df, [(*key, label) for key, label in expected.items()])


def test_recommends_ten_unpurchased_products_and_beats_popularity_baseline(
    spark, shop, dated
):
    cutoff = END_DATE - timedelta(days=90)

    def recommend(sales_df):
        return recommend_products(sales_df, min_confidence=0.03)

    result, masked_result = run_on_both_datasets(
        spark, recommend, shop, replace_lines_after_cutoff(shop, cutoff)
    )
    assert_same_rows(result.rows.drop("is_hit"), masked_result.rows.drop("is_hit"))

    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for sale in (sale for sale in dated if sale.stock_code is not None):
        (history if sale.invoice_date <= cutoff else holdout)[sale.customer_id].add(
            sale.stock_code
        )
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    for customer, rank, code, is_hit in sorted(collect_rows(result.rows)):
        recommended[customer].append(code)
        assert (rank, is_hit) == (len(recommended[customer]), code in holdout[customer])
        assert code in buyer_counts and code not in history[customer]
    assert {c: len(set(codes)) for c, codes in recommended.items()} == dict.fromkeys(
        history, 10
    )

    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        c: [code for code in popular if code not in history[c]][:10] for c in history
    }
    assert result.metrics["popularity_hits"] == sum(
        len(holdout[c] & {*baseline[c]}) for c in history
    )
    assert result.metrics["hits"] > 1.5 * result.metrics["popularity_hits"]


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    lines = [make_line(customer_id=1, stock_code=code) for code in "ABC"]
    lines += [
        make_line(customer_id=2, stock_code="B"),
        make_line(stock_code="NEW", invoice_date=str(END_DATE)),
    ]
    recommendations_df = recommend_products(make_sales_df(spark, lines)).rows
    assert_same_rows(recommendations_df, [(2, 1, "A", False), (2, 2, "C", False)])


def test_clusters_have_low_variance_and_are_numbered_by_spend(spark, shop, dated):
    result = cluster_customers(make_sales_df(spark, shop))
    sales_by_customer = defaultdict(list)
    for sale in dated:
        sales_by_customer[sale.customer_id].append(sale)
    expected = [
        (
            customer,
            (END_DATE - max(sale.invoice_date for sale in customer_sales)).days,
            len({sale.invoice for sale in customer_sales}),
            sum(sale.revenue for sale in customer_sales),
        )
        for customer, customer_sales in sales_by_customer.items()
    ]
    assert_same_rows(result.rows.drop("cluster_id"), expected)

    rows = np.array(collect_rows(result.rows), dtype=float)
    log_rfm = np.log1p(rows[:, 1:4])
    cluster_masks = [rows[:, 4] == cluster_id for cluster_id in range(1, 6)]
    scaled = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    unexplained_share = (
        sum(scaled[mask].var(axis=0).sum() * mask.sum() for mask in cluster_masks)
        / scaled.size
    )
    assert unexplained_share < 0.35
    assert result.metrics["unexplained_share"] == pytest.approx(
        unexplained_share, abs=0.01
    )
    assert np.all(np.diff([rows[mask, 3].mean() for mask in cluster_masks]) > 0)


@pytest.mark.parametrize("kinds", [1, 3])
def test_identical_customers_share_a_cluster(spark, kinds):
    sales_df = make_sales_df(
        spark, [make_line(customer_id=n, price=n % kinds + 1) for n in range(8)]
    )
    clusters = collect_rows(
        cluster_customers(sales_df).rows, "total_spend", "cluster_id"
    )
    assert set(clusters) == {(spend, spend) for spend in range(1, kinds + 1)}


def test_models_meet_metric_thresholds_on_sample_data(spark, data_root):
    lines_df = inputs.invoice_lines(spark, str(data_root / "sf0.1"))
    sales_df = clean_sales(lines_df)
    labels_df = inputs.product_labels(spark, str(data_root / "sf0.1"))
    demand, repurchase, risk, clusters, categories, recommendations = run_concurrently(
        spark,
        lambda: forecast_product_demand(sales_df).metrics,
        lambda: predict_repurchase(sales_df).metrics,
        lambda: predict_cancellations(lines_df).metrics,
        lambda: cluster_customers(sales_df).metrics,
        lambda: learn_product_categories(sales_df, labels_df).metrics,
        lambda: recommend_products(sales_df).metrics,
    )
    assert demand["forecast_error"] < 0.9 * demand["baseline_error"]
    assert repurchase["auc"] >= 0.72 and risk["auc"] >= 0.68
    assert repurchase["mean_probability"] == pytest.approx(
        repurchase["observed_share"], abs=0.1
    )
    assert clusters["unexplained_share"] <= 0.35
    assert categories["accuracy"] >= 0.8
    assert recommendations["hits"] > recommendations["popularity_hits"]


@pytest.fixture(scope="module")
def catalogue() -> list[dict]:
    """One sale per product with its ground-truth ``category``. Drinks is the majority class."""
    rng = random.Random(2)
    categories = [*PRODUCT_RANGES] * 60 + ["Drinks"] * 400
    return [
        make_line(
            stock_code=str(index),
            description=" ".join(
                map(rng.choice, [["RED", "BLUE"], *PRODUCT_RANGES[category][::-1]])
            ),
            category=category,
        )
        for index, category in enumerate(categories)
    ]


def test_categories_are_learned_without_holdout_labels(spark, catalogue):
    unlabelled = {"lower": "red silk scarf", "upper": "RED SILK SCARF", "none": None}
    lines = catalogue + [
        make_line(stock_code=code, description=d) for code, d in unlabelled.items()
    ]
    labels = [
        (row["stock_code"], row["category"], n % 5 == 0)
        for n, row in enumerate(catalogue)
    ]
    masked_labels = [
        (code, "Wrong" if is_holdout else category, is_holdout)
        for code, category, is_holdout in labels
    ]
    result, masked_result = (
        learn_product_categories(
            make_sales_df(spark, lines),
            make_df(spark, label_rows, schemas.PRODUCT_LABELS),
        )
        for label_rows in (labels, masked_labels)
    )
    predicted = dict(collect_rows(result.rows, "stock_code", "predicted_category"))
    assert predicted == dict(
        collect_rows(masked_result.rows, "stock_code", "predicted_category")
    )
    assert (result.metrics["accuracy"], masked_result.metrics["accuracy"]) == (1, 0)
    assert (
        predicted["lower"] == predicted["upper"] == "Wear"
        and predicted["none"] in PRODUCT_RANGES
    )


def test_themes_group_uncategorized_product_types_and_skip_colours_and_materials(
    spark, catalogue
):
    result = discover_product_themes(make_star(spark, catalogue), themes=3)
    themes = defaultdict(list)
    for theme_id, keyword in sorted(collect_rows(result.rows, "theme_id", "keyword")):
        themes[theme_id].append(keyword)
    assert sorted(themes.values()) == [
        ["FLUTE", "KAZOO"],
        ["LADLE", "WHISK"],
        ["SCARF", "SHAWL"],
    ]
    assert result.metrics == {"unplaced_products": 180, "covered_share": 1}


def test_themes_agree_with_product_labels_and_report_rule_match_counts(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    star = load_categorized_star(spark, data_dir)
    proposals = discover_product_themes(star).rows.collect()
    rules = [Rule(row.rule_id, row.keyword, row.keyword) for row in proposals]
    products_df = star.products("stock_code", "description", "category_bucket")
    categorized_df = categorize_products(
        products_df.where("category_bucket = 'Other'"), rules
    )
    categorized_df = categorized_df.where("category_bucket != 'Other'")
    keywords = dict(collect_rows(categorized_df, "stock_code", "category_bucket"))
    assert Counter(keywords.values()) == {
        row.keyword: row.products for row in proposals
    }

    labels = dict(
        collect_rows(inputs.product_labels(spark, data_dir), "stock_code", "category")
    )
    labelled_codes = sorted(labels.keys() & keywords.keys())

    def compute_purity(theme_ids: list[int]) -> float:
        themes = dict(zip((rule.keyword for rule in rules), theme_ids))
        label_counts = defaultdict(Counter)
        for code in labelled_codes:
            label_counts[themes[keywords[code]]][labels[code]] += 1
        return sum(max(counts.values()) for counts in label_counts.values()) / len(
            labelled_codes
        )

    proposed_ids = [row.theme_id for row in proposals]
    baseline_purity = max(
        compute_purity(random.Random(seed).sample(proposed_ids, len(proposed_ids)))
        for seed in range(20)
    )
    assert compute_purity(proposed_ids) > max(0.75, baseline_purity + 0.2)


def test_forecast_uses_oldest_months(spark, shop):
    start_date = min(
        row["invoice_date"] for row in shop if "-" in (row["invoice"] or "")
    )
    bulk_lines = [
        make_line(stock_code=f"1-{n}", quantity=500, invoice_date=start_date)
        for n in range(6)
    ]
    baseline_df, modified_df = run_on_both_datasets(
        spark, forecast_coming_demand, shop, shop + bulk_lines
    )
    assert sorted(collect_rows(baseline_df, "forecast_qty")) != sorted(
        collect_rows(modified_df, "forecast_qty")
    )
