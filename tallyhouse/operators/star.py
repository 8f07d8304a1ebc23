"""The reporting interface to the star schema, whether it is stored or derived on the fly.

A report aggregates the facts by the keys it needs and then requests attributes. Only the required
dimensions are joined, which matters for totals: a sale without a stock code counts in a report by
country, and a sale without a date counts in a report by category.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from tallyhouse.functions.dates import CALENDAR_ATTRIBUTES, calendar_columns
from tallyhouse.functions.money import sum_line_amounts, total
from tallyhouse.operators import dimensions
from tallyhouse.operators.categories import DEFAULT_RULES, Rule, categorize_products
from tallyhouse.operators.cleaning import filter_with_stock_code, filter_dated_sales
from tallyhouse.operators.joins import fits_broadcast, lookup_join, multi_lookup_join
from tallyhouse.schemas import FACT_COLUMNS, SALE_YEAR, STAR_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Snapshot

PRODUCT_ATTRIBUTES = ("stock_code", "description", "category_bucket")
CUSTOMER_ATTRIBUTES = ("customer_id", "country", "customer_segment")

_NATURAL_KEYS = {
    "invoice_date": "date_key",
    "stock_code": "product_key",
    "customer_id": "customer_key",
}

Years = Sequence[int] | None


class Star(ABC):
    """A star schema of sales facts with date, product and customer dimensions."""

    @abstractmethod
    def facts(self) -> DataFrame:
        """Return one fact row per sale."""

    @abstractmethod
    def dated_facts(self, years: Years = None) -> DataFrame:
        """Return dated sales with ``year`` and ``month_number``, optionally only in ``years``."""

    @abstractmethod
    def products(self, *attributes: str) -> DataFrame:
        """Return one row per ``product_key`` with the requested attributes."""

    @abstractmethod
    def customers(self, *attributes: str) -> DataFrame:
        """Return one row per ``customer_key`` with the requested attributes."""

    @abstractmethod
    def dates(self) -> DataFrame:
        """Return the cheapest table to scan that contains every sale's ``date_key``."""

    def facts_since(self, start_date: Column) -> DataFrame:
        """Return the ``dated_facts`` on or after ``start_date``, a literal or scalar subquery."""
        return self.dated_facts().where(col("date_key") >= start_date)

    def products_among(self, product_keys: DataFrame, *attributes: str) -> DataFrame:
        """Return the ``products`` in ``product_keys``, which should be small and materialized."""
        return self.products(*attributes).join(product_keys, "product_key", "left_semi")

    def revenue_by(self, *keys: str) -> DataFrame:
        """Sum ``revenue`` by the given fact columns."""
        return (
            self.facts()
            .groupBy(*keys)
            .agg(sum_line_amounts("revenue").alias("revenue"))
        )

    def yearly_revenue_by(self, *keys: str, years: Years = None) -> DataFrame:
        """Sum ``revenue`` by ``year`` and the given keys, which may include ``month_number``."""
        facts = self.dated_facts(years)
        return facts.groupBy("year", *keys).agg(
            sum_line_amounts("revenue").alias("revenue")
        )

    def product_revenue(self, *attributes: str) -> DataFrame:
        """Return the attributes and lifetime ``revenue`` of every product with a stock code."""
        products = self.revenue_by("product_key").where(col("product_key").isNotNull())
        return self.describe(products, *attributes)

    def customer_revenue(self, *attributes: str) -> DataFrame:
        """Return the attributes and lifetime ``revenue`` of every customer."""
        return self.describe(self.revenue_by("customer_key"), *attributes)

    def yearly_revenue_of(self, attribute: str, years: Years = None) -> DataFrame:
        """Return ``revenue`` per ``year`` and product or customer, with a lifetime attribute."""
        key = "product_key" if attribute in PRODUCT_ATTRIBUTES else "customer_key"
        return self.describe(self.yearly_revenue_by(key, years=years), attribute)

    def describe(
        self, df: DataFrame, *attributes: str, hot_keys: bool = False
    ) -> DataFrame:
        """Enrich ``df`` with dimension attributes, dropping rows that lack a required key.

        Set ``hot_keys`` unless ``df`` is aggregated to a few rows per product or customer.
        """
        supported = {*CALENDAR_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES}
        if unknown := set(attributes) - supported:
            raise ValueError(f"No dimension has the attributes {sorted(unknown)}")

        # The date dimension covers every fact date and is derived from its key, so skip the join.
        if requested := [name for name in attributes if name in CALENDAR_ATTRIBUTES]:
            df = df.where(col("date_key").isNotNull())
            df = df.withColumns(calendar_columns("date_key", requested))
        if requested := [name for name in attributes if name in PRODUCT_ATTRIBUTES]:
            df = self._link(df, "product_key", requested, hot_keys)
        if requested := [name for name in attributes if name in CUSTOMER_ATTRIBUTES]:
            df = self._link(df, "customer_key", requested, hot_keys)
        return df

    def _link(
        self, df: DataFrame, key: str, attributes: list[str], hot_keys: bool
    ) -> DataFrame:
        dimension = (self.products if key == "product_key" else self.customers)(
            *attributes
        )
        if hot_keys:
            return lookup_join(df, self._for_rereading(dimension), [key], "inner")
        return df.join(dimension, key)

    def _for_rereading(self, dimension: DataFrame) -> DataFrame:
        return dimension


@dataclass(frozen=True)
class StoredStar(Star):
    """A star schema backed by a fact table and three dimension tables, joined on surrogate keys."""

    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame
    summaries: Sequence[DataFrame] = ()

    @classmethod
    def read(cls, snapshot: Snapshot) -> StoredStar:
        """Read the star schema from a warehouse snapshot."""
        return cls(**{name: snapshot.table(name) for name in STAR_TABLES})

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables by name."""
        return {name: getattr(self, name) for name in STAR_TABLES}

    def flatten(self) -> DataFrame:
        """Denormalize the facts. The attributes of a missing date or product are null."""
        dimensions_by_key = {
            "date_key": self.dim_date,
            "customer_key": self.dim_customer,
            "product_key": self.dim_product,
        }
        return multi_lookup_join(self.facts(), dimensions_by_key)

    def summarized(self, *grains: Sequence[str]) -> StoredStar:
        """Return a copy with revenue pre-aggregated by year and grain, for reuse across reports.

        A report whose keys are covered by one of the grains then avoids scanning the fact table.
        """
        facts = self.facts().withColumns(
            calendar_columns("date_key", ["year", "month_number"])
        )
        summaries = (
            facts.groupBy("year", *grain).agg(
                sum_line_amounts("revenue").alias("revenue")
            )
            for grain in grains
        )
        actions = (partial(materialize, summary) for summary in summaries)
        return replace(self, summaries=run_concurrently(facts.sparkSession, *actions))

    def facts(self) -> DataFrame:
        return self.fact_sales.select(*FACT_COLUMNS)

    def dated_facts(self, years: Years = None) -> DataFrame:
        year = (
            col(SALE_YEAR)
            if SALE_YEAR in self.fact_sales.columns
            else F.year("date_key")
        )
        month_number = month("date_key").alias("month_number")
        facts = self.fact_sales.select(*FACT_COLUMNS, year.alias("year"), month_number)
        return facts.where(_year_filter(years))

    def facts_since(self, start_date: Column) -> DataFrame:
        return super().facts_since(start_date).where(col("year") >= F.year(start_date))

    def products(self, *attributes: str) -> DataFrame:
        return self.dim_product.select("product_key", *attributes)

    def customers(self, *attributes: str) -> DataFrame:
        return self.dim_customer.select("customer_key", *attributes)

    def dates(self) -> DataFrame:
        return self.dim_date

    def revenue_by(self, *keys: str) -> DataFrame:
        summary = self._summary_with(keys)
        return (
            super().revenue_by(*keys)
            if summary is None
            else _sum_revenue(summary, *keys)
        )

    def yearly_revenue_by(self, *keys: str, years: Years = None) -> DataFrame:
        summary = self._summary_with(keys)
        if summary is None:
            return super().yearly_revenue_by(*keys, years=years)
        return _sum_revenue(summary.where(_year_filter(years)), "year", *keys)

    def _summary_with(self, keys: Sequence[str]) -> DataFrame | None:
        return next((df for df in self.summaries if set(keys) <= set(df.columns)), None)


def build_star(
    sales: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, read_often: bool = False
) -> StoredStar:
    """Build the four star schema tables from sales, for use outside a warehouse.

    The fact table is recomputed on every read. With ``read_often`` it is materialized instead if a
    dimension is too large to broadcast, which avoids repeating a shuffle.
    """
    dates, products, customers = run_concurrently(
        sales.sparkSession,
        lambda: materialize(dimensions.build_dim_date(sales)),
        lambda: dimensions.build_dim_product(sales, rules),
        lambda: dimensions.build_dim_customer(sales),
    )
    facts = dimensions.build_fact_sales(sales, products, customers)
    if read_often and not (fits_broadcast(products) and fits_broadcast(customers)):
        facts = materialize(facts)
    return StoredStar(dates, products, customers, facts)


@dataclass(frozen=True)
class VirtualStar(Star):
    """A star schema view over cleaned sales, for ad hoc queries without building a warehouse.

    Stock codes and customer IDs serve as the keys, so no surrogate keys are assigned or looked up.
    Each attribute is computed only if a report requests it.
    """

    sales: DataFrame
    rules: Sequence[Rule] = DEFAULT_RULES

    def facts(self) -> DataFrame:
        return _to_fact_rows(self.sales)

    def dated_facts(self, years: Years = None) -> DataFrame:
        facts = _to_fact_rows(filter_dated_sales(self.sales, years))
        return facts.withColumns(calendar_columns("date_key", ["year", "month_number"]))

    def products(self, *attributes: str) -> DataFrame:
        return self.product_revenue(*attributes).drop("revenue")

    def customers(self, *attributes: str) -> DataFrame:
        return self.customer_revenue(*attributes).drop("revenue")

    def dates(self) -> DataFrame:
        return self.facts()

    def products_among(self, product_keys: DataFrame, *attributes: str) -> DataFrame:
        stock_codes = product_keys.select(col("product_key").alias("stock_code"))
        matching_sales = lookup_join(
            self.sales, stock_codes, ["stock_code"], "left_semi"
        )
        return replace(self, sales=matching_sales).products(*attributes)

    def product_revenue(self, *attributes: str) -> DataFrame:
        if set(attributes) <= {"stock_code"}:
            return super().product_revenue(*attributes)
        return self._tallied_products(
            dimensions.product_tallies(self.sales), attributes
        )

    def customer_revenue(self, *attributes: str) -> DataFrame:
        if "country" not in attributes:
            return _to_customer_rows(dimensions.customer_spend(self.sales), attributes)
        return self._tallied_customers(
            dimensions.customer_tallies(self.sales), attributes
        )

    def yearly_revenue_of(self, attribute: str, years: Years = None) -> DataFrame:
        """Derive both revenue and the attribute from yearly aggregates, in one pass over sales."""
        year = F.year("invoice_date").alias("year")
        if attribute in PRODUCT_ATTRIBUTES:
            key = "product_key"
            build_dim = self._tallied_products
            aggregates = materialize(dimensions.product_tallies(self.sales, year))
        else:
            key = "customer_key"
            build_dim = self._tallied_customers
            aggregates = materialize(dimensions.customer_tallies(self.sales, year))
        dimension = build_dim(
            dimensions.merge_aggregates(aggregates.drop("year")), [attribute]
        )
        filtered = aggregates.where(_year_filter(years)).withColumnsRenamed(
            _NATURAL_KEYS
        )
        return _sum_revenue(filtered, "year", key).join(dimension.drop("revenue"), key)

    def _tallied_products(
        self, aggregates: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        products = dimensions.product_profiles(filter_with_stock_code(aggregates))
        if "category_bucket" in attributes:
            products = categorize_products(products, self.rules)
        return products.select(
            col("stock_code").alias("product_key"), "revenue", *attributes
        )

    def _tallied_customers(
        self, aggregates: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        return _to_customer_rows(dimensions.customer_profiles(aggregates), attributes)

    def _for_rereading(self, dimension: DataFrame) -> DataFrame:
        return materialize(dimension)

    def _link(
        self, df: DataFrame, key: str, attributes: list[str], hot_keys: bool
    ) -> DataFrame:
        if attributes in (["stock_code"], ["customer_id"]):
            return df.where(col(key).isNotNull()).withColumn(attributes[0], col(key))
        return super()._link(df, key, attributes, hot_keys)


def slice_sales(
    star: Star, attributes: Sequence[str], years: Years = None
) -> DataFrame:
    """Drill down to individual sales in the given years, with only the requested attributes."""
    facts = star.facts() if years is None else star.dated_facts(years)
    return star.describe(facts, *attributes, hot_keys=True).select(
        "date_key", *attributes, "invoice", "quantity", "revenue"
    )


def _to_fact_rows(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(_NATURAL_KEYS).select(*FACT_COLUMNS)


def _to_customer_rows(customers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    if "customer_segment" in attributes:
        customers = dimensions.segment_customers(customers)
    key = col("customer_id")
    revenue = col("total_spend")
    return customers.select(
        key.alias("customer_key"), revenue.alias("revenue"), *attributes
    )


def _sum_revenue(subtotals: DataFrame, *keys: str) -> DataFrame:
    return subtotals.groupBy(*keys).agg(total("revenue").alias("revenue"))


def _year_filter(years: Years) -> Column:
    return col("year").isNotNull() if years is None else col("year").isin(list(years))
