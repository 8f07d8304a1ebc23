"""Product catalogue maintenance: detect relisted products and audit category keyword rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    posexplode,
    when,
)

from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.text import product_name
from tallyhouse.operators.categories import Rule, match_rule_sets, rule_list
from tallyhouse.operators.cleaning import filter_with_stock_code
from tallyhouse.operators.dimensions import product_tallies
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize


def product_families(sales: DataFrame) -> DataFrame:
    """Group stock codes that share a product name, directly or transitively, into families.

    Each code has an edge only to the minimum code for each of its names. This gives the same
    connected components with one edge per code rather than one per pair.
    """
    product_names = materialize(
        product_tallies(filter_with_stock_code(sales)).select(
            "stock_code", product_name("description").alias("name"), "revenue"
        )
    )
    shared_names = materialize(
        product_names.dropna(subset="name")
        .groupBy("name")
        .agg(
            F.min("stock_code").alias("smallest"), F.max("stock_code").alias("largest")
        )
        .where(col("smallest") != col("largest"))
        .select("name", "smallest")
    )
    edges = lookup_join(product_names, shared_names, ["name"], "inner").select(
        "stock_code", "smallest"
    )
    family_members = materialize(
        product_names.groupBy("stock_code")
        .agg(total("revenue").alias("revenue"))
        .join(
            connected_components(edges).toDF("stock_code", "family_code"),
            "stock_code",
            "left",
        )
        .withColumn("family_code", coalesce("family_code", "stock_code"))
    )
    family_totals = materialize(
        family_members.groupBy("family_code").agg(
            count("*").alias("family_size"), total("revenue").alias("family_revenue")
        )
    )
    return lookup_join(family_members, family_totals, ["family_code"]).select(
        "stock_code", "family_code", "family_size", "family_revenue"
    )


def category_rule_audit(star: Star, rules: Sequence[Rule]) -> DataFrame:
    """Count each rule's matched products, and the products and revenue where it takes precedence.

    ``is_hidden`` flags shadowed rules: all their products match an earlier rule in the same set.
    """
    products = star.product_revenue("description")
    is_first_match = col("precedence") == 0
    rule_stats = (
        match_rule_sets(products, rules)
        .select(posexplode("matches.rule_id").alias("precedence", "rule_id"), "revenue")
        .groupBy("rule_id")
        .agg(
            count("*").alias("matched_products"),
            count_if(is_first_match).alias("decided_products"),
            total(when(is_first_match, col("revenue"))).alias("decided_revenue"),
        )
    )
    all_rules = products.sparkSession.range(1).select(inline(rule_list(rules)))
    return (
        all_rules.select("rule_id", "rule_set", "keyword")
        .join(rule_stats, "rule_id", "left")
        .fillna(0, ["matched_products", "decided_products"])
        .withColumn("decided_revenue", coalesce_zero("decided_revenue"))
        .withColumn(
            "is_hidden", (col("matched_products") > 0) & (col("decided_products") == 0)
        )
    )
