"""Recommend unpurchased products based on co-occurrence with a customer's past purchases.

This is item-to-item collaborative filtering (Sarwar et al., 2001). The model is a table of
association rules between products, so scoring scales with the number of purchases; scoring a
matrix factorisation would scale with customers times products.

In this module, ``item`` identifies a product by its 1-based rank by number of buyers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    floor,
    inline,
    least,
    lit,
    log,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tallyhouse.analytics.baskets import products_bought_together
from tallyhouse.ml.fitting import Evaluated, log_model_result
from tallyhouse.operators.cleaning import filter_with_stock_code, filter_dated_sales
from tallyhouse.operators.cooccurrence import item_type
from tallyhouse.operators.joins import broadcast_limit, lookup_join, multi_lookup_join
from tallyhouse.operators.ranking import number_rows, top_per_group
from tallyhouse.session import run_concurrently, shuffle_partitions, estimate_partitions
from tallyhouse.sources.scratch import materialize, scratch_tables

# Smoothing term added to a product's order count to shrink rule confidence for rare products.
_DOUBT = 10
# Fixed-point scale for votes. Integer sums do not depend on summation order.
_VOTE_PARTS = 10**9
# Sentinel vote that excludes an already purchased product. Real votes are never negative.
_VETO = -1
# For partition sizing: this many votes use about the task memory of one row grouped several times.
_VOTES_PER_ROW = 4
_PURCHASES_PER_PART = 10_000
_RULES_PER_LIST = 256
_BYTES_PER_LIST = 96
_BYTES_PER_RULE = 16
_ITEMS_PER_ROW = 10_000
_PURCHASE = ["customer_id", "item"]
_RULE = ["companion", "strength"]


def recommend_products(
    sales: DataFrame,
    count: int = 10,
    test_days: int = 90,
    min_orders: int = 5,
    min_confidence: float = 0.1,
    half_life_days: int = 90,
) -> Evaluated:
    """Recommend ``count`` unpurchased products per customer, holding out the last ``test_days``.

    A rule needs at least ``min_orders`` orders containing both products and a confidence of at
    least ``min_confidence``. Customers with too few candidates fall back to the most popular
    products. ``is_hit`` flags recommendations purchased in the holdout period. The metrics are
    the hit counts of the model and of a popularity baseline.
    """
    spark = sales.sparkSession
    lines = filter_with_stock_code(sales).select(
        "invoice", "customer_id", "stock_code", "invoice_date"
    )
    with scratch_tables(spark, "recommendations") as store:
        dated_sales = store(filter_dated_sales(lines))
        (latest_date,) = dated_sales.agg(F.max("invoice_date")).first()
        age = datediff(lit(latest_date), "invoice_date") - test_days
        recency = F.pow(0.5, F.min(when(age >= 0, age)) / half_life_days)
        purchases = dated_sales.groupBy("customer_id", "stock_code").agg(
            recency.alias("recency"), bool_or(age < 0).alias("is_hit")
        )
        history, pairs = run_concurrently(
            spark,
            lambda: materialize(purchases),
            lambda: products_bought_together(dated_sales.where(age >= 0), min_orders),
        )

        products, product_count = _rank_products(history)
        indexed = lookup_join(
            history, products.select("stock_code", "item"), ["stock_code"], "inner"
        )
        indexed = store(indexed.drop("stock_code"))
        training = indexed.where(col("recency").isNotNull()).select(
            *_PURCHASE, "recency"
        )
        holdout = indexed.where(col("recency").isNull()).select(*_PURCHASE, "is_hit")
        purchase_counts = materialize(
            training.groupBy("customer_id").agg(F.count("*").alias("products"))
        )
        rule_lists = _collect_rule_lists(
            _build_association_rules(pairs, products, min_confidence),
            products,
            product_count,
        )
        rules, popular = run_concurrently(
            spark,
            lambda: materialize(rule_lists),
            lambda: materialize(
                _top_popular_unpurchased(
                    training, purchase_counts, product_count, count
                )
            ),
        )

        votes = _score_candidates(training, purchase_counts, rules, popular)
        ranked = _rank_recommendations(votes, count).join(holdout, _PURCHASE, "left")
        evaluated = materialize(ranked.fillna(False, ["is_hit"]))
        baseline_hits = popular.join(holdout, _PURCHASE, "left_semi")
        hits = run_concurrently(
            spark, evaluated.where("is_hit").count, baseline_hits.count
        )

    with_stock_codes = lookup_join(
        evaluated, products.select("item", "stock_code"), ["item"], "inner"
    )
    recommendations = with_stock_codes.select(
        "customer_id", "position", "stock_code", "is_hit"
    )
    return log_model_result(
        "Recommendations", recommendations, dict(zip(["hits", "popularity_hits"], hits))
    )


def _rank_products(history: DataFrame) -> tuple[DataFrame, int]:
    """Return training products with their ``item`` rank and mean recency, and the product count."""
    products = (
        history.groupBy("stock_code")
        .agg(
            F.count("recency").alias("buyers"),
            F.round(avg("recency"), 6).alias("freshness"),
        )
        .where(col("buyers") > 0)
    )
    return number_rows(products, [desc("buyers"), "stock_code"], "item")


def _build_association_rules(
    pairs: DataFrame, products: DataFrame, min_confidence: float
) -> DataFrame:
    """Build rules per ``item``, discounting ``strength`` for consequents with no recent sales."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        return struct(
            col(f"code_{antecedent}").alias("given"),
            col(f"code_{consequent}").alias("then"),
            (col("pair_orders") / (col(f"orders_{antecedent}") + _DOUBT)).alias(
                "confidence"
            ),
        )

    rules = pairs.select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
    ranked = products.select("stock_code", "item", "freshness")
    lookups = {
        "given": ranked.drop("freshness").toDF("given", "item"),
        "then": ranked.toDF("then", "companion", "freshness"),
    }
    return multi_lookup_join(
        rules.where(col("confidence") >= min_confidence), lookups, "inner"
    ).select(
        "item", "companion", (col("confidence") * col("freshness")).alias("strength")
    )


def _collect_rule_lists(
    rules: DataFrame, products: DataFrame, product_count: int
) -> DataFrame:
    """Collect each item's rules into bounded arrays, adding a self-rule with null ``strength``."""
    self_rules = products.select("item", col("item").alias("companion"), "buyers")
    item_window = Window.partitionBy("item")
    chunk_id = ceil(
        row_number().over(item_window.orderBy("companion")) / _RULES_PER_LIST
    )
    return (
        rules.unionByName(self_rules, allowMissingColumns=True)
        .withColumn("companion", col("companion").cast(item_type(product_count)))
        .withColumns({"row": chunk_id, "buyers": F.max("buyers").over(item_window)})
        .groupBy("item", "buyers", "row")
        .agg(collect_list(struct(*_RULE)).alias("rules"))
        .drop("row")
    )


def _top_popular_unpurchased(
    training: DataFrame, purchase_counts: DataFrame, product_count: int, count: int
) -> DataFrame:
    """Return the ``count`` most popular products that each customer has not purchased.

    For a customer with n products, these are within the top n + ``count`` items. If only m of
    their products are in that range, the search narrows to the top m + ``count``.
    """
    first, last = col("first"), col("last")
    with_counts = lookup_join(
        training.select(*_PURCHASE), purchase_counts, ["customer_id"], "inner"
    )
    excluded = materialize(with_counts.where(col("item") <= col("products") + count))
    # Split ranges across rows and tasks to avoid skew when a customer bought most of the catalogue.
    ranges = (
        excluded.unionByName(purchase_counts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(least(F.count("item") + count, lit(product_count)).alias("last"))
        .withColumn("first", explode(sequence(lit(1), last, lit(_ITEMS_PER_ROW))))
        .repartition(shuffle_partitions(training.sparkSession), "customer_id", "first")
    )
    item = explode(sequence(first, least(first + _ITEMS_PER_ROW - 1, last))).alias(
        "item"
    )
    unpurchased = ranges.select("customer_id", item).join(
        excluded, _PURCHASE, "left_anti"
    )
    return top_per_group(unpurchased, ["customer_id"], ["item"], count).select(
        *_PURCHASE
    )


def _compute_rule_stats(rules: DataFrame) -> tuple[int, int]:
    """Return the vote count and the highest item up to which all rules fit the broadcast limit."""
    rule_count = size("rules").cast("bigint")
    buckets = rules.groupBy(floor(log(1.05, "item"))).agg(
        F.max("item").alias("last"),
        F.sum(_BYTES_PER_LIST + _BYTES_PER_RULE * rule_count).alias("bytes"),
        F.sum(col("buyers") * rule_count).alias("votes"),
    )
    vote_count = 0
    max_broadcast_item = 0
    remaining_bytes = broadcast_limit(rules.sparkSession)
    for bucket in sorted(buckets.collect(), key=lambda bucket: bucket.last):
        vote_count = vote_count + bucket.votes
        remaining_bytes = remaining_bytes - bucket.bytes
        if remaining_bytes >= 0:
            max_broadcast_item = bucket.last
    return vote_count, max_broadcast_item


def _score_candidates(
    training: DataFrame,
    purchase_counts: DataFrame,
    rules: DataFrame,
    popular: DataFrame,
) -> DataFrame:
    """Compute a recency-weighted ``vote`` per purchase and consequent. Fallback items get null.

    Votes far outnumber purchases, so rules are exploded after repartitioning by customer and
    ``part``. Rules for the most popular products, which generate most votes, are broadcast; the
    rest are joined before the shuffle. ``part`` salts customers with very many purchases.
    """
    vote_count, max_broadcast_item = _compute_rule_stats(rules)
    num_partitions = estimate_partitions(
        training.sparkSession, (vote_count + popular.count()) / _VOTES_PER_ROW
    )
    is_broadcast_item = col("item") <= max_broadcast_item
    broadcast_rules = rules.where(is_broadcast_item).select(
        "item", _to_field_arrays(col("rules")).alias("shared")
    )

    num_salts = ceil(col("products") / _PURCHASES_PER_PART).alias("parts")
    skewed_customers = materialize(
        purchase_counts.select("customer_id", num_salts).where(col("parts") > 1)
    )
    purchases = lookup_join(training, skewed_customers, ["customer_id"])
    use_broadcast = is_broadcast_item & col("parts").isNull()
    fallback_rules = array(struct("item", lit(None))).cast(
        rules.schema["rules"].dataType
    )
    fallbacks = lookup_join(popular, skewed_customers, ["customer_id"]).withColumn(
        "rules", fallback_rules
    )
    prejoined = lookup_join(
        purchases.where(~use_broadcast), rules.drop("buyers"), ["item"], "inner"
    )
    purchase_rules = (
        _partition_rules(prejoined.unionByName(fallbacks, allowMissingColumns=True))
        .unionByName(
            purchases.where(use_broadcast).drop("parts"), allowMissingColumns=True
        )
        .repartition(num_partitions, "customer_id", "part")
        .join(broadcast(broadcast_rules), "item", "left")
        .select(
            "customer_id",
            "part",
            "recency",
            coalesce("brought", "shared").alias("rules"),
        )
        .select("customer_id", "part", "recency", "rules.*")
    )
    vote = coalesce(ceil(col("strength") * sqrt("recency") * _VOTE_PARTS), lit(_VETO))
    return (
        purchase_rules.select(
            "customer_id", "part", "recency", inline(arrays_zip(*_RULE))
        )
        .withColumn("vote", when(col("recency").isNotNull(), vote))
        .select(
            "customer_id", "part", col("companion").cast("bigint").alias("item"), "vote"
        )
    )


def _partition_rules(purchases: DataFrame) -> DataFrame:
    """Split ``rules`` by consequent into ``parts`` salt buckets. ``part`` is null if unsalted."""
    num_salts = col("parts")
    is_unsalted = col("parts").isNull()
    salts = array_distinct(
        transform("rules", lambda rule: rule["companion"] % num_salts)
    )
    bucket_rules = F.filter(
        "rules", lambda rule: rule["companion"] % num_salts == col("part")
    )
    return (
        purchases.withColumn("part", explode_outer(when(~is_unsalted, salts)))
        .withColumn("rules", when(is_unsalted, col("rules")).otherwise(bucket_rules))
        .select(
            "customer_id",
            "part",
            "recency",
            _to_field_arrays(col("rules")).alias("brought"),
        )
    )


def _to_field_arrays(rules: Column) -> Column:
    """Convert an array of rule structs to a struct of arrays, which is much more compact."""
    return struct(*(rules[field].alias(field) for field in _RULE))


def _rank_recommendations(votes: DataFrame, count: int) -> DataFrame:
    """Rank unpurchased items by score, fallbacks last: per salt bucket, then per customer."""
    order_by = [desc_nulls_last("score"), "item"]
    candidates = (
        votes.groupBy("customer_id", "part", "item")
        .agg(F.sum("vote").alias("score"), F.min("vote").alias("lowest"))
        .where(~col("lowest").eqNullSafe(_VETO))
    )
    top_per_bucket = top_per_group(candidates, ["customer_id", "part"], order_by, count)
    top_per_customer = top_per_group(
        top_per_bucket.select(*_PURCHASE, "score"), ["customer_id"], order_by, count
    )
    return top_per_customer.select(*_PURCHASE, "position")
