"""Discover new categories and keyword rules for uncategorized products.

A word is a candidate keyword if it is common among uncategorized products and rare elsewhere,
which excludes colours and sizes. Keywords are clustered into themes by co-occurrence: primarily
with categories in the same orders, and secondarily with words in the same descriptions.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.functions.literals import complex_literal
from tallyhouse.functions.money import percent, total
from tallyhouse.functions.text import words
from tallyhouse.ml.fitting import Evaluated, log_model_result, fit_kmeans
from tallyhouse.operators.categories import (
    DEFAULT_RULE_SET,
    OTHER,
    categorize_products,
    load_rules,
)
from tallyhouse.operators.cooccurrence import find_oversized_baskets
from tallyhouse.operators.joins import lookup_join, multi_lookup_join
from tallyhouse.operators.ranking import assign_surrogate_keys
from tallyhouse.operators.star import Star
from tallyhouse.session import run_concurrently, estimate_partitions
from tallyhouse.sources.scratch import materialize

# Weight of description features relative to order features, which have weight 1.
DESCRIPTION_WEIGHT = 0.3

# Smoothing prior for an order's category mix, as a number of additional average products.
_PRIOR_PRODUCTS = 5


def discover_product_themes(
    star: Star,
    themes: int = 8,
    min_products: int = 3,
    min_unplaced_pct: float = 60,
    context_features: int = 2048,
) -> Evaluated:
    """Return one row per proposed rule, in at most ``themes`` clusters, highest revenue first.

    ``products`` and ``revenue`` cover what ``categorize_products`` would match to each ``keyword``
    if the rules were appended to the existing ones in ``rule_id`` order. ``unplaced_pct`` is the
    percentage of products containing the word that are currently uncategorized. Each theme is
    named after its highest-revenue keyword.

    Co-occurring words and categories are each hashed into ``context_features`` buckets. Increase
    it for very large vocabularies, where hash collisions make unrelated words look similar.
    """
    if themes < 2:
        raise ValueError("Ask for at least two themes")
    products = materialize(
        star.product_revenue("description", "category_bucket").withColumns(
            {
                "unplaced": col("category_bucket") == OTHER,
                "words": array_distinct(words("description")),
            }
        )
    )
    product_count, uncategorized_count = products.agg(
        count("*"), count_if("unplaced")
    ).first()
    vocabulary = materialize(_build_vocabulary(products))
    candidates = vocabulary.where(
        (col("unplaced_uses") >= min_products)
        & (col("unplaced_pct") >= min_unplaced_pct)
    )
    proposed_rules = materialize(
        _propose_rules(products.where("unplaced"), candidates, min_products)
    )
    categorized = categorize_products(
        products.where("unplaced"), load_rules(proposed_rules)
    )
    categorized = categorized.withColumnRenamed("category_bucket", "keyword")
    matched = materialize(categorized.where(col("keyword") != OTHER))

    order_vectors = _vectorize_contexts(
        _order_context_weights(star, products, matched), "bought", context_features
    )
    word_vectors = _vectorize_contexts(
        _word_context_weights(matched, vocabulary, product_count),
        "said",
        context_features,
    )
    features = concat(
        _clip_and_scale("bought", 1.0), _clip_and_scale("said", DESCRIPTION_WEIGHT)
    )
    keywords = materialize(
        matched.groupBy("keyword")
        .agg(
            count("*").alias("products"),
            total("revenue").alias("revenue"),
            F.min("description").alias("example"),
        )
        .join(proposed_rules, "keyword")
        .join(order_vectors, "keyword")
        .join(word_vectors, "keyword")
        .withColumn("features", array_to_vector(features))
    )

    keyword_count, matched_count = keywords.agg(count("*"), F.sum("products")).first()
    if keyword_count > themes:
        clustered = fit_kmeans(keywords, themes, "products").transform(keywords)
    else:
        clustered = keywords.withColumn("prediction", col("keyword"))
    theme_rules = _with_theme_names(
        clustered.withColumn("group", col("prediction").cast("string"))
    )
    theme_rules = theme_rules.orderBy("theme_id", desc("revenue"), "keyword").select(
        "theme_id",
        "theme",
        "keyword",
        "products",
        "revenue",
        "unplaced_pct",
        "example",
        "rule_id",
    )
    coverage = (
        (matched_count or 0) / uncategorized_count if uncategorized_count else None
    )
    metrics = {"unplaced_products": uncategorized_count, "covered_share": coverage}
    return log_model_result("Product themes", theme_rules, metrics)


def _build_vocabulary(products: DataFrame) -> DataFrame:
    """Count the total and uncategorized products containing each word."""
    return (
        products.select(explode("words").alias("word"), "unplaced")
        .groupBy("word")
        .agg(count("*").alias("uses"), count_if("unplaced").alias("unplaced_uses"))
        .withColumn("unplaced_pct", percent(col("unplaced_uses"), col("uses")))
    )


def _propose_rules(
    uncategorized: DataFrame, candidates: DataFrame, min_products: int
) -> DataFrame:
    """Propose rules for words that are the most frequent candidate of at least ``min_products``.

    Rules match substrings, so longer keywords go first; otherwise ``PAN`` would shadow ``PANEL``.
    """
    product_words = uncategorized.select("product_key", explode("words").alias("word"))
    top_candidate = F.min(
        struct(-col("unplaced_uses"), -col("unplaced_pct"), "word", "unplaced_pct")
    )
    keywords = (
        lookup_join(product_words, candidates, ["word"], "inner")
        .groupBy("product_key")
        .agg(top_candidate.alias("best"))
        .groupBy(col("best.word").alias("keyword"), "best.unplaced_pct")
        .count()
        .where(col("count") >= min_products)
        .withColumns({"category": col("keyword"), "rule_set": lit(DEFAULT_RULE_SET)})
    )
    return assign_surrogate_keys(keywords, [-length("keyword"), "keyword"], "rule_id")


def _order_context_weights(
    star: Star, products: DataFrame, matched: DataFrame
) -> DataFrame:
    """Weight each category by its observed versus expected share of a keyword's orders."""
    product_labels = products.join(
        matched.select("product_key", "keyword"), "product_key", "left"
    ).select("product_key", col("category_bucket").alias("context"), "keyword")
    basket_counts = _count_order_products(star, materialize(product_labels))
    category_counts = (
        basket_counts.groupBy("basket", "context")
        .agg(F.sum("count").alias("beside"))
        .withColumn("size", F.sum("beside").over(Window.partitionBy("basket")))
    )
    matched_count = col("count")
    context_count = col("beside") - when(
        col("context") == OTHER, matched_count
    ).otherwise(0)
    shares = materialize(
        basket_counts.dropna(subset="keyword")
        .drop("context")
        .join(category_counts.hint("merge"), "basket")
        .groupBy("keyword", "context")
        .agg(
            F.sum(
                matched_count
                * context_count
                / (col("size") - matched_count + _PRIOR_PRODUCTS)
            ).alias("share")
        )
    )
    keyword_total = F.sum("share").over(Window.partitionBy("keyword"))
    context_total = F.sum("share").over(Window.partitionBy("context"))
    expected = try_divide(
        keyword_total * context_total, shares.agg(F.sum("share")).scalar()
    )
    return shares.withColumn("weight", sqrt("share") - sqrt(expected))


def _count_order_products(star: Star, product_labels: DataFrame) -> DataFrame:
    """Count distinct products per order, category and keyword, partitioned by ``basket``.

    Orders rarely repeat a product, so map-side aggregation would only waste task memory. It is
    reserved for oversized orders, whose lines are never shuffled into a single partition.
    """
    spark = product_labels.sparkSession
    lines = star.facts().select(col("invoice").alias("basket"), "product_key")
    line_count, oversized_baskets = run_concurrently(
        spark, lines.count, lambda: find_oversized_baskets(lines)
    )
    num_partitions = estimate_partitions(spark, line_count)

    def count_products(df: DataFrame) -> DataFrame:
        return df.distinct().groupBy("basket", "context", "keyword").count()

    lines = lookup_join(lines, product_labels, ["product_key"], "inner", num_partitions)
    if oversized_baskets is None:
        counts = count_products(lines.repartition(num_partitions, "basket"))
    else:
        regular = lookup_join(
            lines, oversized_baskets, ["basket"], "left_anti", num_partitions
        )
        oversized = lookup_join(
            lines, oversized_baskets, ["basket"], "left_semi", num_partitions
        )
        counts = count_products(
            regular.repartition(num_partitions, "basket")
        ).unionByName(count_products(oversized))
    return materialize(counts).repartition(num_partitions, "basket")


def _word_context_weights(
    matched: DataFrame, vocabulary: DataFrame, product_count: int
) -> DataFrame:
    """Weight each word by how far its co-occurrence with a keyword exceeds chance."""
    keyword_counts = materialize(
        matched.groupBy("keyword").agg(count("*").alias("size"))
    )
    cooccurrences = (
        matched.withColumn("word", explode("words")).groupBy("keyword", "word").count()
    )
    expected = col("size") * col("uses") / product_count
    # A word that mostly occurs with one keyword is part of its phrase and links it to no others.
    residual = when(col("count") < col("uses") / 2, sqrt("count") - sqrt(expected))
    with_counts = multi_lookup_join(
        cooccurrences,
        {"word": vocabulary.select("word", "uses"), "keyword": keyword_counts},
    )
    weight = greatest(residual, lit(0.0))
    return with_counts.withColumns({"context": col("word"), "weight": weight})


def _vectorize_contexts(
    contexts: DataFrame, output_col: str, num_features: int
) -> DataFrame:
    """Feature-hash each keyword's ``context`` weights into a dense array with its L2 norm."""
    hashed = (
        contexts.groupBy(
            "keyword", pmod(F.hash("context"), lit(num_features)).alias("slot")
        )
        .agg(F.sum("weight").alias("weight"))
        .groupBy("keyword")
        .agg(
            map_from_entries(collect_list(struct("slot", "weight"))).alias("weights"),
            sqrt(F.sum(col("weight") ** 2)).alias("length"),
        )
    )
    dense = transform(
        sequence(lit(0), lit(num_features - 1)),
        lambda index: coalesce(try_element_at("weights", index), lit(0.0)),
    )
    return hashed.select(
        "keyword", struct(dense.alias("values"), "length").alias(output_col)
    )


def _clip_and_scale(vector_col: str, weight: float) -> Column:
    """Clip a vector to unit norm, then scale by ``weight``. Low-evidence vectors stay shorter."""
    scale = weight / greatest(col(vector_col)["length"], lit(1.0))
    return transform(col(vector_col)["values"], lambda value: value * scale)


def _with_theme_names(keywords: DataFrame) -> DataFrame:
    """Rank the few clusters by revenue and name each after its highest-revenue keyword."""
    top_keyword = F.min(struct(-col("revenue"), "keyword"))["keyword"]
    clusters = keywords.groupBy("group").agg(
        top_keyword.alias("theme"), total("revenue").alias("revenue")
    )
    ranked = sorted(
        clusters.collect(), key=lambda row: (-(row.revenue or 0), row.theme)
    )
    themes = {
        row.group: {"theme_id": rank, "theme": row.theme}
        for rank, row in enumerate(ranked, start=1)
    }
    theme = complex_literal(themes, "map<string,struct<theme_id:int,theme:string>>")[
        col("group")
    ]
    return keywords.withColumns(
        {"theme_id": theme["theme_id"], "theme": theme["theme"]}
    )
