"""Categorize products using ordered keyword rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    explode,
    get,
    lit,
    upper,
    when,
)

from tallyhouse.functions.literals import complex_literal

DEFAULT_RULE_SET = "default"
OTHER = "Other"

# Rules are configuration embedded in the query plan as literals, so their number is capped.
MAX_RULES = 50_000

# More inlined rules would exceed the codegen method size limit, so an array is searched instead.
_MAX_INLINED_RULES = 100

# The warehouse's default categories and their keywords, in order of precedence.
DEFAULT_KEYWORDS = {
    "Seasonal": "CHRISTMAS XMAS EASTER HALLOWEEN VALENTINE",
    "Kitchen": "KITCHEN COOK MUG CUP PLATE BOWL TEA COFFEE SPOON FORK",
    "Home & Garden": "GARDEN CANDLE LIGHT LANTERN FRAME CLOCK DOOR WALL CUSHION CURTAIN",
    "Gifts": "GIFT WRAP RIBBON BOX CARD",
    "Bags & Accessories": "BAG PURSE WALLET CASE",
    "Stationery": "PEN PENCIL NOTEBOOK PAPER STAMP",
    "Novelty": "TOY GAME MAGNET NOVELTY PARTY",
}


class Rule(NamedTuple):
    """Maps descriptions containing ``keyword`` to ``category``. Lower ids take precedence."""

    rule_id: int
    keyword: str
    category: str
    rule_set: str = DEFAULT_RULE_SET


def _default_rules() -> tuple[Rule, ...]:
    pairs = [
        (word, name)
        for name, words in DEFAULT_KEYWORDS.items()
        for word in words.split()
    ]
    return tuple(Rule(rule_id, *pair) for rule_id, pair in enumerate(pairs, start=1))


DEFAULT_RULES = _default_rules()

_RULE_LIST = (
    "array<struct<rule_id:bigint,keyword:string,category:string,rule_set:string>>"
)


def load_rules(table: DataFrame, rule_set: str | None = DEFAULT_RULE_SET) -> list[Rule]:
    """Load one rule set from a rules table, or all of them if ``rule_set`` is ``None``."""
    if rule_set is not None:
        table = table.where(col("rule_set") == rule_set)
    rows = table.select(*Rule._fields).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"More than {MAX_RULES} keyword rules; apply one rule set at a time"
        )
    return sorted(Rule(*row) for row in rows)


def rule_list(rules: Sequence[Rule]) -> Column:
    """Return the rules as a literal array of structs, in order of precedence."""
    return complex_literal([rule._asdict() for rule in sorted(rules)], _RULE_LIST)


def _matching_rules(rules: Sequence[Rule], uppercase_col: str) -> Column:
    """Return the rules whose keyword occurs in ``uppercase_col``, in order of precedence."""
    uppercase_rules = rule_list(
        [rule._replace(keyword=rule.keyword.upper()) for rule in rules]
    )
    return F.filter(
        uppercase_rules, lambda rule: contains(uppercase_col, rule["keyword"])
    )


def _first_matching_category(rules: Sequence[Rule], uppercase_col: str) -> Column:
    if len(rules) > _MAX_INLINED_RULES:
        return get(_matching_rules(rules, uppercase_col), 0)["category"]
    text = col(uppercase_col)
    category = when(text.isNull(), None)
    for rule in sorted(rules):
        category = category.when(
            contains(text, lit(rule.keyword.upper())), rule.category
        )
    return category


def categorize_products(
    products: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    default_category: str = OTHER,
) -> DataFrame:
    """Add ``category_bucket`` by matching rules against ``description``.

    Keywords match as literal substrings, so ``STEAM IRON`` matches the rule for ``TEA``.
    """
    return (
        products.withColumn("_text", upper("description"))
        .withColumn(
            "category_bucket",
            coalesce(_first_matching_category(rules, "_text"), lit(default_category)),
        )
        .drop("_text")
    )


def match_rule_sets(products: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and ``rule_set``, with its ``matches`` in precedence order."""
    rule_sets = complex_literal(
        sorted({rule.rule_set for rule in rules}), "array<string>"
    )
    rule_set_matches = F.filter(
        "matches", lambda rule: rule["rule_set"] == col("rule_set")
    )
    return (
        products.withColumn("_text", upper("description"))
        .select(*products.columns, _matching_rules(rules, "_text").alias("matches"))
        .withColumn("rule_set", explode(rule_sets))
        .withColumn("matches", rule_set_matches)
    )


def categorize_descriptions(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the first matching rule and category for each distinct description and rule set."""
    first_match = get("matches", 0)
    return match_rule_sets(lines.select("description").distinct(), rules).select(
        "rule_set",
        "description",
        first_match["rule_id"].alias("rule_id"),
        coalesce(first_match["category"], lit(OTHER)).alias("category_bucket"),
    )
