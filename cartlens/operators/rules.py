"""Association rules from frequent itemsets, with their measures, filters and report forms.

A rule splits a frequent itemset of k >= 2 items into a non-empty antecedent and a
non-empty consequent (``2^k - 2`` splits).  Splits are enumerated with a bit mask per rule
inside each itemset row, and the two side counts come from equi-joins back to the itemset
table: every side of a frequent set is itself frequent, so no count is missing.  The itemset
table is broadcast when its exact row count is within the bound, otherwise both joins
shuffle.  The largest itemsets are no side of any rule, so they are left out of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.metrics import (
    RULE_MEASURES,
    confidence_at_least,
    count_at_least,
    direction,
    lift_above,
    lift_at_least,
    ratio_compare,
    rule_measures,
    zhang_above,
)
from cartlens.functions.text import round_half_even, side_label
from cartlens.session import sized_for_broadcast

RULE_COLUMNS = ("antecedent", "consequent", *RULE_MEASURES)
COUNT_COLUMNS = ("n_baskets", "antecedent_count", "consequent_count", "joint_count")

# Items whose splits are listed at once; larger itemsets are split in several steps.
SPLIT_ITEMS = 16


def rule_counts(itemsets: DataFrame, itemset_rows: int, group_cols=()) -> DataFrame:
    """Every split of every frequent itemset, with the four counts it needs.

    ``itemsets`` has ``group_cols..., items, item_count, basket_count, n_baskets``, items
    sorted; ``itemset_rows`` is its exact row count.  Returns ``group_cols..., antecedent,
    consequent, n_baskets, antecedent_count, consequent_count, joint_count``; both sides
    stay sorted because filtering keeps order.
    """
    g = list(group_cols)
    multi = itemsets.where(F.col("item_count") >= 2)
    kept = [*g, "items", "item_count", "n_baskets", F.col("basket_count").alias("joint_count")]
    splits = multi.select(*kept, F.expr("CAST(array() AS array<int>)").alias("masks"))
    most, largest = multi.groupBy("item_count").count().agg(F.max(F.struct("item_count", "count")).alias("m")).select("m.*").first()
    most, largest = most or 0, largest or 0
    for done in range(0, most, SPLIT_ITEMS):
        width = f"greatest(least(CAST(item_count AS INT) - {done}, {SPLIT_ITEMS}), 0)"
        mask = F.explode(F.expr(f"sequence(0, shiftleft(1, {width}) - 1)")).alias("mask")
        splits = splits.select("*", mask).withColumn("masks", F.array_append("masks", F.col("mask"))).drop("mask")
    taken = f"shiftright(masks[CAST(floor(i / {SPLIT_ITEMS}) AS INT)], i % {SPLIT_ITEMS}) & 1"
    splits = splits.select(
        *g,
        "n_baskets",
        "joint_count",
        F.expr(f"filter(items, (x, i) -> ({taken}) = 1)").alias("antecedent"),
        F.expr(f"filter(items, (x, i) -> ({taken}) = 0)").alias("consequent"),
    ).where((F.size("antecedent") > 0) & (F.size("consequent") > 0))
    side = itemsets.where(F.col("item_count") < most).select(*g, "items", "basket_count")
    side = sized_for_broadcast(side, itemset_rows - largest)
    ants = side.select(*g, F.col("items").alias("antecedent"), F.col("basket_count").alias("antecedent_count"))
    cons = side.select(*g, F.col("items").alias("consequent"), F.col("basket_count").alias("consequent_count"))
    rules = splits.join(ants, [*g, "antecedent"]).join(cons, [*g, "consequent"])
    return rules.select(*g, "antecedent", "consequent", *COUNT_COLUMNS)


def _counts(df: DataFrame):
    return (F.col("n_baskets"), F.col("antecedent_count"), F.col("consequent_count"), F.col("joint_count"))


def with_measures(counted: DataFrame) -> DataFrame:
    """Add the eight measures (double) to a table carrying the four counts."""
    measures = rule_measures(*_counts(counted))
    return counted.select("*", *[measures[name].alias(name) for name in RULE_MEASURES])


def rules_table(counted: DataFrame, group_cols=()) -> DataFrame:
    """The public rule table: ``group_cols..., antecedent, consequent`` and eight measures."""
    return with_measures(counted).select(*group_cols, *RULE_COLUMNS)


# -- filters on exact counts -------------------------------------------------------------


def keep_support_at_least(counted: DataFrame, threshold) -> DataFrame:
    n, a, c, j = _counts(counted)
    return counted.where(count_at_least(j, n, threshold))


def keep_lift_at_least(counted: DataFrame, threshold) -> DataFrame:
    return counted.where(lift_at_least(*_counts(counted), threshold))


def keep_lift_above(counted: DataFrame, threshold) -> DataFrame:
    return counted.where(lift_above(*_counts(counted), threshold))


def keep_confidence_at_least(counted: DataFrame, threshold) -> DataFrame:
    n, a, c, j = _counts(counted)
    return counted.where(confidence_at_least(a, j, threshold))


def keep_cross_sell(counted: DataFrame, min_lift=1, side_support=0.002, min_zhang=0.2) -> DataFrame:
    """Cross-selling rules: lift >= ``min_lift``, both side supports > ``side_support`` and
    Zhang's metric > ``min_zhang``, all compared exactly on counts."""
    n, a, c, j = _counts(counted)
    return counted.where(
        lift_at_least(n, a, c, j, min_lift)
        & ratio_compare(a, n, side_support, ">")
        & ratio_compare(c, n, side_support, ">")
        & zhang_above(n, a, c, j, min_zhang)
    )


def with_direction(counted: DataFrame) -> DataFrame:
    return counted.withColumn("direction", direction(*_counts(counted)))


# -- report forms --------------------------------------------------------------------------


def rule_report(rules: DataFrame, digits: int = 3, sep: str = ", ") -> DataFrame:
    """Readable labels, side lengths and rounded support, confidence, lift, conviction, Zhang."""
    return rules.select(
        side_label(F.col("antecedent"), sep).alias("antecedents"),
        side_label(F.col("consequent"), sep).alias("consequents"),
        F.size("antecedent").alias("antecedent_len"),
        F.size("consequent").alias("consequent_len"),
        *[
            round_half_even(F.col(m), digits).alias(m)
            for m in ("support", "confidence", "lift", "conviction", "zhangs_metric")
        ],
    )


def rule_grid(rules: DataFrame, measure: str, sep: str = ", ") -> DataFrame:
    """Long form of the consequent x antecedent grid of one measure (empty cells absent)."""
    return rules.select(
        side_label(F.col("consequent"), sep).alias("consequent"),
        side_label(F.col("antecedent"), sep).alias("antecedent"),
        F.col(measure),
    )
