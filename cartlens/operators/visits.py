"""Rules from one visit of a member to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.metrics import count_at_least
from cartlens.operators.rules import COUNT_COLUMNS, keep_lift_at_least, keep_support_at_least
from cartlens.session import materialize


def next_visit_counts(incidence: DataFrame, min_support, min_lift=1) -> DataFrame:
    """Counts of the rules "bought this, then that on the next visit" that reach both limits.

    ``incidence`` has one row per ``member_number, purchase_date, item``.  The counts are over pairs of
    a visit and the member's next one.  Only the days of a member are sorted, never the items, and
    items too rare for any rule go before visits are paired.
    """
    days = Window.partitionBy("member_number").orderBy("purchase_date")
    visits = incidence.select("member_number", "purchase_date").distinct().select(
        "*",
        F.lag("purchase_date").over(days).alias("previous_date"),
        F.lead("purchase_date").over(days).alias("next_date"),
    )
    bought = materialize(incidence.join(visits, ["member_number", "purchase_date"]))
    followed, following = F.col("next_date").isNotNull(), F.col("previous_date").isNotNull()
    pairs = bought.where(followed).select("member_number", "purchase_date").distinct().agg(F.count("*").alias("n_baskets"))
    per_item = materialize(
        bought.groupBy("item")
        .agg(F.count_if(followed).alias("antecedent_count"), F.count_if(following).alias("consequent_count"))
        .crossJoin(F.broadcast(pairs))
    )

    def side(present, date, name):
        counts = per_item.where(count_at_least(F.col(f"{name}_count"), F.col("n_baskets"), min_support))
        return counts, bought.where(present).join(counts, "item", "left_semi").select(
            "member_number", F.col(date).alias("visit"), F.col("item").alias(name)
        )

    before_counts, before = side(followed, "next_date", "antecedent")
    after_counts, after = side(following, "purchase_date", "consequent")
    joint = before.join(after, ["member_number", "visit"]).groupBy("antecedent", "consequent").agg(F.count("*").alias("joint_count"))
    counted = joint.join(
        before_counts.select(F.col("item").alias("antecedent"), "antecedent_count", "n_baskets"), "antecedent"
    ).join(after_counts.select(F.col("item").alias("consequent"), "consequent_count"), "consequent")
    kept = keep_lift_at_least(keep_support_at_least(counted, min_support), min_lift)
    return kept.select(F.array("antecedent").alias("antecedent"), F.array("consequent").alias("consequent"), *COUNT_COLUMNS)
