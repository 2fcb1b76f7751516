"""Turning rules into actions: items to suggest to a basket or customer, and product bundles.

Suggesting gathers each basket's items once.  Its items then look up the rules that begin with
them, in a rule table that is broadcast while its exact size is within the bound, and a rule fires
if the basket holds all of its antecedent.  Everything after that, up to the best n, stays in the
task that holds the basket, so the baskets are shuffled once.  Each basket grows into many rows there,
so the number of tasks follows the number of lines: a task's memory stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize, sized_for_broadcast

# Lines of baskets that one task matches with the rules.
HELD_A_TASK = 200_000


def recommend_for_baskets(
    holdings: DataFrame,
    rules: DataFrame,
    keys,
    n: int = 3,
    rank_col: str = "rec_rank",
    item_col: str = "item",
    rule_rows: int | None = None,
) -> DataFrame:
    """Up to ``n`` items per basket that it lacks, from rules whose antecedent it holds.

    ``holdings`` has ``*keys, item`` (read twice); ``rules`` has ``antecedent, consequent, lift``.
    Returns ``*keys, rank_col, item_col, score`` with score the best lift proposing the item;
    ties by item ascending.

    The proposals of an antecedent are kept as one list, best first.  Only the first ``n`` that the
    basket lacks can be among its best ``n``, so no others leave the list.
    """
    keys = list(keys)
    proposed = rules.select("antecedent", "lift", F.explode("consequent").alias("item")).groupBy("antecedent", "item").agg(F.max("lift").alias("lift"))
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("lift")).alias("order"), "item", "lift")))
    lists = proposed.groupBy("antecedent").agg(best_first.alias("best")).select("antecedent", F.col("best.item").alias("items"), F.col("best.lift").alias("lifts"))
    lists = materialize(lists)
    if rule_rows is None:
        rule_rows = lists.agg(F.sum(F.size("items"))).first()[0] or 0
    lacking = F.slice(F.array_except("items", "held"), 1, n)
    scored = F.transform(lacking, lambda x: F.struct(x.alias("item"), F.element_at("lifts", F.array_position("items", x).cast("int")).alias("lift")))
    candidates = (
        fired_rules(holdings, lists, keys, rule_rows)
        .select(*keys, F.inline(scored))
        .groupBy(*keys, "item")
        .agg(F.max("lift").alias("score"))
    )
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("item").asc())
    return (
        candidates.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
        .select(*keys, F.col(rank_col).cast("int"), F.col("item").alias(item_col), "score")
    )


def fired_rules(holdings: DataFrame, rules: DataFrame, keys: list[str], rule_rows: int | None = None) -> DataFrame:
    """One row per basket and rule whose antecedent it holds, with the basket's items as ``held``.

    The columns of ``rules`` are kept.  Rows stay partitioned by basket.
    """
    if rule_rows is None:
        rule_rows = rules.count()
    by_item = rules.withColumn("_lead", F.array_min("antecedent"))
    tasks = max(holdings.count() // HELD_A_TASK + 1, holdings.sparkSession.sparkContext.defaultParallelism)
    baskets = holdings.repartition(tasks, *keys).groupBy(*keys).agg(F.collect_set("item").alias("held"))
    return (
        baskets.select(*keys, "held", F.explode("held").alias("_lead"))
        .join(sized_for_broadcast(by_item, rule_rows), "_lead")
        .where(F.forall("antecedent", lambda x: F.array_contains("held", x)))
        .drop("_lead")
    )


def hits_of_hidden_items(holdings: DataFrame, rules: DataFrame, keys: list[str], n: int = 3) -> DataFrame:
    """Per basket, how many of its items the rules suggest when just that item is taken out: ``hits``.

    ``rules`` have one item on each side and a ``strength`` to rank by.  No basket is copied for each
    hidden item: hiding one only takes away the suggestions that rest on it alone.  So every
    suggestion keeps its two strongest reasons, and falls back on the second when the first is hidden.

    The suggestions of an item are kept as one list, best first.  Of those that the basket lacks, only
    the first ``n`` leave the list: any other has ``n`` ahead of it, whichever item is hidden.
    """
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("strength")).alias("order"), F.col("consequent")[0].alias("item"), "strength")))
    lists = materialize(rules.groupBy("antecedent").agg(best_first.alias("best")))
    marked = F.transform("best", lambda x: F.struct(x["item"].alias("item"), x["strength"].alias("strength"), F.array_contains("held", x["item"]).alias("hidden")))
    lacking = F.slice(F.filter("marked", lambda x: ~x["hidden"]), 1, n)
    reasons = F.slice(F.sort_array(F.collect_list(F.struct("strength", F.col("antecedent")[0].alias("by"))), asc=False), 1, 2)
    suggested = (
        fired_rules(holdings, lists, keys, rules.count())
        .select(*keys, "antecedent", marked.alias("marked"))
        .select(*keys, "antecedent", F.inline(F.concat(F.filter("marked", lambda x: x["hidden"]), lacking)))
        .groupBy(*keys, "item", "hidden")
        .agg(reasons.alias("reasons"))
    )
    each = F.struct("item", F.col("reasons")[0].alias("first"), F.get("reasons", F.lit(1)).alias("second"))
    sides = suggested.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("hidden"), each)).alias("own"), F.collect_list(F.when(~F.col("hidden"), each)).alias("others")
    )

    def ahead(other, own):
        strength = F.when(other["first"]["by"] == own["item"], other["second"]["strength"]).otherwise(other["first"]["strength"])
        better = (strength > own["first"]["strength"]) | (strength == own["first"]["strength"]) & (other["item"] < own["item"])
        return F.coalesce(better, F.lit(False))

    found = F.filter("own", lambda own: F.size(F.filter("others", lambda other: ahead(other, own))) < n)
    return sides.select(*keys, F.size(found).alias("hits"))


def product_bundles(rules: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` strongest unordered bundles: rule sides united, mirrored rules merged.

    Ranked by lift, then support (both descending), then the bundle; the top-n runs as a
    per-task top-n followed by one merge of ``n`` rows per task.
    """
    bundles = (
        rules.select(F.array_sort(F.array_union("antecedent", "consequent")).alias("bundle"), "support", "lift")
        .groupBy("bundle")
        .agg(F.max("support").alias("support"), F.max("lift").alias("lift"))
    )
    order = [F.col("lift").desc(), F.col("support").desc(), F.col("bundle").asc()]
    top = bundles.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("bundle_rank"), "bundle", "support", "lift"
    )
