"""Grocery jobs: baskets, item counts, frequent itemsets, association rules and their views.

Each public function takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected.  All jobs start from the same validated lines:

* a line counts once per ``line_id`` (the feed delivers some lines twice);
* lines with no member, no item or a purchase date that is not a real ``dd-MM-yyyy``
  date are left out;
* a basket is one member's purchases on one day; item names are compared exactly as
  stored, so case and spacing variants are different items.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.metrics import association_strength, chi_square, count_at_least, lift_order
from cartlens.functions.text import round_half_even, strict_date
from cartlens.operators import baskets as B
from cartlens.operators import itemsets as I
from cartlens.operators import rules as R
from cartlens.operators.demand import forecast_demand
from cartlens.operators.ranking import dense_ordinal, ordered_positions
from cartlens.operators.recommend import product_bundles as bundle_ranking
from cartlens.operators.recommend import HELD_A_TASK, hits_of_hidden_items, recommend_for_baskets
from cartlens.operators.sampled_itemsets import SAMPLE_BASKETS, SampleGuidedMiner
from cartlens.operators.visits import next_visit_counts
from cartlens.session import materialize, new_output_folder
from cartlens.sources.tables import read_basket_lines, read_item_brands, read_pair_probes, read_sequence_probes

# Mining settings of the standard grocery reports.
CROSS_SELL_SUPPORT = 0.0015
REPORT_SUPPORT = 0.001
PREVIEW_SUPPORT = 0.006
SCATTER_SUPPORT = 0.0075
RULE_SUPPORT = 0.0015
UNBOUNDED_SUPPORT = 0.002
SWEEP_SUPPORTS = (0.003, 0.001)
# Pearson's statistic above which two items are associated at the 5% level.
SIGNIFICANT_CHI_SQUARE = 3.841


class GroceryBaskets:
    """Validated grocery lines and the basket tables derived from them, built lazily."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "GroceryBaskets":
        return cls(read_basket_lines(spark, tables_dir))

    @cached_property
    def valid(self) -> DataFrame:
        return B.valid_purchase_lines(self.lines)

    @cached_property
    def baskets(self) -> DataFrame:
        return B.assemble_baskets(self.valid)

    @cached_property
    def incidence(self) -> DataFrame:
        return B.basket_incidence(self.valid)

    @cached_property
    def n_baskets(self) -> DataFrame:
        return B.basket_total(self.valid)

    def miner(self, min_support, max_len) -> I.ItemsetMiner:
        return I.ItemsetMiner(self.incidence, B.BASKET_KEYS, min_support).run(max_len)

    def rule_counts(self, min_support, max_len) -> DataFrame:
        miner = self.miner(min_support, max_len)
        return R.rule_counts(miner.itemsets(), miner.itemset_rows)


def _rows(df: DataFrame) -> int:
    """Exact row count of a small, already materialized result (used for broadcast checks)."""
    return df.count()


def _basket_source(spark, tables_dir) -> GroceryBaskets:
    return GroceryBaskets.load(spark, tables_dir)


# -- baskets and simple counts ---------------------------------------------------------------


def member_day_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member and day with the items in line order, repeats kept."""
    return _basket_source(spark, tables_dir).baskets


def flattened_basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item occurrence of every basket with its 1-based position."""
    return B.flatten_baskets(_basket_source(spark, tables_dir).baskets)


def item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item occurrences (lines), distinct item names and number of baskets, in one row."""
    g = _basket_source(spark, tables_dir)
    return B.item_totals(g.baskets, g.incidence)


def item_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct item with its 0-based column position in binary sort order."""
    g = _basket_source(spark, tables_dir)
    return dense_ordinal(g.incidence, "item", "item_index")


def basket_item_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form presence matrix: one row per basket and distinct item in it."""
    g = _basket_source(spark, tables_dir)
    return g.incidence


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's basket count and support (share of all baskets holding it)."""
    g = _basket_source(spark, tables_dir)
    return B.item_support(g.incidence, g.n_baskets)


def top_items(spark: SparkSession, tables_dir: str, n: int = 10, digits: int = 4) -> DataFrame:
    """The ``n`` items with the highest support (ties by name), support rounded half-even."""
    support = item_support(spark, tables_dir)
    top = support.orderBy(F.col("support").desc(), F.col("item").asc()).limit(n)
    ranked = top.withColumn(
        "item_rank", F.row_number().over(Window.orderBy(F.col("support").desc(), F.col("item").asc()))
    )
    return ranked.select(
        F.col("item_rank").cast("int"), "item", round_half_even(F.col("support"), digits).alias("support")
    )


def approx_top_items(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most supported items.  Supports are counted exactly (one partial aggregation
    per item, which is already the cheap path), so the estimate has no error."""
    support = item_support(spark, tables_dir)
    return support.orderBy(F.col("support").desc(), F.col("item").asc()).limit(n).select("item", "support")


def basket_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` baskets by member and date."""
    valid = _basket_source(spark, tables_dir).valid
    keys = valid.select(*B.BASKET_KEYS).distinct().orderBy(*B.BASKET_KEYS).limit(n)
    return B.assemble_baskets(valid.join(F.broadcast(keys), list(B.BASKET_KEYS), "left_semi")).select(*B.BASKET_KEYS, "items")


def itemset_search_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``C(n, k)`` possible itemsets for k = 0..4 over the n distinct items bought."""
    g = _basket_source(spark, tables_dir)
    n = g.incidence.select("item").distinct().agg(F.count("*").alias("item_count"))
    return I.itemset_search_space(n)


def exact_basket_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets equal to each probe list in order, and baskets with the same item set."""
    g = _basket_source(spark, tables_dir)
    probes = read_sequence_probes(spark, tables_dir)
    return B.exact_basket_matches(g.baskets, probes, _rows(probes))


def pair_rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket counts and all measures for each named rule, with no threshold."""
    g = _basket_source(spark, tables_dir)
    probes = read_pair_probes(spark, tables_dir)
    counts = B.side_holder_counts(g.incidence, probes, _rows(probes))
    joined = (
        probes.select("probe_id")
        .join(counts, "probe_id", "left")
        .crossJoin(F.broadcast(g.n_baskets))
        .select(
            "probe_id",
            F.col("n_baskets"),
            F.coalesce("antecedent_count", F.lit(0)).cast("bigint").alias("antecedent_count"),
            F.coalesce("consequent_count", F.lit(0)).cast("bigint").alias("consequent_count"),
            F.coalesce("joint_count", F.lit(0)).cast("bigint").alias("joint_count"),
        )
    )
    measured = R.with_measures(joined)
    return measured.select(
        "probe_id",
        F.col("n_baskets").alias("basket_count"),
        "antecedent_count",
        "consequent_count",
        "joint_count",
        "antecedent_support",
        "consequent_support",
        "support",
        "confidence",
        "lift",
        "leverage",
        "conviction",
        "zhangs_metric",
    )


def complement_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each named rule, the share of baskets without the consequent, and of those with the
    antecedent but without the consequent."""
    counts = pair_rule_metrics(spark, tables_dir)
    share = lambda n: F.try_divide(n, F.col("basket_count"))
    return counts.select(
        "probe_id",
        share(F.col("basket_count") - F.col("consequent_count")).alias("not_consequent_support"),
        share(F.col("antecedent_count") - F.col("joint_count")).alias("antecedent_only_support"),
    )


# -- itemsets ----------------------------------------------------------------------------------


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support=REPORT_SUPPORT, max_len=3) -> DataFrame:
    """Itemsets of up to ``max_len`` items held by at least ``min_support`` of baskets."""
    sets = _basket_source(spark, tables_dir).miner(min_support, max_len).itemsets()
    return sets.select("items", F.col("item_count").cast("int"), "basket_count", "support")


def frequent_itemsets_unbounded(spark: SparkSession, tables_dir: str, min_support=UNBOUNDED_SUPPORT) -> DataFrame:
    """Itemsets of any size held by at least ``min_support`` of baskets, level by level."""
    return frequent_itemsets(spark, tables_dir, min_support, None)


def approx_frequent_itemsets(
    spark: SparkSession, tables_dir: str, min_support=REPORT_SUPPORT, max_len=3, sample_baskets=SAMPLE_BASKETS
) -> DataFrame:
    """Itemsets of up to three items near 0.1% support, found with a sample of ``sample_baskets``.

    The sample only suggests what to count; supports come from all baskets and have no error."""
    miner = SampleGuidedMiner(_basket_source(spark, tables_dir).incidence, B.BASKET_KEYS, min_support, sample_baskets)
    return miner.run(max_len).itemsets().select("items", F.col("item_count").cast("int"), "support")


def frequent_itemset_preview(spark: SparkSession, tables_dir: str, min_support=PREVIEW_SUPPORT, max_len=3) -> DataFrame:
    """Itemsets of up to three items at 0.6% support, each with its lead (smallest) item."""
    sets = _basket_source(spark, tables_dir).miner(min_support, max_len).itemsets()
    return sets.select(
        "items",
        F.col("item_count").cast("int"),
        F.element_at("items", 1).alias("lead_item"),
        "basket_count",
        "support",
    )


def itemset_rule_count_sweep(
    spark: SparkSession, tables_dir: str, thresholds=SWEEP_SUPPORTS, rule_support=RULE_SUPPORT, max_len=3
) -> DataFrame:
    """Frequent itemsets and support-filtered rules per mining threshold.

    Mining runs once, at the lowest threshold; a set frequent at a higher threshold is
    frequent at the lowest one, and so are all its sides, so every count is a filter of
    the single mining result.
    """
    g = _basket_source(spark, tables_dir)
    miner = g.miner(min(thresholds, key=float), max_len)
    sets = miner.itemsets()
    counted = R.rule_counts(sets, miner.itemset_rows)
    rows = []
    for t in thresholds:
        n_sets = sets.where(count_at_least(F.col("basket_count"), F.col("n_baskets"), t)).agg(
            F.count("*").alias("itemset_count")
        )
        kept = counted.where(
            count_at_least(F.col("joint_count"), F.col("n_baskets"), t)
            & count_at_least(F.col("joint_count"), F.col("n_baskets"), rule_support)
        ).agg(F.count("*").alias("rule_count"))
        rows.append(
            n_sets.crossJoin(kept).select(F.lit(float(t)).alias("min_support"), "itemset_count", "rule_count")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# -- rules ------------------------------------------------------------------------------------


def association_rules(spark: SparkSession, tables_dir: str, min_support=CROSS_SELL_SUPPORT, max_len=3) -> DataFrame:
    """Every rule, with all eight measures, from itemsets of up to three items at 0.15%."""
    counted = _basket_source(spark, tables_dir).rule_counts(min_support, max_len)
    return R.rules_table(counted)


def rules_unbounded_length(spark: SparkSession, tables_dir: str, min_support=UNBOUNDED_SUPPORT) -> DataFrame:
    """Every rule, any number of items per side, from the unbounded itemsets at 0.2%."""
    counted = _basket_source(spark, tables_dir).rule_counts(min_support, None)
    return R.rules_table(counted)


def rules_by_support(
    spark: SparkSession, tables_dir: str, min_support=REPORT_SUPPORT, rule_support=RULE_SUPPORT, max_len=3
) -> DataFrame:
    """Rules with support at least 0.15%, from itemsets of up to three items mined at 0.1%."""
    counted = _basket_source(spark, tables_dir).rule_counts(min_support, max_len)
    return R.rules_table(R.keep_support_at_least(counted, rule_support))


def cross_sell_counts(g: GroceryBaskets, min_support=CROSS_SELL_SUPPORT, min_lift=1, side_support=0.002, min_zhang=0.2):
    counted = g.rule_counts(min_support, 2)
    return R.keep_cross_sell(counted, min_lift, side_support, min_zhang)


def cross_sell_rules(spark: SparkSession, tables_dir: str, min_zhang=0.2) -> DataFrame:
    """Pair rules bought together more often than chance: lift >= 1, both sides held by more
    than 0.2% of baskets and Zhang's metric above ``min_zhang``; mined at 0.15%, pairs only."""
    g = _basket_source(spark, tables_dir)
    return R.rules_table(cross_sell_counts(g, min_zhang=min_zhang))


def item_pair_lift_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-selling rules between brands, up to two on a side, where single items are too rare.

    Several items of a brand in a basket count once; baskets without any brand count in the total.
    """
    g = _basket_source(spark, tables_dir)
    brands = read_item_brands(spark, tables_dir).where(F.col("brand").isNotNull()).withColumnRenamed("item_name", "item")
    incidence = g.incidence.join(brands, "item").select(*B.BASKET_KEYS, F.col("brand").alias("item"))
    n_baskets = g.n_baskets.first()[0]
    miner = I.ItemsetMiner(incidence, B.BASKET_KEYS, CROSS_SELL_SUPPORT, n_baskets=n_baskets).run(3)
    return R.rules_table(R.keep_cross_sell(R.rule_counts(miner.itemsets(), miner.itemset_rows)))


def significant_associations(spark: SparkSession, tables_dir: str, min_support=REPORT_SUPPORT) -> DataFrame:
    """Item pairs held by 0.1% of baskets, with a test of whether that is more than chance.

    Popular items meet often by chance; a pair is significant only if its items meet more often than
    expected and Pearson's statistic passes the 5% level (not adjusted for the number of pairs).
    """
    n, a, c, j = (F.col(x) for x in R.COUNT_COLUMNS)
    pairs = _basket_source(spark, tables_dir).rule_counts(min_support, 2)
    pairs = pairs.select(F.col("antecedent")[0].alias("item_a"), F.col("consequent")[0].alias("item_b"), *R.COUNT_COLUMNS)
    more = association_strength(n, a, c, j) > 0
    return pairs.where("item_a < item_b").select(
        "item_a",
        "item_b",
        "joint_count",
        (a.cast("double") * c / n).alias("expected_count"),
        chi_square(n, a, c, j).alias("chi_square"),
        F.coalesce(more & (chi_square(n, a, c, j) > SIGNIFICANT_CHI_SQUARE), F.lit(False)).alias("significant"),
    )


def confidence_rules(spark: SparkSession, tables_dir: str, min_confidence=0.1) -> DataFrame:
    """Directional pair rules (mined at 0.15%) with confidence at least 0.1."""
    counted = _basket_source(spark, tables_dir).rule_counts(CROSS_SELL_SUPPORT, 2)
    return R.rules_table(R.keep_confidence_at_least(counted, min_confidence))


def _lift_report_counts(g: GroceryBaskets):
    counted = g.rule_counts(REPORT_SUPPORT, 2)
    return R.keep_lift_at_least(counted, 1)


def lift_rule_report(spark: SparkSession, tables_dir: str, digits: int = 3) -> DataFrame:
    """Every pair rule (mined at 0.1%) with lift >= 1, as labels, lengths and rounded measures."""
    g = _basket_source(spark, tables_dir)
    return R.rule_report(R.rules_table(_lift_report_counts(g)), digits)


def product_bundles(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` strongest unordered bundles among pair rules with lift above 1."""
    g = _basket_source(spark, tables_dir)
    rules = R.rules_table(R.keep_lift_above(_lift_report_counts(g), 1))
    return bundle_ranking(rules, n)


def _scatter_counts(g: GroceryBaskets):
    return g.rule_counts(SCATTER_SUPPORT, 2)


def rule_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of every pair rule among items held by 0.75% of baskets."""
    rules = R.rules_table(_scatter_counts(_basket_source(spark, tables_dir)))
    return rules.select("antecedent", "consequent", "support", "confidence", "lift")


def association_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scatter-set rule as a positive, independent or negative association."""
    counted = R.with_direction(_scatter_counts(_basket_source(spark, tables_dir)))
    return R.with_measures(counted).select(
        "antecedent", "consequent", "lift", "leverage", "zhangs_metric", "direction"
    )


def rule_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scatter-set rule's quadrant of the support x confidence plane, cut at the medians."""
    rules = R.rules_table(_scatter_counts(_basket_source(spark, tables_dir)))
    cuts = rules.agg(
        F.median("support").alias("support_cut"), F.median("confidence").alias("confidence_cut")
    )
    high_s = F.col("support") >= F.col("support_cut")
    high_c = F.col("confidence") >= F.col("confidence_cut")
    quadrant = F.concat(
        F.when(high_s, F.lit("high_support_")).otherwise(F.lit("low_support_")),
        F.when(high_c, F.lit("high_confidence")).otherwise(F.lit("low_confidence")),
    )
    return rules.crossJoin(F.broadcast(cuts)).select(
        "antecedent", "consequent", "support", "confidence", "support_cut", "confidence_cut", quadrant.alias("quadrant")
    )


def _numbered_scatter_rules(g: GroceryBaskets) -> DataFrame:
    rules = R.rules_table(_scatter_counts(g)).select(
        F.array_min("antecedent").alias("antecedent_item"),
        F.array_min("consequent").alias("consequent_item"),
        *R.RULE_COLUMNS[2:],
    )
    numbered = ordered_positions(
        rules, [F.col("antecedent_item").asc(), F.col("consequent_item").asc()], position_col="_pos"
    )
    return numbered.withColumn("rule_number", F.col("_pos") - 1).drop("_pos")


def rule_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter-set rules numbered by (antecedent item, consequent item), for a coordinates view."""
    numbered = _numbered_scatter_rules(_basket_source(spark, tables_dir))
    return numbered.select("rule_number", "antecedent_item", "consequent_item")


PROFILE_MEASURES = ("support", "confidence", "lift", "leverage", "conviction", "zhangs_metric")


def rule_metric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered scatter-set rules unpivoted to one row per rule and measure."""
    numbered = _numbered_scatter_rules(_basket_source(spark, tables_dir))
    return numbered.unpivot(
        ["rule_number", "antecedent_item", "consequent_item"], list(PROFILE_MEASURES), "metric", "value"
    )


def support_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consequent x antecedent cells of the cross-selling rules, holding support."""
    rules = cross_sell_rules(spark, tables_dir)
    return R.rule_grid(rules, "support")


def lift_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consequent x antecedent cells of the cross-selling rules, holding lift."""
    rules = cross_sell_rules(spark, tables_dir)
    return R.rule_grid(rules, "lift")


def rule_confidence_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consequent x antecedent cells of the cross-selling rules, holding confidence."""
    rules = cross_sell_rules(spark, tables_dir)
    return R.rule_grid(rules, "confidence")


def basket_recommendations(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Up to ``n`` missing items per basket from the cross-selling rules it triggers, by lift."""
    g = _basket_source(spark, tables_dir)
    rules = R.rules_table(cross_sell_counts(g))
    lines = g.valid.select(*B.BASKET_KEYS, F.col("item_description").alias("item"))
    return recommend_for_baskets(lines, rules, B.BASKET_KEYS, n=n, rank_col="rec_rank", item_col="item")


def recommendation_backtest(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """How often ``n`` suggestions hit an item that was taken out of a basket of the latest month.

    Rules and popularity come from earlier months only.  One row for suggestions by cross-selling
    rules and one for the most popular items that the basket lacks.
    """
    lines = read_basket_lines(spark, tables_dir)
    month = F.trunc(strict_date(F.col("purchase_date")), "month")
    latest = F.lit(B.valid_purchase_lines(lines).agg(F.trunc(F.max("purchase_date"), "month")).first()[0]).cast("date")
    history = GroceryBaskets(lines.where(month < latest))
    keys = list(B.BASKET_KEYS)
    # Removing copies before lines meet their basket would hold nearly every line of a file in memory.
    tasks = max(lines.count() // HELD_A_TASK + 1, spark.sparkContext.defaultParallelism)
    history.valid = history.valid.repartition(tasks, *keys)
    held = GroceryBaskets(lines.where(month == latest)).incidence.groupBy(*keys).agg(F.collect_set("item").alias("items"))
    tested = materialize(held.where(F.size("items") >= 2).select(*keys, F.explode("items").alias("item")))

    n_col, a, c, j = (F.col(x) for x in R.COUNT_COLUMNS)
    rules = materialize(cross_sell_counts(history).select("antecedent", "consequent", lift_order(a, c, j).alias("strength")))
    by_rules = hits_of_hidden_items(tested, rules, keys, n)

    counts = B.item_basket_counts(history.incidence)
    ranks = ordered_positions(counts, [F.col("basket_count").desc(), F.col("item").asc()], position_col="place").select("item", "place")
    # An item is suggested if fewer than n items that its basket lacks are more popular.
    places = tested.join(ranks, "item").groupBy(*keys).agg(F.sort_array(F.collect_list("place")).alias("places"))
    popular = F.filter(F.transform("places", lambda place, at: place - 1 - at), lambda lacking: lacking < n)
    by_popularity = places.select(F.size(popular).alias("hits"))

    hidden = tested.agg(F.count("*").alias("hidden_items"))
    score = lambda method, hits: hits.agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("hits")).withColumn("method", F.lit(method))
    both = score("cross_sell", by_rules).unionByName(score("popular", by_popularity))
    return both.crossJoin(F.broadcast(hidden)).select(
        "method", "hidden_items", "hits", F.try_divide("hits", "hidden_items").alias("hit_rate")
    )


def next_visit_rules(spark: SparkSession, tables_dir: str, min_support=REPORT_SUPPORT) -> DataFrame:
    """What members tend to buy on their next visit after buying an item, with lift of at least 1."""
    return R.rules_table(next_visit_counts(_basket_source(spark, tables_dir).incidence, min_support))


# -- demand -----------------------------------------------------------------------------------


def item_demand_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly demand per item: the last four whole weeks beside their forecast, and the next four.

    ``out_dir`` (a new folder if none is given) gets the forecasts and, as the table ``quality``, the
    error in the tested weeks beside that of repeating the week before them."""
    out_dir = out_dir or new_output_folder(spark, "item_demand_forecast")
    result = forecast_demand(_basket_source(spark, tables_dir).valid)
    result.quality.write.parquet(f"{out_dir}/quality")
    result.forecasts.write.parquet(f"{out_dir}/forecasts")
    return spark.read.parquet(f"{out_dir}/forecasts")


# -- monthly views ----------------------------------------------------------------------------


def basket_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket count, lines, mean and largest size, and one-item share per calendar month."""
    b = _basket_source(spark, tables_dir).baskets
    return (
        b.groupBy(F.trunc("purchase_date", "month").alias("month"))
        .agg(
            F.count("*").alias("basket_count"),
            F.sum("item_count").cast("bigint").alias("line_count"),
            F.avg("distinct_item_count").alias("mean_basket_size"),
            F.max("distinct_item_count").cast("int").alias("max_basket_size"),
            (F.count_if(F.col("distinct_item_count") == 1) / F.count("*")).alias("single_item_share"),
        )
    )


def member_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: baskets, lines, distinct items, first and last purchase day, active days."""
    g = _basket_source(spark, tables_dir)
    per_basket = g.baskets.groupBy("member_number").agg(
        F.count("*").alias("basket_count"),
        F.sum("item_count").cast("bigint").alias("line_count"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    items = g.incidence.select("member_number", "item").distinct().groupBy("member_number").agg(
        F.count("*").alias("distinct_items")
    )
    return per_basket.join(items, "member_number").select(
        "member_number",
        "basket_count",
        "line_count",
        "distinct_items",
        "first_purchase",
        "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("active_days"),
    )


def monthly_rule_drift(spark: SparkSession, tables_dir: str, min_support=CROSS_SELL_SUPPORT) -> DataFrame:
    """Per month, each frequent pair rule's support and lift, and its lift change from the
    previous calendar month (mined separately within each month)."""
    g = _basket_source(spark, tables_dir)
    monthly = g.incidence.withColumn("month", F.trunc("purchase_date", "month"))
    miner = I.ItemsetMiner(monthly, ["month", *B.BASKET_KEYS], min_support, group_cols=["month"]).run(2)
    counted = R.rule_counts(miner.itemsets(), miner.itemset_rows, group_cols=["month"])
    rules = R.rules_table(counted, group_cols=["month"]).select("month", "antecedent", "consequent", "support", "lift")
    previous = rules.select(
        F.add_months("month", 1).alias("month"),
        "antecedent",
        "consequent",
        F.col("lift").alias("previous_lift"),
    )
    return rules.join(previous, ["month", "antecedent", "consequent"], "left").select(
        "month",
        "antecedent",
        "consequent",
        "support",
        "lift",
        "previous_lift",
        (F.col("lift") - F.col("previous_lift")).alias("lift_change"),
    )
