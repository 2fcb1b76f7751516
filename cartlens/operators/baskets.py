"""From grocery purchase lines to baskets, and the counts taken directly over baskets.

A basket is everything one loyalty-card member bought on one day.  The feed repeats some
lines (an exact copy with the same ``line_id``), has a few unusable lines, and keeps item
names exactly as typed, so every step here works on validated lines and compares names
exactly.

Scale notes
-----------
* Basket assembly is one shuffle on ``(member_number, purchase_date)``.  Repeated deliveries
  are removed inside that aggregation (copies are equal in every column, so they always
  meet in the same basket), which saves the separate shuffle on ``line_id`` that a
  ``dropDuplicates`` would cost.
* Support counting never builds arrays: the distinct (basket, item) incidence is counted by
  item with map-side partial aggregation, so a very popular item is pre-aggregated in every
  task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.text import strict_date
from cartlens.session import sized_for_broadcast

BASKET_KEYS = ("member_number", "purchase_date")

# Reasons a grocery line is set aside, checked in this order; the first two are for text files.
RULE_FIELD_COUNT = "field_count_wrong"
RULE_MEMBER_BAD = "member_number_not_whole"
RULE_MEMBER_MISSING = "member_number_missing"
RULE_ITEM_MISSING = "item_description_missing"
RULE_BAD_DATE = "purchase_date_invalid"


def check_purchase_lines(lines: DataFrame) -> DataFrame:
    """Add ``parsed_date`` and ``failed_rule`` (null for a valid line) to raw grocery lines."""
    parsed = strict_date(F.col("purchase_date"))
    return lines.withColumn("parsed_date", parsed).withColumn(
        "failed_rule",
        F.when(F.col("member_number").isNull(), F.lit(RULE_MEMBER_MISSING))
        .when(F.col("item_description").isNull(), F.lit(RULE_ITEM_MISSING))
        .when(F.col("parsed_date").isNull(), F.lit(RULE_BAD_DATE)),
    )


def valid_purchase_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with ``purchase_date`` as a date; repeated deliveries are still present."""
    return (
        check_purchase_lines(lines)
        .where(F.col("failed_rule").isNull())
        .select(
            "line_id",
            "member_number",
            F.col("parsed_date").alias("purchase_date"),
            "item_description",
            "loaded_at",
        )
    )


def quarantined_purchase_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines as delivered, with the rule each one failed."""
    return check_purchase_lines(lines).where(F.col("failed_rule").isNotNull()).drop("parsed_date")


def assemble_baskets(valid_lines: DataFrame, keys=BASKET_KEYS) -> DataFrame:
    """One row per basket: items in ascending ``line_id`` order, repeats kept, copies removed.

    Returns ``*keys, items, item_count, distinct_item_count``.
    """
    entries = F.array_sort(F.collect_set(F.struct("line_id", F.col("item_description").alias("item"))))
    return (
        valid_lines.groupBy(*keys)
        .agg(entries.alias("entries"))
        .select(
            *keys,
            F.transform("entries", lambda e: e["item"]).alias("items"),
        )
        .withColumn("item_count", F.size("items"))
        .withColumn("distinct_item_count", F.size(F.array_distinct("items")))
    )


def basket_incidence(valid_lines: DataFrame, keys=BASKET_KEYS, item_col: str = "item_description") -> DataFrame:
    """Long form of the basket x item presence matrix: one row per basket and item it holds."""
    return valid_lines.select(*keys, F.col(item_col).alias("item")).distinct()


def basket_total(valid_lines: DataFrame, keys=BASKET_KEYS) -> DataFrame:
    """One row, ``n_baskets``: the number of distinct baskets, one-item baskets included."""
    return valid_lines.select(*keys).distinct().agg(F.count("*").alias("n_baskets"))


def flatten_baskets(baskets: DataFrame, keys=BASKET_KEYS) -> DataFrame:
    """Every item occurrence with its 1-based position in the basket list."""
    return baskets.select(*keys, F.posexplode("items").alias("pos", "item")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("position"), "item"
    )


def item_totals(baskets: DataFrame, incidence: DataFrame) -> DataFrame:
    """One row: item occurrences (lines), distinct item names and number of baskets."""
    lines = baskets.agg(
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("occurrence_count"),
        F.count("*").alias("basket_count"),
    )
    names = incidence.select("item").distinct().agg(F.count("*").alias("distinct_item_count"))
    return lines.crossJoin(names).select("occurrence_count", "distinct_item_count", "basket_count")


def item_basket_counts(incidence: DataFrame, group_cols=()) -> DataFrame:
    """Baskets holding each item (repeats inside a basket count once)."""
    return incidence.groupBy(*group_cols, "item").agg(F.count("*").alias("basket_count"))


def item_support(incidence: DataFrame, n_baskets: DataFrame) -> DataFrame:
    """``item, basket_count, support`` with support the share of all baskets holding the item."""
    counts = item_basket_counts(incidence)
    return counts.crossJoin(F.broadcast(n_baskets)).select(
        "item",
        "basket_count",
        (F.col("basket_count") / F.col("n_baskets")).alias("support"),
    )


def exact_basket_matches(baskets: DataFrame, probes: DataFrame, probe_rows: int) -> DataFrame:
    """Per probe: baskets equal to its list in order (``sequence_count``) and as a set.

    ``probe_rows`` is the exact number of probes; the probe table is broadcast only within
    the size bound, so the basket side is never shuffled for a small probe list.
    """
    seq_probes = probes.select("probe_id", F.col("items").alias("probe_items"))
    set_probes = probes.select(
        "probe_id", F.array_sort(F.array_distinct("items")).alias("probe_set")
    )
    seq = (
        baskets.select("items")
        .join(sized_for_broadcast(seq_probes, probe_rows), F.col("items") == F.col("probe_items"))
        .groupBy("probe_id")
        .agg(F.count("*").alias("sequence_count"))
    )
    sets = (
        baskets.select(F.array_sort(F.array_distinct("items")).alias("item_set"))
        .join(sized_for_broadcast(set_probes, probe_rows), F.col("item_set") == F.col("probe_set"))
        .groupBy("probe_id")
        .agg(F.count("*").alias("set_count"))
    )
    return (
        probes.select("probe_id")
        .join(seq, "probe_id", "left")
        .join(sets, "probe_id", "left")
        .select(
            "probe_id",
            F.coalesce("sequence_count", F.lit(0)).cast("bigint").alias("sequence_count"),
            F.coalesce("set_count", F.lit(0)).cast("bigint").alias("set_count"),
        )
    )


def side_holder_counts(
    incidence: DataFrame, probes: DataFrame, probe_rows: int, keys=BASKET_KEYS
) -> DataFrame:
    """Per probe rule: baskets holding every antecedent item (a), consequent item (c), both (j).

    The probes are exploded to (probe, item, side flags) and joined to the incidence on
    the item, so only baskets that hold a probed item are touched and no basket is paired
    with every probe.  Returns ``probe_id, antecedent_count, consequent_count, joint_count``
    for probes held by at least one basket.
    """
    sides = probes.select(
        "probe_id",
        F.array_distinct(F.filter("antecedent", lambda x: x.isNotNull())).alias("ant"),
        F.array_distinct(F.filter("consequent", lambda x: x.isNotNull())).alias("con"),
    )
    exploded = sides.select(
        "probe_id",
        F.size("ant").alias("ant_size"),
        F.size("con").alias("con_size"),
        F.explode(F.array_union("ant", "con")).alias("item"),
        "ant",
        "con",
    ).select(
        "probe_id",
        "ant_size",
        "con_size",
        "item",
        F.array_contains("ant", F.col("item")).cast("int").alias("in_ant"),
        F.array_contains("con", F.col("item")).cast("int").alias("in_con"),
    )
    per_basket = (
        incidence.join(sized_for_broadcast(exploded, probe_rows * 8), "item")
        .groupBy(*keys, "probe_id", "ant_size", "con_size")
        .agg(F.sum("in_ant").alias("ant_hits"), F.sum("in_con").alias("con_hits"))
        .select(
            "probe_id",
            (F.col("ant_hits") == F.col("ant_size")).alias("has_ant"),
            (F.col("con_hits") == F.col("con_size")).alias("has_con"),
        )
    )
    return per_basket.groupBy("probe_id").agg(
        F.count_if("has_ant").alias("antecedent_count"),
        F.count_if("has_con").alias("consequent_count"),
        F.count_if(F.col("has_ant") & F.col("has_con")).alias("joint_count"),
    )
