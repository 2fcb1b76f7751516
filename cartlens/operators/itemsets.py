"""Frequent itemset mining, level by level (Apriori), as Spark aggregations.

Input is a basket x item incidence table (one row per basket and distinct item).  The
result lists every set of distinct items held by at least ``min_support x N`` baskets,
compared exactly, with its basket count.  An optional ``group_cols`` mines independent
problems side by side (per country, per month): N, supports and thresholds are then per
group.

How it runs
-----------
1. N per group, and item counts with map-side partial aggregation.  Frequent single items
   (L1) are materialized; their exact row count decides whether they are broadcast.
2. Each basket is reduced to its frequent items, as a sorted array (one shuffle on the
   basket key).  Large baskets are never truncated.
3. Level k extends what level k-1 matched: each frequent (k-1)-set in a basket, kept with the
   basket's later items, takes one more of them.  The extended sets are counted with partial
   aggregation, so only counts are shuffled, never the baskets again.  A broadcast semi-join
   with the new level then prunes the matches.  Levels stop at ``max_len`` or when one is empty.
4. Each level is checkpointed to the session's checkpoint folder, so a lost executor
   resumes from the last level instead of the raw feed.

Work per basket is the number of ascending lists of its frequent items whose prefixes are
all frequent, which is what Apriori must count; the supports are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.metrics import count_at_least
from cartlens.session import materialize, sized_for_broadcast

ITEMSET_COLUMNS = ("items", "item_count", "basket_count", "n_baskets", "support")


def _item_cols(k: int) -> list[str]:
    return [f"i{x}" for x in range(1, k + 1)]


def basket_counts(incidence: DataFrame, basket_cols, group_cols=()) -> DataFrame:
    """``group_cols..., n_baskets``: distinct baskets per group."""
    return incidence.select(*basket_cols).distinct().groupBy(*group_cols).agg(F.count("*").alias("n_baskets"))


class ItemsetMiner:
    """Level-wise miner over one incidence table; keeps each level for rule generation."""

    def __init__(
        self, incidence: DataFrame, basket_cols, min_support, group_cols=(), item_col: str = "item", n_baskets: int | None = None
    ):
        """``n_baskets`` counts baskets that the incidence lacks too, such as those without any listed item."""
        self.group_cols = list(group_cols)
        self.basket_cols = list(basket_cols)
        for g in self.group_cols:
            if g not in self.basket_cols:
                self.basket_cols.insert(0, g)
        self.min_support = min_support
        self.incidence = (
            incidence.select(*self.basket_cols, F.col(item_col).alias("item"))
            .where(F.col("item").isNotNull())
            .distinct()
        )
        self.levels: dict[int, DataFrame] = {}
        self.level_rows: dict[int, int] = {}
        self._n = n_baskets
        self._n_rows = 0
        self._matches = None

    # -- level 1 -----------------------------------------------------------------------
    def n_baskets(self):
        """Baskets per group (a small table), or the single basket count without groups."""
        if self._n is None:
            counts = basket_counts(self.incidence, self.basket_cols, self.group_cols)
            if self.group_cols:
                self._n = materialize(counts)
                self._n_rows = self._n.count()
            else:
                # One number: counted once and used as a constant by every level.
                self._n = int(counts.first()["n_baskets"])
                self._n_rows = 1
        return self._n

    def _with_n(self, df: DataFrame) -> DataFrame:
        n = self.n_baskets()
        if self.group_cols:
            return df.join(sized_for_broadcast(n, self._n_rows), self.group_cols)
        return df.withColumn("n_baskets", F.lit(n).cast("bigint"))

    def _frequent(self, counts: DataFrame) -> DataFrame:
        return self._with_n(counts).where(
            count_at_least(F.col("basket_count"), F.col("n_baskets"), self.min_support)
        )

    def _level_one(self) -> DataFrame:
        counts = self.incidence.groupBy(*self.group_cols, F.col("item").alias("i1")).agg(
            F.count("*").alias("basket_count")
        )
        return self._frequent(counts)

    # -- level k >= 2 ------------------------------------------------------------------
    def _frequent_baskets(self) -> DataFrame:
        """Baskets of two or more frequent items, sorted, as ``rest``."""
        g = self.group_cols
        l1 = self.levels[1].select(*g, F.col("i1").alias("item"))
        baskets = (
            self.incidence.join(sized_for_broadcast(l1, self.level_rows[1]), [*g, "item"], "left_semi")
            .groupBy(*self.basket_cols)
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .where(F.size("items") >= 2)
        )
        return baskets.select(*g, F.col("items").alias("rest"))

    def _extended(self, matches: DataFrame, k: int) -> DataFrame:
        """``matches`` of k-1 items, each with one more item of its ``rest``."""
        held = [*self.group_cols, *_item_cols(k - 1)]
        return matches.select(*held, "rest", F.posexplode("rest").alias("at", f"i{k}")).select(
            *held, f"i{k}", F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
        )

    def _frequent_only(self, matches: DataFrame, k: int, first: int = 1) -> DataFrame:
        """Matches whose k items from ``i<first>`` on are a frequent set."""
        known = self.levels[k].select(*self.group_cols, *(F.col(f"i{x}").alias(f"i{x + first - 1}") for x in range(1, k + 1)))
        return matches.join(sized_for_broadcast(known, self.level_rows[k]), known.columns, "left_semi")

    def _level(self, k: int, last: bool) -> DataFrame:
        """Count the sets of k items, from the matches of level k-1."""
        if k == 2:
            self._matches = self._frequent_baskets()
        else:
            self._matches = self._frequent_only(self._matches, k - 1).where(F.size("rest") > 0)
        if not last:
            self._matches = materialize(self._matches)
        if k == 2:
            self._matches = self._extended(self._matches, 1)
        self._matches = self._extended(self._matches, k)
        if k >= 3:
            # The set without its first item must be frequent as well: a cheap extra prune.
            self._matches = self._frequent_only(self._matches, k - 1, first=2)
        return self._frequent(self._matches.groupBy(*self.group_cols, *_item_cols(k)).agg(F.count("*").alias("basket_count")))

    def run(self, max_len: int | None = None) -> "ItemsetMiner":
        if max_len is not None and max_len < 1:
            raise ValueError("max_len must be at least 1")
        # The incidence feeds N, level 1 and the reduced baskets; keep it for those passes.
        # Losing the cached blocks only means recomputing them from the feed.
        self.incidence = self.incidence.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._keep_level(1, self._level_one())
            k = 2
            while (max_len is None or k <= max_len) and self.level_rows[k - 1] > 0:
                self._keep_level(k, self._level(k, last=k == max_len))
                k += 1
        finally:
            self.incidence.unpersist()
        return self

    def _keep_level(self, k: int, level: DataFrame) -> None:
        self.levels[k] = materialize(level)
        self.level_rows[k] = self.levels[k].count()

    @property
    def itemset_rows(self) -> int:
        """Exact number of frequent itemsets found (all levels)."""
        return sum(self.level_rows.values())

    def itemsets(self) -> DataFrame:
        """``group_cols..., items, item_count, basket_count, n_baskets, support``."""
        parts = []
        for k, level in sorted(self.levels.items()):
            parts.append(
                level.select(
                    *self.group_cols,
                    F.array(*_item_cols(k)).alias("items"),
                    F.lit(k).alias("item_count"),
                    "basket_count",
                    "n_baskets",
                )
            )
        out = reduce(DataFrame.unionByName, parts)
        return out.withColumn("support", F.col("basket_count") / F.col("n_baskets"))


def frequent_itemsets(
    incidence: DataFrame,
    basket_cols,
    min_support,
    max_len: int | None = None,
    group_cols=(),
    item_col: str = "item",
) -> DataFrame:
    """All frequent itemsets of 1 to ``max_len`` items (no limit when ``None``)."""
    return ItemsetMiner(incidence, basket_cols, min_support, group_cols, item_col).run(max_len).itemsets()


def itemset_search_space(n_items: DataFrame, sizes=(0, 1, 2, 3, 4)) -> DataFrame:
    """Possible itemsets ``C(n, k)`` for each size ``k``, exact as decimal(38,0).

    ``n_items`` is a one-row DataFrame with ``item_count``.  The coefficient is built as a
    running product ``prod_{i=1..k} (n - k + i) / i``, each step exact in integers.
    """
    spark = n_items.sparkSession
    k = spark.createDataFrame([(int(s),) for s in sizes], "set_size int")
    def step(acc, i):
        return (acc * (F.col("item_count") - F.col("set_size") + i).cast("decimal(38,0)") / i.cast("decimal(38,0)")).cast(
            "decimal(38,0)"
        )
    coeff = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.col("set_size"), F.lit(1))),
        F.lit(1).cast("decimal(38,0)"),
        lambda acc, i: F.when(F.col("set_size") == 0, acc).otherwise(step(acc, i)),
    )
    return (
        k.crossJoin(n_items.select(F.col("item_count").cast("bigint").alias("item_count")))
        .select(
            "set_size",
            "item_count",
            F.when(F.col("set_size") > F.col("item_count"), F.lit(0).cast("decimal(38,0)"))
            .otherwise(coeff)
            .alias("possible_itemsets"),
        )
    )
