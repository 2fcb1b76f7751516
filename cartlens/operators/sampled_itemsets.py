"""Frequent itemsets in one pass over the baskets, guided by a sample.

Mining level by level reads all baskets once per level.  Here a sample of bounded size is mined
first, at a threshold low enough that few frequent sets are missed.  One pass over all baskets
then counts, for every size at once, the sets that the sample suggests and their border: sets
that the sample calls infrequent although all their prefixes are frequent there.

The counts of that pass are exact, so a set's support has no sampling error.  A miss shows as a
frequent set on the border; its extensions are then counted in another pass, until no miss is
left.  The sample therefore decides how many passes it takes, never what is found.
"""

from __future__ import annotations

from math import sqrt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.itemsets import ItemsetMiner
from cartlens.session import materialize, sized_for_broadcast

SAMPLE_BASKETS = 50_000
# The sample's threshold lies this many standard errors below the wanted one.
MARGIN = 3
_SHARES = 1 << 30


class SampleGuidedMiner(ItemsetMiner):
    """Finds what ``ItemsetMiner`` finds, without groups; ``passes`` tells how often all baskets were read."""

    def __init__(self, incidence: DataFrame, basket_cols, min_support, sample_baskets: int = SAMPLE_BASKETS, item_col: str = "item"):
        super().__init__(incidence, basket_cols, min_support, item_col=item_col)
        self.sample_baskets = sample_baskets
        self.passes = 0

    def _suggested(self, max_len: int | None) -> DataFrame:
        """Sets of two or more items that are frequent in the sample, as ``items``."""
        share = min(1.0, self.sample_baskets / max(self.n_baskets(), 1))
        place = F.pmod(F.xxhash64(*self.basket_cols), F.lit(_SHARES))
        some = self.incidence.where(place < int(share * _SHARES))
        support = self.min_support
        if share < 1:
            # One basket is no evidence: below two, every set of every sampled basket would count.
            lower = float(support) - MARGIN * sqrt(float(support) / self.sample_baskets)
            support = min(max(lower, 2 / self.sample_baskets), 1.0)
        found = ItemsetMiner(some, self.basket_cols, support).run(max_len)
        return found.itemsets().where("item_count >= 2").select("items")

    def _counted(self, baskets: DataFrame, known: DataFrame, known_rows: int, longest: int) -> DataFrame:
        """Frequent sets of 2 to ``longest`` items whose prefixes of two or more items are all ``known``."""
        sets = baskets.select(F.posexplode("rest").alias("at", "i1"), F.col("rest").alias("all")).select(
            "i1", F.slice("all", F.col("at") + 2, F.size("all")).alias("rest")
        )
        sets = self._extended(sets, 2)
        for k in range(3, longest + 1):
            # Every set stays to be counted, with null for a next item; a known one is extended too.
            held = [f"i{x}" for x in range(1, k)]
            size = known.where(F.size("items") == k - 1)
            size = size.select(*(F.col("items")[x].alias(f"i{x + 1}") for x in range(k - 1)), F.lit(True).alias("known"))
            more = F.concat(F.array(F.lit(None).cast("string")), F.when(F.col("known"), F.col("rest")).otherwise(F.array()))
            sets = sets.join(sized_for_broadcast(size, known_rows), held, "left").select(
                *held, "rest", F.posexplode(more).alias("at", f"i{k}")
            )
            sets = sets.select(*held, f"i{k}", F.slice("rest", F.col("at") + 1, F.size("rest")).alias("rest"))
        items = [f"i{x}" for x in range(1, longest + 1)]
        counts = sets.groupBy(*items).agg(F.count("*").alias("basket_count"))
        return self._frequent(counts.select(F.array_compact(F.array(*items)).alias("items"), "basket_count"))

    def run(self, max_len: int | None = None) -> "SampleGuidedMiner":
        if max_len is not None and max_len < 1:
            raise ValueError("max_len must be at least 1")
        self.incidence = self.incidence.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._keep_level(1, self._level_one())
            if max_len == 1 or not self.level_rows[1]:
                return self
            known = materialize(self._suggested(max_len))
            baskets = materialize(self._frequent_baskets())
        finally:
            self.incidence.unpersist()
        while True:
            rows, deepest = known.agg(F.count("*"), F.coalesce(F.max(F.size("items")), F.lit(1))).first()
            longest = deepest + 1 if max_len is None else min(deepest + 1, max_len)
            found = materialize(self._counted(baskets, known, rows, longest))
            self.passes += 1
            missed = found.join(known, "items", "left_anti").select("items")
            if max_len is not None:
                missed = missed.where(F.size("items") < max_len)
            missed = materialize(missed)
            if missed.isEmpty():
                break
            known = materialize(known.union(missed))
        for k in range(2, longest + 1):
            items = [F.col("items")[i].alias(f"i{i + 1}") for i in range(k)]
            self._keep_level(k, found.where(F.size("items") == k).select(*items, "basket_count", "n_baskets"))
        return self
