"""Mining guided by a sample must find exactly what mining all baskets finds."""

import itertools
import random
from collections import Counter

import pytest

from cartlens.operators.sampled_itemsets import SampleGuidedMiner


def counted(baskets, share, max_len):
    """Every set of every basket, counted one by one."""
    counts = Counter()
    for items in baskets:
        for k in range(1, min(len(items), max_len or len(items)) + 1):
            counts.update(itertools.combinations(sorted(items), k))
    return {s: n for s, n in counts.items() if n >= share * len(baskets)}


@pytest.fixture(scope="module")
def baskets():
    pick = random.Random(3)
    out = [set(pick.choices("abcdefgh", weights=(9, 6, 4, 3, 3, 2, 2, 1), k=pick.randrange(1, 6))) for _ in range(400)]
    return out + [set("wxyz")] * 30


@pytest.mark.parametrize("sample_baskets", [1, 40, 10**6])
@pytest.mark.parametrize("max_len", [1, 3, None])
def test_any_sample_leads_to_all_frequent_sets(spark, baskets, sample_baskets, max_len):
    rows = [(n, item) for n, items in enumerate(baskets) for item in items] + [(0, None), (1, min(baskets[1]))]
    miner = SampleGuidedMiner(spark.createDataFrame(rows, "basket int, item string"), ["basket"], 0.05, sample_baskets)
    found = miner.run(max_len).itemsets().collect()
    assert {tuple(r["items"]): r.basket_count for r in found} == counted(baskets, 0.05, max_len)
    assert len(found) == miner.itemset_rows
    if sample_baskets > len(baskets) and max_len != 1:
        assert miner.passes == 1


def test_no_baskets_have_no_sets(spark):
    empty = spark.createDataFrame([], "basket int, item string")
    assert SampleGuidedMiner(empty, ["basket"], 0.05).run(3).itemsets().count() == 0
