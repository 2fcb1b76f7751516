"""Brand rules, significance, the recommendation backtest and complements, against plain counting on made-up baskets."""

import datetime
import itertools
import random
from fractions import Fraction

import pytest

from cartlens.operators.itemsets import frequent_itemsets
from cartlens.plans import grocery
from cartlens.sources.tables import BASKET_LINES_SCHEMA

BRANDS = {"a": "Ada", "b": "Ada", "c": "Bob", "d": "Cy", "e": None}


def write(spark, folder, baskets):
    lines = [
        (i, member, day.strftime("%d-%m-%Y"), item, datetime.datetime(2024, 6, 1))
        for i, (member, day, item) in enumerate((m, d, x) for (m, d), items in baskets.items() for x in items)
    ]
    spark.createDataFrame(lines + lines[:5], BASKET_LINES_SCHEMA).write.parquet(f"{folder}/basket_lines.parquet")
    spark.createDataFrame(list(BRANDS.items()), "item_name string, brand string").write.parquet(f"{folder}/item_brands.parquet")


@pytest.fixture(scope="module")
def baskets():
    pick = random.Random(6)
    out = {}
    for member in range(150):
        for month in (1, 2, 3):
            items = pick.choices("abcdefgh", weights=(9, 4, 4, 3, 3, 2, 2, 1), k=pick.randrange(1, 6))
            out[member, datetime.date(2024, month, 1 + member % 28)] = items + (["b"] if "c" in items and pick.random() < 0.7 else [])
    return out


@pytest.fixture(scope="module")
def tables(spark, baskets, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("baskets"))
    write(spark, folder, baskets)
    return folder


def counted_rules(sets, longest):
    """(antecedent, consequent): (n, a, c, j) for rules over frequent sets that pass the cross-selling limits."""
    n = len(sets)
    held = lambda items: sum(set(items) <= s for s in sets)
    items = sorted(set().union(*sets))
    out = {}
    for k in range(2, longest + 1):
        for whole in itertools.combinations(items, k):
            j = held(whole)
            for size in range(1, k) if 2000 * j >= 3 * n else ():
                for left in itertools.combinations(whole, size):
                    right = tuple(x for x in whole if x not in left)
                    a, c = held(left), held(right)
                    zhang = Fraction(j * n - a * c, max(j * (n - a), a * (c - j)) or 1)
                    if j * n >= a * c and 500 * a > n and 500 * c > n and zhang > Fraction(1, 5):
                        out[left, right] = (n, a, c, j)
    return out


def test_brand_rules(spark, baskets, tables):
    expected = counted_rules([{BRANDS.get(x) for x in items} - {None} for items in baskets.values()], 3)
    found = {(tuple(r.antecedent), tuple(r.consequent)): r for r in grocery.item_pair_lift_by_brand(spark, tables).collect()}
    assert set(found) == set(expected) and expected
    for key, (n, a, c, j) in expected.items():
        assert found[key].support == pytest.approx(j / n) and found[key].lift == pytest.approx(j * n / (a * c))


def test_significant_pairs(spark, baskets, tables):
    sets = [set(items) for items in baskets.values()]
    n = len(sets)
    found = {(r.item_a, r.item_b): r for r in grocery.significant_associations(spark, tables).collect()}
    for x, y in itertools.combinations("abcdefgh", 2):
        a, c, j = (sum(items <= s for s in sets) for items in ({x}, {y}, {x, y}))
        row = found.pop((x, y))
        cells = [(j, a * c), (a - j, a * (n - c)), (c - j, (n - a) * c), (n - a - c + j, (n - a) * (n - c))]
        chi = sum((seen - due / n) ** 2 / (due / n) for seen, due in cells)
        assert (row.joint_count, row.expected_count, row.chi_square) == (j, pytest.approx(a * c / n), pytest.approx(chi))
        assert row.significant == (j * n > a * c and chi > 3.841)
    assert not found


def test_an_item_in_every_basket_is_never_significant(spark, tmp_path):
    write(spark, tmp_path, {(m, datetime.date(2024, 1, 1)): ["a", "b"] if m % 2 else ["a"] for m in range(10)})
    row = grocery.significant_associations(spark, str(tmp_path)).first()
    assert (row.joint_count, row.chi_square, row.significant) == (5, None, False)


def test_backtest_hides_each_item(spark, baskets, tables):
    history = [set(items) for (_, day), items in baskets.items() if day.month < 3]
    rules = {(x, y): Fraction(j, a * c) for ((x,), (y,)), (n, a, c, j) in counted_rules(history, 2).items()}
    popular = sorted("abcdefgh", key=lambda x: (-sum(x in s for s in history), x))
    hidden, hits = 0, {"cross_sell": 0, "popular": 0}
    for (_, day), items in baskets.items():
        for item in set(items) if day.month == 3 and len(set(items)) > 1 else ():
            rest, lifts = set(items) - {item}, {}
            for (x, y), lift in rules.items():
                if x in rest and y not in rest:
                    lifts[y] = max(lift, lifts.get(y, 0))
            hidden += 1
            hits["cross_sell"] += item in sorted(lifts, key=lambda y: (-lifts[y], y))[:3]
            hits["popular"] += item in [y for y in popular if y not in rest][:3]
    found = {r.method: (r.hidden_items, r.hits, r.hit_rate) for r in grocery.recommendation_backtest(spark, tables).collect()}
    assert found == {m: (hidden, n, pytest.approx(n / hidden)) for m, n in hits.items()}
    assert 0 < hits["cross_sell"] < hidden


def test_backtest_tasks_follow_the_lines(spark, baskets, tables, monkeypatch):
    seen, count = [], grocery.cross_sell_counts
    monkeypatch.setattr(grocery, "HELD_A_TASK", 50, raising=False)
    monkeypatch.setattr(grocery, "cross_sell_counts", lambda history: seen.append(history) or count(history))
    grocery.recommendation_backtest(spark, tables)
    assert seen[0].incidence.rdd.getNumPartitions() > sum(map(len, baskets.values())) // 50


@pytest.mark.parametrize("rows", [{}, {(1, datetime.date(2024, 1, 1)): ["a"]}])
def test_backtest_without_test_baskets(spark, tmp_path, rows):
    write(spark, tmp_path, rows)
    found = {tuple(r) for r in grocery.recommendation_backtest(spark, str(tmp_path)).collect()}
    assert found == {("cross_sell", 0, 0, None), ("popular", 0, 0, None)}


def test_itemsets_of_any_size(spark, baskets):
    rows = [(i, x) for i, items in enumerate(baskets.values()) for x in set(items)]
    found = frequent_itemsets(spark.createDataFrame(rows, "basket int, item string"), ["basket"], 0.002).collect()
    sets = [set(items) for items in baskets.values()]
    counts = {c: sum(set(c) <= s for s in sets) for k in range(1, 8) for c in itertools.combinations("abcdefgh", k)}
    assert {tuple(r["items"]): r.basket_count for r in found} == {c: n for c, n in counts.items() if 500 * n >= len(sets)}
    assert max(r.item_count for r in found) >= 5
