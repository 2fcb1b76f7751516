"""Suggestions equal a plain count, and their tasks follow the lines.  All rows are made up for the test."""

import random

from cartlens.operators import recommend


def test_suggestions_are_the_best_and_tasks_follow_the_lines(spark, monkeypatch):
    pick = random.Random(1)
    held = {b: set(pick.sample("abcdefgh", pick.randrange(1, 6))) for b in range(60)}
    known = [(pick.sample("abcdefgh", 3), pick.randrange(1, 3), float(pick.randrange(1, 6))) for _ in range(80)]
    known = [(sorted(items[:k]), sorted(items[k:]), lift) for items, k, lift in known]
    lines = [(b, item) for b, items in held.items() for item in sorted(items) for _ in range(2)]
    monkeypatch.setattr(recommend, "HELD_A_TASK", 10)
    shuffled = []
    matched = recommend.fired_rules
    monkeypatch.setattr(recommend, "fired_rules", lambda *a: shuffled.append(matched(*a)) or shuffled[-1])
    table = spark.createDataFrame(known, "antecedent array<string>, consequent array<string>, lift double")
    found = recommend.recommend_for_baskets(spark.createDataFrame(lines, "basket int, item string"), table, ["basket"], 2).collect()

    expected = set()
    for b, items in held.items():
        best = {}
        for antecedent, consequent, lift in known:
            for item in consequent if items.issuperset(antecedent) else ():
                if item not in items:
                    best[item] = max(lift, best.get(item, 0))
        top = sorted((-lift, item) for item, lift in best.items())[:2]
        expected |= {(b, rank, item, -order) for rank, (order, item) in enumerate(top, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert shuffled[0].rdd.getNumPartitions() > len(lines) // 10


def test_hidden_items_are_found_from_the_best_of_each_list(spark, monkeypatch):
    """Hits equal a plain count, with equal strengths and repeated lines, and an item meets its rules as one list."""
    pick = random.Random(2)
    items = "abcdefghij"
    held = {b: set(pick.sample(items, pick.randrange(2, 6))) for b in range(80)}
    known = {(x, y): pick.randrange(1, 5) for x in items[:8] for y in items if x != y and pick.random() < 0.8}
    matched, fired = recommend.fired_rules, []
    monkeypatch.setattr(recommend, "fired_rules", lambda *a: fired.append(matched(*a)) or fired[-1])
    lines = spark.createDataFrame([(b, item) for b, own in held.items() for item in sorted(own) * 2], "basket int, item string")
    table = spark.createDataFrame([([x], [y], strength) for (x, y), strength in known.items()], "antecedent array<string>, consequent array<string>, strength int")
    found = {r.basket: r.hits for r in recommend.hits_of_hidden_items(lines, table, ["basket"], 2).collect()}

    for b, own in held.items():
        hits = 0
        for hidden in own:
            best = {}
            for (x, y), strength in known.items():
                if x in own - {hidden} and y not in own - {hidden}:
                    best[y] = max(strength, best.get(y, 0))
            hits += hidden in sorted(best, key=lambda y: (-best[y], y))[:2]
        assert found.get(b, 0) == hits
    assert fired[0].count() == sum(len(own & {x for x, _ in known}) for own in held.values())
