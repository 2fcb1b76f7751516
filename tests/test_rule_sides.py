"""Which itemsets are looked up as sides of rules.  All rows are made up for the test."""

from cartlens.operators import rules


def test_only_sides_of_rules_are_sent_to_every_task(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(rules, "sized_for_broadcast", lambda df, rows: sent.append((df.count(), rows)) or df)
    sets = [(["a"], 1, 3, 4), (["b"], 1, 3, 4), (["c"], 1, 2, 4), (["a", "b"], 2, 2, 4), (["a", "c"], 2, 1, 4)]
    table = spark.createDataFrame(sets, "items array<string>, item_count int, basket_count long, n_baskets long")
    found = {(*r.antecedent, *r.consequent, *r[2:]) for r in rules.rule_counts(table, 5).collect()}
    assert found == {("a", "b", 4, 3, 3, 2), ("b", "a", 4, 3, 3, 2), ("a", "c", 4, 3, 2, 1), ("c", "a", 4, 2, 3, 1)}
    assert sent == [(3, 3)]
