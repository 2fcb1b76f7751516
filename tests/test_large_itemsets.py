from cartlens.operators.rules import rule_counts


def test_itemsets_larger_than_one_mask_are_split(spark):
    items = [f"item {i:02d}" for i in range(18)]
    rows = [(items, 18, 3, 10), (items[:1], 1, 5, 10), (items[1:], 17, 4, 10)]
    itemsets = spark.createDataFrame(rows, "items array<string>, item_count int, basket_count long, n_baskets long")
    found = rule_counts(itemsets, 3).where("size(antecedent) = 1 or size(consequent) = 1").collect()
    assert {(len(r.antecedent), r.antecedent_count, r.consequent_count, r.joint_count) for r in found} == {(1, 5, 4, 3), (17, 4, 5, 3)}
