"""DataFrame -> DataFrame operators: baskets, itemsets, rules, rankings, customers."""
