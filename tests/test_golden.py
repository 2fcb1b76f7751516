"""Small hand-built tables with known answers, including the odd cases (repeats, one-item
baskets, dotted names, null ids and prices, zero churn)."""

import datetime
import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartlens.functions.text import round_half_even
from cartlens.operators import baskets as B
from cartlens.operators import customers as C
from cartlens.operators import invoices as V
from cartlens.operators import itemsets as I
from cartlens.operators import rules as R
from cartlens.sources.tables import BASKET_LINES_SCHEMA, INVOICE_LINES_SCHEMA

LOADED = datetime.datetime(2021, 1, 10)

# Made-up baskets for the test: eggs are in 3, bacon in 4 and apple in 2 of the six.
SIX_BASKETS = [
    (1, 1, "01-01-2021", "eggs"),
    (2, 1, "01-01-2021", "bacon"),
    (3, 1, "01-01-2021", "soup"),
    (4, 1, "02-01-2021", "eggs"),
    (5, 1, "02-01-2021", "bacon"),
    (6, 1, "02-01-2021", "apple"),
    (7, 2, "01-01-2021", "bacon"),
    (8, 2, "01-01-2021", "eggs"),
    (9, 3, "01-01-2021", "bacon"),
    (10, 3, "01-01-2021", "bacon"),
    (11, 3, "01-01-2021", "soup"),
    (12, 4, "03-01-2021", "apple"),
    (13, 5, "03-01-2021", "soup"),
    (14, 5, "03-01-2021", "misc. drinks"),
]
# Lines that must not count: a repeated delivery, no member, no item, impossible dates.
BAD_LINES = [
    (14, 5, "03-01-2021", "misc. drinks"),
    (15, None, "03-01-2021", "soup"),
    (16, 5, "03-01-2021", None),
    (17, 5, "31-02-2021", "soup"),
    (18, 5, "3-1-2021", "soup"),
    (19, 5, "2021/01/03", "soup"),
]


@pytest.fixture(scope="module")
def grocery_lines(spark):
    rows = [(a, b, c, d, LOADED) for a, b, c, d in SIX_BASKETS + BAD_LINES]
    return spark.createDataFrame(rows, BASKET_LINES_SCHEMA)


@pytest.fixture(scope="module")
def valid(grocery_lines):
    return B.valid_purchase_lines(grocery_lines)


def test_quarantine_names_each_failed_rule(grocery_lines):
    q = B.quarantined_purchase_lines(grocery_lines).select("line_id", "failed_rule").collect()
    assert dict((r[0], r[1]) for r in q) == {
        15: "member_number_missing",
        16: "item_description_missing",
        17: "purchase_date_invalid",
        18: "purchase_date_invalid",
        19: "purchase_date_invalid",
    }


def test_baskets_keep_line_order_and_repeats(valid):
    baskets = {(r.member_number, r.purchase_date.day): (r.items, r.item_count, r.distinct_item_count)
               for r in B.assemble_baskets(valid).collect()}
    assert len(baskets) == 6
    assert baskets[(3, 1)] == (["bacon", "bacon", "soup"], 3, 2)
    assert baskets[(2, 1)] == (["bacon", "eggs"], 2, 2)
    assert baskets[(5, 3)] == (["soup", "misc. drinks"], 2, 2)


def test_item_totals(valid):
    baskets = B.assemble_baskets(valid)
    row = B.item_totals(baskets, B.basket_incidence(valid)).first()
    assert (row.occurrence_count, row.distinct_item_count, row.basket_count) == (14, 5, 6)


def test_exact_matches_by_sequence_and_set(spark, valid):
    probes = spark.createDataFrame([(1, ["bacon", "eggs"]), (2, ["eggs", "bacon"]), (3, ["caviar"])], "probe_id long, items array<string>")
    got = {r.probe_id: (r.sequence_count, r.set_count) for r in B.exact_basket_matches(B.assemble_baskets(valid), probes, 3).collect()}
    assert got == {1: (1, 1), 2: (0, 1), 3: (0, 0)}


EXPECTED_RULES = {
    ("eggs", "bacon"): (Fraction(1, 2), 1, Fraction(3, 2), Fraction(1, 6), math.inf, Fraction(2, 3)),
    ("bacon", "eggs"): (Fraction(1, 2), Fraction(3, 4), Fraction(3, 2), Fraction(1, 6), 2, 1),
    ("apple", "eggs"): (Fraction(1, 6), Fraction(1, 2), 1, 0, 1, 0),
    ("apple", "bacon"): (Fraction(1, 6), Fraction(1, 2), Fraction(3, 4), Fraction(-1, 18), Fraction(2, 3), Fraction(-1, 3)),
    ("apple", "soup"): (0, 0, 0, Fraction(-1, 6), Fraction(1, 2), -1),
}


def test_named_rule_measures(spark, valid):
    probes = spark.createDataFrame(
        [(i, [a], [c]) for i, (a, c) in enumerate(EXPECTED_RULES)], "probe_id long, antecedent array<string>, consequent array<string>"
    )
    inc = B.basket_incidence(valid)
    counts = B.side_holder_counts(inc, probes, 5)
    joined = probes.join(counts, "probe_id", "left").crossJoin(B.basket_total(valid)).fillna(0)
    measured = {tuple(r.antecedent + r.consequent): r for r in R.with_measures(joined).collect()}
    for key, (s, conf, lift, lev, conv, zhang) in EXPECTED_RULES.items():
        r = measured[key]
        assert math.isclose(r.support, s, abs_tol=1e-12)
        assert math.isclose(r.confidence, conf, abs_tol=1e-12)
        assert math.isclose(r.lift, lift, abs_tol=1e-12)
        assert math.isclose(r.leverage, lev, abs_tol=1e-12)
        assert r.conviction == conv or math.isclose(r.conviction, conv, abs_tol=1e-12)
        assert math.isclose(r.zhangs_metric, zhang, abs_tol=1e-12)


def test_itemsets_on_the_threshold_are_kept(valid):
    sets = I.frequent_itemsets(B.basket_incidence(valid), B.BASKET_KEYS, 0.5, 3)
    assert sorted(tuple(r.items) for r in sets.collect()) == [("bacon",), ("bacon", "eggs"), ("eggs",), ("soup",)]


def test_three_item_sets_and_rules(valid):
    miner = I.ItemsetMiner(B.basket_incidence(valid), B.BASKET_KEYS, 0.1).run(3)
    sets = miner.itemsets().collect()
    sizes = sorted(len(r.items) for r in sets)
    assert sizes.count(1) == 5 and sizes.count(2) == 6 and sizes.count(3) == 2
    rules = R.rules_table(R.rule_counts(miner.itemsets(), miner.itemset_rows)).collect()
    assert len(rules) == 24
    assert sum(1 for r in rules if len(r.consequent) == 2) == 6
    for r in rules:
        assert -1 - 1e-12 <= r.zhangs_metric <= 1 + 1e-12
        assert r.antecedent == sorted(r.antecedent) and r.consequent == sorted(r.consequent)


def test_unbounded_miner_matches_brute_force(spark):
    # Made-up baskets with a long shared core so that itemsets grow past three items.
    rows, line = [], 0
    baskets = [list("abcdef"), list("abcde"), list("abcd"), list("abcdx"), list("xyz"), list("ab"), list("a")]
    for b, items in enumerate(baskets):
        for item in items:
            line += 1
            rows.append((line, b, "01-01-2021", item, LOADED))
    lines = spark.createDataFrame(rows, BASKET_LINES_SCHEMA)
    inc = B.basket_incidence(B.valid_purchase_lines(lines))
    got = {tuple(r.items): r.basket_count for r in I.frequent_itemsets(inc, B.BASKET_KEYS, 0.4).collect()}
    expected = {}
    universe = sorted(set(itertools.chain.from_iterable(baskets)))
    for k in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, k):
            n = sum(1 for b in baskets if set(combo) <= set(b))
            if n * 10 >= 4 * len(baskets):
                expected[combo] = n
    assert got == expected
    assert max(len(k) for k in got) == 4


def test_rounding_halves_to_even_on_the_double(spark):
    row = spark.createDataFrame([(0.0625, 0.5015)], "a double, b double").select(
        round_half_even(F.col("a"), 3).alias("a"), round_half_even(F.col("b"), 3).alias("b")
    ).first()
    assert (row.a, row.b) == (0.062, 0.501)


# Made-up invoice lines for the test, with a guest line, a cancellation, a zero price,
# a zero quantity, a null price and an accounting adjustment.
INVOICES = [
    ("1", "10001", "A", 2, "2021-01-01 18:00:00", "10", 1, "United Kingdom"),
    ("1", "10002", "B", 1, "2021-01-01 18:00:00", "5", 1, "United Kingdom"),
    ("2", "10001", "A", 3, "2021-01-03 09:00:00", "25", 1, "United Kingdom"),
    ("3", "10003", "C", 4, "2021-01-03 10:00:00", "5", 2, "United Kingdom"),
    ("3", "10001", "A", 2, "2021-01-03 10:00:00", "10", 2, "United Kingdom"),
    ("4", "10004", "D", 1, "2021-01-05 11:00:00", "20", 3, "United Kingdom"),
    ("5", "10005", "E", 5, "2021-01-05 12:00:00", "2", 4, "United Kingdom"),
    ("6", "10006", "F", 10, "2021-01-05 13:00:00", "3", 5, "France"),
    ("6", "10007", "G", 2, "2021-01-05 13:00:00", None, 5, "France"),
    ("7", "10001", "A", 1, "2021-01-01 08:00:00", "7", None, "United Kingdom"),
    ("C8", "10001", "A", -1, "2021-01-04 09:00:00", "10", 1, "United Kingdom"),
    ("9", "10002", "B", 1, "2021-01-04 10:00:00", "0", 2, "United Kingdom"),
    ("10", "10003", "C", 0, "2021-01-04 11:00:00", "4", 3, "United Kingdom"),
    ("A11", "DISC", None, 1, "2021-01-04 12:00:00", "-9", None, "United Kingdom"),
]


@pytest.fixture(scope="module")
def invoice_lines(spark):
    from decimal import Decimal

    rows = [
        (a, b, c, d, datetime.datetime.fromisoformat(e), None if f is None else Decimal(f), g, h, datetime.datetime(2021, 1, 6))
        for a, b, c, d, e, f, g, h in INVOICES
    ]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def test_cleaning_keeps_null_prices(invoice_lines):
    cleaned = V.clean_lines(invoice_lines)
    assert cleaned.count() == 10
    assert cleaned.where(F.col("unit_price").isNull()).count() == 1


def test_customer_value_table(invoice_lines):
    uk = V.clean_lines(invoice_lines).where(F.col("country") == "United Kingdom")
    rates = C.population_rates(C.customer_summary(uk)).first()
    assert (rates.customer_count, rates.purchase_frequency, rates.repeat_rate, rates.churn_rate) == (4, 1.75, 0.5, 0.5)
    got = {r.customer_id: r for r in C.lifetime_value(C.customer_summary(uk)).collect()}
    expected = {1: (1, 3, 6, 100, 583.3333), 2: (0, 2, 6, 40, 140), 3: (0, 1, 1, 20, 70), 4: (0, 1, 5, 10, 17.5)}
    for cid, (days, tx, units, spent, cltv) in expected.items():
        r = got[cid]
        assert (r.num_days, r.num_transactions, r.num_units, r.spent_money) == (days, tx, units, spent)
        assert math.isclose(r.cust_lifetime_value, cltv, rel_tol=1e-6)


def test_zero_churn_gives_null_value(invoice_lines):
    uk = V.clean_lines(invoice_lines).where(F.col("customer_id").isin(1, 2))
    values = [r.cust_lifetime_value for r in C.lifetime_value(C.customer_summary(uk)).collect()]
    assert values == [None, None]


def test_recency_and_return_rates(invoice_lines):
    rec = {r.customer_id: r.recency_days for r in C.recency(V.clean_lines(invoice_lines)).collect()}
    assert rec[1] == 2 and rec[5] == 0
    ret = {r.customer_id: r for r in C.return_rates(invoice_lines).collect()}
    assert (ret[1].bought_units, ret[1].returned_units, ret[1].cancelled_invoices) == (6, 1, 1)
    assert math.isclose(ret[1].return_rate, 1 / 6)
