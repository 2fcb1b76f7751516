"""Streams: late and mistyped dates, stops, and results after every load.  All rows are made up for the test."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlens.operators import rules
from cartlens.plans import grocery as plans
from cartlens.sources.tables import BASKET_LINES_SCHEMA, INVOICE_LINES_SCHEMA
from cartlens.streaming import grocery, invoices
from cartlens.streaming.common import run_until_idle

LINES = [
    [(1, 1, "01-01-2099", "tea", "2024-01-02")],
    [(2, 1, "02-01-2024", "tea", "2024-01-03"), (3, 2, "02-01-2024", "jam", "2024-01-03")],
    [(4, 2, "02-01-2024", "tea", "2024-03-02"), (4, 2, "02-01-2024", "tea", "2024-03-02")],
]


def test_a_future_date_closes_no_other_basket(spark, tmp_path):
    for i, lines in enumerate(LINES):
        rows = [(*line[:4], datetime.datetime.fromisoformat(line[4])) for line in lines]
        spark.createDataFrame(rows, BASKET_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    feed = f"{tmp_path}/feed"
    run_until_idle(grocery.start_item_support(spark, feed, f"{tmp_path}/items", 1))
    found = {r["item"]: r["basket_count"] for r in grocery.read_item_support(spark, f"{tmp_path}/items").collect()}
    assert found == {"tea": 3, "jam": 1}
    run_until_idle(grocery.start_basket_assembly(spark, feed, f"{tmp_path}/baskets", 1))
    found = sorted((r["member_number"], str(r["purchase_date"]), r["items"]) for r in grocery.read_baskets(spark, f"{tmp_path}/baskets").collect())
    assert found == [(1, "2024-01-02", ["tea"]), (1, "2099-01-01", ["tea"]), (2, "2024-01-02", ["jam", "tea"])]


def test_days_close_by_arrival(spark, tmp_path):
    """Days without prices, a future invoice date, a late line, a stop and the end of the feed."""
    at = datetime.datetime.fromisoformat
    line = lambda day, received, price, quantity=2: ("500", "1", "BAG", quantity, at(f"{day} 10:00"), price and Decimal(price), 1, "Norway", at(received))
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    loads = [
        [line("2025-01-01", "2025-01-01 12:00", None), line("2099-01-01", "2025-01-01 13:00", "1")],
        [line("2025-01-02", "2025-01-05 00:00", "1.5"), line("2025-01-02", "2025-01-06 00:00", "1.5"), line("2025-01-01", "2025-01-06 00:00", "9")],
        [line("2025-01-02", "2025-01-06 00:01", "7"), line("2025-01-06", "2025-01-06 00:01", "3"), line("2025-01-06", "2025-01-06 00:01", "3", -1)],
    ]
    closed = lambda: sorted((str(r.day), r.daily_sales, r.line_count) for r in invoices.read_daily_sales(spark, out).collect())
    expected = [[], [("2025-01-01", 0.0, 1)], [("2025-01-01", 0.0, 1), ("2025-01-02", 6.0, 2)]]
    for lines, days in zip(loads, expected):
        spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        run_until_idle(invoices.start_daily_sales(spark, feed, out, 1))
        assert closed() == days
        invoices.close_open_days(spark, out)
    assert closed() == [*expected[-1], ("2025-01-06", 6.0, 1), ("2099-01-01", 2.0, 1)]
    late = spark.read.parquet(f"{out}/late_lines/*").collect()
    assert sorted(str(r.unit_price) for r in late) == ["7.0000", "9.0000"]


def test_rules_after_every_load(spark, tmp_path):
    """Rules equal a new run over all lines so far, with late lines, copies and several days a batch."""
    pick = random.Random(4)
    start = datetime.datetime(2024, 1, 30)
    lines, line_id = [], 0
    for day in range(12):
        for _ in range(60):
            line_id += 1
            bought = start + datetime.timedelta(days=max(day - pick.choice((0, 0, 0, 1, 9)), 0))
            item = pick.choice("aaabbcdefgh")
            lines.append((line_id, pick.randrange(12), bought.strftime("%d-%m-%Y"), item, start + datetime.timedelta(days=day, hours=3)))
        lines.append(lines[pick.randrange(len(lines))])
    table = spark.createDataFrame(lines, BASKET_LINES_SCHEMA)
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    days = [start.date() + datetime.timedelta(days=d) for d in range(12)]
    for first, last in ((0, 0), (1, 5), (6, 11)):
        table.where(F.to_date("loaded_at").between(days[first], days[last])).coalesce(1).write.mode("append").parquet(feed)
        run_until_idle(grocery.start_cross_sell_refresh(spark, feed, out))
    rows = lambda df: {(*r.antecedent, *r.consequent, *(round(x, 9) for x in r[2:])) for r in df.collect()}
    for day in (days[0], days[3], days[8], days[11]):
        so_far = plans.GroceryBaskets(table.where(F.to_date("loaded_at") <= F.lit(day)))
        expected = rows(rules.rules_table(plans.cross_sell_counts(so_far)))
        assert rows(grocery.read_cross_sell_rules(spark, out, day)) == expected and expected
    assert rows(grocery.read_cross_sell_rules(spark, out)) == expected


def test_a_line_joins_its_basket_however_late(spark, tmp_path):
    """Months after a basket was last touched, one more line of it and a copy arrive."""
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    tea, jam, rice = (1, 1, "02-01-2024", "tea"), (2, 1, "02-01-2024", "jam"), (3, 1, "02-01-2024", "rice")
    other = [(9, 2, "01-06-2024", "jam")]
    loads = [("2024-01-03", [tea, rice]), ("2024-06-01", other), ("2024-06-02", other), ("2024-06-03", [tea, jam]), ("2024-12-01", [tea])]
    for day, lines in loads:
        rows = [(*line, datetime.datetime.fromisoformat(day)) for line in lines]
        spark.createDataFrame(rows, BASKET_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        run_until_idle(grocery.start_basket_assembly(spark, feed, out, 1))
    found = sorted((r.member_number, r["items"], r.item_count, r.distinct_item_count) for r in grocery.read_baskets(spark, out).collect())
    assert found == [(1, ["tea", "jam", "rice"], 3, 3), (2, ["jam"], 1, 1)]
    revisions = spark.read.parquet(f"{out}/basket_revisions").groupBy("member_number").count().collect()
    assert {r.member_number: r["count"] for r in revisions} == {1: 2, 2: 1}


def test_stray_lines_do_not_bring_in_whole_months(spark, monkeypatch):
    """Of a month that a batch hardly touches, only the touched baskets are looked up."""
    day = datetime.date
    basket = ["purchase_month", "member_number", "purchase_date"]
    schema = "purchase_month date, member_number long, purchase_date date"
    log = spark.createDataFrame([(day(2024, m, 1), member, day(2024, m, 5)) for m in (1, 2, 3) for member in range(10)], schema)
    batch = spark.createDataFrame([(day(2024, 1, 1), 4, day(2024, 1, 5))] + [(day(2024, 3, 1), i, day(2024, 3, 5)) for i in range(5)], schema)
    monkeypatch.setattr(grocery, "STRAY_LINES", 3)
    found = sorted((r.purchase_month.month, r.member_number) for r in grocery.touched_log(log, batch, basket).collect())
    assert found == [(1, 4), *((3, member) for member in range(10))]


@pytest.mark.parametrize("most", [200_000, 0])
def test_only_pairs_that_can_be_frequent_are_counted_by_day(spark, tmp_path, monkeypatch, most):
    """Rice and tea are too rare on each day, and the last day brings rare salt alone.  Copies and lines without a member, item, date or load day count for nothing."""
    monday, tuesday, wednesday = (datetime.datetime(2024, 1, day) for day in (1, 2, 3))
    bought = [(1, "tea"), (1, "jam"), (2, "tea"), (2, "jam"), (3, "tea"), (3, "jam"), (4, "rice"), (5, "tea"), (5, "rice")]
    lines = [(i, member, "01-01-2024", item, monday) for i, (member, item) in enumerate(bought)]
    odd = [lines[0], (20, None, "01-01-2024", "tea", monday), (21, 4, "01-01-2024", None, monday), (22, 4, "31-02-2024", "tea", monday), (23, 6, "01-01-2024", "tea", None)]
    later = [(30, 7, "02-01-2024", "jam", tuesday), (31, 7, "02-01-2024", "tea", tuesday), (32, 4, "01-01-2024", "salt", wednesday)]
    spark.createDataFrame(lines + odd + later, BASKET_LINES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed")
    by_day, count = [], grocery.daily_rule_counts
    monkeypatch.setattr(grocery, "daily_rule_counts", lambda stored, added, *rest: by_day.append(added) or count(stored, added, *rest))
    monkeypatch.setattr(grocery, "FREQUENT_PAIRS", most, raising=False)
    run_until_idle(grocery.start_cross_sell_refresh(spark, f"{tmp_path}/feed", f"{tmp_path}/out", min_support=0.5))
    pairs = {(r.left, r.right) for r in by_day[0].where("right IS NOT NULL").collect()}
    assert pairs == ({("jam", "tea")} if most else {("jam", "tea"), ("rice", "salt"), ("rice", "tea")})
    for day, support in ((monday, 3 / 5), (tuesday, 4 / 6), (wednesday, 4 / 6)):
        found = {(*r.antecedent, *r.consequent, r.support) for r in grocery.read_cross_sell_rules(spark, f"{tmp_path}/out", day.date()).collect()}
        assert found == {("jam", "tea", support), ("tea", "jam", support)}


def test_item_support_reads_each_line_once(spark, tmp_path):
    """Copies, and lines without a member, item or date, are read but count for nothing."""
    day = datetime.datetime(2024, 1, 3)
    good = [(1, 1, "02-01-2024", "tea", day), (2, 1, "02-01-2024", "jam", day), (3, 2, "02-01-2024", "tea", day)]
    odd = [good[0], (4, 1, "02-01-2024", "tea", day), (5, None, "02-01-2024", "tea", day), (6, 3, "02-01-2024", None, day), (7, 3, "31-02-2024", "tea", day)]
    spark.createDataFrame(good + odd, BASKET_LINES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed")
    queries = grocery.start_item_support(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    run_until_idle(queries)
    assert sum(p["numInputRows"] for p in queries[0].recentProgress) == len(good + odd)
    assert {tuple(r) for r in grocery.read_item_support(spark, f"{tmp_path}/out").collect()} == {("tea", 2, 1.0), ("jam", 1, 0.5)}
