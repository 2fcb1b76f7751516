"""Returns matched by running sums against taking units one by one, on made-up invoices."""

import datetime
import random

from cartlens.operators.returns import match_returns

COLUMNS = "customer_id long, stock_code string, invoice_no string, invoice_ts timestamp_ntz, quantity long"


def one_by_one(lines):
    returned = {}
    for c, code, no, ts, n in lines:
        if c is not None and no.startswith("C") and n < 0:
            returned[c, code, no, ts] = returned.get((c, code, no, ts), 0) - n
    taken, out = {}, set()
    for (c, code, no, ts), units in sorted(returned.items(), key=lambda r: (r[0][3], r[0][2])):
        bought = [(t, n) for c2, code2, no2, t, n in lines if (c2, code2) == (c, code) and no2[0] != "C" and n > 0 and t <= ts]
        matched = min(units, sum(n for _, n in bought) - taken.get((c, code), 0))
        taken[c, code] = taken.get((c, code), 0) + matched
        out.add((c, code, no, ts, units, matched, units - matched, max((t for t, _ in bought), default=None)))
    return out


def random_lines(seed, n=600):
    pick = random.Random(seed)
    hour = lambda: datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=pick.randrange(40))
    return [
        (pick.choice([1, 2, 3, None]), pick.choice(["a", "A", "b "]), pick.choice(["C", "", "", "A"]) + str(pick.randrange(30)), hour(), pick.randrange(-9, 6))
        for _ in range(n)
    ]


def test_same_as_one_by_one(spark):
    for seed in range(3):
        lines = random_lines(seed)
        found = match_returns(spark.createDataFrame(lines, COLUMNS)).collect()
        assert {tuple(r) for r in found} == one_by_one(lines) and len(found) > 50
        assert {r.matched_units == 0 for r in found} == {True, False}


def test_later_purchases_change_nothing(spark):
    lines = random_lines(9)
    later = [(c, code, "77", datetime.datetime(2026, 1, 1), 50) for c in (1, 2, 3) for code in ("a", "A", "b ")]
    before, after = (match_returns(spark.createDataFrame(rows, COLUMNS)).collect() for rows in (lines, lines + later))
    assert set(before) == set(after)


def test_no_lines(spark):
    assert match_returns(spark.createDataFrame([], COLUMNS)).count() == 0
