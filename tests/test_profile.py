"""The numeric profile has a row for every stage and column, whatever the lines."""

import random
from decimal import Decimal

import numpy as np
import pytest

from cartlens.operators import invoices


def test_profile_has_rows_for_stages_without_lines(spark):
    # Made-up lines, none of them from the home country.
    lines = spark.createDataFrame(
        [("Norway", 2, Decimal("1.5"), None), ("Norway", -1, Decimal("1.5"), 7)],
        "country string, quantity bigint, unit_price decimal(18,4), customer_id bigint",
    )
    for exact in (True, False):
        rows = {(r.stage, r.column_name): r for r in invoices.numeric_profile(lines, "United Kingdom", exact=exact).collect()}
        assert len(rows) == 9
        assert rows["raw", "quantity"].value_count == 2
        assert rows["cleaned", "quantity"].value_count == 1
        for column in invoices.PROFILE_COLUMNS:
            empty = rows["segment", column]
            assert empty.value_count == 0
            assert all(empty[c] is None for c in ("mean", "std", "min", "p25", "p50", "p75", "max"))


def test_quantiles_of_many_and_equal_values(spark):
    pick = random.Random(1)
    groups = {"few": [5.0], "two": [1.0, 2.0], "same": [3.0] * 50, "many": [pick.choice((7.0, pick.gauss(0, 9))) for _ in range(999)]}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None)]
    found = invoices.exact_quantiles(spark.createDataFrame(rows, "g string, value double"), ["g"], {"a": 0.25, "b": 0.5, "c": 0.9})
    assert {r.g: r[1:] for r in found.collect()} == {g: pytest.approx(tuple(np.quantile(v, [0.25, 0.5, 0.9]))) for g, v in groups.items()}
