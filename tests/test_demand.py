"""Demand forecasts on made-up purchases, and their error on the shared tables."""

import datetime

import pytest

from cartlens.operators.demand import forecast_demand
from cartlens.plans import grocery

LINES = "line_id long, purchase_date date, item_description string"
MONDAY = datetime.date(2024, 1, 1)


def day(week, weekday=0):
    return MONDAY + datetime.timedelta(7 * week + weekday)


def table(spark, sales):
    return spark.createDataFrame([(i, *s) for i, s in enumerate(sales)], LINES)


def rows(result):
    return {(r.item, r.week): (r.actual_demand, r.forecast_demand) for r in result.forecasts.collect()}


def test_steady_sales_go_on(spark):
    # Twelve whole weeks and the Monday after them; the lines of the last week arrive twice.
    sales = [(day(w, d), item) for w in range(12) for d, item in ((0, "tea"), (3, "tea"), (6, "jam"))]
    lines = table(spark, [*sales, (day(12), "new")])
    found = rows(forecast_demand(lines.unionAll(lines.where("line_id >= 33"))))
    assert set(found) == {(item, day(w)) for item in ("tea", "jam", "new") for w in range(8, 16)}
    for (item, week), (actual, forecast) in found.items():
        expected = {"tea": 2, "jam": 1, "new": 0}[item]
        assert actual == (expected if week < day(12) else None)
        assert forecast == pytest.approx(expected)


def test_tested_weeks_are_not_used(spark):
    sales = [(day(w, d), item) for w in range(12) for d in range(3 + w % 3) for item in ("tea", "jam")[: 1 + d % 2]]
    sales.append((day(11, 6), "tea"))  # the last week is whole
    changed = [(d, "jam" if d >= day(8) else item) for d, item in sales]
    before, after = (rows(forecast_demand(table(spark, s))) for s in (sales, changed))
    tested = [k for k in before if k[1] < day(12)]
    assert len(tested) == 8 and all(before[k][1] == after[k][1] for k in tested)
    assert any(before[k][1] != after[k][1] for k in before if k[1] >= day(12))


@pytest.mark.parametrize("sales", [[], [(day(0, 2), "tea")]])
def test_little_history(spark, sales):
    result = forecast_demand(table(spark, sales))
    found = rows(result)
    assert len(found) == 8 * len(sales) and all(f == 0 for _, f in found.values())
    assert result.quality.count() == 1


def test_better_than_repeating_the_last_week(spark, sf001, tmp_path):
    out = str(tmp_path / "demand")
    found = grocery.item_demand_forecast(spark, sf001, out)
    assert found.where("forecast_demand IS NULL OR forecast_demand < 0 OR isnan(forecast_demand)").count() == 0
    quality = spark.read.parquet(f"{out}/quality").first()
    assert 0 < quality.error_ratio <= 0.8
