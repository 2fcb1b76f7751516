import datetime
from decimal import Decimal

from cartlens.operators import customers
from cartlens.plans import retail


def test_cumulative_share_ends_at_one(spark, sf001):
    last = retail.revenue_concentration(spark, sf001).orderBy("customer_rank", ascending=False).first()
    assert last.cumulative_share == 1


def test_customer_values_are_written(spark, sf001, tmp_path):
    found = retail.customer_lifetime_value(spark, sf001, str(tmp_path / "values"))
    assert found.count() == spark.read.parquet(str(tmp_path / "values")).count() > 0


def test_cohorts_have_every_month(spark):
    # Made-up lines: customer, time, price (two units each).
    at = datetime.datetime.fromisoformat
    rows = [(1, "2025-01-31", 5), (1, "2025-03-01", 1), (2, "2025-01-01", None), (3, "2025-02-10", 2), (3, "2025-02-10", 2), (None, "2025-06-01", 9)]
    lines = spark.createDataFrame([(c, at(t), p and Decimal(2 * p)) for c, t, p in rows], "customer_id long, invoice_ts timestamp_ntz, amount decimal(38,4)")
    found = sorted((r.cohort.month, *r[1:]) for r in customers.cohort_value(lines).collect())
    assert found == [(1, 0, 2, 2, 10.0, 5.0), (1, 1, 2, 0, 0.0, 5.0), (1, 2, 2, 1, 2.0, 6.0), (2, 0, 1, 1, 8.0, 8.0), (2, 1, 1, 0, 0.0, 8.0)]
    assert customers.cohort_value(lines.where("false")).count() == 0
