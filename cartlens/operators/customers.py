"""Customer value: spend summaries, population rates, lifetime value, recency and retention.

The customer table is one aggregation with the customer as the shuffle key; the
population rates are a one-row aggregate of that table, broadcast back to every customer,
so lifetime value costs a single shuffle of the lines.  Money is summed as exact decimals
(double sums would depend on partition order) and turned into double at the end.

Lifetime value follows the classic spreadsheet form:

    avg_order_value   = spent_money / num_transactions
    purchase_frequency = total transactions / customers
    churn_rate         = 1 - share of customers with more than one transaction
    customer_value     = avg_order_value * purchase_frequency / churn_rate
    cust_lifetime_value = customer_value * profit_margin,  profit_margin = rate * spent_money

so it grows with the square of spend; ``order_value_cltv`` gives the linear form counted in
distinct orders.  A churn rate of 0 makes customer value undefined (null), not infinite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.ranking import ordered_positions

MARGIN_RATE = 0.05


def _spent() -> Column:
    return F.coalesce(F.sum("amount"), F.lit(0)).cast("double")


def customer_summary(lines: DataFrame, group_cols=()) -> DataFrame:
    """Per customer: ``num_days`` (whole 24-hour periods from first to last invoice),
    ``num_transactions`` (lines), ``num_units`` and ``spent_money``.  Lines need ``amount``."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(*group_cols, "customer_id")
        .agg(
            F.timestamp_diff("DAY", F.min("invoice_ts"), F.max("invoice_ts")).cast("bigint").alias("num_days"),
            F.count("*").alias("num_transactions"),
            F.sum("quantity").cast("bigint").alias("num_units"),
            _spent().alias("spent_money"),
        )
    )


def population_rates(customers: DataFrame, count_col: str = "num_transactions", group_cols=()) -> DataFrame:
    """``customer_count, purchase_frequency, repeat_rate, churn_rate`` (per group if given)."""
    return customers.groupBy(*group_cols).agg(
        F.count("*").alias("customer_count"),
        F.try_divide(F.sum(count_col), F.count("*")).alias("purchase_frequency"),
        F.try_divide(F.count_if(F.col(count_col) > 1), F.count("*")).alias("repeat_rate"),
    ).withColumn("churn_rate", 1 - F.col("repeat_rate"))


def _attach(customers: DataFrame, rates: DataFrame, group_cols) -> DataFrame:
    if group_cols:
        return customers.join(rates, list(group_cols))
    return customers.crossJoin(F.broadcast(rates))


def lifetime_value(customers: DataFrame, rate: float = MARGIN_RATE, group_cols=()) -> DataFrame:
    """Add ``avg_order_value, profit_margin, customer_value, cust_lifetime_value``."""
    rates = population_rates(customers, group_cols=group_cols)
    scored = _attach(customers, rates.select(*group_cols, "purchase_frequency", "churn_rate"), group_cols)
    aov = F.col("spent_money") / F.col("num_transactions")
    value = F.when(F.col("churn_rate") != 0, (aov * F.col("purchase_frequency")) / F.col("churn_rate"))
    return (
        scored.withColumn("avg_order_value", aov)
        .withColumn("profit_margin", F.lit(rate) * F.col("spent_money"))
        .withColumn("customer_value", value)
        .withColumn("cust_lifetime_value", F.col("customer_value") * F.col("profit_margin"))
    )


def order_value_cltv(lines: DataFrame, rate: float = MARGIN_RATE) -> DataFrame:
    """Lifetime value counted in distinct orders with a margin *rate*: linear in spend."""
    customers = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice_no").alias("num_orders"), _spent().alias("spent_money"))
    )
    rates = population_rates(customers, count_col="num_orders")
    aov = F.col("spent_money") / F.col("num_orders")
    return customers.crossJoin(F.broadcast(rates.select("purchase_frequency", "churn_rate"))).select(
        "customer_id",
        "num_orders",
        "spent_money",
        aov.alias("avg_order_value"),
        F.when(
            F.col("churn_rate") != 0, (aov * F.col("purchase_frequency")) / F.col("churn_rate") * F.lit(rate)
        ).alias("cltv"),
    )


def recency(lines: DataFrame) -> DataFrame:
    """``customer_id, last_purchase_ts, recency_days`` measured from the latest invoice."""
    known = lines.where(F.col("customer_id").isNotNull())
    last = known.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_purchase_ts"))
    as_of = known.agg(F.max("invoice_ts").alias("as_of"))
    return last.crossJoin(F.broadcast(as_of)).select(
        "customer_id",
        "last_purchase_ts",
        F.timestamp_diff("DAY", F.col("last_purchase_ts"), F.col("as_of")).cast("bigint").alias("recency_days"),
    )


def monthly_retention(lines: DataFrame) -> DataFrame:
    """Per month: active customers, those with two or more orders, and customers lost since
    the previous month.  Months without lines inside the range appear with zero counts."""
    known = lines.where(F.col("customer_id").isNotNull()).withColumn("month", F.trunc("invoice_ts", "month"))
    per_customer = known.groupBy("customer_id", "month").agg(F.count_distinct("invoice_no").alias("orders"))
    active = per_customer.groupBy("month").agg(
        F.count("*").alias("active_customers"),
        F.count_if(F.col("orders") >= 2).alias("multi_order_customers"),
    )
    moved_on = per_customer.select("customer_id", F.add_months("month", 1).alias("month")).join(
        per_customer.select("customer_id", "month"), ["customer_id", "month"], "left_anti"
    )
    lost = moved_on.groupBy("month").agg(F.count("*").alias("lost_customers"))
    bounds = known.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    spine = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    prev_active = active.select(F.add_months("month", 1).alias("month"), F.col("active_customers").alias("prev_active"))
    joined = (
        spine.join(active, "month", "left")
        .join(lost, "month", "left")
        .join(prev_active, "month", "left")
        .crossJoin(F.broadcast(bounds.select("first")))
    )
    act = F.coalesce("active_customers", F.lit(0))
    prev = F.coalesce("prev_active", F.lit(0))
    first = F.col("month") == F.col("first")
    return joined.select(
        "month",
        act.cast("bigint").alias("active_customers"),
        F.coalesce("multi_order_customers", F.lit(0)).cast("bigint").alias("multi_order_customers"),
        F.when(act > 0, F.coalesce("multi_order_customers", F.lit(0)) / act).alias("repeat_rate"),
        F.when(first, F.lit(0)).otherwise(F.coalesce("lost_customers", F.lit(0))).cast("bigint").alias("lost_customers"),
        F.when(~first & (prev > 0), F.coalesce("lost_customers", F.lit(0)) / prev).alias("churn_rate"),
    )


def return_rates(lines: DataFrame) -> DataFrame:
    """Per customer: units bought, units cancelled or returned, cancelled invoices, return rate."""
    cancel = F.col("invoice_no").startswith("C")
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(F.when(~cancel & (F.col("quantity") > 0), F.col("quantity"))), F.lit(0))
            .cast("bigint")
            .alias("bought_units"),
            F.coalesce(-F.sum(F.when(cancel & (F.col("quantity") < 0), F.col("quantity"))), F.lit(0))
            .cast("bigint")
            .alias("returned_units"),
            F.count_distinct(F.when(cancel, F.col("invoice_no"))).alias("cancelled_invoices"),
        )
        .withColumn(
            "return_rate",
            F.when(F.col("bought_units") != 0, F.col("returned_units") / F.col("bought_units")),
        )
    )


def worse_counts(df: DataFrame, value_col: str, worse_is_larger: bool, out_col: str) -> DataFrame:
    """Add ``out_col``: how many rows have a strictly worse ``value_col``.

    Distinct values are counted, ordered from worst to best with an exact distributed
    ranking, and each value receives the running count of the values before it; the counts
    are joined back on the value.  Rows with a null value get null.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count("*").alias("_n"))
    order = F.col(value_col).desc() if worse_is_larger else F.col(value_col).asc()
    ranked = ordered_positions(counts, [order], position_col="_pos", running_sum_of="_n", running_sum_col="_upto")
    worse = ranked.select(value_col, (F.col("_upto") - F.col("_n")).cast("bigint").alias(out_col))
    return df.join(worse, value_col, "left")


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer.

    Score = ``1 + floor(5 * w / n)`` where ``w`` counts customers strictly worse on that
    measure (longer since the last purchase; fewer invoices; less money).  Equal values
    get equal scores.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("frequency"),
        _spent().alias("monetary"),
    )
    base = per_customer.join(recency(known).select("customer_id", "recency_days"), "customer_id")
    scored = worse_counts(base, "recency_days", True, "_wr")
    scored = worse_counts(scored, "frequency", False, "_wf")
    scored = worse_counts(scored, "monetary", False, "_wm")
    n = per_customer.agg(F.count("*").alias("_total"))
    scored = scored.crossJoin(F.broadcast(n))

    def score(w):
        return (1 + F.floor(F.lit(5) * F.col(w) / F.col("_total"))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_wr").alias("r_score"),
        score("_wf").alias("f_score"),
        score("_wm").alias("m_score"),
    ).withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def cohort_value(cleaned: DataFrame) -> DataFrame:
    """What customers won in the same month bring in, month by month, up to the latest month of all.

    ``cohort`` is the month of a customer's first purchase.  Months without purchases have a row too.
    ``value_per_customer`` is the cohort's revenue so far over all of its customers.
    """
    month = F.trunc("invoice_ts", "month")
    spent = cleaned.where("customer_id IS NOT NULL").groupBy("customer_id", month.alias("month")).agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    monthly = spent.select("month", "amount", first).groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("amount").alias("amount")
    )
    # Small from here on: a row for each pair of months.
    months = F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month")
    last = monthly.agg(F.max("month").alias("last"))
    grid = monthly.select("cohort").distinct().crossJoin(F.broadcast(last)).select("cohort", months)
    so_far = Window.partitionBy("cohort").orderBy("month")
    customers = F.first("active_customers").over(so_far)
    revenue = F.coalesce("amount", F.lit(0)).cast("decimal(38,4)")
    return grid.join(monthly, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("month_number"),
        customers.alias("customers"),
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        revenue.cast("double").alias("revenue"),
        (F.sum(revenue).over(so_far).cast("double") / customers).alias("value_per_customer"),
    )


def value_backtest(lines: DataFrame, horizon_days: int = 91, groups: int = 10) -> DataFrame:
    """What customers ranked by lifetime value spent afterwards, per tenth of the ranking.

    Customers are scored on their lines before the cutoff, ``horizon_days`` before the latest line, and
    what they buy from the cutoff on is added up beside it.  Within one population lifetime value orders
    customers as ``spent_money^2 / num_transactions`` does, which needs no churn rate.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    cutoff = known.agg((F.max("invoice_ts") - F.expr(f"INTERVAL {horizon_days} DAYS")).alias("cutoff"))
    before = F.col("invoice_ts") < F.col("cutoff")
    spent = lambda part: F.coalesce(F.sum(F.when(part, F.col("amount"))), F.lit(0)).cast("double")
    customers = (
        known.crossJoin(F.broadcast(cutoff))
        .groupBy("customer_id")
        .agg(
            spent(before).alias("spent_money"),
            F.count_if(before).alias("num_transactions"),
            spent(~before).alias("later_spend"),
            F.count_if(~before).alias("later_lines"),
        )
        .where(F.col("num_transactions") > 0)
        .withColumn("value", F.col("spent_money") * F.col("spent_money") / F.col("num_transactions"))
    )
    ranked = ordered_positions(customers, [F.col("value").desc(), F.col("customer_id").asc()], position_col="place")
    size = ranked.agg(F.count("*").alias("size"))
    group = 1 + F.floor(groups * (F.col("place") - 1) / F.col("size"))
    found = (
        ranked.crossJoin(F.broadcast(size))
        .groupBy(group.cast("int").alias("value_decile"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("spent_money").alias("history_spend"),
            F.count_if(F.col("later_lines") > 0).alias("returning_customers"),
            F.sum("later_spend").alias("later_spend"),
        )
    )
    every = Window.partitionBy(F.lit(1))  # one row per tenth
    return found.withColumn("later_share", F.try_divide("later_spend", F.sum("later_spend").over(every)))
