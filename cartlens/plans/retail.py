"""Online-shop jobs: cleaning, profiles, customer value, retention and product rules.

Each public function takes the session and the folder holding the tables and returns a
DataFrame.  "Cleaned lines" are the invoice lines with a positive price and quantity (a
null price is kept) plus the line amount; "home-country customers" are the customers of
cleaned lines from the United Kingdom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators import customers as C
from cartlens.operators import invoices as V
from cartlens.operators import itemsets as I
from cartlens.operators import rules as R
from cartlens.operators.ranking import ordered_positions
from cartlens.operators.recommend import recommend_for_baskets
from cartlens.operators.returns import match_returns
from cartlens.session import materialize, new_output_folder
from cartlens.sources.tables import read_invoice_lines, read_variable_notes

HOME_COUNTRY = "United Kingdom"
TOP_SHARE = 0.2
PRODUCT_RULE_SUPPORT = 0.0015
MIN_COUNTRY_INVOICES = 100


def _lines(spark, tables_dir) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def _cleaned(spark, tables_dir) -> DataFrame:
    return V.clean_lines(_lines(spark, tables_dir))


def _home_customers(spark, tables_dir, country: str = HOME_COUNTRY) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir).where(F.col("country") == F.lit(country))
    return C.lifetime_value(C.customer_summary(cleaned))


# -- preparation --------------------------------------------------------------------------


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with a positive price and quantity (null price kept), plus the amount."""
    return _cleaned(spark, tables_dir)


def variable_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data dictionary of the invoice fields, with the types stored in the file."""
    return read_variable_notes(spark, tables_dir).select("field_name", "meaning", "value_kind")


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of quantity, unit_price and customer_id: raw, cleaned, home segment."""
    return V.numeric_profile(_lines(spark, tables_dir), HOME_COUNTRY, exact=True)


def approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``numeric_profile`` with approximate quartiles (bounded rank error, no full sort)."""
    return V.numeric_profile(_lines(spark, tables_dir), HOME_COUNTRY, exact=False)


def country_line_counts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most cleaned lines."""
    counts = _cleaned(spark, tables_dir).groupBy("country").agg(F.count("*").alias("line_count"))
    order = [F.col("line_count").desc(), F.col("country").asc()]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("country_rank"), "country", "line_count"
    )


def customer_population(spark: SparkSession, tables_dir: str, share: float = TOP_SHARE) -> DataFrame:
    """Distinct customers of cleaned lines over all countries and the size of the top group."""
    n = _cleaned(spark, tables_dir).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return n.agg(F.count("*").alias("customer_count")).select(
        "customer_count", F.floor(F.col("customer_count") * F.lit(share)).cast("bigint").alias("top_share_count")
    )


def approx_customer_population(
    spark: SparkSession, tables_dir: str, share: float = TOP_SHARE, lg_entries: int = 16
) -> DataFrame:
    """Customer count estimated with a theta sketch of ``2 ** lg_entries`` entries.

    The sketch is exact until it is full (about 65,000 customers) and then within about 1%."""
    ids = _cleaned(spark, tables_dir).where(F.col("customer_id").isNotNull()).select("customer_id")
    sketch = F.theta_sketch_agg("customer_id", lg_entries)
    estimate = ids.agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("customer_count"))
    return estimate.select(
        "customer_count", F.floor(F.col("customer_count") * F.lit(share)).cast("bigint").alias("top_share_count")
    )


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per calendar day over all countries, with 0 for days without sales in the range."""
    per_day = _cleaned(spark, tables_dir).groupBy(F.to_date("invoice_ts").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("sales")
    )
    spine = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("daily_sales")
    )


# -- customer value -----------------------------------------------------------------------

CLTV_COLUMNS = (
    "customer_id",
    "num_days",
    "num_transactions",
    "num_units",
    "spent_money",
    "avg_order_value",
    "profit_margin",
    "customer_value",
    "cust_lifetime_value",
)


def customer_lifetime_value(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spend summary, average order value, margin, customer value and lifetime value per
    home-country customer, written to ``out_dir`` (a new folder if none is given) and read back."""
    out_dir = out_dir or new_output_folder(spark, "customer_lifetime_value")
    _home_customers(spark, tables_dir).select(*CLTV_COLUMNS).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def purchase_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-country purchase frequency, repeat rate and churn rate."""
    cleaned = _cleaned(spark, tables_dir).where(F.col("country") == F.lit(HOME_COUNTRY))
    return C.population_rates(C.customer_summary(cleaned))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-country customers with more than one transaction line."""
    cleaned = _cleaned(spark, tables_dir).where(F.col("country") == F.lit(HOME_COUNTRY))
    return C.customer_summary(cleaned).where(F.col("num_transactions") > 1).select("customer_id", "num_transactions")


TOP_MEASURES = ("spent_money", "avg_order_value", "profit_margin", "cust_lifetime_value")


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` top home-country customers by spend, order value, margin and lifetime value."""
    scored = _home_customers(spark, tables_dir)
    parts = []
    for m in TOP_MEASURES:
        order = [F.col("value").desc(), F.col("customer_id").asc()]
        top = scored.where(F.col(m).isNotNull()).select("customer_id", F.col(m).alias("value")).orderBy(*order).limit(n)
        parts.append(
            top.select(
                F.lit(m).alias("measure"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("customer_rank"),
                "customer_id",
                "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cltv_top_share_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value held by the top 20% of customers (counted over all countries) against
    the value held by all the others.  When fewer values exist than asked, all are summed."""
    population = customer_population(spark, tables_dir)
    values = _home_customers(spark, tables_dir).where(F.col("cust_lifetime_value").isNotNull())
    ranked = ordered_positions(
        values.select("customer_id", "cust_lifetime_value"),
        [F.col("cust_lifetime_value").desc(), F.col("customer_id").asc()],
        position_col="pos",
    )
    m = ranked.agg(F.count("*").alias("m"))
    pop = population.select(
        F.col("customer_count").alias("population_customers"), F.col("top_share_count").alias("top_k")
    )
    joined = ranked.crossJoin(F.broadcast(pop)).crossJoin(F.broadcast(m))
    others = F.col("population_customers") - F.col("top_k")
    sums = joined.agg(
        F.coalesce(F.sum(F.when(F.col("pos") <= F.col("top_k"), F.col("cust_lifetime_value"))), F.lit(0.0)).alias("top_sum"),
        F.coalesce(
            F.sum(F.when(F.col("pos") > F.col("m") - others, F.col("cust_lifetime_value"))), F.lit(0.0)
        ).alias("others_sum"),
    )
    return pop.crossJoin(sums).select("population_customers", "top_k", "top_sum", "others_sum")


def customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each customer's last purchase, from the latest purchase in the data."""
    return C.recency(_cleaned(spark, tables_dir))


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, multi-order and lost customers per calendar month, with the two rates."""
    return C.monthly_retention(_cleaned(spark, tables_dir))


def cohort_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a newly won customer brings in, month by month, for each month of first purchase."""
    return C.cohort_value(_cleaned(spark, tables_dir))


def lifetime_value_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the home-country customers with the highest lifetime value also spend the most in the
    91 days after they were scored."""
    return C.value_backtest(_cleaned(spark, tables_dir).where(F.col("country") == F.lit(HOME_COUNTRY)))


def order_based_cltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-country lifetime value counted in distinct orders with a 5% margin rate."""
    cleaned = _cleaned(spark, tables_dir).where(F.col("country") == F.lit(HOME_COUNTRY))
    return C.order_value_cltv(cleaned)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of home-country revenue by customer rank (the 80/20 check)."""
    # Amounts have four decimals.  Sums of whole numbers are exact, so the shares end at 1.
    spend = _home_customers(spark, tables_dir).select(
        "customer_id", "spent_money", F.round(F.col("spent_money") * 10_000).alias("parts")
    )
    ranked = ordered_positions(
        spend,
        [F.col("spent_money").desc(), F.col("customer_id").asc()],
        position_col="customer_rank",
        running_sum_of="parts",
        running_sum_col="running",
    )
    totals = spend.agg(F.count("*").alias("n"), F.sum("parts").alias("total"))
    return ranked.crossJoin(F.broadcast(totals)).select(
        "customer_rank",
        "customer_id",
        "spent_money",
        (F.col("customer_rank") / F.col("n")).alias("customer_share"),
        F.when(F.col("total") != 0, F.col("running") / F.col("total")).alias("cumulative_share"),
    )


def approx_revenue_concentration(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Share of home-country revenue held by the top 10%, 20%, ... of customers.

    Each decile's spend threshold is an approximate quantile (rank error at most
    ``n / accuracy``); the decile's revenue is the spend above the threshold plus the
    missing head-count at the threshold value.  A misplaced customer near the cut spends
    at most the group's average, so the share error stays below ``10 / accuracy``.
    Every customer row is read once: it lands in the first decile whose cut it exceeds,
    and a running sum over the ten deciles does the rest.  Monotone, and 1 for the last
    decile.
    """
    spend = _home_customers(spark, tables_dir).select("spent_money")
    stats = spend.agg(
        F.count("*").alias("n"),
        F.sum("spent_money").alias("total"),
        F.percentile_approx("spent_money", [1 - d / 10 for d in range(1, 11)], accuracy).alias("cuts"),
    )
    cuts = stats.select(*[F.element_at("cuts", d).alias(f"cut{d}") for d in range(1, 11)])
    first_decile = F.coalesce(
        *[F.when(F.col("spent_money") > F.col(f"cut{d}"), F.lit(d)) for d in range(1, 11)]
    )
    landed = (
        spend.crossJoin(F.broadcast(cuts))
        .select(first_decile.alias("decile"), "spent_money")
        .where(F.col("decile").isNotNull())
        .groupBy("decile")
        .agg(F.sum("spent_money").alias("s_in"), F.count("*").alias("c_in"))
    )
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    deciles = spark.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    grid = (
        deciles.join(landed, "decile", "left")
        .crossJoin(F.broadcast(stats))
        .select(
            "decile",
            "total",
            F.ceil(F.col("decile") * F.col("n") / 10).cast("bigint").alias("top_customers"),
            F.element_at("cuts", F.col("decile")).alias("cut"),
            F.sum(F.coalesce("s_in", F.lit(0.0))).over(upto).alias("s_above"),
            F.sum(F.coalesce("c_in", F.lit(0))).over(upto).alias("c_above"),
        )
    )
    head = F.col("s_above") + (F.col("top_customers") - F.col("c_above")) * F.col("cut")
    share = F.when(F.col("decile") == 10, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), head / F.col("total")))
    )
    monotone = F.max("share").over(upto)
    return grid.select("decile", "top_customers", F.when(F.col("total") != 0, share).alias("share")).select(
        "decile", "top_customers", monotone.alias("cumulative_share")
    )


def customer_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units bought and cancelled or returned per customer, over every line."""
    return C.return_rates(_lines(spark, tables_dir))


def matched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return with the units that the customer's earlier purchases cover, and those they don't."""
    return match_returns(_lines(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) and the three-digit cell per customer."""
    return C.rfm_scores(_cleaned(spark, tables_dir))


def country_cltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime-value rates and total lifetime value computed separately in each country."""
    cleaned = _cleaned(spark, tables_dir)
    customers = C.customer_summary(cleaned, group_cols=["country"])
    scored = C.lifetime_value(customers, group_cols=["country"])
    rates = C.population_rates(customers, group_cols=["country"])
    totals = scored.groupBy("country").agg(F.sum("cust_lifetime_value").alias("total_cltv"))
    return rates.join(totals, "country").select(
        "country",
        "customer_count",
        "purchase_frequency",
        "repeat_rate",
        "churn_rate",
        F.when(F.col("churn_rate") != 0, F.col("total_cltv")).alias("total_cltv"),
    )


def product_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, invoices and buying customers per product, ranked by revenue."""
    per_code = _cleaned(spark, tables_dir).groupBy("stock_code").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    ranked = C.worse_counts(per_code, "revenue", True, "_larger")
    return ranked.select(
        "stock_code", "revenue", "units", "invoices", "customers", (1 + F.col("_larger")).alias("revenue_rank")
    )


# -- product rules ------------------------------------------------------------------------


def _product_incidence(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("stock_code").rlike("^[0-9]")).select(
        "country", "invoice_no", F.col("stock_code").alias("item")
    )


def _invoice_rule_counts(spark, tables_dir) -> DataFrame:
    inc = _product_incidence(_cleaned(spark, tables_dir)).select("invoice_no", "item")
    miner = I.ItemsetMiner(inc, ["invoice_no"], PRODUCT_RULE_SUPPORT).run(2)
    return R.keep_cross_sell(R.rule_counts(miner.itemsets(), miner.itemset_rows))


def invoice_cross_sell_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-selling rules between products, each invoice being one basket."""
    return R.rules_table(_invoice_rule_counts(spark, tables_dir))


def country_cross_sell_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-selling rules mined separately in every country with at least 100 invoices."""
    inc = _product_incidence(_cleaned(spark, tables_dir))
    # Elsewhere the threshold lies below one invoice, so every pair would be counted and dropped.
    invoices = inc.select("country", "invoice_no").distinct().groupBy("country").count()
    large = invoices.where(F.col("count") >= MIN_COUNTRY_INVOICES).select("country")
    inc = inc.join(large, "country", "left_semi")
    miner = I.ItemsetMiner(inc, ["country", "invoice_no"], PRODUCT_RULE_SUPPORT, group_cols=["country"]).run(2)
    counted = R.rule_counts(miner.itemsets(), miner.itemset_rows, group_cols=["country"])
    counted = counted.where(F.col("n_baskets") >= MIN_COUNTRY_INVOICES)
    return R.rules_table(R.keep_cross_sell(counted), group_cols=["country"])


def top_customer_product_suggestions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` products for each top-20% lifetime-value customer, from the invoice rules."""
    population = customer_population(spark, tables_dir)
    scored = _home_customers(spark, tables_dir).where(F.col("cust_lifetime_value").isNotNull())
    ranked = ordered_positions(
        scored.select("customer_id", "cust_lifetime_value"),
        [F.col("cust_lifetime_value").desc(), F.col("customer_id").asc()],
        position_col="pos",
    )
    top = ranked.crossJoin(F.broadcast(population.select("top_share_count"))).where(
        F.col("pos") <= F.col("top_share_count")
    ).select("customer_id")
    holdings = (
        _cleaned(spark, tables_dir)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", F.col("stock_code").alias("item"))
        .distinct()
        .join(top, "customer_id", "left_semi")
    )
    rules = invoice_cross_sell_rules(spark, tables_dir)
    return recommend_for_baskets(materialize(holdings), rules, ["customer_id"], n=n, rank_col="suggestion_rank", item_col="stock_code")


# -- models -------------------------------------------------------------------------------


def churn_prediction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability that each customer buys nothing in the 91 days after the cutoff.

    ``out_dir`` (a new folder if none is given) gets the predictions and, as the table ``quality``,
    the area under the ROC curve on held-out customers with the number of customers on each side."""
    from cartlens.operators.models import churn_model

    out_dir = out_dir or new_output_folder(spark, "churn_prediction")
    result = churn_model(_cleaned(spark, tables_dir))
    quality = [(result.holdout_auc, result.train_customers, result.holdout_customers)]
    columns = "holdout_auc double, train_customers long, holdout_customers long"
    spark.createDataFrame(quality, columns).write.parquet(f"{out_dir}/quality")
    result.predictions.write.parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast spend over the next 91 days for every customer, new and existing."""
    from cartlens.operators.models import spend_forecast as forecast

    return forecast(_cleaned(spark, tables_dir)).forecasts
