"""Customer models trained with Spark MLlib: churn risk and future spend.

Both models look at a customer's cleaned history up to a cutoff and learn what happens in
the ``horizon`` days after it.  Features are per-customer aggregates computed in one
grouped pass (recency, tenure, orders, spend, units, products, active months), so training
data grows with customers, not with lines.  A fixed hash of ``customer_id`` holds out 20%
of customers; the model never sees them, and its quality is measured on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

HORIZON_DAYS = 91
HOLDOUT_BUCKETS = 5  # one bucket of five: 20% of customers are held out

FEATURES = (
    "recency_days",
    "tenure_days",
    "orders",
    "log_spend",
    "log_units",
    "lines",
    "products",
    "active_months",
    "orders_per_month",
    "log_order_value",
)


def holdout_flag(customer: Column) -> Column:
    """True for the held-out fifth of customers (a fixed rule on the id, not a random draw)."""
    return F.pmod(F.xxhash64(customer), F.lit(HOLDOUT_BUCKETS)) == 0


def history_features(lines: DataFrame, cutoff_col: str) -> DataFrame:
    """Per customer, features of the cleaned lines strictly before the time in ``cutoff_col``
    (one value for all lines)."""
    cutoff = F.col(cutoff_col)
    before = lines.where(F.col("customer_id").isNotNull() & (F.col("invoice_ts") < cutoff))
    agg = before.groupBy("customer_id", cutoff_col).agg(
        F.max("invoice_ts").alias("last_ts"),
        F.min("invoice_ts").alias("first_ts"),
        F.count_distinct("invoice_no").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend"),
        F.sum("quantity").cast("double").alias("units"),
        F.count("*").cast("double").alias("lines"),
        F.count_distinct("stock_code").cast("double").alias("products"),
        F.count_distinct(F.trunc("invoice_ts", "month")).cast("double").alias("active_months"),
    )
    return agg.select(
        "customer_id",
        "spend",
        F.timestamp_diff("DAY", F.col("last_ts"), cutoff).cast("double").alias("recency_days"),
        F.timestamp_diff("DAY", F.col("first_ts"), cutoff).cast("double").alias("tenure_days"),
        F.col("orders").cast("double").alias("orders"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.col("units"), F.lit(0.0))).alias("log_units"),
        "lines",
        "products",
        "active_months",
        (F.col("orders") / F.greatest(F.col("active_months"), F.lit(1.0))).alias("orders_per_month"),
        F.log1p(F.greatest(F.col("spend") / F.col("orders"), F.lit(0.0))).alias("log_order_value"),
    )


def _cutoff(lines: DataFrame, horizon_days: int) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull()).agg(
        F.max("invoice_ts").alias("data_end")
    ).select("data_end", (F.col("data_end") - F.expr(f"INTERVAL {horizon_days} DAYS")).alias("cutoff"))


def _future_spend(lines: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    window_end = cutoff + F.expr(f"INTERVAL {horizon_days} DAYS")
    after = lines.where(
        F.col("customer_id").isNotNull() & (F.col("invoice_ts") >= cutoff) & (F.col("invoice_ts") <= window_end)
    )
    return after.groupBy("customer_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("future_spend"), F.count("*").alias("future_lines")
    )


@dataclass
class ChurnResult:
    predictions: DataFrame  # customer_id, churn_probability, predicted_churn
    holdout_auc: float
    train_customers: int
    holdout_customers: int


def churn_model(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> ChurnResult:
    """Logistic regression of "no purchase in the next ``horizon_days``" on history features.

    The cutoff is the latest purchase minus the horizon; customers are those with a line
    before it, and a customer churned when no line falls in the horizon after it.
    """
    cut = _cutoff(lines, horizon_days)
    cutoff = F.col("cutoff")
    with_cut = lines.crossJoin(F.broadcast(cut.select("cutoff")))
    feats = history_features(with_cut, "cutoff")
    future = _future_spend(with_cut.where(F.col("invoice_ts") > cutoff), cutoff, horizon_days)
    data = (
        feats.join(future.select("customer_id", "future_lines"), "customer_id", "left")
        .withColumn("label", F.col("future_lines").isNull().cast("double"))
        .withColumn("holdout", holdout_flag(F.col("customer_id")))
        .drop("future_lines")
    )
    data = materialize(data)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(
        stages=[assembler, scaler, LogisticRegression(maxIter=100, regParam=0.001, labelCol="label")]
    ).fit(data.where(~F.col("holdout")))
    scored = model.transform(data).withColumn("churn_probability", vector_to_array("probability")[1])
    holdout = scored.where(F.col("holdout"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(holdout)
    counts = data.groupBy("holdout").count().collect()
    sizes = {bool(r["holdout"]): int(r["count"]) for r in counts}
    predictions = scored.select(
        "customer_id",
        "churn_probability",
        (F.col("churn_probability") >= 0.5).alias("predicted_churn"),
    )
    return ChurnResult(predictions, float(auc), sizes.get(False, 0), sizes.get(True, 0))


@dataclass
class SpendForecast:
    forecasts: DataFrame
    holdout_mae: float
    baseline_mae: float


def spend_forecast(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> SpendForecast:
    """Gradient-boosted forecast of each customer's spend over the next ``horizon_days``.

    Training pairs history before the cutoff (latest purchase minus the horizon) with the
    spend inside the horizon after it.  The trained model is then applied to every
    customer's full history up to the latest purchase, giving a forward forecast.
    Customers whose first purchase lies inside the last horizon are marked ``new``;
    their forecast rests on their short history, as a new customer's plan would.
    Quality is the held-out mean absolute error, beside the naive "same as the last
    horizon" baseline.
    """
    cut = _cutoff(lines, horizon_days)
    with_cut = lines.crossJoin(F.broadcast(cut))
    train_feats = history_features(with_cut, "cutoff")
    future = _future_spend(with_cut.where(F.col("invoice_ts") >= F.col("cutoff")), F.col("cutoff"), horizon_days)
    recent = _future_spend(
        with_cut.where(F.col("invoice_ts") < F.col("cutoff")),
        F.col("cutoff") - F.expr(f"INTERVAL {horizon_days} DAYS"),
        horizon_days,
    ).select("customer_id", F.col("future_spend").alias("last_horizon_spend"))
    data = materialize(
        train_feats.join(future.select("customer_id", "future_spend"), "customer_id", "left")
        .join(recent, "customer_id", "left")
        .fillna({"future_spend": 0.0, "last_horizon_spend": 0.0})
        .withColumn("label", F.log1p(F.greatest(F.col("future_spend"), F.lit(0.0))))
        .withColumn("holdout", holdout_flag(F.col("customer_id")))
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, GBTRegressor(maxIter=40, maxDepth=4, labelCol="label", seed=7)]).fit(
        data.where(~F.col("holdout"))
    )
    held = model.transform(data.where(F.col("holdout"))).withColumn(
        "forecast", F.greatest(F.expm1("prediction"), F.lit(0.0))
    )
    mae = RegressionEvaluator(labelCol="future_spend", predictionCol="forecast", metricName="mae").evaluate(held)
    base = RegressionEvaluator(labelCol="future_spend", predictionCol="last_horizon_spend", metricName="mae").evaluate(
        held
    )
    current = history_features(
        with_cut.withColumn("as_of", F.col("data_end") + F.expr("INTERVAL 1 SECOND")), "as_of"
    )
    first_seen = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts")
    )
    scored = model.transform(current.drop("as_of")).join(first_seen, "customer_id").crossJoin(F.broadcast(cut))
    forecasts = scored.select(
        "customer_id",
        F.when(F.col("first_ts") >= F.col("cutoff"), F.lit("new")).otherwise(F.lit("existing")).alias("segment"),
        F.col("spend").alias("spend_to_date"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_spend"),
        F.lit(horizon_days).alias("horizon_days"),
    )
    return SpendForecast(forecasts, float(mae), float(base))
