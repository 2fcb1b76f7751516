"""Held-out quality of the customer models (no SQL can state their output)."""

import os

from pyspark.sql import functions as F

from cartlens.operators import models
from cartlens.plans import retail


def test_churn_model_beats_chance_on_held_out_customers(spark, data_root):
    lines = retail._cleaned(spark, os.path.join(data_root, "sf0.1"))
    result = models.churn_model(lines)
    assert result.holdout_customers > 0 and result.train_customers > 0
    assert result.holdout_auc >= 0.65
    p = result.predictions
    assert p.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert p.where(F.col("predicted_churn") != (F.col("churn_probability") >= 0.5)).count() == 0
    assert p.count() == p.select("customer_id").distinct().count()


def test_churn_job_reports_its_quality(spark, sf001, tmp_path):
    predictions = retail.churn_prediction(spark, sf001, str(tmp_path / "churn"))
    assert predictions.columns == ["customer_id", "churn_probability", "predicted_churn"]
    quality = spark.read.parquet(str(tmp_path / "churn" / "quality")).first()
    assert 0.5 < quality.holdout_auc <= 1
    assert quality.train_customers + quality.holdout_customers == predictions.count()


def test_spend_forecast_covers_every_customer(spark, sf001):
    lines = retail._cleaned(spark, sf001)
    result = models.spend_forecast(lines)
    f = result.forecasts
    customers = lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert f.count() == customers
    assert f.where(F.col("forecast_spend") < 0).count() == 0
    assert set(r[0] for r in f.select("segment").distinct().collect()) <= {"new", "existing"}
