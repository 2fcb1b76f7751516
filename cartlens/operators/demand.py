"""Weekly demand per item and its forecast.

Most items sell less than once a week, too little to follow each one's own ups and downs.  The
forecast is therefore an item's share of all sales, remembered over a long time, times the level of
all sales, remembered over a short one.  Both are weighted sums in which an older week counts less,
so weeks without sales need no rows.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

WEEKS = 4
# What a week counts for beside the week after it: candidates for shares, and the value for the level.
SHARE_MEMORIES = (1.0, 0.99, 0.97, 0.94, 0.9, 0.8)
LEVEL_MEMORY = 0.8


@dataclass
class DemandForecast:
    forecasts: DataFrame  # item, week, actual_demand, forecast_demand
    quality: DataFrame  # share_memory, forecast_error, last_week_error, error_ratio


def weekly_demand(valid_lines: DataFrame) -> DataFrame:
    """``item, week, demand, last_day`` for weeks with sales; a week is named by its Monday."""
    return valid_lines.groupBy(F.col("item_description").alias("item"), F.trunc("purchase_date", "week").alias("week")).agg(
        F.count_distinct("line_id").alias("demand"), F.max("purchase_date").alias("last_day")
    )


def _forecasts(weekly: DataFrame, start: datetime.date, first_week: datetime.date) -> DataFrame:
    """Per item, from the weeks before ``start``: ``by_memory`` (a forecast per share memory),
    ``last_week`` and ``mean`` demand."""
    weeks = max((start - first_week).days // 7, 0)
    age = F.datediff(F.lit(start), "week") / 7 - 1
    remembered = lambda memory: F.sum(F.col("demand") * F.pow(F.lit(memory), age))
    sums = F.array(*map(remembered, SHARE_MEMORIES))
    seen = weekly.where(F.col("week") < F.lit(start))
    level = remembered(LEVEL_MEMORY) / F.lit(sum(LEVEL_MEMORY**k for k in range(weeks)) or 1.0)
    total = seen.agg(level.alias("level"), sums.alias("all_items"))
    items = seen.groupBy("item").agg(
        sums.alias("one_item"),
        F.sum(F.when(age == 0, F.col("demand")).otherwise(0)).alias("last_week"),
        (F.sum("demand") / F.lit(max(weeks, 1))).alias("mean"),
    )
    share = F.zip_with("one_item", "all_items", lambda one, every: one / every * F.col("level"))
    return items.crossJoin(F.broadcast(total)).select("item", share.alias("by_memory"), "last_week", "mean")


def _with_actuals(weekly: DataFrame, start: datetime.date, first_week: datetime.date) -> DataFrame:
    """Every item in each of the four weeks from ``start``, with forecasts made before them."""
    weeks = F.array(*[F.lit(start + datetime.timedelta(7 * k)) for k in range(WEEKS)])
    every = weekly.select("item").distinct().select("item", F.explode(weeks).alias("week"))
    nothing = F.array(*[F.lit(0.0)] * len(SHARE_MEMORIES))
    return (
        every.join(weekly.select("item", "week", "demand"), ["item", "week"], "left")
        .join(_forecasts(weekly, start, first_week), "item", "left")
        .select(
            "item",
            "week",
            F.coalesce("demand", F.lit(0)).alias("demand"),
            F.coalesce("by_memory", nothing).alias("by_memory"),
            F.coalesce("last_week", F.lit(0)).alias("last_week"),
            F.coalesce("mean", F.lit(0.0)).alias("mean"),
        )
    )


def _error(forecast) -> F.Column:
    """Squared errors, each divided by 1 + the item's mean demand, so that large items don't decide alone."""
    return F.coalesce(F.sum(F.pow(F.col("demand") - forecast, 2) / (1 + F.col("mean"))), F.lit(0.0))


def forecast_demand(valid_lines: DataFrame) -> DemandForecast:
    """Demand of every item in the last four whole weeks, as forecast before them, and in the next four.

    The share memory is the one that would have done best in the four weeks before the tested ones,
    so the tested weeks take no part in any choice.  An item without earlier sales is forecast as 0.
    """
    weekly = materialize(weekly_demand(valid_lines))
    first_week, last_day = weekly.agg(F.min("week"), F.max("last_day")).first()
    last_day = last_day or datetime.date(1970, 1, 4)  # no sales: any weeks will do, as there are no items
    ended = last_day - datetime.timedelta((last_day.weekday() + 1) % 7)  # the last Sunday
    tested = ended - datetime.timedelta(7 * WEEKS - 1)
    first_week = first_week or tested
    span = datetime.timedelta(7 * WEEKS)

    trial = _with_actuals(weekly, tested - span, first_week)
    errors = trial.agg(*[_error(F.col("by_memory")[i]) for i in range(len(SHARE_MEMORIES))]).first()
    best = min(range(len(SHARE_MEMORIES)), key=lambda i: errors[i])

    forecast = F.col("by_memory")[best]
    test = _with_actuals(weekly, tested, first_week)
    coming = _with_actuals(weekly, tested + span, first_week)
    quality = test.agg(_error(forecast).alias("forecast_error"), _error(F.col("last_week")).alias("last_week_error")).select(
        F.lit(SHARE_MEMORIES[best]).alias("share_memory"),
        "forecast_error",
        "last_week_error",
        F.try_divide("forecast_error", "last_week_error").alias("error_ratio"),
    )
    rows = lambda weeks, actual: weeks.select("item", "week", actual.cast("bigint").alias("actual_demand"), forecast.alias("forecast_demand"))
    return DemandForecast(rows(test, F.col("demand")).unionByName(rows(coming, F.lit(None))), quality)
