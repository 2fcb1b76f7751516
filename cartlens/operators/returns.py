"""Returned units matched to the units the same customer had bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_returns(lines: DataFrame) -> DataFrame:
    """One row per return: how many of its units earlier purchases cover.

    A return is the lines of one customer, product, invoice and time with a negative quantity on a
    cancellation.  Returns take units in order of time, then invoice number, from what the customer
    bought of the product up to then.  Lines without a customer belong to nobody and are left out.

    With B units bought and R returned up to a return, the returns so far have taken
    ``min(R, R + least B - R of any return so far)``: running sums and a running minimum, so nothing
    has to walk through the returns one by one.  Purchases at one time are added up before the shuffle.
    """
    cancelled = F.col("invoice_no").startswith("C")
    bought, returned = ~cancelled & (F.col("quantity") > 0), cancelled & (F.col("quantity") < 0)
    moves = (
        lines.where(F.col("customer_id").isNotNull() & (bought | returned))
        .groupBy("customer_id", "stock_code", "invoice_ts", F.when(returned, F.col("invoice_no")).alias("invoice_no"))
        .agg(F.sum("quantity").alias("units"))
    )
    is_return = F.col("invoice_no").isNotNull()
    history = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_ts", F.col("invoice_no").asc_nulls_first())
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Purchases count as positive and returns as negative units, so the sum of both is B - R.
    placed = moves.select(
        "*",
        F.sum("units").over(so_far).alias("left"),
        F.sum(F.when(is_return, -F.col("units")).otherwise(0)).over(so_far).alias("returned"),
        F.max(F.when(~is_return, F.col("invoice_ts"))).over(so_far).alias("last_bought_ts"),
    )
    shortfall = F.least(F.lit(0), F.min(F.when(is_return, F.col("left"))).over(so_far))
    taken = placed.withColumn("taken", F.col("returned") + shortfall)
    matched = taken.withColumn("matched_units", F.col("taken") - F.coalesce(F.lag("taken").over(history), F.lit(0)))
    return matched.where(is_return).select(
        "customer_id",
        "stock_code",
        "invoice_no",
        "invoice_ts",
        (-F.col("units")).alias("returned_units"),
        "matched_units",
        (-F.col("units") - F.col("matched_units")).alias("unmatched_units"),
        "last_bought_ts",
    )
