"""Streaming jobs over the invoice feed: daily sales and the customer summary upsert.

The feed arrives as Parquet files in ``received_at`` order.  Lines are cleaned as in the
batch jobs (positive price and quantity, null price kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators import invoices as V
from cartlens.sources.tables import INVOICE_LINES_SCHEMA
from cartlens.streaming.common import latest_version, previous_version, publish_version, read_feed, read_latest

# A day closes this long after it ends; lines received later are set aside.
CLOSE_AFTER_DAYS = 3


def _cleaned_stream(spark, feed_dir, max_files_per_trigger) -> DataFrame:
    return V.clean_lines(read_feed(spark, feed_dir, INVOICE_LINES_SCHEMA, max_files_per_trigger))


DAY_TOTALS_SCHEMA = "day date, sales decimal(38,4), line_count bigint"
CLOSED_DAYS_SCHEMA = "day date, daily_sales double, line_count bigint"


def start_daily_sales(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Daily sales that close three days after each day ends.

    A line counts when it is received at most ``CLOSE_AFTER_DAYS`` x 24 hours after the end of its
    invoice day; later lines go to ``late_lines`` and never change a total.  The clock is the latest
    ``received_at`` so far, as the feed comes in that order; invoice times, which may be mistyped,
    don't move it.  Each batch adds its lines to the running totals and writes the days that its
    clock has passed to ``closed_days``, each once.  A replayed batch starts from the same totals and
    replaces its own output.
    """
    lines = _cleaned_stream(spark, feed_dir, max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        dated = batch.withColumn("day", F.to_date("invoice_ts"))
        in_time = F.col("received_at") <= _close_time()
        publish_version(dated.where(~in_time), f"{out_dir}/late_lines", batch_id)
        added = dated.where(in_time).groupBy("day").agg(F.sum("amount").alias("sales"), F.count("*").alias("line_count"))
        earlier = previous_version(session, f"{out_dir}/running_totals", batch_id, DAY_TOTALS_SCHEMA)
        totals = earlier.unionByName(added).groupBy("day").agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("sales"), F.sum("line_count").alias("line_count")
        )
        publish_version(totals, f"{out_dir}/running_totals", batch_id)
        clocks = previous_version(session, f"{out_dir}/clock", batch_id, "clock timestamp_ntz")
        before = clocks.agg(F.max("clock")).first()[0]
        clock = clocks.unionByName(batch.select(F.col("received_at").alias("clock"))).agg(F.max("clock").alias("clock"))
        publish_version(clock, f"{out_dir}/clock", batch_id)
        now = read_latest(session, f"{out_dir}/clock").first()[0]
        _close(session, out_dir, batch_id, before, now)

    query = (
        lines.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/daily_sales")
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    return [query]


def _close_time() -> F.Column:
    return F.date_add("day", 1 + CLOSE_AFTER_DAYS).cast("timestamp_ntz")


def _close(spark: SparkSession, out_dir: str, version: int, before, now) -> None:
    """Write days that close from ``before`` until just before ``now``; null is no bound."""
    totals = read_latest(spark, f"{out_dir}/running_totals")
    if before is not None:
        totals = totals.where(_close_time() >= F.lit(before))
    if now is not None:
        totals = totals.where(_close_time() < F.lit(now))
    closed = totals.select("day", F.col("sales").cast("double").alias("daily_sales"), "line_count")
    publish_version(closed, f"{out_dir}/closed_days", version)


def close_open_days(spark: SparkSession, out_dir: str) -> None:
    """Close the days that are still open once the feed has ended, with the lines counted so far.

    Should the feed go on after all, its next batch takes them back.
    """
    last = latest_version(spark, f"{out_dir}/clock")
    if last is not None:
        _close(spark, out_dir, last + 1, read_latest(spark, f"{out_dir}/clock").first()[0], None)


def read_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sales and lines of every closed day."""
    return spark.read.schema(CLOSED_DAYS_SCHEMA).parquet(f"{out_dir}/closed_days/*")


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("num_transactions", T.LongType()),
        T.StructField("num_units", T.LongType()),
        T.StructField("spent", T.DecimalType(38, 4)),
        T.StructField("first_purchase_ts", T.TimestampNTZType()),
        T.StructField("last_purchase_ts", T.TimestampNTZType()),
    ]
)


def merge_summaries(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two partial customer summaries: counts and money add, first/last widen."""
    both = current.unionByName(delta)
    return both.groupBy("customer_id").agg(
        F.sum("num_transactions").cast("bigint").alias("num_transactions"),
        F.sum("num_units").cast("bigint").alias("num_units"),
        F.sum("spent").cast("decimal(38,4)").alias("spent"),
        F.min("first_purchase_ts").alias("first_purchase_ts"),
        F.max("last_purchase_ts").alias("last_purchase_ts"),
    )


def start_customer_summary_upsert(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Merge every micro-batch of cleaned lines into the customer summary by customer_id.

    Version ``b`` of the summary is version ``b - 1`` merged with batch ``b``'s partial
    summary; a replayed batch recomputes the same version from the same base, so no line
    is counted twice.  Money is summed as exact decimals.
    """
    lines = _cleaned_stream(spark, feed_dir, max_files_per_trigger).where(F.col("customer_id").isNotNull())
    table = f"{out_dir}/customer_summary"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        delta = batch.groupBy("customer_id").agg(
            F.count("*").alias("num_transactions"),
            F.sum("quantity").cast("bigint").alias("num_units"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("spent"),
            F.min("invoice_ts").alias("first_purchase_ts"),
            F.max("invoice_ts").alias("last_purchase_ts"),
        )
        base = previous_version(session, table, batch_id, SUMMARY_SCHEMA)
        publish_version(merge_summaries(base, delta), table, batch_id)

    q = (
        lines.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/customer_summary")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def read_customer_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    summary = read_latest(spark, f"{out_dir}/customer_summary", SUMMARY_SCHEMA)
    return summary.select(
        "customer_id",
        "num_transactions",
        "num_units",
        F.col("spent").cast("double").alias("spent_money"),
        "first_purchase_ts",
        "last_purchase_ts",
    )
