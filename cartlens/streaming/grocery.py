"""Streaming jobs over the grocery feed: ingest, item supports, baskets and rule refresh.

The feed arrives as Parquet files in ``loaded_at`` order.  Lines can reach the feed up to
two months after their purchase day, and a repeated delivery of a line can come at any
time.  Every job keeps its progress in a checkpoint folder and can be stopped and started
again without losing or double counting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.metrics import count_at_least
from cartlens.operators import baskets as B
from cartlens.operators import rules as R
from cartlens.session import materialize
from cartlens.sources.tables import BASKET_LINES_SCHEMA
from cartlens.streaming.common import (
    latest_version,
    previous_version,
    publish_version,
    read_feed,
    read_latest,
    run_until_idle,
    start_file_sink,
    version_path,
)

# Lines may arrive up to two months after the purchase day; state for a
# (basket, item) pair is kept this long after a line of it arrived.  Event time is the arrival:
# purchase dates are typed text, and one mistyped future date would close all other baskets.
LATE_ARRIVAL = "62 days"
# So many lines of a batch, those of the least touched purchase months, look up their baskets one by one.
STRAY_LINES = 100_000


def _valid_stream(lines: DataFrame) -> DataFrame:
    return B.valid_purchase_lines(lines)


def touched_log(log: DataFrame, batch: DataFrame, basket: list[str]) -> DataFrame:
    """What ``log`` has on the baskets of ``batch``, with others of the months that it touches most.

    A few stray lines reach into most months of the past.  Their baskets are sent to the tasks that
    read the log, so those months aren't shuffled for them.
    """
    months = batch.groupBy("purchase_month").count().orderBy("count").collect()
    few, lines = [], 0
    for month, count in months:
        lines += count
        if lines <= STRAY_LINES:
            few.append(month)
    many = [month for month, _ in months[len(few):]]
    month = F.col("purchase_month")
    strays = F.broadcast(batch.where(month.isin(few)).select(basket).distinct())
    return log.where(month.isin(many)).unionByName(log.where(month.isin(few)).join(strays, basket, "left_semi"))


# -- ingest ------------------------------------------------------------------------------------


def start_grocery_ingest(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Validate, quarantine and de-duplicate the feed into ``out_dir/purchases``.

    Repeated deliveries are dropped across the whole stream with keyed de-duplication state
    on ``line_id`` (copies may come at any time, so that state has no expiry; use the
    RocksDB state store for large feeds).  Both outputs are exactly-once file sinks,
    purchases partitioned by purchase month.
    """
    lines = read_feed(spark, feed_dir, BASKET_LINES_SCHEMA, max_files_per_trigger)
    valid = (
        _valid_stream(lines)
        .dropDuplicates(["line_id"])
        .withColumn("purchase_month", F.trunc("purchase_date", "month"))
    )
    quarantine = B.quarantined_purchase_lines(lines)
    return [
        start_file_sink(valid, f"{out_dir}/purchases", f"{out_dir}/_checkpoints/purchases", "purchase_month"),
        start_file_sink(quarantine, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine"),
    ]


def read_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/purchases").select(
        "line_id", "member_number", "purchase_date", "item_description", "loaded_at"
    )


# -- item support ------------------------------------------------------------------------------


ITEM_COUNT_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])


def start_item_support(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Keep basket counts per item, and the basket total, current as lines arrive.

    Each line yields two keys: its (basket, item) pair and its basket alone (item null).
    Both are de-duplicated with state that expires ``LATE_ARRIVAL`` after the first line
    arrived, so a late line still lands in its own basket and a repeated line or a
    repeated item adds nothing.  The counts per key are then a running aggregate; the
    null key holds N.  Every micro-batch publishes the full count table as a new version.
    """
    valid = _valid_stream(read_feed(spark, feed_dir, BASKET_LINES_SCHEMA, max_files_per_trigger)).withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp")
    )
    # Both keys come from one row: a union would read every file of the feed twice.
    both = F.explode(F.array("item_description", F.lit(None).cast("string"))).alias("item")
    keys = valid.select("member_number", "purchase_date", "loaded_at", both)
    counts = (
        keys.withWatermark("loaded_at", LATE_ARRIVAL)
        .dropDuplicatesWithinWatermark(["member_number", "purchase_date", "item"])
        .groupBy("item")
        .count()
    )
    table = f"{out_dir}/item_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, table, batch_id)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/item_counts")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def read_item_support(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = read_latest(spark, f"{out_dir}/item_counts", ITEM_COUNT_SCHEMA)
    n = counts.where(F.col("item").isNull()).select(F.col("count").alias("n_baskets"))
    return (
        counts.where(F.col("item").isNotNull())
        .crossJoin(F.broadcast(n))
        .select("item", F.col("count").alias("basket_count"), (F.col("count") / F.col("n_baskets")).alias("support"))
    )


# -- basket assembly ------------------------------------------------------------------------


BASKET_REVISION_SCHEMA = (
    "member_number bigint, purchase_date date, revision bigint, lines array<struct<line_id: bigint, item: string>>, "
    "purchase_month date, batch bigint"
)


def start_basket_assembly(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Assemble member-day baskets from the stream, revising a basket when lines arrive late.

    Each batch appends the whole new state of the baskets that it changes to
    ``out_dir/basket_revisions``; the basket table is that log read with the newest revision per
    basket (an upsert resolved on read, so no file is ever rewritten).  A batch looks up its baskets
    in the log, so a late line or a copy finds its basket however old that is.  A replayed batch replaces its own revisions.
    """
    log_dir = f"{out_dir}/basket_revisions"
    basket = ["purchase_month", *B.BASKET_KEYS]
    line = F.struct("line_id", F.col("item_description").alias("item"))
    arrived = _valid_stream(read_feed(spark, feed_dir, BASKET_LINES_SCHEMA, max_files_per_trigger)).select(
        F.trunc("purchase_date", "month").alias("purchase_month"), *B.BASKET_KEYS, F.array(line).alias("lines"), F.lit(0).cast("bigint").alias("revision")
    )

    def revise(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = batch
        if batch_id > 0:
            log = session.read.schema(BASKET_REVISION_SCHEMA).parquet(log_dir).where(F.col("batch") < batch_id)
            known = batch.unionByName(touched_log(log.select(batch.columns), batch, basket))
        revised = revised_baskets(known, basket)
        revised.write.mode("overwrite").partitionBy("purchase_month").parquet(f"{log_dir}/batch={batch_id}")

    q = (
        arrived.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/baskets")
        .foreachBatch(revise)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def revised_baskets(known: DataFrame, basket: list[str]) -> DataFrame:
    """The next revision of every basket that has lines beyond those of its earlier revisions.

    ``known`` has ``*basket, lines, revision``: earlier revisions, and new lines as revision 0.
    """
    merged = known.groupBy(*basket).agg(
        F.sort_array(F.flatten(F.collect_list("lines"))).alias("all"),
        F.max("revision").alias("last"),
        F.max(F.when(F.col("revision") > 0, F.size("lines")).otherwise(0)).alias("before"),
    )
    # Copies of a line stand side by side.
    first = F.filter("all", lambda line, i: (i == 0) | (line["line_id"] != F.get("all", i - 1)["line_id"]))
    merged = merged.select(*basket, (F.col("last") + 1).alias("revision"), first.alias("lines"), "before")
    return merged.where(F.size("lines") > F.col("before")).drop("before")


def read_baskets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current baskets: the newest revision of each (member, day)."""
    log = spark.read.schema(BASKET_REVISION_SCHEMA).parquet(f"{out_dir}/basket_revisions")
    newest = log.groupBy(*B.BASKET_KEYS).agg(F.max_by("lines", "revision").alias("lines"))
    items = newest.select(*B.BASKET_KEYS, F.col("lines.item").alias("items"))
    return items.withColumns({"item_count": F.size("items"), "distinct_item_count": F.size(F.array_distinct("items"))})


# -- incremental cross-selling refresh -------------------------------------------------------


# ``load_day`` is null for an item that the basket held before the batch.
HELD_SCHEMA = "member_number bigint, purchase_date date, items array<struct<item: string, load_day: date>>, batch bigint, purchase_month date"
# Baskets holding both items, an item (right is null) or anything at all (both are null).
COUNT_SCHEMA = "left string, right string, baskets bigint"
# So many items and pairs, at most, are sent to every task to pick out their rows.
FREQUENT_PAIRS = 200_000


def start_cross_sell_refresh(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = 1,
    min_support=0.0015,
    min_zhang=0.2,
) -> list[StreamingQuery]:
    """Publish the cross-selling rules as they stand after every daily load of grocery lines.

    A load is a calendar day of ``loaded_at``.  What is kept between loads is which basket holds
    which item, and how many baskets hold each item and each pair.  A batch reads only the baskets
    that its lines touch, counts what is new in them and adds that to the stored counts, so its work
    follows the size of the load and the number of item pairs, not the history.  A batch of several
    days (after a stop, say) still gives each day its own rule table.

    A replayed batch starts from the same stored counts and replaces its own output, so nothing is
    counted twice.  ``loads`` is written last, and readers follow it, so they never see half a table.
    """
    held_dir, counts_dir = f"{out_dir}/held", f"{out_dir}/counts"
    lines = read_feed(spark, feed_dir, BASKET_LINES_SCHEMA, max_files_per_trigger)
    arrived = _valid_stream(lines).select(
        *B.BASKET_KEYS, F.col("item_description").alias("item"), F.to_date("loaded_at").alias("load_day"), F.trunc("purchase_date", "month").alias("purchase_month")
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"{held_dir}/batch={batch_id}"
        basket = ["purchase_month", *B.BASKET_KEYS]
        known = batch
        if latest_version(session, counts_dir, before=batch_id) is not None:
            log = session.read.schema(HELD_SCHEMA).parquet(held_dir).where(F.col("batch") < batch_id)
            came = F.explode(F.filter("items", lambda x: x["load_day"].isNotNull())).alias("came")
            earlier = touched_log(log.select(*basket, "items"), batch, basket).select(*basket, came)
            known = batch.unionByName(earlier.select(*basket, "came.item", F.lit(None).cast("date").alias("load_day")))
        grown_baskets(known, basket).write.mode("overwrite").partitionBy("purchase_month").parquet(own)

        grown = session.read.schema(HELD_SCHEMA).option("basePath", held_dir).parquet(own)
        came = grown.select(F.explode("items.load_day").alias("load_day")).where("load_day IS NOT NULL")
        days = [r[0] for r in came.distinct().orderBy("load_day").collect()]
        if not days:
            return
        stored = previous_version(session, counts_dir, batch_id, COUNT_SCHEMA)
        added = newly_held(grown)
        one_each = added.select("left", "right", F.lit(1).cast("bigint").alias("baskets"))
        totals = stored.unionByName(one_each).groupBy("left", "right").agg(F.sum("baskets").alias("baskets"))
        publish_version(totals, counts_dir, batch_id)

        # Only what can be frequent on some day of the batch is counted by day.
        n_before = stored.where("left IS NULL").agg(F.sum("baskets")).first()[0] or 0
        n_first = n_before + new_baskets(grown).where(F.col("load_day") == F.lit(days[0])).count()
        totals = session.read.schema(COUNT_SCHEMA).parquet(version_path(counts_dir, batch_id))
        enough = materialize(totals.where(count_at_least(F.col("baskets"), F.lit(n_first), min_support)).select("left", "right"))
        stored, added = rows_of_frequent([stored, added], enough)
        counted = daily_rule_counts(materialize(stored), materialize(added_counts(added)), days, min_support)
        rules = R.rules_table(R.keep_cross_sell(counted, min_zhang=min_zhang), ["load_day"])
        publish_version(rules, f"{out_dir}/rules", batch_id)
        loads = session.createDataFrame([(d,) for d in days], "load_day date")
        publish_version(loads.coalesce(1), f"{out_dir}/loads", batch_id)

    q = (
        arrived.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/rules")
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def grown_baskets(known: DataFrame, basket: list[str]) -> DataFrame:
    """All items of the baskets that got new ones, each with the ``load_day`` on which it came.

    ``known`` has a row per line, or per item held before, whose ``load_day`` is null and stays so.
    """
    came = F.when(F.count("load_day") == F.count("*"), F.min("load_day")).alias("load_day")
    items = known.repartition(*basket).groupBy(*basket, "item").agg(came)
    baskets = items.groupBy(*basket).agg(F.sort_array(F.collect_list(F.struct("item", "load_day"))).alias("items"), F.count("load_day").alias("new"))
    return baskets.where("new > 0").drop("new")


def new_baskets(baskets: DataFrame) -> DataFrame:
    """The ``load_day`` of each basket that held nothing before."""
    days = F.col("items.load_day")
    return baskets.where(~F.exists(days, lambda day: day.isNull())).select(F.array_min(days).alias("load_day"))


def newly_held(baskets: DataFrame) -> DataFrame:
    """A row for each item, pair of items or anything at all that a basket newly holds, with its load day.

    ``baskets`` has the ``items`` of all grown baskets, with the ``load_day`` on which each came, or
    null if it was counted before.  A pair counts from the day on which its second item came.
    """
    one = baskets.select("items", F.posexplode("items").alias("at", "a"))
    later = one.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    nothing = F.lit(None).cast("string")
    rows = (
        new_baskets(baskets).select("load_day", nothing.alias("left"), nothing.alias("right"))
        .unionByName(one.select("a.load_day", F.col("a.item").alias("left"), nothing.alias("right")))
        .unionByName(later.select(F.greatest("a.load_day", "b.load_day").alias("load_day"), F.col("a.item").alias("left"), F.col("b.item").alias("right")))
    )
    return rows.where("load_day IS NOT NULL")


def added_counts(held: DataFrame) -> DataFrame:
    """Baskets by load day that newly hold an item, a pair of items or anything at all."""
    return held.groupBy("load_day", "left", "right").agg(F.count("*").alias("baskets"))


def rows_of_frequent(tables: list[DataFrame], enough: DataFrame) -> list[DataFrame]:
    """The rows of ``tables`` on items and pairs that can be frequent on a day of the batch.

    Counts never fall, and neither does the number of baskets.  So what is too rare after the batch,
    measured by the baskets of its first day, is too rare on all of its days.  ``enough`` has the rest:
    few pairs, however many baskets there are.  Only when the first day has hardly any baskets are
    there many, and then all rows are kept.
    """
    if enough.count() > FREQUENT_PAIRS:
        return tables
    known = F.broadcast(enough.toDF("known_left", "known_right"))
    same = F.col("left").eqNullSafe(F.col("known_left")) & F.col("right").eqNullSafe(F.col("known_right"))
    return [rows.join(known, same, "left_semi") for rows in tables]


def daily_rule_counts(stored: DataFrame, added: DataFrame, days: list, min_support) -> DataFrame:
    """The four counts of every frequent pair, in both directions, at the end of each of ``days``.

    A count holds from one step to the next.  The number of baskets never falls, so a count that is
    too small when it is reached stays so until the next step, and is left out before days are listed.
    """
    steps = stored.select("left", "right", F.lit(None).cast("date").alias("load_day"), "baskets").unionByName(added.select("left", "right", "load_day", "baskets"))
    # What was stored comes first, and holds on the first day unless that day adds to it.
    w = Window.partitionBy("left", "right").orderBy("load_day")
    first, last = F.lit(days[0]), F.lit(days[-1])
    until = F.coalesce(F.date_sub(F.lead("load_day").over(w), 1), last)
    grown = steps.select("left", "right", F.coalesce("load_day", first).alias("since"), until.alias("until"), F.sum("baskets").over(w).alias("n")).where("since <= until")
    each_day = F.explode(F.sequence("since", "until")).alias("load_day")
    totals = materialize(grown.where("left IS NULL").select(each_day, F.col("n").alias("n_baskets")).where(F.col("load_day").isin(days)))

    def frequent(counts: DataFrame) -> DataFrame:
        enough = count_at_least(F.col("n"), F.col("n_baskets"), min_support)
        reached = counts.join(F.broadcast(totals.withColumnRenamed("load_day", "since")), "since").where(enough).drop("n_baskets")
        return reached.select("left", "right", "n", each_day).join(F.broadcast(totals), "load_day").where(enough)

    items = frequent(grown.where("left IS NOT NULL AND right IS NULL"))
    items = materialize(items.select("load_day", F.col("left").alias("item"), F.col("n").alias("item_baskets")))
    pairs = frequent(grown.where("right IS NOT NULL"))
    for side in ("left", "right"):
        pairs = pairs.join(items.withColumnsRenamed({"item": side, "item_baskets": f"{side}_baskets"}), ["load_day", side])
    both = F.explode(F.array(*(
        F.struct(F.array(a).alias("antecedent"), F.array(c).alias("consequent"), F.col(f"{a}_baskets").alias("antecedent_count"), F.col(f"{c}_baskets").alias("consequent_count"))
        for a, c in (("left", "right"), ("right", "left"))
    )))
    return pairs.select("load_day", "n_baskets", F.col("n").alias("joint_count"), both.alias("r")).select("load_day", "n_baskets", "joint_count", "r.*")


def read_cross_sell_rules(spark: SparkSession, out_dir: str, load_day=None) -> DataFrame:
    """The rules as they stood after ``load_day``, or after the last load."""
    loads = spark.read.schema("load_day date, version bigint").parquet(f"{out_dir}/loads")
    wanted = loads if load_day is None else loads.where(F.col("load_day") == F.lit(load_day))
    day, version = wanted.agg(F.max(F.struct("load_day", "version")).alias("last")).select("last.*").first()
    rules = spark.read.parquet(version_path(f"{out_dir}/rules", version))
    return rules.where(F.col("load_day") == F.lit(day)).drop("load_day")


__all__ = [
    "read_baskets",
    "read_cross_sell_rules",
    "read_item_support",
    "read_purchases",
    "run_until_idle",
    "start_basket_assembly",
    "start_cross_sell_refresh",
    "start_grocery_ingest",
    "start_item_support",
]
