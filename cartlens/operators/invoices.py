"""Invoice-line preparation: well-formedness checks, cleaning, line amounts and profiles.

Cleaning removes lines with a zero or negative price or quantity; a null price does not
compare, so such lines stay.  Cancellations and returns are therefore dropped rather than
netted against sales.  Exact repeats are kept: the feed cannot tell a repeated delivery
from two identical purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ranking import ordered_positions

INVOICE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "received_at",
)

AMOUNT_TYPE = "decimal(38,4)"

# The invoice number is digits, optionally after one leading letter (C = cancellation).
INVOICE_NO_SHAPE = r"^[A-Za-z]?[0-9]+\z"

# Columns an invoice line cannot do without, checked in this order.
REQUIRED_INVOICE_FIELDS = ("invoice_no", "stock_code", "quantity", "invoice_ts", "country")


def line_amount() -> F.Column:
    """``quantity x unit_price`` as an exact decimal; null when the price is null."""
    return (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(AMOUNT_TYPE)


def with_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("amount", line_amount())


def check_invoice_lines(lines: DataFrame) -> DataFrame:
    """Add ``failed_rule`` (null for a well-formed line) to raw invoice lines."""
    rule = None
    for field in REQUIRED_INVOICE_FIELDS:
        cond = F.col(field).isNull()
        rule = F.when(cond, F.lit(f"{field}_missing")) if rule is None else rule.when(cond, F.lit(f"{field}_missing"))
    rule = rule.when(~F.col("invoice_no").rlike(INVOICE_NO_SHAPE), F.lit("invoice_no_malformed"))
    return lines.withColumn("failed_rule", rule)


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines, all nine columns unchanged, plus ``is_cancellation`` and ``amount``."""
    return (
        check_invoice_lines(lines)
        .where(F.col("failed_rule").isNull())
        .select(
            *INVOICE_COLUMNS,
            F.col("invoice_no").startswith("C").alias("is_cancellation"),
            line_amount().alias("amount"),
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    return check_invoice_lines(lines).where(F.col("failed_rule").isNotNull())


def keep_positive(lines: DataFrame, cols=("unit_price", "quantity")) -> DataFrame:
    """Drop lines where any of ``cols`` is zero or negative; nulls stay."""
    cond = None
    for c in cols:
        keep = (F.col(c) > 0) | F.col(c).isNull()
        cond = keep if cond is None else cond & keep
    return lines.where(cond)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines: positive price and quantity (null price kept), with the line amount."""
    return with_amount(keep_positive(lines.select(*INVOICE_COLUMNS)))


PROFILE_COLUMNS = ("quantity", "unit_price", "customer_id")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def staged_values(lines: DataFrame, home_country: str, cols=PROFILE_COLUMNS) -> DataFrame:
    """``stage, column_name, value`` for stages raw, cleaned and segment, in one scan.

    A line belongs to every stage it qualifies for, so the raw table is read once and
    exploded into at most three stage rows instead of being scanned three times.
    """
    cleaned = ((F.col("unit_price") > 0) | F.col("unit_price").isNull()) & (
        (F.col("quantity") > 0) | F.col("quantity").isNull()
    )
    stages = F.array_compact(
        F.array(
            F.lit("raw"),
            F.when(cleaned, F.lit("cleaned")),
            F.when(cleaned & (F.col("country") == F.lit(home_country)), F.lit("segment")),
        )
    )
    exploded = lines.select(F.explode(stages).alias("stage"), *[F.col(c).cast("double").alias(c) for c in cols])
    return exploded.unpivot(["stage"], list(cols), "column_name", "value")


def exact_quantiles(values: DataFrame, groups: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` in each group, interpolated linearly at ``(n - 1) q``.

    Equal values are counted first, and running counts over the sorted values tell which of them
    stand at the wanted places.  No task holds all values of a group, however many differ; the
    groups themselves should be few.
    """
    counts = values.where("value IS NOT NULL").groupBy(*groups, "value").agg(F.count("*").alias("n"))
    order = [F.col(c) for c in (*groups, "value")]
    placed = ordered_positions(counts, order, position_col="_row", running_sum_of="n", running_sum_col="upto")
    sizes = placed.groupBy(*groups).agg(F.min(F.col("upto") - F.col("n")).alias("before"), F.sum("n").alias("size"))
    in_group = placed.join(F.broadcast(sizes), groups).withColumn("last", F.col("upto") - F.col("before") - 1)
    found, out = [], []
    for name, q in quantiles.items():
        at = (F.col("size") - 1) * F.lit(q)
        for end, place in (("low", F.floor(at)), ("high", F.ceil(at))):
            here = (place <= F.col("last")) & (place > F.col("last") - F.col("n"))
            found.append(F.max(F.when(here, F.col("value"))).alias(f"{name}_{end}"))
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        out.append((low + (high - low) * (at - F.floor(at))).alias(name))
    return in_group.groupBy(*groups, "size").agg(*found).select(*groups, *out)


def numeric_profile(lines: DataFrame, home_country: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per stage and numeric column.

    ``exact`` quartiles interpolate linearly at ``(n - 1) q``; otherwise ``percentile_approx``
    with ``accuracy`` returns stored values within ``1/accuracy`` of the exact rank.  Nulls are
    ignored.  Every (stage, column) pair gets a row.
    """
    values = staged_values(lines, home_country)
    approx = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    quartiles = [] if exact else [approx[i].alias(name) for i, name in enumerate(QUARTILES)]
    stats = values.groupBy("stage", "column_name").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *quartiles,
    )
    if exact:
        stats = stats.join(exact_quantiles(values, ["stage", "column_name"], QUARTILES), ["stage", "column_name"], "left")
    names = lambda values: F.explode(F.array(*map(F.lit, values)))
    every = lines.sparkSession.range(1).select(names(["raw", "cleaned", "segment"]).alias("stage"))
    every = every.select("stage", names(PROFILE_COLUMNS).alias("column_name"))
    return every.join(stats, ["stage", "column_name"], "left").select(
        "stage",
        "column_name",
        F.coalesce("value_count", F.lit(0).cast("bigint")).alias("value_count"),
        "mean",
        F.when(F.col("value_count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )
