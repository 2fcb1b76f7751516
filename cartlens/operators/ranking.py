"""Exact global ranks and running sums without funnelling rows through one task.

``Window.orderBy(...)`` with no partition moves every row into a single partition.  Here
the rows are range-partitioned on the sort key instead, sorted inside each partition and
checkpointed, which pins one total order.  A pass over that table counts rows (and sums a
value) per partition; the small per-partition table gives each partition its offset, and
a vectorized pass adds the offset to the position inside the partition.  The rank is exact;
the only single-task step touches one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.session import checkpoint_in_order

_PART = "_part"


def _target_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "row_number",
    running_sum_of: str | None = None,
    running_sum_col: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position_col`` following ``order`` (which must break every tie).

    With ``running_sum_of``, also add ``running_sum_col``: the sum of that column over all rows
    up to and including the current one in that order.  Null values add nothing.
    """
    n_parts = partitions or _target_partitions(df)
    ordered = checkpoint_in_order(
        df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).withColumn(_PART, F.spark_partition_id())
    )
    aggs = [F.count("*").alias("_rows")]
    if running_sum_of is not None:
        aggs.append(F.coalesce(F.sum(running_sum_of), F.lit(0)).cast("double").alias("_sum"))
    else:
        aggs.append(F.lit(0.0).alias("_sum"))
    per_part = ordered.groupBy(_PART).agg(*aggs)
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("_rows").over(w), F.lit(0)).cast("bigint").alias("_row_offset"),
        F.coalesce(F.sum("_sum").over(w), F.lit(0.0)).alias("_sum_offset"),
    )
    # One row per partition: bounded by the partition count, so always broadcast.
    joined = ordered.join(F.broadcast(offsets), _PART)

    out_fields = list(joined.schema.fields) + [T.StructField(position_col, T.LongType(), False)]
    if running_sum_of is not None:
        out_fields.append(T.StructField(running_sum_col, T.DoubleType(), True))
    schema = T.StructType(out_fields)
    value_col = running_sum_of

    def number(batches):
        # Batches of one partition arrive in partition order, which is the sort order.
        done_rows: dict[int, int] = {}
        done_sums: dict[int, float] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf[_PART].iloc[0])
            start = done_rows.get(part, 0)
            base = pdf["_row_offset"].astype("int64") + start
            pdf[position_col] = base.to_numpy() + np.arange(1, len(pdf) + 1, dtype="int64")
            done_rows[part] = start + len(pdf)
            if value_col is not None:
                values = pd.to_numeric(pdf[value_col], errors="coerce").astype("float64").fillna(0.0)
                running = values.cumsum() + done_sums.get(part, 0.0)
                pdf[running_sum_col] = pdf["_sum_offset"] + running
                done_sums[part] = float(running.iloc[-1])
            yield pdf

    numbered = joined.mapInPandas(number, schema)
    keep = [c for c in numbered.columns if c not in (_PART, "_row_offset", "_sum_offset")]
    return numbered.select(*keep)


def dense_ordinal(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """0-based position of each distinct value of ``col`` in ascending (binary) order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return ordered_positions(distinct, [F.col(col).asc()], position_col="_pos").select(
        col, (F.col("_pos") - 1).cast("int").alias(index_col)
    )
