"""Sharding by extendible hashing: shards of bounded size that need no re-dealing of all rows.

A row's shard is named by the leading bits of its key's hash.  Only a bucket over the byte limit
is split on one more bit, so a growing table splits a few shards and leaves the others as they
are.  All work is DataFrame aggregations over (hash, bytes); the rows themselves don't move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize

SHARD_BYTES = 64 << 20
# Bits that one pass over the sizes may add.
BITS_PER_PASS = 8


def _prefix(hashed: Column, bits: Column) -> Column:
    """The leading ``bits`` bits; a shift by 64 would shift by nothing, so 0 bits stand apart."""
    return F.when(bits == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", hashed, (64 - bits).cast("int")))


def shard_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shards for ``sizes`` (hash long, bytes long): bits, prefix, shard_bytes, shard_rows.

    Every shard holds at most ``limit`` bytes, unless all its rows share one hash: such rows
    can't be told apart by further bits and stay together.
    """
    found, pending, depth = [], sizes, 0
    while depth <= 64:
        last = min(depth + BITS_PER_PASS, 64)
        levels = pending.select("hash", "bytes", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("bits"))
        cells = materialize(
            levels.groupBy("bits", _prefix(F.col("hash"), F.col("bits")).alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"), F.min("hash").alias("least"), F.max("hash").alias("most"))
            .withColumn("full", (F.col("shard_bytes") > limit) & (F.col("least") != F.col("most")))
        )
        over = cells.filter("full").select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        parent = F.when(cells.bits == 1, F.lit(0)).otherwise(F.call_function("shiftright", cells.prefix, F.lit(1)))
        fits = cells.filter(~F.col("full"))
        split = fits.join(over, (fits.bits == over.bits) & (parent == over.parent), "left_semi")
        found.append((fits.filter(F.col("bits") == depth).unionByName(split) if depth == 0 else split).select("bits", "prefix", "shard_bytes", "shard_rows"))
        rest = cells.filter(F.col("full") & (F.col("bits") == last)).select("prefix")
        if last == 64 or rest.isEmpty():
            break
        pending = pending.join(rest, _prefix(F.col("hash"), F.lit(last)) == rest.prefix, "left_semi")
        depth = last
    return materialize(reduce(DataFrame.unionByName, found))


def assign_shards(rows: DataFrame, keys: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``shard``, ``shard_bytes`` and ``shard_rows`` to every row.

    ``shard`` is the bucket's hash prefix in binary digits, empty while one shard is enough.
    Rows with equal ``keys`` (nulls count as equal) are in the same shard, so only a shard of a
    single key can pass the limit.  A null ``size`` counts as 0 bytes.  Columns of ``rows`` with
    the names of the new ones are replaced.
    """
    new = ("n_bytes", "shard", "shard_bytes", "shard_rows")
    hashed = F.xxhash64(*(F.col(f"`{k}`") for k in keys))
    sized = rows.select(hashed.alias("hash"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    directory = shard_directory(materialize(sized), limit)
    depths = [r.bits for r in directory.select("bits").distinct().collect()]  # 65 values at most
    named = directory.withColumn("shard", F.when(F.col("bits") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0"))))
    # Each row looks itself up once per depth in use; exactly one of these lookups has a match.
    depth = F.explode(F.array(*(F.lit(d) for d in depths or [0])))
    # Packing the row keeps its columns apart from those needed here, whatever they are called.
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in new)).alias("row")
    lookups = rows.select(row, F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), hashed.alias("hash"), depth.alias("bits"))
    lookups = lookups.select("row", "n_bytes", "bits", _prefix(F.col("hash"), F.col("bits")).alias("prefix"))
    return lookups.join(named, ["bits", "prefix"]).select("row.*", *new)


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write one folder ``shard=<bits>`` for each shard, as Parquet."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into shards of at most 64 MiB of text.

    Columns: doc_id, n_bytes, shard, shard_bytes, shard_rows.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.octet_length("text").alias("size"))
    return assign_shards(docs, ["doc_id"], F.col("size")).drop("size")
