"""Groups of near-duplicate documents: MinHash signatures, a multi-index join and exact checks.

A document's set of 5-word shingles gives 32 minima, its signature; two signatures are as far
apart as the number of places in which they differ.  The signature is split into eight chunks
of four.  If two differ in at most 15 places, one chunk differs in at most one (pigeonhole), so
each chunk is looked up under all four ways to leave one place out: no pair within that
distance is missed.  At a similarity of 0.75 fewer than 1 pair in 10,000 shares no such key.

Documents that meet are linked only if their full sets are similar enough.  Two sets have no
more in common than what either shares with any other set, so counting the shingles that occur
elsewhere too rules out many pairs at once, and with them whole documents.  A bitmap of each
set, in which every shingle flips one bit, rules out more: two sets differ in at least as many
shingles as their bitmaps differ in bits.  Neither rules out a similar pair.  As only the groups
matter, each document is first compared with one leader of its keys, the one with the fewest
shingles of its own.  What is still apart is then compared with every document of another group
under its keys that isn't ruled out; a group is never paired with itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartlens.llm.arrow_text import split_words, text_slices
from cartlens.session import materialize

SHINGLE_WORDS = 5
CHUNKS, CHUNK_PLACES = 8, 4
SIMILAR_PERCENT = 75
LEADER_ROUNDS = 2
BITMAP_LONGS = 16
_ODD = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, CHUNKS * CHUNK_PLACES, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, end to end, and their splits."""
    words = split_words(texts, lower_ascii=True)
    own = np.fromiter(map(xxh3_64_intdigest, words.values.to_pylist()), np.uint64, len(words.values))
    names, sizes = own[words.codes], np.diff(words.splits)
    left = np.repeat(words.splits[1:], sizes) - np.arange(len(names))
    whole = np.repeat(sizes < SHINGLE_WORDS, sizes) & (left == np.repeat(sizes, sizes))
    starts = np.flatnonzero((left >= SHINGLE_WORDS) | whole)
    hashes = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([names, np.zeros(SHINGLE_WORDS, np.uint64)])
    for j in range(SHINGLE_WORDS):
        hashes = hashes * _ODD[0] + np.where(left[starts] > j, padded[starts + j], np.uint64(j))
    hashes = _mixed(hashes)
    text = np.searchsorted(words.splits, starts, side="right") - 1
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[first], np.searchsorted(text[first], np.arange(len(texts) + 1))


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set sizes, two fingerprints of the whole set, and the keys of the signature's chunks."""
    for batch in text_slices(batches, "text"):
        hashes, splits = shingle_sets(batch.column("text"))
        sizes = np.diff(splits)
        some = np.flatnonzero(sizes)
        keys = np.zeros((len(some), CHUNKS * CHUNK_PLACES), np.uint64)
        prints = np.zeros((2, len(sizes)), np.uint64)
        if len(some):
            at = splits[:-1][some]
            minima = np.stack([np.minimum.reduceat(_mixed(hashes * m), at) for m in _ODD], axis=1)
            for place in range(CHUNKS * CHUNK_PLACES):
                chunk = place - place % CHUNK_PLACES
                for other in range(chunk, chunk + CHUNK_PLACES):
                    if other != place:
                        keys[:, place] = keys[:, place] * _ODD[1] + minima[:, other]
                keys[:, place] = _mixed(keys[:, place] + np.uint64(place))
            for k in range(2):
                prints[k, some] = np.add.reduceat(_mixed(hashes ^ _ODD[k]), at)
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
        columns = [batch.column("doc_id"), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "a", "b", "keys"])


def _shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full sets with their bitmaps."""
    for batch in text_slices(batches, "text"):
        hashes, splits = shingle_sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(hashes.view(np.int64)))
        some, flips = np.flatnonzero(np.diff(splits)), np.uint64(1) << (hashes & np.uint64(63))
        bits, place = np.zeros((len(splits) - 1, BITMAP_LONGS), np.uint64), hashes >> np.uint64(6) & np.uint64(BITMAP_LONGS - 1)
        for k in range(BITMAP_LONGS if len(some) else 0):
            bits[some, k] = np.bitwise_xor.reduceat(np.where(place == k, flips, np.uint64(0)), splits[:-1][some])
        bitmaps = pa.FixedSizeListArray.from_arrays(pa.array(bits.reshape(-1).view(np.int64)), BITMAP_LONGS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, bitmaps], ["id", "shingles", "bitmap"])


def _similar(common: Column, x: Column, y: Column) -> Column:
    """Whether sets of sizes ``x`` and ``y`` with ``common`` shingles in common are linked."""
    return F.lit(100) * common >= F.lit(SIMILAR_PERCENT) * (x + y - common)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (x, y and other columns) whose full sets are similar enough."""
    x, y = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s_{c}")) for c in "xy")
    both = pairs.join(x, "x").join(y, "y")
    common = F.size(F.array_intersect("s_x", "s_y"))
    return both.filter(_similar(common, F.size("s_x"), F.size("s_y"))).select(pairs.columns)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, group) for each id in ``links`` (x, y): the smallest id reachable over them."""
    both = materialize(links.select("x", "y").union(links.select("y", "x")).distinct())
    groups = both.groupBy(F.col("x").alias("id")).agg(F.least("id", F.min("y")).alias("group"))
    while True:
        near = both.join(groups, both.x == groups.id).groupBy("y").agg(F.min("group").alias("near"))
        lower = groups.join(near, groups.id == near.y).select("id", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        # Follow the new group's own group as well, which halves the remaining way.
        onward = lower.select(F.col("id").alias("group"), F.col("group").alias("next"))
        groups = materialize(lower.join(onward, "group").select("id", "old", F.least("group", "next").alias("group")))
        if groups.filter("group < old").isEmpty():
            return groups.select("id", "group")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose 5-word shingle sets have a similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (true for that document).  Words are separated by ASCII white space and
    compared with A-Z lower-cased.  A text of fewer than five words is one shingle; a null or
    blank text has none and is linked with nothing.  ``doc_id`` is expected to be unique; rows
    without one are kept and get no component.  Other columns play no part.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(docs.mapInArrow(_signed, f"doc_id {kind}, n_shingles long, a long, b long, keys array<long>"))
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node, so a text with many copies is compared once.
    nodes = materialize(filled.groupBy("n_shingles", "a", "b").agg(F.min("doc_id").alias("id")))
    members = signed.select(F.col("doc_id").alias("id"), "keys").join(nodes.select("id"), "id").select("id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").count().filter("count > 1")
    met = materialize(members.join(shared, "key").select("key", "id"))
    known = met.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(docs.join(known, "doc_id", "left_semi").mapInArrow(_shingled, f"id {kind}, shingles array<long>, bitmap array<long>"))

    alone = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    alone = alone.filter("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    bits = [f"b{k}" for k in range(BITMAP_LONGS)]
    sizes = sets.select("id", F.size("shingles").cast("long").alias("n"), *(F.col("bitmap")[k].alias(b) for k, b in enumerate(bits))).join(alone, "id", "left")
    sizes = sizes.select("id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"), *bits)
    sizes = materialize(sizes.filter(_similar(F.col("common"), F.col("n"), F.col("common"))))
    met = materialize(met.join(sizes, "id"))
    differ = reduce(add, (F.bit_count(F.col(b).bitwiseXOR(F.col(f"other.{b}"))) for b in bits))
    most = F.shiftright(F.col("n") + F.col("other.n") - differ, 1)
    possible = _similar(F.least("common", "other.common", most), F.col("n"), F.col("other.n"))

    groups = sizes.select("id", F.col("id").alias("group"))
    for turn in range(LEADER_ROUNDS + 1):
        grouped = met.join(groups, "id").select("key", "group", F.struct("id", "group", "n", "common", *bits).alias("other"))
        order = F.struct((F.col("other.n") - F.col("other.common")) / F.col("other.n") if turn == 0 else F.lit(0), F.xxhash64("other.id", F.lit(turn)))
        # Only keys under which documents of several groups meet have anything left to compare.
        several = grouped.groupBy("key").agg(F.min_by("other", order).alias("leader"), F.min("group").alias("low"), F.max("group").alias("high"))
        several = several.filter("low < high").select("key", "leader")
        apart = grouped.join(several, "key").filter("group != leader.group").select("key", "other.*", "leader")
        if turn < LEADER_ROUNDS:
            pairs = apart.withColumnRenamed("leader", "other").filter(possible)
            pairs = pairs.groupBy("id", "group", F.struct("other.id", "other.group").alias("other")).count()
            pairs = pairs.groupBy(F.col("id").alias("x"), "group").agg(F.max_by("other", "count").alias("other"))
            pairs = pairs.select("x", F.col("other.id").alias("y"), "group", F.col("other.group").alias("near"))
        else:
            # Of two documents outside the leader's group, one looks for the other.
            once = (F.col("other.group") == F.col("leader.group")) | (F.col("group") < F.col("other.group"))
            pairs = apart.join(grouped.select("key", "other"), "key").filter((F.col("group") != F.col("other.group")) & once & possible)
            pairs = pairs.select(F.col("id").alias("x"), F.col("other.id").alias("y"), "group", F.col("other.group").alias("near")).distinct()
        links = materialize(_linked(pairs, sets).select(F.col("group").alias("x"), F.col("near").alias("y")).distinct())
        if links.isEmpty():
            continue
        merged = smallest_reachable(links).select(F.col("id").alias("group"), F.col("group").alias("into"))
        groups = materialize(groups.join(merged, "group", "left").select("id", F.coalesce("into", "group").alias("group")))
    named = nodes.join(groups, "id", "left").select("n_shingles", "a", "b", F.coalesce("group", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "a", "b").join(named, ["n_shingles", "a", "b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
