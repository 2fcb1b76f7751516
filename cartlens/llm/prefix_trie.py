"""A trie of conversations: every distinct run of first turns, with totals of all below it.

Chats that branch from shared openings repeat those turns in a training set.  The trie shows
each shared opening once, with the conversations that begin with it and the text it would save
to store or train on it once.

The trie is built by van Emde Boas recursion.  Sequences are cut at half their depth and the cut
prefixes are named; the upper halves and the forests below the cuts are then cut again, all in the
same Spark job, until pieces hold one turn.  So a trie of depth D takes about log2(D) jobs, however
long its longest conversation is.  Totals go back up the same way: where two halves meet, each root
of the lower forest adds its total to its ancestors in the upper trie.

Names are 128-bit digests of what they stand for, so equal prefixes get equal names without a
shuffle, and no group of equal conversations ever has to meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

# Turns of one conversation that a task handles together when totals go up.
SPAN = 4096
# Conversation ids are joined to text in ranges of this many ids before they are hashed.
ID_RANGE_BITS = 12


def number_turns(conversations: DataFrame) -> DataFrame:
    """Conversation turns as ``conv_id, position`` (from 1, no gaps), ``turn_name, n_chars``.

    Turns follow ``turn``, null first; ties follow role and text, so equal rows stay separate turns.
    A null role or text counts as empty.  Rows without a ``conv_id`` belong to no conversation and
    are left out.  Long conversations are numbered in several tasks.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    turn = F.col("turn").asc_nulls_first()
    name = _name(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    # The id gives the task in its upper bits and the row's place in the task in the lower 33.
    placed = materialize(
        turns.repartitionByRange("conv_id", turn)
        .sortWithinPartitions("conv_id", turn, "role", "text")
        .select("conv_id", name.alias("turn_name"), F.length("text").cast("long").alias("n_chars"), F.monotonically_increasing_id().alias("place"))
    ).withColumn("task", F.shiftright("place", 33))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("conv_id", "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    runs = runs.select("conv_id", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    position = F.col("place") - F.col("first") + F.col("before") + 1
    return placed.join(runs, ["conv_id", "task"]).select("conv_id", position.alias("position"), "turn_name", "n_chars")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct run of first turns, from the root, which has none.

    ``turns`` is as ``number_turns`` gives it; ``conversations`` lists every ``conv_id`` once, also
    those without turns, which end at the root.  Without conversations there is no node.

    Columns: ``conv_id`` (the smallest that begins with these turns), ``depth`` (how many turns),
    ``parent_conv_id``, ``n_convs`` (conversations that begin with them), ``n_children``,
    ``n_leaves`` (childless nodes from here on down), ``saved_tokens`` (from here on down, characters
    of each node's last turn times its conversations but one) and ``ends_sha256`` (digest of the
    ids, ascending and joined by commas, of conversations that end here).
    """
    longest = turns.agg(F.max("position")).first()[0] or 0
    cuts = longest.bit_length()
    paths = _name_prefixes(turns, conversations, cuts)

    nodes = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars")
    )
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = materialize(nodes.join(above, ["conv_id", "depth"], "left"))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    own = nodes.withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars")}
    )
    totals = _graft_totals(own, paths, cuts)

    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("depth"))
    last = conversations.select("conv_id").join(lengths, "conv_id", "left").fillna(0, ["depth"])
    ends = _hash_ends(last.join(paths, ["conv_id", "depth"]).select("node", "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        totals.join(ends, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def _name(content: Column) -> Column:
    return F.unhex(F.md5(content))


def _name_prefixes(turns: DataFrame, conversations: DataFrame, cuts: int) -> DataFrame:
    """``conv_id, depth, node, n_chars`` for all first turns of every conversation, from none to all."""
    # runs[k] names each full run of 2^k turns that begins at a multiple of 2^k.
    runs = [turns.select("conv_id", (F.col("position") - 1).alias("at"), F.col("turn_name").alias("name"), "n_chars")]
    odd = F.col("at") % 2 == 1
    for _ in range(1, cuts):
        halves = runs[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("upper"), F.max(F.when(odd, F.struct("name", "n_chars"))).alias("lower")
        )
        full = halves.filter("lower IS NOT NULL")
        runs.append(materialize(full.select("conv_id", "at", _name(F.concat("upper", "lower.name")).alias("name"), "lower.n_chars")))

    # Cut at half depth: the upper half keeps its root, the lower one hangs from the cut prefix.
    roots = conversations.select(
        "conv_id", F.lit(0).cast("long").alias("at"), _name(F.lit("")).alias("node"), F.lit(0).cast("long").alias("n_chars")
    )
    for run in reversed(runs[:cuts]):
        upper = run.filter(~odd).select("conv_id", F.shiftright("at", 1).alias("at"), "name", F.col("n_chars").alias("last"))
        top = F.struct((F.col("at") * 2).alias("at"), "node", "n_chars")
        below = F.struct(
            (F.col("at") * 2 + 1).alias("at"), _name(F.concat("node", "name")).alias("node"), F.col("last").alias("n_chars")
        )
        both = F.when(F.col("name").isNull(), F.array(top)).otherwise(F.array(top, below))
        roots = roots.join(upper, ["conv_id", "at"], "left").select("conv_id", F.inline(both))
    return materialize(roots.withColumnRenamed("at", "depth"))


def _graft_totals(nodes: DataFrame, paths: DataFrame, cuts: int) -> DataFrame:
    """Turn each node's own ``n_leaves`` and ``saved_tokens`` into those of its whole subtree."""
    sums = ("n_leaves", "saved_tokens")
    totals = materialize(nodes)
    for k in range(cuts):
        half = 1 << k
        span = min(half, SPAN)
        depth = F.col("depth")
        # Roots of lower forests, and the tries of `half` levels right above them.
        first = F.explode(F.sequence(depth - half, depth - 1, F.lit(span).cast("long")))
        lower = totals.filter(depth % (2 * half) == half).select("conv_id", first.alias("first"), *sums)
        lower = lower.select("conv_id", F.expr(f"first div {span}").alias("part"), *sums)
        upper = paths.filter(depth % (2 * half) < half).select("conv_id", F.expr(f"depth div {span}").alias("part"), "node")
        gained = upper.join(lower, ["conv_id", "part"]).groupBy("node").agg(*(F.sum(c).alias(f"more_{c}") for c in sums))
        grown = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums}
        totals = materialize(totals.join(gained, "node", "left").withColumns(grown).select(totals.columns))
    return totals


def _hash_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 over each node's ``conv_id`` values, ascending, comma-joined.

    Ids become text in ranges, many tasks at once; only the hashing itself goes through a node's
    ids in order, holding one range at a time.
    """
    ranges = ends.groupBy("node", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for part in parts:
            done = []
            for key, ids in zip(part["node"], part["ids"]):
                if key != node:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInPandas(digest, "node binary, ends_sha256 string")
