"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and sent to all tasks; every vector is then put into a
leaf.  A query visits leaves best bin first: a priority queue holds the branches not taken yet,
closest centre first.  How many leaves it visits is calibrated on the sample, by widening the
visit until the wanted recall is reached; a query whose leaves hold too few rows goes on.
Spark brings queries and leaves together in blocks of bounded size, and each block is scored
exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize

SAMPLE_ROWS = 20_000
BRANCHES, LEAF_ROWS = 8, 64
CALIBRATION_QUERIES = 200
RECALL = 0.97
BLOCK_ROWS = 4096


class KMeansTree:
    """Centres by node; leaves are numbered.  Vectors get one more component, which makes the
    closest of them by distance the one of the largest inner product."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 5):
        self.longest, self.random = longest, np.random.default_rng(seed)
        self.children: list[np.ndarray | None] = []
        self.centres: list[np.ndarray | None] = []
        self.leaf: dict[int, int] = {}
        self._grow(self.lifted(sample))
        self.leaves, self.visits = len(self.leaf), 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.children)
        self.children.append(None)
        self.centres.append(None)
        if len(rows) > LEAF_ROWS:
            centres = rows[self.random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                nearest = self._nearest(rows, centres)
                centres = np.stack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
            nearest = self._nearest(rows, centres)
            used = np.unique(nearest)
            if len(used) > 1:
                self.centres[node] = centres[used]
                self.children[node] = np.array([self._grow(rows[nearest == k]) for k in used])
                return node
        self.leaf[node] = len(self.leaf)
        return node

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, always following the closest centre."""
        found, rows = np.zeros(len(vectors), np.int32), self.lifted(vectors)
        open_nodes = [(0, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if self.children[node] is None:
                found[at] = self.leaf[node]
            elif len(at):
                nearest = self._nearest(rows[at], self.centres[node])
                open_nodes += [(child, at[nearest == k]) for k, child in enumerate(self.children[node])]
        return found

    def search(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        length = np.sqrt((query**2).sum())
        target = np.append(query * (self.longest / length), 0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node] is None:
                yield self.leaf[node]
            else:
                for far, child in zip(((self.centres[node] - target) ** 2).sum(axis=1), self.children[node]):
                    heapq.heappush(queue, (far, int(child)))

    def visited(self, query: np.ndarray, held: np.ndarray, least: int) -> Iterator[int]:
        """The calibrated number of leaves, and more until they hold ``least`` rows (``held``: rows by leaf)."""
        rows = 0
        for n, leaf in enumerate(self.search(query)):
            if n >= self.visits and rows >= least:
                break
            rows += held[leaf]
            yield leaf

    def calibrate(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Widen the visit until the mean recall on the sample's own queries is reached."""
        leaf, share = self.assign(sample), np.zeros(self.leaves)
        queries = sample[:CALIBRATION_QUERIES]
        for i, query in enumerate(queries):
            scores = sample @ query
            scores[i] = -np.inf
            best = leaf[np.argsort(-scores)[:k]]
            place = np.argsort(np.fromiter(self.search(query), np.int64, self.leaves))
            share += np.bincount(place[best], minlength=self.leaves) / max(len(best), 1)
        reached = np.cumsum(share) / max(len(queries), 1)
        self.visits = min(int(np.searchsorted(reached, recall)) + 1, self.leaves)


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for each row with ``is_query``, itself left out.

    Returns query_id, rank (from 1), vec_id and score (in double precision); equal scores go to
    the smaller id.  Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do rows without an id.  A shorter vector counts as if zeros followed.
    ``key`` is expected to be unique.  The tree is fitted on at most 20,000 rows; all rows are
    searched.  Other columns play no part.
    """
    spark = rows.sparkSession
    values = F.col(vector).cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    vectors = rows.filter(F.col(key).isNotNull() & good).select(F.col(key).cast("long").alias("vec_id"), values.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    bounds = vectors.agg(F.max(F.size("v")).alias("size"), F.max(norm).alias("longest")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if bounds["size"] is None:
        return spark.createDataFrame([], result)
    vectors = vectors.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(bounds["size"]) - F.size("v"))))
    sample = np.array([r.v for r in vectors.orderBy(F.xxhash64("vec_id")).select("v").limit(SAMPLE_ROWS).collect()])
    tree = KMeansTree(sample, bounds.longest)
    tree.calibrate(sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=shared.value.assign(np.stack(frame["v"])))

    def route(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            visits = [list(shared.value.visited(q, held, k + 1)) for q in frame["v"]]  # one may be the query itself
            yield frame.assign(leaves=visits)

    placed = materialize(vectors.select("vec_id", "v").mapInPandas(place, "vec_id long, v array<double>, leaf int"))
    held = np.zeros(tree.leaves, np.int64)
    for r in placed.groupBy("leaf").count().collect():  # as many as the tree has leaves at most
        held[r.leaf] = r["count"]
    routed = materialize(vectors.filter("asks").select("vec_id", "v").mapInPandas(route, "vec_id long, v array<double>, leaves array<int>"))
    asked = routed.select("vec_id", "v", F.explode("leaves").alias("leaf"))
    # Leaves are as many as the sample allows, so their counts are a small table.  A leaf with many
    # rows or many queries is dealt into blocks; each block of rows meets each block of queries.
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    counts = F.broadcast(blocks(placed, "row_blocks").join(blocks(asked.select("leaf"), "query_blocks"), "leaf"))
    dealt = lambda df, own, other: df.join(counts, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "vec_id", "v"
    )
    keys = ("leaf", "row_blocks", "query_blocks")

    def score(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(queries):
            ids, matrix = found["vec_id"].to_numpy(), np.stack(found["v"])
            for query, q in zip(queries["vec_id"], queries["v"]):
                scores = (matrix * q).sum(axis=1)  # equal vectors get equal scores, unlike with matmul
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                at = np.flatnonzero((scores >= least) & (scores > -np.inf))
                at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": scores[at]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = dealt(placed, "row_blocks", "query_blocks").groupBy(*keys).cogroup(dealt(asked, "query_blocks", "row_blocks").groupBy(*keys))
    near = near.applyInPandas(score, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    ranked = near.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding: query_id, rank, vec_id, score."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
