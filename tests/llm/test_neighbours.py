"""Nearest neighbours of made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from cartlens.llm import neighbours


def test_every_query_gets_all_its_neighbours(spark):
    random = np.random.default_rng(3)
    sizes = [60] * 20 + [1] * 20  # tight groups, some of them smaller than what is asked for
    centres = random.normal(size=(len(sizes), 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.repeat(centres, sizes, axis=0) + random.normal(size=(sum(sizes), 16)) / 1000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.lit(True), k=20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(len(vectors)), 20)


def test_vectors_of_other_lengths_take_part(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(5, [9.0, 9.0, 9.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") > 2, k=2).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(3, 1, 5), (3, 2, 4), (4, 1, 5), (4, 2, 3), (5, 1, 4), (5, 2, 3)}
