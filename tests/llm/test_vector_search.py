"""Exact vector search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.vector_search import top_scores

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asks, k):
    usable = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in filter(asks, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def test_equals_brute_force_over_several_shards_and_blocks(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(1).tolist(), "x") for i in range(300)]
    # Ties, repeated vectors, unusable ones, and another length.
    rows += [(300 + i, rows[i][1], "x") for i in range(20)]
    rows += [(400, None, "x"), (401, [1.0] * 5 + [None], "x"), (402, [float("nan")] * 6, "x"), (403, [float("inf")] * 6, "x"), (404, [1.0, 2.0], "x"), (405, [2.0, 2.0], "x"), (406, [], "x")]
    got = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=7, shard_vectors=70, block_queries=9)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0, 7)


def test_few_candidates_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 0.0], "")]
    assert sorted(map(tuple, top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect())) == [(0, 1, 1, 1024 * 512)]
    assert top_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_rows_that_share_an_id_count_once(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(12)]
    repeated = [*rows, rows[0], rows[11], (11, [12.0, 1.0], "x"), (10, None, "x")]
    got = top_scores(spark.createDataFrame(repeated, SCHEMA), F.col("vec_id").isin(0, 11), k=5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i in (0, 11), 5)
