"""Exact search for the vectors with the highest inner products, by a KD-tree per shard.

Vectors are dealt to shards. Each shard builds a tree by median splits on the
widest dimension; every node keeps the tight bounding box of its vectors. For a
query, the box gives an upper bound on the scores inside it: each dimension adds
its better end. Nodes are visited best bound first, until no bound reaches the
k-th best score known.

That k-th score is propagated: queries first search one pilot shard, and take the
score of their k-th result there along to all others, which then skip most nodes
that could not contribute.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, stored
from tidemark.workspace import ship_package

SCALE = 1024
TOP = 10
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 64

_RESULT = "query_id long, vec_id long, score long"


def scaled(embedding: Column) -> Column:
    """Components as integers, floor(1024 x); NULL for vectors that are NULL or have a NULL or non-finite one."""
    numbers = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * SCALE)))


class KDTree:
    """Vectors of one shard in leaves of a few dozen, with a bounding box per node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high, self.parts = [], [], []
        order = np.arange(len(ids))
        self._add(order)

    def _add(self, rows: np.ndarray) -> int:
        node, inside = len(self.parts), self.vectors[rows]
        low, high = inside.min(0), inside.max(0)
        self.low.append(low)
        self.high.append(high)
        self.parts.append(rows)
        width = high - low
        if len(rows) > LEAF_VECTORS and width.max() > 0:
            order = np.argpartition(inside[:, width.argmax()], len(rows) // 2)
            halves = rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]
            self.parts[node] = tuple(self._add(half) for half in halves)
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score possible in each node, per query."""
        zero = queries.dtype.type(0)
        return np.maximum(queries, zero) @ np.array(self.high).T + np.minimum(queries, zero) @ np.array(self.low).T

    def search(self, query_id: int, query: np.ndarray, bound: np.ndarray, k: int, least: int | None) -> list[tuple]:
        """(score, -id) of the k best vectors that score at least ``least``, the query itself left out."""
        best: list[tuple] = []
        waiting = [(-bound[0], 0)]
        while waiting:
            reach, node = heapq.heappop(waiting)
            if -reach < max(best[0][0] if len(best) == k else -np.inf, -np.inf if least is None else least):
                break
            part = self.parts[node]
            if isinstance(part, tuple):
                for child in part:
                    heapq.heappush(waiting, (-bound[child], child))
                continue
            scores = self.vectors[part] @ query
            floor = best[0][0] if len(best) == k else least
            hopeful = slice(None) if floor is None else scores >= floor
            for score, vec_id in zip(scores[hopeful].tolist(), self.ids[part[hopeful]].tolist(), strict=True):
                if vec_id != query_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -vec_id))
        return best


def _exact(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Floating point where all sums are exact in it, as it is faster; else 64-bit integers."""
    largest = max(1, np.abs(vectors).max(initial=0)) * max(1, np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    return np.float64 if largest < 2**52 else np.int64


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best of each shard for each query that can still be among the k best of all.

    ``vectors`` has ``shard``, ``dim``, ``vec_id`` and ``v``; ``queries`` has ``shard``,
    ``dim``, ``query_id``, ``q``, ``block`` and ``least``. Rows meet by shard, block and
    dimension, so a task holds one shard and one block of queries.
    """

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if shard.num_rows and asked.num_rows:
            stack, asking = _matrix(shard["v"]), _matrix(asked["q"])
            kind = _exact(stack.astype(float), asking.astype(float))
            tree = KDTree(shard["vec_id"].to_numpy(), stack.astype(kind))
            asking = asking.astype(kind)
            bounds = tree.bounds(asking)
            rows = zip(asked["query_id"].to_pylist(), asking, bounds, asked["least"].to_pylist(), strict=True)
            for query_id, query, bound, least in rows:
                found += [(query_id, -i, score) for score, i in tree.search(query_id, query, bound, k, least)]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["shard", "block", "dim"]
    ship_package(vectors.sparkSession)
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, _RESULT)


def top_scores(
    vectors: DataFrame,
    is_query: Column,
    k: int = TOP,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds
    are the queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    of equal scores the smaller id comes first.

    Defined results: vectors that are NULL, or have a NULL or non-finite component,
    take no part, nor do rows without id; only vectors of equal length are
    compared; a query with fewer than k candidates gets them all. Rows that share an
    id count as one vector, the least of theirs by its components in order, which is
    a query if one of them is.
    """
    usable = (
        vectors.select(F.col("vec_id").cast("long"), scaled(F.col("embedding")).alias("v"), is_query.alias("asks"))
        .where("vec_id is not null and v is not null and size(v) > 0")
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"), F.bool_or("asks").alias("asks"))
        .withColumn("dim", F.size("v"))
    )
    usable = stored(usable, "search-vectors")
    n, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, ceil(n / shard_vectors)), max(1, ceil(asked / block_queries))
    dealt = usable.select(
        "vec_id",
        "v",
        "dim",
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    queries = usable.where("asks").select(
        F.col("vec_id").alias("query_id"),
        F.col("v").alias("q"),
        F.size("v").alias("dim"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
    )
    pilot = queries.withColumn("shard", F.lit(0)).withColumn("least", F.lit(None).cast("long"))
    first = stored(search_shards(dealt.where("shard = 0"), pilot, k), "search-pilot")
    found = first
    if shards > 1:
        known = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
        others = queries.join(known, "query_id", "left").withColumn(
            "shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))
        )
        found = first.union(search_shards(dealt.where("shard > 0"), others, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all vectors for each hundredth one."""
    return top_scores(read_corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
