"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _to_smallest(neighbours: DataFrame, own: bool) -> DataFrame:
    """Link every neighbour of a node (and the node itself, if ``own``) to the smallest of them.

    ``neighbours`` has rows (node, other). The minimum per node is combined map-side.
    """
    lowest = neighbours.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    linked = neighbours.join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    if own:
        linked = linked.union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return linked.where(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Rows (node, component): the smallest node id that each linked node can reach.

    ``edges`` has integer columns ``a`` and ``b``; loops and repeats do no harm,
    and rows with a NULL end are ignored. Large-star and small-star steps
    alternate until the edges form stars, which takes about log(n) rounds. Each
    round's edges are written to the shared folder, so no plan grows and a lost
    executor costs one round.
    """
    current = stored(edges.where("a <> b").select("a", "b").distinct(), label)
    seen = None
    while True:
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            current.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = (
            both.where("other > node")
            .join(lowest, "node")
            .select(F.col("other").alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        downward = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        current = stored(_to_smallest(downward, own=True).distinct(), label)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
