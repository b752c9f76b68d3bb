"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document is first taken as many
whole times as the target covers the source completely; the rest of the target
is filled by an unequal-probability sample: documents are ranked by their random
odds divided by their inclusion odds, and the first ones are taken until the
target is met. The sample thus has a fixed size in words, whatever the draw.

Inclusion odds are proportional to a document's words, so fragments go first
when a source is cut down. The random number of a document is a hash of its id,
text and the seed: reruns, and any partitioning, take the same documents.

No source is ever sorted as a whole. A histogram of the ranks finds the narrow
slice in which each source's cut lies, and only that slice is put in order.

Defined results: a NULL text has no words; NULL is a source of its own; a
document without words is taken only with the whole copies; rows that are equal
in id and text are taken alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, stored, word_count

SHARE = 1.5
MAX_COPIES = 2
WEIGHTS = (3, 1, 2)
SEED = 17

# Slices of the rank range in which the cut of a source is looked for.
SLICES = 1 << 16


def draw_rank(key: Column, text: Column, words: Column, seed: int = SEED) -> Column:
    """Rank of a document in (0, 1]: the lower, the sooner it is taken.

    With u uniform in (0, 1), the ranking value is q = u / (1 - u) / odds; it is
    returned as q / (1 + q), which keeps the order.
    """
    u = (F.pmod(F.xxhash64(key, text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.when(words > 0, u / (u + (1 - u) * words)).otherwise(F.lit(1.0))


def repeating_weights(source_sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn, by source name in code-point order, NULL last.

    Expects one row per source, so the single ordered window is over sources, not documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return source_sizes.withColumn("weight", F.get(values, place % len(weights)))


def water_filled_targets(source_sizes: DataFrame, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: words shared out by ``weight``, at most ``max_copies`` times the source.

    What a source cannot take is shared among the others by weight. Sources that
    fill up do so in the order of limit per weight; treating the first k of them
    as full gives a level of words per unit of weight, and the true level is the
    highest of these.
    """
    limit = F.col("source_size") * max_copies
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(share)
    level = F.max("_level").over(everything)
    return (
        source_sizes.withColumn("_level", (budget - full_before) / open_weight)
        .withColumn("target", F.least(limit.cast("double"), level * F.col("weight")))
        .drop("_level")
    )


def source_cuts(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: its whole copies and where in rank order its sample ends.

    ``drawn`` has ``source``, ``size`` and ``rank``; ``targets`` has ``source``,
    ``source_size`` and ``target``. The result adds ``copies``, ``slice_start``
    and ``last_rank``: documents ranked before the slice, or up to the last rank
    in it, are taken once more.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")
    )
    slice_of = F.floor(F.col("rank") * SLICES)
    filled = drawn.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words"))
    by_slice = Window.partitionBy("source").orderBy("slice")
    before = F.sum("words").over(by_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    p, c = plan.alias("p"), filled.withColumn("before", before).alias("c")
    at_cut = stored(
        p.join(c, F.col("p.source").eqNullSafe(F.col("c.source")))
        .where((F.col("rest") > F.col("before")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("p.source", "slice", "before", "rest"),
        "mix-slices",
    )
    d, a = drawn.alias("d"), at_cut.alias("a")
    inside = d.join(
        a, F.col("d.source").eqNullSafe(F.col("a.source")) & (F.floor(F.col("d.rank") * SLICES) == F.col("a.slice"))
    ).select("a.source", "slice", "before", "rest", "size", "rank")
    in_order = Window.partitionBy("source").orderBy("rank", "size")
    middle = F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    last = (
        inside.withColumn("middle", middle)
        .groupBy("source", "slice")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("last_rank"))
        .alias("l")
    )
    return stored(
        plan.alias("p")
        .join(last, F.col("p.source").eqNullSafe(F.col("l.source")), "left")
        .select(
            "p.source",
            "source_size",
            "target",
            "copies",
            (F.col("slice") / SLICES).alias("slice_start"),
            "last_rank",
        ),
        "mix-cuts",
    )


def with_copies(drawn: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add to each drawn document its source's figures and ``n_copies``, the times it is taken."""
    d, c = drawn.alias("d"), cuts.alias("c")
    sampled = F.coalesce(F.col("rank") < F.col("slice_start"), F.lit(False)) | F.coalesce(
        F.col("rank") <= F.col("last_rank"), F.lit(False)
    )
    return d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "d.*", "source_size", "target", (F.col("copies") + sampled.cast("int")).alias("n_copies")
    )


def plan_mix(
    drawn: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """The cuts of every source for documents with ``source``, ``size`` and ``rank``."""
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(water_filled_targets(repeating_weights(sizes, weights), share, max_copies), "mix-targets")
    return source_cuts(drawn, targets)


def _drawn(docs: DataFrame, *kept: Column) -> DataFrame:
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"), *kept)
    rank = draw_rank(F.col("doc_id"), F.col("text"), F.col("size"))
    return sized.withColumn("rank", rank).drop("text")


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged.

    The plan is made from narrow rows; the texts are read a second time and
    meet only the table of sources, so they are never shuffled for it.
    """
    cuts = plan_mix(stored(_drawn(docs), "mix-draws"), weights, share, max_copies)
    taken = with_copies(_drawn(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row")), cuts)
    return (
        taken.where(F.col("n_copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("n_copies"))))
        .select("row.*")
    )


def mixed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the standard mix of all documents takes from each of them."""
    drawn = stored(_drawn(read_corpus_table(spark, tables_dir, "documents")), "mix-draws")
    return with_copies(drawn, plan_mix(drawn)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("n_copies")).alias("taken"),
        "source",
        "n_copies",
    )
