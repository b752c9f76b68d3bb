"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

# The most labelled documents that a classifier is fitted on.
SAMPLE = 20_000

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> DataFrame:
    """Rows (text, label) of at most ``sample`` labelled documents outside the held-out fifth.

    The sample is the labels with the smallest hashes of their ids, so it is the
    same in every run. Being of bounded size, it is broadcast to the documents.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"), f"{label}-sample")
