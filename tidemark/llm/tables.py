"""Reading corpus tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import fresh_dir

# A word is a run of characters other than the space and the ASCII control
# characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    did, and the optimiser knows its true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def portions(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow batch in order, in lists of about so many characters or one longer text."""
    found, size = [], 0
    for text in texts:
        found.append(text.as_py())
        size += len(found[-1] or "")
        if size >= characters:
            yield found
            found, size = [], 0
    if found:
        yield found
