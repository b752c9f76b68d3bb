"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, or from (text, source) pairs; ids count from 0."""

    def make(texts, **extra):
        rows = [(i, *(t if isinstance(t, tuple) else (t, "a"))) for i, t in enumerate(texts)]
        df = spark.createDataFrame(
            [(i, t, "en", s, len(t or "")) for i, t, s in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        )
        for name, value in extra.items():
            df = df.withColumn(name, F.lit(value))
        return df

    return make
