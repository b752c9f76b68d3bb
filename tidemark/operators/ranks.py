"""Exact percentiles of groups of any size.

Values are counted first, so that a hot group is combined before the shuffle and its
distinct values, not its rows, are put in order; the sort spills where memory ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, keys: list[str], value: str, times: str | None = None) -> DataFrame:
    """Rows (keys, value, times): how often each value that is not NULL occurs in its group.

    ``times`` names a column that tells how many records a row stands for.
    """
    counted = F.sum(times) if times else F.count(F.lit(1))
    return rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(counted.alias("times"))


def percentiles(counts: DataFrame, keys: list[str], value: str, wanted: dict[str, int]) -> DataFrame:
    """Per group of :func:`value_counts` the values at the ``wanted`` percentages, by column name.

    With n records, the value at p percent is the one at position ceil(p * n / 100) in
    ascending order, counted from 1.
    """
    group = Window.partitionBy(*keys)
    up_to = F.sum("times").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.sum("times").over(group.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select(*keys, value, "times", up_to.alias("_up_to"), above.alias("_above"))
    # Both running sums count the row itself; neither holds the group in memory.
    n = F.col("_up_to") + F.col("_above") - F.col("times")
    found = [F.min(F.when(F.col("_up_to") * 100 >= n * p, F.col(value))).alias(name) for name, p in wanted.items()]
    return placed.groupBy(*keys).agg(*found)
