"""Jobs over partial window totals emitted by shards of several runs.

A partial is a (sum, count) accumulator for one series and window from one
shard of one run. Merging adds accumulators field by field. An upsert first
keeps the latest emission of each partial, so that re-delivered rows count
once and corrections replace what they correct, then merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import windows
from tidemark.plans.tables import read_table
from tidemark.sources.totals import PartialTotalsTable
from tidemark.workspace import fresh_dir


def merge_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partial row merged into one total per series and window."""
    return windows.merge_partials(read_table(spark, tables_dir, "window_partials"))


def upsert_window_totals(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the partials into a totals table and return the totals.

    Applying the same rows again, in any order or in several batches, leaves
    the totals unchanged.
    """
    table = PartialTotalsTable(spark, table_dir or fresh_dir(spark, "window-totals"))
    table.upsert(read_table(spark, tables_dir, "window_partials"))
    return table.totals()


# DuckDB SQL stating the same results over the ``window_partials`` table.
MERGED_PARTIALS_SQL = """
SELECT name, window_start, window_start + 5000 AS window_end,
       CAST(sum(value_sum) AS BIGINT) AS value_sum, CAST(sum(n) AS BIGINT) AS n
FROM window_partials GROUP BY name, window_start
"""

LATEST_PARTIALS_MERGED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY run_id, shard, name, window_start
           ORDER BY emitted_at DESC, n DESC, value_sum DESC) AS rn
  FROM window_partials
)
SELECT name, window_start, window_start + 5000 AS window_end,
       CAST(sum(value_sum) AS BIGINT) AS value_sum, CAST(sum(n) AS BIGINT) AS n
FROM ranked WHERE rn = 1 GROUP BY name, window_start
"""
