"""Reading a backlog of unevenly filled topic partitions without losing records.

With one watermark for the whole topic, a partition that runs ahead closes windows
for which a slow one still holds records. Here every partition is an input with a
watermark of its own, and Spark takes the smallest of them.

A restarted stream has forgotten the single watermarks. So each micro-batch also has a
mark for every partition: a row without a value that repeats its latest record. From the
micro-batch that reads a partition to its end, the mark has the largest event time of
the backlog, so that the partition no longer holds back the others. Marks are not
counted, and make no window of their own that would close.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_to_small
from tidemark.operators.records import parsed_records
from tidemark.operators.windows import group_by_window, window_result, with_watermark
from tidemark.schema import DELAY_MS, WINDOW_MS
from tidemark.streaming.jobs import MinuteStream, StreamPaths
from tidemark.streaming.replay import MINUTE_COLUMN
from tidemark.workspace import fresh_dir

# The largest partition is read in so many micro-batches, the others beside it.
STEPS = 20
# Offsets that one task may number.
BLOCK = 100_000

SMALLEST_WATERMARK = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}
_RECORD = "name string, timestamp long, value int, seen_ms long"


def _numbered(records: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``place``, the number of records before each one in its partition.

    Blocks of offsets are counted first, so that a large partition is numbered by many tasks.
    They are counted in the ``log`` that ``records`` were parsed from, so that it is parsed once.
    """
    block = F.floor(F.col("offset") / BLOCK)
    blocks = records.withColumn("block", block)
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ids = log.select("partition", "offset").distinct()
    counts = ids.groupBy("partition", block.alias("block")).agg(F.count("*").alias("n"))
    starts = counts.select("partition", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("partition", "block").orderBy("offset")) - 1
    return join_to_small(blocks, starts, ["partition", "block"]).withColumn("place", F.col("start") + inside).drop("block", "start")


@dataclass
class Backlog(MinuteStream):
    """A topic backlog of which each micro-batch takes equally many records of every partition."""

    partitions: list[int] = field(default_factory=list)

    @classmethod
    def stage_partitions(cls, spark: SparkSession, log: DataFrame, label: str, steps: int = STEPS) -> "Backlog":
        """Parse the log once, and lay it out by step and partition."""
        paths = StreamPaths.fresh(spark, label)
        parsed_path = fresh_dir(spark, f"{label}-parsed")
        columns = ["partition", "offset", "name", "timestamp", "value", "valid"]
        _numbered(parsed_records(log).select(*columns).distinct(), log).write.parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        # One row per partition of the topic.
        sizes = {r[0]: r[1] for r in parsed.groupBy("partition").count().collect()}
        schema = spark.createDataFrame([], _RECORD).schema
        if not sizes:
            return cls(spark, paths, [], schema)
        size = -(-max(sizes.values()) // steps)
        stepped = parsed.where("valid").withColumn(MINUTE_COLUMN, F.floor(F.col("place") / size))
        # One row per step and partition.
        latest = stepped.groupBy(MINUTE_COLUMN, "partition").agg(F.max("timestamp"), F.max_by("name", "timestamp")).collect()
        reached = {(step, partition): (ts, name) for step, partition, ts, name in latest}
        end = max((ts for ts, _ in reached.values()), default=0)
        taken = range(-(-max(sizes.values()) // size))
        marks, seen, newest = [], [], {}
        for step in taken:
            seen.append(max([0, *(ts - DELAY_MS for ts, _ in newest.values())]))
            for partition, n in sizes.items():
                now = reached.get((step, partition))
                if now and (partition not in newest or now[0] > newest[partition][0]):
                    newest[partition] = now
                ts, name = (end, None) if (step + 1) * size >= n else newest.get(partition, (None, None))
                if ts is not None:
                    marks.append((name, ts, None, None, partition, step))
        layout = f"{_RECORD}, partition int, {MINUTE_COLUMN} long"
        seen_ms = F.element_at(F.array(*[F.lit(ms).cast("long") for ms in seen]), F.col(MINUTE_COLUMN).cast("int") + 1)
        rows = stepped.withColumn("seen_ms", seen_ms).select(*schema.names, "partition", MINUTE_COLUMN)
        dealt = rows.unionByName(spark.createDataFrame(marks, layout)).hint("rebalance", MINUTE_COLUMN, "partition")
        dealt.write.partitionBy(MINUTE_COLUMN, "partition").parquet(paths.staged)
        return cls(spark, paths, list(taken), schema, partitions=sorted(sizes))

    def read(self) -> DataFrame:
        """All partitions as one stream, each with its own watermark."""
        files = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
        inputs = [with_watermark(files.parquet(f"{self.paths.source}/*/partition={p}")) for p in self.partitions]
        return reduce(DataFrame.unionByName, inputs)


def window_sum_count_saved(stream: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Sum and count per series and window, and ``n_saved``, the records that one common watermark would have dropped.

    ``seen_ms`` of a record is what that watermark would have been before its micro-batch.
    Rows without a value are not counted.
    """
    grouped, streamed = group_by_window(stream, size_ms, "timestamp")
    end = F.col("timestamp") - F.pmod("timestamp", F.lit(size_ms)) + size_ms
    totals = grouped.agg(
        F.sum(F.col("value").cast("long")).alias("value_sum"),
        F.count("value").alias("n"),
        F.count_if(end <= F.col("seen_ms")).alias("n_saved"),
    )
    return window_result(totals, streamed, size_ms, [F.col(c) for c in ("value_sum", "n", "n_saved")])
