"""Jobs about the series of the metrics topic: newest samples, silences and spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import records
from tidemark.operators.windows import tumbling_window
from tidemark.plans.tables import stream_path
from tidemark.plans.topic_jobs import metrics_topic
from tidemark.schema import METRICS_TOPIC, WINDOW_MS
from tidemark.sources.topic_log import read_topic_stream
from tidemark.streaming.jobs import MAX_BATCH_BYTES, StreamPaths, start
from tidemark.workspace import fresh_dir, remove_own_dir, ship_package

SAMPLE = ["timestamp", "arrived", "partition", "offset", "value"]


def newest_samples(samples: DataFrame) -> DataFrame:
    """Per series the sample with the largest event time; of equal ones the last to arrive."""
    newest = samples.groupBy("name").agg(F.max(F.struct(*SAMPLE)).alias("newest"))
    return newest.select("name", "newest.*")


class NewestSampleTable:
    """A table with the newest sample of each series, updated by the micro-batches of a stream.

    Each micro-batch writes the next version from the one before it, so a
    repeated micro-batch gives the same version and a restart goes on from the
    last one. Versions that this object wrote go when two newer ones exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.written: list[int] = []

    def version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/batch={batch_id}")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of topic records."""
        samples = records.parse_metrics(batch).select("name", *SAMPLE)
        if batch_id > 0:
            samples = samples.unionByName(self.version(batch_id - 1))
        newest_samples(samples).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        self.written.append(batch_id)
        if len(self.written) > 2:
            remove_own_dir(self.spark, f"{self.path}/batch={self.written.pop(0)}")


def latest_metric_per_series(
    spark: SparkSession, tables_dir: str, *, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """The newest sample of every series, kept up to date by a stream over the topic."""
    paths = StreamPaths.fresh(spark, "latest-samples")
    table = NewestSampleTable(spark, paths.sink)
    stream = read_topic_stream(
        spark,
        path=stream_path(tables_dir, "topic_records"),
        topic=METRICS_TOPIC,
        max_bytes_per_trigger=max_batch_bytes,
    )
    start(stream, paths, available_now=True, writer_fn=table.update).awaitTermination()
    return table.version(table.written[-1]).select("name", "timestamp", "value", "partition", "offset")


def series_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of windows in which a series that had reported before did not report.

    ``silent_to`` is NULL for a series that never reports again. The windows
    with reports are written once, since their latest start bounds every silence.
    """
    path = fresh_dir(spark, "reported-windows")
    parsed = records.parse_metrics(metrics_topic(spark, tables_dir))
    tumbling_window(parsed).select("name", "window_start").distinct().write.parquet(path)
    reported = spark.read.parquet(path)
    last = reported.agg(F.max("window_start")).first()[0]
    following = F.lead("window_start").over(Window.partitionBy("name").orderBy("window_start"))
    silent_from = F.col("window_start") + F.lit(WINDOW_MS)
    until = F.coalesce("silent_to", F.lit(last).cast("bigint") + F.lit(WINDOW_MS))
    gaps = reported.select("name", silent_from.alias("silent_from"), following.alias("silent_to"))
    missing = F.floor((until - F.col("silent_from")) / F.lit(WINDOW_MS)).cast("bigint")
    return gaps.withColumn("missing_windows", missing).where("missing_windows > 0")


# Characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def spelling_key(name: str | None) -> str | None:
    """Text that names share when they differ only in case, outer white space or Unicode form."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFD", name.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def unify_series_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact series name with the most frequent spelling of its series.

    Records are counted per name first, so Python folds each distinct name once.
    """
    ship_package(spark)

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map(spelling_key)

    counts = records.project_name(metrics_topic(spark, tables_dir)).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    series = Window.partitionBy("_key")
    by_use = series.orderBy(F.desc("n"), "name")
    return counts.withColumn("_key", key("name")).select(
        "name",
        "n",
        F.first("name").over(by_use).alias("canonical_name"),
        F.sum("n").over(series).alias("series_n"),
    )
