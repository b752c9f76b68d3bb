"""What becomes of every record that a windowed topic stream reads.

A windowed aggregate drops late records without a trace, and the parse leaves
out malformed payloads. While such a stream runs, each micro-batch therefore also
writes its records to a side table, marked malformed, late or on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.records import PARSED_COLUMNS, parsed_records
from tidemark.operators.windows import window_start_ms
from tidemark.schema import DELAY_MS, WINDOW_MS
from tidemark.streaming.replay import minute_of

SIDE_TABLE = (
    "partition int, offset long, arrived timestamp, name string, timestamp long, value int, "
    "raw string, window_start long, watermark_ms long, minute long, state string"
)


class RecordAccounts:
    """Side table of a stream that takes one arrival minute per micro-batch.

    ``state`` is ``malformed`` (the payload text is in ``raw``), ``late`` (the window
    had closed: its end is at or below ``watermark_ms``, the watermark before the
    micro-batch) or ``on_time``. Each minute is a partition that is written with
    overwrite, so a repeated micro-batch neither repeats nor loses a record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.largest: int | None = None
        # The table exists, without rows, before the first micro-batch and for an empty topic.
        spark.createDataFrame([], SIDE_TABLE).write.mode("append").partitionBy("minute", "state").parquet(path)

    def rows(self) -> DataFrame:
        """All records that the stream has read so far."""
        return self.spark.read.schema(SIDE_TABLE).parquet(self.path)

    def write(self, minute: int, log: DataFrame) -> None:
        """Mark and write the topic records of one minute; call it for the minutes in order."""
        if self.largest is None:
            # The first minute of a run; after a restart, earlier ones are in the table.
            earlier = self.rows().where((F.col("minute") < minute) & (F.col("state") != "malformed"))
            self.largest = earlier.agg(F.max("timestamp")).first()[0]
        watermark = 0 if self.largest is None else max(self.largest - DELAY_MS, 0)
        start = window_start_ms(F.col("timestamp"), WINDOW_MS)
        late = start + F.lit(WINDOW_MS) <= F.lit(watermark)
        state = F.when(~F.col("valid"), "malformed").when(late, "late").otherwise("on_time")
        seen = Observation()
        marked = parsed_records(log, keep_raw=True).observe(
            seen, F.max(F.when(F.col("valid"), F.col("timestamp"))).alias("largest")
        )
        marked.select(
            *PARSED_COLUMNS,
            F.when(~F.col("valid"), F.col("raw")).alias("raw"),
            start.alias("window_start"),
            F.lit(watermark).cast("long").alias("watermark_ms"),
            state.alias("state"),
        ).write.mode("overwrite").partitionBy("state").parquet(f"{self.path}/minute={minute}")
        times = [t for t in (self.largest, seen.get["largest"]) if t is not None]
        self.largest = max(times) if times else None


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Series and start of each window that a windowed stream still holds, read from the state in its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.name").alias("name"), F.unix_millis("key.window.start").alias("window_start"))


def reconcile(log: DataFrame, accounts: DataFrame, totals: DataFrame, held: DataFrame) -> DataFrame:
    """Per broker minute of a topic log: how many records ended in which way.

    ``accounts`` are the rows of the stream's side table, ``totals`` the windows it
    emitted and ``held`` those in its state (:func:`open_windows`). An on-time record is
    ``emitted`` or ``open`` with its window, and ``lost`` if neither has it. ``log_rows``
    counts copies too. Records are counted per minute, series and window before they
    meet the windows.
    """
    cells = accounts.groupBy("minute", "state", "name", "window_start").agg(F.count(F.lit(1)).alias("n"))
    known = [df.select("name", "window_start", F.lit(end).alias("fate")) for df, end in ((totals, "emitted"), (held, "open"))]
    keys = [F.col("name").alias("known_name"), F.col("window_start").alias("known_start")]
    fates = known[0].unionByName(known[1]).groupBy(*keys).agg(F.min("fate").alias("fate"))
    same = F.col("name").eqNullSafe(F.col("known_name")) & (F.col("window_start") == F.col("known_start"))
    ended = F.when(F.col("state") != "on_time", F.col("state")).otherwise(F.coalesce("fate", F.lit("lost")))
    counted = cells.join(fates, same, "left").withColumn("ended", ended)

    def records(*ways: str):
        return F.sum(F.when(F.col("ended").isin(*ways), F.col("n")).otherwise(F.lit(0).cast("long")))

    ways = ["malformed", "late", "emitted", "open", "lost"]
    per_minute = counted.groupBy("minute").agg(F.sum("n").alias("records"), *[records(w).alias(w) for w in ways])
    log_rows = log.groupBy(minute_of("timestamp").alias("minute")).agg(F.count(F.lit(1)).alias("log_rows"))
    return log_rows.join(per_minute, "minute").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "log_rows", "records", *ways
    )
