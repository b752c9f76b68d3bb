"""A window totals table maintained by upserting partial accumulators.

Rows are stored by window hour (the epoch hour of ``window_start``) as two kinds
of Parquet files:

* ``partials``: the latest emission of every partial (run, shard, name,
  window);
* ``totals``: the merged (sum, count) per series and window derived from it.

An upsert touches only the hours its incoming partials fall in. It reads the
stored partials of those hours, keeps the latest emission per partial key, and
writes both kinds to a folder of its own. Then it writes a version file, which
names for every hour the folder that holds it. The newest version file is the
table: a reader sees all of an upsert or nothing of it, and one that failed part
way has changed nothing. Because "latest emission" is a maximum, applying the same
rows again, in any order or split into several batches, yields the same table.

Files of earlier versions stay, so that queries which still read them can finish.
:meth:`PartialTotalsTable.superseded` lists them for a retention job.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import latest_partials, merge_partials
from tidemark.schema import SUM_COUNT_COLUMNS
from tidemark.sources.sinks import window_hour
from tidemark.workspace import unique_name

PARTIAL_COLUMNS = ["run_id", "shard", "name", "window_start", "value_sum", "n", "emitted_at"]
HOUR = "window_hour"


class ConcurrentUpsert(RuntimeError):
    """Another upsert made its version first; run this one again."""


class PartialTotalsTable:
    """Window totals kept up to date from partial (sum, count) emissions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _names(self, folder: str) -> list[str]:
        """Names of what lies in a folder of the table, in order."""
        path = self._hadoop_path(folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def _current(self) -> tuple[int, dict[int, str]]:
        """Number of the newest version (0 for none), and the folder of each hour in it."""
        versions = [name for name in self._names("versions") if name.isdigit()]
        if not versions:
            return 0, {}
        text = self.spark.read.text(f"{self.path}/versions/{versions[-1]}", wholetext=True).first()[0]
        return int(versions[-1]), {int(hour): folder for hour, folder in json.loads(text).items()}

    def _switch(self, version: int, hours: dict[int, str]) -> None:
        """Make ``hours`` the table, as this version, unless another upsert has made one of that number."""
        jvm = self.spark._jvm
        draft, final = self._hadoop_path(f"versions/{unique_name('draft')}"), self._hadoop_path(f"versions/{version:012d}")
        conf = self.spark._jsc.hadoopConfiguration()
        out = draft.getFileSystem(conf).create(draft)
        out.write(bytearray(json.dumps(hours).encode()))
        out.close()
        # This rename is atomic and fails if the file is there.
        keep = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, keep)
        except Py4JJavaError as error:
            draft.getFileSystem(conf).delete(draft, False)
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise ConcurrentUpsert(f"version {version} of {self.path} was made by another upsert") from error
            raise

    def _stored(self, kind: str, hours: dict[int, str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{folder}/{kind}/{HOUR}={hour}" for hour, folder in hours.items()])

    def upsert(self, partials: DataFrame) -> list[int]:
        """Apply a batch of partial emissions; returns the window hours rewritten.

        Raises :class:`ConcurrentUpsert`, with the table as the other upsert left it, if
        two run at once.
        """
        incoming = partials.select(*PARTIAL_COLUMNS).withColumn(HOUR, window_hour())
        # One row per hour of window time in the batch: a short list.
        hours = sorted(r[0] for r in incoming.select(HOUR).distinct().collect())
        if not hours:
            return []
        version, live = self._current()
        candidates = incoming.drop(HOUR)
        touched = {hour: live[hour] for hour in hours if hour in live}
        if touched:
            candidates = candidates.unionByName(self._stored("partials", touched).select(*PARTIAL_COLUMNS))
        folder = unique_name("upsert")

        def write(rows: DataFrame, kind: str) -> None:
            by_hour = rows.withColumn(HOUR, window_hour()).hint("rebalance", HOUR)
            by_hour.write.partitionBy(HOUR).parquet(f"{self.path}/{folder}/{kind}")

        write(latest_partials(candidates), "partials")
        written = dict.fromkeys(hours, folder)
        write(merge_partials(self._stored("partials", written)), "totals")
        self._switch(version + 1, live | written)
        return hours

    def totals(self) -> DataFrame:
        """The current totals: ``name, window_start, window_end, value_sum, n``."""
        _, live = self._current()
        if not live:
            raise ValueError(f"no totals written yet under {self.path}")
        return self._stored("totals", live).select(*SUM_COUNT_COLUMNS)

    def superseded(self) -> list[str]:
        """Folders that the current version does not use: those of earlier versions, and of failed or running upserts."""
        used = set(self._current()[1].values())
        return [f"{self.path}/{name}" for name in self._names("") if name.startswith("upsert-") and name not in used]
