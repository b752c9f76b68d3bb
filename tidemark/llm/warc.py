"""Writing pages as WARC archives, reading them back, and one ordered index of all captures.

Archives are written by Spark's text writer, with the record separator of the
format between records, so they appear only when their task has succeeded.
A payload that several pages share is stored once, by the page with the largest
id; the others become revisit records that refer to it.

Reading an archive gives a run of captures sorted by URL key and time. The runs
are then merged: each task takes one range of the key and time order from every
run and merges its slices with a loser tree, so the index as a whole lists
the capture history of each URL in one stretch and in order of time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, stored
from tidemark.workspace import fresh_dir, ship_package

# Smaller payloads are always stored, as a reference would save little.
SHARED_FROM_BYTES = 1000
RECORDS_PER_FILE = 10_000

_SEPARATOR = "\r\n\r\n"

CAPTURE = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record int"
)
_FIELDS = [part.split()[0] for part in CAPTURE.split(", ")]


def with_originals(pages: DataFrame) -> DataFrame:
    """Add the size and digest of each payload, and ``refers_to`` where another page stores it.

    Only payloads that occur more than once are looked up again, by digest.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha1(html.cast("binary")).alias("payload_digest"),
    )
    shared = (
        sized.where(F.col("payload_bytes") >= SHARED_FROM_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = sized.join(stored(shared, "warc-shared"), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original"))).drop("original")


def warc_record(captured_at: Column) -> Column:
    """The text of one record, without the separator after it."""
    line = F.lit("\r\n")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(_SEPARATOR),
    )
    is_revisit = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("html")))
    named = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        "WARC-Date": F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        # A URL with line breaks or spaces would break the header.
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    headers = [F.coalesce(F.concat(F.lit(f"{name}: "), value, line), F.lit("")) for name, value in named.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *headers, line, block)


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to compressed archives under ``path``.

    Defined results: a NULL html is an empty payload; a NULL URL or id is left out
    of the record; rows that share the largest id of a payload all store it.
    """
    records = with_originals(pages).select(warc_record(captured_at).alias("value"))
    records.write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so the pages of a site, and sites of a domain, sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _named_page(value: str | None) -> int | None:
    """The page of a record id; None for ids that other writers gave."""
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.removeprefix("-").isdecimal() else None


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Named fields up to the next empty line."""
    fields = {}
    while (line := stream.readline().decode(errors="replace").strip("\r\n")):
        name, _, value = line.partition(":")
        fields[name] = value.strip()
    return fields


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record of a compressed archive.

    The archive may be compressed as a whole or record by record. It is unpacked one
    record at a time. Records that hold no HTTP message have no HTTP fields, and their
    whole block as payload.
    """
    with gzip.open(io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            fields = _headers(stream)
            block = io.BytesIO(stream.read(int(fields["Content-Length"])))
            http = {}
            if fields.get("Content-Type", "").startswith("application/http"):
                block.readline()
                http = _headers(block)
            yield fields, http, block.read()


def _run(path: str, archive: bytes) -> list[tuple]:
    """The captures of one archive, sorted by URL key, time and id; other records are passed over."""
    captures = []
    for place, (fields, http, payload) in enumerate(read_records(archive)):
        kind = fields["WARC-Type"]
        if kind not in ("response", "revisit"):
            continue
        stored_digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        captures.append(
            (
                url_key(fields.get("WARC-Target-URI")),
                fields["WARC-Date"],
                _named_page(fields.get("WARC-Record-ID")),
                int(http.get("Content-Length", 0)) if kind == "revisit" else len(payload),
                stored_digest if kind == "revisit" else hashlib.sha1(payload).hexdigest(),
                kind,
                _named_page(fields.get("WARC-Refers-To")),
                path,
                place,
            )
        )
    return sorted(captures, key=_order)


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[7], capture[8]


class LoserTree:
    """Merges sorted runs; each step replays one path of comparisons from leaf to root."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(i) for i in range(len(self.runs))]
        self.losers = [-1] * max(1, len(self.runs))
        for i in range(len(self.runs)):
            self._replay(i)

    def _next(self, i: int) -> tuple:
        """Sort key and capture; the end of a run sorts after everything."""
        capture = next(self.runs[i], None)
        return (1, (), None) if capture is None else (0, _order(capture), capture)

    def _replay(self, winner: int) -> None:
        """Play the run's new head against the losers on its way up; an empty place ends a first round."""
        node = (winner + len(self.runs)) // 2
        while node:
            loser = self.losers[node]
            if loser < 0:
                self.losers[node] = winner
                return
            if self.heads[loser][:2] < self.heads[winner][:2]:
                self.losers[node], winner = winner, loser
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and not self.heads[winner := self.losers[0]][0]:
            yield self.heads[winner][2]
            self.heads[winner] = self._next(winner)
            self._replay(winner)


def _as_batch(captures: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    columns = list(zip(*captures, strict=True)) or [()] * len(_FIELDS)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[p.split()[1]]) for c, p in zip(columns, CAPTURE.split(", "), strict=True)], names=_FIELDS
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives under ``path``; those of one archive form a sorted run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield _as_batch(_run(name, content.as_py()))

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(read, CAPTURE)


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in one order of URL key, time and id, merged from the sorted runs.

    Tasks take ranges of that order, so a URL with very many captures is cut by
    time. A task holds the captures of its range, which more partitions make smaller.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                slices.setdefault(capture[7], []).append(capture)
        # A shuffle may deliver the parts of a run in any order; mostly they are in place.
        merged, ready = LoserTree([sorted(run, key=_order) for run in slices.values()]), []
        for capture in merged:
            ready.append(capture)
            if len(ready) == 10_000:
                yield _as_batch(ready)
                ready = []
        yield _as_batch(ready)

    ship_package(runs.sparkSession)
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives and return the merged index of what they hold.

    The pages have no capture times; their ids stand for the order of the crawl.
    """
    pages = read_corpus_table(spark, tables_dir, "pages")
    path = fresh_dir(spark, "warc")
    seconds = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1_000_000_000))
    write_archives(pages, path, F.timestamp_seconds(seconds))
    index = merged_index(stored(read_runs(spark, path), "warc-runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive")
