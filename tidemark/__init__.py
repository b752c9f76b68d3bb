"""tidemark: event-time metric pipelines on Apache Spark.

The library reads JSON metric records ``{name, timestamp, value}`` from a topic
log (Kafka, or an archived copy of it in Parquet), validates and types them,
and computes per-series results over tumbling event-time windows with a
bounded-disorder watermark. Every transformation is a plain
``DataFrame -> DataFrame`` function, so the same code runs as a batch job over
an archive and as a Structured Streaming query over a live topic.

Subpackages
-----------
``functions``  column expressions: payload decoding, JSON parsing and encoding.
``sources``    topic logs, consumer offsets and sinks (print, topic, tables).
``operators``  record operators, window aggregates, user callbacks, lateness.
``streaming``  streaming jobs and the minute-by-minute replay of an archive.
``plans``      end-to-end jobs that take table paths and return results.
"""

__version__ = "0.1.0"
