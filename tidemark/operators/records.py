"""Stateless operators on topic records: parse, quarantine, project, filter, wrap.

Each function takes topic-log rows (batch or streaming) restricted to one
topic, and returns one row per record identified by ``partition`` and
``offset``. All of them validate payloads the same way, through
:func:`parsed_records`, so a record that is malformed for one job is
malformed for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.payload import decode_utf8, fail_on_invalid, parse_payloads
from tidemark.sources.topic_log import RECORD_ID, one_copy, spread_for_parsing

METRIC_FIELDS = ["name", "timestamp", "value"]
# Name under which a parse reports how many payloads it has left out.
PAYLOAD_REPORT = "metric_payloads"
PARSED_COLUMNS = RECORD_ID + ["arrived"] + METRIC_FIELDS


def parsed_records(topic_df: DataFrame, *, keep_raw: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its payload parsed, valid or not.

    Columns: ``partition``, ``offset``, ``arrived`` (broker time), ``raw``
    (when ``keep_raw``), ``name``, ``timestamp``, ``value``, ``valid`` and those
    of the topic named by ``keep``.
    Copies in an archive are not removed here.
    """
    rows = spread_for_parsing(topic_df.select(*RECORD_ID, "timestamp", "value", *keep)).select(
        *RECORD_ID,
        *keep,
        F.col("timestamp").alias("arrived"),
        decode_utf8(F.col("value")).alias("raw"),
    )
    parsed = parse_payloads(rows, "raw")
    if not keep_raw:
        parsed = parsed.drop("raw")
    return parsed


def checked_records(topic_df: DataFrame) -> DataFrame:
    """Every record once, parsed, with ``valid`` and, for a malformed one, its payload text in ``raw``."""
    parsed = parsed_records(topic_df, keep_raw=True)
    raw = F.when(~F.col("valid"), F.col("raw")).alias("raw")
    return one_copy(parsed.select(*PARSED_COLUMNS, raw, "valid"))


def parse_metrics(topic_df: DataFrame, *, on_error: str = "drop", report: Observation | None = None) -> DataFrame:
    """Typed metric records, one per valid record.

    ``on_error`` says what happens to a malformed payload: ``"drop"`` leaves
    it out, ``"fail"`` stops the job at the first one. The rows left out are
    counted in the same pass: the observed metrics ``PAYLOAD_REPORT`` have the
    number of log rows and of malformed ones (copies count), for query listeners
    and the progress of a stream. ``report`` takes them to the caller instead.
    See :func:`quarantine` for the rows themselves.
    """
    parsed = parsed_records(topic_df).observe(
        report or PAYLOAD_REPORT,
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(~F.col("valid")).alias("malformed"),
    )
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed metric payload at partition "),
            F.col("partition").cast("string"),
            F.lit(", offset "),
            F.col("offset").cast("string"),
        )
        checked = fail_on_invalid(parsed, message)
    elif on_error == "drop":
        checked = parsed.where("valid")
    else:
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return one_copy(checked.select(*PARSED_COLUMNS))


def quarantine(topic_df: DataFrame) -> DataFrame:
    """The records whose payload cannot be read as a metric record.

    Columns: ``partition``, ``offset``, ``arrived`` and ``raw`` (the payload
    as UTF-8 text, NULL for a NULL payload). Together with
    :func:`parse_metrics` this covers every record exactly once.
    """
    bad = parsed_records(topic_df, keep_raw=True).where(~F.col("valid"))
    return one_copy(bad.select(*RECORD_ID, "arrived", "raw"))


def project_name(topic_df: DataFrame) -> DataFrame:
    """The series name of every valid record, repeats kept."""
    return one_copy(parsed_records(topic_df).where("valid").select(*RECORD_ID, "name"))


def filter_value_above(topic_df: DataFrame, threshold: int) -> DataFrame:
    """The original text of every valid record whose value is strictly above ``threshold``.

    The payload is returned exactly as received (decoded as UTF-8), not
    re-encoded: spacing, field order, quotes and extra fields are kept.
    """
    kept = parsed_records(topic_df, keep_raw=True).where(
        F.col("valid") & (F.col("value") > F.lit(threshold))
    )
    return one_copy(kept.select(*RECORD_ID, "raw"))


def wrap_in_list(topic_df: DataFrame) -> DataFrame:
    """Each valid record as a list of exactly one ``(name, timestamp, value)`` struct."""
    items = F.array(F.struct(*[F.col(c) for c in METRIC_FIELDS]))
    return one_copy(parsed_records(topic_df).where("valid").select(*RECORD_ID, items.alias("items")))
