"""Decoding, parsing and encoding of metric payloads as Spark column expressions.

A payload is one JSON object ``{"name": ..., "timestamp": ..., "value": ...}``.
The parse is lenient in the ways producers of such records are: single-quoted
strings and unquoted field names are accepted, numbers may arrive as strings
or with a fraction (truncated toward zero), other fields are ignored, and a
missing or null number reads as 0. Field names match case-sensitively.
Anything else is malformed: a NULL or empty payload, text that is not exactly
one JSON object, a number that is not numeric or does not fit its type.

Everything here is built from Spark SQL functions, so parsing runs inside the
JVM and the optimiser sees it; there is no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every field is read as text first, so that numbers written as strings or with
# a fraction can be coerced, and a value that cannot be coerced can be told
# apart from a missing one.
PAYLOAD_TEXT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}

# A payload is parsed as the first element of an array that ends with an object
# of this name. Only a payload that is one whole JSON object gives two elements.
_LAST = "end of payload"

# Wide enough for any 64-bit integer plus a fraction; values beyond it are out
# of range for both numeric fields anyway.
_NUMERIC = "decimal(38,10)"


def decode_utf8(col: Column) -> Column:
    """Bytes to text, replacing each invalid UTF-8 byte with U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(col.cast("string"))


def _to_integral(text: Column, type_name: str) -> Column:
    """Coerce JSON number text (or a numeric string) to an integer type.

    Fractions truncate toward zero. Non-numeric or out-of-range text gives NULL.
    """
    # The 0 stands in for digits that are missing before the point.
    whole = F.regexp_replace(text, r"^(\s*[+-]?)(?:(\d+)\.\d*|\.\d+)(\s*)$", "$10$2$3")
    return whole.try_cast(_NUMERIC).try_cast(type_name)


def parse_payloads(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Add ``name``, ``timestamp``, ``value`` and ``valid`` parsed from column ``raw``.

    Input columns with those names are replaced. The JSON text is parsed once
    per row: the parsed struct comes out of a generator, which keeps the
    optimiser from re-evaluating ``from_json`` for each field read later.
    """
    listed = F.concat(F.lit("["), F.col(raw), F.lit(f',{{"name":"{_LAST}"}}]'))
    parsed = F.from_json(listed, T.ArrayType(PAYLOAD_TEXT), JSON_OPTIONS)
    with_struct = df.select("*", F.inline(F.array(F.struct(parsed.alias("_all")))))
    m = F.get("_all", F.lit(0))
    ts_text, value_text = m["timestamp"], m["value"]
    ts_num = _to_integral(ts_text, "bigint")
    value_num = _to_integral(value_text, "int")
    one_object = (
        (F.size("_all") == 2) & (F.get("_all", F.lit(1))["name"] == _LAST) & F.regexp_like(F.col(raw), F.lit(r"\}\s*$"))
    )
    # Read as text, a boolean, object or array looks like a string of that spelling; only such names are read again.
    may_be_other = F.regexp_like(m["name"], F.lit(r"^(true$|false$|[{\[])"))
    name_type = F.schema_of_variant(F.from_json(F.col(raw), "name variant", JSON_OPTIONS)["name"])
    other_name = F.when(may_be_other, F.regexp_like(name_type, F.lit("^(BOOLEAN|OBJECT|ARRAY)"))).otherwise(False)
    valid = (
        m.isNotNull()
        & one_object
        & ~F.coalesce(other_name, F.lit(False))
        & (ts_text.isNull() | ts_num.isNotNull())
        & (value_text.isNull() | value_num.isNotNull())
    )
    kept = [c for c in df.columns if c not in ("name", "timestamp", "value", "valid")]
    return with_struct.select(
        *kept,
        m["name"].alias("name"),
        F.coalesce(ts_num, F.lit(0).cast("bigint")).alias("timestamp"),
        F.coalesce(value_num, F.lit(0)).alias("value"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def fail_on_invalid(df: DataFrame, message: Column) -> DataFrame:
    """Keep valid rows and stop the job at the first invalid one.

    The check sits in a filter, not in an output column, so that projecting
    the column away cannot prune the check away with it.
    """
    return df.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))


def encode_metric(name: Column, timestamp: Column, value: Column) -> Column:
    """Compact wire JSON ``{"name":N,"timestamp":T,"value":V}``.

    The name is left out when it is NULL. Quotes, backslashes and control
    characters are escaped; other characters, non-ASCII included, are written
    as they are.
    """
    return F.to_json(
        F.struct(name.alias("name"), timestamp.alias("timestamp"), value.alias("value"))
    )


def encode_columns(columns: list[str]) -> Column:
    """One compact JSON object of the given columns, in that order; NULLs left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
