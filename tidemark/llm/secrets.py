"""Finding secrets in texts by their form and by how badly they tokenize.

Three forms are found by pattern: assignments of a value to a name such as
``password`` (``assign``), access key ids (``access``) and long runs of hex
digits (``hex``). Everything else is found by token efficiency: a byte-pair
vocabulary needs few tokens for words, names and paths in any language it has
seen, but many for random strings. A run of letters, digits and joining signs
that yields few characters per token is reported as ``random``, unless it is a
known digest or an identifier. Words beside a random string, as in a path or a key
name, would hide it, so the parts of a run that tokenize badly are tested alone too.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table
from tidemark.workspace import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"
KINDS = ("assign", "access", "hex", "random")

# Characters per token under which a mixed run of letters and digits is random.
CHARS_PER_TOKEN = 2.0
LEAST_LENGTH = 20

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGNED_NAMES = ("passw", "secret", "token", "api")
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Lengths in hex digits of common digests, and the form of a UUID.
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words or numbers joined by signs, such as a path, a constant or a slug.
_IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-_/+=]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[-_/+=]*")

_PART = re.compile(r"[A-Za-z0-9]+")
# Digests and UUIDs as whole parts of a run.
_KNOWN_PARTS = re.compile(rf"(?<![A-Za-z0-9])(?:{_UUID.pattern}|{_DIGEST.pattern})(?![A-Za-z0-9])")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def load_ranks(vocabulary: str | None = None) -> bytes:
    """The rank file of a byte-pair vocabulary; by default the one in the folder TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def is_random(run: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a run mixes letters and digits, is no digest or identifier, and tokenizes badly."""
    if not (re.search("[A-Za-z]", run) and re.search("[0-9]", run)):
        return False
    if _DIGEST.fullmatch(run) or _UUID.fullmatch(run) or _IDENTIFIER.fullmatch(run):
        return False
    return len(run) < chars_per_token * len(encoding.encode_ordinary(run))


def random_parts(
    run: str, encoding: tiktoken.Encoding, known: list[tuple[int, int]], chars_per_token: float = CHARS_PER_TOKEN
) -> list[tuple[int, int]]:
    """(start, end) of the random strings between the words of a run.

    Each is a stretch of neighbouring parts that all tokenize badly, with the signs
    that join them, as random strings can contain such signs. Parts that overlap
    ``known`` stretches, digests or UUIDs end a stretch.
    """
    known = [*known, *(m.span() for m in _KNOWN_PARTS.finditer(run))]
    stretches, joined = [], False
    for part in _PART.finditer(run):
        start, end = part.span()
        bad = end - start <= chars_per_token * len(encoding.encode_ordinary(part[0]))
        bad = bad and not any(a < end and start < b for a, b in known)
        if bad:
            stretches.append((stretches.pop()[0] if joined else start, end))
        joined = bad
    return [(a, b) for a, b in stretches if b - a >= LEAST_LENGTH and is_random(run[a:b], encoding, chars_per_token)]


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then kind.

    Matches of a pattern do not overlap; those of different kinds may. A random
    run is reported only where no pattern has matched.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= LEAST_LENGTH:
        runs = [(m[0], m.start(), m.end()) for m in _RUN.finditer(text)]
        for run, start, _ in runs:
            found += [("access", start + m.start(), start + m.end()) for m in _ACCESS.finditer(run) if len(m[0]) >= 20]
            found += [("hex", start + m.start(), start + m.end()) for m in _HEX.finditer(run)]
        known = list(found)
        for run, start, end in runs:
            inside = [(a - start, b - start) for _, a, b in known if a < end and start < b]
            if not inside and is_random(run, encoding):
                found.append(("random", start, end))
            else:
                found += [("random", start + a, start + b) for a, b in random_parts(run, encoding, inside)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(text: Column, ranks: bytes) -> Column:
    """The secrets of each text as an array of (kind, start, end); empty for NULL."""

    @F.arrow_udf(SPANS)
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in texts:
            spans = [secret_spans(t or "", encoding) for t in batch.to_pylist()]
            yield pa.array(
                [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in spans], pa.list_(kind)
            )

    return find(text)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of overlapping secrets replaced by ``[kind]`` of the first."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by their kinds, and ``n_chars`` to match.

    All rows stay, NULL texts too; texts without secrets are unchanged.
    """
    ranks = load_ranks(vocabulary)

    @F.arrow_udf("string")
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        for batch in texts:
            yield pa.array([t and redact(t, secret_spans(t, encoding)) for t in batch.to_pylist()], pa.string())

    ship_package(docs.sparkSession)
    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("text").isNotNull(), F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each form, a digest of these, and all spans."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    ship_package(spark)
    found = docs.select("doc_id", find_secrets(F.col("text"), load_ranks()).alias("found"))
    by_form = F.filter("found", lambda s: s["kind"] != "random")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return found.select(
        "doc_id", *counts[:3], F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), counts[3]
    )
