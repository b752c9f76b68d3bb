"""SimHash fingerprints of documents, and finding all that differ in few bits.

Each word n-gram of a text is hashed to 128 bits. Every occurrence votes on each
bit, for 1 where the hash has a 1 and against it elsewhere, so an n-gram weighs as
much as it is frequent; the fingerprint holds the majorities. Texts that share
most of their n-grams get fingerprints that differ in few bits.

Everything here is built from DataFrame functions. The votes of 128 bits are
counted in 64 sums: one sum adds up two bits, 32 positions apart, so each count
has 32 bits of room, more than an array of words can fill.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD, stored

NGRAM = 3
BITS = 128

# Texts whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more have
# fingerprints that differ in 6 to 19 bits; those of unrelated texts differ in about 64.
RADIUS = 20
SEEDS = (0x5EED, 0xFACE)

_PAIR = (1 << 32) + 1
_LOW = (1 << 32) - 1


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", n: int = NGRAM) -> DataFrame:
    """Per row of ``texts``: its ``keys``, and ``high`` and ``low``, the two halves of its fingerprint.

    ``keys`` identify a row; rows that are equal in them are taken as one text.
    A text with fewer than n words has its words as one n-gram; one without
    words, or NULL, has the fingerprint 0.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"({WORD})"), F.lit(1))
    split = texts.select(*keys, words.alias("w"))
    grams = F.arrays_zip(*[F.slice("w", i + 1, F.greatest(F.size("w") - n + 1, F.lit(1))).alias(f"g{i}") for i in range(n)])
    rows = split.select(*keys, F.inline_outer(grams).alias(*[f"g{i}" for i in range(n)]))
    parts = [F.col(f"g{i}") for i in range(n)]
    hashed = rows.select(
        *keys,
        F.col("g0").isNotNull().cast("long").alias("counted"),
        *[F.when(F.col("g0").isNotNull(), F.xxhash64(F.lit(seed), *parts)).otherwise(0).alias(f"h{k}") for k, seed in enumerate(SEEDS)],
    )
    sums = [
        F.sum(F.shiftrightunsigned(f"h{k}", bit).bitwiseAND(F.lit(_PAIR))).alias(f"s{k}_{bit}")
        for k in range(len(SEEDS))
        for bit in range(32)
    ]
    votes = hashed.groupBy(*keys).agg(F.sum("counted").alias("counted"), *sums)

    def half(k: int) -> Column:
        bits = []
        for bit in range(32):
            total = F.col(f"s{k}_{bit}")
            for votes_for, place in (
                (total.bitwiseAND(F.lit(_LOW)), bit),
                (F.shiftrightunsigned(total, 32), bit + 32),
            ):
                bits.append(F.shiftleft((2 * votes_for > F.col("counted")).cast("long"), place))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return votes.select(*keys, half(0).alias("high"), half(1).alias("low"))


def distance(a_high: Column, a_low: Column, b_high: Column, b_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a_high.bitwiseXOR(b_high)) + F.bit_count(a_low.bitwiseXOR(b_low))


def likeness(bits: Column) -> Column:
    """Cosine of the angle that so many different bits stand for; 1 for equal fingerprints, at least 0."""
    return F.greatest(F.cos(bits * F.lit(3.141592653589793 / BITS)), F.lit(0.0))


def as_hex(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hex digits."""
    return F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0"))


def _blocks(radius: int) -> list[tuple[int, int, int]]:
    """(first bit, end, tolerance) of the blocks that fingerprints are cut into.

    Tolerances are 1, or 0 for a last block. Each plus one, they add up to more than
    ``radius``, so fingerprints within it keep to the tolerance of some block. There
    are at least three, so that a block and its number fit one 64-bit key.
    """
    tolerant = max(3, (radius + 1) // 2)
    tolerances = [1] * tolerant + [0] * (radius >= 2 * tolerant)
    width = min(ceil(BITS / len(tolerances)), BITS // tolerant)
    starts = [i * width for i in range(len(tolerances))]
    return list(zip(starts, [*starts[1:], BITS], tolerances, strict=True))


def _block(high: Column, low: Column, start: int, end: int) -> Column:
    """The bits of a fingerprint from ``start`` to before ``end``, counted from the lowest."""
    if start >= 64:
        bits = F.shiftrightunsigned(high, start - 64)
    elif end <= 64:
        bits = F.shiftrightunsigned(low, start)
    else:
        bits = F.shiftrightunsigned(low, start).bitwiseOR(F.shiftleft(high, 64 - start))
    return bits.bitwiseAND(F.lit((1 << end - start) - 1))


def pairs_within(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints within a Hamming distance of ``radius``.

    ``prints`` has distinct (high, low). The bits are cut into blocks, with a table
    for each, such that two fingerprints within the radius differ in at most one bit
    of some block. A table lists each fingerprint under its block. Those with an odd
    number of ones in the block also look under the blocks one bit away, which all
    have an even number, so a pair meets once. It is reported by the first table
    that has it.

    Returns ``a_high``, ``a_low``, ``b_high``, ``b_low`` and ``bits``; other columns
    of ``prints`` come along as ``a_...`` and ``b_...``.
    """
    blocks = _blocks(radius)
    own, sought = [], []
    for table, (start, end, tolerance) in enumerate(blocks):
        key = _block(F.col("high"), F.col("low"), start, end).bitwiseOR(F.lit(table << 56))
        own.append(key)
        if tolerance:
            odd = F.bit_count(_block(F.col("high"), F.col("low"), start, end)) % 2 == 1
            around = [key.bitwiseXOR(F.lit(1 << bit)) for bit in range(end - start)]
            sought.append(F.when(odd, F.array(key, *around)).otherwise(F.array(key)))
        else:
            sought.append(F.array(key))
    a = prints.select(*[F.col(c).alias(f"a_{c}") for c in prints.columns], F.explode(F.concat(*sought)).alias("a_key"))
    b = prints.select(*[F.col(c).alias(f"b_{c}") for c in prints.columns], F.explode(F.array(*own)).alias("b_key"))

    high, low = F.col("a_high").bitwiseXOR(F.col("b_high")), F.col("a_low").bitwiseXOR(F.col("b_low"))
    bits = F.bit_count(high) + F.bit_count(low)
    ordered = (F.col("a_high") < F.col("b_high")) | (F.col("a_high") == F.col("b_high")) & (F.col("a_low") < F.col("b_low"))
    # Equal blocks meet in both orders, others only in one.
    reported = F.lit(False)
    for table, (start, end, tolerance) in reversed(list(enumerate(blocks))):
        apart = F.bit_count(_block(high, low, start, end))
        here = F.shiftrightunsigned("a_key", 56) == table
        reported = F.when(apart <= tolerance, here & ((apart == 1) | ordered)).otherwise(reported)
    # Both sides grow with the corpus, so neither is ever broadcast.
    return (
        a.hint("merge")
        .join(b, (F.col("a_key") == F.col("b_key")) & (bits <= radius) & reported)
        .withColumn("bits", bits)
        .drop("a_key", "b_key")
    )


def near_counts(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per distinct fingerprint of ``documents`` (high, low): ``n_near``, the rows within ``radius``.

    Equal fingerprints are counted first and meet the others as one row. Pairs are
    added up where they are found.
    """
    sizes = stored(documents.groupBy("high", "low").agg(F.count("*").alias("n")), "fingerprint-sizes")
    both = [
        F.struct(F.col(f"{x}_high").alias("high"), F.col(f"{x}_low").alias("low"), F.col(f"{y}_n").alias("other"))
        for x, y in ("ab", "ba")
    ]
    near = pairs_within(sizes, radius).select(F.inline(F.array(*both))).groupBy("high", "low").agg(F.sum("other").alias("others"))
    return sizes.join(near, ["high", "low"], "left").select("high", "low", (F.col("n") + F.coalesce("others", F.lit(0))).alias("n_near"))
