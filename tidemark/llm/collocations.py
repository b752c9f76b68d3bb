"""Phrases of two to four words that occur together more than their parts would.

Phrases are counted in two passes. The first hashes every n-gram, deals the hashes into
buckets by their leading bits, and merges the counts of a bucket into one Misra-Gries
summary. A summary with more counters than the bucket's mass divided by a threshold
loses no n-gram that reaches the threshold, so its survivors include all frequent ones.
They are kept as bits of a filter of fixed size. The second pass counts the texts of the
n-grams that pass the filter, exactly; n-grams let through by chance fall out by their
count. With more frequent phrases than the filter has room for, the second pass
shuffles more, and the result stays the same.

NULL texts count as empty and NULL languages as ``und``. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import portions, read_corpus_table, stored
from tidemark.workspace import ship_package

LONGEST = 4
LEAST = 30
TOP = 2000

# A phrase is dropped if a longer one has at least this percentage of its occurrences.
CONTAINED = 80

# A to Z become lower case, tabs spaces, and all that ends a piece a line break.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")

# Bytes of text that are counted at once, hashes that a task holds, and counters of a summary.
BLOCK = 2_000_000
HELD = 1_000_000
COUNTERS = 1_000_000

# Summaries have this many times the counters that they need, so that fewer rare n-grams survive.
ROOM = 4

FILTER_BITS = 28


class Words:
    """The words of a block of folded text in order, as places in a list of distinct words; -1 ends a piece."""

    def __init__(self, block: bytes):
        letters = np.frombuffer(block, np.uint8)
        between = (letters == 32) | (letters == 10)
        edges = np.concatenate([[0], np.flatnonzero(between[1:] != between[:-1]) + 1, [len(block)]]).astype(np.int32)
        runs = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(block)).dictionary_encode()
        self.distinct = runs.dictionary
        blank = pc.equal(pc.utf8_trim(self.distinct, " "), "").to_numpy(zero_copy_only=False)
        ends = pc.starts_with(pc.utf8_trim(self.distinct, " "), "\n").to_numpy(zero_copy_only=False)
        places = np.where(ends, -1, np.arange(len(self.distinct)))[runs.indices.to_numpy()]
        self.places = places[(places < 0) | ~blank[places]]

    def ngrams(self, lang: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, starts, hashes) of all n-grams of each length."""
        seed = xxhash.xxh3_64_intdigest(lang)
        hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in self.distinct.to_pylist()], np.uint64)
        starts = np.flatnonzero(self.places >= 0)
        keys = hashes[self.places[starts]]
        for n in range(1, LONGEST + 1):
            yield n, starts, keys
            going = starts + n < len(self.places)
            going[going] = self.places[starts[going] + n] >= 0
            starts = starts[going]
            keys = keys[going] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.places[starts + n]]

    def phrases(self, n: int, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The distinct texts of the n-grams at ``starts``, and how often each occurs there."""
        names = [f"word{i}" for i in range(n)]
        found = pa.table([self.places[starts + i] for i in range(n)], names).group_by(names).aggregate([([], "count_all")])
        words = [self.distinct.take(found[name].combine_chunks()) for name in names]
        return pc.binary_join_element_wise(*words, " "), found["count_all"].combine_chunks()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of rows (lang, text), in blocks of one language that end where pieces end."""
    for batch in batches:
        at = 0
        for texts in portions(batch["text"]):
            langs = batch["lang"].slice(at, len(texts)).to_pylist()
            at += len(texts)
            for lang in sorted(set(langs)):
                own = "\n".join([text for text, found in zip(texts, langs, strict=True) if found == lang])
                folded, start = own.encode().translate(FOLDED), 0
                while start < len(folded):
                    end = folded.find(b"\n", start + BLOCK)
                    end = len(folded) if end < 0 else end
                    yield lang, Words(folded[start:end])
                    start = end + 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """A Misra-Gries summary: counts of at most ``capacity`` keys, each too low by at most ``error``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts, self.error = np.empty(0, np.uint32), np.empty(0, np.int64), 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of other keys; beyond the capacity, as much is taken from every key as empties the rest."""
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        over = len(self.keys) - self.capacity
        if over > 0:
            taken = np.partition(self.counts, over - 1)[over - 1]
            left = self.counts > taken
            self.keys, self.counts = self.keys[left], self.counts[left] - taken
            self.error += int(taken)

    def reaching(self, least: int) -> np.ndarray:
        """Keys that may have occurred ``least`` times, among them all that have."""
        return self.keys[self.counts + self.error >= least]


def hashed_ngrams(texts: DataFrame, bits: int) -> DataFrame:
    """Rows (bucket, mass, keys, counts): the n-grams of each task, by the leading ``bits`` of their hashes.

    Within a bucket, a key is the 32 bits of the hash that follow.
    """

    def rows(held: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        keys, sums = summed(np.concatenate(held), np.concatenate(counts))
        stops = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
        keys = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        parts = [
            (bucket, int(count.sum()), key.tobytes(), count.astype(np.int64).tobytes())
            for bucket, (key, count) in enumerate(zip(np.split(keys, stops), np.split(sums, stops), strict=True))
            if len(key)
        ]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*parts, strict=True)], ["bucket", "mass", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, size = [], [], 0
        for lang, words in blocks(batches):
            for _, _, keys in words.ngrams(lang):
                keys, times = np.unique(keys, return_counts=True)
                held.append(keys)
                counts.append(times)
                size += len(keys)
            if size > HELD:
                yield rows(held, counts)
                held, counts, size = [], [], 0
        if size:
            yield rows(held, counts)

    return texts.mapInArrow(count, "bucket long, mass long, keys binary, counts binary")


def frequent_filter(hashed: DataFrame, bits: int, least: int) -> np.ndarray:
    """A bit for each value of the leading bits of a hash, set if an n-gram with them may be frequent."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, keys, counts, waiting = None, [], [], 0
        for batch in batches:
            summary = summary or Summary(ROOM * batch["total"][0].as_py() // least + 1)
            bucket = batch["bucket"][:1]
            for key, count in zip(batch["keys"], batch["counts"], strict=True):
                keys.append(np.frombuffer(key.as_buffer(), np.uint32))
                counts.append(np.frombuffer(count.as_buffer(), np.int64))
                waiting += len(keys[-1])
                if waiting > summary.capacity:
                    summary.merge(np.concatenate(keys), np.concatenate(counts))
                    keys, counts, waiting = [], [], 0
        summary.merge(np.concatenate([summary.keys[:0], *keys]), np.concatenate([summary.counts[:0], *counts]))
        own = np.zeros(1 << FILTER_BITS - bits, bool)
        own[summary.reaching(least) >> np.uint32(32 + bits - FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([bucket, pa.array([np.packbits(own).tobytes()])], ["bucket", "bits"])

    total = F.sum("mass").over(Window.partitionBy("bucket"))
    found = hashed.withColumn("total", total).groupBy("bucket").applyInArrow(merge, "bucket long, bits binary")
    every = np.zeros((1 << bits, (1 << FILTER_BITS - bits) // 8), np.uint8)
    # All buckets together are 2 ** FILTER_BITS bits, whatever the size of the corpus.
    for row in found.toLocalIterator():
        every[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return every.ravel()


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Rows (lang, phrase, n) of all phrases of up to four words that occur ``least`` times in a language.

    The row with an empty phrase counts all words of the language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # A word has about six bytes, and begins one n-gram of each length.
    needed = size / 6 * LONGEST * ROOM / least / COUNTERS
    bits = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(needed)).bit_length(), FILTER_BITS - 3)
    frequent = spark.sparkContext.broadcast(frequent_filter(hashed_ngrams(texts, bits), bits, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in blocks(batches):
            every = int((words.places >= 0).sum())
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "n": [every]})
            for n, starts, keys in words.ngrams(lang):
                at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                passed = starts[frequent.value[at >> 3] << (at & 7) & 128 > 0]
                if len(passed):
                    phrases, times = words.phrases(n, passed)
                    langs = pa.repeat(lang, len(phrases))
                    yield pa.RecordBatch.from_arrays([langs, phrases, times], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == ""))


def exact(number: Column) -> Column:
    """A count as a decimal, whose products do not overflow."""
    return number.cast("decimal(20,0)")


def scored(counts: DataFrame) -> DataFrame:
    """Rows (lang, phrase, a, l, r, score) of phrases of two words or more, by their weakest cut.

    ``a``, ``l`` and ``r`` count the phrase and the parts before and after the cut.
    """
    words = F.split("phrase", " ")
    cuts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cut = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).select("*", cuts)
    first, rest = F.slice("words", F.lit(1), F.col("cut")), F.slice("words", F.col("cut") + 1, F.size("words"))
    parts = cut.select("lang", "phrase", "a", "cut", F.array_join(first, " ").alias("first"), F.array_join(rest, " ").alias("rest"))
    known = counts.where("phrase != ''")
    firsts = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.call_function("div", exact(F.lit(2_000_000)) * exact(F.col("a")), exact(F.col("l")) + exact(F.col("r")))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    both = parts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).withColumn("score", score)
    return both.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def longest_only(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that occur mostly inside a longer one."""
    words = F.split("phrase", " ")
    size = F.size(words)
    within = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")),
        )
    )
    longer = phrases.where(size > 2).select("lang", F.explode(within).alias("phrase"), F.col("a").alias("longer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    mostly = 100 * exact(F.col("longer")) >= CONTAINED * exact(F.col("a"))
    return phrases.join(most, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score, with their counts and the language's number of words."""
    counts = stored(phrase_counts(docs), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = longest_only(scored(counts)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases that stand out most in each language of the documents."""
    return collocations(read_corpus_table(spark, tables_dir, "documents"))
