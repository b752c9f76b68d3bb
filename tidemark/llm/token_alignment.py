"""Aligning the tokens that two vocabularies give the same text.

Wherever a token of the first vocabulary and one of the second end at the same byte,
the text is cut; between two cuts lies one group of tokens of each. The two tokens
that end at a cut are linked. Links counted over a whole corpus show which token of
one vocabulary stands for which of the other.

A text is cut into ranges that may start and end inside a word. The tokens that end in
a range make a fragment: those before its first cut (an open prefix), the closed
groups, and those after its last cut (an open suffix). Joining two neighbouring
fragments closes the group between them and is associative, so the ranges of a very
long document are aligned by many tasks and joined as a tree.

Texts that are NULL or empty, or that a vocabulary does not give back exactly, have no
tokens. Repeated rows are aligned alike, also under the same id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from tidemark.llm.tables import portions, read_corpus_table, stored
from tidemark.operators.joins import join_to_small
from tidemark.workspace import ship_package

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"

# White space before a word, and the word. Neither vocabulary has a token in which a
# space or line break follows another character, so each word's tokens are its own.
# Python's \s also has four separators that are not white space in Unicode.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+(?:(?![ \n])[^\S\x1c-\x1f]+[\S\x1c-\x1f]*)*|\s+")

CACHED_WORDS = 130_000

# Longer texts are cut into ranges of so many characters.
RANGE = 50_000

# So many neighbouring fragments are joined by one task at each level of the tree.
FAN_IN = 16


class Fragment(NamedTuple):
    """The tokens that end in one range of a text.

    Ids are written in decimal. Where the range starts or ends at a cut, it has no open
    prefix or suffix; without a cut in it, all its tokens are in the prefix. ``exact``
    is false if a vocabulary changed the text.
    """

    exact: bool = True
    n_first: int = 0
    n_second: int = 0
    cut: bool = False
    prefix_first: str = ""
    prefix_second: str = ""
    closed: str = ""
    suffix_first: str = ""
    suffix_second: str = ""
    links: bytes = b""


FRAGMENT = (
    "exact boolean, n_first long, n_second long, cut boolean, prefix_first string, prefix_second string, "
    "closed string, suffix_first string, suffix_second string, links array<long>"
)


def listed(*parts: str, by: str = ",") -> str:
    """The parts that are not empty, joined."""
    return by.join([part for part in parts if part])


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    counts = left.exact and right.exact, left.n_first + right.n_first, left.n_second + right.n_second
    links = left.links + right.links
    if not left.cut:
        first, second = listed(left.prefix_first, right.prefix_first), listed(left.prefix_second, right.prefix_second)
        return Fragment(*counts, right.cut, first, second, right.closed, right.suffix_first, right.suffix_second, links)
    first, second = listed(left.suffix_first, right.prefix_first), listed(left.suffix_second, right.prefix_second)
    if not right.cut:
        return Fragment(*counts, True, left.prefix_first, left.prefix_second, left.closed, first, second, links)
    between = f"{first}|{second}" if first else ""
    closed = listed(left.closed, between, right.closed, by=";")
    return Fragment(
        *counts, True, left.prefix_first, left.prefix_second, closed, right.suffix_first, right.suffix_second, links
    )


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of at least ``size`` characters, but for the last.

    Each range comes as the words that it touches, and its start and stop in them. A
    word is touched by two ranges at most, however long it is.
    """
    begin = start = 0
    for word in WORD.finditer(text):
        if word.end() - start > size:
            stop = max(start + size, word.start() + 1)
            yield text[begin : word.end()], start - begin, stop - begin
            begin, start = word.start(), stop
    if start < len(text):
        yield text[begin:], start - begin, len(text) - begin


def written_bytes(character: str) -> int:
    """The byte that a character stands for in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, and those from 256 on for
    the other bytes in ascending order.
    """
    others = [*range(33), *range(127, 161), 173]
    return ord(character) if ord(character) < 256 else others[ord(character) - 256]


class Aligner:
    """Groups and links of two vocabularies, remembered by word."""

    def __init__(self, first: str, second: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        # The text comes with a space before it, so the model is to add none.
        model = sentencepiece_model_pb2.ModelProto.FromString(second)
        model.normalizer_spec.add_dummy_prefix = False
        self.second = SentencePieceProcessor(model_proto=model.SerializeToString())
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.written = [[b""] * (max(vocabulary.values()) + 1), []]
        for token, place in vocabulary.items():
            self.written[0][place] = bytes(map(written_bytes, token))
        for place in range(len(self.second)):
            piece = self.second.id_to_piece(place)
            is_byte = self.second.is_byte(place)
            self.written[1].append(bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode())
        self.lengths = [np.array([len(token) for token in written]) for written in self.written]
        names = np.arange(max(map(len, self.written))).astype(str).astype(object)
        self.followed = {by: names + by for by in ",|;"}
        self.known: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Start remembering anew."""
        self.known.clear()
        self.groups, self.links, self.counts = [], [], np.empty((3, 0), np.int64)

    def ids(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Each word's ids in both vocabularies, and whether both give back its bytes."""
        both = [x.ids for x in self.first.encode_batch_fast(words, add_special_tokens=False)], self.second.encode(words, num_threads=1)
        exact = np.ones(len(words), bool)
        text = "".join(words).encode()
        stops = np.cumsum([len(word.encode()) for word in words])
        for ids, written, lengths in zip(both, self.written, self.lengths, strict=True):
            flat = list(chain.from_iterable(ids))
            ends = np.append(0, lengths[np.array(flat, np.int64)].cumsum())
            same = np.array_equal(ends[np.cumsum([len(found) for found in ids])], stops)
            if not same or b"".join([written[i] for i in flat]) != text:
                exact &= [b"".join([written[i] for i in found]) == word.encode() for found, word in zip(ids, words, strict=True)]
        return *both, exact

    def learn(self, words: list[str]) -> None:
        """Remember the groups and links of new words."""
        *both, exact = self.ids(words)
        first, second = ([found if ok else [] for found, ok in zip(ids, exact, strict=True)] for ids in both)
        self.known |= zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True)
        sizes = np.array([[len(found) for found in first], [len(found) for found in second]])
        self.counts = np.hstack([self.counts, [exact, *sizes]])
        flat = [np.array(list(chain.from_iterable(ids)), np.int64) for ids in (first, second)]
        # Where each token ends in its word, each word counting from a number of its own.
        ends = []
        for ids, size, lengths in zip(flat, sizes, self.lengths, strict=True):
            within = lengths[ids].cumsum()
            word = np.repeat(np.arange(len(words)), size)
            before = np.append(0, within)[size.cumsum() - size]
            ends.append((word << 32) + within - before[word])
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, x) for x in ends]
        closes = [np.append(cuts, -1)[g] == x for g, x in zip(group, ends, strict=True)]
        written = [
            np.where(closed, self.followed[last][ids], self.followed[","][ids])
            for ids, closed, last in zip(flat, closes, "|;", strict=True)
        ]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        tokens = np.concatenate(written)[order].tolist()
        stops = sizes.sum(0).cumsum().tolist()
        self.groups += ["".join(tokens[a:b])[:-1] for a, b in zip([0, *stops], stops, strict=False)]
        links = ((flat[0][closes[0]] << 32) + flat[1][closes[1]]).tobytes()
        stops = (8 * np.searchsorted(cuts, np.arange(1, len(words) + 1) << 32)).tolist()
        self.links += [links[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def whole(self, words: list[str]) -> Fragment:
        """The fragment of whole words that have been learned."""
        at = [self.known[word] for word in words]
        exact, n_first, n_second = self.counts[:, at]
        if not exact.all():
            return Fragment(exact=False)
        closed, links = ";".join([self.groups[i] for i in at]), b"".join([self.links[i] for i in at])
        return Fragment(True, int(n_first.sum()), int(n_second.sum()), bool(words), closed=closed, links=links)

    def part(self, word: str, start: int, stop: int) -> Fragment:
        """The fragment of the tokens of one word that end after ``start`` and up to ``stop``, in bytes."""
        *both, exact = self.ids([word])
        if not exact[0]:
            return Fragment(exact=False)
        kept = []
        for (ids,), lengths in zip(both, self.lengths, strict=True):
            ends = lengths[ids].cumsum()
            inside = (ends > start) & (ends <= stop)
            kept.append((np.array(ids)[inside], ends[inside]))
        cuts = np.intersect1d(kept[0][1], kept[1][1])
        groups = [[",".join(map(str, x)) for x in np.split(ids, np.searchsorted(ends, cuts, "right"))] for ids, ends in kept]
        last = [ids[np.searchsorted(ends, cuts)].astype(np.int64) for ids, ends in kept]
        counts = True, len(kept[0][0]), len(kept[1][0])
        if not len(cuts):
            return Fragment(*counts, False, groups[0][0], groups[1][0])
        closed = ";".join([f"{a}|{b}" for a, b in zip(*groups, strict=True)][1:-1])
        links = ((last[0] << 32) + last[1]).tobytes()
        return Fragment(*counts, True, groups[0][0], groups[1][0], closed, groups[0][-1], groups[1][-1], links)

    def fragments(self, touched: list[tuple[str, int, int]]) -> Iterator[Fragment]:
        """The fragment of each range, given as the words that it touches and its start and stop in them."""
        words = [WORD.findall(text) for text, _, _ in touched]
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new = set(chain.from_iterable(words)).difference(self.known)
        if new:
            self.learn(sorted(new))
        for found, (text, start, stop) in zip(words, touched, strict=True):
            if not start and stop == len(text):
                yield self.whole(found)
                continue
            start, stop = len(text[:start].encode()), len(text[:stop].encode())
            first, last = found[0], found[-1]
            size, last_start = len(first.encode()), len(text.encode()) - len(last.encode())
            if len(found) == 1:
                yield self.part(first, start, stop)
            else:
                yield reduce(joined, [self.part(first, start, size), self.whole(found[1:-1]), self.part(last, 0, stop - last_start)])


@lru_cache(maxsize=2)
def aligner(first: str, second: bytes) -> Aligner:
    """The aligner of two vocabularies, built once per Python worker."""
    return Aligner(first, second)


def load_vocabularies(first: str | None = None, second: str | None = None) -> tuple[str, bytes]:
    """Both vocabulary files; by default those in the folder TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first or os.path.join(folder, FIRST), encoding="utf-8") as file:
        byte_level = file.read()
    with open(second or os.path.join(folder, SECOND), "rb") as file:
        return byte_level, file.read()


def touched_words(texts: DataFrame, size: int) -> DataFrame:
    """Rows (row, doc_id, place, text, start, stop): the ranges of each text, as :func:`ranges` cuts them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch["text"]):
                for place, found in enumerate(ranges(text.as_py(), size)):
                    key = batch.select(["row", "doc_id"]).slice(at, 1).columns
                    values = [pa.array([place], pa.int32()), *(pa.array([value]) for value in found)]
                    yield pa.RecordBatch.from_arrays([*key, *values], ["row", "doc_id", "place", "text", "start", "stop"])

    return texts.mapInArrow(cut, "row long, doc_id long, place int, text string, start long, stop long")


def fragment_rows(keys: pa.RecordBatch, fragments: list[Fragment]) -> pa.RecordBatch:
    """Fragments as columns beside their keys."""
    *columns, links = zip(*fragments, strict=True)
    ends = np.cumsum([0, *(len(found) // 8 for found in links)])
    listed_links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
    return pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, columns), listed_links], [*keys.schema.names, *Fragment._fields])


def with_fragments(touched: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """The fragment of each range, beside its row, doc_id and place."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*vocabularies)
        for batch in batches:
            at = 0
            for texts in portions(batch["text"]):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                spans = list(zip(texts, rows["start"].to_pylist(), rows["stop"].to_pylist(), strict=True))
                yield fragment_rows(rows.select(["row", "doc_id", "place"]), list(tokens.fragments(spans)))

    return touched.mapInArrow(align, f"row long, doc_id long, place int, {FRAGMENT}")


def joined_ranges(fragments: DataFrame, last: int) -> DataFrame:
    """One fragment per text, joined level by level; ``last`` is the highest place."""

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("place").combine_chunks()
        *columns, links = (group[name] for name in Fragment._fields)
        packed = [np.array(found.as_py(), np.int64).tobytes() for found in links]
        whole = reduce(joined, map(Fragment._make, zip(*(column.to_pylist() for column in columns), packed, strict=True)))
        keys = group.select(["row", "doc_id", "place"]).slice(0, 1).to_batches()[0]
        return pa.Table.from_batches([fragment_rows(keys, [whole])])

    while last:
        last //= FAN_IN
        joined_rows = fragments.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInArrow(join, fragments.schema)
        fragments = joined_rows.withColumn("place", F.floor(F.col("place") / FAN_IN).cast("int"))
    return fragments


def align_texts(docs: DataFrame, vocabularies: tuple[str, bytes] | None = None, size: int = RANGE) -> DataFrame:
    """Rows (doc_id, n_first, n_second, groups, links), one per row of ``docs``.

    ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``. ``links`` holds
    the two ids linked at each cut: the first's, times 2 ** 32, plus the second's.
    """
    vocabularies = vocabularies or load_vocabularies()
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.when(F.char_length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("").alias("text"),
    )
    length = F.char_length("text").cast("long")
    places = F.lit(0).alias("place"), "text", F.lit(0).cast("long").alias("start"), length.alias("stop")
    short = texts.where(length <= size).select("row", "doc_id", *places)
    # Ranges are written before they are dealt out, so that texts keep their row numbers.
    long = stored(touched_words(texts.where(length > size), size), "text-ranges")
    last = long.agg(F.max("place")).first()[0] or 0
    aligned = joined_ranges(with_fragments(long.repartition("row", "place"), vocabularies), last)
    opened = F.when(F.col("prefix_first") != "", F.concat_ws("|", "prefix_first", "prefix_second"))
    closed = F.when(F.col("closed") != "", F.col("closed"))
    return with_fragments(short, vocabularies).unionByName(aligned).select(
        "doc_id",
        *[F.when(F.col("exact"), F.col(name)).otherwise(0).alias(name) for name in ("n_first", "n_second")],
        F.when(F.col("exact"), F.concat_ws(";", opened, closed)).otherwise("").alias("groups"),
        F.when(F.col("exact"), F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"),
    )


def link_counts(links: DataFrame) -> DataFrame:
    """Rows (link, times, best): how often each link occurs, and whether none is more frequent for its second id."""
    counts = links.groupBy("link").agg(F.count(F.lit(1)).alias("times"))
    most = F.max("times").over(Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1)))
    return counts.select("link", "times", (F.col("times") == most).alias("best"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens align in both vocabularies, and how usual its links are in all documents."""
    aligned = align_texts(read_corpus_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    documents = stored(
        aligned.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col("n_first").alias("n_a"),
            F.col("n_second").alias("n_b"),
            F.size("links").cast("long").alias("n_groups"),
            digest.alias("groups_sha256"),
            "links",
        ),
        "alignments",
    )
    links = documents.select("row", F.explode("links").alias("link"))
    usual = join_to_small(links, link_counts(links), "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("times").alias("count_sum")
    )
    return documents.join(usual, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        # At each cut, one token of either vocabulary ends.
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
