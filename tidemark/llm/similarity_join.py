"""Exact join of documents whose sets of word n-grams have a high Jaccard similarity.

The join follows the partition scheme for sets. Two sets of sizes a and b with
similarity of at least t differ in at most (a + b)(1 - t) / (1 + t) members.
Sets are put in size bands; within a band a hash deals all possible n-grams to
a fixed number of segments, and a set's n-grams in one segment form a segment
subset. Two similar sets then agree in all but a few segments.

What a set is indexed under is allocated by cost:

- Where at most one member can differ (tiny sets), the whole set is a single
  segment, and it is indexed with its one-deletion neighbourhood.
- Elsewhere, of the subsets in an order that all sets share, the first d + 1 are
  enough if d members may differ: two similar sets then have one of these in
  common. The order puts subsets with most members first, as they are least
  often shared by chance, and empty ones last.

Documents that share an entry are gathered in cells around the smallest id of
the entry, so a family of near copies meets once and not once per entry. Within
a cell the true similarity of every pair is computed from the whole texts; cells
that are too large for one task are cut into blocks, and every pair of blocks is
compared. Equal sets are represented by one document, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import read_corpus_table, stored
from tidemark.workspace import ship_package

NGRAM = 5
PERCENT = 80

# The most sets and n-grams that one block of a cell holds.
BLOCK_SETS = 2048
BLOCK_NGRAMS = 4_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words as 8 bytes each; forgets all when it holds too many."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value


def ngram_set(text: bytes | None, n: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a UTF-8 text, with A-Z in lower case.

    A text with fewer than n words has its whole word sequence as only member,
    one without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join([words[w] for w in found]), np.uint64)
    width = min(n, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mixed(total * _ODD + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(total)


class SegmentIndex:
    """The entries under which a set is indexed, for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tiny = 1
        while self.differing(self.tiny + 1, self.tiny + 1) <= 1:
            self.tiny += 1

    def differing(self, a: int, b: int) -> int:
        """Most members in which similar sets of these sizes can differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def entries(self, members: np.ndarray) -> np.ndarray:
        """Entries of one set: those of its own size band and, if a similar set can lie there, of the next."""
        size = len(members)
        if size == 0:
            return members
        largest = size * 100 // self.percent
        if self.differing(size, largest) == 0:
            return members[:0]
        band, upper = 0, self.tiny
        while size > upper:
            band, upper = band + 1, upper * 2
        found = [self._in_band(members, band, upper, min(largest, upper))]
        if largest > upper:
            found.append(self._in_band(members, band + 1, upper * 2, largest))
        return np.concatenate(found)

    def _in_band(self, members: np.ndarray, band: int, upper: int, partner: int) -> np.ndarray:
        salt = np.uint64((band + 1) * int(_ODD) % 2**64)
        tokens = _mixed(members + salt)
        if band == 0:
            whole = tokens.sum(dtype=np.uint64)
            return _mixed(np.append(whole - tokens, whole) + salt)
        differing = self.differing(len(members), partner)
        segments = 6 + int(1.2 * self.differing(upper, upper))
        segment = (members % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        used, start, count = np.unique(segment[order], return_index=True, return_counts=True)
        subset = np.add.reduceat(tokens[order], start)
        entry = _mixed(subset + _mixed(used.astype(np.uint64) + salt))
        first = np.lexsort((entry, -count))[: differing + 1]
        if len(first) > differing:
            return entry[first]
        empty = np.setdiff1d(np.arange(segments), used)[: differing + 1 - len(first)]
        return np.append(entry, _mixed(_mixed(empty.astype(np.uint64) + salt)))


def describe_sets(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, a 128-bit digest of its set and its index entries.

    Documents with equal sets have equal entries; a task lists them only for the
    first such document with an id that it sees, so copies are combined before any
    shuffle.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, index, seen = WordHashes(), SegmentIndex(percent), set()
        for batch in batches:
            sizes, high, low, entries = [], [], [], []
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for has_id, text in zip(batch.column(0).is_valid().to_pylist(), texts, strict=True):
                members = ngram_set(text, n, words)
                digest = xxhash.xxh3_128_digest(members.tobytes())
                sizes.append(len(members))
                high.append(digest[:8])
                low.append(digest[8:])
                listed = has_id and digest not in seen
                entries.append(index.entries(members) if listed else members[:0])
                if listed:
                    seen.add(digest)
            offsets = np.cumsum([0, *map(len, entries)], dtype=np.int32)
            flat = np.concatenate(entries) if entries else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.frombuffer(b"".join(high), np.int64)),
                    pa.array(np.frombuffer(b"".join(low), np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_high", "set_low", "entries"],
            )

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_shingles long, set_high long, set_low long, entries array<long>"
    )


def _around_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (cell, doc_id) from rows (entry, doc_id) in that order: the cell is the entry's first document.

    Only the current entry is remembered between batches. The first document
    itself is listed once a second one has joined it.
    """
    entry = cell = None
    for batch in batches:
        entries = batch.column(0).to_numpy(zero_copy_only=False)
        ids = batch.column(1).to_numpy(zero_copy_only=False)
        if not len(ids):
            continue
        new = np.append(True, entries[1:] != entries[:-1])
        new[0] = entries[0] != entry
        starts = np.flatnonzero(new)
        cells = np.full(len(ids), cell if cell is not None else ids[0])
        if len(starts):
            run = np.cumsum(new) - 1
            cells = np.where(run >= 0, ids[starts][np.maximum(run, 0)], cells)
        entry, cell = entries[-1], cells[-1]
        joined = cells != ids
        pairs = np.unique(np.stack([cells[joined], ids[joined]]), axis=1)
        if pairs.size:
            hubs = np.unique(pairs[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(pairs[0], hubs)), pa.array(np.append(pairs[1], hubs))], names=["cell", "doc_id"]
            )


def _similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the sets that are similar, from their exact overlaps."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.intersect1d(*sets, assume_unique=True).size
        overlap = np.array([[sizes[0], shared], [shared, sizes[1]]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        member, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times > 1
        place = np.cumsum(common) - 1
        kept = common[column]
        owner, column = owner[kept], place[column[kept]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        width = max(64, 8_000_000 // len(sets))
        for start in range(0, int(common.sum()), width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sets), min(width, int(common.sum()) - start)), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            overlap += has @ has.T
        overlap = overlap.astype(np.int64)
    return 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def linked_in_cell(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges (document, smallest document it reaches) among the members of one cell.

    Every pair is compared, but only enough edges to keep each linked group
    together are returned.
    """
    similar = _similar_pairs(sets, percent)
    np.fill_diagonal(similar, True)
    ids_array = np.array(ids, np.int64)
    label = ids_array.copy()
    while True:
        lower = np.array([label[row].min() for row in similar])
        if (lower == label).all():
            break
        label = lower
    return [(int(a), int(b)) for a, b in zip(ids_array, label, strict=True) if a != b]


def verified_links(cells: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect the truly similar documents of each cell.

    ``cells`` has ``cell``, ``part`` and ``doc_id``; the rows of one cell part
    are read together by one task, of a bounded size.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        current, ids, sets = None, [], []

        def edges() -> list[tuple[int, int]]:
            return linked_in_cell(ids, sets, percent) if len(ids) > 1 else []

        for batch in batches:
            found = []
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            texts = batch.column(3).cast(pa.binary())
            for row, (key, doc_id) in enumerate(zip(keys, batch.column(2).to_pylist(), strict=True)):
                if key != current:
                    found += edges()
                    current, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(ngram_set(texts[row].as_py(), n, words))
            yield _edge_batch(found)
        yield _edge_batch(edges())

    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Both sides grow with the corpus, so neither is ever broadcast.
    return (
        cells.hint("merge")
        .join(texts, "doc_id")
        .select("cell", "part", "doc_id", "text")
        .repartition("cell", "part")
        .sortWithinPartitions("cell", "part")
        .mapInArrow(verify, "a long, b long")
    )


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([e[0] for e in edges], pa.int64()), pa.array([e[1] for e in edges], pa.int64())], names=["a", "b"]
    )


def _cut_into_blocks(members: DataFrame) -> DataFrame:
    """Rows (cell, part, doc_id): small cells as one part, large ones as a part per pair of blocks."""
    sizes = members.groupBy("cell").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS), F.lit(1).cast("long")
        ).alias("blocks"),
        F.count("*").alias("n"),
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        members.join(sizes.where("n > 1"), "cell")
        .select("cell", "doc_id", "blocks", block.alias("own"), other.alias("other"))
        .select("cell", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("part"), "doc_id")
    )


def similar_documents(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of word n-grams of at least ``percent`` / 100.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest document reachable over links, itself included.

    Defined results: NULL and empty texts, and texts without words, have no
    members and are linked with nothing; a NULL ``doc_id`` stays a row with a NULL
    component; rows that share an id also share its links; other columns of
    ``docs`` play no part; an empty table gives an empty result.
    """
    sets = stored(describe_sets(docs, n, percent), "similar-sets")
    digest = ["set_high", "set_low"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    first = stored(filled.groupBy(*digest, "n_shingles").agg(F.min("doc_id").alias("first_id")), "similar-first")

    entries = filled.select(F.explode("entries").alias("entry"), "doc_id")
    gathered = (
        entries.repartition("entry")
        .sortWithinPartitions("entry", "doc_id")
        .mapInArrow(_around_smallest, "cell long, doc_id long")
    )
    cells = stored(gathered.distinct(), "similar-cells")
    represented = filled.join(first, [*digest, "n_shingles"]).select("doc_id", "first_id", "n_shingles")
    members = (
        cells.join(represented, "doc_id").select("cell", F.col("first_id").alias("doc_id"), "n_shingles").distinct()
    )
    parts = stored(_cut_into_blocks(members), "similar-parts")
    labels = connected_components(verified_links(parts, docs, n, percent))
    component = first.join(labels, first.first_id == labels.node, "left").select(
        *digest, "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(component, [*digest, "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that are linked to one with a smaller id.

    Rows with a NULL id and all texts without words stay.
    """
    dropped = stored(
        similar_documents(docs, n, percent).where("component_id <> doc_id").select("doc_id").distinct(), "similar-dropped"
    )
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by their whole texts."""
    return similar_documents(read_corpus_table(spark, tables_dir, "documents"))
