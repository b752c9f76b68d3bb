"""Encoding texts with a byte-level vocabulary of merges, and decoding them.

Texts are first split by the vocabulary's pattern. In each part, neighbouring tokens
are merged, always the pair with the lowest rank and of equal ones the leftmost. A
segment tree over the byte positions holds, at each token's first byte, the rank of
its pair with the next token; its root names the next merge, which then updates the
pairs of the two live neighbours only. A part of n bytes takes O(n log n) steps, also
a very long run of letters.

NULL texts stay NULL, and empty texts have no tokens. Every text decodes to its exact
bytes. Repeated rows are encoded alike, and all other columns are kept.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import portions, read_corpus_table
from tidemark.workspace import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"

# How the vocabulary's texts were split before their bytes were merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space before a word, and the word. No part of the pattern spans two of
# these; Python's \s also has four separators that are not white space in Unicode.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

CACHED_WORDS = 250_000

# The rank of two neighbours that are no token together.
NO_PAIR = 1 << 31


def load_ranks(vocabulary: str | None = None) -> bytes:
    """A file of ranks, one base64 token and its rank per line; by default that in the folder TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class BytePairCoder:
    """Ids of one vocabulary's tokens, remembered by word as packed 32-bit numbers."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        rows = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        if not all(bytes([b]) in self.ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes, so some texts could not be encoded")
        self.parts = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.size = max(self.ranks.values()) + 1
        self.tokens = np.full(self.size, b"", object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Each pair of tokens that makes a token, as one number, and what it makes.
        halves = ((token, token[:i], token[i:]) for token in self.ranks for i in range(1, len(token)))
        pairs = {
            self.ranks[left] * (self.size + 1) + self.ranks[right]: self.ranks[token]
            for token, left, right in halves
            if left in self.ranks and right in self.ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring tokens, ``NO_PAIR`` where it is no token."""
        pairs = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], NO_PAIR)

    def merge(self, parts: list[bytes], width: int) -> list[bytes]:
        """Packed ids of parts shorter than ``width``, a power of two, after all merges.

        All parts take their next merge at once. Row by row, ``tree`` is a segment
        tree whose node 1 is the root and whose leaves are the positions; a node
        holds the least rank below it, times ``width``, plus the position. The last
        position of a row is never a token's, and stands for missing neighbours.
        """
        rows, places = len(parts), np.arange(width)
        lengths = np.array([len(part) for part in parts])
        written = np.frombuffer(b"".join([part.ljust(width, b"\0") for part in parts]), np.uint8).reshape(rows, width)
        tokens = np.where(places < lengths[:, None], self.byte_ids[written], self.size)
        tree = np.full((rows, 2 * width), NO_PAIR * width)
        tree[:, width:-1] = self.pair_ranks(tokens[:, :-1], tokens[:, 1:]) * width + places[:-1]
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        # Where the next token starts, and where the one before, for each token's first byte.
        after, before = np.tile(places + 1, (rows, 1)), np.tile(places - 1, (rows, 1)) % width
        tree, tokens, after, before = tree.ravel(), tokens.ravel(), after.ravel(), before.ravel()
        row = np.arange(rows)
        while True:
            least = tree[row * (2 * width) + 1]
            going = least < NO_PAIR * width
            row, least = row[going], least[going]
            if not len(row):
                break
            first, start = row * width, least % width
            swallowed = after[first + start]
            end, previous = after[first + swallowed], before[first + start]
            tokens[first + start] = least // width
            tokens[first + swallowed] = -1
            after[first + start] = end
            before[first + end] = start
            root = row * (2 * width)
            left, right = np.stack([previous, start]), np.stack([start, end])
            tree[root + width + swallowed] = NO_PAIR * width
            tree[root + width + left] = self.pair_ranks(tokens[first + left], tokens[first + right]) * width + left
            node = np.stack([previous, start, swallowed]) + width
            while node[0, 0] > 1:
                node >>= 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
        tokens = tokens.reshape(rows, width)
        left = (tokens >= 0) & (tokens < self.size)
        packed, ends = tokens[left].astype(np.int32).tobytes(), (4 * left.sum(1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        split = {word: [part.encode() for part in self.parts.findall(word)] for word in words}
        packed, by_width = {}, defaultdict(list)
        for part in set(chain.from_iterable(split.values())):
            if part in self.ranks:
                packed[part] = self.ranks[part].to_bytes(4, sys.byteorder)
            else:
                by_width[1 << len(part).bit_length()].append(part)
        for width, parts in by_width.items():
            packed |= zip(parts, self.merge(parts, width), strict=True)
        self.known |= {word: b"".join([packed[part] for part in parts]) for word, parts in split.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        words = [WORD.findall(text) for text in texts]
        distinct = set(chain.from_iterable(words))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn(distinct.difference(self.known))
        return [np.frombuffer(b"".join([self.known[word] for word in found]), np.int32) for found in words]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; unknown ids stand for none."""
        return b"".join(self.tokens[ids[(ids >= 0) & (ids < len(self.tokens))]].tolist())


@lru_cache(maxsize=2)
def coder(vocabulary: bytes) -> BytePairCoder:
    """The coder of a vocabulary, built once per Python worker."""
    return BytePairCoder(vocabulary)


def encode_bytes(text: Column, vocabulary: bytes) -> Column:
    """Token ids of each text as an array; NULL stays NULL."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = coder(vocabulary)
        for batch in texts:
            encoded = [ids for texts in portions(batch.fill_null("")) for ids in tokens.encode(texts)]
            yield pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, encoded)]), pa.int32()),
                pa.array(np.concatenate([np.empty(0, np.int32), *encoded]), pa.int32()),
                mask=batch.is_null(),
            )

    return encode(text)


def decode_bytes(ids: Column, vocabulary: bytes) -> Column:
    """The bytes of each array of token ids; NULL stays NULL."""

    @F.arrow_udf("binary")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = coder(vocabulary)
        for batch in arrays:
            yield pa.array(
                [tokens.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in batch],
                pa.binary(),
            )

    return decode(ids)


def with_token_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` of the text; a column of this name is replaced."""
    ship_package(docs.sparkSession)
    return docs.withColumn("token_ids", encode_bytes(F.col("text"), load_ranks(vocabulary)))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the bytes that they decode to."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = with_token_ids(docs)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_bytes(F.col("token_ids"), load_ranks()), 256).alias("decoded_sha256"),
    )
