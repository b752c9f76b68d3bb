"""Encoding texts with a SentencePiece vocabulary, and decoding them.

An Aho-Corasick automaton holds all pieces. One pass over a word reports, at each
position, the pieces that end there, found over the automaton's output links; each
improves the best score of reaching that position, and following the best steps
back from the end gives the segmentation with the highest total score.

Unigram vocabularies bring a log probability for each piece. Vocabularies learned
by merging bring only the order of merges; by Zipf's law the piece at place r then
gets the score -log(r + 3). Characters without a piece are written as byte
pieces, so every text can be decoded exactly.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table
from tidemark.workspace import ship_package

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"

# Score of writing one byte as a piece of its own: below any ordinary piece.
BYTE_SCORE = -25.0
CACHED_WORDS = 250_000


def load_model(vocabulary: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class PieceCoder(dict):
    """Best segmentations for one vocabulary, remembered by word as packed 32-bit ids."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = len(processor)
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(processor.is_byte(i) for i in self.byte_ids):
            raise ValueError("the vocabulary has no byte pieces, so some texts could not be decoded")
        plain = [
            i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
        ]
        scores = {i: processor.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -math.log(place + 3) for place, i in enumerate(plain)}
        written = {i: processor.id_to_piece(i).replace(SPACE, " ").encode() for i in plain}
        written |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # The bytes of all pieces in a row, and where each piece lies in it.
        self.lengths = np.array([len(written.get(i, b"")) for i in range(size)])
        self.starts = self.lengths.cumsum() - self.lengths
        self.written = np.frombuffer(b"".join([written.get(i, b"") for i in range(size)]), np.uint8)
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            piece = processor.id_to_piece(i).replace(SPACE, " ")
            self.automaton.add_word(piece, (len(piece), scores[i], i))
        self.automaton.make_automaton()
        texts = [written[i].decode() for i in plain]
        self.characters = {t for t in texts if len(t) == 1}
        # Where no piece has a space after another character, no piece spans two
        # words; a line break is a word of its own if no piece contains it.
        self.words = re.compile(r" *[^ \n]+|\n| +" if not any("\n" in t for t in texts) else r" *[^ ]+| +")
        if any(" " in t.lstrip(" ") for t in texts):
            self.words = re.compile(r"[\s\S]+")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = np.array(self.segment(word), np.int32).tobytes()
        if len(word) < 40:
            self[word] = value
        return value

    def segment(self, word: str) -> list[int]:
        """Ids of the best segmentation of one word; of equal ones, that with the longest last piece."""
        n = len(word)
        # best[i] and back[i] belong to the position after character i; the last
        # entry, which is also best[-1], is the start of the word.
        best, back = [-math.inf] * n + [0.0], [None] * n
        if self.characters.issuperset(word):
            for end, (length, score, piece) in self.automaton.iter(word):
                total = best[end - length] + score
                if total > best[end]:
                    best[end], back[end] = total, (length, piece)
        else:
            self._relax_with_bytes(word, best, back)
        ids, at = [], n - 1
        while at >= 0:
            length, piece = back[at]
            ids += [piece] if piece is not None else [self.byte_ids[b] for b in reversed(word[at].encode())]
            at -= length
        return ids[::-1]

    def _relax_with_bytes(self, word: str, best: list, back: list) -> None:
        """The same pass for a word with characters that no piece has."""
        matches = iter([*self.automaton.iter(word), (len(word), None)])
        end, found = next(matches)
        for at, character in enumerate(word):
            if character not in self.characters:
                best[at], back[at] = best[at - 1] + BYTE_SCORE * len(character.encode()), (1, None)
            while end == at:
                length, score, piece = found
                total = best[end - length] + score
                if total > best[end]:
                    best[end], back[end] = total, (length, piece)
                end, found = next(matches)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; a space is put before it, as the pieces of words begin with one."""
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join([self[w] for w in self.words.findall(f" {text}")]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded to these ids; control pieces and unknown ids stand for nothing."""
        ids = ids[(ids >= 0) & (ids < len(self.lengths))]
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (lengths.cumsum() - lengths)
        written = self.written[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        return written.tobytes().decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """The coder of a model, built once per Python worker."""
    return PieceCoder(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of each text as an array; NULL stays NULL, an empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = coder(model)
        for batch in texts:
            encoded = [None if t is None else pieces.encode(t) for t in batch.to_pylist()]
            lengths = [0 if ids is None else len(ids) for ids in encoded]
            flat = np.concatenate([ids for ids in encoded if ids is not None] or [np.empty(0, np.int32)])
            yield pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *lengths]), pa.int32()),
                pa.array(flat, pa.int32()),
                mask=pa.array([ids is None for ids in encoded], pa.bool_()),
            )

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; NULL stays NULL."""

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = coder(model)
        for batch in arrays:
            decoded = [pieces.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in batch]
            yield pa.array(decoded, pa.string())

    return decode(ids)


def with_piece_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``n_pieces`` of the text; columns of these names are replaced."""
    ship_package(docs.sparkSession)
    encoded = docs.withColumn("piece_ids", encode_pieces(F.col("text"), load_model(vocabulary)))
    return encoded.withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text that they decode to."""
    encoded = with_piece_ids(read_corpus_table(spark, tables_dir, "documents"))
    decoded = decode_pieces(F.col("piece_ids"), load_model())
    return encoded.select("doc_id", "n_pieces", "piece_ids", F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256"))
