"""Piece encoding: exact round trips, and segmentations against trying all of them."""

from __future__ import annotations

import functools

import pytest

from tidemark.llm import pieces
from tidemark.llm.pieces import PieceCoder, decode_pieces, load_model, with_piece_ids

TEXTS = [
    "Plain words, and  two spaces.",
    " leading and trailing ",
    "line\nbreaks\r\n\tand tabs\n\n",
    "äöü ñ çé 日本語 \U0001f600 ▁ is kept",
    "x" * 500,
    "a" + "\x00" + "b",
    "   ",
    "",
    None,
]


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(load_model())


def test_round_trip_of_every_text(documents):
    encoded = with_piece_ids(documents(TEXTS, piece_ids=1, n_pieces="x"))
    decoded = encoded.select("doc_id", "n_pieces", decode_pieces(encoded.piece_ids, load_model()).alias("decoded"))
    rows = {r.doc_id: r for r in decoded.collect()}
    assert [rows[i].decoded for i in range(len(TEXTS))] == TEXTS
    assert [rows[i].n_pieces for i in (7, 8)] == [0, 0]


def test_segmentation_has_the_best_total_score(coder):
    scores = {text: score for text, (_, score, _) in coder.automaton.items()}

    @functools.cache
    def best(word):
        if not word:
            return 0.0
        found = [scores[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores]
        if word[0] not in coder.characters:
            found.append(pieces.BYTE_SCORE * len(word[0].encode()) + best(word[1:]))
        return max(found)

    by_id = {piece: score for _, score, piece in coder.automaton.values()}
    for word in [" the", " internationalization", "ing.", " \U0001f600the\U0001f600", "unbelievable!!", " ñandú", "   spaced"]:
        total = sum(by_id.get(i, pieces.BYTE_SCORE) for i in coder.segment(word))
        assert total == pytest.approx(best(word))
