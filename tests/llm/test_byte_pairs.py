"""Byte-level encoding: the ids of the vocabulary's own library, and exact round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken

from tidemark.llm.byte_pairs import PATTERN, BytePairCoder, decode_bytes, load_ranks, with_token_ids

# Made up for the test: all kinds of white space, apostrophes, digits, and other scripts.
CHARACTERS = "ab cd\n\t  \r\x1c\x1f\x85\xa0　 'st'll123½éÄ日本😀!?.,the ing\x00\x0b_"


@pytest.fixture(scope="module")
def coder():
    return BytePairCoder(load_ranks())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def test_ids_are_those_of_the_library(coder, library):
    draw = random.Random(1)
    texts = ["".join(draw.choices(CHARACTERS, k=draw.randrange(30))) for _ in range(3000)]
    texts += ["".join(draw.choices("etaoinshr", k=draw.randrange(300))) for _ in range(300)]
    texts += ["a" * 3000, "aa" * 7, "<|endoftext|>", " " * 100]
    assert [ids.tolist() for ids in coder.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_every_row_decodes_to_its_bytes(documents):
    texts = ["Plain words,  two spaces. ", "日本語 😀\r\n\t", "a\x00b", "x" * 5000, " ", "", None, "twice", "twice"]
    encoded = with_token_ids(documents(texts, token_ids="clash"))
    decoded = encoded.select("doc_id", "token_ids", decode_bytes(encoded.token_ids, load_ranks()).alias("decoded"))
    rows = {row.doc_id: row for row in decoded.collect()}
    assert [rows[i].decoded for i in range(len(texts))] == [None if t is None else t.encode() for t in texts]
    assert rows[5].token_ids == []
    assert rows[7].token_ids == rows[8].token_ids


def test_empty_table(documents):
    assert with_token_ids(documents([])).collect() == []
