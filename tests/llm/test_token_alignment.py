"""Token alignment against a plain loop over the tokens of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.token_alignment import FIRST, SECOND, Aligner, align_texts, aligned_documents, joined, load_vocabularies, ranges

# Made up for the test: all kinds of white space, other scripts, and the text of control tokens.
CHARACTERS = "ab cd\n\t  \r\x1c\x85\xa0　 'st'll123½éÄ日本😀!?.,the ing\x0b_<>|▁"
TEXTS = ["<|endoftext|> a", "<s> </s> <0x41>", "\r\n {\r a", "", None, "x" * 300, "one two three " * 40, "same", "same"]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*load_vocabularies())


@pytest.fixture(scope="module")
def plain(aligner):
    """Groups and linked pairs of a text, found token by token."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FIRST))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], SECOND))

    def align(text):
        if not text:
            return 0, 0, "", []
        ids = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        written = [[known[i] for i in found] for known, found in zip(aligner.written, ids, strict=True)]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in written):
            return 0, 0, "", []
        ends = [{len(b"".join(tokens[: i + 1])): i for i in range(len(tokens))} for tokens in written]
        groups, links, before = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            after = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, x[a:b])) for x, a, b in zip(ids, before, after, strict=True)))
            links.append((ids[0][after[0] - 1], ids[1][after[1] - 1]))
            before = after
        return len(ids[0]), len(ids[1]), ";".join(groups), links

    return align


def random_texts(count):
    draw = random.Random(3)
    return ["".join(draw.choices(CHARACTERS, k=draw.randrange(60))) for _ in range(count)]


def test_documents_in_ranges_align_as_whole_texts(documents, plain):
    texts = TEXTS + random_texts(100)
    rows = {row.doc_id: row for row in align_texts(documents(texts, row="clash", links=1), size=7).collect()}
    for i, text in enumerate(texts):
        n_first, n_second, groups, links = plain(text)
        assert (rows[i].n_first, rows[i].n_second, rows[i].groups) == (n_first, n_second, groups)
        assert [(x >> 32, x & 0xFFFFFFFF) for x in rows[i].links] == links


def test_joining_is_associative(aligner):
    draw = random.Random(4)
    for text in random_texts(500):
        parts = list(aligner.fragments(list(ranges(f" {text}", draw.randrange(1, 9)))))
        middle = draw.randrange(len(parts))
        if middle and all(part.exact for part in parts):
            assert joined(reduce(joined, parts[:middle]), reduce(joined, parts[middle:])) == reduce(joined, parts)


def test_counts_are_those_of_the_whole_corpus(spark, documents, plain, tmp_path):
    texts = TEXTS + random_texts(60)
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in aligned_documents(spark, str(tmp_path)).collect()}
    expected = [plain(text) for text in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (_, second), count in counts.items():
        highest[second] = max(highest.get(second, 0), count)
    for i, (n_first, n_second, groups, links) in enumerate(expected):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_first, n_second, len(links), len(links))
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")


def test_empty_table(documents):
    assert align_texts(documents([])).collect() == []
