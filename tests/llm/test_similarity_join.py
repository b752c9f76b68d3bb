"""The similarity join against comparing every pair of documents."""

from __future__ import annotations

import random

import pytest

from tidemark.llm import similarity_join
from tidemark.llm.similarity_join import keep_one_of_each_group, similar_documents


def shingles(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def edited(words, changes, rng):
    """Copy with some words changed, dropped or added."""
    copy = list(words)
    for _ in range(changes):
        at = rng.randrange(len(copy))
        copy[at : at + 1] = rng.choice([[], [f"new{rng.random()}"], [copy[at], "more"]])
        copy = copy or ["left"]
    return copy


@pytest.fixture(scope="module")
def family_texts():
    rng = random.Random(3)
    texts = []
    for length in [1, 3, 5, 6, 8, 9, 10, 12, 14, 17, 20, 30, 60, 61, 120, 250, 700]:
        words = [f"w{rng.randrange(5000)}" for _ in range(length)]
        texts.append(" ".join(words))
        texts += [" ".join(edited(words, rng.randint(0, max(1, length // 40)), rng)) for _ in range(5)]
        texts.append(" ".join([*words, f"end{length}"]))
    passage = " ".join(f"shared{i}" for i in range(55))
    texts += [f"{passage} own{i} " + " ".join(f"t{rng.random()}" for _ in range(60)) for i in range(20)]
    texts += [None, "", " \t\n", "A b C d E f", "a B c D e F", "same " * 50, "same " * 70, "a b c", "É b c d e f", "é b c d e f"]
    rng.shuffle(texts)
    return texts


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_equals_brute_force(documents, family_texts):
    assert found(similar_documents(documents(family_texts, cell=1, entry="x"))) == brute_force(family_texts)


def test_large_cells_cut_into_blocks_lose_no_link(documents, family_texts, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 3)
    assert found(similar_documents(documents(family_texts))) == brute_force(family_texts)


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents([text, text, f"{text} more", "other text", None, ""])
    kept = keep_one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert kept.columns == docs.columns


def test_copy_without_id_hides_no_link(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (1, text), (2, f"{text} more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert found(similar_documents(docs)) == {None: (36, None), 1: (36, 1), 2: (37, 1)}


def test_empty_table(documents):
    assert similar_documents(documents(["a"]).limit(0)).count() == 0
