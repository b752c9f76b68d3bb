"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import collocations
from tidemark.llm.collocations import Summary


def plain(rows, least, top):
    """Collocations of (lang, text) rows, counted one by one."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    kept = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    result = {}
    for (lang, phrase), a in kept.items():
        inside = [
            n
            for (other, longer), n in kept.items()
            if other == lang and len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
        ]
        if any(100 * n >= 80 * a for n in inside):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        result.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in result.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    common = ["the", "The", "of", "été", "New", "York", "日本", "a-b", "\x1c"]
    texts = []
    for _ in range(1500):
        words = [draw.choice(common) if draw.random() < 0.8 else str(draw.randrange(500)) for _ in range(draw.randrange(40))]
        texts.append("".join(word + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for word in words))
    langs = [draw.choice(["en", "en", "fr", None]) for _ in texts]
    return [*zip(langs, texts, strict=True), ("en", None), ("und", "in the und in the"), ("en", ""), ("xx", "..."), *[("en", "New York state")] * 40]


def test_equals_plain_counting(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    found = {tuple(row) for row in collocations.collocations(docs, top=20).collect()}
    assert found == plain(rows, 30, 20)
    assert len(found) > 40


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = "one two, three four five. " * 30 + "one two"
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    found = []
    for size in (10_000, 10):
        monkeypatch.setattr(collocations, "BLOCK", size)
        counts, cut = Counter(), 0
        for lang, words in collocations.blocks(iter([batch])):
            cut += 1
            for n, starts, _ in words.ngrams(lang):
                phrases, times = words.phrases(n, starts)
                counts.update(dict(zip(phrases.to_pylist(), times.to_pylist(), strict=True)))
        found.append((cut, counts))
    assert found[0][0] == 1 < found[1][0]
    assert found[0][1] == found[1][1]
    assert found[0][1]["one two"] == 31


def test_summaries_keep_all_frequent_keys():
    draw = np.random.default_rng(6)
    keys = np.minimum(draw.zipf(1.3, 50_000), 100_000).astype(np.uint32)
    least = 30
    summary = Summary(len(keys) // least + 1)
    for part in np.array_split(keys, 23):
        summary.merge(part, np.ones(len(part), np.int64))
        assert len(summary.keys) <= summary.capacity
    counts = Counter(keys.tolist())
    assert summary.error < least
    assert {key for key, n in counts.items() if n >= least} <= set(summary.reaching(least).tolist())


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
