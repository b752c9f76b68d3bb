"""Toxicity and quality scores: what is learned carries over to texts not learned from."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tidemark.llm.quality import fit_trees, learn_quality, quality
from tidemark.llm.toxicity import ToxicLexicon, fold, learn_lexicon, toxicity, without_toxic


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones have an invented insult, poor ones repeat one word."""
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(rng.randint(5, 60))]
        toxic, good = int(i % 6 == 0), int(i % 5 > 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["zorgle", "zorglish", "Blarg!"]))
        if not good:
            words = words + [words[0]] * 80
        texts.append((i, " ".join(words)))
        labels.append((i, good, toxic))
    labels += [(1, None, None), (None, 1, 1), (5000, 1, 1)]
    return (
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def accuracy(scored, labels, label, threshold):
    pairs = scored.join(labels.where(f"{label} is not null"), "doc_id").where("crc32(string(doc_id)) % 5 = 0").collect()
    return np.mean([(r.score >= threshold) == bool(r[label]) for r in pairs])


def test_held_out_accuracy(labelled):
    docs, labels = labelled
    lexicon = learn_lexicon(docs, labels)
    assert accuracy(docs.select("doc_id", toxicity(docs.text, lexicon).alias("score")), labels, "toxic", 0.5) > 0.97
    trees = learn_quality(docs, labels)
    assert accuracy(docs.select("doc_id", quality(docs.text, trees).alias("score")), labels, "quality", 0.3) > 0.97


def test_odd_texts_and_missing_labels(labelled, documents):
    docs, labels = labelled
    odd = documents([None, "", " ", "Z0RGLE " * 3, "z" * 100_000], score=1)
    lexicon = learn_lexicon(docs, labels)
    scores = {r.doc_id: r[1] for r in odd.select("doc_id", toxicity(odd.text, lexicon)).collect()}
    assert scores[0] == scores[1] < 0.5 < scores[3]
    assert without_toxic(odd, labels.limit(0)).count() == 5
    trees = learn_quality(docs.limit(0), labels)
    assert {r[0] for r in odd.select(quality(odd.text, trees)).collect()} == {0.5}


def test_matching_folds_lookalikes_and_respects_exceptions():
    lexicon = ToxicLexicon({"scrag": 3.0, "blat*": 2.0}, frozenset({"blather"}))
    assert fold("ЅсrаG 5cr4g") == "ѕcrag scrag".replace("ѕ", "s")
    found = [term for term, _ in lexicon.matches("5cr4g, scrags blather blatted unblatted SCRAG")]
    assert found == ["scrag", "blat*", "scrag"]


def test_trees_separate_a_corner():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.4)).astype(float)
    assert np.mean((fit_trees(x, y).score(x) > 0.5) == y) > 0.98


def test_phrases_exempt_the_terms_inside_them():
    weights = {"scrag": 3.0, "blat*": 2.0, "blat": 1.0, "mud scrag": 4.0}
    exceptions = {"blather", "scrag end", "end of blat"}
    lexicon = ToxicLexicon(weights, frozenset(exceptions))
    draw = random.Random(7)
    for _ in range(300):
        words = draw.choices(["scrag", "scrags", "blat", "blatted", "blather", "end", "of", "mud", "scrag,"], k=12)
        text = draw.choice([" ", "  ", "\n"]).join(words)
        padded = " ".join(text.split())
        harmless = [
            (m.start(), m.start() + len(phrase))
            for phrase in exceptions
            for m in re.finditer(rf"(?<![^\W\d_])(?={phrase}(?![^\W\d_]))", padded)
        ]
        plain = []
        for term in weights:
            stem, end = term.removesuffix("*"), "" if term.endswith("*") else r"(?![^\W\d_])"
            for m in re.finditer(rf"(?<![^\W\d_])(?={stem}{end})", padded):
                if not any(a <= m.start() and m.start() + len(stem) <= b for a, b in harmless):
                    plain.append(term)
        assert sorted(term for term, _ in lexicon.matches(text)) == sorted(plain), text
