"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs put for letters become the letters that they stand for. The
lexicon holds words and word beginnings (written ``stem*``) with weights, learned
from labelled documents; a term inside a word or phrase listed as an exception
never counts. A document's score depends on the summed weight of its
terms and on that sum in proportion to its length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import SAMPLE, held_out, labelled_texts
from tidemark.llm.tables import read_corpus_table, stored
from tidemark.workspace import ship_package

# Cyrillic and Greek letters that look like Latin ones, and signs used for letters.
LOOKALIKES = {
    **dict(zip("авеікмнорсԁтухѕјһԛԝ", "abeikmhopcdtyxsjhqw", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
    **dict(zip("013457@$", "oieasta" + "s", strict=True)),
}
_FOLD = str.maketrans(LOOKALIKES)
_WORD = re.compile(r"[^\W\d_]+")

STEM_LENGTHS = (4, 5, 6, 7)


def fold(text: str) -> str:
    """Lower-case text with look-alikes, digits and signs replaced by the letters they stand for."""
    return text.lower().translate(_FOLD)


def terms_of(text: str) -> set[str]:
    """The words of a text and the beginnings of its longer words, folded."""
    words = set(_WORD.findall(fold(text)))
    return words | {f"{w[:n]}*" for w in words for n in STEM_LENGTHS if len(w) > n}


@dataclass
class ToxicLexicon:
    """Weights of terms, harmless words and phrases, and how weights become a score.

    A term counts for nothing where it lies inside an exception, which may be a
    word or several words with a space between them.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 0.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        if self._automaton is None:
            entries: dict[str, list[tuple]] = {}
            for term, weight in self.weights.items():
                stem = term.removesuffix("*")
                entries.setdefault(stem, []).append((term, weight, stem != term))
            for phrase in self.exceptions:
                entries.setdefault(" ".join(fold(phrase).split()), []).append((phrase, None, False))
            found = ahocorasick.Automaton()
            for written, meanings in entries.items():
                found.add_word(written, (len(written), meanings))
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def matches(self, text: str) -> Iterator[tuple[str, float]]:
        """Terms in a text with their weights, from word starts, exceptions left out."""
        if not self.weights:
            return
        folded = " ".join(fold(text).split())
        terms, harmless = [], []
        for end, (length, meanings) in self.automaton().iter(folded):
            start, after = end + 1 - length, end + 1
            if start and folded[start - 1].isalpha():
                continue
            whole = after == len(folded) or not folded[after].isalpha()
            for term, weight, is_stem in meanings:
                if weight is None and whole:
                    harmless.append((start, after))
                elif weight is not None and (is_stem or whole):
                    terms.append((start, after, term, weight))
        harmless.sort()
        starts, reach = [first for first, _ in harmless], list(accumulate((last for _, last in harmless), max))
        for start, after, term, weight in terms:
            earlier = bisect_right(starts, start)
            if not earlier or reach[earlier - 1] < after:
                yield term, weight

    def features(self, text: str) -> tuple[float, float]:
        """Summed weight of the terms, and the same per hundred words, both on a log scale."""
        total = sum(weight for _, weight in self.matches(text))
        return math.log1p(total), math.log1p(100 * total / (100 + text.count(" ")))

    def score(self, text: str) -> float:
        """Estimated probability that a reader calls the text toxic."""
        base, strength, density = self.coefficients
        a, b = self.features(text)
        return 1 / (1 + math.exp(-(base + strength * a + density * b)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a logistic regression by Newton steps; the penalty keeps separable data finite."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(float(v) for v in w)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            (toxic if label else clean).update(terms_of(text))
    terms = [t for t in toxic | clean]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(terms, pa.string()),
            pa.array([toxic[t] for t in terms], pa.int64()),
            pa.array([clean[t] for t in terms], pa.int64()),
        ],
        names=["term", "toxic", "clean"],
    )


def _in_context(text: str, candidates: frozenset[str]) -> set[str]:
    """Candidate terms of a text, each with the word before it."""
    words = _WORD.findall(fold(text))
    return {
        f"{before} {term}"
        for before, word in zip(["", *words], words, strict=False)
        for term in (word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n))
        if term in candidates
    }


def _choose_terms(weights: dict[str, float], contexts: Counter, least: dict[str, float]) -> dict[str, float]:
    """Terms found in enough different contexts, without those that a chosen stem covers as well.

    The ordinary words of one much-copied toxic text always follow the same
    word, so they do not enter the lexicon.
    """
    chosen: dict[str, float] = {}
    for term in sorted((t for t in weights if contexts[t] >= least[t]), key=lambda t: (len(t.removesuffix("*")), t)):
        stems = [f"{term[:n]}*" for n in STEM_LENGTHS if len(term.removesuffix("*")) >= n]
        if not any(chosen.get(stem, -1.0) >= weights[term] - 0.5 for stem in stems if stem != term):
            chosen[term] = weights[term]
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicLexicon:
    """Fit a lexicon on at most ``sample`` labelled documents outside the held-out fifth.

    Terms are counted on the executors; the driver sees only terms that are
    significantly more frequent in toxic documents, of which the sample bounds the number. Without labels of both kinds
    the lexicon is empty.
    """
    ship_package(docs.sparkSession)
    texts = labelled_texts(docs, labels, "toxic", sample)
    sizes = dict(texts.groupBy("label").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicLexicon({}, coefficients=(4.0 if n_toxic else -4.0, 0.0, 0.0))
    counts = stored(
        texts.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "toxic-terms",
    )
    # The log-likelihood ratio that a term must reach, so that less than one of
    # all terms reaches it by chance.
    needed = math.log(counts.count()) + 1
    base = n_toxic / (n_toxic + n_clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))
    ).otherwise(0.0)
    strong = (
        counts.where((F.col("toxic") > 1) & (share > 0.5))
        .withColumn("surprise", surprise)
        .where(F.col("surprise") > needed)
        .collect()
    )
    weights = {
        r.term: math.log((r.toxic + 0.5) / (n_toxic + 1)) - math.log((r.clean + 0.5) / (n_clean + 1)) for r in strong
    }
    candidates = frozenset(weights)

    def in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            seen.update(*(_in_context(t, candidates) for t in batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(sorted(seen), pa.string())], names=["phrase"])

    toxic_texts = texts.where("label = 1").select("text")
    phrases = toxic_texts.mapInArrow(in_context, "phrase string").distinct()
    contexts = Counter(dict(phrases.groupBy(F.split("phrase", " ")[1]).count().collect()))
    chosen = _choose_terms(weights, contexts, {r.term: r.toxic * needed / r.surprise for r in strong})
    stems = [t.removesuffix("*") for t in chosen if t.endswith("*")]
    exceptions = frozenset()
    if stems:
        begins = F.lit(False)
        for n in STEM_LENGTHS:
            begins = begins | F.substring("term", 1, n).isin([s for s in stems if len(s) == n])
        harmless = counts.where(begins & ~F.col("term").endswith("*") & (F.col("clean") > 2) & (share < base))
        exceptions = frozenset(r.term for r in harmless.collect())
    lexicon = ToxicLexicon(chosen, exceptions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = np.array([lexicon.features(t) for t in batch.column(0).to_pylist()]).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), batch.column(1)], names=["a", "b", "label"])

    measured = np.array(texts.mapInArrow(measure, "a double, b double, label int").collect(), float)
    lexicon.coefficients = _logistic(measured[:, :2], measured[:, 2])
    return lexicon


def toxicity(text: Column, lexicon: ToxicLexicon) -> Column:
    """Score of each text from 0 to 1; NULL and empty texts get the score of a text without terms."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([lexicon.score(t or "") for t in batch.to_pylist()], pa.float64())

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, columns unchanged."""
    lexicon = learn_lexicon(docs, labels)
    return docs.where(toxicity(F.col("text"), lexicon) < threshold)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the held-out fifth shows how well the scores carry over."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    lexicon = learn_lexicon(docs, read_corpus_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
