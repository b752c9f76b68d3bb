"""Mixing: targets against a plain calculation, samples against their targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tidemark.llm.mixing import mix_documents, mixed_word_counts


def plain_targets(sizes, share=1.5, limit=2, weights=(3, 1, 2)):
    """Share out by weight; cap; share the excess again among the others."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, budget = {}, share * sum(sizes.values())
    while True:
        left = budget - sum(full.values())
        open_weight = sum(weight[s] for s in names if s not in full)
        level = left / open_weight if open_weight else 0
        over = [s for s in names if s not in full and level * weight[s] > limit * sizes[s]]
        if not over:
            return {s: full.get(s, level * weight[s]) for s in names}
        full |= {s: limit * sizes[s] for s in over}


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    sources = ["b"] * 300 + ["a"] * 60 + ["É"] * 40 + [None] * 50 + [""] * 30 + ["z"]
    rows = [(i, " ".join(["w"] * (i * 7 % 90)) if i % 50 else None, s) for i, s in enumerate(sources)]
    rows += [rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    df.write.parquet(f"{folder}/documents.parquet")
    return rows, [r.asDict() for r in mixed_word_counts(spark, folder).collect()], df


def test_targets_and_taken_words(mixed):
    rows, got, _ = mixed
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in got:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["source_size"] == sizes[r["source"]]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert len(got) == len(rows)
    assert targets == pytest.approx(plain_targets(sizes))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 90


def test_rows_are_repeated_as_planned_with_their_columns(mixed):
    _, got, docs = mixed
    out = mix_documents(docs.withColumnsRenamed({}).selectExpr("*", "1 as size", "2 as rank", "3 as copies"))
    assert out.columns == ["doc_id", "text", "source", "size", "rank", "copies"]
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    want = defaultdict(int)
    for r in got:
        want[r["doc_id"]] += r["n_copies"]
    assert counts == {k: v for k, v in want.items() if v}


def test_empty_table(mixed):
    assert mix_documents(mixed[2].limit(0)).count() == 0
