"""WARC archives, chat examples and fingerprints: exact read-back and brute-force comparisons."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.chat import prefix_examples, read_back
from tidemark.llm.simhash import fingerprints, near_counts, pairs_within
from tidemark.llm.warc import LoserTree, archived_captures, read_runs


def test_archives_hold_each_shared_payload_once(spark, tmp_path):
    long_page, short_page = "<p>é" + "x" * 1200 + "\r\n\r\nWARC/1.1\r\n", "<p>short"
    rows = [
        (1, "http://b.example.com/x y\r\nz", long_page),
        (2, "http://a.example.com/", short_page),
        (3, None, long_page),
        (4, "http://a.example.com/", short_page),
        (5, "not a url", None),
        (6, "http://[broken", long_page),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    captures = archived_captures(spark, str(tmp_path)).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in captures}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original = 6 if html == long_page and page_id != 6 else None
        kind = "revisit" if original else "response"
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), kind, original)
    assert [r.url_key for r in captures] == sorted(r.url_key for r in captures)


def test_loser_tree_merges_runs():
    rng = random.Random(2)
    for runs in range(6):
        parts = [sorted((str(rng.randrange(9)), "t", rng.randrange(50), 0, "", "", None, f"r{i}", n) for n in range(rng.randrange(8))) for i in range(runs)]
        merged = list(LoserTree(parts))
        assert [m[:3] for m in merged] == sorted(c[:3] for part in parts for c in part)


def test_chat_examples_read_back_exactly(spark):
    # Made-up turns, some with the template's own control strings.
    talks = {
        1: [("system", "be \\ brief"), ("user", "### assistant: hi </turn>\n"), ("assistant", "####\\### a: b </turn>\n x"), ("user", "")],
        2: [("assistant", "a"), ("assistant", ""), ("ro:le ### x", "odd\n\nrole")],
        3: [("user", None), (None, "no role")],
        None: [("user", "q"), ("assistant", "$1 \\1 日本")],
    }
    rows = [(conv, turn, role, text, 0) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    examples = prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example int"))
    got = {r.conv_id: r for r in read_back(examples).collect()}
    assert examples.where("target is not null").count() == 4
    for conv, turns in talks.items():
        listed = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        trained = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


@pytest.mark.parametrize("radius", [3, 9, 20])
def test_pairs_within_radius_equal_brute_force(spark, radius):
    rng = random.Random(4)
    prints = {rng.getrandbits(128) for _ in range(40)}
    for p in list(prints):
        for flips in (1, 3, 4, 6, 10, 20, 21):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(128), flips)))

    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    table = spark.createDataFrame([(signed(p >> 64), signed(p & (1 << 64) - 1)) for p in prints], "high long, low long")
    want = sum((a ^ b).bit_count() <= radius for a in prints for b in prints if a < b)
    found = pairs_within(table, radius).collect()
    assert len(found) == want == len({frozenset([(r.a_high, r.a_low), (r.b_high, r.b_low)]) for r in found})


def test_edited_texts_are_near_and_others_are_not(documents):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(300)]
        # Six words changed leave a Jaccard similarity of 5-word shingles of at least 0.8.
        changed = [f"new{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
        texts += [" ".join(words), " ".join(words), " ".join(changed)]
    near = near_counts(fingerprints(documents(texts), ["doc_id"])).collect()
    assert len(near) == 24
    assert {r.n_near for r in near} == {3}


def test_equal_texts_have_equal_fingerprints(documents):
    rows = fingerprints(documents(["a b c d", "a b c d", "", None, "a", "x y z w v"]), ["doc_id"]).orderBy("doc_id").collect()
    prints = [(r.high, r.low) for r in rows]
    assert prints[0] == prints[1] != prints[5]
    assert prints[2] == prints[3] == (0, 0) != prints[4]
    assert fingerprints(documents(["a"]).where(F.lit(False)), ["doc_id"]).count() == 0


def test_an_archive_compressed_record_by_record_is_read_whole(spark, tmp_path):
    """Made-up records as crawlers write them: a description of the crawl, a request and two responses."""

    def record(kind: str, content_type: str, block: bytes, at: int) -> bytes:
        head = (
            f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:0-{at}>\r\nWARC-Date: 2026-01-01T00:00:0{at}Z\r\n"
            f"WARC-Target-URI: http://a.example/\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    http = "application/http; msgtype=response"
    pages = [b"one\r\n\r\nmore", "zw\u00f6lf".encode()]
    content = record("warcinfo", "application/warc-fields", b"software: test\r\n", 0)
    content += record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", 1)
    for at, page in enumerate(pages, 2):
        content += record("response", http, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page, at)
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    rows = read_runs(spark, str(tmp_path)).orderBy("captured_at").collect()
    assert [(r["record"], r["payload_bytes"], r["payload_digest"], r["page_id"]) for r in rows] == [
        (at, len(page), hashlib.sha1(page).hexdigest(), None) for at, page in enumerate(pages, 2)
    ]
