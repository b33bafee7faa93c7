"""Deduplication against brute force."""

from __future__ import annotations

import random
import tracemalloc
from hashlib import sha256

import numpy as np
from pyspark.sql.classic.dataframe import DataFrame

from freightlens.llm import repeated_passages
from freightlens.llm.components import connected_components
from freightlens.llm.near_duplicates import near_duplicates, prefix_length
from freightlens.llm.repeated_passages import without_repeated_passages
from freightlens.llm.suffix_array import permuted_prefixes, suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for k in (1, 2, 3, 255):
        for _ in range(100):
            text = bytes(rng.randint(0, k) for _ in range(rng.randint(0, 60))) * rng.randint(1, 3)
            order = suffix_array(np.frombuffer(text, np.uint8), len(text) + 1)
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_common_prefixes():
    text = b"banana bandana banana"
    body = np.frombuffer(text, np.uint8)
    order = suffix_array(body, 5)
    order = order[order <= len(text) - 5]
    shared = permuted_prefixes(body, order, 5)
    for a, b in zip(order, order[1:], strict=False):
        same = next((k for k in range(5) if text[a + k] != text[b + k]), 5)
        assert shared[b] == same


def test_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 700)
    rng = random.Random(2)
    base = "".join(rng.choice("abcé ") for _ in range(300))
    # Made-up texts that share passages just below, at and above the length.
    texts = ["q" + base[30:81] + "z" + base[100:160], None, "", base, base[20:90], base + base, "short",
             "a" * 49, "b" + "a" * 60, "a" * 900, base]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, chunk int, n_bytes string").repartition(3)
    first = {}
    bodies = [(t or "").encode() for t in texts]
    for i, b in enumerate(bodies):
        for j in range(len(b) - 49):
            first.setdefault(b[j:j + 50], i)
    rows = without_repeated_passages(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        b = bodies[r.doc_id]
        gone = bytearray(len(b))
        for j in range(len(b) - 49):
            if first[b[j:j + 50]] < r.doc_id:
                gone[j:j + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), sum(gone), spans)
        assert r.kept_sha256 == sha256(kept).hexdigest() and r.chunk == r.doc_id
        assert r.text == (None if texts[r.doc_id] is None else kept.decode(errors="ignore"))
    assert without_repeated_passages(docs.where("false")).count() == 0


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (8, 7), (7, 9), (6, 6), (None, 3)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 7}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    empty = DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda edges: rounds.append(1) or empty(edges))
    chain = spark.range(1, 1000).selectExpr("id a", "id + 1 b")
    assert connected_components(chain).groupBy("component").count().collect() == [(1, 1000)]
    assert len(rounds) <= 15


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one two", "one two", "one  two three", "w " * 3000, "w " * 30]
    for _ in range(12):  # made-up families of texts that differ in more and more words
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for _ in range(5):
            texts.append(" ".join(words))
            words = words.copy()
            words[rng.randrange(120)] = "new"
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    n = len(texts)
    linked = [[j for j in range(n) if j != i and sets[i] and sets[j]
               and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])] for i in range(n)]
    lowest = list(range(n))
    for _ in range(n):
        lowest = [min([lowest[i], *[lowest[j] for j in linked[i]]]) for i in range(n)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[-1])], "doc_id long, text string")
    rows = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert rows == {None: (None, 0)} | {i: (lowest[i], len(linked[i])) for i in range(n)}
    assert near_duplicates(docs.where("false")).count() == 0


def test_prefixes_are_as_long_as_recall_allows():
    length = prefix_length(0.8, 24, 12, 0.99999)
    assert 1 - (1 - 0.8 ** length) ** 24 >= 0.99999 > 1 - (1 - 0.8 ** (length + 1)) ** 24


def test_only_texts_that_share_a_passage_are_sorted(monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up bytes: three texts share 60 of them, the others nothing.
    texts = [rng.integers(97, 123, 80, np.uint8).tobytes() for _ in range(200)]
    texts[:3] = [t[:20] + texts[9][:60] for t in texts[:3]]
    texts[9] = texts[9][::-1]
    owners = np.arange(200)[::-1].copy()
    first: dict[bytes, int] = {}
    windows = [[t[i:i + 50] for i in range(len(t) - 49)] for t in texts]
    for owner, found in zip(owners.tolist(), windows, strict=True):
        for w in found:
            first[w] = min(owner, first.get(w, owner))
    sizes = []
    real = repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array",
                        lambda body, depth: sizes.append(len(body)) or real(body, depth))
    got = repeated_passages.first_owners(texts, owners)
    assert [x.tolist() for x in got] == [[first[w] for w in found] for found in windows]
    assert sizes == [240]


def test_memory_for_finding_runs_does_not_grow_to_many_times_the_text():
    body = np.random.default_rng(1).integers(97, 123, 3_000_000, np.uint8)
    tracemalloc.start()
    runs = repeated_passages.find_runs(body, np.full(1000, 3000), 8)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs.windows.sum() == 1000 * (3000 - 49) and most < 20 * len(body)
