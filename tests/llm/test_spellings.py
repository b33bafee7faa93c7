"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random

import pytest

from freightlens.llm.spellings import one_edit_apart, search, spelling_variants, word_counts


def plain(a, b):
    """One inserted, deleted or replaced letter, tried at every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up(seed, n, letters="abeéÉ", longest=7):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, longest))) for _ in range(n)})


LONG = ["x" * 300, "x" * 301, "x" * 299 + "y", "y" + "x" * 300, "xy" * 40, "xy" * 39 + "yx", "xy" * 40 + "z"]


@pytest.mark.parametrize("seed", [1, 2])
def test_search_finds_all_pairs(seed):
    words, queries = [*made_up(seed, 600), *LONG], [*made_up(seed + 9, 300), *LONG]
    mine, theirs = search(words, queries)
    want = {(q, w) for q in queries for w in words if plain(q, w)}
    assert sorted(want) == sorted((queries[i], words[j]) for i, j in zip(mine, theirs, strict=True))
    assert all(one_edit_apart(q, w) == ((q, w) in want) for q in queries[:60] for w in words)


def test_variants_equal_comparing_all(spark):
    rng = random.Random(5)
    n = {w: 3 + int(rng.paretovariate(0.6)) for w in [*made_up(3, 3000, "abcdeé", 9), *LONG]}
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame([*n.items()], "word string, n long")).collect()}
    assert len(rows) == len(n)
    forms = {}
    for word in n:
        near = [w for w in n if abs(len(w) - len(word)) < 2 and plain(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if near and n[best] >= 2 * n[word] else None
        r = rows[word]
        assert (r.n, r.n_near, r.form, r.form_n) == (n[word], len(near), forms[word], n.get(forms[word]))
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        assert rows[word].root == root


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Été ÉTÉ x-Y × y",), (None,), ("",), ("été's yĀy",)], "text string")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {
        "Été": 1, "ÉtÉ": 1, "x": 1, "y": 4, "×": 1, "été": 1, "s": 1}
    assert spelling_variants(word_counts(docs).where("false")).count() == 0
