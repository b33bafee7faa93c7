"""The manifest against a plain recursive hash tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from freightlens.llm import manifest
from freightlens.llm.manifest import digest, folded, leaf_digest, with_proofs


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of some nodes, and for each its siblings from below."""
    ways, level, places = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for way, place in zip(ways, places, strict=True):
            run = range(place - place % 2, min(place - place % 2 + 2, len(level)))
            way += [level[i] for i in run if i != place]
        level = [hashed(*level[i:i + 2]) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], ways


def expected(rows):
    """By leaf: subroot, root and the siblings' joint hash."""
    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf_of(i, lang, text)))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[g])]) for g in langs]
    root, upper = climb([subroot for subroot, _ in trees])
    return {leaf: (subroot, root, hashed(*way, *above))
            for g, (subroot, ways), above in zip(langs, trees, upper, strict=True)
            for (*_, leaf), way in zip(sorted(groups[g]), ways, strict=True)}


# Made-up rows: languages of many sizes, null and empty ones, ids out of order, null texts.
ROWS = ([(i * 37 % 1000, "en", f"text {i}") for i in range(75)] + [(5000 + i, None, None) for i in range(4)]
        + [(6000, "", ""), (None, "fr", "é"), (6001, "fr", "x" * 3000), (6002, "zh", "中文"), (6003, "fr", "-")])


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "DIGIT_BITS", bits)
    docs = spark.createDataFrame([(*r, "kept") for r in ROWS], "id long, lang string, text string, root string")
    found = with_proofs(docs.withColumn("leaf", leaf_digest("id", "lang", "text")), "lang", "id")
    beside = F.transform(F.reverse("way"), lambda s: F.concat(s["before"], s["after"]))
    rows = found.select("*", digest(F.array_join(beside, "")).alias("proof"),
                        folded(F.col("leaf"), F.col("way")).alias("back"),
                        folded(digest("leaf"), F.col("way")).alias("forged")).collect()
    assert {r.leaf: (r.subroot, r.root, r.proof) for r in rows} == expected(ROWS)
    assert len(rows) == len(ROWS)
    assert all(r.back == r.root != r.forged for r in rows)


def test_one_row_repeated_rows_and_none(spark):
    one = spark.createDataFrame([(1, "en", "a")], "id long, lang string, leaf string")
    row = with_proofs(one, "lang", "id").first()
    assert (row.subroot, row.root, row.way) == ("a", "a", [])
    assert [r.root for r in with_proofs(one.union(one), "lang", "id").collect()] == [hashed("a", "a")] * 2
    assert with_proofs(one.where("false"), "lang", "id").count() == 0
