"""Fingerprints add up over paragraphs, and estimate how much two texts share."""

from __future__ import annotations

import random

from freightlens.llm.fingerprints import fingerprint, likeness, with_paragraphs, without_paragraphs


def made_up(seed, lines):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 60))) for _ in range(lines)]


def test_order_insertion_and_deletion(spark):
    lines = made_up(1, 12)
    row = [("\n".join(lines), "\n".join(reversed(lines)), "\n".join(lines[:5]), "\n\n".join(lines[5:]), lines[0])]
    a = spark.createDataFrame(row, "whole string, turned string, head string, tail string, line string")
    r = a.select(*[fingerprint(c).alias(c) for c in a.columns]).select(
        "*", with_paragraphs("head", "tail").alias("sum"), without_paragraphs("whole", "tail").alias("rest")).first()
    assert r.whole == r.turned == r["sum"] != r.line
    assert r.rest == r.head


def sequences(text):
    return {tuple(w[i:i + 5]) for w in (line.split() for line in text.split("\n")) if w
            for i in range(max(1, len(w) - 4))}


def test_likeness_estimates_the_shared_share(spark):
    rng, rows = random.Random(2), []
    for i in range(120):
        lines = made_up(i, 20)
        kept = rng.randrange(21)
        rows.append(("\n".join(lines), "\n".join(lines[:kept] + made_up(1000 + i, 20 - kept))))
    rows += [("", ""), (None, ""), ("", "a b"), ("x " * 20000, "x " * 20000), ("a", "b")]
    got = (spark.createDataFrame(rows, "a string, b string")
           .select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect())
    errors = []
    for r in got[:120]:
        a, b = sequences(r.a), sequences(r.b)
        errors.append(r.near - 2 * len(a & b) / (len(a) + len(b)))
    assert max(map(abs, errors)) < 0.25
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.07
    assert [r.near for r in got[120:124]] == [1, 1, 0, 1] and got[124].near < 0.4
