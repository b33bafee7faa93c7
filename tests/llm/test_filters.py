"""Filters, personal data, licences and search against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.llm.license_rules import with_licenses
from freightlens.llm.personal_data import (
    KINDS, candidate_spans, estimate_likelihoods, masked, span_list, with_personal_data)
from freightlens.llm.quality import text_statistics, with_verdicts
from freightlens.llm.top_k import to_integers, top_k
from freightlens.llm.url_filter import classify_urls, parse_rules


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("freightlens.llm.top_k.SHARD_ROWS", 90)
    monkeypatch.setattr("freightlens.llm.top_k.BLOCK_QUERIES", 7)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 20)).round(1)  # coarse, so that scores tie
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 20), (903, [math.inf]), (None, [1.0] * 20)]
    df = spark.createDataFrame(rows + odd, "vec_id long, e array<double>").select(
        "vec_id", to_integers("e").alias("vector"))
    found = top_k(df, df.where("vec_id % 10 = 0"), k=5).collect()
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    few = df.where("vec_id < 3")
    assert top_k(few, few, k=5).count() == 6 and top_k(few.where("false"), few).count() == 0


def test_top_k_of_large_components(spark):
    e = [[6e9, -2.0], [1e9, 1.0], [-6e9, 3.0], [0.5, 1e6], [3e9, 2.5], [2.0 ** 60, 0.0]]
    df = spark.createDataFrame([*enumerate(e)], "vec_id long, e array<double>").select(
        "vec_id", to_integers("e").alias("vector"))
    whole = [[math.floor(256 * x) for x in v] for v in e[:5]]
    some = df.where("vec_id < 4")
    got = top_k(some, df.where("vec_id = 3"), k=2).collect()
    scores = {i: sum(a * b for a, b in zip(whole[3], whole[i], strict=True)) for i in range(3)}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:2]
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(i, scores[i]) for i in best]
    with pytest.raises(Exception, match="doesn't fit a long"):
        top_k(some, df.where("vec_id = 0"), k=1).collect()
    with pytest.raises(Exception, match="doesn't fit a long"):
        df.where("vec_id = 5").collect()


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029", "\n"])
def test_words_before_unusual_line_ends(spark, end):
    text = f" \n a b {end}"
    row = spark.createDataFrame([(text,)], "text string").select(text_statistics(F.col("text")).alias("s")).first().s
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))


def test_urls(spark):
    rules = parse_rules("allow org/\nblock example.org/es/\nblock example.org/en/1\nallow com/fr/\nblock com/de/")
    # Made-up addresses: those of "com" with /de/ are blocked, so digits and length don't matter.
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en/12", "ftp://example.org/en/2", "http://x.org",
            None, "no address", "http://myexample.org/es/", "http://ÄB.com/de/#x", "://"]
    random.seed(1)
    urls += [f"http://h{random.randrange(50)}.com/{random.choice(['de', 'fr'])}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id long, url string, Host string")
    rows = {r.page_id: r for r in classify_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    assert [rows[i].rule for i in range(9)] == [
        "example.org/es/", "example.org/en/1", "org/", None, None, None, "org/", "com/de/", None]
    assert (rows[0].host, rows[0].path) == ("a.example.org", "/es/1")
    assert (rows[7].host, rows[7].path) == ("Äb.com", "/de/") and rows[5].host == rows[5].path == ""
    assert all(r.verdict == ("block" if "/de/" in r.url else "allow") for i, r in rows.items() if i >= 9)
    assert {r.verdict for r in classify_urls(pages.limit(0), rules).collect()} == set()


def test_url_trees_on_held_out_addresses(spark):
    # Made-up: blocked sites have long names with digits. Those of "net" are held out.
    random.seed(2)
    rows = []
    for i in range(1200):
        bad = i % 3 == 0
        name = "".join(random.choices("0123456789xz" if bad else "aeioulnrst", k=25 if bad else 8))
        rows.append((i, f"http://{name}.{'net' if i % 4 == 0 else 'bad' if bad else 'good'}/p/{i}", bad))
    judged = classify_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"),
                           parse_rules("block bad/\nallow good/"))
    held = judged.where("rule is null").collect()
    assert len(held) == 300
    assert sum((r.verdict == "block") == r.bad for r in held) >= 0.95 * len(held)


def test_quality(spark):
    rng = random.Random(4)
    def words(n):
        return " ".join("".join(rng.choices("aeiolnrst", k=rng.randint(2, 8))) for _ in range(n))
    texts = [None, "", " \t\n", "a b c a b c\n\na b c\na b c", "x " * 100]
    texts += [words(rng.randint(60, 300)) for _ in range(150)]
    texts += [words(100).replace(" ", "### ") for _ in range(10)]  # junk that must stand out
    again = words(20)
    texts += [f"{words(20)} {again} {words(20)} {again}", words(60) + "\nend" * 10]  # few other texts repeat anything
    rows = [(i, t, "en", None if i % 2 else "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = with_verdicts(docs.withColumn("statistics", text_statistics(F.col("text")))).collect()
    assert len(judged) == len(texts)
    for r in judged:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert tuple(r.statistics) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in r.text or ""),
                                       len(lines) - len(set(lines)), len(repeated), len(lines))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert r.kept == (5 <= r.doc_id < 155)


def test_rare_suffixes_count_beyond_the_training_sample(spark):
    # Made-up: every other suffix is blocked, and nothing else tells the addresses apart.
    suffixes = [a + b for a in "bcdfghjk" for b in "aeiouyzw"]
    rules = "\n".join(f"{'block' if i % 2 else 'allow'} {s}/r/" for i, s in enumerate(suffixes))
    rows = [(f"http://site.{s}/{path}/", i % 2) for i, s in enumerate(suffixes) for path in "r" * 20 + "q"]
    judged = classify_urls(spark.createDataFrame(rows, "url string, bad int").withColumn(
        "page_id", F.monotonically_increasing_id()), parse_rules(rules), training_rows=64)
    held = judged.where("rule is null").collect()
    assert len(held) == 64 and all((r.verdict == "block") == r.bad for r in held)


@pytest.mark.parametrize("sent_groups", [100_000, 0])
def test_quality_of_small_groups_in_a_large_input(spark, monkeypatch, sent_groups):
    monkeypatch.setattr("freightlens.llm.quality.SENT_GROUPS", sent_groups)
    # Made-up counts: language, source, texts, characters a word. Words of "long" and "ja" are
    # ordinary for their kind only; those of the last source are unlike the rest of its language.
    kinds = [("en", "large", 600_000, 5), ("en", "a", 55, 5), ("en", "b", 55, 5), ("en", "long", 55, 12),
             ("ja", "a", 20, 30), ("fi", "a", 40, 7), ("en", "junk", 5, 40)]
    docs = spark.createDataFrame(kinds, "lang string, source string, n int, chars int").select(
        "lang", "source", F.explode(F.sequence(F.lit(1), "n")).alias("i"), "chars").select(
        "lang", "source", F.struct(F.lit(100).alias("n_words"), (100 * F.col("chars") + F.col("i") % 20).alias(
            "word_chars"), F.lit(0).alias("n_symbols"), F.lit(0).alias("n_repeat_words"),
            F.lit(0).alias("n_dup_lines"), F.lit(1).alias("n_lines")).alias("statistics"))
    found = with_verdicts(docs).groupBy("lang", "source").agg(F.count("*"), F.count_if("kept")).collect()
    assert sorted(map(tuple, found)) == sorted((k, s, n, 0 if s == "junk" else n) for k, s, n, _ in kinds)


def test_personal_data(spark):
    # Made-up addresses, numbers and keys.
    texts = ["a@b.com_x@y.org", "a@b a@b.c@d.e.f", "1.2.3.4.5 999.1.1.1 001.002.003.0004", None, "",
             "4111 1111 1111 1111 12 3", "+1 (301) 555-0346 x +49-30-1234567. +", "é😀 x@y.zz 4111-1111-1111-1111",
             "a" * 50_000, "1 " * 2000, "x@y.z " * 700, "a.b@" + "c." * 9000 + "d", "1.1.1.1.1.1.1.1"]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()] if kind > 1 else []
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return [True, kind == 1 and all(int(x) <= 255 for x in match.split(".")),
                12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15][kind]

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = with_personal_data(docs.withColumn("candidates", candidate_spans(F.col("text")))).select(
        "*", span_list(F.filter("spans", lambda s: s["strict"])).alias("strict"), masked("text", "spans").alias("m"))
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        spans = [] if i == 8 else sorted(
            (m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if valid(k, m[0]))
        assert rows[i].strict == ",".join(f"{KINDS[k].name}:{a}:{b}" for a, k, b in spans)
    assert rows[7].m == "é😀 <EMAIL> <CARD>" and rows[3].m is None
    assert found.where("false").count() == 0


def test_reliabilities_are_recovered():
    rng = random.Random(6)
    votes = Counter()
    for _ in range(4000):  # two good labelers and one that guesses
        truth = rng.random() < 0.4
        votes[tuple((1 if truth else -1) * (1 if rng.random() < p else -1) for p in (0.95, 0.9, 0.5))] += 1
    likely, rates = estimate_likelihoods(list(votes.items()))
    by_votes = dict(zip(votes, likely, strict=True))
    assert by_votes[1, 1, -1] > 0.9 and by_votes[-1, -1, 1] < 0.1
    assert rates[0][1, 1] > rates[2][1, 1]


def test_licenses(spark):
    # Made-up notices around known sentences.
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
           "that the following conditions are met:\n1. Keep this.\n")
    names = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission.")
    texts = [None, "", "The MIT license is short.", "x\nReleased under the MIT License.\ny", bsd, bsd + names,
             "Text. LICENSED under CC BY-NC 4.0. All rights reserved!", "Text | x\nMIT License\n\nmore"]
    rows = with_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [
        [], [], [], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["CC-BY-NC-4.0", "all-rights-reserved"], ["MIT"]]
    assert [r.license_use for r in rows][3:7] == ["permissive", "permissive", "permissive", "restricted"]


def test_licenses_of_source_headers(spark):
    # Made-up headers with the usual wording of the licences.
    mit = ["Copyright (c) 2020 Jane Doe", "", "Permission is hereby granted, free of charge, to any person obtaining a copy",
           "of this software and associated documentation files (the \"Software\"), to deal", "in the Software without "
           "restriction, including without limitation the rights", "to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell", "copies of the Software, and to permit persons to whom the Software is",
           "furnished to do so, subject to the following conditions:", "", "The above copyright notice and this permission "
           "notice shall be included in all", "copies or substantial portions of the Software."]
    bsd = ["Copyright 2020 Jane Doe", "Redistribution and use in source and binary forms, with or without",
           "modification, are permitted provided that the following conditions are met:", "", "3. Neither the name of Doe Inc. "
           "nor the names of its", "contributors may be used to endorse or promote products derived from this",
           "software without specific prior written permission."]
    gnu = ["This program is free software; you can redistribute it and/or modify", "it under the terms of the GNU {}General "
           "Public License as published by", "the Free Software Foundation; either version {} of the License, or",
           "(at your option) any later version."]

    def header(lines, mark, *values):
        return "\n".join(f"{mark} {x}".rstrip() for x in lines).format(*values)

    cases = [
        ("/*\n" + header(mit, " *") + "\n */\nint x;", ["MIT"]), (header(mit, "#"), ["MIT"]),
        ("/*\n" + header(bsd, " *") + "\n */", ["BSD-3-Clause"]), (header(bsd[:3], "//"), ["BSD-2-Clause"]),
        (header(gnu, " *", "", 2), ["GPL-2.0"]), (header(gnu, "#", "", 3), ["GPL-3.0"]),
        (header(gnu, "#", "Lesser ", "2.1"), ["LGPL-2.1"]), (header(gnu, "REM", "Affero ", 3), ["AGPL-3.0"]),
        (" ".join(mit[-2:]), ["MIT"]), ("This software is released under the MIT License", ["MIT"]),
        ("// SPDX-License-Identifier: MIT\n// Copyright Jane Doe", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)\nx = 1", ["BSD-3-Clause", "GPL-2.0"]),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]), ("SPDX-License-Identifier: ISC", ["ISC"]),
        ("Dual licensed under the MIT license and the Apache License 2.0.", ["MIT", "Apache-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
         "hereby granted, provided that", ["ISC"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Released under CC0 1.0.", ["CC0-1.0"]), ("It is not released under the MIT License.", []),
        ("We went under the bridge, and the MIT license is short.", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in with_licenses(docs).collect()}
    assert {t: (found[i], w) for i, (t, w) in enumerate(cases) if found[i] != w} == {}
