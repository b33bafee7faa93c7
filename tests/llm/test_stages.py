"""The stages from raw documents to packed sequences, over odd rows and columns of clashing names."""

from __future__ import annotations

import random

import corpus_pipeline as stages

CLASHING = ["kept", "statistics", "doc", "rest", "candidates", "spans", "n_bytes", "n_removed", "class_id"]


def test_stages(spark):
    rng = random.Random(4)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))

    shared, start, end = prose(20), prose(60), prose(60)
    first = f"{prose(80)} ann@example.org {prose(60)} X{shared}X"  # made-up address
    texts = {0: first, 1: first + " again", 2: "too short", 3: None, 4: f"{start} Y{shared}Y {end}", 5: ""}
    rows = [(i, t, "en", None, len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in [*texts.items(), (0, first)]]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *CLASHING]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, "
                                 + ", ".join(f"{c} string" for c in CLASHING))

    def after(stage, docs):
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
        found = docs.orderBy("doc_id").collect()
        for r in found:
            assert [r[c] for c in CLASHING] == [f"{c} {r.doc_id}" for c in CLASHING]
            assert r.n_chars == len(r.text)
        return docs, [(r.doc_id, r.text) for r in found]

    docs, found = after(stages.keep_good_texts, docs)
    assert found == [(i, texts[i]) for i in (0, 0, 1, 4)]
    docs, found = after(stages.keep_one_of_near_duplicates, docs)
    assert found == [(i, texts[i]) for i in (0, 0, 4)]
    docs, found = after(stages.cut_repeated_passages, docs)
    assert found == [(0, first), (0, first), (4, f"{start} YY {end}")]
    docs, found = after(stages.mask_personal_data, docs)
    masked = first.replace("ann@example.org", "<EMAIL>")
    assert found == [(0, masked), (0, masked), (4, f"{start} YY {end}")]
    packed = stages.pack_into_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {0, 4}
