"""Token jobs against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import struct
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql import functions as F

from freightlens.llm.packing import Piece, pack_documents, pack_windows
from freightlens.llm.pieces import _encoded, _processor, decode_pieces, encode_and_decode, encode_pieces
from freightlens.llm.token_counts import with_token_counts
from freightlens.llm.words import WordTable, cut_words

# Made-up texts with odd white space, special strings, marks and letters.
TEXTS = [None, "", " ", "a  b", "a   b \n", "\n\n x\t\ty \n z  ", "<|endoftext|> x <|startoftext|>y",
         "▁a ▁ b▁ c ", "é é  ́x", "a\x1cb \x85 c\x00d", "ΑΣ ΑΣ. İ", "<s> a </s>",
         "it's 'S DON'T 12.5€", "Straße, Äpfel\nund Übung.", "x" * 5000, "word " * 5000, "a  b"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens string")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_join_to_the_text():
    assert all("".join(cut_words(t or "")) == (t or "") for t in TEXTS)


def test_word_table_stays_right_when_it_is_emptied():
    table = WordTable(lambda words: map(len, words), limit=3)
    for words in (["a", "bb"], ["ccc", "a", "a"], ["dddd", "bb", "a", "ccc", "eeeee"]):
        assert table(words) == [len(w) for w in words]


def test_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(file("word_bpe_49k.json"))
    rows = with_token_counts(docs, file("word_bpe_49k.json")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = file("piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_file=model)
    rows = (docs.withColumn("ids", encode_pieces("text", model))
            .withColumn("decoded", decode_pieces("ids", model))
            .withColumn("both", encode_and_decode("text", model)).collect())
    for r in rows:
        assert (r.both.ids, r.both.decoded) == (r.ids, r.decoded)
        ids = whole.encode(r.text or "", add_bos=True, add_eos=True)
        assert list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) == ids
        assert r.decoded == whole.decode(ids)


def test_every_token_is_packed_once(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(file("byte_bpe_50k.json"))
    rows = pack_documents(docs, file("byte_bpe_50k.tiktoken")).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = ids[at:at + r.length]
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == crc32(struct.pack(f"<{len(part)}I", *part))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(r.length for r in parts[:k]) for k in range(len(parts))]
        total = sum(r.length for r in parts)
        assert total <= 1024 and total & (total - 1) == 0


def test_gaps_take_whole_shorter_pieces_first():
    lengths = [700, 300, 200, 124, 24]
    windows = list(pack_windows([Piece(i, b"", 0, n) for i, n in enumerate(lengths)]))
    assert windows[0][0] == 1024
    assert [p.length for p in windows[0][1]] == [700, 300, 24]
    assert sum(c for c, _ in windows) == sum(lengths)


def test_empty_table(docs):
    none = docs.where("false")
    assert with_token_counts(none, file("word_bpe_49k.json")).count() == 0
    assert pack_documents(none, file("byte_bpe_50k.tiktoken")).count() == 0
    assert none.select(F.length(encode_pieces("text", file("piece_bpe_32k.model")))).count() == 0


def test_segmenting_keeps_nothing_of_earlier_texts():
    import tracemalloc

    with open(file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = pd.Series([" ".join(f"word{i}x{j}" for j in range(200)) for i in range(300)])  # made up, no word twice
    list(_encoded(_processor(model), texts[:1]))
    tracemalloc.start()
    try:
        assert sum(len(some) for some in _encoded(_processor(model), texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()
