"""Fingerprints of texts that add up: a homomorphic hash of the multiset of their paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors. So
the order of paragraphs doesn't matter, and a paragraph can be added to a fingerprint or taken from it without
the rest of the text.

A vector has two parts. Four numbers are a hash of the whole paragraph and add up modulo 2 ** 64; they tell different
texts apart. The other ``LANES`` add up modulo 2 ** 16. There every sequence of five words adds
1 or -1 to each lane, by a bit of its hash. The squares of such sums estimate how many sequences a
text has, those of the difference of two texts how many only one of them has.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.hashing import mixed
from freightlens.llm.words import WordTable
from freightlens.session import ship_package

WORDS = 5
LANES = 256
SUMS = 4
#: Rows of bits that are added up in a byte, and word sequences that are hashed at a time.
_ROWS = 255
_BLOCK = 64 * _ROWS

_U = np.uint64
#: Odd factors that tell a sequence's places apart.
_PLACES = np.random.default_rng(5).integers(0, 2 ** 63, WORDS, _U) * _U(2) + _U(1)


@lru_cache(maxsize=1)
def _word_hashes() -> WordTable:
    from xxhash import xxh64_intdigest

    return WordTable(lambda words: map(xxh64_intdigest, words), limit=250_000)


def _sequences(paragraphs: list[list[str]]) -> np.ndarray:
    """Hashes of each paragraph's sequences of ``WORDS`` words; a shorter paragraph is a single one."""
    sizes = np.array([len(p) for p in paragraphs])
    ends = np.cumsum(sizes)
    words = np.array(_word_hashes()([w for p in paragraphs for w in p] + [""] * (WORDS - 1)), _U)
    total = words[:ends[-1]] * _PLACES[0]
    for i in range(1, WORDS):
        total += words[i:ends[-1] + i] * _PLACES[i]
    whole = np.ones(len(total), bool)
    for i in range(1, WORDS):  # the last words of a paragraph start no sequence
        whole[ends[sizes >= i] - i] = False
    short = [(words[end - size:end] * _PLACES[:size]).sum() + _U(size)
             for end, size in zip(ends[sizes < WORDS], sizes[sizes < WORDS], strict=True)]
    return np.append(total[whole], np.array(short, _U))


def vector(text: str | None) -> np.ndarray:
    """The sum of the vectors of the text's paragraphs: its lines that have a word. Zeros without any."""
    total = np.zeros(LANES + SUMS, _U)
    lines = [(line, words) for line in (text or "").split("\n") if (words := line.split())]
    if not lines:
        return total
    hashes = b"".join(blake2b(line.encode(), digest_size=8 * SUMS).digest() for line, _ in lines)
    total[LANES:] = np.frombuffer(hashes, "<u8").reshape(-1, SUMS).sum(axis=0)
    sequences = _sequences([words for _, words in lines])
    for i in range(0, len(sequences), _BLOCK):
        keys = sequences[i:i + _BLOCK, None] + np.arange(LANES // 64, dtype=_U) * _U(0x9E3779B97F4A7C15)
        # A byte for each bit, eight of which are added at a time; no byte overflows within _ROWS rows.
        bits = np.unpackbits(mixed(keys).view(np.uint8), axis=1).view(_U)
        ones = np.add.reduceat(bits, np.arange(0, len(bits), _ROWS), axis=0).view(np.uint8).sum(axis=0, dtype=_U)
        total[:LANES] += _U(2) * ones - _U(len(bits))
    return total


def _packed(vectors: np.ndarray) -> list[str]:
    from base64 import b64encode

    lanes, sums = vectors[:, :LANES].astype("<u2"), vectors[:, LANES:].astype("<u8")
    return [b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(lanes, sums, strict=True)]


def _unpacked(fingerprints: pd.Series) -> np.ndarray:
    from base64 import b64decode

    rows = np.frombuffer(b"".join(map(b64decode, fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    lanes, sums = np.ascontiguousarray(rows[:, :2 * LANES]), np.ascontiguousarray(rows[:, 2 * LANES:])
    return np.hstack([lanes.view("<u2").astype(_U), sums.view("<u8")])


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    def size(vectors: np.ndarray) -> np.ndarray:
        return np.square(vectors[:, :LANES].astype(np.uint16).view(np.int16).astype(float)).sum(axis=1)

    both = size(a) + size(b)
    alike = 1 - size(a - b) / np.where(both > 0, both, 1)
    return np.where((a == b).all(axis=1), 1.0, np.clip(np.where(both > 0, alike, 0), 0, 1))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of each whole text. Null counts as empty; blank lines don't count."""
    ship_package(SparkSession.active())

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(_packed(np.array([vector(t) for t in texts]).reshape(-1, LANES + SUMS)), dtype=object)

    return of(text)


def with_paragraphs(fingerprints: str | Column, added: str | Column) -> Column:
    """The fingerprint of a text after paragraphs with the fingerprint ``added`` have been put into it."""
    ship_package(SparkSession.active())

    @F.pandas_udf("string")
    def total(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_packed(_unpacked(a) + _unpacked(b)), dtype=object)

    return total(fingerprints, added)


def without_paragraphs(fingerprints: str | Column, removed: str | Column) -> Column:
    """The fingerprint of a text after paragraphs with the fingerprint ``removed`` have been taken out."""
    ship_package(SparkSession.active())

    @F.pandas_udf("string")
    def rest(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_packed(_unpacked(a) - _unpacked(b)), dtype=object)

    return rest(fingerprints, removed)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1; exactly 1 for equal fingerprints.

    Estimates the share of five-word sequences (with repeats) that both have, with a standard error of about
    0.06. Sequences that a text repeats more than 32,767 times make it too low.
    """
    ship_package(SparkSession.active())

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_likeness(_unpacked(a), _unpacked(b)))

    return of(a, b)
