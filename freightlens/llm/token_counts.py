"""Token counts of whole texts, without encoding the texts.

Most words are a single token. Which ones is proved once, ahead of the
job: a vocabulary string counts as a whole token when the merge rules,
applied to it alone, end in one token. While counting, a text is cut into
words, each distinct word into pre-tokens; a pre-token that is a whole
token counts as one, and only the others go through the merges.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.words import WordTable, cut_words
from freightlens.session import ship_package


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that are one token when they stand alone as a pre-token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = [v.removesuffix(suffix) for v in tokenizer.get_vocab(with_added_tokens=False)
             if v.endswith(suffix) and v != suffix]
    return frozenset(w for w in words if len(tokenizer.model.tokenize(w)) == 1)


#: Below this character no text has combining marks, and lower case doesn't depend on context.
_LATIN_END = "\u0250"

#: Printable bytes stand for themselves in byte-level vocabularies, the others count from U+0100.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}


def _latin_cutter(definition: str) -> Callable[[str], list[str]] | None:
    """Pre-tokens of a word of Latin letters by the definition's own pattern.

    Gives what the library gives, several times faster. None if the definition
    has other steps than lower case and one pattern.
    """
    import regex

    steps = json.loads(definition)
    before = (steps["normalizer"] or {}).get("normalizers", [])
    cuts = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
    if ([x["type"] for x in before] != ["NFC", "Replace", "Lowercase"]
            or before[1]["pattern"] != {"Regex": r"\s+"} or before[1]["content"] != " "
            or [x["type"] for x in cuts] != ["Split", "ByteLevel"]
            or (cuts[0]["behavior"], cuts[0]["invert"]) != ("Removed", True)
            or cuts[1]["use_regex"] or cuts[1]["add_prefix_space"]):
        return None
    found = regex.compile(cuts[0]["pattern"]["Regex"]).findall

    def cut(word: str) -> list[str]:
        parts = found(word.strip(" \n").lower())
        if word.isascii():
            return parts
        return [p.encode().decode("latin-1").translate(_BYTE_LETTERS) for p in parts]

    return cut


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> WordTable:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    latin = _latin_cutter(definition)
    merged = WordTable(lambda parts: [len(tokenizer.model.tokenize(p)) for p in parts], 200_000)

    def count(word: str) -> int:
        if any(s in word for s in special):  # matched before pre-tokens are cut
            return len(tokenizer.encode(word, add_special_tokens=False).ids)
        if latin and max(word, default="") < _LATIN_END and word.strip("\n").isprintable():
            parts = latin(word)
        else:
            if tokenizer.normalizer:
                word = tokenizer.normalizer.normalize_str(word)
            parts = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        rest = [p for p in parts if p not in whole]
        return len(parts) - len(rest) + sum(merged(rest))

    return WordTable(lambda words: map(count, words))


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                      to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    ``tokenizer_file`` is a BPE definition of the ``tokenizers`` library
    whose special strings hold no white space. No begin, end or other special
    tokens are added; special strings inside a text count as the library
    counts them. A null or empty text has 0 tokens. Rows and other columns
    stay as they are; a column named ``to`` is replaced.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    whole = whole_tokens(definition)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = _counter(definition, whole)
        return pd.Series([sum(counts(cut_words(t))) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(to, count(F.col(text)))
