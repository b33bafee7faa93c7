"""SentencePiece ids of whole texts and the texts that ids decode to.

Texts go to the library whole, a few at a time: their ids are Python numbers there, which take
many times the memory of the text. Nothing is kept from one text to the next, so memory and time don't depend
on how many different words the texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from freightlens.session import ship_package

#: Texts that are segmented at a time.
TEXTS = 32


@lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _encoded(p, texts: pd.Series) -> Iterator[list[list[int]]]:
    """Ids of some texts at a time, with begin and end id; null counts as empty."""
    for first in range(0, len(texts), TEXTS):
        yield p.encode([t or "" for t in texts.iloc[first:first + TEXTS]], add_bos=True, add_eos=True, num_threads=1)


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_and_decode(text: str | Column, model_file: str) -> Column:
    """``ids`` of each whole text, as :func:`encode_pieces` returns them, and ``decoded``, their text.

    Both come from one pass over the text.
    """
    ship_package(SparkSession.active())
    model = Path(model_file).read_bytes()

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        p = _processor(model)
        rows = [(_as_bytes(ids), p.decode(ids)) for some in _encoded(p, texts) for ids in some]
        return pd.DataFrame(rows, columns=["ids", "decoded"], dtype=object)

    return both(text)


def encode_pieces(text: str | Column, model_file: str) -> Column:
    """Ids of each whole text with begin and end id, as little-endian 32-bit integers.

    Null counts as empty: only the begin and end ids.
    """
    ship_package(SparkSession.active())
    model = Path(model_file).read_bytes()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([_as_bytes(ids) for some in _encoded(_processor(model), texts) for ids in some], dtype=object)

    return encode(text)


def decode_pieces(ids: str | Column, model_file: str) -> Column:
    """The text of each row of ids, given as :func:`encode_pieces` returns them; null for null."""
    ship_package(SparkSession.active())
    model = Path(model_file).read_bytes()

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        p = _processor(model)
        return pd.Series([None if x is None else p.decode(np.frombuffer(x, "<u4").tolist())
                          for x in rows], dtype=object)

    return decode(ids)
