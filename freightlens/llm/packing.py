"""Packing of documents into training sequences of several context sizes.

A document's tokens are cut into windows of the longest context; what is left
of it goes to the tier of the smallest context that holds it. Each tier is
packed from the longest down: a window starts with one of its own tier's
pieces, and its gap is filled with whole pieces of shorter tiers, as long as
they fit, and then with a part of one. So nearly every window is full and few
documents are cut. Windows of one context size are dealt into steps of equal
numbers of tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.words import WordTable, cut_words
from freightlens.session import ship_package

#: Context sizes, longest first: powers of two, so that none needs padding.
CONTEXTS = (1024, 512, 256, 128)
#: Tokens of one training step, all of windows of one size.
STEP_TOKENS = 65_536
#: Tokens whose windows a task packs at a time; bounds its memory.
BLOCK_TOKENS = 8_000_000

#: How the byte-level vocabulary's text is cut before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, context int, step_id long")


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document; ``ids``: all its ids, 4 bytes each."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(length=length),
                self._replace(start=self.start + length, length=self.length - length))


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> WordTable:
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})

    def encode(word: str) -> bytes:
        ids = (encoding.encode(word, allowed_special="all") if END_OF_TEXT in word
               else encoding.encode_ordinary(word))
        return array("I", ids).tobytes()

    return WordTable(lambda words: map(encode, words))


def pack_windows(pieces: Iterable[Piece],
                 contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[Piece]]]:
    """Windows as (context size, pieces); each token is in one window, and no window has a gap.

    Pieces longer than the longest context are cut. What can't fill a last
    window is cut into windows of smaller powers of two.
    """
    longest, tiers = contexts[0], {c: deque() for c in contexts}

    def queue(piece: Piece) -> None:
        if piece.length:
            tiers[min(c for c in contexts if c >= piece.length)].append(piece)

    for piece in pieces:
        while piece.length >= longest:
            window, piece = piece.cut(longest)
            yield longest, [window]
        queue(piece)
    for k, context in enumerate(contexts):
        own, shorter = tiers[context], [tiers[c] for c in contexts[k + 1:]]
        while own:
            window = [own.popleft()]
            gap = context - window[0].length
            while gap:
                if whole := next((t for t in shorter if t and t[0].length <= gap), None):
                    window.append(whole.popleft())
                    gap -= window[-1].length
                elif any_left := next((t for t in (*reversed(shorter), own) if t), None):
                    piece = any_left.popleft()
                    if piece.length > gap:
                        piece, rest = piece.cut(gap)
                        queue(rest)
                    window.append(piece)
                    gap -= piece.length
                else:
                    break
            if gap:
                yield from _last_windows(window, context - gap)
            else:
                yield context, window


def _last_windows(pieces: list[Piece], tokens: int) -> Iterator[tuple[int, list[Piece]]]:
    left = deque(pieces)
    while tokens:
        size = 1 << (tokens.bit_length() - 1)
        tokens -= size
        window, gap = [], size
        while gap:
            piece = left.popleft()
            if piece.length > gap:
                piece, rest = piece.cut(gap)
                left.appendleft(rest)
            window.append(piece)
            gap -= piece.length
        yield size, window


def pack_documents(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text",
                   end_id: int = 0) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    ``ranks_file`` holds a byte-level vocabulary as base64 tokens with ranks. A
    document's ids are those of its whole text and then ``end_id``; a null or
    empty text has only that. Columns: the document, ``start`` and ``length`` of
    the piece in its ids, a checksum of the piece's ids (as little-endian 32-bit
    integers), ``doc_tokens``, the sequence and the piece's ``offset`` in it, the
    sequence's ``context`` size and its ``step_id``.

    Each partition is packed on its own, without a shuffle, in blocks of
    ``BLOCK_TOKENS``. Ids of sequences and steps follow from the partition and
    the order in it, so a lost task makes the same ones again. Rows with equal
    or null ``doc_id`` are documents of their own. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    ranks = Path(ranks_file).read_bytes()
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks)
        sequence = TaskContext.get().partitionId() << 40
        steps: dict[int, int] = {}

        def blocks() -> Iterator[list[Piece]]:
            block, size = [], 0
            for batch in batches:
                for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    body = value.as_py()
                    ids = (b"".join(encode(cut_words(body))) if body else b"") + end
                    block.append(Piece(key, ids, 0, len(ids) // 4))
                    size += block[-1].length
                    if size >= BLOCK_TOKENS:
                        yield block
                        block, size = [], 0
            yield block

        for block in blocks():
            rows = []
            for context, window in pack_windows(block):
                # the sequence's number among those of its size, in steps of equal tokens
                number = steps[context] = steps.get(context, -1) + 1
                step = sequence >> 40 << 40 | context << 28 | number * context // STEP_TOKENS
                offset = 0
                for p in window:
                    ids = memoryview(p.ids)[4 * p.start:4 * (p.start + p.length)]
                    rows.append((p.doc_id, p.start, p.length, crc32(ids), len(p.ids) // 4,
                                 sequence, offset, context, step))
                    offset += p.length
                sequence += 1
            if rows:
                columns = [pa.array(c, "int32" if i == 7 else "int64")
                           for i, c in enumerate(zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(pack, SCHEMA)
