"""Texts that share most of their word sequences, found by bands of MinHash values.

A text is the set of its five-word shingles. Each tree labels a text with a sequence of minimum
hashes, of which a prefix of fixed length is used. The longer it is, the fewer pairs meet by
chance, but the more similar ones are missed. So it is the longest that finds pairs at the
threshold with the target recall. Texts with an equal prefix in any tree are brought together, and
the Jaccard similarity of their whole shingle sets decides.

Texts of equal sets are folded into one first, so large groups of copies cost no more than
one text; their number only adds to the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlens.llm.components import connected_components
from freightlens.llm.hashing import mixed
from freightlens.llm.words import WordTable
from freightlens.session import checkpoint_root, ship_package

WORDS = 5
SIMILARITY = 0.8
TREES = 24
LABEL = 12
RECALL = 0.99999
#: Texts that a task compares at a time. Larger groups are dealt into blocks that meet pairwise.
BLOCK_ROWS = 1500
#: Parts into which the texts of one prefix are dealt.
PARTS = 64
#: Shingles that are hashed, or compared, at a time.
BLOCK_COLUMNS = 4096

_U = np.uint64


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, label: int = LABEL,
                  recall: float = RECALL) -> int:
    """The longest prefix with which ``trees`` trees find pairs of ``similarity`` with ``recall``."""
    length = label
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


@lru_cache(maxsize=1)
def _word_hashes() -> WordTable:
    from xxhash import xxh64_intdigest

    return WordTable(lambda words: map(xxh64_intdigest, words), limit=400_000)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's sequences of ``words`` words, which white space divides.

    A shorter text is a single sequence; one without words has none.
    """
    parts = text.split() if text else []
    if not parts:
        return np.empty(0, _U)
    hashes = np.array(_word_hashes()(parts), _U)
    n = max(1, len(parts) - words + 1)
    total = np.zeros(n, _U)
    for i in range(min(words, len(parts))):
        total = mixed(total + hashes[i:i + n] + _U(i + 1))
    return np.unique(total)


@lru_cache(maxsize=4)
def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    a, b = random.integers(0, 2 ** 64, (2, n), _U, endpoint=False)
    return a | _U(1), b


def prefixes(shingle_hashes: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """For each tree a hash of the first ``length`` values of the set's label."""
    a, b = _multipliers(trees * length)
    lowest = np.full(trees * length, 2 ** 64 - 1, _U)
    step = max(1, BLOCK_COLUMNS // 4)
    for i in range(0, len(shingle_hashes), step):
        np.minimum(lowest, (shingle_hashes[i:i + step, None] * a + b).min(axis=0), out=lowest)
    keys = np.arange(trees, dtype=_U)
    for column in lowest.reshape(trees, length).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each pair of sets.

    Elements of one set alone can't be shared; the others become columns of a matrix,
    whose product with itself has the counts.
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    rows, column = rows[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), BLOCK_COLUMNS):
        i, j = np.searchsorted(column, (first, first + BLOCK_COLUMNS))
        block = np.zeros((len(sets), min(BLOCK_COLUMNS, int(common.sum()) - first)), np.float32)
        block[rows[i:j], column[i:j] - first] = 1
        counts += block @ block.T
    return counts


def similar_pairs(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """A matrix that tells which pairs of sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = _shared(sets).astype(np.float64)
    # no division: a pair exactly at the threshold must not depend on rounding
    similar = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-9
    np.fill_diagonal(similar, False)
    return similar


def _roots(ids: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """For each row the smallest id that similar pairs lead to."""
    roots = ids
    while True:
        lower = np.minimum(roots, np.where(similar, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            return roots
        roots = lower


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two texts are linked if the Jaccard similarity of their shingles is at least
    ``similarity``; ``n_links`` counts a row's links, copies included. ``class_id`` is the smallest
    id that links lead to, the row's own id without any. Texts without words have no links. Rows
    of equal id are taken as versions of one document and get one class; a row with a null id gets
    a null class and no links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    length = prefix_length(similarity)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sets, labels = [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingles(value.as_py())
                # a text without words is equal to none
                sets.append(xxh3_128_digest(found.tobytes() if len(found) else f"row {key}"))
                labels.append(prefixes(found, length) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), pa.array(labels, pa.list_(pa.int64()))],
                ["id", "content", "prefixes"])

    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = docs.where("id is not null").mapInArrow(
        sign, "id long, content binary, prefixes array<long>").checkpoint()
    folded = (signed.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                            F.first("prefixes").alias("prefixes")).checkpoint())

    groups = connected_components(_met(folded.select("first", F.explode("prefixes").alias("prefix"))))
    links = _verified(docs, folded, groups, similarity).checkpoint()

    classes = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    linked = links.groupBy("id").agg(F.sum("n").alias("n"))
    by_content = (folded.join(classes, folded["first"] == classes["id"], "left").drop("id")
                  .join(linked, F.col("first") == linked["id"], "left")
                  .select("content", F.coalesce("component", "first").alias("class_id"),
                          (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    named = signed.select("id", "content").join(by_content, "content").select("id", "class_id", "n_links")
    nameless = docs.where("id is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long"))
    return named.union(nameless).withColumnRenamed("id", "doc_id")


def _met(labelled: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect the texts ``first`` of each ``prefix``.

    A frequent prefix is dealt into ``PARTS`` parts. Each text is connected to the smallest one of its part, and
    these are connected to the smallest of all.
    """
    part = F.pmod(F.xxhash64("first"), F.lit(PARTS))
    dealt = labelled.withColumn("lowest", F.min("first").over(Window.partitionBy("prefix", part)))
    heads = (dealt.where("first = lowest")
             .withColumn("lowest", F.min("first").over(Window.partitionBy("prefix"))))
    return (dealt.union(heads).where("first <> lowest")
            .select(F.col("first").alias("a"), F.col("lowest").alias("b")))


def _verified(docs: DataFrame, folded: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``n`` links of text ``id`` within a block of its group, and ``to``, the
    smallest id that links within the block lead to."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (groups.join(sizes, "component")
               .join(folded.select(F.col("first").alias("id"), "copies"), "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .join(docs, "id")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        rows = rows.take(np.unique(rows["id"], return_index=True)[1])
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        similar = similar_pairs([shingles(t.as_py()) for t in rows["text"]], similarity)
        if low != high:  # pairs within a block are compared where it meets itself
            block = rows["block"].to_numpy()
            similar &= block[:, None] != block
        linked = similar.any(axis=1)
        return pa.table({"id": ids[linked], "to": _roots(ids, similar)[linked],
                         "n": (similar @ copies)[linked].astype(np.int64)})

    return (members.groupBy("component", F.least("block", "other").alias("low"),
                            F.greatest("block", "other").alias("high"))
            .applyInArrow(compare, "id long, to long, n long"))
