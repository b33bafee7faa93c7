"""Exact top-k search by inner product over integer vectors, with score bounds.

A query's terms are its non-zero components. The rows are dealt into shards;
a shard keeps, for each term, the postings (the rows' values, in row order) and
their largest and smallest value. These bound what the term can add to a score.
For a query the terms are ordered by that bound, and the last ones, which
together can't lift a row over the k-th best score, are non-essential. Only
essential postings are traversed; the others are probed for the rows that can
still compete, and fewer rows are left after each term. The shards' results are
merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlens.session import ship_package

#: Rows of a shard and queries of a block. They bound a task's memory.
SHARD_ROWS = 20_000
BLOCK_QUERIES = 5_000
#: Terms that are scored first to find rows whose full scores set the threshold.
OPENING_TERMS = 8
#: Scores that may be larger than this are added up in integers of any size.
LARGEST = 2.0 ** 62


def to_integers(vector: str | Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x).

    Null where the vector is null or holds a component that is null or not
    finite. A component that (scaled) doesn't fit a long raises an error.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    sound = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))

    def floor(x: Column) -> Column:
        too_large = F.raise_error(F.lit("a vector's component doesn't fit a long")).cast("long")
        return F.when(F.abs(x) < 2.0 ** 63, F.floor(x).cast("long")).otherwise(too_large)

    # floor() runs only on sound vectors: it fails on others in ANSI mode
    return F.when(sound, F.transform(F.when(sound, scaled), floor))


class Shard:
    """The postings of some rows. ``ids`` is sorted; ``vectors``: a row each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.high, self.low = self.postings.max(axis=1), self.postings.min(axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of at least the k best rows that aren't ``own``, ties to smaller ids."""
        largest = np.maximum(np.abs(self.high.astype(float)), np.abs(self.low.astype(float)))
        if self.postings.dtype != object and np.abs(query.astype(float)) @ largest >= LARGEST:
            exact = Shard(self.ids, self.postings.T.astype(object))
            ids, scores = exact.search(own, query.astype(object), k)
            if any(abs(s) >= 2 ** 63 for s in scores):
                raise OverflowError("the score of two vectors doesn't fit a long")
            return ids, scores.astype(np.int64)
        bounds = np.maximum(query * self.high, query * self.low)
        order = np.argsort(-np.abs(query) * (self.high - self.low), kind="stable")
        order = order[query[order] != 0]
        # what the terms from each place on can add at most
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        others = np.ones(len(self.ids), bool)
        at = np.searchsorted(self.ids, own)
        if at < len(self.ids) and self.ids[at] == own:
            others[at] = False
        if others.sum() <= k:
            rows = np.flatnonzero(others)
            return self.ids[rows], query @ self.postings[:, rows]

        scores = np.zeros(len(self.ids), self.postings.dtype)
        for term in order[:OPENING_TERMS]:
            scores += query[term] * self.postings[term]
        rows = np.flatnonzero(others)
        first = rows[np.argpartition(-scores[rows], k - 1)[:k]]
        least = (query @ self.postings[:, first]).min()  # the k-th best score is no lower

        # Essential terms: until those left can't carry a row that has nothing else.
        essential = max(int(np.argmax(rest < least)) if (rest < least).any() else len(order),
                        min(OPENING_TERMS, len(order)))
        for term in order[OPENING_TERMS:essential]:
            scores += query[term] * self.postings[term]
        rows = np.flatnonzero(others & (scores + rest[essential] >= least))
        scores = scores[rows]
        for place in range(essential, len(order)):
            scores = scores + query[order[place]] * self.postings[order[place], rows]
            keep = scores + rest[place + 1] >= least
            rows, scores = rows[keep], scores[keep]
        best = np.argsort(-scores, kind="stable")[:k]  # rows are in the order of ids
        return self.ids[rows[best]], scores[best]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; missing last components count as 0."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, row_id: str = "vec_id",
          vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner products for each query (all, if fewer).

    ``rows`` and ``queries`` have an integer ``row_id`` and an array of longs. A
    query's own row (of the same id) is no candidate. Ties go to the smaller id.
    Rows with a null id or vector take no part; of rows with equal ids, one
    counts (the one with the smallest vector). A shorter vector counts as
    filled up with zeros. Returns ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``; nothing for a query without candidates.

    Every block of queries meets every shard of rows once, and each pair of them
    sends on ``k`` rows a query at most.
    """
    ship_package(rows.sparkSession)

    def sound(df: DataFrame) -> DataFrame:
        return (df.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
                .dropna().groupBy("id").agg(F.min("vector").alias("vector")))

    rows, queries = sound(rows), sound(queries)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def number(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))

    left = rows.select("*", number(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("*", every(shards).alias("shard"), number(blocks).alias("block"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(rows) and len(queries):
            rows = rows.sort_by("id")
            width = max(t["vector"].combine_chunks().value_lengths().to_numpy(
                zero_copy_only=False).max() for t in (rows, queries))
            shard = Shard(rows["id"].to_numpy(), _matrix(rows["vector"], width))
            for own, query in zip(queries["id"].to_numpy(), _matrix(queries["vector"], width),
                                  strict=True):
                found.append((own, *shard.search(own, query, k)))

        def joined(parts: Iterator[np.ndarray]) -> np.ndarray:
            return np.concatenate([np.empty(0, np.int64), *parts])

        return pa.table({"query_id": joined(np.full(len(i), own) for own, i, _ in found),
                         "vec_id": joined(i for _, i, _ in found),
                         "score": joined(s for *_, s in found)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
