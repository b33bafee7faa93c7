"""Spelling variants of words: which words differ by one letter, and which of them is the usual form.

Words are arranged by letters: a word's vector counts its letters, one number for each group of letters,
and a trie branches by these counts in turn. One inserted, deleted or replaced letter changes the counts by at
most one surplus and one deficit letter. So a depth-first search for a word's neighbours carries that
budget down the trie and leaves a branch as soon as it is overspent. Words of the same letters search together.
The words at the leaves that they reach are compared letter by letter.

The trie is spread over shards. Its upper nodes, those with many words below them, are known to every task; what lies
under them is dealt to shards of about the same number of words, and each word visits only the shards that its
budget can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root, ship_package

#: Letters from frequent to rare. Each is a group; all other characters share the groups after them.
LETTERS = "etaoinshrldcumfpgwybvkxjqz"
GROUPS = 32
#: Counts that the upper trie branches by at a time.
STEP = 4
#: Vectors that are compared directly instead of branching further.
LEAF_VECTORS = 4
#: Pairs of words that are compared letter by letter at a time.
COMPARED_PAIRS = 200_000
#: Longer words are compared one by one instead of in a table of letters.
TABLE_LETTERS = 48
#: Words that visit a shard at a time.
QUERY_WORDS = 50_000
#: Distinct words that a task counts before it sends them on.
COUNTED_WORDS = 400_000

_GROUP = np.array([LETTERS.find(chr(i)) if 0 < i and chr(i) in LETTERS else len(LETTERS) + i % (GROUPS - len(LETTERS))
                   for i in range(256)])


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts
    have none.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # the letters in UTF-8
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                counts.update(run.findall((value.as_py() or b"").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    words = docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, n long")
    return words.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def letter_vectors(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has; 255 stands for more as well."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(word * GROUPS + _GROUP[codes % 256], minlength=len(words) * GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[first + (len(a) >= len(b)):] == b[first + (len(b) >= len(a)):]


class Words:
    """Words as rows of letters, from the left and from the right, for comparing many at once."""

    def __init__(self, words: list[str]):
        self.words, self.size = words, np.array([len(w) for w in words], np.int64)
        width = min(TABLE_LETTERS, int(self.size.max(initial=0))) + 1
        self.left, self.right = np.zeros((2, len(words), width), np.uint32)
        for table, step in ((self.left, 1), (self.right, -1)):
            table[:, :] = np.array([w[::step][:width] for w in words], f"<U{width}").view("<u4").reshape(-1, width)

    def near(self, mine: np.ndarray, other: Words, theirs: np.ndarray) -> np.ndarray:
        """Which of these pairs of rows are one edit apart."""
        width = min(self.left.shape[1], other.left.shape[1])
        same = np.zeros(len(mine), np.int64)
        for a, b in ((self.left, other.left), (self.right, other.right)):
            differ = a[mine, :width] != b[theirs, :width]
            equal = ~differ.any(axis=1)
            same += differ.argmax(axis=1)
        longer = np.maximum(self.size[mine], other.size[theirs])
        found = (same >= longer - 1) & ~equal
        for i in np.flatnonzero(longer > TABLE_LETTERS):
            found[i] = one_edit_apart(self.words[mine[i]], other.words[theirs[i]])
        return found


class Letters:
    """The distinct letter vectors of some words in the trie's order, and the words that have each."""

    def __init__(self, words: list[str]):
        vectors = letter_vectors(words)
        self.order = np.lexsort(vectors.T[::-1])
        vectors = vectors[self.order]
        self.start = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))[:len(words)])
        self.vectors = vectors[self.start].astype(np.int16)
        self.size = np.diff(self.start, append=len(words))


def reachable(trie: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a vector in ``asked`` and one in the sorted ``trie`` that differ by one surplus and one
    deficit letter at most, as rows of the two."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 2]
    # a node: its first and last vector, its depth, the asked vectors that reach it and what they have spent
    nothing = np.zeros(len(asked), np.int16)
    stack = [(0, len(trie), 0, np.arange(len(asked)), nothing, nothing)]
    while stack:
        low, high, depth, here, surplus, deficit = stack.pop()
        if high - low <= LEAF_VECTORS or depth == GROUPS:
            for at in range(low, high):
                change = asked[here, depth:] - trie[at, depth:]
                total = change.sum(axis=1)
                size = np.abs(change).sum(axis=1)  # surplus and deficit are half of their sum and difference
                fits = (2 * surplus + size + total <= 2) & (2 * deficit + size - total <= 2)
                found.append((here[fits], np.full(np.count_nonzero(fits), at)))
            continue
        counts = trie[low:high, depth]
        starts = np.flatnonzero(np.append(True, counts[1:] != counts[:-1]))
        for start, end in zip(starts, [*starts[1:], high - low], strict=True):
            change = asked[here, depth] - counts[start]
            more, less = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
            fits = (more <= 1) & (less <= 1)
            if fits.any():
                stack.append((low + start, low + end, depth + 1, here[fits], more[fits], less[fits]))
    mine, theirs = zip(*found, strict=True)
    return np.concatenate(mine), np.concatenate(theirs)


def search(words: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a query and a different word that are one edit apart, as positions in the two lists."""
    trie, asked, table, query_table = Letters(words), Letters(queries), Words(words), Words(queries)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 2]
    mine, theirs = reachable(trie.vectors, asked.vectors)
    pairs = asked.size[mine] * trie.size[theirs]
    ends = np.cumsum(pairs)
    for first in range(0, int(pairs.sum()), COMPARED_PAIRS):
        number = np.arange(first, min(first + COMPARED_PAIRS, ends[-1]))
        pair = np.searchsorted(ends, number, side="right")
        step = number - (ends - pairs)[pair]
        width = trie.size[theirs[pair]]
        query = asked.order[asked.start[mine[pair]] + step // width]
        word = trie.order[trie.start[theirs[pair]] + step % width]
        near = query_table.near(query, table, word)
        found.append((query[near], word[near]))
    mine, theirs = zip(*found, strict=True)
    return np.concatenate(mine), np.concatenate(theirs)


class UpperTrie:
    """The upper nodes of the trie, and the shard of each branch below them."""

    def __init__(self, branches: dict[bytes, int], shard_words: int):
        """``branches``: the counted letters that lead to each branch, and its number of words."""
        self.inner = {b[:i] for b in branches for i in range(0, len(b), STEP)}
        self.shard, shard, size = {}, 0, 0
        for branch in sorted(branches):
            if size and size + branches[branch] > shard_words:
                shard, size = shard + 1, 0
            self.shard[branch], size = shard, size + branches[branch]

    def home(self, vector: bytes) -> int:
        return next(s for i in range(0, GROUPS + 1, STEP) if (s := self.shard.get(vector[:i])) is not None)

    def reached(self, vector: bytes) -> set[int]:
        """The shards where words with at most one surplus and one deficit letter can be."""
        shards, stack = set(), [(b"", 1, 1)]
        while stack:
            node, more, less = stack.pop()
            if node not in self.inner:
                if node in self.shard:
                    shards.add(self.shard[node])
                continue
            counts = vector[len(node):len(node) + STEP]
            places = range(STEP)
            for up, down in product([None, *places] if more else [None], [None, *places] if less else [None]):
                if up is not None and up == down:
                    continue
                changed = list(counts)
                if up is not None:
                    changed[up] = min(changed[up] + 1, 255)
                if down is not None:
                    if not changed[down]:
                        continue
                    # 255 stands for more as well, so one letter less may leave it as it is
                    if changed[down] == 255:
                        stack.append((node + bytes(changed), more - (up is not None), less - 1))
                    changed[down] -= 1
                stack.append((node + bytes(changed), more - (up is not None), less - (down is not None)))
        return shards


def _upper_trie(vectors: DataFrame, n_words: int) -> UpperTrie:
    """Branch until no branch has more than a shard's words, a few counts at a time."""
    shard_words = 12 * isqrt(n_words) + 1
    large, branches = {b""}, {b"": n_words}
    for depth in range(STEP, GROUPS + 1, STEP):
        parents = F.col("vector").substr(1, depth - STEP)
        sizes = vectors.groupBy(F.col("vector").substr(1, depth).alias("node")).agg(F.count("*").alias("n"))
        if depth > STEP:
            sizes = (vectors.where(parents.isin([bytearray(b) for b in large]))
                     .groupBy(F.col("vector").substr(1, depth).alias("node")).agg(F.count("*").alias("n")))
        found = {bytes(r.node): r.n for r in sizes.collect()}
        for parent in large:
            del branches[parent]
        branches |= found
        large = {b for b, n in found.items() if n > shard_words}
        if not large:
            break
    return UpperTrie(branches, shard_words)


def spelling_variants(words: DataFrame) -> DataFrame:
    """Add what is known of each word's variants to ``words``: distinct, non-null ``word`` with their number ``n``.

    Two words are near if they differ by exactly one inserted, deleted or replaced character; ``n_near`` counts a
    word's near ones. ``form`` is the one with the largest ``n`` (of several, the first in code-point order), if
    that is at least twice the word's own; else it is null. ``form_n`` is its number. ``root`` is where
    following forms ends: the word itself if it has none.
    """
    spark = words.sparkSession
    ship_package(spark)
    checkpoint_root(spark)

    def count_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() for v in letter_vectors(batch["word"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors, pa.binary())], ["word", "n", "vector"])

    vectors = words.select("word", F.col("n").cast("long")).mapInArrow(
        count_letters, "word string, n long, vector binary").checkpoint()
    trie = _upper_trie(vectors, vectors.count())

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, list[int]]] = {}
        for batch in batches:
            rows, shards, homes = [], [], []
            for row, vector in enumerate(batch["vector"].to_pylist()):
                if vector not in known:
                    if len(known) > COUNTED_WORDS:
                        known.clear()
                    home = trie.home(vector)
                    # words of two shards meet in one of them
                    known[vector] = home, [s for s in trie.reached(vector) if s >= home]
                home, reached = known[vector]
                rows += [row] * len(reached)
                shards += reached
                homes += [s == home for s in reached]
            sent = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [sent["word"], sent["n"], pa.array(shards, pa.int32()), pa.array(homes, pa.bool_())],
                ["word", "n", "shard", "home"])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word").combine_chunks()  # in UTF-8 and so in code-point order
        n, home = rows["n"].to_numpy(), rows["home"].to_numpy()
        here = np.flatnonzero(home)
        words = rows["word"].take(here).to_pylist()
        pairs = [np.empty((0, 2), np.int64)]
        for i in range(0, len(rows), QUERY_WORDS):
            mine, theirs = search(words, rows["word"].slice(i, QUERY_WORDS).to_pylist())
            pairs.append(np.column_stack([mine + i, here[theirs]]))
        near = np.concatenate(pairs)
        near = np.concatenate([near, near[~home[near[:, 0]], ::-1]])  # visitors don't meet these words elsewhere
        word, other = near[np.lexsort((near[:, 1], -n[near[:, 1]], near[:, 0]))].T
        word, first, times = np.unique(word, return_index=True, return_counts=True)
        count, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
        count[word], best[word] = times, other[first]
        form = pa.array(best, mask=best < 0)
        found = pa.table({"word": rows["word"], "n": n, "n_near": count,
                          "form": rows["word"].take(form), "form_n": rows["n"].take(form)})
        return found.filter(pa.array(home | (count > 0)))

    sent = vectors.mapInArrow(send, "word string, n long, shard int, home boolean")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), F.col("form"))))
    found = (sent.groupBy("shard").applyInArrow(compare, "word string, n long, n_near long, form string, form_n long")
             .groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
             .withColumn("best", F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")))
             .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
             .checkpoint())
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a ``form``. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = (roots.join(further, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
                 .checkpoint())
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")
