"""Removal of passages that an earlier document has, byte by byte, with suffix arrays.

Documents are kept in chunks of a few megabytes. A passage of ``LENGTH`` bytes always has the
same anchor, wherever it stands: the place in it where a hash of ``ANCHOR`` bytes is lowest.
Consecutive passages with one anchor form a run. First the anchors meet, to find those that occur
in several documents. Then the texts of only their runs meet, each distinct text of a
chunk once, in a shard that their anchor chooses, so that all equal passages are in one shard. Texts
that share no whole passage with another one there are left out. The suffix array of the others puts
equal passages next to each other, and the common prefixes tell
where they start and end. Each chunk gets back the first document of its passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.hashing import mixed
from freightlens.llm.suffix_array import permuted_prefixes, suffix_array
from freightlens.session import checkpoint_root, ship_package

LENGTH = 50
ANCHOR = 16
#: Bytes of text in a chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 3_000_000
#: Windows that are hashed at a time; their hashes fit the processor's cache.
BLOCK = 250_000

_LOW = np.uint64(2 ** 32 - 1)
_LAST = np.iinfo(np.int64).max
_REPLY = "chunk long, step int, shard int, reply binary"


class Runs(NamedTuple):
    """Runs of windows of ``LENGTH`` bytes that have one anchor, by place in a chunk."""

    start: np.ndarray
    windows: np.ndarray
    #: The shard in the high half, the anchor's hash in the low half.
    anchor: np.ndarray


def find_runs(body: np.ndarray, sizes: np.ndarray, shards: int) -> Runs:
    """The runs of joined documents of these sizes; no window crosses from one into the next."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for first in range(0, len(body) - LENGTH + 1, BLOCK):
        part = body[first:first + BLOCK + LENGTH - 1]
        n = len(part) - LENGTH + 1
        eight = np.ndarray(len(part) - 7, "<u8", part.tobytes(), strides=(1,))
        hashes = mixed(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
        # the lowest hash in each window, by doubling; the place in the low half makes it the leftmost
        lowest = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64)
        width, places = 1, LENGTH - ANCHOR + 1
        while 2 * width <= places:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:n], lowest[places - width:places - width + n])
        at = (lowest & _LOW).astype(np.int64)
        inside = np.flatnonzero(np.arange(first + LENGTH, first + LENGTH + n) <= ends[first:first + n])
        if len(inside):
            new = np.append(True, (np.diff(inside) > 1) | (np.diff(at[inside]) != 0))
            new = np.flatnonzero(new)
            start = inside[new]
            key = hashes[at[start]]
            found.append((start + first, np.diff(new, append=len(inside)),
                          (key & _LOW) % np.uint64(shards) << np.uint64(32) | key >> np.uint64(32)))
    return Runs(*(np.concatenate(x) for x in zip(*found, strict=True)))


def with_repeated_windows(texts: list[bytes]) -> np.ndarray:
    """Which texts have a window that occurs twice or more in all of them; few others are among them.

    Equal windows have equal hashes, so none is missed.
    """
    body = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    n = len(body) - LENGTH + 1
    eight = np.ndarray(len(body) - 7, "<u8", body.tobytes(), strides=(1,))
    hashes = eight[LENGTH - 8:].copy()
    for at in range(0, LENGTH - 8, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        hashes += eight[at:at + n]
    hashes = mixed(hashes)[np.arange(LENGTH, LENGTH + n) <= np.repeat(np.cumsum(sizes), sizes)[:n]]
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return np.zeros(len(texts), bool)
    place = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
    windows = sizes - LENGTH + 1
    return np.logical_or.reduceat(repeated[place] == hashes, np.cumsum(windows) - windows)


def first_owners(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each window of each text, the smallest owner of a text that has the same window."""
    result = [np.full(len(t) - LENGTH + 1, owner) for t, owner in zip(texts, owners.tolist(), strict=True)]
    meeting = np.flatnonzero(with_repeated_windows(texts))
    if len(meeting):
        found = _sorted_owners([texts[i] for i in meeting.tolist()], owners[meeting])
        for i, first in zip(meeting.tolist(), found, strict=True):
            result[i] = first
    return result


def _sorted_owners(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """The first owners by the suffix array of all texts."""
    body = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.array([len(t) - LENGTH + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), windows + LENGTH - 1)
    ends = np.cumsum(windows + LENGTH - 1)
    order = suffix_array(body, LENGTH)
    order = order[order + LENGTH <= ends[text[order]]]
    shared = permuted_prefixes(body, order, LENGTH)
    groups = np.flatnonzero(shared[order] < LENGTH)
    first = np.minimum.reduceat(owners[text[order]], groups)
    result = np.empty(len(body), np.int64)
    result[order] = np.repeat(first, np.diff(groups, append=len(order)))
    return [result[e - w - LENGTH + 1:e - LENGTH + 1] for e, w in zip(ends, windows, strict=True)]


class Chunk:
    """Some documents, with their runs."""

    def __init__(self, rows: bytes, shards: int, doc_id: str, text: str):
        self.rows = pa.ipc.open_stream(rows).read_all()
        texts = [b"" if t is None else t.encode() for t in self.rows[text].to_pylist()]
        self.ids = self.rows[doc_id].cast("int64").fill_null(_LAST).to_numpy()
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.bytes = b"".join(texts)
        self.runs = find_runs(np.frombuffer(self.bytes, np.uint8), self.sizes, shards)
        self.owner = self.ids[np.searchsorted(np.cumsum(self.sizes), self.runs.start, side="right")]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors in order, and whether several of the chunk's documents have each."""
        if not len(self.runs.start):
            return self.runs.anchor, np.empty(0, bool)
        order = np.argsort(self.runs.anchor, kind="stable")
        anchor, owner = self.runs.anchor[order], self.owner[order]
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        return anchor[new], np.minimum.reduceat(owner, new) != np.maximum.reduceat(owner, new)

    def shared_runs(self, replies: dict[int, bytes]) -> tuple[np.ndarray, dict[int, dict[bytes, int]]]:
        """Runs whose anchor other documents have too; by shard, their distinct texts with the first owner."""
        anchor, _ = self.anchors()
        shard, counts = np.unique(anchor >> np.uint64(32), return_counts=True)
        shared = np.concatenate([np.empty(0, np.uint8), *[
            np.unpackbits(np.frombuffer(replies[s], np.uint8), count=n)
            for s, n in zip(shard.tolist(), counts.tolist(), strict=True)]]).astype(bool)
        runs = np.flatnonzero(shared[np.searchsorted(anchor, self.runs.anchor)]) if len(anchor) else shard
        texts: dict[int, dict[bytes, int]] = {}
        for (start, end), s, owner in zip(self._spans(runs), (self.runs.anchor[runs] >> np.uint64(32)).tolist(),
                                          self.owner[runs].tolist(), strict=True):
            known, run = texts.setdefault(s, {}), self.bytes[start:end]
            known[run] = min(owner, known.get(run, owner))
        return runs, texts

    def _spans(self, runs: np.ndarray) -> list[tuple[int, int]]:
        start = self.runs.start[runs]
        return list(zip(start.tolist(), (start + self.runs.windows[runs] + LENGTH - 1).tolist(), strict=True))

    def repeated(self, replies: dict[int, bytes], answers: dict[int, bytes]) -> np.ndarray:
        """Which bytes lie in a window that a document with a smaller id has."""
        runs, texts = self.shared_runs(replies)
        at, first, offset = {}, [np.empty(0, np.int64)], 0
        for shard, known in texts.items():
            first.append(np.frombuffer(answers[shard], np.int64))
            for run in known:
                at[run] = offset
                offset += len(run) - LENGTH + 1
        windows = self.runs.windows[runs]
        before = np.repeat(np.cumsum(windows) - windows, windows)
        step = np.arange(windows.sum()) - before
        answer = np.array([at[self.bytes[s:e]] for s, e in self._spans(runs)], np.int64)
        earlier = np.concatenate(first)[np.repeat(answer, windows) + step] < np.repeat(self.owner[runs], windows)
        start = (np.repeat(self.runs.start[runs], windows) + step)[earlier]
        change = np.zeros(len(self.bytes) + 1, np.int32)
        change[start] += 1  # each place is in one run only
        change[start + LENGTH] -= 1
        return np.cumsum(change)[:-1] > 0


def _chunks(docs: DataFrame, text: str) -> DataFrame:
    """Whole rows in compressed blocks, with the id of each block."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        size = 0

        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, waiting[0].schema,
                                   options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for batch in waiting:
                    out.write_batch(batch)
            return pa.RecordBatch.from_pydict({"chunk": [chunk], "rows": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            lengths = pa.compute.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)
            first = 0
            for i, n in enumerate(lengths.tolist()):
                if size and size + n > CHUNK_BYTES:
                    if i > first:
                        waiting.append(batch.slice(first, i - first))
                    yield packed()
                    waiting, size, first, chunk = [], 0, i, chunk + 1
                size += n
            if first < batch.num_rows:
                waiting.append(batch.slice(first))
        if waiting:
            yield packed()

    return docs.mapInArrow(pack, "chunk long, rows binary")


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text every byte of a 50-byte string that a document with a smaller id has too.

    Texts are compared as UTF-8 and as they came, not as they are after removal; overlapping
    strings count. All rows and columns stay; ``text`` loses the removed bytes, and with them
    characters of which only a part is left. Added are ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_sha256``, a checksum of the kept bytes; columns that are named like these are
    replaced. A null text stays null and counts as empty. A null id counts as larger than all others;
    rows of equal id remove nothing from each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    docs = docs.select([c for c in docs.columns if c.lower() not in added])
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema],
                        *[f"{name} {kind}" for name, kind in added.items()]])
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = _chunks(docs, text).checkpoint()

    def load(rows: pa.Scalar) -> Chunk:
        return Chunk(rows.as_py(), shards, doc_id, text)

    def send_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"], batch["rows"], strict=True):
                anchor, several = load(rows).anchors()
                shard, first = np.unique(anchor >> np.uint64(32), return_index=True)
                parts = list(zip(first, [*first[1:], len(anchor)], strict=True))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(shard.astype(np.int32)), "chunk": pa.array([chunk.as_py()] * len(parts), "int64"),
                    "anchors": pa.array([(anchor[i:j] & _LOW).astype("<u4").tobytes() for i, j in parts], "binary"),
                    "several": pa.array([np.packbits(several[i:j]).tobytes() for i, j in parts], "binary")})

    def meet_anchors(rows: pa.Table) -> pa.Table:
        anchors = [np.frombuffer(a.as_py(), "<u4") for a in rows["anchors"]]
        several = [np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=len(a))
                   for s, a in zip(rows["several"], anchors, strict=True)]
        _, number = np.unique(np.concatenate(anchors), return_inverse=True)
        shared = np.bincount(number, 1 + np.concatenate(several))[number] > 1
        parts = np.split(shared, np.cumsum([len(a) for a in anchors])[:-1])
        return _replies(rows, 1, [np.packbits(p).tobytes() for p in parts])

    def send_texts(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        _, texts = load(chunk["rows"][0]).shared_runs(_by_shard(replies, 1))
        return pa.table({
            "shard": pa.array(texts, "int32"), "chunk": pa.array([chunk["chunk"][0].as_py()] * len(texts), "int64"),
            "texts": pa.array([b"".join(t) for t in texts.values()], "binary"),
            "sizes": pa.array([np.array([len(x) for x in t], "<u4").tobytes() for t in texts.values()], "binary"),
            "owners": pa.array([np.array([*t.values()], "<i8").tobytes() for t in texts.values()], "binary")})

    def meet_texts(rows: pa.Table) -> pa.Table:
        sent, owners = [], {}
        for body, sizes, own in zip(*(rows[c].to_pylist() for c in ("texts", "sizes", "owners")), strict=True):
            ends = np.cumsum(np.frombuffer(sizes, "<u4")).tolist()
            sent.append([body[i:j] for i, j in zip([0, *ends], ends, strict=False)])
            for run, owner in zip(sent[-1], np.frombuffer(own, "<i8").tolist(), strict=True):
                owners[run] = min(owner, owners.get(run, owner))
        first = dict(zip(owners, first_owners([*owners], np.array([*owners.values()])), strict=True))
        return _replies(rows, 2, [np.concatenate([first[run] for run in runs]).tobytes() for runs in sent])

    def remove(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        part = load(chunk["rows"][0])
        repeated = part.repeated(_by_shard(replies, 1), _by_shard(replies, 2))
        body, texts, counts = np.frombuffer(part.bytes, np.uint8), [], []
        ends = np.cumsum(part.sizes)
        for start, end, value in zip(ends - part.sizes, ends, part.rows[text], strict=True):
            gone = repeated[start:end]
            n = int(gone.sum())
            kept = body[start:end][~gone].tobytes() if n else part.bytes[start:end]
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if n else 0
            texts.append(kept.decode(errors="ignore") if value.is_valid else None)
            counts.append((int(end - start), n, spans, sha256(kept).hexdigest()))
        rows = part.rows.set_column(part.rows.column_names.index(text), text, pa.array(texts, "string"))
        for name, values in zip(added, zip(*counts, strict=True), strict=True):
            rows = rows.append_column(name, pa.array(values))
        return rows

    def by_shard(messages: DataFrame, meet: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return messages.groupBy("shard").applyInArrow(meet, _REPLY)

    known = by_shard(chunks.mapInArrow(send_anchors, "shard int, chunk long, anchors binary, several binary"),
                     meet_anchors).checkpoint()
    texts = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        send_texts, "shard int, chunk long, texts binary, sizes binary, owners binary")
    answers = known.union(by_shard(texts, meet_texts))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, schema)


def _replies(messages: pa.Table, step: int, replies: list[bytes]) -> pa.Table:
    return pa.table({"chunk": messages["chunk"], "step": pa.array([step] * len(messages), "int32"),
                     "shard": messages["shard"], "reply": pa.array(replies, "binary")})


def _by_shard(replies: pa.Table, step: int) -> dict[int, bytes]:
    return {r["shard"]: r["reply"] for r in replies.to_pylist() if r["step"] == step}
