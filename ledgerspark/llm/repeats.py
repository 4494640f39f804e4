"""Removing passages that an earlier document already holds.

A byte goes if it lies in a string of 50 bytes that also starts in a document
of a smaller id. Comparing every 50-byte window of a corpus would move several
times its size, so windows are settled in groups. Each window is assigned to
its anchor: of the short strings inside it, the one with the lowest hash. Equal
windows have equal anchors, and neighbouring windows mostly share theirs.

1. Anchors that only one document holds settle their windows: nothing repeats.
2. For other anchors, the stretch covered by their windows is looked up whole.
   If an earlier document has the same stretch, all its windows repeat.
3. Only windows of stretches seen for the first time are looked up one by one.

A lookup is an exchange of sorted keys: chunks of documents send their distinct
keys, each with its smallest document, to the task in charge of a key range,
which merges them and answers whether a smaller document holds the key.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import _CODES, _powers_up_to, from_planes, mix, row_slices, text_bytes, to_planes
from .storage import save

LENGTH = 50
ANCHOR = 24
CHUNK_BYTES = 5_000_000
LEVELS = 3
_EXACT = np.array(_CODES)
_EXACT[ord("A") : ord("Z") + 1] = mix(np.arange(1, 27, dtype=np.uint64))  # case counts here


def _stretches(data: np.ndarray, own: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last window of every run of windows with one anchor, its keys, and hashes of single windows."""
    powers, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT[data] * powers[:-1], out=sums[1:])
    hashed = lambda start, end: mix((sums[end] - sums[start]) * inverse[start])
    short = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    # The lowest hash of each window, the leftmost of equals: positions fill the low bits.
    places = np.uint64(max(1, int(len(data)).bit_length()))
    low = (short >> places << places) | np.arange(len(short), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(own, np.arange(len(anchor)), "right") - 1
    whole = np.arange(len(anchor)) + length <= own[row + 1]
    windows = np.flatnonzero(whole)
    if not len(windows):
        return windows, windows, windows, np.zeros(0, np.uint64), np.zeros(0, np.uint64), hashed
    new = np.r_[True, (anchor[windows][1:] != anchor[windows][:-1]) | (np.diff(windows) != 1)]
    first = windows[new]
    last = np.r_[windows[np.flatnonzero(new)[1:] - 1], windows[-1]]
    return first, last, row[first], short[anchor[first]], hashed(first, last + length), hashed


class _Chunk:
    """Stretches of a chunk's texts and what earlier lookups said about them."""

    def __init__(self, chunk: pa.Table, answers: dict[int, np.ndarray], length: int):
        self.data, self.offsets = text_bytes(chunk["text"])
        self.ids = chunk["doc_id"].to_numpy()
        parts = []
        self.single = []
        for a, b in row_slices(self.offsets):
            base = self.offsets[a]
            data = self.data[base : self.offsets[b]]
            if len(data) < length:
                continue
            first, last, row, core, whole, hashed = _stretches(data, self.offsets[a : b + 1] - base, length)
            parts.append((first + base, last + base, row + a, core, whole))
            self.single.append((base, len(data), hashed))
        kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
        columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, kind) for k, kind in enumerate(kinds)]
        self.first, self.last, self.row, core, whole = columns
        self.repeated = np.zeros(len(self.data) + 1, np.int64)
        self.keys, self.owner = core, self.ids[self.row]
        if 0 in answers:
            several = answers[0][self.distinct()[3]]
            self.first, self.last, self.row = self.first[several], self.last[several], self.row[several]
            self.keys, self.owner = whole[several], self.ids[self.row]
        if 1 in answers:
            earlier = self._earlier(answers[1])
            self._remove(self.first[earlier], self.last[earlier] + length)
            first, last, row = self.first[~earlier], self.last[~earlier], self.row[~earlier]
            count = last - first + 1
            self.windows = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            self.owner = self.ids[np.repeat(row, count)]
            self.keys = np.zeros(len(self.windows), np.uint64)
            for base, size, hashed in self.single:
                a, b = np.searchsorted(self.windows, [base, base + size])
                self.keys[a:b] = hashed(self.windows[a:b] - base, self.windows[a:b] - base + length)
        if 2 in answers:
            earlier = self.windows[self._earlier(answers[2])]
            self._remove(earlier, earlier + length)

    def distinct(self) -> tuple[np.ndarray, ...]:
        """Distinct keys in order, the smallest and largest document of each, and every key's place among them."""
        order = np.argsort(self.keys)
        keys, owner = self.keys[order], self.owner[order]
        new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        first = np.flatnonzero(new)
        if not len(first):
            return keys, owner, owner, order
        place = np.empty(len(keys), np.int64)
        place[order] = np.cumsum(new) - 1
        return keys[first], np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first), place

    def _earlier(self, answer: np.ndarray) -> np.ndarray:
        """Whether a smaller document holds the key, in another chunk or in this one."""
        _, lowest, _, place = self.distinct()
        return answer[place] | (lowest[place] < self.owner)

    def _remove(self, start: np.ndarray, end: np.ndarray) -> None:
        np.add.at(self.repeated, start, 1)
        np.add.at(self.repeated, end, -1)


def _read(answered: pa.Table | None) -> dict[int, np.ndarray]:
    found: dict[int, list] = {}
    for row in sorted(answered.to_pylist(), key=lambda r: r["bucket"]) if answered is not None else ():
        found.setdefault(row["level"], []).append(np.frombuffer(row["reply"], np.bool_))
    return {level: np.concatenate(parts) for level, parts in found.items()}


def _with_levels(answers: dict[int, np.ndarray], levels: int) -> dict[int, np.ndarray]:
    """Levels in which a chunk had nothing to ask get an empty answer."""
    return {k: answers.get(k, np.zeros(0, np.bool_)) for k in range(levels)}


def _ask(chunks: DataFrame, answers: DataFrame | None, level: int, buckets: int, length: int) -> DataFrame:
    def ask(chunk: pa.Table, answered: pa.Table | None = None) -> pa.Table:
        state = _Chunk(chunk, _with_levels(_read(answered), level), length)
        keys, lowest, highest, _ = state.distinct()
        edges = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
        bounds = np.r_[0, np.searchsorted(keys, edges), len(keys)]
        full = np.flatnonzero(np.diff(bounds))
        cut = lambda values: pa.array([to_planes(values[bounds[k] : bounds[k + 1]]) for k in full], pa.binary())
        number = chunk["chunk"][0].as_py() if chunk.num_rows else 0
        return pa.table({"bucket": pa.array(full, pa.int32()), "chunk": pa.array([number] * len(full), pa.int32()), "keys": cut(keys), "lowest": cut(lowest), "several": cut(lowest != highest)})

    schema = "bucket int, chunk int, keys binary, lowest binary, several binary"
    if answers is None:
        return chunks.groupBy("chunk").applyInArrow(lambda chunk: ask(chunk), schema)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda chunk, answered: ask(chunk, answered), schema)


def _answer(asked: DataFrame, level: int) -> DataFrame:
    """For every key asked, whether a smaller document holds it; at the first level, whether several do."""

    def answer(part: pa.Table) -> pa.Table:
        keys, lowest = from_planes(part["keys"], np.uint64), from_planes(part["lowest"], np.int64)
        order = np.argsort(keys)
        first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        each = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(keys)]))
        least = np.minimum.reduceat(lowest[order], first)
        reply = np.empty(len(keys), bool)
        if level == 0:
            several = np.logical_or.reduceat(from_planes(part["several"], np.bool_)[order], first)
            reply[order] = (several | (np.maximum.reduceat(lowest[order], first) != least))[each]
        else:
            reply[order] = least[each] < lowest[order]
        ends = np.cumsum([len(b.as_buffer()) // 8 for b in part["keys"]])[:-1]
        return pa.table(
            {
                "chunk": part["chunk"],
                "level": pa.array([level] * part.num_rows, pa.int32()),
                "bucket": part["bucket"],
                "reply": pa.array([r.tobytes() for r in np.split(reply, ends)], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(answer, "chunk int, level int, bucket int, reply binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut from every text the bytes that strings of ``length`` bytes repeat from documents of smaller ids.

    Takes ``doc_id`` (integer) and ``text``; returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the remaining bytes. Matches don't cross documents and are judged on the
    input. NULL texts count as empty; texts shorter than ``length`` stay whole.
    Rows that repeat a ``doc_id`` don't count as earlier than each other. Rows
    whose ``doc_id`` is NULL have no place in the order: they stay whole, and
    nothing is removed because of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    body, none = F.coalesce(F.col("text"), F.lit("")).cast("binary"), F.lit(0).cast("long")
    unplaced = docs.where("doc_id IS NULL").select(
        "doc_id", F.octet_length(body).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), body.alias("kept")
    )
    docs = docs.where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / chunk_bytes) or 1
    chunks = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int"))
    answers = None
    for level in range(LEVELS):
        found = save(_answer(_ask(chunks, answers, level, max(1, count // 2), length), level))
        answers = found if answers is None else answers.union(found)

    def cut(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        state = _Chunk(chunk, _with_levels(_read(answered), LEVELS), length)
        gone = np.cumsum(state.repeated[:-1]) > 0
        rows = [(gone[a:b], state.data[a:b]) for a, b in zip(state.offsets[:-1], state.offsets[1:], strict=True)]
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array([len(g) for g, _ in rows], pa.int64()),
                "n_removed": pa.array([int(g.sum()) for g, _ in rows], pa.int64()),
                "n_spans": pa.array([int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for g, _ in rows], pa.int64()),
                "kept": pa.array([d[~g].tobytes() for g, d in rows], pa.binary()),
            }
        )

    placed = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return placed.union(unplaced)
