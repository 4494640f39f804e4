"""Scoring texts with a probabilistic suffix tree over words.

A context of one or more words becomes a state of the tree if it predicts the
next word better than its own suffix does. Contexts grow word by word, up to
``LONGEST`` words or until none of a length passes. The test compares both
distributions on the training words themselves, each with its own occurrence
left out, so contexts that only look informative because they are rare fail;
so do those of often copied passages once the next word is all but certain. A
state's distribution is its counts, smoothed by its suffix's distribution in
proportion to the number of different words that followed (Witten-Bell); the
root is add-one over all words, with room for one unknown word. A word's
probability is that of the longest state matching the words before it.

Documents are dealt into chunks. Level by level, every chunk sends its counts,
summed per distinct (context, word), to the task in charge of the context, and
gets back the totals it needs. Nothing that grows with the corpus is broadcast
or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import from_planes, mix, to_planes, word_hashes
from .storage import save, save_grouped

CHUNK_BYTES = 6_000_000
LONGEST = 5
LEAST_COUNT = 2
# Nats that a context must gain over its suffix, in all and per occurrence.
LEAST_GAIN = 2.0
LEAST_MEAN_GAIN = 0.02
END = np.uint64(0x5851F42D4C957F2D)
_LOW = np.uint64(36)
_STEP = np.uint64(0xD1342543DE82EF95)
ANSWER = "chunk int, level int, bucket int, word_count binary, context_count binary, followers binary, new_words long, new_total long, passed long"


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token per row, and each token's row."""
    word, row = word_hashes(texts)
    tokens = np.full(len(word) + len(texts), END, np.uint64)
    tokens[np.arange(len(word)) + row] = word
    return tokens, np.repeat(np.arange(len(texts)), np.bincount(row, minlength=len(texts)) + 1)


def _contexts(tokens: np.ndarray, rows: np.ndarray, at: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Those places ``at`` whose row has ``level`` tokens before them, and the hash of these tokens."""
    if level == 0:
        return at, mix(tokens[at])  # the root's counts are spread by word
    at = at[np.searchsorted(at, level) :]
    at = at[rows[at] == rows[at - level]]
    context = np.full(len(at), level, np.uint64)
    for k in range(1, level + 1):
        context += tokens[at - k] * _STEP ** np.uint64(2 * k - 1)
    return at, mix(context)


def _order(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the upper bits of ``key``, then by ``values``, the last one first; and where ``values`` change in it.

    The rows' numbers take the place of the lower bits, as sorting numbers is far
    quicker than sorting their places. Few rows should differ in ``values`` alone.
    Rows with equal ``values`` have equal keys.
    """
    size = np.uint64(len(key).bit_length())
    packed = np.sort((key >> size << size) | np.arange(len(key), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << size) - np.uint64(1))).astype(np.int64)
    packed >>= size
    new = np.r_[True, packed[1:] != packed[:-1]][: len(key)]
    differ = np.zeros(len(key), bool)
    for value in values:
        value = value[order]
        differ[1:] |= value[1:] != value[:-1]
    mixed = np.flatnonzero(differ & ~new)
    if len(mixed):
        starts = np.flatnonzero(new)
        runs = np.unique(np.searchsorted(starts, mixed, "right") - 1)
        lengths = np.diff(np.r_[starts, len(key)])[runs]
        run = np.repeat(np.arange(len(runs)), lengths)
        places = np.arange(len(run)) + (starts[runs] - np.cumsum(lengths) + lengths)[run]
        tied = order[places]
        order[places] = tied[np.lexsort((*(v[tied] for v in values), run))]
        inner = places[~new[places]]
        differ[inner] = np.any([v[order[inner]] != v[order[inner - 1]] for v in values], axis=0)
    return order, new | differ


def _distinct(context: np.ndarray, token: np.ndarray, exact: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Order by (context, token), and the place of each distinct pair in that order.

    The ``exact`` order takes tokens below 2**40. The quicker one goes by the
    upper 28 bits of contexts and some of tokens first. Either way the list of distinct pairs depends on
    their values only, so a chunk whose rows come in another order gives the same list.
    """
    if exact:
        by_context, new = _order(context, context)
        rank = np.empty(len(context), np.uint64)
        rank[by_context] = np.cumsum(new)
        size = np.uint64(len(context).bit_length())
        order, new = _order((rank << (np.uint64(64) - size)) | (token << np.uint64(24) >> size), token, rank)
    else:
        order, new = _order((context >> _LOW << _LOW) | (token >> (np.uint64(64) - _LOW)), token, context)
    return order, np.flatnonzero(new)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(to_planes(values), 1)


def _unpack(packed: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [from_planes([pa.scalar(zstandard.decompress(p.as_buffer()), pa.binary())], kind) for p in packed]


class _Chunk:
    """Token probabilities of a chunk, as far as levels were answered."""

    def __init__(self, chunk: pa.Table, answers: dict[int, list[dict]], words: int, total: int):
        self.tokens, self.rows = _tokens(chunk["text"])
        self.known = np.zeros(len(self.tokens), bool)
        self.root, self.log_p = np.zeros(len(self.tokens)), np.zeros(len(self.tokens))
        self.open = np.ones(len(self.tokens), bool)
        for level in range(len(answers)):
            order, first, at, _ = self.pairs(level)
            parts = sorted(answers[level], key=lambda a: a["bucket"])
            read = lambda name, kind, parts=parts: np.frombuffer(b"".join(zstandard.decompress(p[name]) for p in parts), kind)
            # Occurrences of a pair share its figures, so these are worked out once for each pair.
            times, places = np.diff(np.r_[first, len(order)]), at[order]
            count = read("word_count", np.int64)
            if level == 0:
                self.known[places] = np.repeat(count > 0, times)
                self.root[places] = np.repeat(np.log((count + 1) / (total + words + 1)), times)
                self.log_p = self.root.copy()
            else:
                context, followers = read("context_count", np.int64), read("followers", np.int64)
                log_p, state = self.log_p[places[first]], context > 0
                log_p[state] = np.log((count[state] + followers[state] * np.exp(log_p[state])) / (context[state] + followers[state]))
                self.log_p[places] = np.repeat(log_p, times)
            # A longer context is worth asking about only if its own words were seen often enough.
            often = np.zeros(len(self.tokens) + 1, bool)
            often[places + 1] = np.repeat(count >= LEAST_COUNT, times)
            self.open = often[:-1]

    def pairs(self, level: int):
        at, context = _contexts(self.tokens, self.rows, np.flatnonzero(self.open), level)
        order, first = _distinct(context, self.tokens[at], exact=False)
        return order, first, at, context


def _by_level(answered: pa.Table, levels: int) -> dict[int, list[dict]]:
    found: dict[int, list[dict]] = {k: [] for k in range(levels)}
    for row in answered.to_pylist():
        found[row["level"]].append(row)
    return found


def _ask(chunks: DataFrame, answers: DataFrame | None, level: int, buckets: int, words: int, total: int) -> DataFrame:
    """Each chunk's counts of distinct (context, word) in its training rows, packed by context."""

    def ask(chunk: pa.Table, answered: pa.Table | None = None) -> pa.Table:
        state = _Chunk(chunk, _by_level(answered, level) if level else {}, words, total)
        order, first, at, context = state.pairs(level)
        training = ~chunk["held_out"].to_numpy(zero_copy_only=False)[state.rows[at]][order]
        counts = np.add.reduceat(training.astype(np.uint32), first, dtype=np.uint32) if len(first) else np.zeros(0, np.uint32)
        kept = at[order[first]]
        keys, tokens, log_p = context[order[first]], state.tokens[kept], state.log_p[kept].astype(np.float16)
        edges = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64) >> _LOW
        bounds = np.r_[0, np.searchsorted(keys >> _LOW, edges), len(keys)]
        full = np.flatnonzero(np.diff(bounds))
        # Five bytes tell the words after one context apart.
        short = np.ascontiguousarray((tokens >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]).view("V5").ravel()
        cut = lambda values, bounds=bounds: pa.array([_pack(values[bounds[k] : bounds[k + 1]]) for k in full], pa.binary())
        # A context is sent once for all words that follow it, with their number.
        new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        new[bounds[:-1][full]] = True
        starts = np.flatnonzero(new)
        runs = np.searchsorted(starts, bounds)
        number = chunk["chunk"][0].as_py() if chunk.num_rows else 0
        return pa.table(
            {
                "bucket": pa.array(full, pa.int32()),
                "chunk": pa.array([number] * len(full), pa.int32()),
                "contexts": cut(keys[starts], runs),
                "followed": cut(np.diff(np.r_[starts, len(keys)]).astype(np.uint32), runs),
                "words": cut(short),
                "counts": cut(counts),
                "log_p": cut(log_p),
            }
        )

    schema = "bucket int, chunk int, contexts binary, followed binary, words binary, counts binary, log_p binary"
    if answers is None:
        return chunks.groupBy("chunk").applyInArrow(lambda chunk: ask(chunk), schema)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda chunk, answered: ask(chunk, answered), schema)


def _answer(asked: DataFrame, level: int) -> DataFrame:
    """Total counts for every pair asked; contexts that fail the test count as never seen."""

    def answer(part: pa.Table) -> pa.Table:
        unpack = lambda name, kind: np.concatenate(_unpack(part[name], kind))
        contexts, counts = np.repeat(unpack("contexts", np.uint64), unpack("followed", np.uint32)), _unpack(part["counts"], np.uint32)
        ends = np.cumsum([len(c) for c in counts])[:-1]
        counts = np.concatenate(counts).astype(np.int64)
        short = np.zeros((len(contexts), 8), np.uint8)
        short[:, :5] = unpack("words", "V5").view(np.uint8).reshape(-1, 5)
        order, first = _distinct(contexts, short.view(np.uint64).ravel())
        pair = np.empty(len(order), np.int64)
        pair[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
        count = np.add.reduceat(counts[order], first)
        of_pair = contexts[order[first]]
        start = np.flatnonzero(np.r_[True, of_pair[1:] != of_pair[:-1]])
        context = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(first)]))
        total = np.add.reduceat(count, start)
        followers = np.add.reduceat((count > 0).astype(np.int64), start)
        states = 0
        if level:
            # Gain over the suffix in predicting every training word from the others.
            p = np.exp(unpack("log_p", np.float16)[order[first]].astype(float))
            seen = count > 0
            n, c = total[context[seen]], count[seen]
            others = followers[context[seen]] - (c == 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(n > 1, c * np.log(((c - 1) + others * p[seen] + 1e-12) / ((n - 1 + others) * p[seen] + 1e-12)), -1)
            passed = np.bincount(context[seen], weights=gain, minlength=len(start)) >= np.maximum(LEAST_GAIN, LEAST_MEAN_GAIN * total)
            states = passed.sum()
            total, followers = np.where(passed, total, 0), np.where(passed, followers, 0)
        cut = lambda values: pa.array([zstandard.compress(v.tobytes(), 1) for v in np.split(values[pair], ends)], pa.binary())
        once = lambda value: pa.array([int(value)] + [0] * (part.num_rows - 1), pa.int64())
        return pa.table(
            {
                "chunk": part["chunk"],
                "level": pa.array([level] * part.num_rows, pa.int32()),
                "bucket": part["bucket"],
                "word_count": cut(count),
                "context_count": cut(total[context]),
                "followers": cut(followers[context]),
                "new_words": once((count > 0).sum()),
                "new_total": once(count.sum()),
                "passed": once(states),
            }
        )

    return asked.groupBy("bucket").applyInArrow(answer, ANSWER)


def score_texts(docs: DataFrame, held_out: Column, chunk_bytes: int = CHUNK_BYTES, longest: int = LONGEST) -> DataFrame:
    """Log10 probability of every text under a tree learned from the rows that aren't ``held_out``.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (the root alone) and ``score``. NULL and
    empty texts consist of an end. Contexts have ``longest`` words at most: in lines
    and passages that repeat within a text, ever longer ones would pass. A NULL condition counts as not held out.
    Repeated rows are scored, and learned from, each. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / chunk_bytes) or 1
    buckets = max(1, count // 2)
    chunks = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int"))
    chunks = save_grouped(chunks, "chunk", buckets, "chunks")  # every level reads all texts
    answers, words, total, levels = None, 0, 0, 0
    while True:
        found = save(_answer(_ask(chunks, answers, levels, buckets, words, total), levels))
        if levels == 0:
            words, total = (x or 0 for x in found.agg(F.sum("new_words"), F.sum("new_total")).first())
        elif not found.agg(F.sum("passed")).first()[0]:
            break
        answers = found if answers is None else answers.union(found)
        levels += 1
        if levels > longest:
            break

    def score(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        state = _Chunk(chunk, _by_level(answered, levels), words, total)
        add = lambda values: np.bincount(state.rows, weights=values, minlength=chunk.num_rows)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.bincount(state.rows, minlength=chunk.num_rows).astype(np.int64),
                "n_known": add(state.known).astype(np.int64),
                "train_tokens": np.full(chunk.num_rows, total, np.int64),
                "base_score": add(state.root) / math.log(10),
                "score": add(state.log_p) / math.log(10),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
