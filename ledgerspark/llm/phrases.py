"""Phrases of words that stand together more often than chance would have it.

Texts are parsed into overlapping chunks that begin wherever the next four words
hash to a trigger. Equal passages fall into equal chunks, so a
table of distinct chunks with their frequencies stands for the whole corpus,
and copies are counted without being read again. Neighbouring chunks share
four words; a phrase belongs to the chunk in which it starts before that overlap.

Words, pairs, runs of three and then all phrases are counted in the distinct
chunks. A phrase is as rare as its rarest part, so each step leaves out phrases
with a part that was too rare. The first three steps only have to find out
what is rare: they add up short keys, and keep the frequent ones in bitmaps of a
fixed size. Keys that fall together cost some counting, but no phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.topk import top_k_per_group
from .hashing import from_planes, mix, row_slices, text_bytes, to_planes, word_places
from .storage import freeing_shuffles, save, save_compressed

LONGEST = 5
OVERLAP = LONGEST - 1
LEAST_COUNT = 100
# Words between triggers, on average.
CHUNK_WORDS = 24
BITMAP_BITS = 2**26
KEY_BITS = 40
# Bytes of chunks that a task counts at a time, and words whose keys one task adds up.
COUNTED_BYTES = 24_000_000
ADDED_WORDS = 4_000_000

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[_ENDS] = ord(" ")
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def _joined(word: np.ndarray, first: np.ndarray | slice, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each place in ``first``."""
    total = np.zeros(len(word) - n + 1 if isinstance(first, slice) else len(first), np.uint64)
    for k in range(n):
        total += _PLACE[k] * (word[k : len(word) - n + 1 + k] if isinstance(first, slice) else word[first + k])
    return mix(total)


def parse_chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of all texts: the text each is from, its words, and how many phrases of a length may start in it."""
    data, offsets = text_bytes(texts)
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(_ENDS[data])]))
    data = _LOWER[data]
    word, piece, start, end = word_places(_strings(cuts, data))
    count = len(word)
    if not count:
        return np.zeros(0, np.int64), _strings(np.zeros(1), data), np.zeros(0, np.int64)
    begins = np.ones(count, bool)
    begins[1:] = piece[1:] != piece[:-1]
    piece_ends = np.append(np.flatnonzero(begins)[1:], count)[np.cumsum(begins) - 1]
    if count >= OVERLAP:
        whole = piece[: count - OVERLAP + 1] == piece[OVERLAP - 1 :]
        begins[: len(whole)] |= whole & (_joined(word, slice(None), OVERLAP) % np.uint64(CHUNK_WORDS) == 0)
    first = np.flatnonzero(begins)
    after = np.append(first[1:], count)
    last = np.minimum(after + OVERLAP, piece_ends[first]) - 1
    sizes = end[last] - start[first]
    places = np.concatenate([[0], np.cumsum(sizes)])
    gathered = np.repeat(start[first] - places[:-1], sizes) + np.arange(places[-1])
    source = np.searchsorted(offsets, start[first], "right") - 1
    return source, _strings(places, data[gathered]), after - first


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = text_bytes(batch["text"])
        for first, last in row_slices(offsets):
            part = batch.slice(first, last - first)
            source, chunks, starts = parse_chunks(part["text"])
            yield pa.RecordBatch.from_pydict({"lang": part["lang"].take(pa.array(source)), "chunk": chunks.cast(pa.string()), "starts": pa.array(starts)})


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks per language with the number of phrases of a length that may start in each and its frequency."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_parse, "lang string, chunk string, starts long")
    return save_compressed(chunks.groupBy("lang", "chunk", "starts").agg(F.count("*").alias("copies")), "chunks")


class _Words:
    """The words of many chunks, end to end."""

    def __init__(self, chunks: pa.Table):
        texts = chunks["chunk"]
        self.data, _ = text_bytes(texts)
        self.word, self.row, self.start, self.end = word_places(texts)
        self.languages = chunks["lang"].combine_chunks()
        self.language = chunks["language"].to_numpy().view(np.uint64)
        self.copies = chunks["copies"].to_numpy()
        firsts = np.searchsorted(self.row, np.arange(len(chunks)))
        # A place counts as a phrase's start only before the overlap with the next chunk.
        self.starts = np.arange(len(self.word)) - firsts[self.row] < chunks["starts"].to_numpy()[self.row]

    def keys(self, places: np.ndarray, n: int) -> np.ndarray:
        """Keys of the phrases of ``n`` words from each place, different for each language."""
        return mix(_joined(self.word, places, n) + self.language[self.row[places]])

    def whole(self, n: int) -> np.ndarray:
        """Places from which a chunk has ``n`` words."""
        return np.flatnonzero(self.row[: max(0, len(self.row) - n + 1)] == self.row[n - 1 :])

    def frequent(self, n: int, bitmap: np.ndarray) -> np.ndarray:
        """For every place, whether the ``n`` words from it are marked in the bitmap."""
        found = np.zeros(len(self.word), bool)
        places = self.whole(n)
        bit = (self.keys(places, n) & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
        found[places] = (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
        return found


def _add_up(keys: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each, and the sums of their copies."""
    order = np.argsort(keys)
    firsts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order[firsts]], order[firsts], np.add.reduceat(copies[order], firsts) if len(firsts) else copies[:0]


def _counted(dictionary: DataFrame, count: Callable[[_Words], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``count`` to runs of chunks of a bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= COUNTED_BYTES:
                yield from map(pa.RecordBatch.from_pydict, count(_Words(pa.Table.from_batches(held))))
                held = []
        if held:
            yield from map(pa.RecordBatch.from_pydict, count(_Words(pa.Table.from_batches(held))))

    return dictionary.select(F.xxhash64("lang").alias("language"), "lang", "chunk", "starts", "copies").mapInArrow(run, schema)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` bits in which every key's bit is set."""
    place = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for part, bits in parts:
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(dictionary: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """All phrases of up to five words that occur ``least`` times or more in a language: ``lang, phrase, words, count``."""
    spark = dictionary.sparkSession
    parts = 1 + (dictionary.agg(F.sum("starts")).first()[0] or 0) // ADDED_WORDS
    edges = (np.arange(1, parts, dtype=np.float64) / parts * 2**KEY_BITS).astype(np.uint64)

    def packed(words: _Words, places: np.ndarray, n: int) -> Iterator[dict]:
        """Short keys of phrases and their copies, packed by the range that the keys are in."""
        keys, _, copies = _add_up(words.keys(places, n) & np.uint64(2**KEY_BITS - 1), words.copies[words.row[places]])
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        ranges = [(part, a, b) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        yield {
            "part": pa.array([part for part, _, _ in ranges], pa.int32()),
            "keys": pa.array([to_planes(keys[a:b]) for _, a, b in ranges], pa.binary()),
            "copies": pa.array([to_planes(copies[a:b]) for _, a, b in ranges], pa.binary()),
        }

    def add_part(part: pa.Table) -> pa.Table:
        keys, _, copies = _add_up(from_planes(part["keys"], np.uint64), from_planes(part["copies"], np.int64))
        return pa.table({"key": pa.array(keys[copies >= least].view(np.int64))})

    def frequent(count: Callable[[_Words], Iterator[dict]]):
        with freeing_shuffles(spark):
            counted = _counted(dictionary, count, "part int, keys binary, copies binary")
            return spark.sparkContext.broadcast(_bitmap(counted.groupBy("part").applyInArrow(add_part, "key long")))

    single = frequent(lambda words: packed(words, np.flatnonzero(words.starts), 1))

    def count_pairs(words: _Words) -> Iterator[dict]:
        known, places = words.frequent(1, single.value), words.whole(2)
        yield from packed(words, places[words.starts[places] & known[places] & known[places + 1]], 2)

    pairs = frequent(count_pairs)

    def count_threes(words: _Words) -> Iterator[dict]:
        followed, places = words.frequent(2, pairs.value), words.whole(3)
        yield from packed(words, places[words.starts[places] & followed[places] & followed[places + 1]], 3)

    threes = frequent(count_threes)

    def count_phrases(words: _Words) -> Iterator[dict]:
        kept, known = words.starts, words.starts
        for n in range(1, LONGEST + 1):
            # All runs of up to three words in a phrase have to be frequent.
            if n <= 3:
                known = words.frequent(n, (single, pairs, threes)[n - 1].value)
            places = words.whole(n)
            places = places[kept[places] & known[places + max(0, n - 3)]]
            kept = np.zeros(len(kept), bool)
            kept[places] = True
            _, chosen, copies = _add_up(words.keys(places, n), words.copies[words.row[places]])
            chosen = places[chosen]
            body = words.data.tobytes()
            spans = zip(words.start[chosen].tolist(), words.end[chosen + n - 1].tolist(), strict=True)
            texts = [b" ".join(body[a:b].split()) if n > 1 else body[a:b] for a, b in spans]
            languages = words.languages.take(pa.array(words.row[chosen]))
            yield {"lang": languages, "phrase": pa.array(texts, pa.binary()).cast(pa.string()), "words": pa.array(np.full(len(texts), n, np.int32)), "copies": pa.array(copies)}

    found = _counted(dictionary, count_phrases, "lang string, phrase string, words int, copies long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("copies").alias("count")).where(F.col("count") >= least)


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how much their parts attract each other.

    ``docs`` has ``lang`` (NULL counts as ``und``) and ``text``; other columns are
    ignored. A-Z are lower-cased; phrases don't cross ``.,;:!?`` or line breaks.
    With ``n`` words in the language, a phrase of ``a`` occurrences cut into
    parts of ``l`` and ``r`` occurrences scores ``1000 * a * n / (l * r)``, rounded
    down; its lowest-scoring cut counts, the earliest of equal ones. Phrases
    that only occur as part of one longer phrase are left out. Columns:
    ``lang, rank, phrase, a, l, r, n, score``. Repeated rows count each; NULL and
    empty texts add nothing, and without a frequent phrase there is no row.
    """
    dictionary = chunk_dictionary(docs)
    sizes = dictionary.groupBy("lang").agg(F.sum(F.col("starts") * F.col("copies")).alias("n"))
    counts = save(phrase_counts(dictionary, least))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))

    part = lambda first, length: F.array_join(F.slice("parts", first, length), " ")
    cut = phrases.select("lang", "phrase", "words", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cut = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang")
    cut = cut.withColumns({"top": 1000 * wide("a") * wide("n"), "bottom": wide("l") * wide("r")}).withColumn("score", F.expr("top div bottom"))
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # What lies in any longer phrase of the same count also lies in one that is longer by one word.
    longer = phrases.where("words > 2")
    inner = longer.select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    kept = scored.join(inner, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
