"""Ranked search turned round: the queries are indexed, and documents stream past them.

An inverted index over the terms of a block of items is sent to every task. Each document's
counts of those terms update the scores of the items that hold them, and
the task keeps a bounded heap of the best documents per item. The tasks' heaps
are merged at the end, so no document is ever shuffled.

A score adds up, over an item's terms, how rare the term is times how often the
document has it, damped for repeats and for documents that are longer than the average.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ..operators.topk import top_k_per_group
from .storage import save

TOP = 20
# Terms, with repeats, of the items that are searched for at a time.
BLOCK_TERMS = 500_000
# Share of a document's length in its damping, in percent.
LENGTH_SHARE = 25

# Letters and digits of ASCII and all bytes of other characters.
_terms = re.compile(rb"[0-9A-Za-z\x80-\xff]+").findall


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return _terms(text.encode().lower()) if text else []


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Items with their term counts, in runs of a bounded number of terms."""
    held, size = [], 0
    for item, texts in items.groupBy("item_id").agg(F.collect_set("text")).toLocalIterator():
        counts = Counter(term for text in texts for term in terms_of(text))
        held.append((item, counts))
        size += counts.total()
        if size >= BLOCK_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count_terms(docs: DataFrame, numbers) -> tuple[int, int, dict[int, int]]:
    """How many documents have a term, how many terms they have, and how many documents have each numbered term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held_by, filled, length = numbers.value, Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                filled += bool(terms)
                length += len(terms)
                held_by.update(known.keys() & set(terms))
        # Totals go under the numbers -1 and -2.
        found = {-1: filled, -2: length} | {known[term]: n for term, n in held_by.items()}
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(counted.collect())
    return found.pop(-1, 0), found.pop(-2, 0), found


class _Best:
    """The best documents of every item, as heaps of (score, minus id)."""

    def __init__(self, items: int, top: int):
        self.heaps: list[list[tuple[int, float]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)
        self.top = top

    def add(self, doc: int | None, scores: np.ndarray) -> None:
        # A document without an id comes after all others of its score.
        place = -math.inf if doc is None else -doc
        for item in np.flatnonzero(scores >= self.least).tolist():
            heap = self.heaps[item]
            if len(heap) < self.top:
                heapq.heappush(heap, (int(scores[item]), place))
            else:
                heapq.heappushpop(heap, (int(scores[item]), place))
            if len(heap) == self.top:
                self.least[item] = heap[0][0]


def _search(docs: DataFrame, block: list[tuple[object, Counter]], top: int) -> DataFrame:
    """The best documents of one block of items: ``item`` (its number in the block), ``doc_id``, ``score``."""
    context = docs.sparkSession.sparkContext
    postings: dict[bytes, tuple[list[int], list[int]]] = {}
    for item, (_, counts) in enumerate(block):
        for term, repeats in counts.items():
            items, times = postings.setdefault(term, ([], []))
            items.append(item)
            times.append(repeats)
    filled, length, held_by = _count_terms(docs, context.broadcast({term: k for k, term in enumerate(postings)}))
    rarity = [math.floor(1000 * math.log((2 * filled + 2) / (2 * held_by.get(k, 0) + 1))) for k in range(len(postings))]
    index = context.broadcast({t: (np.array(i, np.int64), np.array(n, np.int64) * w) for (t, (i, n)), w in zip(postings.items(), rarity, strict=True)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, best = index.value, _Best(len(block), top)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                terms = terms_of(text.as_py())
                counts = Counter(filter(known.__contains__, terms))
                if not counts:
                    continue
                damping = 12 * (100 - LENGTH_SHARE + LENGTH_SHARE * len(terms) * filled // length)
                scores = np.zeros(len(block), np.int64)
                for term, n in counts.items():
                    items, weights = known[term]
                    scores[items] += weights * (1_000_000_000 * n // (1000 * n + damping))
                best.add(doc, scores)
        rows = [(item, None if place == -math.inf else -place, score) for item, heap in enumerate(best.heaps) for score, place in heap]
        item, doc, score = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({"item": pa.array(item, pa.int32()), "doc_id": pa.array(doc, pa.int64()), "score": pa.array(score, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "item int, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for every item (``item_id``, ``text``), best first.

    Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``. Equal scores go by
    ``doc_id``; documents that share no term with an item, and items that share none
    with any document, have no row. Different texts under one ``item_id`` are one
    item. Repeated documents rank one by one; other columns are ignored.
    Items are searched for in blocks, each of which reads the documents twice.
    """
    spark = docs.sparkSession
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    kind = items.schema["item_id"].dataType
    found = []
    for block in _blocks(items):
        best = top_k_per_group(_search(docs, block, top), ["item"], order, top, "rank")
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], StructType().add("item", IntegerType()).add("item_id", kind))
        found.append(save(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)
