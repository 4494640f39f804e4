"""Exact Jaccard self-join of documents on word runs, giving groups of near copies.

1. Documents are dealt into chunks. Every chunk asks, once per distinct run,
   how many chunks hold it. Runs are keys of a few bytes, packed and sorted,
   so the question costs less than the texts themselves. A document that has a
   partner shares at least the threshold's part of its runs with others;
   all other documents are done here.
2. Equal sets become one class. The runs of a class are ordered from rare to
   frequent; two similar sets share a run among their first few (the prefix),
   so lists of classes by prefix run hold every pair that can link.
3. Set relations save most comparisons. First every list's members are compared
   with the list's centre only: the member whose runs are the most widespread.
   Linked ones merge, and members of one component need no comparison any more.
   Two more turns do the same with random leaders. What is left is compared in
   blocks of a list, by position and by overlap with the centre. The answers
   found for the centre bound the overlap of any two members from both sides:
   they share at most what both share with the centre, and runs outside it that
   other documents hold too. Blocks and pairs that can't share enough are skipped.

Only steps 2 and 3 handle sets, and only those of documents left by step 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from .components import connected_components
from .hashing import row_slices, shingle_hashes, text_bytes
from .memory import tidy
from .storage import save

CHUNK_BYTES = 6_000_000
KEY_BYTES = 6
LEADERS = 4
TURNS = 2
BAND = 8
OVERLAP_BAND = 16
PART = 128


def _buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bounds of each bucket in sorted keys; buckets divide the key range evenly."""
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
    return np.r_[0, np.searchsorted(keys, edges), len(keys)]


def _hashed_slices(texts: pa.ChunkedArray, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``shingle_hashes`` of a few rows at a time, and their number: hashing takes many times the memory of its texts."""
    for first, last in row_slices(text_bytes(texts)[1]):
        hashes, row = shingle_hashes(texts[first:last], words)
        yield hashes, row.astype(np.int32), last - first


def _questions(chunks: DataFrame, buckets: int, words: int) -> DataFrame:
    """The distinct runs of each chunk, packed by bucket."""

    @tidy
    def ask(chunk: pa.Table) -> pa.Table:
        keys, _ = _distinct(np.concatenate([hashes for hashes, _, _ in _hashed_slices(chunk["text"], words)]))
        bounds = _buckets_of(keys, buckets)
        packed = (keys >> np.uint64(64 - 8 * KEY_BYTES)).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        full = np.flatnonzero(np.diff(bounds))
        number = chunk["chunk"][0].as_py()
        return pa.table(
            {
                "bucket": pa.array(full, pa.int32()),
                "chunk": pa.array([number] * len(full), pa.int32()),
                "keys": pa.array([packed[bounds[k] : bounds[k + 1]].tobytes() for k in full], pa.binary()),
            }
        )

    return chunks.groupBy("chunk").applyInArrow(ask, "bucket int, chunk int, keys binary")


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (255: that often or more). Sorts ``keys`` in place to save memory."""
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return keys[starts], np.minimum(np.diff(starts, append=len(keys)), 255).astype(np.uint8)


def _unpacked(packed: list[np.ndarray]) -> np.ndarray:
    """Packed keys as numbers, in the same order."""
    keys = np.zeros((sum(map(len, packed)), 8), np.uint8)
    np.concatenate(packed, out=keys[:, :KEY_BYTES])
    return keys.view(np.uint64).ravel()


def _answers(questions: DataFrame) -> DataFrame:
    """For every packed key, the number of chunks that asked for it (255: that many or more)."""

    @tidy
    def answer(asked: pa.Table) -> pa.Table:
        packed = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, KEY_BYTES) for k in asked["keys"]]
        keys, seen = _distinct(_unpacked(packed))
        parts = [seen[np.searchsorted(keys, _unpacked([p]))].tobytes() for p in packed]
        return pa.table({"bucket": asked["bucket"], "chunk": asked["chunk"], "seen": pa.array(parts, pa.binary())})

    return questions.groupBy("bucket").applyInArrow(answer, "bucket int, chunk int, seen binary")


def _sets(chunks: DataFrame, answers: DataFrame, words: int, percent: int) -> DataFrame:
    """A row per document; ``runs`` and ``prefix`` are filled where it may have a partner.

    ``held`` counts its runs that other documents hold too, ``spread`` is the mean number of chunks that hold one.
    """

    @tidy
    def settle(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        slices = list(_hashed_slices(chunk["text"], words))
        keys, here = _distinct(np.concatenate([hashes for hashes, _, _ in slices]))
        parts = answered.sort_by("bucket")["seen"].to_pylist() if answered.num_rows else []
        chunks_with = np.frombuffer(b"".join(parts), np.uint8)
        held_twice = (chunks_with > 1) | (here > 1)
        sizes, helds, spreads = [], [], []
        runs: list[bytes | None] = []
        prefix: list[np.ndarray | None] = []
        places: list[np.ndarray | None] = []
        for hashes, row, rows in slices:
            place = np.searchsorted(keys, hashes)
            seen, shared = chunks_with[place], held_twice[place]
            size = np.bincount(row, minlength=rows)
            held = np.bincount(row, weights=shared, minlength=rows)
            sizes.append(size)
            helds.append(held)
            spreads.append(np.bincount(row, weights=seen, minlength=rows) / np.maximum(size, 1))
            may_link = (100 * held >= percent * size) & (size > 0)
            keep = may_link[row]
            hashes, row, seen, shared = hashes[keep], row[keep], seen[keep], shared[keep]
            order = np.lexsort((hashes, seen, row))
            hashes, row, shared = hashes[order], row[order], shared[order]
            bounds = np.searchsorted(row, np.arange(rows + 1))
            for k, linked in enumerate(may_link):
                if not linked:
                    for column in (runs, prefix, places):
                        column.append(None)
                    continue
                own = hashes[bounds[k] : bounds[k + 1]]
                runs.append(own.tobytes())
                first = len(own) - -(-percent * len(own) // 100) + 1
                at = np.flatnonzero(shared[bounds[k] : bounds[k] + first])
                prefix.append(own[at].view(np.int64))
                places.append(at.astype(np.int32))
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "size": pa.array(np.concatenate(sizes), pa.int64()),
                "held": pa.array(np.concatenate(helds).astype(np.int64)),
                "spread": pa.array(np.concatenate(spreads)),
                "runs": pa.array(runs, pa.binary()),
                "prefix": pa.array(prefix, pa.list_(pa.int64())),
                "places": pa.array(places, pa.list_(pa.int32())),
            }
        )

    return (
        chunks.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(settle, "doc_id long, size long, held long, spread double, runs binary, prefix array<long>, places array<int>")
    )


@F.pandas_udf(LongType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    count = lambda a, b: len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
    return pd.Series([count(a, b) for a, b in zip(left, right, strict=True)], dtype="int64")


def _compare(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``overlap`` to pairs ``a``, ``b`` of classes."""
    sets = classes.select("class_id", "runs")
    return (
        pairs.join(sets.withColumnsRenamed({"class_id": "a", "runs": "runs_a"}), "a")
        .join(sets.withColumnsRenamed({"class_id": "b", "runs": "runs_b"}), "b")
        .withColumn("overlap", _overlap("runs_a", "runs_b"))
        .drop("runs_a", "runs_b")
    )


def _similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size_a + size_b - overlap)


PAIR = StructType()
for _name in ("a", "b", "size_a", "size_b", "sure"):
    PAIR.add(_name, LongType())
NO_BOUND = 2**31


def _candidates(percent: int):
    """A column function: the pairs between two blocks of a list that may link and aren't in one component yet.

    ``sure`` is how many runs the two share at least, by what both share with the list's centre.
    """

    def candidates(left: pd.DataFrame, right: pd.DataFrame, centre_size: pd.Series) -> pd.Series:
        found = []
        for one, two, centre in zip(left.itertuples(index=False), right.itertuples(index=False), centre_size, strict=True):
            x = {name: np.asarray(getattr(one, name))[:, None] for name in left.columns}
            y = {name: np.asarray(getattr(two, name))[None, :] for name in right.columns}
            shared = np.minimum(x["overlap"], y["overlap"]) + np.minimum(x["outside"], y["outside"])
            most = np.minimum(np.minimum(x["size"] - x["at"], y["size"] - y["at"]), shared)
            may_link = (x["component"] != y["component"]) & ((100 + percent) * most >= percent * (x["size"] + y["size"]))
            pairs = {}
            for i, j in np.argwhere(may_link).tolist():
                ends = sorted((int(side["class_id"].flat[k]), int(side["size"].flat[k]), int(side["overlap"].flat[k])) for side, k in ((x, i), (y, j)))
                (a, size_a, with_a), (b, size_b, with_b) = ends
                known = max(with_a, with_b) < NO_BOUND
                pairs[a, b] = {"a": a, "b": b, "size_a": size_a, "size_b": size_b, "sure": max(0, with_a + with_b - int(centre)) if known else 0}
            found.append(list(pairs.values()))
        return pd.Series(found, dtype=object)

    candidates.__annotations__ = {"left": pd.DataFrame, "right": pd.DataFrame, "centre_size": pd.Series, "return": pd.Series}
    return F.pandas_udf(candidates, ArrayType(PAIR))


def _part() -> Column:
    """Which part of its list a class is in; parts hold about ``PART`` members, so no task gets a long list whole."""
    return F.pmod(F.xxhash64("class_id"), F.ceil(F.col("members") / PART))


def _join_lists(entries: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the columns of ``lists`` (a row per run, with the ``members`` its entries state) to entries, part by part."""
    parts = lists.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("members") / PART) - 1))).drop("members")
    return entries.withColumn("part", _part()).join(parts, ["run", "part"]).drop("part", "members").withColumnRenamed("present", "members")


def _with_leaders(entries: DataFrame, order: Column) -> DataFrame:
    """Add the first member of each list by ``order``, with its size and its component."""
    leaders = entries.groupBy("run").agg(
        F.min(F.struct(order.alias("o"), F.col("class_id"), F.col("size"), F.col("component"))).alias("l"),
        F.first("members").alias("members"),
        F.count("*").alias("present"),
    )
    leaders = leaders.where("present > 1").select("run", "members", "present", *[F.col(f"l.{c}").alias(f"leader_{c}") for c in ("class_id", "size", "component")])
    return _join_lists(entries, leaders)


def _meet_leaders(led: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Overlaps of members with leaders of other components, where sizes allow a link."""
    met = led.where(F.col("component") != F.col("leader_component")).where(
        _similar(F.least("size", "leader_size"), F.col("size"), F.col("leader_size"), percent)
    )
    met = met.select(F.col("class_id").alias("a"), F.col("leader_class_id").alias("b"), F.col("size").alias("size_a"), F.col("leader_size").alias("size_b"))
    return save(_compare(met.distinct(), classes))


def _still_split(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries with their present component, of the lists that hold members of several."""
    entries = (
        entries.drop("component")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id"))
    )
    split = entries.groupBy("run").agg(
        F.min("component").alias("c1"), F.max("component").alias("c2"), F.first("members").alias("members"), F.count("*").alias("present")
    )
    return _join_lists(entries, split.where("c1 != c2").drop("c1", "c2"))


def _links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes that connect all that any links would connect."""
    entries = classes.select("class_id", "size", "held", "spread", F.explode(F.arrays_zip("prefix", "places")).alias("p")).select(
        "class_id", "size", "held", "spread", F.col("p.prefix").alias("run"), F.col("p.places").alias("at"), F.col("class_id").alias("component"), F.lit(1).alias("members")
    )
    linked = _similar(F.col("overlap"), F.col("size_a"), F.col("size_b"), percent)
    led = _with_leaders(entries, F.struct(-F.col("spread"), "class_id"))
    compared = _meet_leaders(led, classes, percent)
    groups = connected_components(compared.where(linked).select("a", "b"))
    # The centre has met all others of its list.
    entries = (
        led.where("class_id != leader_class_id")
        .join(compared.select(F.col("a").alias("class_id"), F.col("b").alias("leader_class_id"), "overlap"), ["class_id", "leader_class_id"], "left")
        .select("class_id", "size", "run", "at", "component", "members", "overlap", (F.col("held") - F.col("overlap")).alias("outside"), F.col("leader_size").alias("centre_size"))
    )
    entries = save(_still_split(entries, groups))
    for turn in range(TURNS):
        # A few random orders for all lists, so members meet several leaders.
        order = F.xxhash64("class_id", F.pmod("run", F.lit(LEADERS)), F.lit(turn))
        compared = _meet_leaders(_with_leaders(entries.select("run", "class_id", "size", "component", "members"), order), classes, percent)
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(compared.where(linked).select("a", "b").union(known))
        entries = save(_still_split(entries, groups))

    bands = [F.coalesce(F.floor(F.col(c) / width), F.lit(-1)) for c, width in (("at", BAND), ("overlap", OVERLAP_BAND), ("outside", OVERLAP_BAND))]
    entries = entries.withColumn("band", F.struct(*bands, _part()))
    # Without a known overlap, no bound applies.
    entries = entries.fillna(NO_BOUND, ["overlap", "outside"])
    members = ("class_id", "component", "size", "at", "overlap", "outside")
    # A block holds about PART members at most, packed into one row.
    blocks = save(
        entries.groupBy("run", "band").agg(
            F.max(F.col("size") - F.col("at")).alias("left"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max("overlap").alias("overlap"),
            F.max("outside").alias("outside"),
            F.min("component").alias("first"),
            F.max("component").alias("last"),
            F.first("centre_size").alias("centre_size"),
            F.collect_list(F.struct(*members)).alias("m"),
        )
    )
    packed = lambda side: F.struct(*[F.col(f"{side}.m.{c}").alias(c) for c in members])
    needed = lambda a, b: percent * (a + b) / (100 + percent)
    shared = F.least("x.overlap", "y.overlap") + F.least("x.outside", "y.outside")
    kept_blocks = blocks.alias("x").join(blocks.alias("y"), "run").where(
        (F.col("x.band") <= F.col("y.band"))
        & ((F.least("x.first", "y.first") != F.greatest("x.last", "y.last")))
        & (F.least("x.left", "y.left", shared) >= needed(F.col("x.least"), F.col("y.least")))
        & (100 * F.col("x.most") >= percent * F.col("y.least"))
        & (100 * F.col("y.most") >= percent * F.col("x.least"))
    )
    found = kept_blocks.select(F.inline(_candidates(percent)(packed("x"), packed("y"), F.col("x.centre_size"))))
    pairs = save(found.groupBy("a", "b").agg(*[F.max(c).alias(c) for c in ("size_a", "size_b", "sure")]))
    settled = _similar(F.col("sure"), F.col("size_a"), F.col("size_b"), percent)
    late = pairs.where(settled).select("a", "b").union(_compare(pairs.where(~settled), classes).where(linked).select("a", "b"))
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late)


def near_copies(docs: DataFrame, words: int = 5, percent: int = 75, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Group documents whose sets of word runs have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (integer) and ``text``; returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest ``doc_id`` reachable over links. The
    result is exact, up to collisions of 64-bit hashes. Documents without words
    (NULL and empty texts too) link with nothing. Rows that repeat a ``doc_id``
    give a row each. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(total / chunk_bytes) or 1
    chunks = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int"))
    answers = _answers(_questions(chunks, max(1, count // 2), words))
    sets = save(_sets(chunks, answers, words, percent).withColumn("class", F.md5("runs")))
    classes = save(
        sets.where("runs IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("class")
        .agg(F.min("doc_id").alias("class_id"), *[F.first(c).alias(c) for c in ("size", "held", "spread", "runs", "prefix", "places")])
    )
    groups = connected_components(_links(classes, percent)).withColumnRenamed("node", "class_id")
    named = classes.select("class", "class_id").join(groups, "class_id", "left").select("class", F.coalesce("component", "class_id").alias("component"))
    return sets.join(named, "class", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
