"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

Each task splits its texts into words and hands the distinct ones to an
in-memory DuckDB as rows of (word, position, token). A recursive query joins
neighbouring tokens to the merge table and contracts, in every word, the pair
of the lowest rank from left to right, until no word has a pair left. Decoding
joins token rows to the vocabulary and concatenates them in order.

The rank file lists each token in base64 with its rank; a token's rank is its id.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from .memory import give_back_memory, kept_in_worker

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_ROWS = 200_000
TOKEN_ROWS = 100_000
KNOWN_WORDS = 600_000

# Contracting every occurrence of a word's best pair at once gives what contracting
# them one by one would: a merge never makes a pair of a lower rank. Occurrences
# overlap only in runs of one token ("twins"), of which every second one counts.
CONTRACT = """
WITH RECURSIVE state(word, pos, after, token, step) AS (
    SELECT word, pos, pos + 1, token, 0 FROM word_tokens
    UNION ALL
    (
        WITH pairs AS MATERIALIZED (
            SELECT a.word, a.pos, b.pos AS next_pos, b.after, m.merged, m.head = m.tail AS twin
            FROM state a
            JOIN state b ON a.after = b.pos AND a.word = b.word
            JOIN merges m ON m.head = a.token AND m.tail = b.token
        ),
        hits AS MATERIALIZED (
            SELECT p.* FROM pairs p
            SEMI JOIN (SELECT word, min(merged) AS merged FROM pairs GROUP BY word) best
            ON p.word = best.word AND p.merged = best.merged
        ),
        twin_runs AS (
            SELECT *, sum(fresh) OVER (PARTITION BY word ORDER BY pos) AS run
            FROM (
                SELECT *, (lag(next_pos) OVER (PARTITION BY word ORDER BY pos) IS DISTINCT FROM pos)::INT AS fresh
                FROM hits WHERE twin
            )
        ),
        taken AS MATERIALIZED (
            SELECT pos, next_pos, after, merged FROM hits WHERE NOT twin
            UNION ALL
            SELECT pos, next_pos, after, merged FROM twin_runs
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY pos) % 2 = 1
        ),
        changes AS (
            SELECT pos, after, merged FROM taken
            UNION ALL
            SELECT next_pos, NULL, NULL FROM taken
        )
        SELECT s.word, s.pos, coalesce(c.after, s.after), coalesce(c.merged, s.token), s.step + 1
        FROM state s
        SEMI JOIN hits ON s.word = hits.word
        LEFT JOIN changes c ON s.pos = c.pos
        WHERE c.pos IS NULL OR c.merged IS NOT NULL
    )
)
SELECT word, token
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""

DECODE = """
SELECT string_agg(piece, '' ORDER BY pos) AS body
FROM text_tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Codec:
    """Encodes and decodes texts inside a ``with`` block, which holds its database.

    A Python worker keeps one, with the words it has met, for all its tasks.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self._split = regex.compile(pattern).findall
        self._known = {token.decode(): np.uint32(rank).tobytes() for token, rank in ranks.items() if self._is_text(token)}
        self._vocabulary_words = len(self._known)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        heads, tails, merged = np.array(merges, dtype=np.int32).reshape(-1, 3).T
        # Each byte becomes one character above U+0100, as a string can't hold any byte.
        pieces = ["".join(chr(256 + b) for b in token) for token in ranks]
        self._tables = {
            "merges": pa.table({"head": heads, "tail": tails, "merged": merged}),
            "vocabulary": pa.table({"token": np.fromiter(ranks.values(), np.int32, len(ranks)), "piece": pieces}),
        }

    def __enter__(self) -> Codec:
        give_back_memory()
        flush = {"allocator_flush_threshold": "1MB", "allocator_bulk_deallocation_flush_threshold": "1MB"}
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", **flush})
        for name, rows in self._tables.items():
            self._db.register("given", rows)
            self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self._db.unregister("given")
        return self

    def __exit__(self, *_) -> None:
        """Give the database's memory back; words met stay known."""
        self._db.close()
        del self._db
        give_back_memory()

    @staticmethod
    def _is_text(token: bytes) -> bool:
        try:
            return bool(token.decode())
        except UnicodeDecodeError:
            return False

    def _learn(self, words: Sequence[str]) -> None:
        """Contract words not seen before and remember their ids."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // WORD_ROWS)) + 1
        for part, sizes in zip(np.split(np.arange(len(words)), cuts), np.split(lengths, cuts), strict=True):
            data = np.frombuffer(b"".join(encoded[part[0] : part[-1] + 1]), np.uint8)
            numbers = np.repeat(np.arange(len(part), dtype=np.int32), sizes)
            rows = pa.table({"word": numbers, "pos": np.arange(len(data), dtype=np.int32), "token": self._byte_ids[data]})
            self._db.register("word_tokens", rows)
            found = self._db.execute(CONTRACT).fetchnumpy()
            ids = np.ascontiguousarray(found["token"], dtype=np.uint32).tobytes()
            ends = np.cumsum(np.bincount(found["word"], minlength=len(part))) * 4
            start = 0
            for word, end in zip(part, ends, strict=True):
                self._known[words[word]] = ids[start:end]
                start = end

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers. NULL has none."""
        out = []
        for text in texts:
            words = self._split(text or "")
            try:
                out.append(b"".join(map(self._known.__getitem__, words)))
            except KeyError:
                out.append(words)
        new = {w for words in out if isinstance(words, list) for w in words if w not in self._known}
        if new:
            self._learn(list(new))
        out = [o if isinstance(o, bytes) else b"".join(map(self._known.__getitem__, o)) for o in out]
        while len(self._known) > KNOWN_WORDS + self._vocabulary_words:
            self._known.popitem()
        return out

    def decode(self, ids: Sequence[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        lengths = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
        out = [b""] * len(ids)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // TOKEN_ROWS)) + 1
        for part, sizes in zip(np.split(np.arange(len(ids)), cuts), np.split(lengths, cuts), strict=True):
            if not sizes.sum():
                continue
            tokens = np.frombuffer(b"".join(ids[part[0] : part[-1] + 1]), np.uint32).astype(np.int32)
            numbers = np.repeat(np.arange(len(part), dtype=np.int32), sizes)
            self._db.register("text_tokens", pa.table({"text": numbers, "pos": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
            bodies = self._db.execute(DECODE).fetchall()
            for k, (body,) in zip(part[sizes > 0], bodies, strict=True):
                out[k] = body.encode("utf-16-le")[::2]
        return out


def _in_slices(values: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list]:
    """Texts of a batch in runs of a bounded total length, so that memory stays bounded."""
    run, size = [], 0
    for value in values:
        run.append(value)
        size += len(value or "")
        if size >= characters:
            yield run
            run, size = [], 0
    if run:
        yield run


_in_this_worker: dict[str, Codec] = kept_in_worker()


def _codec(ranks: Broadcast, pattern: str, digest: str) -> Codec:
    if digest not in _in_this_worker:
        _in_this_worker.clear()
        _in_this_worker[digest] = Codec(ranks.value, pattern)
    return _in_this_worker[digest]


def transcoder(spark: SparkSession, path: str, pattern: str = SPLIT):
    """A column function from text to its token ``ids`` and the ``body`` they decode to.

    Both are binary; ids are little-endian unsigned 32-bit integers. ``path``
    is a rank file that the session's own machine can read; the ranks are sent
    to the tasks. NULL and empty texts give empty values.
    """
    read = read_ranks(path)
    digest = hashlib.sha256(repr((pattern, sorted(read.items()))).encode()).hexdigest()
    ranks = spark.sparkContext.broadcast(read)

    def transcode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _codec(ranks, pattern, digest) as codec:
            for texts in batches:
                for run in _in_slices(text.as_py() for text in texts):
                    ids = codec.encode(run)
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())], ["ids", "body"])
                    del ids
                    give_back_memory()

    transcode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(transcode, StructType().add("ids", BinaryType()).add("body", BinaryType()))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
