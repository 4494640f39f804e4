"""Hashes of words and word runs, computed over whole Arrow columns at once.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
word's hash is a polynomial in its bytes modulo 2**64. Running sums over a
column's bytes give the hash of every word by one subtraction, so no text is
split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_numbers = np.random.default_rng(20240229)
_CODES = _numbers.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_PLACES = _numbers.integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def to_planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second bytes, and so on.

    Sorted and small numbers share most upper bytes, so shuffles compress them well in this order.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(packed: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all of a column's values that ``to_planes`` made, end to end."""
    planes = [np.frombuffer(p.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1) for p in packed]
    return np.concatenate([np.ascontiguousarray(p.T).view(kind).ravel() for p in planes])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets of the texts. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``size`` bytes."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the row it belongs to."""
    hashes, rows, _, _ = word_places(texts, edges=False)
    return hashes, rows


def word_places(texts: pa.Array | pa.ChunkedArray, edges: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every word in order, and where it starts and ends in the bytes of all texts end to end.

    Without ``edges``, starts and ends are left out to save memory.
    """
    data, offsets = text_bytes(texts)
    hashes = [np.zeros(0, np.uint64)]
    rows, firsts, lasts = ([np.zeros(0, np.int64)] for _ in range(3))
    for first, last in row_slices(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if not len(part):
            continue
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = ~SPACE[part]
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        powers, inverse = _powers_up_to(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * powers, out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        rows.append(np.repeat(np.arange(first, last), np.diff(np.searchsorted(starts, own))))
        if edges:
            firsts.append(starts + offsets[first])
            lasts.append(ends + offsets[first])
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(firsts), np.concatenate(lasts)


def shingle_hashes(texts: pa.Array | pa.ChunkedArray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``words`` words per row, as ``(hash, row)`` sorted by hash, then row.

    A row with fewer words has its whole sequence as its only run; one without
    words has none.
    """
    word, row = word_hashes(texts)
    count = max(0, len(word) - words + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(words):
        runs += word[k : k + count] * _PLACES[k]
    inside = row[:count] == row[words - 1 :][:count] if count else np.zeros(0, bool)
    found, owner = [runs[inside]], [row[:count][inside]]
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
    lengths = np.diff(np.r_[starts, len(row)])
    for n in range(1, words):
        short = starts[lengths == n]
        found.append(sum((word[short + k] * _PLACES[k] for k in range(n)), np.full(len(short), n, np.uint64)))
        owner.append(row[short])
    hashes, rows = mix(np.concatenate(found)), np.concatenate(owner)
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]
