"""Text quality from compressed sizes.

Two Zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text that resembles one kind gets shorter with that
kind's dictionary, so the difference of the two compressed sizes, divided by
the size without a dictionary, says which kind it is closer to. A logistic
curve over that difference and the text's own compression ratio (texts that
repeat themselves shrink far more than prose) turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .memory import forget_kept, give_back_memory

SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 112_640
LEVEL = 3


def _dictionary(texts: Sequence[bytes]) -> bytes:
    """A dictionary for ``texts``; with too few to train on, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(texts)).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


class SizeMeter:
    """Measures texts with the good, the bad and no dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._with = [zstandard.ZstdCompressor(level=LEVEL, dict_data=self._load(d), write_content_size=False) for d in (good, bad)]
        self._plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)

    @staticmethod
    def _load(data: bytes) -> zstandard.ZstdCompressionDict:
        loaded = zstandard.ZstdCompressionDict(data)
        loaded.precompute_compress(level=LEVEL)
        return loaded

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        sizes = np.array([[len(c.compress(t)) for c in (*self._with, self._plain)] + [len(t)] for t in texts], dtype=float).reshape(-1, 4)
        good, bad, plain, raw = sizes.T
        difference = (bad - good) / plain
        ratio = np.log((plain + 1) / (raw + 16))
        length = np.log(raw + 16)
        return np.column_stack([np.ones(len(sizes)), difference, difference * length, ratio, ratio * length, ratio**2, length, length**2])


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, texts: Sequence[bytes], meter: SizeMeter | None = None) -> np.ndarray:
        meter = meter or SizeMeter(self.good, self.bad)
        x = (meter.features(texts) - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: Sequence[str | None], good: Sequence[bool]) -> CompressionModel:
    """Build dictionaries from every other text and calibrate on the rest.

    The rest keeps the natural share of good texts, so scores are
    probabilities for texts like these. With one kind only, or none, scores
    lean to the kind seen.
    """
    data = [(t or "").encode() for t in texts]
    labels = np.asarray(good, dtype=bool)
    build = np.arange(len(data)) % 2 == 0
    pick = lambda wanted: [t for t, b, g in zip(data, build, labels, strict=True) if b and g == wanted and t]
    dictionaries = [_dictionary(pick(kind)) for kind in (True, False)]
    x = SizeMeter(*dictionaries).features([t for t, b in zip(data, build, strict=True) if not b])
    mean, spread = (x.mean(0), x.std(0)) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    mean[0], spread = 0, np.where(spread > 1e-9, spread, 1)
    return CompressionModel(*dictionaries, mean, spread, _logistic((x - mean) / spread, labels[~build].astype(float)))


def sample_labelled(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``quality`` of at most ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``usable`` is a condition on ``doc_id``. Rows without a quality label are left out.
    """
    chosen = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text")).select("text", "quality").limit(rows)


def train(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> CompressionModel:
    """Fit a model on a bounded sample (see ``sample_labelled``)."""
    sample = sample_labelled(docs, labels, usable, rows).collect()
    return fit([r["text"] for r in sample], [r["quality"] == 1 for r in sample])


def score_column(model: CompressionModel, text: Column) -> Column:
    """Probability that a text is good. NULL and empty texts score alike."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_kept()
        meter = SizeMeter(model.good, model.bad)
        for texts in batches:
            yield pd.Series(model.score([(t or "").encode() for t in texts], meter))
            del texts
            give_back_memory()

    return score(text)
