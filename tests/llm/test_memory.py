"""Functions that tidy up after themselves still look and work the same to their callers."""

from __future__ import annotations

import inspect

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerspark.llm import byte_bpe, ngram_join, personal_data
from ledgerspark.llm.memory import kept_in_worker, tidy


def test_signature_result_and_errors_stay():
    def ratio(group: int, other: int) -> float:
        return group / other

    tidied = tidy(ratio)
    assert inspect.getfullargspec(tidied).args == ["group", "other"]
    assert tidied(3, 2) == 1.5
    with pytest.raises(ZeroDivisionError):
        tidied(1, 0)


def test_what_a_worker_keeps_goes_before_a_large_group():
    kept = kept_in_worker()
    kept["words"] = ["a"]
    assert tidy(lambda: dict(kept))() == {}


def test_finding_personal_data_leaves_nothing_kept():
    kept = kept_in_worker()
    text = pd.Series(["write to a@b.org"])  # made up for this test
    spans = pd.Series([[{"start": 9, "kind": 0, "end": 16}]])
    for function, given in ((personal_data.protected_spans, (text, pd.Series([None]))), (personal_data.value_parts, (text,)), (personal_data.mask, (text, spans))):
        kept["words"] = ["a"]
        assert len(function.func(*given)) == 1
        assert kept == {}


def test_chunks_are_hashed_a_few_rows_at_a_time():
    texts = pa.chunked_array([[None, "", *(f"w{k} " * 9 + "a b c d e f" * (k % 3) for k in range(40_000))]])
    slices = list(ngram_join._hashed_slices(texts, 5))
    assert len(slices) > 4 and sum(rows for _, _, rows in slices) == len(texts)
    hashes, row = ngram_join.shingle_hashes(texts)
    first = np.cumsum([0, *(rows for _, _, rows in slices)])
    apart = {pair for start, (h, r, _) in zip(first, slices, strict=False) for pair in zip(h.tolist(), (r + start).tolist(), strict=True)}
    assert apart == set(zip(hashes.tolist(), row.tolist(), strict=True))


def test_texts_are_coded_a_few_at_a_time():
    texts = pd.Series(["a" * 400_000, None] * 10)
    slices = list(byte_bpe._in_slices(texts))
    assert [t for run in slices for t in run] == texts.tolist()
    assert max(sum(len(t or "") for t in run) for run in slices) < 1_500_000
