"""Landed-line parsing, re-landed files and late arrivals on hand-made lines."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from ledgerspark.plans import landing
from ledgerspark.sources import schemas
from tests.compare import same_rows

D = decimal.Decimal
LANDED = dt.datetime(2021, 3, 10, 23, 30)

# Made-up landed lines covering the dirty cases a delivery can hold.
LINES = [
    ("﻿id;account_type;amount;country;transaction_date", None),
    ("5000000001;Personal;12.5;VD;2021-03-01", ("accepted", 5000000001, "Personal", D("12.50"), "VD", dt.date(2021, 3, 1))),
    ("5000000002.0;Business; -3;KE;2021-03-02\r", ("accepted", 5000000002, "Business", D("-3.00"), "KE", dt.date(2021, 3, 2))),
    ('5000000003;"Professional";0.005;"MR";2021-02-27', ("accepted", 5000000003, "Professional", D("0.01"), "MR", dt.date(2021, 2, 27))),
    (";;;;", ("accepted", None, None, None, None, None)),
    ("", None),
    ("\r", None),
    ("id;account_type;amount;country;transaction_date\r", None),
    ("null;null;null;null;null;null", ("field_count",)),
    ("5000000004;Personal;1.0;VD", ("field_count",)),
    ("Übertrag;Personal;12,50;VD;2021-03-01", ("bad_id",)),
    ("5000000005.5;Personal;1.0;VD;2021-03-01", ("bad_id",)),
    ("5000000006;Personal;abc;VD;2021-03-01", ("bad_amount",)),
    ("5000000007;Personal;12,50;VD;2021-03-01", ("bad_amount",)),
    ("5000000008;Personal;1.0;VD;2021-02-30", ("bad_date",)),
    ("5000000009;Personal;1.0;VD;2021/03/01", ("bad_date",)),
    ('5000000009;Personal;1.0;VD;" 2021-03-01"', ("bad_date",)),
    ("ERROR: upstream export truncated", ("field_count",)),
    ("\x1a\x1a", ("field_count",)),
    ("5000000010;Personal;1.0;VD;2021-03-01\r\r", ("bad_date",)),
]


def lines_frame(spark, rows, file_name="in/a.csv", landed_at=LANDED):
    data = [(file_name, i + 1, line, landed_at) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, schemas.LANDED_LINES)


def test_relanded_files_brute_force(spark):
    t0 = dt.datetime(2021, 1, 1)
    files = {
        "a.csv": (t0, ["h", "x", "y"]),
        "b_retry.csv": (t0 + dt.timedelta(days=1), ["h", "x", "y"]),
        "c.csv": (t0 + dt.timedelta(days=2), ["h", "x", "y"]),
        "d.csv": (t0 + dt.timedelta(days=3), ["h", "y", "x"]),
        "e.csv": (t0, ["h", "x", "y"]),
        "f.csv": (t0 + dt.timedelta(days=4), ["h", "x"]),
        "g.csv": (t0 + dt.timedelta(days=5), ["h", "x", "y\r"]),
    }
    rows = [(name, i + 1, text, at) for name, (at, texts) in files.items() for i, text in enumerate(texts)]
    got = landing.relanded_files(spark.createDataFrame(rows, schemas.LANDED_LINES))
    expected = []
    for name, (at, texts) in files.items():
        earlier = sorted((a, n) for n, (a, t) in files.items() if t == texts and a < at)
        if earlier:
            expected.append((name, earlier[0][1], len(texts)))
    same_rows(got, expected)
