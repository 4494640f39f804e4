"""Added reports against brute-force Python versions on hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerspark.plans import insights
from ledgerspark.sources.tables import typed_transactions
from tests.compare import same_rows

TX = "id long, account_type string, amount double, country string, transaction_date string"
ROWS = [
    (1, "Personal", 10.0, "VD", "2021-01-15"),
    (1, "Personal", -4.0, "VD", "2021-03-02"),
    (1, "Personal", 1.5, "VD", "2021-03-02"),
    (1, "Personal", None, "VD", "2021-04-30"),
    (1, "Personal", 7.0, "VD", "bad"),
    (2, "Business", 3.0, "KE", "2020-12-31"),
    (None, None, 2.0, None, "2021-02-01"),
    (None, None, 1.0, None, "2021-02-03"),
]


def parsed(rows):
    out = []
    for id_, _, amount, _, text in rows:
        try:
            day = dt.date.fromisoformat(text)
        except ValueError:
            continue
        out.append((id_, amount, day))
    return out


def test_monthly_balance_snapshots_brute_force(spark):
    tx = typed_transactions(spark.createDataFrame(ROWS, TX))
    per = defaultdict(lambda: defaultdict(float))
    for id_, amount, day in parsed(ROWS):
        per[id_][day.replace(day=1)] += amount or 0.0
    expected = []
    for id_, months in per.items():
        month, last, balance = min(months), max(months), 0.0
        while month <= last:
            total = months.get(month, 0.0)
            balance += total
            expected.append((id_, month, total, balance))
            month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    same_rows(insights.monthly_balance_snapshots(tx), expected)


def test_account_activity_gaps_brute_force(spark):
    tx = typed_transactions(spark.createDataFrame(ROWS, TX))
    days = defaultdict(set)
    for id_, _, day in parsed(ROWS):
        if id_ is not None:
            days[id_].add(day)
    expected = []
    for id_, ds in days.items():
        ordered = sorted(ds)
        pairs = list(zip(ordered, ordered[1:]))
        if pairs:
            start, end = max(pairs, key=lambda p: ((p[1] - p[0]).days, -p[1].toordinal()))
            expected.append((id_, len(ordered), (end - start).days, start, end))
        else:
            expected.append((id_, 1, 0, None, None))
    same_rows(insights.account_activity_gaps(tx), expected)


def _band(age):
    if age is None or age < 0:
        return "unknown"
    for name, low, high in insights.AGE_BANDS:
        if age >= low and (high is None or age <= high):
            return name
    return "unknown"


def test_age_band_summary_brute_force(spark):
    # Made-up holders on every band edge, a keying-error age and a NULL age.
    ages = {1: 17, 2: 18, 3: 25, 4: 26, 5: 40, 6: 41, 7: 65, 8: 66, 9: None, 10: 999, 11: -1, 12: 0}
    accounts = spark.createDataFrame(
        [(i, a, "VD", "F", "L") for i, a in ages.items()], "id long, age int, country string, first_name string, last_name string"
    )
    rows = [
        (1, "Professional", 1.25, "VD", "2021-01-01"),
        (2, "Professional", -3.0, "VD", "2021-01-01"),
        (2, "Personal", None, "VD", "2021-01-02"),
        (3, "Business", 2.0, "VD", "bad"),
        (5, "professional", 4.0, "VD", "2021-01-01"),
        (8, "Professional", 100.0, "VD", "2021-01-01"),
        (9, "Personal", 0.5, "VD", "2021-01-01"),
        (10, "Personal", 7.0, "VD", "2021-01-01"),
        (99, "Professional", 50.0, "VD", "2021-01-01"),
        (None, "Professional", 9.0, "VD", "2021-01-01"),
    ]
    tx = typed_transactions(spark.createDataFrame(rows, TX))
    result = insights.age_band_summary(tx, accounts)

    stats = defaultdict(lambda: {"holders": 0, "active": set(), "n": 0, "typed": 0, "cents": 0})
    for i, age in ages.items():
        stats[_band(age)]["holders"] += 1
    for id_, account_type, amount, _, _ in rows:
        if id_ not in ages:
            continue
        s = stats[_band(ages[id_])]
        s["active"].add(id_)
        s["n"] += 1
        s["typed"] += account_type == "Professional"
        s["cents"] += round(amount * 100) if amount is not None else 0
    expected = [
        (band, s["holders"], len(s["active"]), s["n"], s["typed"], s["cents"] / 100) for band, s in stats.items()
    ]
    same_rows(result, expected)
