"""Data-quality checks on hand-made rows against brute-force Python versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from ledgerspark.plans import quality
from tests.compare import same_rows

ACCOUNTS = "id long, age int, country string, first_name string, last_name string"


def variants_brute_force(names):
    counts = Counter(n for n in names if n is not None)
    groups = defaultdict(list)
    for name, n in counts.items():
        groups[unicodedata.normalize("NFC", name).strip().lower()].append((name, n))
    return [(key, name, n, len(spellings)) for key, spellings in groups.items() if len(spellings) > 1 for name, n in spellings]


def test_first_name_variants_brute_force(spark):
    # Made-up first names: composed and decomposed accents, padding, case, NULL, and a name with one spelling.
    names = [
        "Zoé", "Zoé", "Zoé", " Zoé", "ZOÉ",
        "Anna", "anna", "Anna ",
        "Boris", "Boris",
        None, None,
        "Émile", "Émile",
    ]
    accounts = spark.createDataFrame([(i, 30, "VD", n, "L") for i, n in enumerate(names)], ACCOUNTS)
    result = quality.first_name_variants(accounts)
    expected = variants_brute_force(names)
    assert {r[0] for r in expected} == {"zoé", "anna", "émile"}
    same_rows(result, expected)
    as_last_names = spark.createDataFrame([(i, 30, "VD", "F", n) for i, n in enumerate(names)], ACCOUNTS)
    same_rows(quality.last_name_variants(as_last_names), expected)


def test_country_code_repairs_brute_force(spark):
    # Made-up holder countries: exact, lower-case, padded, unknown, NULL and a code padded inside.
    lookup = [("VD", "Valdoria"), ("KE", "Kestrel Isles")]
    stored = ["VD", "vd", " KE ", "Ke", "ZZ", None, "V D", ""]
    accounts = spark.createDataFrame([(i, 30, c, "F", "L") for i, c in enumerate(stored)], ACCOUNTS)
    countries = spark.createDataFrame(lookup, "abbreviation string, country_full_name string")
    names = dict(lookup)
    expected = []
    for i, c in enumerate(stored):
        if c in names:
            continue
        fixed = c.strip(" ").upper() if c is not None else None
        expected.append((i, c, fixed if fixed in names else None, names.get(fixed)))
    result = quality.country_code_repairs(accounts, countries)
    assert [r for r in expected if r[2] is not None] == [(1, "vd", "VD", "Valdoria"), (2, " KE ", "KE", "Kestrel Isles"), (3, "Ke", "KE", "Kestrel Isles")]
    same_rows(result, expected)
