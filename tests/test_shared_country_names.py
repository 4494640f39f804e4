"""Countries are told apart by code, also where two codes have one display name."""

from __future__ import annotations

from ledgerspark.plans import reports


def test_richest_per_country_keeps_codes_apart(spark):
    accounts = spark.createDataFrame([(1, 30, "AA", "Ann", "A"), (2, 30, "BB", "Bob", "B")], "id long, age int, country string, first_name string, last_name string")
    tx = spark.sql("SELECT * FROM VALUES (1L, CAST(5 AS DECIMAL(18,2))), (2L, CAST(7 AS DECIMAL(18,2))) AS t(id, amount)")
    countries = spark.createDataFrame([("AA", "Same"), ("BB", "Same")], "abbreviation string, country_full_name string")
    rows = {tuple(r) for r in reports.richest_per_country(tx, accounts, countries).collect()}
    assert rows == {("Ann", "A", 5.0, "Same"), ("Bob", "B", 7.0, "Same")}
