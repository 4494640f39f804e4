"""Column expressions shared by the reports: booking dates, money and holder-name keys."""

from ledgerspark.functions.dates import booking_date, booking_year, year_bounds
from ledgerspark.functions.money import money, money_total, rounded_mean, rounded_mean_sql, to_double
from ledgerspark.functions.text import name_key

__all__ = [
    "booking_date",
    "booking_year",
    "money",
    "money_total",
    "name_key",
    "rounded_mean",
    "rounded_mean_sql",
    "to_double",
    "year_bounds",
]
