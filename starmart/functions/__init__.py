"""Column expressions: text cleanup, parsing, calendar and rounded aggregates."""

from starmart.functions.dates import (
    date_key,
    date_key_or_unknown,
    day_of_week,
    days_between,
    is_weekend,
    key_month,
    key_to_date,
    key_year,
    month_name,
    month_start,
    seconds_between,
    weekday_name,
)
from starmart.functions.numeric import exact_mean, flag_pct, money_sum, ratio_pct
from starmart.functions.parse import is_valid, parse_as, parse_int, parse_money, parse_timestamp
from starmart.functions.text import clean_text, missing, pad_zip, trim_field

__all__ = [
    "clean_text",
    "date_key",
    "date_key_or_unknown",
    "day_of_week",
    "days_between",
    "exact_mean",
    "flag_pct",
    "is_valid",
    "is_weekend",
    "key_month",
    "key_to_date",
    "key_year",
    "missing",
    "money_sum",
    "month_name",
    "month_start",
    "pad_zip",
    "parse_as",
    "parse_int",
    "parse_money",
    "parse_timestamp",
    "ratio_pct",
    "seconds_between",
    "trim_field",
    "weekday_name",
]
