"""Column functions shared by the operators: typing feed text, cutting UTC days, splitting lists."""

from frameyard.functions.dates import date_key, day_end, utc_date, utc_month
from frameyard.functions.parsing import (
    is_iso_timestamp,
    parse_bool,
    parse_timestamp,
    typed_bool_or_fail,
    typed_timestamp_or_fail,
)
from frameyard.functions.text import casefold_trim, split_names

__all__ = [
    "casefold_trim",
    "date_key",
    "day_end",
    "is_iso_timestamp",
    "parse_bool",
    "parse_timestamp",
    "split_names",
    "typed_bool_or_fail",
    "typed_timestamp_or_fail",
    "utc_date",
    "utc_month",
]
