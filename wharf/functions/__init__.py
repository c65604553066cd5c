"""Column-level cleaning functions; each is a native Spark expression."""

from wharf.functions.codes import clean_label, code_prefix, extract_fields, postal_department, recode, split_field
from wharf.functions.dates import add_days, completed_years, iso_month, normalize_dates, parse_date, year_of
from wharf.functions.numbers import (
    currency_amount,
    exact_mean_rounded,
    extract_number,
    keep_numeric,
    plain_amount,
    round_half_up,
    round_measure,
    to_double,
    to_int,
)
from wharf.functions.records import (decode_mixed, fields_to_json, is_latin1, repair_mojibake, stable_name,
                                    timestamp_text)

__all__ = [
    "add_days",
    "clean_label",
    "code_prefix",
    "completed_years",
    "currency_amount",
    "decode_mixed",
    "exact_mean_rounded",
    "extract_fields",
    "extract_number",
    "fields_to_json",
    "is_latin1",
    "iso_month",
    "keep_numeric",
    "normalize_dates",
    "parse_date",
    "plain_amount",
    "postal_department",
    "recode",
    "repair_mojibake",
    "round_half_up",
    "round_measure",
    "split_field",
    "stable_name",
    "timestamp_text",
    "to_double",
    "to_int",
    "year_of",
]
