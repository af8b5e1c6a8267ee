"""Column rules: ``Column -> Column`` functions built from Spark built-ins."""

from stratum.functions.dates import compact_date, compact_date_problem, null_if_after, whole_number
from stratum.functions.measures import int_div, measures_inconsistent, repaired_price, repaired_sales
from stratum.functions.text import (
    decode_codes,
    decode_synonyms,
    has_padding,
    line_break_label,
    match_key,
    normalise_code,
    split_composite_key,
    standardize_country,
    strip_carriage_returns,
    strip_key_prefix,
    strip_key_separators,
    trim_spaces,
)

__all__ = [
    "compact_date",
    "compact_date_problem",
    "decode_codes",
    "decode_synonyms",
    "has_padding",
    "int_div",
    "line_break_label",
    "match_key",
    "measures_inconsistent",
    "normalise_code",
    "null_if_after",
    "repaired_price",
    "repaired_sales",
    "split_composite_key",
    "standardize_country",
    "strip_carriage_returns",
    "strip_key_prefix",
    "strip_key_separators",
    "trim_spaces",
    "whole_number",
]
