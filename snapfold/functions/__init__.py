"""Column expressions built from Spark built-ins only."""

from snapfold.functions.location import (
    SURROGATE_NULL, address_parts, date_key, normalize_area, surrogate_key,
)
from snapfold.functions.parse import (
    FALSE_TOKENS, NA_TOKENS, TRUE_TOKENS, clean_text, embedded_flag, epoch_millis,
    na_to_null, number_text, parse_boolean, parse_coordinate, parse_decimal, parse_integer,
    parse_snapshot_date, parse_timestamp,
)

__all__ = [
    "SURROGATE_NULL", "address_parts", "date_key", "normalize_area", "surrogate_key",
    "FALSE_TOKENS", "NA_TOKENS", "TRUE_TOKENS", "clean_text", "embedded_flag", "epoch_millis",
    "na_to_null", "number_text", "parse_boolean", "parse_coordinate", "parse_decimal",
    "parse_integer", "parse_snapshot_date", "parse_timestamp",
]
