"""Address, area and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from snapfold.functions.parse import _c

# Written in place of a NULL part when a surrogate key is hashed, so that a
# NULL and the text 'null' give different keys.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

ADDRESS_SEPARATOR = ", "
SQFT_PER_ACRE = 43560


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case md5 hex of the parts joined by '-', NULL parts replaced."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def address_parts(address: Column | str) -> dict[str, Column]:
    """Split 'street, city, ST zip' into its parts.

    The separator is exactly comma-space. Street is part 1, or the whole
    address when there is no separator; city is part 2 (untrimmed), NULL
    without a separator; state and zip are the first two space-separated
    tokens of part 3, blank giving NULL. A unit written as its own part
    shifts the later fields, as the raw feed does.
    """
    addr = _c(address)
    has_sep = F.instr(addr, ADDRESS_SEPARATOR) > 0
    part3 = F.split_part(addr, F.lit(ADDRESS_SEPARATOR), F.lit(3))
    return {
        "street_address": F.when(has_sep, F.split_part(addr, F.lit(ADDRESS_SEPARATOR), F.lit(1)))
                           .otherwise(addr),
        "city": F.when(has_sep, F.split_part(addr, F.lit(ADDRESS_SEPARATOR), F.lit(2))),
        "state": F.nullif(F.split_part(part3, F.lit(" "), F.lit(1)), F.lit("")),
        "zip_code": F.nullif(F.split_part(part3, F.lit(" "), F.lit(2)), F.lit("")),
    }


def normalize_area(value: Column | str, unit: Column | str) -> tuple[Column, Column]:
    """Convert acres to square feet (rounded to 2 places); a NULL unit means sqft.

    Returns ``(value decimal(20,4), unit string)``. Other units pass through.
    An area too large for the type gives NULL.
    """
    v, u = _c(value), _c(unit)
    is_acre = F.lower(u).contains("acre")
    out_value = (F.when(is_acre & v.isNotNull(), F.round(F.try_multiply(v, F.lit(SQFT_PER_ACRE)), 2))
                 .otherwise(v).try_cast(DecimalType(20, 4)))
    out_unit = F.when(is_acre, F.lit("sqft")).otherwise(F.coalesce(u, F.lit("sqft")))
    return out_value, out_unit


def date_key(col: Column | str) -> Column:
    """A date as its yyyymmdd integer."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")
