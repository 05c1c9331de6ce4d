"""Column expressions that turn raw CSV text into typed values.

Every function takes and returns a ``Column`` built only from Spark
built-ins, so the work stays inside whole-stage code generation. Parsing
uses ``try_cast`` and ``try_to_timestamp``: a malformed cell becomes NULL
instead of failing the job, and :func:`snapfold.plans.staging.parse_errors`
reports which cells those were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Tokens that read as a boolean after trimming and lower-casing.
TRUE_TOKENS = ("true", "t", "1", "yes", "y")
FALSE_TOKENS = ("false", "f", "0", "no", "n")

# Cells treated as missing when CSV text is loaded.
NA_TOKENS = ("", "NA", "N/A", "nan", "NaN", "null")

_EIGHT_DIGITS = r"^\d{8}$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_UNSIGNED_NUMBER = r"^\d+(\.\d+)?$"
_OFFSET_SUFFIX = r"[T ]\d{2}:\d{2}.*(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str, blank_to_null: bool = False) -> Column:
    """Trim spaces; optionally turn a blank result into NULL."""
    trimmed = F.trim(_c(col))
    return F.nullif(trimmed, F.lit("")) if blank_to_null else trimmed


def number_text(col: Column | str) -> Column:
    """Trimmed text with every thousands comma removed."""
    return F.replace(F.trim(_c(col)), F.lit(","), F.lit(""))


def parse_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Number text (commas allowed) as a decimal; anything else gives NULL."""
    return number_text(col).try_cast(DecimalType(precision, scale))


def parse_integer(col: Column | str) -> Column:
    """Number text as an int; a non-zero fraction or a non-number gives NULL."""
    exact = number_text(col).try_cast(DecimalType(38, 10))
    return F.when(exact == F.floor(exact), exact.try_cast("int"))


def parse_coordinate(col: Column | str) -> Column:
    """Coordinate text as decimal(13,10); blank or malformed gives NULL."""
    return F.nullif(number_text(col), F.lit("")).try_cast(DecimalType(13, 10))


def parse_snapshot_date(col: Column | str) -> Column:
    """Eight digits read as yyyyMMdd, otherwise yyyy-MM-dd; else NULL."""
    text = F.trim(_c(col))
    return (F.when(text.rlike(_EIGHT_DIGITS), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))
            .when(text.rlike(_ISO_DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")))


def parse_timestamp(col: Column | str) -> Column:
    """Timestamp text with an optional UTC offset; without one it is UTC.

    The offset-less case gets an explicit ``Z`` so the result does not
    depend on the session time zone.
    """
    text = F.trim(_c(col))
    with_zone = F.when(text.rlike(_OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def parse_boolean(col: Column | str) -> Column:
    """Flag text in any case: true tokens, false tokens, otherwise NULL."""
    token = F.lower(F.trim(_c(col)))
    return (F.when(token.isin(*TRUE_TOKENS), F.lit(True))
            .when(token.isin(*FALSE_TOKENS), F.lit(False)))


def embedded_flag(explicit: Column | str, blob: Column | str, key: str) -> Column:
    """An explicit flag if recognised, else the flag written inside a dict-like text.

    The text is lower-cased; the key must be followed by non-alphanumerics
    and then a true (checked first) or false token.
    """
    text = F.lower(F.coalesce(_c(blob), F.lit("")))
    true_pattern = key + "[^a-z0-9]*(" + "|".join(TRUE_TOKENS) + ")"
    false_pattern = key + "[^a-z0-9]*(" + "|".join(FALSE_TOKENS) + ")"
    from_text = (F.when(text.rlike(true_pattern), F.lit(True))
                 .when(text.rlike(false_pattern), F.lit(False)))
    return F.coalesce(parse_boolean(explicit), from_text)


def epoch_millis(col: Column | str) -> Column:
    """Unsigned Unix milliseconds (fraction allowed) as a timestamp; else, or out of range, NULL."""
    text = F.trim(_c(col))
    micros = F.try_multiply(text.try_cast(DecimalType(38, 6)), F.lit(1000)).try_cast("long")
    return F.when(text.rlike(_UNSIGNED_NUMBER), F.timestamp_micros(micros))


def is_timestamp_text(col: Column | str) -> Column:
    """True when the text parses as a timestamp (NULL stays NULL)."""
    return parse_timestamp(col).isNotNull()


def na_to_null(col: Column | str) -> Column:
    """Treat empty and NA-like cells of CSV text as missing."""
    c = _c(col)
    return F.when(~c.isin(*NA_TOKENS), c)
