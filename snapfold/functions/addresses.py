"""One spelling for every way in which feeds write the address of a place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.parse import _c

# Standard abbreviations of common US street suffixes (USPS) and the other spellings of each.
STREET_SUFFIXES = {
    "st": "street", "ave": "avenue|av", "dr": "drive", "blvd": "boulevard", "ct": "court", "ln": "lane", "pl": "place",
    "rd": "road", "trl": "trail", "pkwy": "parkway", "cir": "circle", "ter": "terrace", "hwy": "highway",
}

#: What follows the street in 'street[ unit], city, st[ zip]'.
_END = r", [^,]+, [a-z]{2}(?: \d{5})?$"
#: A unit in any spelling: 'apt 4', 'unit #4', '#4'.
_UNIT = r"(?:(?:unit|apartment|apt|suite|ste)(?:\b|(?=\d))\.? ?#? ?|# ?)"


def canonical_address(address: Column | str, unit: Column | str | None = None) -> Column:
    """``<Street>[ Unit <u>], <City>, <ST>[ <zip5>]``, the same for every spelling of one place.

    Case, extra spaces, the spelling of the street suffix, zip+4 and the way a
    unit is written make no difference. ``unit`` is used where the address
    itself names none; there a bare '4' is a unit too. Text of another form is
    only tidied (spaces and case). NULL and blank give NULL.
    """
    steps = [(r"\s+", " "), (" ?, ?", ", "), (r"^[ ,]+|[ ,]+$", ""), (r"( \d{5})-?\d{4}$", "$1"),
             (rf"[ ,]+{_UNIT}([0-9a-z][0-9a-z-]*)(?={_END})", " unit $1")]
    text = F.lower(_c(address))
    for pattern, written in steps:
        text = F.regexp_replace(text, pattern, written)
    if unit is not None:
        number = F.regexp_extract(F.lower(F.trim(_c(unit))), rf"^{_UNIT}?([0-9a-z][0-9a-z-]*)$", 1)
        added = F.concat(F.lit("$1 unit "), F.nullif(number, F.lit("")), F.lit("$2"))
        text = F.regexp_replace(text, F.lit(rf"^((?:(?! unit )[^,])+)({_END[:-1]})$"), F.coalesce(added, F.lit("$1$2")))
    for short, others in STREET_SUFFIXES.items():
        text = F.regexp_replace(text, rf" (?:{others})(?=(?: unit [0-9a-z-]+)?{_END})", f" {short}")
    state = r"(, [a-z]{2}(?: \d{5})?)$"
    return F.nullif(F.concat(F.initcap(F.regexp_replace(text, state, "")), F.upper(F.regexp_extract(text, state, 1))), F.lit(""))
