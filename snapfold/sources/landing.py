"""Parsing landing CSV deliveries held as text in a table.

A delivery row carries a whole CSV file (header plus data lines) in its
``body``. Bodies are split into records, which may run over several lines
where a quoted field holds line breaks, and each record is parsed by Spark's
own CSV parser (``from_csv``) on the executors. Columns are matched to the
header by name per delivery (header order varies between feeds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions import na_to_null

#: multiLine and lineSep keep line breaks inside quoted fields as they are.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "multiLine": "true", "lineSep": "\n"}

#: One CSV record with its line end. A quote opens a quoted field only at the field's start; one that
#: never closes is ordinary text.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,\n]*+|[^,\n]*+)'
RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"


def _field_schema(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))


def header_width(landing: DataFrame) -> int:
    """Greatest number of comma-separated fields in any delivery's first record.

    An upper bound on the column count (quoted commas only add), read as a
    single aggregate.
    """
    first = F.regexp_extract("body", RECORD, 0)
    w = landing.agg(F.max(F.size(F.split(first, ","))).alias("w")).collect()[0]["w"]
    return max(int(w or 1), 1)


def _as_array(parsed: Column, width: int) -> Column:
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def delivery_lines(landing: DataFrame, width: int) -> DataFrame:
    """One row per non-empty record: delivery columns, ``line_no`` (0 = header) and ``fields``.

    ``fields`` is the record parsed as CSV into an array of ``width`` strings
    (absent trailing fields are NULL). Records may end in ``\\n`` or ``\\r\\n``;
    line breaks inside a quoted field belong to the field.
    """
    records = F.regexp_extract_all("body", F.lit(RECORD), F.lit(0))
    lines = (landing.select("delivery_id", "file_key", "arrived_at", F.posexplode(records).alias("line_no", "line"))
             .withColumn("line", F.regexp_replace("line", r"\r?\n\z", ""))
             .where(F.col("line") != ""))
    parsed = F.from_csv(F.col("line"), _field_schema(width), CSV_OPTIONS)
    return lines.select("delivery_id", "file_key", "arrived_at", "line_no",
                        _as_array(parsed, width).alias("fields"))


def split_header(lines: DataFrame) -> DataFrame:
    """Attach each delivery's header (array of names) to its data lines.

    Returns the data lines (``line_no > 0``) with ``header``; the header is
    the delivery's first line, joined back by delivery id.
    """
    headers = (lines.where(F.col("line_no") == 0)
               .select(F.col("delivery_id").alias("_hid"), F.col("fields").alias("header")))
    data = lines.where(F.col("line_no") > 0)
    return data.join(headers, F.col("delivery_id") == F.col("_hid"), "inner").drop("_hid")


def headers(lines: DataFrame) -> DataFrame:
    """One row per delivery with its header names (NULL padding removed)."""
    return (lines.where(F.col("line_no") == 0)
            .select("delivery_id", "file_key", "arrived_at",
                    F.filter("fields", lambda x: x.isNotNull()).alias("header")))


def column_value(name: str) -> Column:
    """The value of column ``name`` in a data line, by its header position; NA-like text is NULL."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return na_to_null(F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int"))))
