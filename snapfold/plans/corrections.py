"""Corrections that deliveries bring for scrapes already in bronze.

The loader skips a row whose load key bronze holds, whatever its other cells
say. A feed that re-sends a scrape with a mended cell therefore loses the
correction; this report lists such cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions import clean_text, epoch_millis, parse_boolean, parse_coordinate, parse_decimal, parse_integer, parse_timestamp
from snapfold.plans.ingest import load_key, parse_deliveries
from snapfold.plans.staging import COORDINATE_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS, LOT_PRECISION
from snapfold.sources.tables import LINEAGE_COLUMNS, LOAD_DAY, LOAD_KEY_COLUMNS

#: Columns that are not compared: the load key, the loader's own columns, and the link, which is new with each scrape.
NOT_COMPARED = {*LOAD_KEY_COLUMNS, *LINEAGE_COLUMNS, LOAD_DAY, "detailUrl"}

_PARSERS = {
    **{raw: parse_decimal for raw, _ in DECIMAL_COLUMNS},
    **{raw: parse_integer for raw, _ in INTEGER_COLUMNS},
    **{raw: parse_coordinate for raw in COORDINATE_COLUMNS},
    **{raw: parse_boolean for raw in ("has3DModel", "hasImage", "hasVideo", "is_fsba", "is_open_house")},
    "lotAreaValue": lambda c: parse_decimal(c, *LOT_PRECISION),
    "datePriceChanged": epoch_millis,
}


def _comparable(column: str) -> Column:
    """The cell's meaning as text: its parsed value, or its trimmed text in lower case; blank and unparseable are NULL."""
    parse = _PARSERS.get(column, lambda c: F.lower(clean_text(c, blank_to_null=True)))
    return parse(column).cast("string")


def _cells(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per row and column: column_name, value (comparable) and raw (trimmed text), beside the load key."""
    key = F.to_json(load_key(F.col("zpid"), F.col("extracted_at"), F.col("price")))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _comparable(c).alias("value"),
                               clean_text(c, blank_to_null=True).alias("raw")) for c in columns])
    return rows.select(*keep, key.alias("_key"), F.explode(cells).alias("_c")).select(*keep, "_key", "_c.*")


def landing_corrections_lost(landing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Cells of landing rows whose value none of the bronze rows with the same load key has.

    The bronze side is reduced to the delivered scrapes and to one row per load
    key and column before the join, so a scrape that bronze holds many times
    costs no more than another.
    """
    rows = parse_deliveries(landing, None).rows
    columns = [c for c in rows.columns if c in bronze.columns and c not in NOT_COMPARED]
    rows = rows.withColumns({"source_property_id": clean_text("zpid", blank_to_null=True), "_at": parse_timestamp("extracted_at")})
    delivered = _cells(rows, columns, ["delivery_id", "source_property_id", "_at"]).where(F.col("value").isNotNull()).distinct()
    held = (_cells(bronze, columns, []).join(delivered.select("_key").distinct(), "_key", "left_semi")
            .groupBy("_key", "column_name").agg(F.collect_set("value").alias("_values"), F.collect_set("raw").alias("_raws")))
    lost = delivered.join(held, ["_key", "column_name"]).where(~F.array_contains("_values", F.col("value")))
    return (lost.groupBy("delivery_id", "source_property_id", F.col("_at").alias("extracted_at"), "column_name", F.col("raw").alias("new_value"))
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_raws")))).alias("held_values")))
