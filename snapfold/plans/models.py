"""The listing star schema as pure DataFrame functions.

Each function rebuilds its model from its inputs; the incremental jobs in
:mod:`snapfold.plans.pipeline` write the same results table by table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.calendar import calendar_parts, date_spine
from snapfold.operators.latest import Desc, latest_by_partition, latest_per_key
from snapfold.plans.staging import STAGED_COLUMNS

# Newest staged row per property-day: last load first, then last scrape,
# then highest price.
HISTORY_ORDER = ["ingested_time", "extracted_at", "price"]
# Newest snapshot per property for the latest-listing view.
LATEST_ORDER = ["snapshot_date", "extracted_at", "ingested_time"]
# Most recently loaded row per property for the property dimension.
DIM_PROPERTY_ORDER = ["ingested_time", "extracted_at", "snapshot_date"]
# Newest fact row per property: a NULL snapshot date ranks first.
FACT_LATEST_ORDER = [Desc("snapshot_date", nulls_first=True), "digested_time"]

DIM_PROPERTY_COLUMNS = ["property_id", "source_property_id", "street_address", "city", "state",
                        "zip_code", "vegas_district", "latitude", "longitude", "property_type"]
FACT_COLUMNS = ["property_id", "snapshot_date", "digested_time", "price", "value_estimate",
                "rent_estimate", "bedrooms", "bathrooms", "living_area", "normalized_lot_area_value",
                "normalized_lot_area_unit", "days_on_site", "listing_status"]
FACT_KEYS = ["property_id", "snapshot_date"]
FACT_SCHEMA = [("property_id", "string"), ("snapshot_date", "date"), ("digested_time", "timestamp"),
               ("price", "decimal(18,2)"), ("value_estimate", "decimal(18,2)"),
               ("rent_estimate", "decimal(18,2)"), ("bedrooms", "int"), ("bathrooms", "decimal(18,2)"),
               ("living_area", "decimal(18,2)"), ("normalized_lot_area_value", "decimal(20,4)"),
               ("normalized_lot_area_unit", "string"), ("days_on_site", "int"), ("listing_status", "string")]


def history_from_staged(staged: DataFrame, files_per_day: int | None = None) -> DataFrame:
    """One row per property_sk (property and snapshot day): the newest load.

    With ``files_per_day`` the rows are laid out to be written by snapshot day.
    """
    if files_per_day:
        return latest_by_partition(staged, "snapshot_date", files_per_day, "property_sk", HISTORY_ORDER)
    return latest_per_key(staged, ["property_sk"], HISTORY_ORDER)


def conform_history(df: DataFrame) -> DataFrame:
    """History columns in contract order, keeping any added columns after them."""
    extra = [c for c in df.columns if c not in STAGED_COLUMNS]
    return df.select(*STAGED_COLUMNS, *extra)


def listing_latest(history: DataFrame) -> DataFrame:
    """Each property's newest snapshot; NULL ids form one group; row_num is 1."""
    latest = latest_per_key(history.select(*STAGED_COLUMNS), ["source_property_id"], LATEST_ORDER)
    return latest.select(*STAGED_COLUMNS, F.lit(1).cast("int").alias("row_num"))


def dim_property(history: DataFrame) -> DataFrame:
    """Type 1 property dimension from each property's most recently loaded row."""
    cols = ["source_property_id", "street_address", "city", "state", "zip_code", "vegas_district",
            "latitude", "longitude", "property_type", "ingested_time", "extracted_at", "snapshot_date"]
    newest = latest_per_key(history.select(*cols), ["source_property_id"], DIM_PROPERTY_ORDER)
    return newest.select(F.col("source_property_id").alias("property_id"), *DIM_PROPERTY_COLUMNS[1:])


def dim_date(history: DataFrame) -> DataFrame:
    """Gap-free calendar over the history's snapshot dates: date_day, year, month, day."""
    return calendar_parts(date_spine(history, "snapshot_date"))


def fact_from_history(history: DataFrame) -> DataFrame:
    """Snapshot fact rows: keys, load time and the measures of each history row."""
    return history.select(
        F.col("source_property_id").alias("property_id"), "snapshot_date",
        F.col("ingested_time").alias("digested_time"), *FACT_COLUMNS[3:])


def fact_latest(fact: DataFrame) -> DataFrame:
    """Each property's newest fact row (NULL dates first, then latest load)."""
    return latest_per_key(fact.select(*FACT_COLUMNS), ["property_id"], FACT_LATEST_ORDER)


def star_join(fact: DataFrame, dim_prop: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Fact rows with their property and calendar attributes (left joins).

    The calendar has one row per day of the data's span, so it is broadcast;
    the property dimension grows with the data and is joined by key.
    """
    props = dim_prop.select("property_id", "street_address", "city", "state", "zip_code",
                            "vegas_district", "latitude", "longitude", "property_type")
    days = dim_day.select(F.col("date_day").alias("_day"), "year", "month", "day")
    joined = (fact.select(*FACT_COLUMNS)
              .join(props, "property_id", "left")
              .join(F.broadcast(days), F.col("snapshot_date") == F.col("_day"), "left"))
    return joined.select(*FACT_COLUMNS, "street_address", "city", "state", "zip_code",
                         "vegas_district", "latitude", "longitude", "property_type",
                         "year", "month", "day")
