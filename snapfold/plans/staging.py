"""Staging: type, clean and enrich every bronze row into the staged listing contract.

One output row per bronze row, built only from column expressions plus the
keyword classification, so staging is a map-only stage: the listings are
never shuffled. Cells that cannot be parsed become NULL in the staged row
and are reported, with their column, by :func:`parse_errors`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions import (
    address_parts, clean_text, embedded_flag, epoch_millis, normalize_area, parse_boolean,
    parse_coordinate, parse_decimal, parse_integer, parse_snapshot_date, parse_timestamp,
    surrogate_key,
)
from snapfold.operators.classify import keyword_classify
from snapfold.sources.tables import BRONZE_COLUMNS, OPTIONAL_COLUMNS, ensure_columns

# Used when neither an explicit district, a keyword nor a city is known.
DEFAULT_DISTRICT = "Las Vegas"

# Accepted values of the two categorical columns (exact, case-sensitive).
ACCEPTED_LISTING_STATUS = ("FOR_SALE", "SOLD", "PENDING", "FOR_RENT", "OFF_MARKET")
ACCEPTED_PROPERTY_TYPE = ("SINGLE_FAMILY", "CONDO", "TOWNHOUSE", "MULTI_FAMILY", "LOT", "MOBILE", "COOP")

STAGED_SCHEMA = [
    ("source_property_id", "string"), ("snapshot_date", "date"), ("extracted_at", "timestamp"),
    ("ingested_time", "timestamp"), ("source_file_key", "string"), ("price", "decimal(18,2)"),
    ("price_change", "decimal(18,2)"), ("bedrooms", "int"), ("bathrooms", "decimal(18,2)"),
    ("living_area", "decimal(18,2)"), ("normalized_lot_area_unit", "string"),
    ("normalized_lot_area_value", "decimal(20,4)"), ("rent_estimate", "decimal(18,2)"),
    ("value_estimate", "decimal(18,2)"), ("days_on_site", "int"), ("property_type", "string"),
    ("listing_status", "string"), ("street_address", "string"), ("city", "string"),
    ("state", "string"), ("zip_code", "string"), ("vegas_district", "string"),
    ("latitude", "decimal(13,10)"), ("longitude", "decimal(13,10)"), ("has_3d_model", "boolean"),
    ("has_image", "boolean"), ("has_video", "boolean"), ("is_fsba", "boolean"),
    ("is_open_house", "boolean"), ("date_price_changed_at", "timestamp"), ("property_sk", "string"),
]
STAGED_COLUMNS = [name for name, _ in STAGED_SCHEMA]

# Bronze numeric columns: (bronze name, staged name).
DECIMAL_COLUMNS = (("price", "price"), ("priceChange", "price_change"), ("bathrooms", "bathrooms"),
                   ("livingArea", "living_area"), ("rentEstimate", "rent_estimate"),
                   ("valueEstimate", "value_estimate"))
INTEGER_COLUMNS = (("bedrooms", "bedrooms"), ("daysOnSite", "days_on_site"))
COORDINATE_COLUMNS = ("latitude", "longitude")
TIMESTAMP_COLUMNS = ("extracted_at", "ingested_time")
# Lot area is parsed with more scale so acres convert before rounding.
LOT_PRECISION = (28, 16)


def _enriched(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged columns plus the internal ``_district_source`` column."""
    src = ensure_columns(bronze, BRONZE_COLUMNS)
    address = clean_text("address")
    parsed = address_parts(address)
    explicit_street = clean_text("street_address")
    typed = src.select(
        clean_text("zpid", blank_to_null=True).alias("source_property_id"),
        parse_snapshot_date("snapshot_date").alias("snapshot_date"),
        parse_timestamp("extracted_at").alias("extracted_at"),
        parse_timestamp("ingested_time").alias("ingested_time"),
        clean_text("source_file").alias("source_file_key"),
        *[parse_decimal(raw).alias(out) for raw, out in DECIMAL_COLUMNS],
        *[parse_integer(raw).alias(out) for raw, out in INTEGER_COLUMNS],
        parse_decimal("lotAreaValue", *LOT_PRECISION).alias("_lot_value"),
        clean_text("lotAreaUnit", blank_to_null=True).alias("_lot_unit"),
        clean_text("propertyType").alias("property_type"),
        clean_text("listingStatus").alias("listing_status"),
        address.alias("_address"),
        F.coalesce(explicit_street, parsed["street_address"]).alias("street_address"),
        F.coalesce(clean_text("city", blank_to_null=True), parsed["city"]).alias("city"),
        F.coalesce(clean_text("state", blank_to_null=True), parsed["state"]).alias("state"),
        F.coalesce(clean_text("zip_code", blank_to_null=True), parsed["zip_code"]).alias("zip_code"),
        clean_text("vegas_district", blank_to_null=True).alias("_explicit_district"),
        *[parse_coordinate(c).alias(c) for c in COORDINATE_COLUMNS],
        parse_boolean("has3DModel").alias("has_3d_model"),
        parse_boolean("hasImage").alias("has_image"),
        parse_boolean("hasVideo").alias("has_video"),
        embedded_flag("is_fsba", clean_text("listingSubType", blank_to_null=True), "is_fsba").alias("is_fsba"),
        embedded_flag("is_open_house", clean_text("listingSubType", blank_to_null=True),
                      "is_openhouse").alias("is_open_house"),
        epoch_millis(clean_text("datePriceChanged", blank_to_null=True)).alias("date_price_changed_at"),
    )
    classified = keyword_classify(typed, F.col("_address"), rules, "_keyword_district")
    city_fallback = F.nullif(F.trim(F.col("city")), F.lit(""))
    lot_value, lot_unit = normalize_area(F.col("_lot_value"), F.col("_lot_unit"))
    return classified.select(
        *[F.col(c) for c in STAGED_COLUMNS[:10]],
        lot_unit.alias("normalized_lot_area_unit"),
        lot_value.alias("normalized_lot_area_value"),
        "rent_estimate", "value_estimate", "days_on_site", "property_type", "listing_status",
        "street_address", "city", "state", "zip_code",
        F.coalesce("_explicit_district", "_keyword_district", city_fallback,
                   F.lit(DEFAULT_DISTRICT)).alias("vegas_district"),
        "latitude", "longitude", "has_3d_model", "has_image", "has_video", "is_fsba",
        "is_open_house", "date_price_changed_at",
        surrogate_key("source_property_id", "snapshot_date").alias("property_sk"),
        F.when(F.col("_explicit_district").isNotNull(), F.lit("explicit"))
         .when(F.col("_keyword_district").isNotNull(), F.lit("keyword"))
         .when(city_fallback.isNotNull(), F.lit("city"))
         .otherwise(F.lit("default")).alias("_district_source"),
    )


def stage_listings(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """The 31-column staged listing contract, one row per bronze row.

    ``rules`` is the lower-cased keyword lookup from
    :func:`snapfold.sources.seed.seed_lookup`. Optional bronze columns that
    are absent are supplied as NULL.
    """
    return _enriched(bronze, rules).select(*STAGED_COLUMNS)


def district_coverage(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """How staged rows got their district: explicit, keyword, city or default."""
    return (_enriched(bronze, rules)
            .groupBy("vegas_district", F.col("_district_source").alias("district_source"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("source_property_id").alias("listings")))


def _error_checks() -> list[tuple[str, Column]]:
    """(bronze column, predicate that the non-NULL cell failed to parse)."""
    checks = []
    for raw, _ in DECIMAL_COLUMNS:
        checks.append((raw, parse_decimal(raw).isNull()))
    # An area can also be too large once it is in square feet.
    checks.append(("lotAreaValue", normalize_area(parse_decimal("lotAreaValue", *LOT_PRECISION), F.trim("lotAreaUnit"))[0].isNull()))
    for raw, _ in INTEGER_COLUMNS:
        checks.append((raw, parse_integer(raw).isNull()))
    for raw in COORDINATE_COLUMNS:
        checks.append((raw, (F.trim(F.col(raw)) != "") & parse_coordinate(raw).isNull()))
    checks.append(("snapshot_date", parse_snapshot_date("snapshot_date").isNull()))
    for raw in TIMESTAMP_COLUMNS:
        checks.append((raw, parse_timestamp(raw).isNull()))
    return checks


def parse_errors(bronze: DataFrame) -> DataFrame:
    """Every bronze cell staging cannot parse: one row per (row, column).

    NULL cells never count; flags, epoch text and categories never count.
    ``raw_value`` is the untrimmed cell. Map-only: one pass over bronze.
    """
    src = ensure_columns(bronze, BRONZE_COLUMNS)
    checks = _error_checks()
    any_failed = F.lit(False)
    for raw, failed in checks:
        any_failed = any_failed | F.coalesce(F.col(raw).isNotNull() & failed, F.lit(False))
    cells = F.array(*[F.when(F.col(raw).isNotNull() & failed,
                             F.struct(F.lit(raw).alias("column_name"), F.col(raw).alias("raw_value")))
                      for raw, failed in checks])
    return (src.where(any_failed)
            .select("source_file", "zpid", "extracted_at", F.explode(cells).alias("_e"))
            .where(F.col("_e").isNotNull())
            .select("source_file", "zpid", "extracted_at", "_e.column_name", "_e.raw_value"))


def accepted_value_violations(staged: DataFrame) -> DataFrame:
    """Staged status and type values outside the accepted lists, with counts.

    Exact comparison: case matters, blank fails, NULL passes.
    """
    pairs = F.array(
        F.struct(F.lit("listing_status").alias("column_name"), F.col("listing_status").alias("value"),
                 F.col("listing_status").isin(*ACCEPTED_LISTING_STATUS).alias("ok")),
        F.struct(F.lit("property_type").alias("column_name"), F.col("property_type").alias("value"),
                 F.col("property_type").isin(*ACCEPTED_PROPERTY_TYPE).alias("ok")),
    )
    return (staged.select(F.explode(pairs).alias("p"))
            .where(F.col("p.value").isNotNull() & ~F.col("p.ok"))
            .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


__all__ = ["stage_listings", "parse_errors", "district_coverage", "accepted_value_violations",
           "STAGED_COLUMNS", "STAGED_SCHEMA", "ACCEPTED_LISTING_STATUS", "ACCEPTED_PROPERTY_TYPE",
           "OPTIONAL_COLUMNS", "DEFAULT_DISTRICT"]
