"""Reading the listing tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are plain ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions import parse_timestamp

BRONZE = "listing_snapshots"
LANDING = "landing_files"
RULES = "district_rules"
PARTNER = "partner_listings"

# The scraper's columns in the bronze table, in table order.
SCRAPER_COLUMNS = (
    "zpid", "extracted_at", "price", "priceChange", "bedrooms", "bathrooms", "livingArea",
    "lotAreaValue", "lotAreaUnit", "rentEstimate", "valueEstimate", "daysOnSite", "propertyType",
    "listingStatus", "listingSubType", "datePriceChanged", "latitude", "longitude", "address",
    "unit", "has3DModel", "hasImage", "hasVideo", "detailUrl", "country", "currency",
)
# Location and flag columns the feed added later; older files lack them.
OPTIONAL_COLUMNS = ("street_address", "city", "state", "zip_code", "vegas_district",
                    "is_fsba", "is_open_house")
# Stamped by the loader.
LINEAGE_COLUMNS = ("ingested_time", "snapshot_date", "source_file")
# Columns that identify a scraped listing state.
LOAD_KEY_COLUMNS = ("zpid", "extracted_at", "price")

# The UTC day of a load, by which a stored bronze table is partitioned.
LOAD_DAY = "load_day"

BRONZE_COLUMNS = SCRAPER_COLUMNS + OPTIONAL_COLUMNS + LINEAGE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows are parsed row by row (bronze text, CSV bodies).
_PARSED_TABLES = (BRONZE, LANDING)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder, with the columns of all its files.

    A parsed table whose scan yields fewer tasks than the cluster has cores
    (a small file with few row groups) is spread over all cores first; a
    large table already scans in many more partitions and is left as read.
    """
    df = spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name))
    if name in _PARSED_TABLES:
        df = spread(spark, df)
    return df


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze listing table, merging schemas so columns added later appear.

    Bronze is all text; any missing optional column is supplied as NULL.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return ensure_columns(df, BRONZE_COLUMNS)


def with_load_day(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the partition column of a table arranged by load day (NULL where the load time is no time)."""
    return bronze.withColumn(LOAD_DAY, F.to_date(parse_timestamp("ingested_time")))


def ensure_columns(df: DataFrame, columns, dtype: str = "string") -> DataFrame:
    """Add each listed column that is absent as a typed NULL."""
    missing = [c for c in columns if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast(dtype) for c in missing})
