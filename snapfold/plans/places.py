"""Which listings, on one site or on two, denote the same place.

Two listings are linked when they share a canonical address with a zip code or
an exact pair of coordinates. Both are written as text keys, so one table of
(listing, place key) rows serves the clusters and the price comparison, and a
place posted thousands of times costs one row per posting, never one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions import parse_coordinate
from snapfold.functions.addresses import canonical_address
from snapfold.operators.graph import connected_components


def address_standardization(bronze: DataFrame) -> DataFrame:
    """Each distinct raw address and unit with its canonical form, and the bronze rows and listings that use it."""
    unit = F.col("unit") if "unit" in bronze.columns else F.lit(None).cast("string")
    return (bronze.select("address", unit.alias("unit"), canonical_address("address", unit).alias("canonical_address"),
                          F.nullif(F.trim("zpid"), F.lit("")).alias("_id"))
            .groupBy("address", "unit", "canonical_address")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("listings")))


def place_keys(listings: DataFrame, listing: Column, unit: Column | None = None) -> DataFrame:
    """Distinct (listing, kind, place) rows: 'address' and 'coordinates' keys of every row of each listing.

    An address counts only with its five-digit zip code, coordinates only as a
    complete pair that parses; blank or NULL listings have no keys.
    """
    point = F.concat(parse_coordinate("latitude").cast("string"), F.lit(" "), parse_coordinate("longitude").cast("string"))
    # A listing repeats its address in every snapshot; each spelling is parsed once.
    rows = listings.select(listing.alias("listing"), "address", (F.lit(None) if unit is None else unit).cast("string").alias("unit"),
                           point.alias("point")).where(F.col("listing").isNotNull()).distinct()
    keys = F.array(F.struct(F.lit("address").alias("kind"), F.col("address").alias("place")),
                   F.struct(F.lit("coordinates").alias("kind"), F.col("point").alias("place")))
    return (rows.select("listing", canonical_address("address", None if unit is None else "unit").alias("address"), "point")
            .select("listing", F.inline(keys)).where((F.col("kind") == "coordinates") | F.col("place").rlike(r" \d{5}$"))
            .where(F.col("place").isNotNull()).distinct())


def site_place_keys(bronze: DataFrame) -> DataFrame:
    """Place keys of the scraped site's listings, by trimmed id."""
    return place_keys(bronze, F.nullif(F.trim("zpid"), F.lit("")), F.col("unit"))


def partner_place_keys(partner: DataFrame) -> DataFrame:
    """Place keys of the partner site's listings, by their id as text."""
    return place_keys(partner, F.col("partner_id").cast("string"))


def duplicate_clusters_across_sites(bronze: DataFrame, partner: DataFrame) -> DataFrame:
    """Listings of both sites that denote one place, directly or through other listings.

    One row per listing in a cluster of two or more: listing_key ('site:' or
    'partner:' and the id), cluster_id (the cluster's smallest listing_key) and
    cluster_size.
    """
    keys = site_place_keys(bronze).withColumn("site", F.lit("site:")).unionByName(
        partner_place_keys(partner).withColumn("site", F.lit("partner:")))
    edges = keys.select(F.concat("site", "listing").alias("node"), F.concat_ws(":", "kind", "place").alias("key"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size > 1")
    return labels.join(sizes, "component").select(
        F.col("node").alias("listing_key"), F.col("component").alias("cluster_id"), "cluster_size")


def cross_site_price_gaps(latest: DataFrame, bronze: DataFrame, partner: DataFrame) -> DataFrame:
    """Asking prices of current for-sale listings beside those of the same place on the partner site.

    One row per linked pair. Only direct links count: a shared address, shared
    coordinates or both, as ``matched_by`` says. gap_pct is positive where the
    partner site asks more. Listings without a price on either side have no row.
    """
    asking = (latest.where((F.col("listing_status") == "FOR_SALE") & (F.col("price") > 0) & F.col("source_property_id").isNotNull())
              .select("source_property_id", F.col("price").alias("site_price")))
    offers = partner.where(F.col("asking_price") > 0)
    ours = site_place_keys(bronze).join(asking, F.col("listing") == F.col("source_property_id")).drop("listing")
    theirs = partner_place_keys(offers).join(
        offers.select("partner_id", F.col("asking_price").alias("partner_price")),
        F.col("listing") == F.col("partner_id").cast("string")).drop("listing")
    pairs = (ours.join(theirs, ["kind", "place"])
             .groupBy("source_property_id", "partner_id", "site_price", "partner_price")
             .agg(F.min("kind").alias("first"), F.max("kind").alias("last")))
    gap = F.col("partner_price").cast("double") - F.col("site_price").cast("double")
    return pairs.select("source_property_id", "partner_id",
                        F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(F.lit("both")).alias("matched_by"),
                        "site_price", "partner_price", (100 * gap / F.col("site_price").cast("double")).alias("gap_pct"))
