"""Trend, lifecycle, point-in-time and market reports over the listing models.

Inputs are the model DataFrames of :mod:`snapfold.plans.models` (history,
latest view, fact, dimensions). Per-property sequence logic uses windows
over the history, whose partitions hold at most one row per property and
day; market-level figures are aggregations with map-side combining; medians
use :func:`snapfold.operators.quantiles.exact_median`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions import date_key, surrogate_key
from snapfold.operators.joins import join_on_keys
from snapfold.operators.latest import latest_per_key
from snapfold.operators.quantiles import exact_median
from snapfold.operators.asof import asof_join
from snapfold.operators.sequence import changed, ordered, with_previous, with_runs

FOR_SALE, PENDING, SOLD, FOR_RENT, OFF_MARKET = "FOR_SALE", "PENDING", "SOLD", "FOR_RENT", "OFF_MARKET"
STATUSES = (FOR_SALE, PENDING, SOLD, FOR_RENT, OFF_MARKET)
ID = "source_property_id"


def _month(col: str = "snapshot_date") -> Column:
    return F.trunc(F.col(col), "month")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _district_of(df: DataFrame, id_col: str, dim_prop: DataFrame) -> DataFrame:
    """Attach the property dimension's vegas_district (NULL ids never match)."""
    d = dim_prop.select(F.col("property_id").alias("_dim_id"), F.col("vegas_district").alias("_dim_district"))
    return df.join(d, F.col(id_col) == F.col("_dim_id"), "left").drop("_dim_id")


# ------------------------------------------------------------------ trends

def price_trend(fact: DataFrame) -> DataFrame:
    """Monthly for-sale asking prices: listings, mean, median and change vs the prior month."""
    rows = (fact.where((F.col("listing_status") == FOR_SALE) & F.col("price").isNotNull()
                       & F.col("property_id").isNotNull())
            .withColumn("month", _month()))
    agg = rows.groupBy("month").agg(F.count_distinct("property_id").alias("listings"),
                                    F.count(F.lit(1)).alias("snapshots"),
                                    F.avg(F.col("price").cast("double")).alias("mean_price"))
    med = exact_median(rows, ["month"], "price", "median_price")
    cur = agg.join(med, "month")
    # One row per month is left, so a single window over all of them is small.
    by_month = Window.partitionBy(F.lit(0)).orderBy("month")
    adjacent = F.lag("month").over(by_month) == F.add_months("month", -1)
    out = cur.withColumn("prev_mean_price", F.when(adjacent, F.lag("mean_price").over(by_month)))
    return out.select("month", "listings", "snapshots", "mean_price", "median_price", "prev_mean_price",
                      (F.lit(100.0) * (F.col("mean_price") - F.col("prev_mean_price")) / F.col("prev_mean_price"))
                      .alias("mean_change_pct"))


def market_activity(star: DataFrame) -> DataFrame:
    """Per district: listings, snapshots by status, mean price per sqft and days listed."""
    status = F.col("listing_status")
    for_sale = status == FOR_SALE
    ppsf = F.when(for_sale & F.col("price").isNotNull() & (F.col("living_area") > 0),
                  F.col("price").cast("double") / F.col("living_area").cast("double"))
    return star.groupBy("vegas_district").agg(
        F.count_distinct("property_id").alias("listings"),
        *[F.count_if(status == s).alias(s.lower()) for s in STATUSES],
        F.count_if(status.isNull() | ~status.isin(*STATUSES)).alias("other_status"),
        F.avg(ppsf).alias("mean_price_per_sqft"),
        F.avg(F.when(for_sale, F.col("days_on_site"))).cast("double").alias("mean_days_on_market"))


def monthly_status_mix(history: DataFrame) -> DataFrame:
    """Share of listing-days per status within each month."""
    counts = history.groupBy(_month().alias("month"), "listing_status").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("month").agg(F.sum("rows").alias("_total"))
    return (join_on_keys(counts, totals, ["month"], "inner")
            .select("month", "listing_status", "rows", (F.col("rows") / F.col("_total")).alias("share")))


def media_flag_rates(history: DataFrame) -> DataFrame:
    """Monthly share of listing-days with photos, video and 3D tours per district."""
    def share(c):
        return _ratio(F.count_if(F.col(c)), F.count(c))
    return history.groupBy(_month().alias("month"), "vegas_district").agg(
        F.count(F.lit(1)).alias("listing_days"),
        share("has_image").alias("image_share"), share("has_video").alias("video_share"),
        share("has_3d_model").alias("tour_share"))


def fsba_open_house_daily(history: DataFrame) -> DataFrame:
    """Daily counts of for-sale-by-owner and open-house snapshots, and unknowns."""
    return history.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("is_fsba")).alias("fsba"), F.count_if(F.col("is_fsba").isNull()).alias("fsba_unknown"),
        F.count_if(F.col("is_open_house")).alias("open_house"),
        F.count_if(F.col("is_open_house").isNull()).alias("open_house_unknown"))


def estimate_gap_by_district(history: DataFrame) -> DataFrame:
    """Asking price over the site's value estimate, by district."""
    rows = (history.where((F.col("listing_status") == FOR_SALE) & F.col("price").isNotNull()
                          & (F.col("value_estimate") > 0))
            .withColumn("ratio", F.col("price").cast("double") / F.col("value_estimate").cast("double")))
    agg = rows.groupBy("vegas_district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("ratio") > 1.05).cast("double")).alias("share_over_105"),
        F.avg((F.col("ratio") < 0.95).cast("double")).alias("share_under_95"))
    med = exact_median(rows, ["vegas_district"], "ratio", "median_ratio")
    return (join_on_keys(agg, med, ["vegas_district"], "left")
            .select("vegas_district", "rows", "median_ratio", "share_over_105", "share_under_95"))


def price_per_sqft_by_zip(latest: DataFrame) -> DataFrame:
    """Current asking price per square foot by zip: count, mean and median."""
    rows = (latest.where((F.col("listing_status") == FOR_SALE) & F.col("price").isNotNull()
                         & (F.col("living_area") > 0))
            .withColumn("ppsf", F.col("price").cast("double") / F.col("living_area").cast("double")))
    agg = rows.groupBy("zip_code").agg(F.count(F.lit(1)).alias("listings"), F.avg("ppsf").alias("mean_ppsf"))
    med = exact_median(rows, ["zip_code"], "ppsf", "median_ppsf")
    return join_on_keys(agg, med, ["zip_code"], "left").select("zip_code", "listings", "mean_ppsf", "median_ppsf")


def rent_yield_by_zip(latest: DataFrame) -> DataFrame:
    """Gross rental yield (12 x estimated rent / price) of current for-sale listings by zip."""
    rows = (latest.where((F.col("listing_status") == FOR_SALE) & (F.col("price") > 0)
                         & F.col("rent_estimate").isNotNull())
            .withColumn("yield", F.lit(12.0) * F.col("rent_estimate").cast("double") / F.col("price").cast("double")))
    agg = rows.groupBy("zip_code").agg(F.count(F.lit(1)).alias("listings"), F.avg("yield").alias("mean_yield"))
    med = exact_median(rows, ["zip_code"], "yield", "median_yield")
    return join_on_keys(agg, med, ["zip_code"], "left").select("zip_code", "listings", "mean_yield", "median_yield")


def price_anomalies(latest: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Current listings whose price per sqft is far from their zip's median (robust z-score)."""
    rows = (latest.where(F.col(ID).isNotNull() & (F.col("listing_status") == FOR_SALE)
                         & F.col("price").isNotNull() & (F.col("living_area") > 0))
            .select(ID, "zip_code",
                    (F.col("price").cast("double") / F.col("living_area").cast("double")).alias("ppsf")))
    med = exact_median(rows, ["zip_code"], "ppsf", "median_ppsf")
    dev = join_on_keys(rows, med, ["zip_code"], "inner") \
        .withColumn("_abs_dev", F.abs(F.col("ppsf") - F.col("median_ppsf")))
    mad = exact_median(dev, ["zip_code"], "_abs_dev", "_mad")
    scored = (join_on_keys(dev, mad, ["zip_code"], "inner")
              .where(F.col("_mad") > 0)
              .withColumn("robust_z", (F.col("ppsf") - F.col("median_ppsf")) / (F.lit(1.4826) * F.col("_mad"))))
    return scored.where(F.abs("robust_z") > threshold).select(ID, "zip_code", "ppsf", "median_ppsf", "robust_z")


def lot_size_distribution(latest: DataFrame) -> DataFrame:
    """Current listings by property type and normalized lot-size band."""
    v, unit = F.col("normalized_lot_area_value"), F.col("normalized_lot_area_unit")
    band = (F.when(v.isNull(), F.lit("unknown"))
            .when(unit == "sqft", F.when(v < 5000, F.lit("<5000")).when(v < 10000, F.lit("5000-9999"))
                  .when(v < 43560, F.lit("10000-43559")).otherwise(F.lit("43560+")))
            .otherwise(F.lit("other_unit")))
    return latest.groupBy("property_type", band.alias("lot_band")).agg(F.count(F.lit(1)).alias("properties"))


def price_band_histogram(latest: DataFrame, band: int = 100000, top: int = 2000000) -> DataFrame:
    """Current for-sale asking prices in fixed-width bands by property type."""
    start = F.least(F.floor(F.col("price") / band) * band, F.lit(top)).cast("long")
    return (latest.where((F.col("listing_status") == FOR_SALE) & (F.col("price") >= 0))
            .groupBy("property_type", start.alias("band_start")).agg(F.count(F.lit(1)).alias("listings")))


def approx_distinct_listings(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per month and district."""
    return (staged.where(F.col(ID).isNotNull())
            .groupBy(_month().alias("month"), "vegas_district")
            .agg(F.approx_count_distinct(ID, rsd).cast("double").alias("approx_listings")))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of for-sale asking prices per district (bounded rank error)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (history.where((F.col("listing_status") == FOR_SALE) & F.col("price").isNotNull())
            .groupBy("vegas_district").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("vegas_district", "rows", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                                for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


# ------------------------------------------------------------- sequences

def _with_id(history: DataFrame) -> DataFrame:
    return history.where(F.col(ID).isNotNull())


def listing_lifecycle(fact: DataFrame) -> DataFrame:
    """Consecutive runs of one status per property with dates, length and prices."""
    rows = fact.where(F.col("property_id").isNotNull() & F.col("snapshot_date").isNotNull())
    runs = with_runs(rows, "property_id", "snapshot_date", "listing_status")
    return (runs.groupBy("property_id", "run_no")
            .agg(F.first("listing_status").alias("listing_status"),
                 F.min("snapshot_date").alias("start_date"), F.max("snapshot_date").alias("end_date"),
                 F.count(F.lit(1)).alias("snapshots"),
                 F.min_by(F.struct("price"), "snapshot_date")["price"].alias("first_price"),
                 F.max_by(F.struct("price"), "snapshot_date")["price"].alias("last_price"))
            .select("property_id", "run_no", "listing_status", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
                    "snapshots", "first_price", "last_price"))


def point_in_time(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Each property's newest fact row on or before ``as_of``."""
    rows = fact.where(F.col("property_id").isNotNull() & (F.col("snapshot_date") <= F.lit(as_of)))
    return latest_per_key(rows, ["property_id"], ["snapshot_date", "digested_time"])


ATTRIBUTE_COLUMNS = ("street_address", "city", "state", "zip_code", "vegas_district", "property_type",
                     "bedrooms", "bathrooms", "living_area", "price", "listing_status")


def attribute_changes(history: DataFrame, columns=ATTRIBUTE_COLUMNS) -> DataFrame:
    """One row per property, day and tracked attribute whose value changed."""
    rows = with_previous(_with_id(history), ID, "snapshot_date", list(columns))
    changes = F.array(*[
        F.when(F.col("has_prev") & changed(F.col(c), F.col(f"prev_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"prev_{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value")))
        for c in columns])
    return (rows.select(ID, "snapshot_date", F.explode(changes).alias("_c"))
            .where(F.col("_c").isNotNull())
            .select(ID, "snapshot_date", "_c.column_name", "_c.old_value", "_c.new_value"))


SCD2_COLUMNS = ("street_address", "city", "state", "zip_code", "vegas_district", "latitude", "longitude",
                "property_type")


def scd2_location_history(history: DataFrame, columns=SCD2_COLUMNS) -> DataFrame:
    """Type 2 versions of location attributes with half-open validity and a current flag."""
    rows = _with_id(history).withColumn("_loc", F.struct(*columns))
    versions = with_runs(rows, ID, "snapshot_date", "_loc", "version")
    per_version = (versions.groupBy(ID, "version")
                   .agg(F.min_by("_loc", F.struct(F.col("snapshot_date").isNull(), "snapshot_date")).alias("_loc"),
                        F.min("snapshot_date").alias("valid_from")))
    w = Window.partitionBy(ID).orderBy("version")
    return (per_version.withColumn("valid_to", F.lead("valid_from").over(w))
            .select(ID, "version", *[F.col(f"_loc.{c}").alias(c) for c in columns], "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def property_attribute_drift(history: DataFrame) -> DataFrame:
    """Properties whose supposedly stable attributes take several values."""
    cols = ["bedrooms", "bathrooms", "living_area", "property_type"]
    agg = _with_id(history).groupBy(ID).agg(*[F.count_distinct(c).alias(f"{c}_values") for c in cols])
    return agg.where(F.greatest(*[F.col(f"{c}_values") for c in cols]) > 1)


def price_change_events(history: DataFrame) -> DataFrame:
    """Every price change between consecutive snapshots of a property."""
    rows = with_previous(_with_id(history), ID, "snapshot_date", ["price", "listing_status"])
    return (rows.where(F.col("price").isNotNull() & F.col("prev_price").isNotNull()
                       & (F.col("price") != F.col("prev_price")))
            .select(ID, "snapshot_date", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
                    (F.col("price") - F.col("prev_price")).cast("decimal(18,2)").alias("change"),
                    F.when(F.col("prev_price") != 0,
                           F.lit(100.0) * (F.col("price") - F.col("prev_price")).cast("double")
                           / F.col("prev_price").cast("double")).alias("change_pct"),
                    F.col("prev_listing_status").alias("old_status"), F.col("listing_status").alias("new_status")))


def largest_price_drops(fact: DataFrame, dim_prop: DataFrame, k: int = 10) -> DataFrame:
    """Top k properties per district by percentage drop from first to latest asking price.

    ``row_number() <= k`` lets Spark run a partial per-district top-k before
    the shuffle, so a large district never moves whole.
    """
    rows = fact.where(F.col("property_id").isNotNull() & (F.col("listing_status") == FOR_SALE)
                      & (F.col("price") > 0))
    per_prop = rows.groupBy("property_id").agg(
        F.min_by("price", "snapshot_date").alias("first_ask"), F.max_by("price", "snapshot_date").alias("last_ask"))
    scored = (_district_of(per_prop, "property_id", dim_prop)
              .withColumn("drop_pct", F.lit(100.0) * (F.col("first_ask") - F.col("last_ask")).cast("double")
                          / F.col("first_ask").cast("double"))
              .where(F.col("drop_pct") > 0))
    w = Window.partitionBy("_dim_district").orderBy(F.col("drop_pct").desc(), F.col("property_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("_dim_district").alias("vegas_district"), F.col("rank").cast("int"), "property_id",
                    "first_ask", "last_ask", "drop_pct"))


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive snapshots."""
    rows = with_previous(_with_id(history), ID, "snapshot_date", ["listing_status"])
    return (rows.where(F.col("has_prev") & changed(F.col("listing_status"), F.col("prev_listing_status")))
            .groupBy(F.col("prev_listing_status").alias("from_status"), F.col("listing_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct(ID).alias("properties")))


def days_to_pending(fact: DataFrame) -> DataFrame:
    """Days from first for-sale snapshot to first pending and first sold per property."""
    rows = fact.where(F.col("property_id").isNotNull())
    w = Window.partitionBy("property_id")
    d, s = F.col("snapshot_date"), F.col("listing_status")
    marked = (rows.withColumn("listed_date", F.min(F.when(s == FOR_SALE, d)).over(w))
              .withColumn("pending_date", F.min(F.when((s == PENDING) & (d > F.col("listed_date")), d)).over(w))
              .withColumn("sold_date", F.min(F.when((s == SOLD) & (d > F.col("pending_date")), d)).over(w)))
    per = (marked.where(F.col("pending_date").isNotNull())
           .groupBy("property_id")
           .agg(F.first("listed_date").alias("listed_date"), F.first("pending_date").alias("pending_date"),
                F.first("sold_date").alias("sold_date"),
                F.max(F.when(d == F.col("listed_date"), F.col("price"))).alias("list_price"),
                F.max(F.when(d == F.col("sold_date"), F.col("price"))).alias("sold_price")))
    return per.select("property_id", "listed_date", "pending_date", "sold_date",
                      F.datediff("pending_date", "listed_date").cast("int").alias("days_to_pending"),
                      F.datediff("sold_date", "listed_date").cast("int").alias("days_to_sold"),
                      "list_price", "sold_price")


def new_listings_per_day(history: DataFrame) -> DataFrame:
    """Listings starting each day (for sale or for rent after another status or first seen)."""
    return (listing_starts(history)
            .groupBy("snapshot_date", "listing_status").agg(F.count(F.lit(1)).alias("starts")))


def listing_starts(history: DataFrame) -> DataFrame:
    """History rows where a for-sale or for-rent listing starts."""
    rows = with_previous(_with_id(history), ID, "snapshot_date", ["listing_status"])
    s = F.col("listing_status")
    return rows.where(s.isin(FOR_SALE, FOR_RENT) & (~F.col("has_prev") | changed(s, F.col("prev_listing_status"))))


def delisted_listings(history: DataFrame, n: int = 7) -> DataFrame:
    """Properties last seen more than n days before the newest snapshot, not sold."""
    newest = history.agg(F.max("snapshot_date").alias("m"))
    last = latest_per_key(_with_id(history).select(ID, "snapshot_date", "listing_status", "price"),
                          [ID], ["snapshot_date"])
    m = newest.collect()[0]["m"]
    if m is None:
        return last.limit(0).select(ID, F.col("snapshot_date").alias("last_seen"),
                                    F.col("listing_status").alias("last_status"), F.col("price").alias("last_price"),
                                    F.lit(None).cast("int").alias("days_missing"))
    return (last.where((F.col("snapshot_date") < F.date_sub(F.lit(m), n))
                       & (F.col("listing_status").isNull() | (F.col("listing_status") != SOLD)))
            .select(ID, F.col("snapshot_date").alias("last_seen"), F.col("listing_status").alias("last_status"),
                    F.col("price").alias("last_price"),
                    F.datediff(F.lit(m), F.col("snapshot_date")).cast("int").alias("days_missing")))


def relisted_properties(history: DataFrame) -> DataFrame:
    """For-sale rows right after an off-market run, with prices before and after."""
    rows = with_runs(_with_id(history), ID, "snapshot_date", "listing_status")
    w = ordered(ID, "snapshot_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last_sale_before = F.last(F.when(F.col("listing_status") == FOR_SALE, F.struct("price")), ignorenulls=True) \
        .over(before)["price"]
    run_w = Window.partitionBy(ID, "run_no")
    marked = (rows.withColumn("_sale_before_row", last_sale_before)
              .withColumn("_run_start", F.min("snapshot_date").over(run_w))
              .withColumn("_first_of_run", F.col("snapshot_date") == F.col("_run_start")))
    marked = marked.withColumn(
        "_sale_before_run", F.max(F.when(F.col("_first_of_run"), F.struct("_sale_before_row")))
        .over(run_w)["_sale_before_row"])
    prev = (marked.withColumn("_prev_status", F.lag("listing_status").over(w))
            .withColumn("_prev_run_start", F.lag("_run_start").over(w))
            .withColumn("_prev_sale_before_run", F.lag("_sale_before_run").over(w)))
    return (prev.where((F.col("listing_status") == FOR_SALE) & (F.col("_prev_status") == OFF_MARKET))
            .select(ID, F.col("snapshot_date").alias("relist_date"), F.col("_prev_run_start").alias("off_market_date"),
                    F.col("price").alias("relist_price"), F.col("_prev_sale_before_run").alias("price_before")))


def snapshot_gaps(history: DataFrame) -> DataFrame:
    """Days a property was not captured between its first and last snapshot."""
    w = ordered(ID, "snapshot_date")
    rows = _with_id(history).where(F.col("snapshot_date").isNotNull()) \
        .withColumn("_next", F.lead("snapshot_date").over(w))
    gaps = rows.where(F.datediff("_next", "snapshot_date") > 1)
    return gaps.select(ID, F.date_add("snapshot_date", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "snapshot_date") - 1).cast("int").alias("missing_days"))


def stale_listings(latest: DataFrame, min_days: int = 90, quiet_days: int = 30) -> DataFrame:
    """Current for-sale listings long on the market without a recent price change."""
    rows = latest.where(F.col(ID).isNotNull())
    m = rows.agg(F.max("snapshot_date").alias("m")).collect()[0]["m"]
    if m is None:
        return rows.limit(0).select(ID, "days_on_site", "price", "date_price_changed_at", "vegas_district")
    quiet_before = F.date_sub(F.lit(m), quiet_days)
    return (rows.where((F.col("snapshot_date") == F.lit(m)) & (F.col("listing_status") == FOR_SALE)
                       & (F.col("days_on_site") >= min_days)
                       & (F.col("date_price_changed_at").isNull()
                          | (F.to_date("date_price_changed_at") < quiet_before)))
            .select(ID, "days_on_site", "price", "date_price_changed_at", "vegas_district"))


def sale_to_list_ratio(history: DataFrame) -> DataFrame:
    """Each sold property's sale price against its first and last asking price."""
    rows = _with_id(history)
    w = Window.partitionBy(ID)
    sold_first = F.min_by(F.struct("snapshot_date", "price"),
                          F.when(F.col("listing_status") == SOLD, F.col("snapshot_date"))).over(w)
    marked = rows.withColumn("_sold", sold_first)
    asks = (marked.where(F.col("_sold").isNotNull() & (F.col("listing_status") == FOR_SALE)
                         & F.col("price").isNotNull() & (F.col("snapshot_date") < F.col("_sold.snapshot_date")))
            .groupBy(ID).agg(F.first("_sold").alias("_sold"),
                             F.min_by("price", "snapshot_date").alias("first_ask"),
                             F.max_by("price", "snapshot_date").alias("last_ask")))
    return (asks.where(F.col("_sold.price").isNotNull())
            .select(ID, F.col("_sold.snapshot_date").alias("sold_date"), F.col("_sold.price").alias("sold_price"),
                    "first_ask", "last_ask",
                    _ratio(F.col("_sold.price"), F.col("first_ask")).alias("ratio_to_first"),
                    _ratio(F.col("_sold.price"), F.col("last_ask")).alias("ratio_to_last")))


# -------------------------------------------------------- dimension-based

def daily_active_inventory(history: DataFrame, dim_prop: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Daily for-sale, pending and for-rent counts per district, zero-filled.

    The day x district grid is generated per district row from the calendar
    bounds (one collected row), not by a cross join.
    """
    bounds = dim_day.agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi")).collect()[0]
    districts = dim_prop.select("vegas_district").distinct()
    if bounds["lo"] is None:
        return districts.limit(0).select(F.lit(None).cast("date").alias("date_day"), "vegas_district",
                                         *[F.lit(0).cast("long").alias(c) for c in ("for_sale", "pending", "for_rent")])
    grid = districts.select(F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]),
                                                 F.expr("INTERVAL 1 DAY"))).alias("date_day"), "vegas_district")
    s = F.col("listing_status")
    counts = (_district_of(history, ID, dim_prop)
              .where(F.col(ID).isNotNull())
              .groupBy(F.col("snapshot_date").alias("date_day"), F.col("_dim_district").alias("vegas_district"))
              .agg(F.count_if(s == FOR_SALE).alias("for_sale"), F.count_if(s == PENDING).alias("pending"),
                   F.count_if(s == FOR_RENT).alias("for_rent")))
    joined = join_on_keys(grid, counts, ["date_day", "vegas_district"], "left")
    return joined.select("date_day", "vegas_district",
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("for_sale", "pending", "for_rent")])


def price_cut_rate_by_district(history: DataFrame, dim_prop: DataFrame) -> DataFrame:
    """Monthly share of active for-sale listings that cut their price, by district."""
    active = (history.where(F.col("listing_status") == FOR_SALE)
              .select(ID, _month().alias("month")))
    cuts = (price_change_events(history)
            .where((F.col("old_status") == FOR_SALE) & (F.col("new_status") == FOR_SALE)
                   & (F.col("new_price") < F.col("old_price")))
            .select(ID, _month().alias("month")).withColumn("_cut", F.lit(True)))
    rows = active.withColumn("_cut", F.lit(False)).unionByName(cuts)
    with_d = _district_of(rows, ID, dim_prop)
    agg = with_d.groupBy("month", F.col("_dim_district").alias("vegas_district")).agg(
        F.count_distinct(F.when(~F.col("_cut"), F.col(ID))).alias("active"),
        F.count_distinct(F.when(F.col("_cut"), F.col(ID))).alias("cut"))
    return (agg.where(F.col("active") > 0)
            .select("month", "vegas_district", "active", "cut", (F.col("cut") / F.col("active")).alias("cut_share")))


def as_of_month_end_inventory(fact: DataFrame, dim_prop: DataFrame, dim_day: DataFrame,
                              recent_days: int = 7) -> DataFrame:
    """Month-end point-in-time inventory by district and status, recent listings only.

    A fact row can only be a property's as-of state at a month end E when
    E - recent_days < snapshot_date <= E, so each row is tied to the few
    month ends within ``recent_days`` after it and the newest row per
    (property, E) is kept -- no month x property product is formed.
    """
    hi = dim_day.agg(F.max("date_day").alias("hi")).collect()[0]["hi"]
    if hi is None:
        return fact.limit(0).select(F.lit(None).cast("date").alias("month_end"), F.lit(None).cast("string")
                                    .alias("vegas_district"), "listing_status",
                                    F.lit(0).cast("long").alias("listings"))
    rows = fact.where(F.col("property_id").isNotNull() & F.col("snapshot_date").isNotNull())
    span = recent_days // 28 + 2
    ends = F.transform(F.sequence(F.lit(0), F.lit(span)),
                       lambda k: F.least(F.last_day(F.add_months(F.col("snapshot_date"), k)), F.lit(hi)))
    cand = (rows.withColumn("month_end", F.explode(F.array_distinct(ends)))
            .where((F.col("month_end") >= F.col("snapshot_date"))
                   & (F.col("snapshot_date") > F.date_sub(F.col("month_end"), recent_days))))
    state = latest_per_key(cand.select("property_id", "month_end", "snapshot_date", "digested_time", "listing_status"),
                           ["property_id", "month_end"], ["snapshot_date", "digested_time"])
    return (_district_of(state, "property_id", dim_prop)
            .groupBy("month_end", F.col("_dim_district").alias("vegas_district"), "listing_status")
            .agg(F.count(F.lit(1)).alias("listings")))


# ---------------------------------------------------------- dimensional

def dim_location(history: DataFrame, country: str = "USA") -> DataFrame:
    """Distinct (state, city, zip) with a hashed key; country is a parameter."""
    locs = history.select("state", "city", "zip_code").distinct()
    return locs.select(surrogate_key(F.lit(country), "state", "city", "zip_code").alias("location_id"),
                       F.lit(country).alias("country"), "state", "city", "zip_code")


def fact_listing_keys(history: DataFrame, country: str = "USA") -> DataFrame:
    """History rows keyed to property, location and the snapshot and price-change days.

    The location key is the same hash :func:`dim_location` computes, so no
    join is needed to resolve it.
    """
    return history.select(
        F.col("property_sk").alias("property_listing_id"), F.col(ID).alias("property_id"),
        date_key("snapshot_date").alias("snapshot_date_id"),
        surrogate_key(F.lit(country), "state", "city", "zip_code").alias("location_id"),
        "price", date_key(F.to_date("date_price_changed_at")).alias("date_price_changed_id"))


def reported_price_change_check(history: DataFrame) -> DataFrame:
    """Each price change that the site reports against the price last captured before the day of the change.

    outcome is 'confirmed' where the captured price equals the price that the
    report implies, 'differs' where the snapshots missed something in between,
    and 'not_captured' where no earlier price is known. A change that many
    snapshots report counts once.
    """
    reported = (history.select(ID, F.col("date_price_changed_at").alias("changed_at"), "price_change", F.col("price").alias("new_price"))
                .dropna().distinct().withColumn("day", F.date_trunc("day", "changed_at")))
    captured = history.where(F.col("price").isNotNull()).select(
        ID, "ingested_time", F.col("price").alias("captured_price"), F.col("extracted_at").alias("captured_at"))
    checked = asof_join(reported, captured, ID, "day", "captured_at", ["captured_price", "captured_at"],
                        ties=("ingested_time", "captured_price"), inclusive=False)
    old_price = (F.col("new_price") - F.col("price_change")).cast("decimal(18,2)")
    return checked.select(ID, "changed_at", "price_change", "new_price", old_price.alias("reported_old_price"), "captured_price", "captured_at",
                          F.when(F.col("captured_price").isNull(), "not_captured").when(F.col("captured_price") == old_price, "confirmed")
                          .otherwise("differs").alias("outcome"))
