"""One callable per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the listing tables as ``<name>.parquet``. Each job reads
what it needs and returns a lazy DataFrame (jobs that write tables write
them under a fresh folder of the session's checkpoint root and return what
they wrote). Parameters that the queries take (dates, k, thresholds) have
defaults here and are exposed by the functions in :mod:`snapfold.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators.latest import latest_per_key
from snapfold.operators import calendar
from snapfold.functions import parse_timestamp
from snapfold.operators.quality import raise_on_failure
from snapfold.plans import (
    analytics, change_feed, corrections, housekeeping, ingest, location_versions, market, models, pipeline, places, quality, reports, retraction,
    staging, stats,
)
from snapfold.session import checkpoint_root, new_workspace, prepare
from snapfold.streaming import jobs as streaming
from snapfold.sources.seed import seed_lookup
from snapfold.sources.sinks import is_folder, materialize, overwrite, read_if_exists
from snapfold.sources.tables import (
    BRONZE, BRONZE_COLUMNS, LANDING, LOAD_DAY, PARTNER, RULES, read_bronze, read_table, table_path, with_load_day,
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    bronze = read_table(spark, data_dir, BRONZE)
    rules = seed_lookup(read_table(spark, data_dir, RULES))
    return bronze, rules


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings of the folder's bronze (lazy)."""
    bronze, rules = _inputs(spark, data_dir)
    return staging.stage_listings(bronze, rules)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing history rebuilt from the folder's bronze (lazy)."""
    return models.history_from_staged(staged(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot fact rebuilt from the folder's bronze (lazy)."""
    return models.fact_from_history(history(spark, data_dir))


def _published(df: DataFrame, name: str) -> DataFrame:
    """Write a result as the table ``name`` in a fresh folder and read it back."""
    return materialize(df, f"{new_workspace(df.sparkSession, 'tables')}/{name}")


# ---------------------------------------------------------------- staging

def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row typed, cleaned and enriched into the staged contract."""
    return staged(spark, data_dir)


def seed_district_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyword lookup with lower-cased keywords."""
    return _published(_inputs(spark, data_dir)[1].coalesce(1), "district_lookup")


def current_price_and_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's current price, status and district from its newest staged row."""
    rows = (staged(spark, data_dir)
            .where(F.col("source_property_id").isNotNull())
            .select("source_property_id", "snapshot_date", "extracted_at", "ingested_time",
                    "price", "listing_status", "vegas_district"))
    newest = latest_per_key(rows, ["source_property_id"],
                            ["snapshot_date", "extracted_at", "ingested_time", "price"])
    return newest.select("source_property_id", "snapshot_date", "price", "listing_status",
                         "vegas_district")


# ---------------------------------------------------------------- models

def rebuild_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing history rebuilt from all of bronze."""
    return history(spark, data_dir)


def listing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-listing view over the history."""
    return models.listing_latest(history(spark, data_dir))


def build_dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Type 1 property dimension."""
    return _published(models.dim_property(history(spark, data_dir)), "dim_property")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gap-free calendar over the history's snapshot days."""
    return _published(models.dim_date(history(spark, data_dir)), "dim_date")


def fact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's newest fact row."""
    return models.fact_latest(fact(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot fact joined to its property and date dimensions."""
    h = history(spark, data_dir)
    return models.star_join(models.fact_from_history(h), models.dim_property(h), models.dim_date(h))


# ---------------------------------------------------------------- defaults

# Query parameters used when a job is run with only a data folder.
AS_OF_DATE = dt.date(2025, 10, 15)
CATCH_UP_FROM = "2025-12-01T00:00:00Z"
REPORT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)
FISCAL_START_MONTH = 7
COUNTRY = "USA"


# ---------------------------------------------------------------- quality

def staging_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze cells staging cannot parse, one row per cell."""
    return staging.parse_errors(_inputs(spark, data_dir)[0])


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How staged listings got their district."""
    return staging.district_coverage(*_inputs(spark, data_dir))


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged status and type values outside the accepted lists."""
    return staging.accepted_value_violations(staged(spark, data_dir))


def property_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged property-days arriving more than once."""
    return reports.property_day_duplicates(staged(spark, data_dir))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with missing or out-of-area coordinates."""
    return reports.coordinate_outliers(staged(spark, data_dir))


def history_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows against history rows per snapshot day."""
    s = staged(spark, data_dir)
    return reports.history_bronze_reconciliation(s, models.history_from_staged(s))


def fact_dim_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows lacking a property or date dimension row."""
    h = history(spark, data_dir)
    return quality.fact_dim_orphans(models.fact_from_history(h), models.dim_property(h), models.dim_date(h))


def quality_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The 23 declared data tests over the models built from bronze.

    The report is written first. With ``strict`` a failing test then ends the
    run with an error; otherwise the report is returned either way.

    The staged rows and the history are checkpointed once (reliable
    checkpoint in the session's checkpoint folder) so the tests do not
    each recompute staging.
    """
    checkpoint_root(spark)
    s = staged(spark, data_dir).checkpoint()
    h = models.history_from_staged(s).checkpoint()
    f = models.fact_from_history(h)
    report = quality.quality_report(s, h, models.listing_latest(h), models.dim_property(h), models.dim_date(h),
                                    f, models.fact_latest(f))
    written = _published(report.coalesce(1), "quality_report")
    if strict:
        raise_on_failure(written)
    return written


def bronze_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest bronze load at the report instant, with its status."""
    return quality.bronze_freshness(_inputs(spark, data_dir)[0], REPORT_NOW)


# ---------------------------------------------------------------- bronze reports

def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files loaded on a later day than scraped."""
    return reports.late_load_report(_inputs(spark, data_dir)[0])


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per loaded source file."""
    return reports.source_file_summary(_inputs(spark, data_dir)[0])


def bronze_duplicate_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings scraped more than once on one day."""
    return reports.bronze_duplicate_scrapes(_inputs(spark, data_dir)[0])


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value per bronze column."""
    return reports.bronze_column_profile(_inputs(spark, data_dir)[0])


def most_scraped_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 listings with the most bronze rows."""
    return reports.most_scraped_properties(_inputs(spark, data_dir)[0], 20)


def address_parse_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that do not follow 'street, city, ST zip'."""
    return reports.address_parse_exceptions(_inputs(spark, data_dir)[0])


# ---------------------------------------------------------------- analytics

def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly for-sale asking prices: listings, snapshots, mean and exact median, change vs the prior month."""
    return analytics.price_trend(fact(spark, data_dir))


def market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: listings, snapshot counts by status, mean price per sqft and mean days listed."""
    return analytics.market_activity(star_join(spark, data_dir))


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's consecutive runs of one status with start, end, length and first and last price."""
    return analytics.listing_lifecycle(fact(spark, data_dir))


def point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's fact row as it stood on the default as-of date."""
    return analytics.point_in_time(fact(spark, data_dir), AS_OF_DATE)


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per property, day and tracked attribute whose value changed from the previous snapshot."""
    return analytics.attribute_changes(history(spark, data_dir))


def scd2_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Type 2 versions of each property's location attributes with validity intervals."""
    return _published(analytics.scd2_location_history(history(spark, data_dir)), "dim_property_versions")


def _loaded_before_catch_up():
    return F.coalesce(F.col("ingested_time") < F.lit(CATCH_UP_FROM).cast("timestamp"), F.lit(False))


def warehouse_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what a warehouse filled before CATCH_UP_FROM must change in each table of the star schema, and list the changes."""
    folder = new_workspace(spark, "change-feed")
    rows = staged(spark, data_dir)
    overwrite(models.history_from_staged(rows), f"{folder}/now")
    overwrite(models.history_from_staged(rows.where(_loaded_before_catch_up())), f"{folder}/then")
    now, then = (spark.read.parquet(f"{folder}/{state}") for state in ("now", "then"))
    no_id, no_day = F.lit(None).cast("string").alias("property_id"), F.lit(None).cast("date").alias("snapshot_date")
    tables = [("dim_property", models.dim_property, ["property_id"], ["property_id", no_day]),
              ("dim_date", models.dim_date, ["date_day"], [no_id, F.col("date_day").alias("snapshot_date")]),
              ("fact_listing_snapshot", models.fact_from_history, models.FACT_KEYS, models.FACT_KEYS)]
    listed = None
    for table, build, keys, shown in tables:
        feed = materialize(change_feed.change_feed(build(then), build(now), keys), f"{folder}/feed/{table}")
        rows = feed.select(F.lit(table).alias("table_name"), *shown, "change")
        listed = rows if listed is None else listed.unionByName(rows)
    return listed


def update_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the loads since CATCH_UP_FROM into the stored Type 2 location history and list the versions that changed."""
    rows = staged(spark, data_dir)
    earlier = _loaded_before_catch_up()
    folder = new_workspace(spark, "location-history")
    location_versions.add_load(spark, folder, rows.where(earlier), 1)
    location_versions.add_load(spark, folder, rows.where(~earlier), 2)
    return location_versions.version_changes(spark, folder, 2)


def calendar_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar with date key, weekday, names, quarter, weekend flag and fiscal year and quarter."""
    return calendar.calendar_extended(models.dim_date(history(spark, data_dir)), FISCAL_START_MONTH)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (state, city, zip) locations with a hashed key."""
    return analytics.dim_location(history(spark, data_dir), COUNTRY)


def fact_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows keyed to property, location, snapshot day and price-change day."""
    return analytics.fact_listing_keys(history(spark, data_dir), COUNTRY)


def property_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties whose bedrooms, bathrooms, living area or type take several values."""
    return analytics.property_attribute_drift(history(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change between consecutive snapshots of a property."""
    return analytics.price_change_events(history(spark, data_dir))


def largest_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 properties per district by percentage drop from first to latest ask."""
    h = history(spark, data_dir)
    return analytics.largest_price_drops(models.fact_from_history(h), models.dim_property(h), 10)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive snapshots."""
    return analytics.status_transitions(history(spark, data_dir))


def days_to_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first for-sale snapshot to first pending and first sold snapshot."""
    return analytics.days_to_pending(fact(spark, data_dir))


def daily_active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily for-sale, pending and for-rent counts per district, zero-filled."""
    h = history(spark, data_dir)
    return analytics.daily_active_inventory(h, models.dim_property(h), models.dim_date(h))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings whose price per sqft has a robust z-score beyond 3.5 within their zip."""
    return analytics.price_anomalies(listing_latest(spark, data_dir))


def price_cut_rate_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of active for-sale listings that cut their price, by district."""
    h = history(spark, data_dir)
    return analytics.price_cut_rate_by_district(h, models.dim_property(h))


def new_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings starting each day, for sale or for rent."""
    return analytics.new_listings_per_day(history(spark, data_dir))


def delisted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties not seen for more than 7 days before the newest snapshot and not sold."""
    return analytics.delisted_listings(history(spark, data_dir), 7)


def relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-sale snapshots right after an off-market run, with prices before and after."""
    return analytics.relisted_properties(history(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days a property was not captured between its first and last snapshot."""
    return analytics.snapshot_gaps(history(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current for-sale listings on the market 90+ days without a price change in 30 days."""
    return analytics.stale_listings(listing_latest(spark, data_dir), 90, 30)


def price_per_sqft_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current asking price per sqft by zip: count, mean and exact median."""
    return analytics.price_per_sqft_by_zip(listing_latest(spark, data_dir))


def estimate_gap_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price over the site's value estimate by district."""
    return analytics.estimate_gap_by_district(history(spark, data_dir))


def rent_yield_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross rental yield of current for-sale listings by zip."""
    return analytics.rent_yield_by_zip(listing_latest(spark, data_dir))


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of listing-days in each status."""
    return analytics.monthly_status_mix(history(spark, data_dir))


def sale_to_list_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold property's sale price against its first and last asking price."""
    return analytics.sale_to_list_ratio(history(spark, data_dir))


def media_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of listing-days with photos, video and 3D tours by district."""
    return analytics.media_flag_rates(history(spark, data_dir))


def lot_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings by property type and lot-size band."""
    return analytics.lot_size_distribution(listing_latest(spark, data_dir))


def fsba_open_house_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of for-sale-by-owner and open-house snapshots."""
    return analytics.fsba_open_house_daily(history(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current for-sale asking prices in 100,000 bands by property type."""
    return analytics.price_band_histogram(listing_latest(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per month and district (HyperLogLog++)."""
    return analytics.approx_distinct_listings(staged(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile per district."""
    return analytics.approx_price_quantiles(history(spark, data_dir))


def as_of_month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end inventory by district and status, counting listings seen in the last 7 days."""
    h = history(spark, data_dir)
    return analytics.as_of_month_end_inventory(models.fact_from_history(h), models.dim_property(h),
                                               models.dim_date(h), 7)


def listing_price_history_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily for-sale listings and their exact median asking price per district."""
    h = history(spark, data_dir)
    return market.listing_price_history_by_district(models.fact_from_history(h), models.dim_property(h))


def monthly_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new listings, sales, inventory, median ask and months of supply, with subtotals."""
    h = history(spark, data_dir)
    return market.monthly_market_report(h, models.dim_property(h))


def time_to_pending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of for-sale listings still unsold after each number of days, by district."""
    h = history(spark, data_dir)
    return market.time_to_pending_survival(h, models.dim_property(h))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current for-sale listings valued by their five nearest comparable sales."""
    h = history(spark, data_dir)
    return market.comparable_sales(models.listing_latest(h), h)


# ---------------------------------------------------------------- ingest

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, LANDING)


def _load_instant(landing: DataFrame) -> dt.datetime:
    """The load instant used when none is given: when the newest delivery arrived."""
    return landing.agg(F.max("arrived_at").alias("t")).collect()[0]["t"]


def _run_load(spark: SparkSession, data_dir: str) -> ingest.LoadOutcome:
    landing = _landing(spark, data_dir)
    bronze = read_table(spark, data_dir, BRONZE)
    work = new_workspace(spark, "load")
    return ingest.load_deliveries(spark, landing, bronze, f"{work}/bronze_appends", _load_instant(landing), work)


def load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing deliveries on top of bronze; returns the appended rows."""
    return _run_load(spark, data_dir).appended


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, inserted and skipped per delivery by the bronze load."""
    return _run_load(spark, data_dir).audit


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and identity checks of each landing delivery."""
    return ingest.validate_deliveries(_landing(spark, data_dir), read_table(spark, data_dir, BRONZE))


# ---------------------------------------------------------------- pipeline runs

def _load_cutoff(bronze: DataFrame) -> dt.datetime:
    """The middle of bronze's load-time span: the boundary between two daily runs."""
    bounds = bronze.agg(F.min(parse_timestamp("ingested_time")).alias("lo"),
                        F.max(parse_timestamp("ingested_time")).alias("hi")).collect()[0]
    return bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2


def _two_runs(spark: SparkSession, data_dir: str):
    """Update history and fact twice: with the loads up to a cutoff, then with all of bronze.

    Returns the output folder and the staged rows.
    """
    bronze, rules = _inputs(spark, data_dir)
    out = new_workspace(spark, "models")
    cutoff = _load_cutoff(bronze)
    early = staging.stage_listings(bronze.where(parse_timestamp("ingested_time") <= F.lit(cutoff)), rules)
    pipeline.update_history(spark, early, out, f"{out}/_work/first")
    pipeline.update_fact(spark, out, f"{out}/_work/first")
    everything = staging.stage_listings(bronze, rules)
    pipeline.update_history(spark, everything, out, f"{out}/_work/second")
    pipeline.update_fact(spark, out, f"{out}/_work/second")
    return out, everything


def build_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental history after a run on earlier loads and a run on all loads."""
    out, _ = _two_runs(spark, data_dir)
    return models.conform_history(pipeline.read_history(spark, out))


def build_fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental snapshot fact after the same two runs."""
    out, _ = _two_runs(spark, data_dir)
    return pipeline.read_fact(spark, out).select(*models.FACT_COLUMNS)


def _bronze_now(bronze: DataFrame) -> dt.datetime:
    """Report instant for a run over a given bronze: its newest load."""
    return bronze.agg(F.max(parse_timestamp("ingested_time")).alias("t")).collect()[0]["t"]


def daily_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run over bronze; returns each published table with its row count."""
    bronze, rules = _inputs(spark, data_dir)
    result = pipeline.daily_model_run(spark, bronze, rules, new_workspace(spark, "daily"), _bronze_now(bronze))
    return pipeline.run_counts(spark, result)


def landing_to_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the waiting deliveries and bring all models up to date; returns the history rows this changed.

    The models of the bronze table as it stood are built first, so the run
    itself only adds the new load.
    """
    bronze, rules = _inputs(spark, data_dir)
    landing = _landing(spark, data_dir)
    out = new_workspace(spark, "delivery-day")
    pipeline.update_history(spark, staging.stage_listings(bronze, rules), out, f"{out}/_work/before")
    pipeline.update_fact(spark, out, f"{out}/_work/before")
    now = max(t for t in (_bronze_now(bronze), _load_instant(landing)) if t) + dt.timedelta(seconds=1)
    loaded = ingest.load_deliveries(spark, landing, bronze, f"{out}/bronze_appends", now, f"{out}/_work/load")
    grown = bronze.unionByName(loaded.appended, allowMissingColumns=True)
    overwrite(loaded.audit.coalesce(1), f"{out}/load_audit")
    pipeline.daily_model_run(spark, grown, rules, out, now)
    return models.conform_history(pipeline.read_history(spark, out)).where(F.col("ingested_time") == F.lit(now))


def resume_after_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run over all of bronze stops after rewriting its first history days; the rerun repairs them.

    A clean run first loads the earlier half of bronze; the second run is
    stopped once the first chunk of its days is written; the third run
    detects the unfinished run, rebuilds the days it touched, and finishes.
    Returns the history table afterwards.
    """
    bronze, rules = _inputs(spark, data_dir)
    out = new_workspace(spark, "resume")
    now = _bronze_now(bronze)
    early = bronze.where(parse_timestamp("ingested_time") <= F.lit(_load_cutoff(bronze)))
    pipeline.daily_model_run(spark, early, rules, out, now)

    def stop_after_first_chunk(step: str) -> None:
        if step == "history_written":
            raise pipeline.RunInterrupted(step)

    try:
        pipeline.daily_model_run(spark, bronze, rules, out, now, days_per_write=7, interrupt=stop_after_first_chunk)
    except pipeline.RunInterrupted:
        pass
    pipeline.daily_model_run(spark, bronze, rules, out, now)
    return models.conform_history(pipeline.read_history(spark, out))


def backfill_days_from_bronze(spark: SparkSession, data_dir: str, days: list | None = None) -> DataFrame:
    """Recompute chosen snapshot days (default: the three newest) of history and fact from bronze."""
    bronze, rules = _inputs(spark, data_dir)
    out = new_workspace(spark, "backfill")
    staged_rows = staging.stage_listings(bronze, rules)
    pipeline.update_history(spark, staged_rows, out, f"{out}/_work/build")
    pipeline.update_fact(spark, out, f"{out}/_work/build")
    if days is None:
        days = [r["snapshot_date"] for r in pipeline.read_history(spark, out).select("snapshot_date")
                .distinct().orderBy(F.col("snapshot_date").desc_nulls_last()).limit(3).collect()]
    pipeline.backfill_days(spark, staged_rows, out, days, f"{out}/_work/backfill")
    return models.conform_history(pipeline.read_history(spark, out))


def retract_source_files(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Withdraw source files (default: those loaded on a later day than scraped); returns the history afterwards.

    Bronze is first copied into a table arranged by load day and the models are
    built from it, so that there is something to put right.
    """
    source, rules = _inputs(spark, data_dir)
    out = new_workspace(spark, "retract")
    overwrite(with_load_day(source), f"{out}/bronze", [LOAD_DAY])
    bronze = read_bronze(spark, f"{out}/bronze")
    run_id, work = pipeline.new_run(out)
    pipeline.update_history(spark, staging.stage_listings(bronze, rules), out, work)
    pipeline.update_fact(spark, out, work)
    wrong = (reports.late_load_report(bronze) if files is None
             else spark.createDataFrame([(f,) for f in files], "source_file string"))
    retraction.retract_source_files(spark, f"{out}/bronze", rules, out, wrong)
    return models.conform_history(pipeline.read_history(spark, out))


def purge_run_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily models on the earlier half of bronze and on all of it, then purge what the runs left behind.

    One row per stored table: its rows after the purge and the data files left
    over for it.
    """
    bronze, rules = _inputs(spark, data_dir)
    out, now = new_workspace(spark, "purge"), _bronze_now(bronze)
    early = bronze.where(parse_timestamp("ingested_time") <= F.lit(_load_cutoff(bronze)))
    for rows in (early, bronze):
        pipeline.daily_model_run(spark, rows, rules, out, now)
    housekeeping.purge_run_leftovers(spark, out)
    left = housekeeping.leftover_files(spark, out)
    tables = {pipeline.HISTORY: pipeline.read_history(spark, out), pipeline.FACT: pipeline.read_fact(spark, out)} | {
        name: pipeline.read_published(spark, out, name) for name in ("dim_property", "dim_date")}
    return spark.createDataFrame([(name, df.count(), left.get(name, 0)) for name, df in tables.items()],
                                 "table_name string, rows bigint, leftover_files bigint")


def rebuild_listing_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table from all of bronze, replacing it, and read it back."""
    out = new_workspace(spark, "rebuild")
    path = f"{out}/{pipeline.HISTORY}"
    overwrite(history(spark, data_dir), path, ["snapshot_date"])
    return models.conform_history(pipeline.read_history(spark, out))


# ---------------------------------------------------------------- streaming

def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table's files as a stream, whether it is one file or a folder of part files."""
    schema, path = read_table(spark, data_dir, name).schema, table_path(data_dir, name)
    if is_folder(spark, path):
        return streaming.file_stream(spark, path, schema)
    return streaming.file_stream(spark, data_dir, schema, glob=f"{name}.parquet")


def _bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, BRONZE)


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written, with the columns of all its batches; no rows if it wrote nothing."""
    written = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if written is None else written.drop("batch_id")


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing deliveries into bronze; returns every row the stream appended."""
    prepare(spark)
    work = new_workspace(spark, "stream-ingest")
    deliveries = _table_stream(spark, data_dir, LANDING)
    streaming.ingest_landing(spark, deliveries, read_table(spark, data_dir, BRONZE), f"{work}/appended",
                             f"{work}/checkpoint")
    return _read_sink(spark, f"{work}/appended", ", ".join(f"`{c}` string" for c in BRONZE_COLUMNS))


def stream_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history maintained from bronze read as a stream."""
    _, rules = _inputs(spark, data_dir)
    work = new_workspace(spark, "stream-history")
    streaming.maintain_history(spark, _bronze_stream(spark, data_dir), rules, work, f"{work}/_checkpoint")
    return models.conform_history(pipeline.read_history(spark, work))


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's latest listing state kept by a streaming aggregation."""
    _, rules = _inputs(spark, data_dir)
    work = new_workspace(spark, "stream-latest")
    streaming.maintain_latest_state(spark, _bronze_stream(spark, data_dir), rules, f"{work}/updates",
                                    f"{work}/checkpoint")
    return streaming.read_latest_state(spark, f"{work}/updates")


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-change alerts raised while bronze streams in."""
    _, rules = _inputs(spark, data_dir)
    work = new_workspace(spark, "stream-alerts")
    streaming.price_change_alerts(spark, _bronze_stream(spark, data_dir), rules, f"{work}/alerts",
                                  f"{work}/checkpoint")
    return streaming.read_alerts(spark, f"{work}/alerts")


def stream_late_row_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per extraction day counted from the bronze stream with a two-day watermark."""
    prepare(spark)
    work = new_workspace(spark, "stream-late")
    streaming.late_row_counts(spark, _bronze_stream(spark, data_dir), f"{work}/counts", f"{work}/checkpoint")
    return streaming.read_late_row_counts(spark, f"{work}/counts")


# ---------------------------------------------------------------- statistics

def duplicate_property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids of the same place, clustered through shared addresses or coordinates."""
    return stats.duplicate_property_clusters(history(spark, data_dir))


def status_markov_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of listing states from day-to-day transitions."""
    return stats.status_markov_steady_state(history(spark, data_dir))


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat-ask price index."""
    return stats.repeat_listing_price_index(history(spark, data_dir))


def price_model_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district linear price model of current for-sale listings."""
    return stats.price_model_by_district(listing_latest(spark, data_dir))


def sale_within_60_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities that a new for-sale listing goes pending within 60 days."""
    checkpoint_root(spark)
    return stats.sale_within_60_days_model(history(spark, data_dir).checkpoint())


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw address and unit with its canonical form."""
    return places.address_standardization(_inputs(spark, data_dir)[0])


def duplicate_clusters_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of both sites that denote one place, whatever way their addresses are spelled."""
    return places.duplicate_clusters_across_sites(_inputs(spark, data_dir)[0], read_table(spark, data_dir, PARTNER))


def cross_site_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current for-sale listings beside the price asked for the same place on the partner site."""
    bronze = _inputs(spark, data_dir)[0]
    return places.cross_site_price_gaps(listing_latest(spark, data_dir), bronze, read_table(spark, data_dir, PARTNER))


def reported_price_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes that the site reports against the prices captured before them."""
    return analytics.reported_price_change_check(history(spark, data_dir))


def landing_corrections_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that deliveries bring for scrapes already in bronze, and that loading therefore skips."""
    bronze = _inputs(spark, data_dir)[0]
    return corrections.landing_corrections_lost(read_table(spark, data_dir, LANDING), bronze)
