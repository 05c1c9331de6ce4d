"""Loading landing deliveries into the append-only bronze listing table.

Deliveries are processed in (arrived_at, delivery_id) order. A delivery
whose header lacks a load-key column is rejected whole. Every accepted row
is stamped with the load instant, its UTC day and the file key, and is
appended only if its load key -- (trimmed zpid, the instant extracted_at
denotes, price as a number or else its trimmed text), NULL equal to NULL --
is neither in bronze nor on an earlier line of the batch. Replaying a file
therefore appends nothing, whatever format its values were written in.

De-duplication is an aggregation (first line per key, combined map-side)
followed by an anti join on the key against the bronze rows of the batch's
listing ids, so a load reads bronze's key columns but never shuffles them
all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.functions import clean_text, number_text, parse_timestamp
from snapfold.operators.latest import first_per_key
from snapfold.sources import landing as csv
from snapfold.sources.sinks import append, read_if_exists
from snapfold.sources.tables import BRONZE_COLUMNS, LOAD_KEY_COLUMNS, OPTIONAL_COLUMNS, SCRAPER_COLUMNS

INGESTED_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'"
SNAPSHOT_FORMAT = "yyyyMMdd"
KNOWN_COLUMNS = SCRAPER_COLUMNS + OPTIONAL_COLUMNS


def load_key(zpid: Column, extracted_at: Column, price: Column) -> Column:
    """Comparable load key of a raw row: id, instant and price, each as text."""
    instant = parse_timestamp(extracted_at)
    number = number_text(price).try_cast("decimal(38,10)")
    return F.struct(
        F.trim(zpid).alias("k_id"),
        F.coalesce(F.concat(F.lit("i:"), F.unix_micros(instant).cast("string")),
                   F.concat(F.lit("t:"), F.trim(extracted_at))).alias("k_at"),
        F.coalesce(F.concat(F.lit("n:"), number.cast("string")),
                   F.concat(F.lit("t:"), F.trim(price))).alias("k_price"))


def _key_cols(df: DataFrame) -> DataFrame:
    key = load_key(F.col("zpid"), F.col("extracted_at"), F.col("price"))
    return df.withColumn("_k", key).select("*", "_k.k_id", "_k.k_at", "_k.k_price").drop("_k")


def _stamp(instant: Column) -> dict[str, Column]:
    return {"ingested_time": F.date_format(instant, INGESTED_FORMAT),
            "snapshot_date": F.date_format(instant, SNAPSHOT_FORMAT)}


def lineage_stamp(df: DataFrame, ingested_at: dt.datetime, source_file: Column | None = None) -> DataFrame:
    """Stamp rows with the load instant (UTC text), its UTC day as yyyyMMdd and their source file.

    Both stamps derive from the one ``ingested_at`` argument; the source file
    defaults to the path each row was read from.
    """
    instant = F.lit(ingested_at).cast("timestamp")
    source = source_file if source_file is not None else F.col("_metadata.file_path")
    return df.withColumns({**_stamp(instant), "source_file": source})


def required_columns(df: DataFrame, columns=LOAD_KEY_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged if it has every key column, else raise naming the missing ones."""
    if not columns:
        raise ValueError("at least one key column is required")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks key columns: {', '.join(missing)}")
    return df


@dataclass
class ParsedBatch:
    rows: DataFrame         # accepted data lines as bronze columns + delivery order columns
    deliveries: DataFrame   # one row per delivery: header checks and line counts
    columns: list[str]      # bronze column order for this batch (new columns appended)


def parse_deliveries(landing: DataFrame, stamp_instant: Column | None, require_keys: bool = True) -> ParsedBatch:
    """Parse every delivery into stamped bronze rows plus per-delivery header facts.

    ``stamp_instant`` is the load instant (a timestamp Column); when None each
    delivery is stamped with its own ``arrived_at``. Deliveries that lack a
    load-key column give no rows unless ``require_keys`` is off.
    """
    width = csv.header_width(landing)
    lines = csv.delivery_lines(landing, width).cache()
    heads = csv.headers(lines)
    required = F.array(*[F.lit(c) for c in LOAD_KEY_COLUMNS])
    deliveries = (heads.withColumn("missing_columns",
                                   F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)))
                  .join(lines.where(F.col("line_no") > 0).groupBy("delivery_id")
                        .agg(F.count(F.lit(1)).alias("rows_read")), "delivery_id", "left")
                  .withColumn("rows_read", F.coalesce("rows_read", F.lit(0)).cast("long"))
                  .withColumn("accepted", F.size("missing_columns") == 0))
    seen = [r["name"] for r in heads.select(F.explode("header").alias("name")).distinct().collect()]
    extra = sorted(c for c in seen if c not in BRONZE_COLUMNS)
    data = csv.split_header(lines)
    has_keys = F.lit(True)
    for c in LOAD_KEY_COLUMNS:
        has_keys = has_keys & F.array_contains(F.col("header"), c)
    accepted = data.where(has_keys) if require_keys else data
    instant = F.col("arrived_at") if stamp_instant is None else stamp_instant
    columns = list(BRONZE_COLUMNS) + extra
    rows = accepted.select(
        "delivery_id", "arrived_at", "line_no",
        *[csv.column_value(c).alias(c) for c in KNOWN_COLUMNS + tuple(extra)],
        *[v.alias(k) for k, v in _stamp(instant).items()],
        F.col("file_key").alias("source_file"))
    return ParsedBatch(rows.select("delivery_id", "arrived_at", "line_no", *columns), deliveries, columns)


# Largest number of distinct listing ids in one load whose id list is
# broadcast to narrow bronze before the key comparison.
BROADCAST_ID_LIMIT = 2_000_000


def new_rows(batch: DataFrame, existing: DataFrame | None,
             broadcast_id_limit: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """Rows of the batch whose load key is in neither ``existing`` nor an earlier batch line.

    Bronze is first narrowed to the listing ids the batch contains, with a
    broadcast semi join when the batch's id count (checked here) is within
    ``broadcast_id_limit``, else a shuffled one; only those rows' keys are
    compared, so a load never shuffles all of bronze.
    """
    keyed = _key_cols(batch)
    first = first_per_key(keyed, ["k_id", "k_at", "k_price"], ["arrived_at", "delivery_id", "line_no"])
    if existing is None:
        return first
    ids = first.select(F.col("k_id").alias("_bid")).distinct()
    n_ids = ids.count()
    ids = F.broadcast(ids) if n_ids <= broadcast_id_limit else ids
    candidates = existing.select("zpid", "extracted_at", "price").withColumn("_eid", F.trim("zpid"))
    # NULL ids never meet in an equi join, so they are compared separately.
    narrowed = (candidates.join(ids, F.col("_eid") == F.col("_bid"), "left_semi")
                .unionByName(candidates.where(F.col("_eid").isNull())))
    held = _key_cols(narrowed.drop("_eid")).select("k_id", "k_at", "k_price").distinct()
    cond = (first["k_id"].eqNullSafe(held["k_id"]) & first["k_at"].eqNullSafe(held["k_at"])
            & first["k_price"].eqNullSafe(held["k_price"]))
    return first.join(held, cond, "left_anti")


def audit(deliveries: DataFrame, appended: DataFrame) -> DataFrame:
    """Rows read, inserted and skipped per delivery, with status and missing key columns."""
    inserted = appended.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return (deliveries.join(inserted, "delivery_id", "left")
            .select("delivery_id", "file_key",
                    F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
                    "rows_read",
                    F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
                    (F.col("rows_read") - F.coalesce("rows_inserted", F.lit(0))).cast("long").alias("rows_skipped"),
                    "missing_columns"))


@dataclass
class LoadOutcome:
    appended: DataFrame   # the rows appended, in bronze columns
    audit: DataFrame      # per-delivery counts


def load_deliveries(spark: SparkSession, landing: DataFrame, existing: DataFrame | None, target_path: str,
                    load_instant: dt.datetime, work_dir: str) -> LoadOutcome:
    """Append the new rows of the landing deliveries to the bronze table at ``target_path``.

    ``existing`` is bronze as it stands (None on first load). The new rows
    are staged under ``work_dir`` first -- so the returned rows are exactly
    the ones appended even though bronze then contains them -- and then
    appended; new columns become nullable text in bronze.
    """
    parsed = parse_deliveries(landing, F.lit(load_instant).cast("timestamp"))
    fresh = new_rows(parsed.rows, existing)
    staged_path = f"{work_dir}/appended"
    fresh.select("delivery_id", *parsed.columns).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    append(staged.select(*parsed.columns), target_path)
    return LoadOutcome(staged.select(*parsed.columns), audit(parsed.deliveries, staged))


def validate_deliveries(landing: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Header and identity checks per delivery before loading."""
    width = csv.header_width(landing)
    lines = csv.delivery_lines(landing, width)
    heads = csv.headers(lines)
    counts = lines.where(F.col("line_no") > 0).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("data_rows"))
    known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS])
    required = F.array(*[F.lit(c) for c in LOAD_KEY_COLUMNS])
    optional = F.array(*[F.lit(c) for c in OPTIONAL_COLUMNS])
    order = Window.partitionBy("file_key").orderBy("arrived_at", "delivery_id")
    checked = (heads
               .withColumn("missing_required", F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)))
               .withColumn("missing_optional", F.filter(optional, lambda c: ~F.array_contains(F.col("header"), c)))
               .withColumn("extra_columns", F.filter("header", lambda c: ~F.array_contains(known, c)))
               .withColumn("redelivered", F.row_number().over(order) > 1)
               .join(counts, "delivery_id", "left"))
    if bronze is not None:
        loaded = bronze.select(F.col("source_file").alias("_sf")).distinct().withColumn("already_loaded", F.lit(True))
        checked = checked.join(loaded, F.col("file_key") == F.col("_sf"), "left")
    else:
        checked = checked.withColumn("already_loaded", F.lit(None).cast("boolean"))
    return checked.select(
        "delivery_id", "file_key", "missing_required", "missing_optional", "extra_columns",
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
        F.coalesce("already_loaded", F.lit(False)).alias("already_loaded"),
        "redelivered", (F.size("missing_required") == 0).alias("accepted"))


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The bronze table at ``path`` (merged schemas), or None before the first load."""
    return read_if_exists(spark, path)


__all__ = ["load_deliveries", "parse_deliveries", "new_rows", "audit", "validate_deliveries", "load_key",
           "lineage_stamp", "required_columns",
           "LoadOutcome", "ParsedBatch", "clean_text"]
