"""Structured Streaming versions of the loaders and the latest-state views.

Every query keeps its progress in a checkpoint folder; stopping a query and
starting it again with the same checkpoint resumes after the last committed
micro-batch. Sinks are written per micro-batch with ``foreachBatch`` in an
idempotent way (a replayed batch rewrites what it wrote before), so a batch
that is re-run after a failure is never applied twice.

* :func:`ingest_landing` -- landing deliveries into bronze (skip known keys).
* :func:`maintain_history` -- bronze rows into the history, rewriting only
  the snapshot days each micro-batch touches.
* :func:`maintain_latest_state` -- each property's latest row as streaming
  aggregation state.
* :func:`price_change_alerts` -- alerts when a property's price differs from
  its previous row, the same however loads are cut into micro-batches.
* :func:`late_row_counts` -- rows per extraction day with a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfold.functions import parse_timestamp
from snapfold.operators.incremental import merge_newest
from snapfold.operators.joins import join_on_keys
from snapfold.operators.latest import latest_per_key
from snapfold.plans import models
from snapfold.plans.ingest import new_rows, parse_deliveries
from snapfold.plans.pipeline import HISTORY, read_history
from snapfold.plans.staging import STAGED_COLUMNS, stage_listings
from snapfold.sources.sinks import day_filter, overwrite, path_exists, read_if_exists, replace_partitions


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally filtered by a glob)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------------ ingest

def ingest_landing(spark: SparkSession, deliveries: DataFrame, bronze: DataFrame | None, sink: str,
                   checkpoint: str) -> None:
    """Append new rows of streamed landing deliveries to ``sink`` (partitioned by batch).

    Rows are stamped with their delivery's own arrival instant. A row is
    appended when neither the starting bronze, nor any earlier micro-batch,
    nor an earlier line of its batch holds its load key. Batch ``n`` writes
    only the partition ``batch_id=n``, so a replayed batch overwrites its
    own earlier attempt.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = parse_deliveries(batch, None)
        earlier = read_if_exists(spark, sink)
        known = bronze
        if earlier is not None:
            prior = earlier.where(F.col("batch_id") < batch_id).select("zpid", "extracted_at", "price")
            known = prior if known is None else known.select("zpid", "extracted_at", "price").unionByName(prior)
        fresh = new_rows(parsed.rows, known).select(*parsed.columns).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(spark, fresh, sink, "batch_id")

    _run(deliveries.writeStream.foreachBatch(write_batch), checkpoint)


# ----------------------------------------------------------------- history

def maintain_history(spark: SparkSession, bronze_stream: DataFrame, rules: DataFrame, out_dir: str,
                     checkpoint: str) -> None:
    """Upsert streamed bronze rows into the history under ``out_dir``.

    Each micro-batch is staged, reduced to the newest row per property_sk,
    merged with the stored rows of the days it touches (newest wins, so the
    result does not depend on batch boundaries and replays change nothing)
    and only those day partitions are rewritten. The new days are first written
    whole beside the checkpoint. A batch that stopped while it replaced days is
    finished from that copy, since the stored days may then lack rows.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        copy = f"{checkpoint}/days/{batch_id}"
        newest = models.history_from_staged(stage_listings(batch, rules)).persist()
        if not path_exists(spark, f"{copy}/_SUCCESS"):
            days = [r["snapshot_date"] for r in newest.select("snapshot_date").distinct().collect()]
            target = read_history(spark, out_dir)
            existing = None if target is None else target.where(day_filter("snapshot_date", days))
            merged = merge_newest(existing, newest, "property_sk", models.HISTORY_ORDER)
            overwrite(models.conform_history(merged), copy, ["snapshot_date"])
        days_table = read_if_exists(spark, copy)
        if days_table is not None:
            replace_partitions(spark, days_table, f"{out_dir}/{HISTORY}", "snapshot_date")
        newest.unpersist()

    _run(bronze_stream.writeStream.foreachBatch(write_batch), checkpoint)


# ------------------------------------------------------------ latest state

def latest_state_order():
    """Order of a property's candidate rows: newest snapshot day, then the
    history's newest-load rule among rows of that day."""
    return F.struct(F.col("snapshot_date").alias("d"), F.col("ingested_time").alias("i"),
                    F.col("extracted_at").alias("x"), F.col("price").alias("p"))


def maintain_latest_state(spark: SparkSession, bronze_stream: DataFrame, rules: DataFrame, sink: str,
                          checkpoint: str) -> None:
    """Keep each property's latest staged row as streaming aggregation state.

    The state per property is ``max_by(row, (snapshot_date, ingested_time,
    extracted_at, price))``: the row the latest-listing view would choose
    after collapsing each property-day to its newest load. Updated states
    are appended per batch (partition ``batch_id``); :func:`read_latest_state`
    reduces them to one row per property.
    """
    staged = stage_listings(bronze_stream, rules)
    state = (staged.groupBy("source_property_id")
             .agg(F.max_by(F.struct(*[c for c in STAGED_COLUMNS if c != "source_property_id"]),
                           latest_state_order()).alias("row")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source_property_id", "row.*").withColumn("batch_id", F.lit(batch_id))
        replace_partitions(spark, rows, sink, "batch_id")

    _run(state.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_latest_state(spark: SparkSession, sink: str) -> DataFrame:
    """The latest state per property from the appended updates, with row_num = 1."""
    updates = spark.read.parquet(sink)
    latest = latest_per_key(updates.select(*STAGED_COLUMNS, "batch_id"), ["source_property_id"], ["batch_id"])
    return latest.select(*STAGED_COLUMNS, F.lit(1).cast("int").alias("row_num"))


# ------------------------------------------------------------------ alerts

ALERT_SCHEMA = ("source_property_id string, extracted_at timestamp, ingested_time timestamp, "
                "old_price decimal(18,2), new_price decimal(18,2), listing_status string")


def price_changes(rows: DataFrame, last: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Alerts for rows of whole loads, and each property's last price after them.

    ``last`` holds the last prices before these loads. Rows are compared within
    their load; of other loads a property only sees the last price. A listing
    that is scraped very often is so spread over its loads.
    """
    load = ["source_property_id", "ingested_time"]
    ends = rows.groupBy(*load).agg(F.max_by("price", F.struct("extracted_at", "price")).alias("price")).withColumn("_here", F.lit(True))
    if last is not None:
        ends = ends.unionByName(last.select(*load, "price", F.lit(False).alias("_here")))
    earlier = F.lag("price").over(Window.partitionBy("source_property_id").orderBy("ingested_time"))
    before = ends.withColumn("_before", earlier).where("_here").select(*load, "_before")
    within = F.lag("price").over(Window.partitionBy(*load).orderBy("extracted_at", "price"))
    old = F.coalesce("_within", "_before")
    alerts = (join_on_keys(rows.withColumn("_within", within), before, load, "left").where(old != F.col("price"))
              .select("source_property_id", "extracted_at", "ingested_time", old.alias("old_price"), F.col("price").alias("new_price"), "listing_status"))
    newest = ends.groupBy("source_property_id").agg(F.max_by("price", "ingested_time").alias("price"), F.max("ingested_time").alias("ingested_time"))
    return alerts, newest


def price_change_alerts(spark: SparkSession, bronze_stream: DataFrame, rules: DataFrame, sink: str,
                        checkpoint: str) -> None:
    """Append an alert whenever a property's price differs from its previous row.

    Arrival order is (ingested_time, extracted_at, price); rows without an id or
    a price are ignored. Loads arrive in order, but one load may be spread over
    several micro-batches, so its rows are held until a later load shows that it
    is complete. Held rows and last prices are kept beside the sink in two
    folders written in turn: a replayed batch still finds what it started from.
    """
    staged = (stage_listings(bronze_stream, rules)
              .where(F.col("source_property_id").isNotNull() & F.col("price").isNotNull())
              .select("source_property_id", "extracted_at", "ingested_time", "price", "listing_status"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state = read_if_exists(spark, f"{sink}_state/{(batch_id + 1) % 2}")
        held, last = (None, None) if state is None else (state.where("not complete").select(*batch.columns), state.where("complete"))
        rows = (batch if held is None else batch.unionByName(held)).persist()
        newest = rows.agg(F.max("ingested_time")).first()[0]
        if newest is not None:
            open_load = F.col("ingested_time") == F.lit(newest)
            alerts, last = price_changes(rows.where(~open_load), last)
            kept = last.withColumn("complete", F.lit(True)).unionByName(
                rows.where(open_load).withColumn("complete", F.lit(False)), allowMissingColumns=True)
            overwrite(kept.withColumn("batch_id", F.lit(batch_id)), f"{sink}_state/{batch_id % 2}")
            replace_partitions(spark, alerts.withColumn("batch_id", F.lit(batch_id)), sink, "batch_id")
        rows.unpersist()

    _run(staged.writeStream.foreachBatch(write_batch), checkpoint)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts delivered to ``sink``, and those of the newest load as far as it has arrived."""
    states = [s for slot in (0, 1) if (s := read_if_exists(spark, f"{sink}_state/{slot}")) is not None]
    if not states:
        return spark.createDataFrame([], ALERT_SCHEMA)
    state = max(states, key=lambda s: s.first()["batch_id"])
    alerts, _ = price_changes(state.where("not complete").drop("complete", "batch_id"), state.where("complete"))
    delivered = read_if_exists(spark, sink)
    return alerts if delivered is None else delivered.drop("batch_id").unionByName(alerts)


# -------------------------------------------------------------- late rows

def late_row_counts(spark: SparkSession, bronze_stream: DataFrame, sink: str, checkpoint: str,
                    lateness: str = "2 days") -> None:
    """Rows per UTC extraction day with a watermark on the extraction instant.

    A row whose extraction day has closed -- the watermark (newest instant
    seen in earlier micro-batches minus ``lateness``) is past the day's end
    -- when it arrives is dropped. Updated day counts are appended per
    batch; :func:`read_late_row_counts` keeps each day's newest count.
    """
    rows = bronze_stream.select(parse_timestamp("extracted_at").alias("extracted_at")) \
        .where(F.col("extracted_at").isNotNull())
    counts = (rows.withWatermark("extracted_at", lateness)
              .groupBy(F.window("extracted_at", "1 day"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.to_date(F.col("window.start")).alias("extract_day"), "rows"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(spark, batch.withColumn("batch_id", F.lit(batch_id)), sink, "batch_id")

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_late_row_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Each extraction day's count as of the newest micro-batch that updated it."""
    updates = spark.read.parquet(sink)
    return latest_per_key(updates, ["extract_day"], ["batch_id"]).select("extract_day", "rows")
