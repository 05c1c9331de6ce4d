"""Streaming jobs over data arriving in several files, stopped and restarted part-way.

Bronze (and the landing table) are cut into files by load time and dropped
into a landing folder a few at a time; each run processes what has arrived
and stops, the next run resumes from the same checkpoint. The final tables
must equal the batch results over all rows.
"""

import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapfold import jobs
from snapfold.functions import parse_timestamp
from snapfold.sources.seed import seed_lookup
from snapfold.sources.tables import BRONZE_COLUMNS, read_table
from snapfold.streaming import jobs as streaming
from support import LATEST_LISTING_SQL, assert_same_rows, data_dir, duck_query
from test_ingest import brute_force

FOLDER = "sf0.001"
PARTS = 4


def _split_by(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, returning their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part", "_order").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing, upto):
    """Move the first ``upto`` prepared files into the landing folder (oldest first)."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    d = data_dir(FOLDER)
    root = str(tmp_path_factory.mktemp("arrivals"))
    bronze = read_table(spark, d, "listing_snapshots")
    ordered = bronze.withColumn("_order", parse_timestamp("ingested_time"))
    paths = _split_by(ordered, "_order", PARTS, os.path.join(root, "prepared"))
    return bronze.schema, paths, seed_lookup(read_table(spark, d, "district_rules"))


def _two_runs(run, paths, scratch):
    landing = os.path.join(scratch, "landing")
    _arrive(paths, landing, 2)
    run(landing)
    _arrive(paths, landing, PARTS)
    run(landing)


def test_stream_latest_state_survives_restart(spark, prepared, scratch):
    schema, paths, rules = prepared
    sink = os.path.join(scratch, "updates")

    def run(landing):
        stream = streaming.file_stream(spark, landing, schema, max_files_per_trigger=1)
        streaming.maintain_latest_state(spark, stream, rules, sink, os.path.join(scratch, "ck"))

    _two_runs(run, paths, scratch)
    assert_same_rows(streaming.read_latest_state(spark, sink), duck_query(LATEST_LISTING_SQL, data_dir(FOLDER)))


@pytest.mark.parametrize("cuts", [(), (2,), (1, 2, 3, 4)])
def test_stream_alerts_when_a_load_is_split(spark, scratch, cuts):
    """Made-up loads: the second one arrives out of order and over several micro-batches."""
    def row(load, hour, price):
        cells = {"zpid": "1", "ingested_time": f"2025-07-0{load} 12:00:00", "extracted_at": f"2025-07-01 {hour:02}:00:00", "price": str(price)}
        return tuple(cells.get(c) for c in BRONZE_COLUMNS)

    schema = ", ".join(f"`{c}` string" for c in BRONZE_COLUMNS)
    rows = [row(1, 1, 10), row(2, 4, 30), row(2, 2, 10), row(2, 3, 20), row(3, 5, 30)]
    rules = seed_lookup(spark.createDataFrame([], "keyword string, district string, priority int"))
    landing, sink = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    for start, end in zip((0, *cuts), (*cuts, len(rows))):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(landing)
        streaming.price_change_alerts(spark, streaming.file_stream(spark, landing, spark.read.parquet(landing).schema), rules, sink, os.path.join(scratch, "ck"))
    assert sorted((int(r.old_price), int(r.new_price)) for r in streaming.read_alerts(spark, sink).collect()) == [(10, 20), (20, 30)]


def test_stream_ingest_matches_batch_rules(spark, scratch):
    d = data_dir(FOLDER)
    landing_table = read_table(spark, d, "landing_files")
    paths = _split_by(landing_table.withColumn("_order", F.col("arrived_at")), "_order", 3,
                      os.path.join(scratch, "prepared"))
    bronze = read_table(spark, d, "listing_snapshots")
    sink = os.path.join(scratch, "appended")
    landing = os.path.join(scratch, "landing")
    for upto in (1, 3):
        _arrive(paths, landing, upto)
        stream = streaming.file_stream(spark, landing, landing_table.schema, max_files_per_trigger=1)
        streaming.ingest_landing(spark, stream, bronze, sink, os.path.join(scratch, "ck"))
    got = spark.read.parquet(sink)
    _, expected = brute_force(d)
    cols = ["zpid", "extracted_at", "price", "address", "listingStatus"]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(
        tuple(rec.get(c) for c in cols) for _, rec in expected)
    con = duckdb.connect()
    arrivals = dict(con.execute(f"SELECT file_key, strftime(max(arrived_at) AT TIME ZONE 'UTC', '%Y%m%d') "
                                f"FROM read_parquet('{d}/landing_files.parquet') GROUP BY 1").fetchall())
    for r in got.select("source_file", "snapshot_date").distinct().collect():
        assert r["snapshot_date"] <= arrivals[r["source_file"]]


def test_late_row_counts_cover_every_row_in_one_batch(spark, prepared, scratch):
    schema, paths, _ = prepared
    landing = os.path.join(scratch, "landing")
    _arrive(paths, landing, PARTS)
    stream = streaming.file_stream(spark, landing, schema)
    streaming.late_row_counts(spark, stream, os.path.join(scratch, "counts"), os.path.join(scratch, "ck"))
    got = streaming.read_late_row_counts(spark, os.path.join(scratch, "counts"))
    total = read_table(spark, data_dir(FOLDER), "listing_snapshots").where(
        parse_timestamp("extracted_at").isNotNull()).count()
    assert got.agg(F.sum("rows")).collect()[0][0] == total


def test_streams_read_tables_stored_as_folders(spark, scratch):
    """Bronze and landing in part files with unlike columns: the streams give what the batch jobs give."""
    small, folder = data_dir("sf0.001"), f"{scratch}/tables"
    for table in ("listing_snapshots", "landing_files", "district_rules"):
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert_same_rows(jobs.stream_latest_state(spark, folder), jobs.listing_latest(spark, small).toPandas())
    loaded = jobs.stream_snapshot_ingest(spark, folder)
    assert loaded.count() == jobs.load_snapshot_files(spark, small).count()
    assert "batch_id" not in loaded.columns


def test_ingest_stream_without_new_rows_is_empty(spark, scratch):
    folder = f"{scratch}/tables"
    for table in ("listing_snapshots", "landing_files"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        (rows.limit(0) if table == "landing_files" else rows).write.parquet(f"{folder}/{table}.parquet")
    assert jobs.stream_snapshot_ingest(spark, folder).count() == 0
