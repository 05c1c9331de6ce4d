"""Reading delivered CSV files straight from storage (any Hadoop URI).

Files of one feed can carry different header layouts (columns added over
time, columns in another order). Spark's CSV reader maps columns by
position, so instead each file is read as one text value and parsed with
the same per-delivery rules as the landing table: columns are matched to
each file's own header by name, quoted commas are honoured, and empty or
NA-like cells become NULL. One file becomes one task's worth of text, so
this suits delivery-sized files (the unit a scraper writes), not single
files of many gigabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_deliveries(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """CSV files as landing deliveries: delivery_id, file_key, arrived_at, body.

    ``arrived_at`` is the file's modification time and ``delivery_id`` a
    stable hash of its path.
    """
    files = spark.read.text(paths, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("delivery_id"),
        F.col("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"))


def read_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Rows of headered CSV files as all-text columns, matched by header name.

    Adds ``source_file`` (the file path). Files lacking a load-key column
    are still read; use :func:`snapfold.plans.ingest.parse_deliveries` to
    apply the loader's acceptance rule.
    """
    from snapfold.plans.ingest import parse_deliveries

    parsed = parse_deliveries(read_deliveries(spark, paths), F.current_timestamp(), require_keys=False)
    return parsed.rows.drop("ingested_time", "snapshot_date", "arrived_at", "delivery_id", "line_no")
