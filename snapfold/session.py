"""Session settings and shared working storage.

Jobs that write tables (history, facts, checkpoints) need a folder every
executor can reach. On a cluster that is ``spark.checkpoint.dir``; this
module reads it from the session and only falls back to a folder under the
SQL warehouse when the session has none set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the listing jobs rely on: UTC days and instants, adaptive
# execution (skew splitting, partition coalescing), Parquet timestamps with
# min/max statistics so time filters can skip row groups, and dynamic
# partition overwrite so a write replaces only the days it holds.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Staging is one wide projection of ~40 parsing expressions. A generated
    # method above HotSpot's 8000-byte JIT limit would run interpreted, so
    # such stages fall back to per-expression generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app_name: str = "snapfold",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the listing jobs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting one under the warehouse if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    root = f"{warehouse}/_snapfold_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder inside the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
