"""Writing tables: appends, full rebuilds and day-partition rewrites.

Parquet has no MERGE, and Spark refuses to overwrite a path it is reading in
the same plan. Partition rewrites that read their target therefore go through
a staged copy: the new contents of the touched days are first written under a
run folder (which also cuts the lineage back to the target), then copied over
the target with dynamic partition overwrite, so only those days are replaced.
Contents computed from other tables are written to the target at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_parquet(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one Parquet file."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as a table of several part files is."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> None:
    """Replace the listed partitions by ones without rows; values that have no partition are left out."""
    columns = spark.read.option("mergeSchema", "true").parquet(path).drop(partition_col).limit(0)
    for value in values:
        folder = f"{path}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if path_exists(spark, folder):
            columns.write.mode("overwrite").parquet(folder)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table with merged schemas, or None when it does not exist."""
    if not has_parquet(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; the table is created on first write."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table, partitions that ``df`` has no rows for included."""
    writer = (clustered(df, partition_by[0]) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(path)


def stage(spark: SparkSession, df: DataFrame, staging_path: str, partition_col: str, laid_out: bool = False) -> DataFrame:
    """Write ``df`` to a staging folder and return the staged copy.

    Materialising cuts the lineage back to whatever ``df`` read, so the
    copy can safely overwrite a table that ``df`` was computed from. Rows
    that are ``laid_out`` by the partition column already aren't shuffled.
    """
    if laid_out:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(staging_path)
    else:
        overwrite(df, staging_path, [partition_col])
    return spark.read.schema(df.schema).parquet(staging_path)


def clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Range-partition by the table's partition column before a partitioned write.

    Each task then holds a contiguous range of partition values, so a write
    produces about (tasks + partitions) files instead of tasks x partitions.
    A deterministic row hash is the second range key, so one large partition
    value is still split over several tasks (and a retried task receives
    exactly the same rows).
    """
    return df.repartitionByRange(F.col(partition_col), F.xxhash64(*df.columns))


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Dynamic partition overwrite: replace the partitions ``df`` has rows for.

    ``df`` must not read from ``path``; see :func:`overwrite_partitions`.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str,
                         staging_path: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    ``df`` may read from ``path`` itself: it is written to ``staging_path``
    first, and the staged copy is what overwrites the target.
    """
    staged = stage(spark, df, staging_path, partition_col)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def materialize(df: DataFrame, target: str, kind: str = "table") -> DataFrame:
    """Publish a result as a temporary view (``kind='view'``) or a rebuilt Parquet table.

    A view is recomputed on every read; a table is written in full and read
    back.
    """
    if kind == "view":
        df.createOrReplaceTempView(target)
        return df.sparkSession.table(target)
    overwrite(df, target)
    return df.sparkSession.read.parquet(target)


def day_filter(col: str, days: list) -> "F.Column":
    """Predicate selecting rows whose ``col`` is one of ``days`` (NULL allowed)."""
    real = [d for d in days if d is not None]
    cond = F.col(col).isin(*real) if real else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(col).isNull()
    return cond
