"""Clearing what finished runs leave behind: staged copies and superseded table versions.

A folder under the output location is needed if a reader sees it (the newest
finished version of a table) or if an unfinished run may have to resume from
it. Everything else that runs wrote is left over.

Only files of runs that this process started are deleted. Those of earlier
processes are listed by :func:`leftovers`, for whoever owns the storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from snapfold.plans import pipeline
from snapfold.sources.sinks import path_exists


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    fs, hadoop_path = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All Parquet files under ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    found, files = [], fs.listFiles(hadoop_path, True)
    while files.hasNext():
        found.append(files.next().getPath().toString())
    return [f for f in found if f.endswith(".parquet")]


def leftovers(spark: SparkSession, out_dir: str) -> list[tuple[str, str]]:
    """(run id, folder) of everything that neither a current table nor an unfinished run needs."""
    journal = pipeline.Journal(spark, out_dir)
    finished, unfinished = journal.finished(), journal.unfinished()
    found = [(run, f"{out_dir}/_work/{run}") for run in _folders(spark, f"{out_dir}/_work") if run not in unfinished]
    for table in pipeline.PUBLISHED:
        current = pipeline.current_version(spark, out_dir, table, finished)
        found += [(run, pipeline.published_path(out_dir, table, run)) for run in _folders(spark, f"{out_dir}/{table}/_v")
                  if run != current and run not in unfinished]
    return found


def purge_run_leftovers(spark: SparkSession, out_dir: str) -> list[str]:
    """Delete the leftovers of this process's own runs and return the deleted folders.

    A second purge finds nothing. Current tables, unfinished runs and the
    journal stay, so later runs work as before.
    """
    own = [folder for run, folder in leftovers(spark, out_dir) if (out_dir, run) in pipeline.RUNS_OF_THIS_PROCESS]
    for folder in own:
        fs, hadoop_path = _file_system(spark, folder)
        fs.delete(hadoop_path, True)
    return own


def leftover_files(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """Data files still left over, by the table whose rows they hold."""
    counts: dict[str, int] = {}
    for _, folder in leftovers(spark, out_dir):
        for path in data_files(spark, folder):
            inside = path.split(out_dir.rsplit("/", 1)[-1], 1)[-1].strip("/")
            table = inside.split("/")[0]
            if table == "_work":
                table = pipeline.HISTORY if "history" in inside.split("/", 2)[2] else pipeline.FACT if "fact" in inside.split("/", 2)[2] else "bronze"
            counts[table] = counts.get(table, 0) + 1
    return counts
