"""A stored Type 2 location history that takes in loads one by one, in any order.

Two tables under one folder, both partitioned by the number of the load::

    location_days/      what each load says about a property on a snapshot day
    location_versions/  all versions of the properties that the load touched

A property's current versions are those of the last load that touched it. A
load reads the stored days of its own properties only, and writes new files
only, so a snapshot day between known ones can split, extend or merge versions
while every other property stays as it is. A load that stopped part-way is
brought in again under its number, before the next one; it then replaces its
own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.operators.latest import latest_per_key
from snapfold.plans.analytics import ID, SCD2_COLUMNS, scd2_location_history
from snapfold.plans.models import HISTORY_ORDER
from snapfold.sources.sinks import overwrite, read_if_exists

DAYS, VERSIONS = "location_days", "location_versions"
LOAD = "load_no"
#: Rows of a property-day that are equal in load, scrape time and price are told apart by their values,
#: so that the order in which loads come in never decides.
_NEWEST = [*HISTORY_ORDER, *SCD2_COLUMNS]


def _newest_days(rows: DataFrame) -> DataFrame:
    columns = dict.fromkeys(["property_sk", ID, "snapshot_date", *_NEWEST])
    return latest_per_key(rows.where(F.col(ID).isNotNull()).select(*columns), ["property_sk"], _NEWEST)


def add_load(spark: SparkSession, folder: str, staged: DataFrame, load_no: int) -> None:
    """Bring the staged rows of one load into the history under ``folder``.

    ``load_no`` counts the loads in the order in which they are brought in,
    which need not be the order of their times.
    """
    overwrite(_newest_days(staged), f"{folder}/{DAYS}/{LOAD}={load_no}")
    days = spark.read.parquet(f"{folder}/{DAYS}").where(F.col(LOAD) <= load_no)
    touched = days.where(F.col(LOAD) == load_no).select(ID).distinct()
    versions = scd2_location_history(_newest_days(days.join(touched, ID, "left_semi")))
    overwrite(versions, f"{folder}/{VERSIONS}/{LOAD}={load_no}")


def read_versions(spark: SparkSession, folder: str, up_to: int | None = None) -> DataFrame | None:
    """The versions of every property, as they stood after load ``up_to`` (default: now); None before the first load."""
    stored = read_if_exists(spark, f"{folder}/{VERSIONS}")
    if stored is None:
        return None
    if up_to is not None:
        stored = stored.where(F.col(LOAD) <= up_to)
    last = F.max(LOAD).over(Window.partitionBy(ID))
    return stored.withColumn("_last", last).where(F.col("_last") == F.col(LOAD)).drop("_last", LOAD)


def version_changes(spark: SparkSession, folder: str, load_no: int) -> DataFrame:
    """Versions that load ``load_no`` added, changed or removed.

    The columns show the version after the load; for a removed one, before it.
    """
    after = spark.read.parquet(f"{folder}/{VERSIONS}").where(F.col(LOAD) == load_no).drop(LOAD)
    before = read_versions(spark, folder, load_no - 1).join(after.select(ID).distinct(), ID, "left_semi")
    values = [c for c in after.columns if c not in (ID, "version")]
    old = before.select(ID, "version", F.struct(*values).alias("_old"))
    new = after.select(ID, "version", F.struct(*values).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    return (new.join(old, [ID, "version"], "full").withColumn("change", change).where(F.col("change").isNotNull())
            .withColumn("_row", F.coalesce("_new", "_old")).select(ID, "version", "change", *[f"_row.{c}" for c in values]))
