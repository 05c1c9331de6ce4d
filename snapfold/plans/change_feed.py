"""Change feeds: what a copy of a table must insert, update and delete to catch up.

A feed holds the full new row beside each change, so that it can be applied
without access to the source, and applied again after a break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.incremental import upsert_by_keys


def change_feed(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Changes that turn ``before`` into ``after``: its columns, and change (insert, update or delete).

    Keys identify a row in both tables, NULL equal to NULL. Deleted rows carry
    their keys only. Both tables are grouped by key in one shuffle.
    """
    values = [c for c in after.columns if c not in keys]
    sides = [df.select(*keys, F.struct(F.lit(True).alias("_there"), *values).alias(new), F.lit(None).alias(old))
             for df, new, old in ((after, "_new", "_old"), (before, "_old", "_new"))]
    rows = sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_new").eqNullSafe(F.col("_old")), "update"))
    return (rows.withColumn("change", change).where(F.col("change").isNotNull())
            .select("change", *[c if c in keys else F.col(f"_new.{c}").alias(c) for c in after.columns]))


def apply_feed(table: DataFrame, feed: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` after the changes of ``feed``; applying a feed twice changes nothing more."""
    merged = upsert_by_keys(table.withColumn("change", F.lit("kept")), feed, keys)
    return merged.where(F.col("change") != "delete").select(*table.columns)
