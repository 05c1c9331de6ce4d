"""As-of join: each row finds the newest matching row before its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: list[str],
              ties: tuple[str, ...] = (), inclusive: bool = True) -> DataFrame:
    """Add to every row of ``left`` the ``columns`` of the newest row of ``right`` with the same key.

    The row found is the last one by ``right_time``, then ``ties`` (NULLs
    lowest), whose time is at most ``left_time``, or before it if not
    ``inclusive``. NULL keys and times match nothing, and rows without a match
    keep NULLs.

    Both sides are laid into one sequence for each key, where the last value
    seen so far is the match. So each row is sorted once, while a join on a
    range of times would compare every row with all earlier ones of its key.
    """
    order = [F.lit(None).cast(right.schema[c].dataType).alias(f"_tie{i}") for i, c in enumerate(ties)]
    asked = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.lit(2 if inclusive else 0).alias("_side"),
                        *order, F.struct(*left.columns).alias("_row"))
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_at"), F.lit(1).alias("_side"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)], F.struct(*columns).alias("_found"))
    so_far = (Window.partitionBy("_key").orderBy("_at", "_side", *[f"_tie{i}" for i in range(len(ties))])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("_found", F.last("_found", ignorenulls=True).over(so_far))
            .where(F.col("_side") != 1).select("_row.*", *[F.col(f"_found.{c}").alias(c) for c in columns]))
