"""Keep one whole row per key, chosen by an ordering.

Written as ``row_number() = 1`` over a window. Spark then reads only the
columns that the caller uses, and keeps each task's first row per key before
the shuffle, so a key that holds a large share of the rows (a listing
re-scraped many times a day) arrives as one row per input task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Desc:
    """Order a column descending. ``nulls_first`` puts NULL before any value."""

    column: str
    nulls_first: bool = False


def latest_per_key(df: DataFrame, keys: list[str], order: list[Desc | str]) -> DataFrame:
    """One row per key (NULL keys form one group): the greatest by ``order``.

    Every column is ordered descending with NULLs last unless marked
    ``Desc(col, nulls_first=True)``. Among rows equal on every order column
    an arbitrary one is kept. The output keeps the input's columns.
    """
    specs = [Desc(o) if isinstance(o, str) else o for o in order]
    newest = [F.col(s.column).desc_nulls_first() if s.nulls_first else F.col(s.column).desc_nulls_last() for s in specs]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_by_partition(df: DataFrame, partition_col: str, parts: int, key: str, order: list[Desc | str]) -> DataFrame:
    """One row per key, like :func:`latest_per_key`, ready to be written to a table stored by ``partition_col``.

    The key must determine ``partition_col``. One shuffle serves both the
    choice and the write: each partition value lands in at most ``parts``
    tasks, so it gets no more files than that.
    """
    dealt = (df.withColumn("_part", F.pmod(F.hash(key), F.lit(parts)))
             .repartition(partition_col, "_part"))
    return latest_per_key(dealt, [partition_col, "_part", key], order).drop("_part")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending, NULLs last)."""
    payload_cols = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[f for i, c in enumerate(order)
                           for f in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}"))])
    picked = (df.groupBy(*[F.col(k) for k in keys])
              .agg(F.min_by(F.struct(*payload_cols), order_key).alias("_row")))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in payload_cols]) \
        .select(*df.columns)
