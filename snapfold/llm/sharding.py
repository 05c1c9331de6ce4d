"""Proportional stratified interleaving: shards that each match the corpus mixture.

Rows are shuffled by a seeded hash within their stratum (the source). A row's
fractional rank is its place in that order divided by the stratum's size.
Sorting all rows by fractional rank interleaves the strata in proportion, and
cutting that order into equal runs gives shards of equal row counts and equal
mixture.

No stratum is ever sorted in one task. Ranks are counted in two steps: rows
fall into many small hash buckets, bucket sizes are summed into offsets, and
row numbers are taken inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 256
MAX_BUCKETS = 1 << 16


def _bucket_offsets(rows: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Rows in earlier buckets of the same key, for every bucket (at most MAX_BUCKETS a key)."""
    sizes = rows.groupBy(*keys, bucket).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*keys, bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))


def interleave_shards(df: DataFrame, shards: int, id_col: str = "doc_id", stratum_col: str = "source",
                      keep: dict | None = None, seed: int = 17) -> DataFrame:
    """Assign every row a shard and a slot within it.

    Returns ``id_col``, the columns of ``keep`` (name to expression over
    ``df``), shard (int, from 0) and slot (long, gapless from 0 in each
    shard). Shard sizes differ by at most one row and each stratum is spread
    over the shards in proportion. NULL strata form one stratum. Repeated rows
    each get a slot of their own. An empty input gives no rows; other columns
    of ``df`` are ignored.
    """
    keep = keep or {}
    total = df.count()
    buckets = min(MAX_BUCKETS, max(1, total // BUCKET_ROWS))
    mix = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = df.select(
        F.col(id_col).alias("_id"), F.struct(*[e.alias(n) for n, e in keep.items()], F.lit(0).alias("_")).alias("_keep"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit("")).alias("_stratum"),
        mix.alias("_mix"), F.pmod(F.shiftright(mix, 20), F.lit(buckets)).alias("_bucket"))

    strata = rows.groupBy("_stratum").agg(F.count("*").alias("_size"))
    within = Window.partitionBy("_stratum", "_bucket").orderBy("_mix", "_id")
    ranked = (rows.withColumn("_row", F.row_number().over(within))
              .join(_bucket_offsets(rows, ["_stratum"], "_bucket"), ["_stratum", "_bucket"])
              .join(strata, "_stratum")
              .withColumn("_share", (F.col("_before") + F.col("_row") - 0.5) / F.col("_size"))
              .select("_id", "_keep", "_stratum", "_mix", "_share",
                      F.floor(F.col("_share") * buckets).alias("_band")))

    within_band = Window.partitionBy("_band").orderBy("_share", F.xxhash64("_stratum"), "_stratum", "_mix", "_id")
    placed = (ranked.withColumn("_row", F.row_number().over(within_band))
              .join(_bucket_offsets(ranked, [], "_band"), "_band")
              .withColumn("_at", F.col("_before") + F.col("_row") - 1)
              .withColumn("_shard", F.expr(f"_at * {shards} div {max(total, 1)}")))
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return placed.select(F.col("_id").alias(id_col), *[F.col(f"_keep.{n}").alias(n) for n in keep],
                         F.col("_shard").cast("int").alias("shard"), (F.col("_at") - first).alias("slot"))
