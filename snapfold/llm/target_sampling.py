"""Importance resampling: draw the documents that look most like a target collection.

Words are hashed into a fixed number of buckets. How much more often a bucket
occurs in the target than in the documents is its gain, and a document's weight
is the mean gain of its words. Adding Gumbel noise to the weights and taking
the highest sums draws without replacement in proportion to the weights.

The gains fit into one small array, so tasks score documents by looking them
up. The cutoff is found by bisection: every job counts the stored scores at or
above several values at once, which narrows the interval by five halvings. Only
the drawn rows are sorted, by ranges, to number them.
"""

from __future__ import annotations

import math
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.common import map_arrow, map_columns, stored

BUCKETS = 10_000
CACHED_FEATURES = 500_000
#: Values counted by one bisection job; 31 inner values are five halvings.
PROBES = 31
NO_ID = -(1 << 63)

#: Upper-case ASCII letters as lower case, and every other ASCII character that is no letter or digit as a blank.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class FeatureBuckets(dict):
    """The bucket of a feature: the CRC-32 of its bytes modulo the number of buckets."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: bytes, longest_run: int) -> tuple[int, list[int]]:
        """The number of words of a text, and the buckets of all runs of 1 to ``longest_run`` words."""
        words = text.translate(_FOLD).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, longest_run + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), found


def _bucket_counts(df: DataFrame, text_col: str, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        known, counts = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(np.array(known.of(text.as_py() or b"", longest_run)[1], np.int64), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bucket", "uses"])

    partial = map_arrow(df.select(F.col(text_col).cast("binary")), run, "bucket bigint, uses bigint")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():  # at most one row a bucket
        counts[row.bucket] = row.uses
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of a bucket's share in the target over its share in the source, smoothed by one and rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(seed: str, doc_id: int | None) -> int:
    """1000 times a Gumbel draw fixed by the seed and the id, rounded down; a NULL id counts as the empty text."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def cutoff(df: DataFrame, value: Column, low: int, high: int, wanted: int) -> tuple[int, int]:
    """The greatest value that at least ``wanted`` rows reach, and how many rows lie above it.

    ``low`` must be reached by that many rows, and no value may exceed ``high``.
    """
    above = 0
    while low < high:
        probes = sorted({low + -(-(high - low) * i // (PROBES + 1)) for i in range(1, PROBES + 2)})
        counts = list(df.agg(*[F.count_if(value >= p) for p in probes]).first())
        reached = [p for p, n in zip(probes, counts, strict=True) if n >= wanted]
        beyond = [(p, n) for p, n in zip(probes, counts, strict=True) if n < wanted]
        low = reached[-1] if reached else low
        high, above = (beyond[0][0] - 1, beyond[0][1]) if beyond else (high, above)
    return low, above


def _ranked(rows: DataFrame) -> DataFrame:
    """Number rows from 1 by descending score, then ascending id, one range of them a task."""
    order = [F.desc("score"), F.asc("order_id")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)}), "drawn")
    before, starts = 0, []
    for row in placed.groupBy("part").count().orderBy("part").collect():  # one row a task
        starts.append((row.part, before))
        before += row["count"]
    offsets = F.broadcast(placed.sparkSession.createDataFrame(starts, "part bigint, before bigint"))
    return placed.join(offsets, "part").withColumn("rank", F.col("before") + F.col("place") + 1)


def resample_to_target(df: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: str = "2024",
                       buckets: int = BUCKETS, longest_run: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring those like ``target``.

    Returns one row per document: ``id_col``, n_features, weight, score and
    rank (1 for the highest score; NULL where not drawn), all bigint. ``id_col``
    holds whole numbers. Ties go to the smaller id, a NULL id first; of rows
    that share id and score any may be drawn. NULL and empty texts have no
    features, weight 0 and no rank (unless ``min_words`` is 0). An empty target
    only favours rare words. Other columns of both tables are ignored.
    """
    gains = bucket_gains(_bucket_counts(df, text_col, buckets, longest_run), _bucket_counts(target, text_col, buckets, longest_run))
    known = []

    def score(ids: pa.Array, texts: pa.Array):
        if not known:
            known.append(FeatureBuckets(buckets))
        ids, rows = ids.to_pylist(), []
        for doc_id, text in zip(ids, texts, strict=True):
            n_words, found = known[0].of(text.as_py() or b"", longest_run)
            weight = int(gains[found].sum()) // len(found) if found else 0
            rows.append((n_words, len(found), weight, weight + gumbel_noise(seed, doc_id)))
        return ids, *zip(*rows, strict=True)

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    scored = stored(map_columns(df, [F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")], schema, score), "weights") \
        .withColumn("order_id", F.coalesce("doc_id", F.lit(NO_ID)))
    able = scored.where(F.col("n_words") >= min_words)
    seen = able.agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).first()
    wanted = seen.n * percent // 100
    columns = [F.col("doc_id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last, above = cutoff(able, F.col("score"), seen.low, seen.high, wanted)
    tied = able.where(F.col("score") == last)
    ends = tied.agg(F.min("order_id").alias("low"), F.max("order_id").alias("high")).first()
    # Small ids win a tie, so the bisection runs over the ids' complements, which order the other way round.
    last_id = ~cutoff(tied, F.bitwise_not("order_id"), ~ends.high, ~ends.low, wanted - above)[0]
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > last) | ((F.col("score") == last) & (F.col("order_id") <= last_id)))
    # Rows that equal the last drawn one in score and id are ranked too, and lose their rank beyond the wanted number.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return _ranked(scored.where(drawn)).select(*columns, rank).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
