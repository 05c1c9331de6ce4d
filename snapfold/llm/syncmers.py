"""Document fingerprints from closed syncmers.

A text is a row of words. A run of KMER_WORDS words is chosen when the smallest
hash among its words belongs to its first or its last word. Whether a run is
chosen depends on its own words alone, so a passage gives the same anchors
wherever it stands and an edit changes only the anchors it touches. Of two runs
that follow each other at least one is chosen, so any four words in a row that
an edit leaves alone keep an anchor. The anchors, in text order, are the
fingerprint.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER_WORDS = 3
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: scripts written without blanks.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[{UNSPACED}]|[^{UNSPACED}\s\p{{Z}}]+"
NEIGHBOUR_ROWS = 64
MAX_BUCKETS = 1_000_000


def with_anchors(df: DataFrame, text_col: str, anchors_col: str) -> DataFrame:
    """Add the anchors of a text as an array of int.

    Words are what stands between white space, and single characters in scripts
    written without it. A text of up to KMER_WORDS words is one run. NULL reads
    as the empty text.
    """
    words, hashes = f"_words_{anchors_col}", f"_hashes_{anchors_col}"
    chosen = F.expr(
        f"transform(filter(sequence(0, size({words}) - {KMER_WORDS}), i -> least({hashes}[i], {hashes}[i + 2]) <= {hashes}[i + 1]), "
        f"i -> hash(slice({words}, i + 1, {KMER_WORDS})))")
    return (df.withColumn(words, F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0)))
            .withColumn(hashes, F.transform(words, lambda w: F.hash(w)))
            .withColumn(anchors_col, F.when(F.size(words) > KMER_WORDS, chosen).otherwise(F.array(F.hash(words))))
            .drop(words, hashes))


def fingerprint(anchors: Column) -> Column:
    """The anchors as text, each in hexadecimal."""
    return F.array_join(F.transform(anchors, lambda a: F.lower(F.hex(a.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Anchors that both texts have over those of the one with more (0 to 1)."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def with_next_row(df: DataFrame, id_col: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the row with the next lower id; the lowest id is followed by the highest.

    Rows are bucketed by ranges of ids, and each bucket also receives the first
    row of the bucket after it, so neighbours are found inside buckets and no
    task sorts the whole table. Ids must be whole numbers, unique and not NULL.
    """
    span = df.agg(F.min(id_col).alias("low"), F.max(id_col).alias("high"), F.count("*").alias("n")).first()
    low, width = span.low or 0, 1
    if span.n:
        buckets = min(MAX_BUCKETS, max(1, span.n // NEIGHBOUR_ROWS))
        width = -(-(span.high - low + 1) // buckets)
    bucket = f"(`{id_col}` - {low}) div {width}"
    tops = df.groupBy(F.expr(bucket).alias("_b")).agg(F.max(id_col).alias("_top"))
    lowest = F.min("_b").over(Window.partitionBy())
    guests = tops.select("_top", F.coalesce(F.lead("_b").over(Window.orderBy("_b")), lowest).alias("_host"))
    # One row for each bucket, MAX_BUCKETS at most.
    placed = df.join(F.broadcast(guests), F.col(id_col) == F.col("_top"), "left").withColumn("_at", F.explode(F.expr(
        f"if(_host IS NULL, array(struct({bucket} AS b, 0 AS guest)), "
        f"array(struct({bucket} AS b, 0 AS guest), struct(_host AS b, 1 AS guest)))")))
    order = Window.partitionBy("_at.b").orderBy("_at.guest", F.col(id_col).desc())
    return (placed.select("*", *[F.lead(c).over(order).alias(prefix + c) for c in columns])
            .where("_at.guest = 0").drop("_top", "_host", "_at"))

