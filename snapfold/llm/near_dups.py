"""Near-duplicate documents by an inverted join over MinHash signatures.

1. Every document becomes its set of word shingles and a signature of
   COORDINATES minima. Documents with equal sets are one from here on, so
   exact copies cost nothing further however many there are.
2. Documents are posted under their (coordinate, value) pairs. Two documents
   that agree in MATCHES coordinates share a posting among their
   COORDINATES - MATCHES + 1 rarest ones, so only those are joined (prefix)
   and long postings, such as those of a passage that many documents quote,
   are mostly skipped.
3. Documents that meet count their collisions over the whole signature. Those
   with MATCHES or more form candidate groups.
4. Within a candidate group every pair is compared on its full shingle sets,
   and the links form the result.

Long postings and large groups are cut into blocks, and each pair of blocks is
compared in a task of its own. A task reports how its documents hang together,
not each pair, so output grows with documents even where thousands are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapfold.llm.common import group_labels, map_columns, mix, stored, text_bytes, text_runs, whole_groups, word_hashes
from snapfold.operators.graph import connected_components

COORDINATES, MATCHES = 32, 16
PREFIX = COORDINATES - MATCHES + 1
POSTING_BLOCK, GROUP_BLOCK = 2048, 512
BROADCAST_CANDIDATES = 2_000_000
RUN_BYTES = 1 << 18

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int):
    """Sorted distinct shingle hashes of every text; a text of fewer words is one shingle, one without words has none."""
    raw, ends = text_bytes(column)
    for at, to in text_runs(ends, RUN_BYTES):
        words, counts = word_hashes(raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for place in range(size if len(joined) else 0):
            joined += words[place:place + len(joined)] * _PLACES[place]
        joined = mix(joined)
        start = 0
        for n in counts.tolist():
            if n >= size:
                yield np.unique(joined[start:start + n - size + 1])
            elif n:
                yield mix((words[start:start + n] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            start += n


def _signatures(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The smallest hash of each set under each of COORDINATES hash functions."""
    out = [np.zeros(0, np.int32)] * len(sets)
    full = [i for i, s in enumerate(sets) if len(s)]
    for at in range(0, len(full), 256):
        some = full[at:at + 256]
        values = np.concatenate([sets[i] for i in some])
        first = np.cumsum([0, *(len(sets[i]) for i in some[:-1])])
        found = np.stack([np.minimum.reduceat((values * f) >> np.uint64(32), first) for f in _FACTORS], 1)
        for i, row in zip(some, found.astype(np.uint32).view(np.int32), strict=True):
            out[i] = row
    return out


def _sketch(df: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def run(ids: pa.Array, column: pa.Array):
        sets = list(shingle_sets(column, size))
        return ids, [len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], _signatures(sets)

    docs = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return map_columns(docs, ["id", "text"], "id bigint, n_shingles bigint, content binary, signature array<int>", run)


def _tiles(df: DataFrame, key: list[str], size: Column, block: int) -> DataFrame:
    """Give rows a ``tile``: one for a group of up to ``block`` rows, else one for each pair of its blocks."""
    blocks = F.ceil(size / block).cast("int")
    mine = F.pmod(F.xxhash64(F.lit(3), "id"), blocks).cast("int")
    return (df.withColumn("_mine", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("tile", F.xxhash64(*key, F.least("_mine", "_other"), F.greatest("_mine", "_other"))).drop("_mine", "_other"))


def _links(df: DataFrame, of_group, column: str) -> DataFrame:
    """(id, root) rows saying how the documents of each tile hang together."""
    schema = "id bigint, root bigint"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for table in whole_groups(batches):
            ids = table["id"].to_numpy()
            label = of_group(table["tile"].to_numpy(), table[column].combine_chunks())
            linked = np.bincount(label, minlength=len(ids))[label] > 1
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], schema=target)

    return df.select("tile", "id", column).repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(run, schema)


def _collisions(tile: np.ndarray, signatures: pa.Array) -> np.ndarray:
    """Join the rows of a tile that agree in MATCHES coordinates or more."""
    values = signatures.flatten().to_numpy().reshape(-1, COORDINATES)
    n, label = len(tile), np.arange(len(tile))
    near, far, held, left, apart = [], [], 0, np.arange(len(tile) - 1), 1
    while len(left):
        left = left[tile[left] == tile[left + apart]]
        open_ = left[label[left] != label[left + apart]]
        hit = open_[(values[open_] == values[open_ + apart]).sum(1) >= MATCHES]
        near.append(hit)
        far.append(hit + apart)
        held += len(hit)
        apart += 1
        left = left[left + apart < n]
        if held > 100_000 or not len(left):
            rest = np.arange(n)
            label = group_labels(n, np.concatenate([rest, *near]), np.concatenate([label, *far]))
            near, far, held = [], [], 0
    return label


def _confirmed(percent: int):
    def of_group(tile: np.ndarray, sets: pa.Array) -> np.ndarray:
        """Join the rows of a tile whose shingle sets are alike enough."""
        label, firsts = np.arange(len(tile)), np.flatnonzero(np.diff(tile, prepend=tile[0] - 1 if len(tile) else 0))
        for lo, hi in zip(firsts, [*firsts[1:], len(tile)], strict=True):
            group = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets[lo:hi]]
            size = np.array([len(s) for s in group])
            if len(group) == 2:
                shared = np.array([[size[0], n := len(np.intersect1d(*group, assume_unique=True))], [n, size[1]]])
            else:
                _, column, uses = np.unique(np.concatenate(group), return_inverse=True, return_counts=True)
                row, useful = np.repeat(np.arange(len(group)), size), np.cumsum(uses > 1) - 1
                row, column = row[uses[column] > 1], useful[column[uses[column] > 1]]
                order = np.argsort(column, kind="stable")
                row, column = row[order], column[order]
                shared, width = np.zeros((len(group), len(group)), np.float32), 8192
                for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                    a, b = np.searchsorted(column, [at, at + width])
                    holds = np.zeros((len(group), width), np.float32)
                    holds[row[a:b], column[a:b] - at] = 1
                    shared += holds @ holds.T
            a, b = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size - shared), 1))
            label[lo:hi] = lo + group_labels(len(group), a, b)
        return label

    return of_group


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``id_col`` (long), n_shingles and component_id: the smallest id that
    a document reaches over links. Two documents are linked if their sets of
    ``shingle_words``-word shingles share at least ``percent`` % of their union.
    Words are split at white space and compared without ASCII case. NULL texts
    and texts without words are linked with nothing. Ids must be unique; other
    columns are ignored. A pair right at the threshold is missed with a
    probability of about 1 in 100,000 (fewer than MATCHES signature matches).
    """
    sketches = stored(_sketch(df, id_col, text_col, shingle_words), "shingles")
    distinct = stored(sketches.where("n_shingles > 0").groupBy("content").agg(F.min(F.struct("id", "signature")).alias("first"))
                      .select("content", "first.*"), "distinct")

    shared = Window.partitionBy("at", "value")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("uses", "at", "value"))), 1, PREFIX)
    unshared = COORDINATES - F.count("*")
    prefix = (distinct.select("id", F.posexplode("signature").alias("at", "value"))
              .withColumn("uses", F.count("*").over(shared)).where("uses > 1")
              .groupBy("id").agg(rarest.alias("rare"), F.greatest(F.lit(0), PREFIX - unshared).alias("take")).where("take > 0")
              .select("id", F.explode(F.slice("rare", F.lit(1), F.col("take"))).alias("p")).select("id", "p.*"))
    meeting = _tiles(prefix, ["at", "value"], F.col("uses"), POSTING_BLOCK).join(distinct.select("id", "signature"), "id")
    candidates = connected_components(_links(meeting, _collisions, "signature"), "id", "root")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    placed = stored(_tiles(candidates.join(sizes, "component"), ["component"], F.col("size"), GROUP_BLOCK), "candidates")
    to_read = F.broadcast(placed) if placed.count() <= BROADCAST_CANDIDATES else placed
    texts_of = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).join(to_read, "id")
    sets = map_columns(texts_of, ["tile", "id", "text"], "tile bigint, id bigint, shingles binary",
                       lambda tile, ids, column: (tile, ids, [s.tobytes() for s in shingle_sets(column, shingle_words)]))
    links = stored(_links(sets, _confirmed(percent), "shingles"), "links")
    if placed.where(F.col("size") > GROUP_BLOCK).limit(1).count():
        links = connected_components(links, "id", "root").withColumnRenamed("component", "root")

    labels = distinct.select("content", "id").join(links, "id", "left").select("content", F.coalesce("root", "id").alias("component_id"))
    return (sketches.join(labels, "content", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
