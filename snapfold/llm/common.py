"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapfold.session import new_workspace


#: Texts can be long, so few rows travel to Python at a time.
ROWS_AT_ONCE = 2000


def map_arrow(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``mapInArrow`` in batches of ROWS_AT_ONCE rows, which bounds a task's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))
    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, columns: list, schema: str, fn: Callable) -> DataFrame:
    """Apply ``fn`` to the chosen columns of each Arrow batch.

    ``fn`` takes one pyarrow array per column and returns one sequence per
    field of ``schema``; it may return more or fewer rows than it received.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                out = fn(*batch.columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(out, target, strict=True)], schema=target)

    return map_arrow(df.select(*columns), run, schema)


def texts(column: pa.Array) -> list[str]:
    """The column as Python strings, NULL read as the empty text."""
    return [t or "" for t in column.to_pylist()]


def chunks(items: list[str], max_chars: int = 1 << 20):
    """Slices of ``items`` of about ``max_chars`` characters; a longer text is a slice of its own."""
    start = size = 0
    for i, item in enumerate(items):
        if size and size + len(item) > max_chars:
            yield items[start:i]
            start, size = i, 0
        size += len(item)
    if start < len(items):
        yield items[start:]


def group_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connected components of ``n`` nodes under edges a[i]-b[i]: each node's smallest reachable node."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def hash_sample(df: DataFrame, id_col: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows chosen by a hash of their id (all rows of a smaller table), the same on every run."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) < int((1 << 40) * rows / total))


_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, (n - 1).bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: The word bytes of two kinds of text splitting, upper-case ASCII folded to lower case; 0 separates words.
BLANK_SPLIT = np.arange(256, dtype=np.uint8)
BLANK_SPLIT[65:91] += 32
BLANK_SPLIT[[32, *range(9, 14)]] = 0
LETTER_SPLIT = BLANK_SPLIT.copy()
LETTER_SPLIT[[c for c in range(128) if not chr(c).isalnum()]] = 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and the last one ends)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def text_runs(ends: np.ndarray, max_bytes: int):
    """(first, last + 1) of consecutive texts of about ``max_bytes`` bytes; a longer text is a run of its own."""
    at, n = 0, len(ends) - 1
    while at < n:
        to = min(n, max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1))
        yield at, to
        at = to


def word_hashes(raw: np.ndarray, ends: np.ndarray, split: np.ndarray = BLANK_SPLIT) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of some texts, and the number of words of each text.

    A word's hash is a polynomial in its bytes, read off one running sum over
    the whole array, so no word is touched in Python.
    """
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(ends) - 1, np.int64)
    folded = split[raw]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = folded != 0
    edge = np.zeros(n + 2, bool)
    edge[ends + 1] = True
    first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[1:-1]))
    after = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[2:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(folded * powers_of(_BASE, n), dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[after] - sums[first]) * powers_of(pow(_BASE, -1, 1 << 64), n)[first])
    return hashes, np.diff(np.searchsorted(first, ends))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written once to the shared checkpoint folder and read back, so later steps don't compute it again."""
    folder = new_workspace(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_groups(batches):
    """Regroup Arrow batches sorted by their first column, so that no value's rows are spread over two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(0)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``fn`` to whole Arrow batches, all columns kept; it may drop rows or replace a column's values."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    return map_arrow(df, run, df.schema)
