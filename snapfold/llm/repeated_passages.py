"""Remove long byte strings that stand more than once in a corpus.

A string repeats if its suffix in the sorted list of all suffixes shares at
least its length with a neighbour. That list is built column by column for many
documents at once: each round puts one more byte in front of every document's
suffix, sorts the bytes stably, which is all that is needed to keep the longer
suffixes in order, and updates the common prefixes of neighbours.

A whole corpus doesn't fit such a table, so it is cut where repeats must line
up. Of all cores (strings of half the length) inside a string, the one with the
smallest hash is its anchor. Equal strings have equal anchors at equal places,
so only the surroundings of equal anchors need to be compared, side by side:

1. Every text lists its anchors, each with a hash of the core and one of its
   surroundings (all strings that hold the core).
2. Equal surroundings are repeats throughout. Each is compared once, however
   many copies it has. Cores that stand in one surrounding only are done.
3. The others go, with their bytes, to the column-wise construction, grouped by
   core. A group that is too large for one task is halved by where the strings
   start; half the starts have a longer core in common, which splits the group.

Every step's result is a Parquet table, read by the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.common import map_arrow, map_columns, mix, powers_of, stored, text_bytes, whole_groups

BASE = 0x9E3779B97F4A7C15
LENGTH = 400
STEP = 1 << 18
#: Surroundings of one core that a task compares at once.
GROUP_LIMIT = 4096
#: Stands for a place outside the text; no byte has this value.
OUTSIDE = 256


class _Hashes:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(raw * powers_of(BASE, len(raw) or 1)[:len(raw)], dtype=np.uint64, out=self.sums[1:])
        self.back = powers_of(pow(BASE, -1, 1 << 64), len(raw) + 1)

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def all_of_size(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def find_anchors(raw: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, core hash and surroundings hash of every anchor of some texts laid end to end (``ends`` starts with 0)."""
    core = length // 2
    reach = length - core
    low = np.uint64((1 << 20) - 1)
    short = np.zeros(len(raw) + 1, np.int32)
    np.add.at(short, np.maximum(ends[1:] - length + 1, ends[:-1]), 1)
    np.add.at(short, ends[1:], -1)
    fits = np.cumsum(short[:-1]) == 0
    found = []
    for begin in range(0, len(raw) - length + 1, STEP):
        first = max(0, begin - reach)
        hashes = _Hashes(raw[first:begin + STEP + length + reach])
        cores = hashes.all_of_size(core)
        # The place in the low bits makes the first of equal cores the least.
        least = _sliding_min((cores & ~low) | np.arange(len(cores), dtype=np.uint64), reach + 1)[begin - first:][:STEP]
        places = (least[fits[begin:begin + STEP][:len(least)]] & low).astype(np.int64)
        places = places[np.diff(places, prepend=-1) != 0]
        at = places + first
        text = np.searchsorted(ends, at, "right") - 1
        start, stop = np.maximum(ends[text], at - reach), np.minimum(at, ends[text + 1] - length) + length
        around = hashes.of(start - first, stop - first) ^ mix(((at - start) * 4096 + stop - at).astype(np.uint64))
        found.append((at, cores[places].astype(np.int64), around.astype(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    at, cores, around = map(np.concatenate, zip(*found, strict=True))
    once = np.unique(at, return_index=True)[1]
    return at[once], cores[once], around[once]


def repeated_starts(columns: np.ndarray, starts: int, length: int) -> np.ndarray:
    """Which strings of ``length`` repeat among equally long rows that are compared column by column.

    ``columns`` holds one row of symbols for every column. The result has one
    row for each of the first ``starts`` columns: True where the row's string
    that starts there equals another row's.
    """
    n = columns.shape[1]
    order, common = np.arange(n), np.zeros(n + 1, np.int16)
    repeats = np.zeros((starts, n), bool)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        # Neighbours with the same new symbol share one more than the least common prefix between their old places.
        same = np.flatnonzero(np.diff(symbols[moved]) == 0)
        a, b = moved[same] + 1, moved[same + 1]
        levels = [common]
        for k in range(int((b - a + 1).max(initial=1)).bit_length() - 1):
            levels.append(np.minimum(levels[-1], np.append(levels[-1][1 << k:], levels[-1][-(1 << k):])))
        level = np.frexp(b - a + 1)[1] - 1
        table = np.stack(levels)
        common = np.zeros(n + 1, np.int16)
        common[same + 1] = np.minimum(table[level, a], table[level, b - (1 << level) + 1]) + 1
        order = order[moved]
        if column < starts:
            repeats[column, order] = np.maximum(common[:-1], common[1:]) >= length
    return repeats


def _with_anchors(df: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """One row per text with a key of its own: its compressed bytes and its anchors."""

    def run(ids: pa.Array, column: pa.Array):
        raw, ends = text_bytes(column)
        at, cores, around = find_anchors(raw, ends, length)
        cuts = np.searchsorted(at, ends)
        squeeze, places = zstandard.ZstdCompressor(level=1).compress, at - np.repeat(ends[:-1], np.diff(cuts))
        split = [[side[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for side in (places, cores, around)]
        return ids, np.diff(ends), [squeeze(raw[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)], *split

    schema = f"id {df.schema[id_col].dataType.simpleString()}, size bigint, packed binary, at array<bigint>, core array<bigint>, around array<bigint>"
    return stored(map_columns(df, [id_col, text_col], schema, run).withColumn("key", F.monotonically_increasing_id()), "anchors")


def _sort_out(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tell repeats from open cases among (core, around, key, at, copies).

    The first result has the key and place of all rows whose surroundings occur
    twice. The second has one row for each different surrounding of a core that
    has several, unless all of them are known to repeat: core, key, at, copies
    and rivals (different surroundings of that core).
    """
    spans = stored(rows.groupBy("core", "around").agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "at")).alias("first")), "surroundings")
    rivals = spans.groupBy("core").agg(F.count("*").alias("rivals"), F.min("copies").alias("fewest")).where("rivals > 1 AND fewest = 1")
    repeated = rows.drop("copies").join(spans.where("copies > 1").select("core", "around"), ["core", "around"])
    return repeated, spans.join(rivals, "core").select("core", "first.key", "first.at", "copies", "rivals")


def _cut_out(docs: DataFrame, open_cases: DataFrame, length: int) -> DataFrame:
    """Add to every open case the bytes of all strings that hold its core: start (in the text) and body."""
    wanted = open_cases.groupBy("key").agg(F.collect_list(F.struct("core", "at", "copies", "rivals")).alias("cases"))
    reach = length - length // 2

    def run(keys: pa.Array, packed: pa.Array, cases: pa.Array):
        inflate, rows = zstandard.ZstdDecompressor().decompress, []
        for key, text, found in zip(keys.to_pylist(), packed, cases, strict=True):
            text = inflate(text.as_py())
            for c in found.as_py():
                start = max(0, c["at"] - reach)
                rows.append((c["core"], key, c["at"], c["copies"], c["rivals"], start, text[start:min(c["at"], len(text) - length) + length]))
        return zip(*rows, strict=True)

    return map_columns(docs.join(wanted, "key"), ["key", "packed", "cases"],
                       "core bigint, key bigint, at bigint, copies bigint, rivals bigint, start bigint, body binary", run)


def _compare(cases: DataFrame, starts: int, length: int) -> DataFrame:
    """Repeated stretches (key, start, stop) among cases with the same core.

    ``low`` says how far from the anchor the first of ``starts`` strings begins.
    """
    names = ["key", "start", "stop"]

    def found(group: pa.Table, low: int) -> pa.RecordBatch:
        key, at, copies, start = (group.column(c).to_numpy() for c in ("key", "at", "copies", "start"))
        base = at + low
        left, last = start - base, np.empty(len(key), np.int64)
        table = np.full((len(key), starts - 1 + length), OUTSIDE, np.uint16)
        for i, body in enumerate(group.column("body").to_pylist()):
            table[i, left[i]:left[i] + len(body)] = np.frombuffer(body, np.uint8)
            last[i] = left[i] + len(body) - length
        repeats = repeated_starts(np.ascontiguousarray(table.T), starts, length)
        place = np.arange(starts)[:, None]
        repeats &= (place >= left) & (place <= last) & (copies == 1)
        edges = np.diff(np.pad(repeats, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
        (row, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(base[row] + begin), pa.array(base[row] + end - 1 + length)], names=names)

    def run(batches):
        for table in whole_groups(batches):
            lows = table.column("low").to_numpy()
            # Strings of different ranges may be one and the same place, so they never share a table.
            for low in np.unique(lows).tolist():
                yield found(table.filter(pa.array(lows == low)), low)

    columns = ["core", "low", "key", "at", "copies", "start", "body"]
    return map_arrow(cases.select(*columns).repartition("core").sortWithinPartitions("core"), run, "key bigint, start bigint, stop bigint")


def _halve(cases: DataFrame, starts: int, length: int) -> DataFrame:
    """Each case twice, for the first and the last half of its strings, with the hashes of their longer core and surroundings."""
    half = (starts + 1) // 2

    def run(low, key, at, copies, start, body):
        rows = []
        for whole, k, a, n, s, text in zip(*(x.to_pylist() for x in (low, key, at, copies, start, body)), strict=True):
            for lo in (whole, whole + starts - half):
                first, last = max(s, a + lo), min(s + len(text) - length, a + lo + half - 1)
                if first <= last:
                    part = text[first - s:last - s + length]
                    hashes = _Hashes(np.frombuffer(part, np.uint8)).of(
                        np.array([a + lo + half - 1 - first, 0]), np.array([a + lo + length - first, len(part)]))
                    core, around = (hashes ^ mix(np.array([lo, (first - a) * 4096 + len(part)]).astype(np.uint64))).astype(np.int64).tolist()
                    rows.append((core, around, lo, k, a, n, first, part))
        return zip(*rows, strict=True) if rows else [[]] * 8

    return map_columns(cases, ["low", "key", "at", "copies", "start", "body"],
                       "core bigint, around bigint, low bigint, key bigint, at bigint, copies bigint, start bigint, body binary", run)


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of texts (key, start, stop) whose every string of ``length`` bytes occurs elsewhere; they may overlap."""
    reach = length - length // 2
    anchors = docs.select("key", "size", F.explode(F.arrays_zip("at", "core", "around")).alias("a")).select("key", "size", "a.*", F.lit(1).cast("bigint").alias("copies"))
    repeated, open_cases = _sort_out(anchors)
    repeats = repeated.select("key", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"),
                              (F.least("at", F.col("size") - length) + length).alias("stop"))
    cases, starts = stored(_cut_out(docs, open_cases, length).withColumn("low", F.lit(-reach).cast("bigint")), "cases"), reach + 1
    while True:
        repeats = repeats.unionByName(_compare(cases.where(F.col("rivals") <= GROUP_LIMIT), starts, length))
        large = cases.where(F.col("rivals") > GROUP_LIMIT)
        if large.isEmpty():
            return repeats
        halves, starts = stored(_halve(large, starts, length), "halves"), (starts + 1) // 2
        repeated, open_cases = _sort_out(halves)
        repeats = repeats.unionByName(repeated.select("key", "start", (F.col("start") + F.octet_length("body")).alias("stop")))
        cases = stored(halves.drop("copies", "around").join(open_cases, ["core", "key", "at"]), "cases")


def remove_repeated_passages(df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else in the table.

    Returns one row per text: ``id_col``, n_bytes, removed (array of start and
    stop of each maximal removed run, in UTF-8 bytes) and kept (the other bytes,
    joined; a cut may split a character). Strings are judged on the input, never
    cross texts, and may overlap their own copy. So equal texts of at least
    ``length`` bytes, repeated rows included, all end up empty. NULL counts as
    the empty text. Ids may repeat or be NULL; other columns are ignored.
    """
    docs = _with_anchors(df, id_col, text_col, length)
    stretches = find_repeats(docs, length).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))

    def run(ids: pa.Array, sizes: pa.Array, packed: pa.Array, stretches: pa.Array):
        inflate, removed, kept = zstandard.ZstdDecompressor().decompress, [], []
        for text, found in zip(packed, stretches, strict=True):
            text, runs, parts, done = inflate(text.as_py()), [], [], 0
            if found.is_valid:
                start, stop = (found.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(stop[order])
                new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                runs = list(zip(start[new].tolist(), reach[np.append(new[1:] - 1, len(start) - 1)].tolist(), strict=True))
            for a, b in runs:
                parts.append(text[done:a])
                done = b
            removed.append([{"start": a, "stop": b} for a, b in runs])
            kept.append(b"".join([*parts, text[done:]]))
        return ids, sizes, removed, kept

    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    return map_columns(docs.join(stretches, "key", "left"), ["id", "size", "packed", "stretches"], schema, run)
