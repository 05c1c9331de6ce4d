"""Find benchmark items in documents.

1. Items and documents become rows of shingles, runs of SHINGLE_WORDS words. A
   passage that is similar enough lacks only a few of an item's shingles, so it
   holds at least one of any choice of more than that many. These are the item's
   anchors, taken among the shingles that are rarest in the benchmark.
2. Every shingle of every document is looked up among the anchors. This misses
   no passage, wherever it was cut, replaced or added to.
3. Around each anchor found, the stretch most like the item is measured exactly,
   each shingle weighted by how often it occurs.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.common import LETTER_SPLIT, map_columns, mix, text_bytes, text_runs, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ITEMS_AT_ONCE = 50_000
RUN_BYTES = 1 << 18

_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words at every position."""
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size if len(joined) else 0):
        joined += words[place:place + len(joined)] * _PLACES[place]
    return mix(joined)


def _words(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, and where each text starts among them (and the last one ends)."""
    # Accented capitals, from À to Þ, are folded here; the table of LETTER_SPLIT only knows single bytes.
    second = np.flatnonzero(raw[:-1] == 0xC3) + 1
    capital = second[(raw[second] < 0x9F) & (raw[second] != 0x97)]
    if len(capital):
        raw = raw.copy()
        raw[capital] += 0x20
    words, counts = word_hashes(raw, ends, LETTER_SPLIT)
    return words, np.concatenate([[0], np.cumsum(counts)])


def most_similar(stretch: list[int], item: Counter) -> tuple[float, int, int]:
    """(similarity, first, last + 1) of the part of ``stretch`` most like ``item``; similarity 0 if none reaches SIMILARITY.

    Similarity is shared shingle weight over total shingle weight.
    """
    total = item.total()
    least, longest = math.ceil(total * SIMILARITY - 1e-9), math.floor(total / SIMILARITY + 1e-9)
    hits, best = [i for i, s in enumerate(stretch) if s in item], (0.0, 0, 0)
    for k, first in enumerate(hits):
        within = hits[k:bisect_left(hits, first + longest, k)]
        if len(within) < least:
            continue
        left, shared = dict(item), 0
        for at in within:
            if left[stretch[at]]:
                left[stretch[at]] -= 1
                shared += 1
                similarity = shared / (total + at - first + 1 - shared)
                if similarity > best[0] and similarity >= SIMILARITY:
                    best = (similarity, first, at + 1)
        if best[0] == 1:
            break
    return best


class ItemIndex:
    """Benchmark items by their anchors."""

    def __init__(self, items: list[tuple[int, str]]):
        column = pa.array([t for _, t in items], pa.string())
        words, starts = _words(*text_bytes(column)) if items else (np.zeros(0, np.uint64), np.zeros(1, int))
        self.items, found = [], []
        for (key, _), start, end in zip(items, starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if end > start:
                size = min(SHINGLE_WORDS, end - start)
                self.items.append((key, size, Counter(_shingles(words[start:end], size).tolist())))
        uses = Counter()
        for _, _, shingles in self.items:
            uses.update(shingles.keys())
        for n, (_, size, shingles) in enumerate(self.items):
            weight = shingles.total() - math.ceil(shingles.total() * SIMILARITY - 1e-9) + 1
            for shingle in sorted(shingles, key=uses.__getitem__):
                found.append((size, shingle, n))
                weight -= shingles[shingle]
                if weight <= 0:
                    break
        self.groups = []
        for size in sorted({f[0] for f in found}):
            mine = sorted(f[1:] for f in found if f[0] == size)
            anchors = np.array([a for a, _ in mine], np.uint64)
            # A table of the anchors' first bits passes over nearly all other shingles.
            shift = np.uint64(64 - max(16, (32 * len(anchors)).bit_length()))
            known = np.zeros(1 << (64 - int(shift)), bool)
            known[anchors >> shift] = True
            self.groups.append((size, anchors, np.array([n for _, n in mine]), shift, known))

    def search(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, float, int, int]]:
        """(document, item id, similarity, first word, words) of the best match of each item in each document."""
        out = []
        for size, anchors, item_of, shift, known in self.groups:
            shingles = _shingles(words, size)
            at = np.flatnonzero(known[shingles >> shift])
            document = np.searchsorted(starts, at, "right") - 1
            inside = at + size <= starts[document + 1]
            at, document = at[inside], document[inside]
            low, high = (np.searchsorted(anchors, shingles[at], side) for side in ("left", "right"))
            times = high - low
            which = item_of[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
            at, document = np.repeat(at, times), np.repeat(document, times)
            order = np.lexsort((at, which, document))
            at, which, document = at[order], which[order], document[order]
            edges = np.flatnonzero(np.diff(document, prepend=-1) | np.diff(which, prepend=-1))
            for first, last in zip(edges.tolist(), [*edges[1:].tolist(), len(at)]):
                d, (key, _, item) = int(document[first]), self.items[which[first]]
                start, end = int(starts[d]), int(starts[d + 1]) - size + 1
                reach, best = math.floor(item.total() / SIMILARITY + 1e-9), (0.0, 0, 0)
                places = at[first:last]
                # Anchors near each other lie in one stretch.
                for some in np.split(places, np.flatnonzero(np.diff(places) >= reach) + 1):
                    low = max(start, int(some[0]) - reach + 1)
                    similarity, a, b = most_similar(shingles[low:min(end, int(some[-1]) + reach)].tolist(), item)
                    if similarity > best[0]:
                        best = (similarity, low - start + a, b - a + size - 1)
                    if similarity == 1:
                        break
                if best[0]:
                    out.append((d, key, *best))
        return out


def find_benchmark_items(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that stand in documents, whole or with a similarity of SIMILARITY or more.

    Returns ``id_col``, ``item_col``, similarity, first_word and words, a row for
    each document and item. Words are compared without the case of Latin
    letters and without punctuation. NULL and empty texts and items match nothing; an item of fewer
    than SHINGLE_WORDS words must stand there whole. Repeated items and
    documents each give rows. The benchmark is sent to the tasks ITEMS_AT_ONCE
    items at a time; a larger one takes several passes over the documents.
    """
    schema = (f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, `{item_col}` {benchmark.schema[item_col].dataType.simpleString()}, "
              "similarity double, first_word int, words int")
    passes = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for turn in range(passes):
        some = benchmark.where(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(passes)) == turn)
        index = ItemIndex([tuple(r) for r in some.select(item_col, item_text_col).collect()])

        def run(ids: pa.Array, column: pa.Array, index: ItemIndex = index):
            keys, out = ids.to_pylist(), []
            raw, ends = text_bytes(column)
            for at, to in text_runs(ends, RUN_BYTES):
                found = index.search(*_words(raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at]))
                out += [(keys[at + d], *rest) for d, *rest in found]
            return list(zip(*out)) or [[]] * 5

        part = map_columns(df, [id_col, text_col], schema, run)
        found = part if found is None else found.union(part)
    return found
