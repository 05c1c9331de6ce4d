"""Align the tokens of two tokenizers over the same texts.

A byte-level BPE and a SentencePiece model encode every text in full. Both
start a token at every space that follows a visible character, so there the
text is cut into windows, mostly words, once it is verified that the tokens on
both sides spell the same bytes. Within a window, every end shared by both
sides closes a group of tokens. Words repeat, so a word's ids are remembered,
and a window's alignment under its two runs of ids.

Both tokens that end at a shared byte are linked. How often a corpus links two
ids says which entries of the two vocabularies correspond. Frequent pairs are
few by their very definition, so their counts are broadcast; the others are
joined by pair.
"""

from __future__ import annotations

import gc
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import Window as SqlWindow
from pyspark.sql import functions as F

from snapfold.llm.common import chunks, map_columns, stored, texts
from snapfold.llm.token_files import WordEncoder

#: Characters of different words that a task remembers the tokens and alignments of.
CACHED_CHARS = 4_000_000
#: A pair is frequent if it holds more than this part of all links, so there are fewer than this many.
FREQUENT_PAIRS = 1 << 18

SCHEMA = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "pairs array<bigint>, uses array<bigint>")


#: The ids of one stretch of text under both tokenizers, serialized.
Window = tuple[bytes, bytes]

#: Text cut before every space that follows a visible character. Four control characters are white space to Python
#: but not to the tokenizers.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+(?:(?! )[^\S\x1c-\x1f]+[\S\x1c-\x1f]+)*(?:[^\S\x1c-\x1f]+\Z)?|[^\S\x1c-\x1f]+").findall


def byte_characters() -> dict[str, int]:
    """The characters that spell bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAligner:
    """Encodes texts with two tokenizers and aligns the results."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.words, self.pieces = WordEncoder(byte_level_path), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        to_byte, library, pieces = byte_characters(), self.words.library, self.pieces
        special = {i: t.content for i, t in library.get_added_tokens_decoder().items()}
        self.a_bytes = [special[i].encode() if i in special else bytes(map(to_byte.__getitem__, library.id_to_token(i)))
                        for i in range(library.get_vocab_size())]
        self.b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side)), np.int64) for side in (self.a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in side]) for side in (self.a_bytes, self.b_bytes))
        # How an id is written inside a group and at the end of its side, first for all ids of one side, then of the other.
        self.written = [b"%d%s" % (i, mark) for side, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                        for mark in (marks[:1], marks[1:]) for i in range(len(side))]
        self.written_sizes = np.array(list(map(len, self.written)), np.int64)
        # Without pieces that have a space after another character, merges never cross the start of a word.
        self.separable = not any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size()))
        self.tokens: dict[str, Window] = {}
        self.known: dict[Window, tuple[bytes, bytes, int, int]] = {}
        self.room = CACHED_CHARS

    def _encode_words(self, words: list[str]) -> dict[str, Window | None]:
        """Both tokenizers' ids of each word, or None where one of them alters the word."""
        a_side, found = self.words.encode_words(words), self.pieces.encode([w[1:] for w in words], num_threads=1)
        cuts, raw = (np.cumsum(list(map(len, found))) * 4).tolist(), np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        windows = {w: (a_side[w], raw[i:j]) for w, i, j in zip(words, [0, *cuts], cuts)}

        def spelled(side: list[bytes], ids: bytes, dtype) -> bytes:
            return b"".join(map(side.__getitem__, np.frombuffer(ids, dtype).tolist()))

        def same(text: str, a_raw: bytes, b_raw: bytes) -> bool:
            return spelled(self.a_bytes, a_raw, self.words.dtype) == spelled(self.b_bytes, b_raw, np.int32) == text.encode()

        if same("".join(words), b"".join(map(a_side.__getitem__, words)), raw):
            return windows
        return {w: ids if same(w, *ids) else None for w, ids in windows.items()}

    def _align_windows(self, windows: list[Window]) -> list[tuple[bytes, bytes, int, int]]:
        """The groups of each window as text, its links (first id * 2**32 + second id, 8 bytes each) and its tokens on both sides.

        Both sides of a window spell the same bytes, so windows laid end to end
        stay in step and all shared ends are found at once.
        """
        a = np.frombuffer(b"".join([w[0] for w in windows]), self.words.dtype).astype(np.int64)
        b = np.frombuffer(b"".join([w[1] for w in windows]), np.int32).astype(np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[at] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[at[a_last]] = True
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        links = ((a[a_last] << 32) + b[b_last]).tobytes()
        # Each group is written as its first ids, then its second ids.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_stops)[np.cumsum(a_last) - a_last]] = a + len(self.a_bytes) * a_last
        order[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = b + 2 * len(self.a_bytes) + len(self.b_bytes) * b_last
        groups = b"".join(map(self.written.__getitem__, order.tolist()))
        n_a, n_b = np.array([len(w[0]) for w in windows]) // self.words.dtype.itemsize, np.array([len(w[1]) for w in windows]) // 4
        a_to, b_to = np.cumsum(n_a), np.cumsum(n_b)
        text_to = np.cumsum(self.written_sizes[order])[a_to + b_to - 1].tolist()
        link_to = (np.cumsum(a_last)[a_to - 1] * 8).tolist()
        return [(groups[i:j], links[k:n], *sizes) for i, j, k, n, *sizes in zip(
            [0, *text_to], text_to, [0, *link_to], link_to, n_a.tolist(), n_b.tolist())]

    def align(self, batch: list[str]) -> list[tuple]:
        """One row of SCHEMA for every text."""
        split = [_WORDS(" " + t) if self.separable else [" " + t] for t in batch]
        if self.room < 0:
            self.tokens, self.known, self.room = {}, {}, CACHED_CHARS
        tokens, known = self.tokens, self.known
        new = list(set(chain.from_iterable(split)).difference(tokens))
        self.room -= sum(map(len, new))
        tokens.update(self._encode_words(new))
        windows = [w for w in map(tokens.__getitem__, new) if w and w not in known]
        if windows:
            known.update(zip(windows, self._align_windows(windows), strict=True))
        rows = []
        for text, words in zip(batch, split, strict=True):
            cut = list(map(tokens.__getitem__, words))
            if not text or None in cut:
                rows.append((0, 0, 0, 0, "", [], []))
                continue
            groups, links, n_a, n_b = zip(*map(known.__getitem__, cut), strict=True)
            links = np.frombuffer(b"".join(links), np.int64)
            pairs, uses = np.unique(links, return_counts=True)
            # Every shared end closes one group and links one pair.
            rows.append((sum(n_a), sum(n_b), len(links), len(links), sha256(b"".join(groups)[:-1]).hexdigest(), pairs, uses))
        return rows


@lru_cache(maxsize=2)
def load_aligner(byte_level_path: str, pieces_path: str) -> TokenAligner:
    return TokenAligner(byte_level_path, pieces_path)


def align_tokens(df: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every whole text.

    The byte-level tokenizer reads a space and the text, as the other adds that
    space itself. Returns ``id_col``, a row key of its own, and per text: n_a and
    n_b (tokens), n_groups, n_links, groups_sha256 (of ``a1,a2|b1;a3|b2,b3``, ids
    in text order), pairs (linked ids, first * 2**32 + second) and uses of each.
    NULL and empty texts, and texts that either tokenizer alters, have no tokens:
    zeros and ''. Repeated rows and NULL ids stay rows; other columns are ignored.
    The result is written once.
    """

    def run(ids: pa.Array, column: pa.Array):
        align = load_aligner(byte_level_path, pieces_path).align
        # The remembered words hold no cycles, so searching them for garbage again and again would be in vain.
        gc.disable()
        try:
            return ids, *zip(*(row for group in chunks(texts(column)) for row in align(group)), strict=True)
        finally:
            gc.freeze()
            gc.enable()

    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, {SCHEMA}"
    return stored(map_columns(df, [id_col, text_col], schema, run).withColumn("key", F.monotonically_increasing_id()), "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair: pair, count and best (no other pair with that second id is more frequent)."""
    counts = _links(aligned).groupBy("pair").agg(F.sum("n").alias("count"))
    # One row for each entry of the first vocabulary at most.
    same_b = SqlWindow.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    return stored(counts.withColumn("best", F.col("count") == F.max("count").over(same_b)), "pairs")


def _links(aligned: DataFrame) -> DataFrame:
    return aligned.select("key", F.explode(F.arrays_zip("pairs", "uses")).alias("link")).select("key", F.col("link.pairs").alias("pair"), F.col("link.uses").alias("n"))


def rate_alignments(aligned: DataFrame) -> DataFrame:
    """Add to each text of :func:`align_tokens` how usual its links are in the whole table.

    n_best counts the links whose pair is the most frequent one of its second id
    (ties included), count_sum adds up the corpus counts of all links.
    """
    counts = pair_counts(aligned)
    total = aligned.agg(F.sum("n_links")).first()[0] or 0
    frequent = F.col("count") * FREQUENT_PAIRS > total
    common, links = F.broadcast(counts.where(frequent)), _links(aligned)

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    parts = summed(links.join(common, "pair")).unionByName(summed(links.join(common, "pair", "left_anti").join(counts.where(~frequent), "pair")))
    sums = parts.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "key", "left").fillna(0, ["n_best", "count_sum"])
