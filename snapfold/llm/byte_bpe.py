"""Byte-level BPE as a tree reduction.

Encoding is a monoid: encode both halves of a text, then join them. A join
re-encodes a window around the seam and widens it until the tokens outside
provably equal those of the whole text. A long run of white space is encoded as
the single match that it is, past the split expression, whose memory it would
exhaust. The windows are right once both edges lie
where white space follows another character: no match of the split pattern
crosses such a place and none depends on what stands before it, so matching
restarts there whatever the context. Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from snapfold.llm.common import map_columns, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 13
FIRST_REACH = 32

#: A place where matching restarts: after this character, before a blank or line end.
_RESTART = re.compile(r"\S(?=[ \n])")

#: A long run of white space up to its last character: one match of the split pattern.
#: The last character goes with what follows, if anything does.
LONG_BLANK = 1 << 14
_WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(rf"(?<!{_WHITE}){_WHITE}{{{LONG_BLANK},}}(?:\Z|(?={_WHITE}))")


class ByteBpe:
    """Encoder and decoder for one rank table (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` (unsigned 32-bit)."""
        runs = list(_LONG_RUN.finditer(text)) if len(text) > LONG_BLANK else []
        if not runs:
            return self._encode_tree(text)
        parts, at = [], 0
        for run in runs:
            parts += [self._encode_tree(text[at:run.start()]), self._encode_piece(run[0])]
            at = run.end()
        return np.concatenate([*parts, self._encode_tree(text[at:])])

    def _encode_tree(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._encode_window(text)
        half = len(text) // 2
        return self._join(text[:half], self._encode_tree(text[:half]), text[half:], self._encode_tree(text[half:]))

    def _encode_piece(self, piece: str) -> np.ndarray:
        return np.array(self.library._encode_single_piece(piece), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.library.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _encode_window(self, text: str) -> np.ndarray:
        return self.library.encode_to_numpy(text, disallowed_special=())

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        tail, head, reach = "", "", FIRST_REACH
        while not tail:
            found = [m.end() for m in _RESTART.finditer(left, max(0, len(left) - reach))]
            tail = left[found[-1]:] if found else left if reach >= len(left) else ""
            reach *= 2
        reach = FIRST_REACH
        while not head:
            found = _RESTART.search(right, 0, reach)
            head = right[:found.end()] if found else right if reach >= len(right) else ""
            reach *= 2
        before = len(left_ids) - self._covering(left_ids[::-1], len(tail.encode()))
        after = self._covering(right_ids, len(head.encode()))
        return np.concatenate([left_ids[:before], self._encode_window(tail + head), right_ids[after:]])

    def _covering(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ``ids`` make up ``size`` bytes; ``size`` always ends at a token's end."""
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:size]]), size)) + 1


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """Read a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ids (little-endian unsigned 32-bit integers).

    NULL and empty texts have no ids. Rows stay rows: repeated ids are encoded
    each time. Other columns are ignored.
    """
    kind = df.schema[id_col].dataType.simpleString()

    def run(ids: pa.Array, column: pa.Array):
        encode = load_ranks(ranks_path).encode
        return ids, [encode(t).astype("<u4").tobytes() for t in texts(column)]

    return map_columns(df, [id_col, text_col], f"`{id_col}` {kind}, ids binary", run)


def decode_documents(df: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The UTF-8 bytes behind encoded ids: ``id_col``, ids and decoded (binary); NULL ids decode to no bytes."""
    kind = df.schema[id_col].dataType.simpleString()

    def run(ids: pa.Array, tokens: pa.Array):
        decode = load_ranks(ranks_path).decode
        return ids, tokens, [decode(np.frombuffer(t or b"", "<u4")) for t in tokens.to_pylist()]

    return map_columns(df, [id_col, "ids"], f"`{id_col}` {kind}, ids binary, decoded binary", run)
