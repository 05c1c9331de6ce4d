"""Token ids on disk: documents compressed one by one with a shared dictionary.

A dataset is a folder with two Parquet tables:

* ``dictionary``: one row, the zstandard dictionary and its SHA-256.
* ``blocks``: rows of about BLOCK_BYTES each. ``payload`` is a run of zstandard
  frames, one for each document; ``doc_ids``, ``n_tokens``, ``starts`` and
  ``ends`` (byte offsets into ``payload``) index it. ``dictionary_sha256`` says
  which dictionary the frames need.

The dictionary is trained on serialized id arrays, so a short document costs
few bytes although it is compressed alone, and reading one document inflates
one frame. Blocks hold ascending document ids, so Parquet's statistics lead to
the right block. Parquet gives commits that survive lost tasks, on any store
that Spark can reach.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from snapfold.llm.common import chunks, hash_sample, map_arrow, text_bytes, texts

BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 18, 2000
DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLE = 1000
SAMPLE_IDS, SAMPLE_CHARS = 8192, 1 << 15
CACHED_WORDS = 400_000
TOGETHER_CHARS = 1 << 22

BLOCK_SCHEMA = ("part int, tokens_before bigint, tokens bigint, first_doc_id bigint, last_doc_id bigint, "
                "dictionary_sha256 string, doc_ids array<bigint>, starts array<bigint>, n_tokens array<int>, "
                "ends array<int>, payload binary")

#: What each byte of a text belongs to: white space, a letter or digit, another ASCII character, or a longer character.
BLANK, ALNUM, MARK, WIDE = range(4)
_KINDS = np.array([BLANK if c == 32 or 9 <= c <= 13 else WIDE if c > 127 else ALNUM if chr(c).isalnum() else MARK for c in range(256)], np.uint8)
#: White space that takes several bytes, read as one number.
_WIDE_BLANKS = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def word_starts(raw: np.ndarray) -> np.ndarray:
    """For each byte of a text, whether byte-level BPE never merges it with the byte before.

    That holds for white space after another character, and for a mark after an
    ASCII letter or digit.
    """
    kinds = _KINDS[raw]
    before, starts = kinds[:-1], np.ones(len(raw), bool)
    starts[1:] = ((kinds[1:] == BLANK) & (before != BLANK)) | ((kinds[1:] == MARK) & (before == ALNUM))
    unsure = np.flatnonzero(starts[1:] & (before == WIDE)) + 1
    last = raw[unsure - 1] + (raw[unsure - 2].astype(np.int64) << 8)
    starts[unsure[np.isin(last, _WIDE_BLANKS) | np.isin(last + (raw[unsure - 3].astype(np.int64) << 16), _WIDE_BLANKS)]] = False
    return starts


class WordEncoder:
    """A byte-level tokenizer that remembers the ids of words it has met."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        # A byte-level token spells each of its bytes as one character.
        self.sizes = np.zeros(self.library.get_vocab_size(), np.int64)
        for token, i in self.library.get_vocab().items():
            self.sizes[i] = len(token)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Serialized ids of different words, many encoded at once where their first and last characters keep neighbours apart."""
        after_any, after_alnum, alone = [], [], []
        for w in words:
            if w[0] in " \n" and not w[-1].isspace():
                after_any.append(w)
            elif w[0] in punctuation and w[-1].isascii() and w[-1].isalnum():
                after_alnum.append(w)
            else:
                alone.append([w])
        groups = [some[i:i + 1000] for some in (after_any, after_alnum) for i in range(0, len(some), 1000)] + alone
        encoded = {}
        for group, found in zip(groups, self.library.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, self.dtype)
            ends = np.cumsum([len(w.encode()) for w in group])
            cuts = ((np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * self.dtype.itemsize).tolist()
            raw = ids.tobytes()
            encoded.update(zip(group, [raw[i:j] for i, j in zip([0, *cuts], cuts)], strict=True))
        return encoded

    def encode(self, batch: list[str]) -> list[bytes]:
        """Serialized ids of each text. Each different word of the batch is looked up once."""
        raw, ends = text_bytes(pa.array(batch, pa.large_string()))
        starts = np.append(word_starts(raw), True)
        starts[ends] = True
        starts = np.flatnonzero(starts)
        split = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw)).dictionary_encode()
        ids = pa.array(self._look_up(split.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(split.indices)
        _, offsets, data = ids.buffers()
        places = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, ends)].tolist()
        data = memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in zip(places, places[1:])]

    def _look_up(self, wanted: list[str]) -> list[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words, self.older = {}, self.words
        words, older = self.words, self.older
        new = [w for w in wanted if w not in words]
        words.update((w, older[w]) for w in new if w in older)
        words.update(self.encode_words([w for w in new if w not in words]))
        return list(map(words.__getitem__, wanted))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _train_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(df: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the dataset to the new folder ``folder``.

    Each document ends with ``end_id``, so a NULL or empty text is that id
    alone. Documents are stored in ascending id order; repeated ids are stored
    each time, NULL ids first. The dictionary is trained on about
    DICTIONARY_SAMPLE documents, at most SAMPLE_IDS bytes of ids from the start of
    each; it affects size, never content. Other columns are ignored.
    """
    spark = df.sparkSession
    docs = df.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sample = [r.text or "" for r in hash_sample(docs, "doc_id", DICTIONARY_SAMPLE).select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).collect()]
    dictionary = _train_dictionary([ids[:SAMPLE_IDS] for ids in load_encoder(tokenizer_path).encode(sample)])
    sha = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha, bytearray(dictionary))], "sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    target = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def pack(batches):
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), load_encoder(tokenizer_path)
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        end = np.array([end_id], encoder.dtype).tobytes()
        width, before, total = len(end), 0, 0
        doc_ids, starts, counts, ends, frames, size = [], [], [], [], [], 0

        def block():
            known = [i for i in doc_ids if i is not None]
            row = [part, before, total - before, min(known, default=None), max(known, default=None), sha, doc_ids, starts, counts, ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, target, strict=True)], schema=target)

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for group in chunks(texts(batch.column(1)), TOGETHER_CHARS):
                for tokens in encoder.encode(group):
                    frame = squeeze(tokens + end)
                    size += len(frame)
                    doc_ids.append(next(ids))
                    starts.append(total)
                    counts.append(len(tokens) // width + 1)
                    ends.append(size)
                    frames.append(frame)
                    total += counts[-1]
                    if size >= BLOCK_BYTES or len(frames) == BLOCK_DOCUMENTS:
                        yield block()
                        before, size = total, 0
                        doc_ids, starts, counts, ends, frames = [], [], [], [], []
        if frames:
            yield block()

    (map_arrow(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id"), pack, BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    return row.sha256, bytes(row.dictionary)


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers. With ``doc_id``, only the
    blocks that can hold it are read and only its frame is inflated. Frames
    written with another dictionary than the folder's raise an error.
    """
    sha, dictionary = _dictionary(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("_tokens")) \
        .select("part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_offset"))
    if doc_id is not None:
        blocks = blocks.where(F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id")))
    schema = "part int, doc_id bigint, start bigint, n_tokens int, ids binary"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def unpack(batches):
        inflate = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for row in (r for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist()):
                if row["dictionary_sha256"] != sha:
                    raise ValueError("the block was written with another dictionary")
                begins = [0, *row["ends"][:-1]]
                some = [i for i in range(len(begins)) if doc_id is None or row["doc_ids"][i] == doc_id]
                ids = []
                for i in some:
                    raw = inflate(row["payload"][begins[i]:row["ends"][i]])
                    ids.append(np.frombuffer(raw, f"<u{len(raw) // row['n_tokens'][i]}").astype("<u4").tobytes())
                columns = [[row["part"]] * len(some), *([row[c][i] for i in some] for c in ("doc_ids", "starts", "n_tokens")), ids]
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, target, strict=True)], schema=target)

    needed = ["part", "dictionary_sha256", "doc_ids", "starts", "n_tokens", "ends", "payload"]
    # One offset for each task of the write: a few thousand rows at most.
    return (blocks.select(*needed).mapInArrow(unpack, schema).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("_offset")).alias("start"), F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids"))
