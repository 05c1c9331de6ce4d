"""Score texts with a small causal attention model and with corpus word counts.

The model reads lower-cased text as subword ids. One layer of causal
self-attention with relative positions looks back over a window, and the next
id is predicted in two steps, first its class and then the id within the class.
Windows overlap, so that each id is scored once, with earlier ids before it in
view. Its ids are chosen by their counts in all training documents. It starts from
weights fitted to a sample; then every training document is learnt from once, in
Spark tasks that each go on from the shared weights. After each of ROUNDS rounds
the weights of all tasks are averaged.

Word counts come from every training document. A word's probability is the
even mixture of its share of the corpus and of the model's probability of its
spelling in context.

Counts of frequent words are sent to all tasks. Counts of the other words are
joined to the documents that hold them, together with the probability of each
spelling. Such a word makes up at most one in FREQUENT_WORDS of the corpus, so no
join key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.byte_bpe import load_ranks
from snapfold.llm.common import hash_sample, map_arrow, map_columns, stored, text_bytes, text_runs, texts, word_hashes

FREQUENT_WORDS = 1 << 20
STARTING_DOCUMENTS = 1500
ROUNDS, LEARNERS = 3, 256
BATCH, RATE = 128, 0.002
CLASSES = MEMBERS = 32
SIZE = 24
CONTEXT, FRESH = 16, 32
WINDOW = CONTEXT + FRESH
TOGETHER = 64
ROWS = 1 << 13
SMOOTHING = 0.1
RUN_BYTES = 1 << 19
RUN_IDS = 1 << 17
END_WORD = np.uint64(0x5EED)
END, OTHER = 0, 1
#: How far each position to predict from lies behind each position in view.
DISTANCES = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
#: Adds up class and member entries apart.
HALVES = np.repeat(np.eye(2, dtype=np.float32), [CLASSES, MEMBERS], 0)


def _fold(text: str) -> str:
    return text.encode().lower().decode()


class Windows(NamedTuple):
    """Ids in view [n, WINDOW], the ids to predict [n, FRESH], and which entries of both are real."""

    seen: np.ndarray
    following: np.ndarray
    in_view: np.ndarray
    real: np.ndarray


def cut_windows(documents: list[np.ndarray]) -> Windows:
    """Overlapping windows over documents that begin and end with END; every later id is predicted once, in order."""
    sizes = np.array([len(d) - 1 for d in documents])
    counts = -(-sizes // FRESH)
    stream, starts = np.concatenate(documents), np.cumsum(sizes + 1) - sizes - 1
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = turn[:, None] * FRESH - CONTEXT + np.arange(WINDOW)
    size = np.repeat(sizes, counts)[:, None]
    in_view = (place >= 0) & (place < size)
    at = np.repeat(starts, counts)[:, None] + np.clip(place, 0, size - 1)
    return Windows(stream[at], stream[at[:, CONTEXT:] + 1], in_view, in_view[:, CONTEXT:])


class CausalAttention:
    """One attention layer over id tables, with a two-step output."""

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        ids = CLASSES * MEMBERS
        self.p = {"query": near(ids, SIZE), "key": near(ids, SIZE), "value": near(ids, SIZE), "self": near(ids, SIZE),
                  "distance": np.zeros(WINDOW, np.float32), "class": near(SIZE, CLASSES), "class0": np.zeros(CLASSES, np.float32),
                  "member": near(CLASSES, SIZE, MEMBERS), "member0": np.zeros((CLASSES, MEMBERS), np.float32)}
        self.small = False  # whether no attention score can be too large for exp()

    def _look_back(self, w: Windows) -> tuple:
        """Queries, keys, values, attention weights with the inverse of their sums, what is attended to and what each position knows."""
        p, apart = self.p, DISTANCES
        now = w.seen[:, CONTEXT:]
        query, key, value = p["query"].take(now, 0), p["key"].take(w.seen, 0), p["value"].take(w.seen, 0)
        query *= np.float32(SIZE ** -0.5)
        weight = query @ key.transpose(0, 2, 1)
        weight += np.where(apart >= 0, p["distance"][np.maximum(apart, 0)], np.float32(-1e9))
        edge = np.flatnonzero(~w.in_view.all(1))
        weight[edge] += np.where(w.in_view[edge], np.float32(0), np.float32(-1e9))[:, None]
        if not self.small:
            np.minimum(weight, np.float32(60), out=weight)
        np.exp(weight, out=weight)
        part = np.float32(1) / ((weight.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(-1, FRESH, 1) + np.float32(1e-30))
        attended = weight @ value
        attended *= part
        hidden = p["self"].take(now, 0)
        hidden += attended
        return query, key, value, weight, part, attended, np.tanh(hidden, out=hidden)

    def _output(self, hidden: np.ndarray, following: np.ndarray) -> tuple:
        """Class and member scores of rows sorted by the class to predict, which then take both from one product.

        Also returns the order of the rows, where each class begins, the joint tables and the entries to predict.
        """
        group, member = np.divmod(following, MEMBERS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        group, member, hidden = group[order], member[order], hidden.take(order, 0)
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        tables, firsts = np.empty((CLASSES, SIZE, CLASSES + MEMBERS), np.float32), np.empty((CLASSES, CLASSES + MEMBERS), np.float32)
        tables[:, :, :CLASSES], tables[:, :, CLASSES:] = self.p["class"], self.p["member"]
        firsts[:, :CLASSES], firsts[:, CLASSES:] = self.p["class0"], self.p["member0"]
        bounded = (np.abs(tables).sum(1) + np.abs(firsts)).max() < 80  # as |hidden| <= 1, no score is too large for exp()
        scores = np.empty((len(order), CLASSES + MEMBERS), np.float32)
        for c in np.flatnonzero(np.diff(edges)):
            some = scores[edges[c]:edges[c + 1]]
            np.matmul(hidden[edges[c]:edges[c + 1]], tables[c], out=some)
            some += firsts[c]
        if not bounded:
            for half in (scores[:, :CLASSES], scores[:, CLASSES:]):
                half -= half.max(1, keepdims=True)
        return scores, hidden, order, edges, tables, np.arange(len(order)) * (CLASSES + MEMBERS) + np.stack([group, CLASSES + member])

    def log_probabilities(self, w: Windows) -> np.ndarray:
        """Natural log-probability of each predicted id, in document order."""
        # Few windows at a time, so that their attention weights stay in the processor's cache.
        found = []
        for at in range(0, len(w.seen), TOGETHER):
            part = Windows(*(a[at:at + TOGETHER] for a in w))
            found.append(self._look_back(part)[-1][part.real])
        hidden, following = np.concatenate(found), w.following[w.real]
        out = np.empty(len(hidden), np.float32)
        for at in range(0, len(hidden), ROWS):
            scores, _, order, _, _, chosen = self._output(hidden[at:at + ROWS], following[at:at + ROWS])
            taken = scores.ravel()[chosen].sum(0)
            np.exp(scores, out=scores)
            out[at + order] = taken - np.log(scores @ HALVES).sum(1)
        return out

    def _gradient(self, w: Windows) -> dict:
        p, grad = self.p, {}
        query, key, value, weight, part, attended, hidden = self._look_back(w)
        wrong, flat, order, edges, tables, chosen = self._output(hidden[w.real], w.following[w.real])
        np.exp(wrong, out=wrong)
        scale = np.float32(1 / max(1, len(order)))
        wrong.reshape(-1, 2, MEMBERS)[:] *= (scale / (wrong @ HALVES))[:, :, None]
        wrong.ravel()[chosen] -= scale
        joint, first, down = np.zeros_like(tables), np.zeros((CLASSES, CLASSES + MEMBERS), np.float32), np.empty_like(flat)
        ones = np.ones(w.seen.size, np.float32)
        for c in np.flatnonzero(np.diff(edges)):
            some = wrong[edges[c]:edges[c + 1]]
            np.matmul(flat[edges[c]:edges[c + 1]].T, some, out=joint[c])
            np.matmul(ones[:len(some)], some, out=first[c])
            np.matmul(some, tables[c].T, out=down[edges[c]:edges[c + 1]])
        grad["class"], grad["member"] = joint[:, :, :CLASSES].sum(0), joint[:, :, CLASSES:]
        grad["class0"], grad["member0"] = first[:, :CLASSES].sum(0), first[:, CLASSES:]
        back = np.zeros_like(hidden)
        back.reshape(-1, SIZE)[np.flatnonzero(w.real)[order]] = down
        hidden *= hidden
        back *= np.subtract(np.float32(1), hidden, out=hidden)
        spread = back * part
        slope = spread @ value.transpose(0, 2, 1)
        slope -= np.einsum("nfs,nfs->nf", spread, attended)[:, :, None]
        slope *= weight
        grad["distance"] = np.bincount(np.maximum(DISTANCES, 0).ravel(), slope.sum(0).ravel(), WINDOW).astype(np.float32)
        # The four tables' changes stand side by side, so that they are added up by id together.
        changes = np.empty((len(w.seen), WINDOW, 4 * SIZE), np.float32)
        changes[:, :CONTEXT, :2 * SIZE] = 0
        np.matmul(slope, key, out=changes[:, CONTEXT:, :SIZE])
        changes[:, CONTEXT:, :SIZE] *= np.float32(SIZE ** -0.5)
        changes[:, CONTEXT:, SIZE:2 * SIZE] = back
        np.matmul(slope.transpose(0, 2, 1), query, out=changes[:, :, 2 * SIZE:3 * SIZE])
        np.matmul(weight.transpose(0, 2, 1), spread, out=changes[:, :, 3 * SIZE:])
        group, member = np.divmod(w.seen.ravel(), MEMBERS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
        changes, picked = changes.reshape(-1, 4 * SIZE).take(order, 0), np.eye(MEMBERS, dtype=np.float32).take(member[order], 0)
        sums = np.zeros((CLASSES * MEMBERS, 4 * SIZE), np.float32)
        for c in np.flatnonzero(np.diff(edges)):
            some = slice(edges[c], edges[c + 1])
            np.matmul(picked[some].T, changes[some], out=sums[c * MEMBERS:(c + 1) * MEMBERS])
        grad["query"], grad["self"], grad["key"], grad["value"] = np.split(sums, 4, 1)
        return grad

    def fit(self, w: Windows, steps: int = 900, batch: int = 64, rate: float = 0.01) -> None:
        """Train on random windows."""
        adam, rng = Adam(self.p), np.random.default_rng(4)
        for step in range(1, steps + 1):
            some = rng.integers(0, len(w.seen), batch)
            adam.step(self._gradient(Windows(*(part[some] for part in w))), rate * min(1, 1.6 * (1 - step / steps) + 0.02))
        self.set_weights(self.p)

    def learn(self, runs: Iterator[Windows], rate: float) -> int:
        """Train on every window once and return their number."""
        adam, rng, done = Adam(self.p), np.random.default_rng(6), 0
        for w in runs:
            order = rng.permutation(len(w.seen))
            for some in np.array_split(order, -(-len(order) // BATCH)):
                adam.step(self._gradient(Windows(*(part[some] for part in w))), rate)
            done += len(order)
        return done

    def set_weights(self, weights: dict) -> None:
        self.p = weights
        longest = [np.linalg.norm(self.p[k], axis=1).max() for k in ("query", "key")]
        self.small = bool(longest[0] * longest[1] * SIZE ** -0.5 + self.p["distance"].max() < 60)


class Adam:
    """Changes weights in place by the Adam rule."""

    def __init__(self, weights: dict):
        self.flat, self.steps = np.concatenate([v.ravel() for v in weights.values()]), 0
        # From here on the weights are parts of one array, which a step changes as a whole.
        for (k, v), part in zip(list(weights.items()), np.split(self.flat, np.cumsum([v.size for v in weights.values()])[:-1]), strict=True):
            weights[k] = part.reshape(v.shape)
        self.names = list(weights)
        self.first, self.second = np.zeros_like(self.flat), np.zeros_like(self.flat)

    def step(self, gradient: dict, pace: float) -> None:
        self.steps += 1
        slope = np.concatenate([gradient[k].ravel() for k in self.names])
        self.first *= np.float32(0.9)
        self.first += np.float32(0.1) * slope
        self.second *= np.float32(0.99)
        slope *= slope
        slope *= np.float32(0.01)
        self.second += slope
        np.sqrt(self.second, out=slope)
        slope *= np.float32((1 - 0.99 ** self.steps) ** -0.5)
        slope += np.float32(1e-7)
        np.divide(self.first, slope, out=slope)
        slope *= np.float32(pace / (1 - 0.9 ** self.steps))
        self.flat -= slope


class LanguageModel:
    """The attention model with the subword ids it knows; all other ids share one entry by their uses."""

    def __init__(self, ranks_path: str, uses: np.ndarray):
        self.ranks_path = ranks_path
        known = np.argsort(-uses, kind="stable")[:CLASSES * MEMBERS - 2]
        known = known[uses[known] > 0]
        self.entry = np.full(len(uses), OTHER, np.int16)
        self.entry[known] = np.arange(2, len(known) + 2)
        others = np.where(self.entry == OTHER, uses + SMOOTHING, 0)
        self.share = np.log(np.where(self.entry == OTHER, others / max(others.sum(), SMOOTHING), 1))
        self.attention = CausalAttention()

    def entries(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([[END], self.entry[ids], [END]])

    def windows(self, column: pa.Array) -> Iterator[Windows]:
        """Windows over a column of id lists, some texts at a time."""
        ends, ids = column.offsets.to_numpy(), column.values.to_numpy()
        for a, b in text_runs(ends, RUN_IDS):
            yield cut_windows([self.entries(ids[start:end]) for start, end in zip(ends[a:b], ends[a + 1:b + 1])])

    def spell(self, batch: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each folded text the log-probability of every id and of the end, and the byte at which each id ends."""
        bpe = load_ranks(self.ranks_path)
        ids = [bpe.encode(t) for t in batch]
        found = self.attention.log_probabilities(cut_windows([self.entries(i) for i in ids])).astype(np.float64)
        found += np.concatenate([np.append(self.share[i], 0) for i in ids])
        return list(zip(np.split(found, np.cumsum([len(i) + 1 for i in ids])[:-1]), [np.cumsum(bpe.sizes[i]) for i in ids], strict=True))


def train_model(training: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """The language model after learning from every text of ``training``; without texts it is untrained."""
    spark, kind = training.sparkSession, training.schema[id_col].dataType.simpleString()

    def encode(keys: pa.Array, column: pa.Array):
        bpe = load_ranks(ranks_path)
        return keys, [bpe.encode(_fold(t)).astype(np.int32) for t in texts(column)]

    def count(column: pa.Array):
        uses = np.bincount(column.flatten().to_numpy())
        return np.flatnonzero(uses), uses[uses > 0]

    encoded = stored(map_columns(training, [id_col, text_col], f"`{id_col}` {kind}, ids array<int>", encode), "encoded")
    counts = map_columns(encoded, ["ids"], "id int, uses bigint", count).groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(len(load_ranks(ranks_path).sizes), np.int64)
    uses[counts["id"].to_numpy()] = counts["uses"].to_numpy()
    model = LanguageModel(ranks_path, uses)
    sample = hash_sample(encoded, id_col, STARTING_DOCUMENTS).orderBy(id_col).select("ids").toArrow()["ids"].combine_chunks()
    if not len(sample):
        return model
    model.attention.fit(Windows(*(np.concatenate(part) for part in zip(*model.windows(sample)))))
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches, shared=shared, rate=RATE * (1 - turn / ROUNDS)):
            # The broadcast model is used by other tasks of the same process, so its weights are copied.
            model, mine = shared.value, CausalAttention()
            mine.set_weights({k: v.copy() for k, v in model.attention.p.items()})
            windows = mine.learn((w for b in batches if b.num_rows for w in model.windows(b.column(0))), rate)
            if windows:
                yield pa.RecordBatch.from_pydict({"windows": [windows], "weights": [np.concatenate([v.ravel() for v in mine.p.values()]).tobytes()]})

        # At most LEARNERS sets of weights come back, however large the corpus is.
        some = encoded.where(F.pmod(F.xxhash64(F.lit(5), id_col), F.lit(ROUNDS)) == turn).select("ids").coalesce(LEARNERS)
        found = map_arrow(some, learn, "windows bigint, weights binary").collect()
        if found:
            total = sum(r.windows for r in found)
            mean = sum(np.frombuffer(r.weights, np.float32) * np.float32(r.windows / total) for r in found)
            old = model.attention.p
            parts = np.split(mean, np.cumsum([v.size for v in old.values()])[:-1])
            model.attention.set_weights({k: part.reshape(v.shape) for (k, v), part in zip(old.items(), parts, strict=True)})
    return model


def word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, uses) over all texts, words as 64-bit hashes; every text also counts one END_WORD."""

    def run(column: pa.Array):
        raw, ends = text_bytes(column)
        found = [word_hashes(raw[ends[a]:ends[b]], ends[a:b + 1] - ends[a])[0] for a, b in text_runs(ends, RUN_BYTES)]
        words, uses = np.unique(np.concatenate([*found, np.full(len(column), END_WORD)]), return_counts=True)
        return words.view(np.int64), uses

    return map_columns(df, [text_col], "word bigint, uses bigint", run).groupBy("word").agg(F.sum("uses").alias("uses"))


def score_texts(df: DataFrame, training: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text of ``df`` after learning from the texts of ``training``.

    Returns ``id_col``, n_tokens (words and one end), n_known (those that occur
    in the training texts), train_tokens, base_score (log10 probability by
    smoothed word counts) and score (log10 probability by the model). Words are
    split at white space, upper-case ASCII read as lower case. NULL and empty
    texts consist of the end alone. Rows stay rows, also those with repeated or
    NULL ids. An empty table gives no rows; without training texts
    every base_score is 0 and the model is untrained. Model and counts learn from
    all training texts.
    """
    spark = df.sparkSession
    counts = stored(word_counts(training, text_col), "words")
    total, distinct = (n or 0 for n in counts.agg(F.sum("uses"), F.count("*")).first())
    # At most FREQUENT_WORDS words can each make up more than that share of all words.
    frequent = counts.where(F.col("uses") * FREQUENT_WORDS > total).toArrow().sort_by("word")
    words, uses = frequent["word"].to_numpy(), frequent["uses"].to_numpy().astype(np.float64)
    shared = spark.sparkContext.broadcast((words, uses, train_model(training, ranks_path, id_col, text_col)))
    kind = df.schema[id_col].dataType.simpleString()

    def run(ids: pa.Array, column: pa.Array):
        words, uses, model = shared.value
        raw, ends = text_bytes(column)
        rows = []
        for a, b in text_runs(ends, RUN_BYTES):
            part = raw[ends[a]:ends[b]]
            hashes, sizes = word_hashes(part, ends[a:b + 1] - ends[a])
            spelled = model.spell([_fold(t) for t in texts(column.slice(a, b - a))])
            at = 0
            for n, (spelling, token_ends), start, end in zip(sizes.tolist(), spelled, ends[a:b], ends[a + 1:b + 1], strict=True):
                mine = np.append(hashes[at:at + n], END_WORD).view(np.int64)
                at += n
                place = np.minimum(np.searchsorted(words, mine), max(0, len(words) - 1))
                hit = words[place] == mine if len(words) else np.zeros(len(mine), bool)
                count = np.where(hit, uses[place], 0) if len(words) else np.zeros(len(mine))
                by_word = _spelled_words(raw[start:end], spelling, token_ends)[:n + 1]
                rows.append((n + 1, int(hit.sum()), float(np.log10(count[hit] + SMOOTHING).sum()), mine[~hit], by_word[~hit],
                             float(np.logaddexp(np.log(count[hit] / max(1, total)), by_word[hit]).sum())))
        return [ids, *zip(*rows)]

    scored = stored(map_columns(df, [id_col, text_col], f"`{id_col}` {kind}, n_tokens bigint, hits bigint, part double, rare array<bigint>, "
                                "spelling array<double>, mixed double", run).withColumn("_row", F.monotonically_increasing_id()), "scored")
    # log(share + exp(spelling)), written so that neither very small number is lost.
    share = F.log(F.col("uses") / max(1, total))
    mixed = F.when(F.col("uses").isNull(), F.col("spelling")).otherwise(
        F.greatest(share, "spelling") + F.log1p(F.exp(-F.abs(share - F.col("spelling")))))
    rare = scored.select("_row", F.explode(F.arrays_zip("rare", "spelling")).alias("_")).select("_row", F.col("_.rare").alias("word"), "_.spelling") \
        .join(counts, "word", "left").groupBy("_row").agg(
            F.count("uses").alias("_hits"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + SMOOTHING)).alias("_part"), F.sum(mixed).alias("_mixed"))
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(rare, "_row", "left").select(
        id_col, "n_tokens", (F.col("hits") + F.coalesce("_hits", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("part") + F.coalesce("_part", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        ((F.col("mixed") + F.coalesce("_mixed", F.lit(0.0)) - F.col("n_tokens") * float(np.log(2))) / float(np.log(10))).alias("score"))


def _spelled_words(raw: np.ndarray, spelling: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
    """Log-probability of the spelling of each word of a text, and of its end.

    White space after another character always begins a new id, so ids never
    span two words. White space belongs to the word after it; at the text's end
    to the end.
    """
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word_ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    after = np.searchsorted(token_ends, word_ends, "left") + 1
    return np.add.reduceat(spelling, np.concatenate([[0], after])) if len(spelling) > 1 else spelling
