"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the document has a label. Every
passage is encoded from its character make-up, gated attention learns which
passages tell, and the weighted passage representation gives the score. One
page of junk in a long document can so decide, and clean boilerplate around it
cannot hide it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.common import hash_sample, map_columns, map_rows, text_bytes, text_runs

PASSAGE_BYTES = 1024
TRAINING_DOCUMENTS = 8000
HIDDEN, ATTENTION = 16, 8
WORD_SLOTS = 256
RUN_BYTES = 1 << 17


def _byte_classes() -> np.ndarray:
    """Class of every byte: 0 none, 1 lower, 2 upper, 3 digit, 4 blank, 5 line end, 6 to 10 marks, 11 other."""
    table = np.full(256, 11, np.int64)
    table[128:] = 1
    for code, chars in {1: "abcdefghijklmnopqrstuvwxyz", 2: "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3: "0123456789", 4: " \t",
                        5: "\n\r", 6: ".,;:", 7: "!?", 8: "#$%&*@^~", 9: "|<>[]{}()/\\=+_", 10: "'\"-`"}.items():
        table[[ord(c) for c in chars]] = code
    return table


CLASSES = _byte_classes()
PAIRS = 12 * 12
FEATURES = PAIRS + 3


def passage_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the number of passages of each text (1 at least)."""
    raw, ends = text_bytes(column)
    found = [_features(raw[ends[at]:ends[to]], np.diff(ends[at:to + 1])) for at, to in text_runs(ends, RUN_BYTES)]
    return np.concatenate([f for f, _ in found]), np.concatenate([n for _, n in found])


def _features(raw: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    total = int(passages.sum())
    lengths = np.full(total, PASSAGE_BYTES)
    lengths[np.cumsum(passages) - 1] = sizes - (passages - 1) * PASSAGE_BYTES
    of = np.repeat(np.arange(total), lengths)
    kind = CLASSES[raw]
    following, previous = np.zeros_like(kind), np.zeros_like(kind)
    following[:-1], previous[1:] = kind[1:], kind[:-1]
    last = np.cumsum(sizes)[sizes > 0] - 1
    following[last] = 0
    previous[(last + 1)[:-1]] = 0
    out = np.zeros((total, FEATURES), np.float32)
    long = np.maximum(lengths, 1)
    out[:, :PAIRS] = np.bincount(of * PAIRS + kind * 12 + following, minlength=total * PAIRS).reshape(total, PAIRS) / long[:, None]
    blank = (previous == 0) | (previous == 4) | (previous == 5)
    starts = np.flatnonzero(blank & (kind != 4) & (kind != 5))
    # A word is known by its first bytes; few slots in use means that words repeat.
    ahead = np.concatenate([raw, np.zeros(4, np.uint8)]).astype(np.uint32)
    word = ahead[starts] + (ahead[starts + 1] << 8) + (ahead[starts + 2] << 16) + (ahead[starts + 3] << 24)
    slot = (word * np.uint32(2654435761)) >> np.uint32(24)
    used = np.bincount(of[starts] * WORD_SLOTS + slot, minlength=total * WORD_SLOTS).reshape(total, WORD_SLOTS)
    words = used.sum(1)
    out[:, PAIRS] = (used > 0).sum(1) / np.maximum(words, 1)
    out[:, PAIRS + 1] = words / long
    out[:, PAIRS + 2] = np.log1p(lengths) / 7
    return out, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionPooling:
    """Passage encoder, gated attention and document classifier, trained with Adam."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {"encode": near(FEATURES, HIDDEN), "bias": np.zeros(HIDDEN), "what": near(HIDDEN, ATTENTION),
                  "gate": near(HIDDEN, ATTENTION), "weigh": near(ATTENTION), "class": near(HIDDEN), "prior": np.zeros(1)}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> dict:
        p, first = self.p, np.cumsum(passages) - passages
        h = np.tanh(x @ p["encode"] + p["bias"])
        what, gate = np.tanh(h @ p["what"]), _sigmoid(h @ p["gate"])
        weight = (what * gate) @ p["weigh"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), passages))
        weight /= np.repeat(np.add.reduceat(weight, first), passages)
        pooled = np.add.reduceat(weight[:, None] * h, first)
        return {"first": first, "h": h, "what": what, "gate": gate, "weight": weight, "pooled": pooled,
                "score": _sigmoid(pooled @ p["class"] + p["prior"])}

    def _gradient(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict:
        p, f = self.p, self._forward(x, passages)
        wrong = (f["score"] - label) / len(label)
        pooled = np.repeat(wrong[:, None] * p["class"], passages, 0)
        weight = (f["h"] * pooled).sum(1)
        weight = f["weight"] * (weight - np.repeat(np.add.reduceat(f["weight"] * weight, f["first"]), passages))
        both = weight[:, None] * p["weigh"]
        what, gate = both * f["gate"] * (1 - f["what"] ** 2), both * f["what"] * f["gate"] * (1 - f["gate"])
        h = f["weight"][:, None] * pooled + what @ p["what"].T + gate @ p["gate"].T
        h *= 1 - f["h"] ** 2
        return {"encode": x.T @ h, "bias": h.sum(0), "what": f["h"].T @ what, "gate": f["h"].T @ gate,
                "weigh": (weight[:, None] * f["what"] * f["gate"]).sum(0), "class": wrong @ f["pooled"], "prior": wrong.sum(keepdims=True)}

    def fit(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray, epochs: int = 30, bags: int = 128, rate: float = 0.005) -> None:
        """Learn from documents given as consecutive runs of passages; without documents nothing changes."""
        if not len(label):
            return
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        ends = np.concatenate([[0], np.cumsum(passages)])
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second, step, rng = {k: np.zeros_like(v) for k, v in self.p.items()}, 0, np.random.default_rng(1)
        for _ in range(epochs):
            for at in rng.permutation(np.arange(0, len(label), bags)):
                to, step = min(at + bags, len(label)), step + 1
                slopes = self._gradient(x[ends[at]:ends[to]], passages[at:to], label[at:to])
                for k, slope in slopes.items():
                    slope = slope + 1e-5 * self.p[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def score(self, x: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return self._forward(np.clip((x - self.mean) / self.scale, -8, 8), passages)["score"]


def train_quality_model(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", documents: int = TRAINING_DOCUMENTS) -> AttentionPooling:
    """Fit on about ``documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``id_col`` and a 0/1 ``label_col``; NULL labels are left
    out. Without labelled documents the untrained model is returned.
    """
    # The chosen labels are bounded by `documents`, so they can be broadcast.
    chosen = hash_sample(labels.where(F.col(label_col).isNotNull()).select(id_col, label_col), id_col, documents)
    rows = map_columns(df.select(id_col, text_col).join(F.broadcast(chosen), id_col), [label_col, text_col],
                       "label int, features binary", lambda label, column: (label, _packed(column))).collect()
    features = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
    model = AttentionPooling()
    if rows:
        model.fit(np.concatenate(features).astype(np.float64), np.array([len(f) for f in features]), np.array([r.label for r in rows], float))
    return model


def _packed(column: pa.Array) -> list[bytes]:
    features, passages = passage_features(column)
    return [f.tobytes() for f in np.split(features, np.cumsum(passages)[:-1])]


def score_quality(df: DataFrame, model: AttentionPooling, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (double, 0 to 1) of every whole text; NULL reads as empty, and empty texts are scored too."""
    kind = df.schema[id_col].dataType.simpleString()
    return map_columns(df, [id_col, text_col], f"`{id_col}` {kind}, score double",
                       lambda ids, column: (ids, model.score(*passage_features(column))))


def keep_good_documents(df: DataFrame, model: AttentionPooling, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns."""
    at = df.columns.index(text_col)
    return map_rows(df, lambda batch: batch.filter(pa.array(model.score(*passage_features(batch.column(at))) >= threshold)))
