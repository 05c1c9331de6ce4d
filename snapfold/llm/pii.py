"""Personal data: exact patterns, and a character model for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form. A bidirectional LSTM over characters with CRF
transitions adds spans in other forms, such as a phone number without its
plus sign. It is trained in numpy on spans labelled by the patterns, part of
them rewritten into such forms.

The model reads overlapping windows. Every kind holds a digit or an at sign, so
only stretches around those characters are read. Each window is decoded alone;
then every character takes its tag from the window in which it lies deepest,
and spans are read off the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.common import hash_sample, map_columns, map_rows, texts

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 20_000
WINDOW, STEP, MARGIN = 64, 32, 24
HIDDEN, CHARACTERS = 12, 129
TAGS = 1 + 2 * len(KINDS)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Matches can only start where a run of digits starts, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _small_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every pattern match that passes its check, in code points, by start and then kind."""
    if not _TELLING.search(text):
        return []
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _small_parts(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _plausible(kind: str, text: str) -> bool:
    """Whether a span of the model can be what it is tagged as."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"\S+ ?@ ?\S+\.\S+", text))
    if kind == "ip":
        return text.count(".") == 3 and all(text.split(".")) and len(digits) + 3 == len(text) and _small_parts(text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and bool(re.fullmatch(r"[+(]?[0-9](?:[ ().-]*[0-9])+", text)) and len(re.findall("[ ().-]+", text)) >= 2


def _softmax_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + np.squeeze(top, axis)


class CharacterTagger:
    """Bidirectional LSTM over characters whose tag scores are tied by CRF transitions."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.p = {"move": rng.normal(0, 0.1, (TAGS, TAGS)), "prior": np.zeros(TAGS)}
        for side in ("ahead", "back"):
            self.p[f"{side}.read"] = rng.normal(0, 0.3, (CHARACTERS, 4 * HIDDEN))
            self.p[f"{side}.keep"] = rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 4 * HIDDEN))
            self.p[f"{side}.tag"] = rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, TAGS))
        self.fitted = False

    def _run(self, chars: np.ndarray, side: str) -> list[tuple]:
        """States of one direction, a tuple for each step in reading order."""
        read, keep = self.p[f"{side}.read"][chars], self.p[f"{side}.keep"]
        h = c = np.zeros((len(chars), HIDDEN))
        steps = []
        order = range(chars.shape[1]) if side == "ahead" else range(chars.shape[1] - 1, -1, -1)
        for t in order:
            z = read[:, t] + h @ keep
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
            i, f, o, g = *np.split(gates, 3, 1), np.tanh(z[:, 3 * HIDDEN:])
            before, was = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            steps.append((t, i, f, o, g, before, was, squashed, h))
        return steps

    def _scores(self, runs: dict) -> np.ndarray:
        out = None
        for side, steps in runs.items():
            h = np.stack([s[-1] for s in sorted(steps, key=lambda s: s[0])], 1)
            out = h @ self.p[f"{side}.tag"] + (self.p["prior"] if out is None else out)
        return out

    def _gradient(self, chars: np.ndarray, tags: np.ndarray) -> dict:
        runs = {side: self._run(chars, side) for side in ("ahead", "back")}
        scores, move = self._scores(runs), self.p["move"]
        n, length, _ = scores.shape
        alpha, beta = [scores[:, 0]], [np.zeros((n, TAGS))]
        for t in range(1, length):
            alpha.append(scores[:, t] + _softmax_sum(alpha[-1][:, :, None] + move, 1))
            beta.append(_softmax_sum(move + (scores[:, -t] + beta[-1])[:, None, :], 2))
        beta = beta[::-1]
        total = _softmax_sum(alpha[-1], 1)
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        wrong = np.exp(np.stack(alpha, 1) + np.stack(beta, 1) - total[:, None, None])
        for t in range(1, length):
            grad["move"] += np.exp(alpha[t - 1][:, :, None] + move + (scores[:, t] + beta[t])[:, None, :] - total[:, None, None]).sum(0)
        np.add.at(grad["move"], (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        wrong[np.arange(n)[:, None], np.arange(length), tags] -= 1
        one_hot = np.eye(CHARACTERS)[chars]
        grad["prior"] = wrong.sum((0, 1))
        for side, steps in runs.items():
            keep, tag = self.p[f"{side}.keep"], self.p[f"{side}.tag"]
            dh = dc = np.zeros((n, HIDDEN))
            for t, i, f, o, g, before, was, squashed, h in reversed(steps):
                grad[f"{side}.tag"] += h.T @ wrong[:, t]
                dh = dh + wrong[:, t] @ tag.T
                dc = dc + dh * o * (1 - squashed ** 2)
                z = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], 1)
                grad[f"{side}.read"] += one_hot[:, t].T @ z
                grad[f"{side}.keep"] += was.T @ z
                dh, dc = z @ keep.T, dc * f
        return {k: v / n for k, v in grad.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.02) -> None:
        """Learn from windows [n, WINDOW] of characters and their tags; without windows nothing changes."""
        if not len(chars):
            return
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        rng = np.random.default_rng(2)
        for step in range(1, steps + 1):
            some = rng.integers(0, len(chars), batch)
            for k, slope in self._gradient(chars[some], tags[some]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                self.p[k] = self.p[k] - rate * min(1, 2 - 2 * step / steps) * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        self.fitted = True

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores = self._scores({side: self._run(chars, side) for side in ("ahead", "back")})
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.p["move"]
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.stack(tags[::-1], 1)


def _codes(text: str) -> np.ndarray:
    """Character ids: ASCII as it is, all others one id; 0 fills up."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), CHARACTERS - 1).astype(np.int64)


def _rewritten(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same datum in a form that the patterns do not know."""
    if kind == "phone":
        parts = re.findall("[0-9]+", text)
        parts = parts[int(len(parts) > 3 and rng.random() < 0.5):]  # with or without the country code
        return rng.choice([" ", "-", "."]).join(parts)
    if kind == "email":
        return text.replace("@", " @ ")
    if kind == "card":
        digits = _digits(text)
        return ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return text


def training_windows(batch: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows with tags: every labelled span as it is and rewritten, and unlabelled digits and at signs."""
    rng, chars, tags = np.random.default_rng(seed), [], []
    for text in batch:
        spans = pattern_spans(text)
        items = [(k, s, e, False) for k, s, e in spans] + [(k, s, e, True) for k, s, e in spans]
        items += [("", m.start(), m.start(), False) for m in re.finditer("[0-9@]+", text) if not any(s <= m.start() < e for _, s, e in spans)]
        for kind, start, end, rewrite in items:
            datum = _rewritten(kind, text[start:end], rng) if rewrite else text[start:end]
            before = text[max(0, start - int(rng.integers(0, 40))):start]
            others = [] if rewrite else [x for x in spans if x[2] > start - len(before) and x[1] < start - len(before) + WINDOW]
            window = (before + datum + text[end:end + WINDOW])[:WINDOW]
            row, tag = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, np.int64)
            row[:len(window)] = _codes(window)
            for k, s, e in [*others, *([(kind, start, start + len(datum))] if rewrite else [])]:
                low, high = max(0, s - start + len(before)), min(WINDOW, e - start + len(before))
                if low < high:
                    tag[low:high] = 2 + 2 * KINDS.index(k)
                    tag[low] = 1 + 2 * KINDS.index(k)
            chars.append(row)
            tags.append(tag)
    return np.array(chars, np.int64).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


def train_tagger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> CharacterTagger:
    """Fit on the spans that the patterns label in about ``documents`` documents, chosen by a hash of their id."""
    sample = hash_sample(df.select(id_col, text_col).where(F.col(text_col).isNotNull()), id_col, documents)

    def windows(column: pa.Array):
        chars, tags = training_windows(texts(column))
        return [c.astype("u1").tobytes() for c in chars], [t.astype("u1").tobytes() for t in tags]

    rows = map_columns(sample, [text_col], "chars binary, tags binary", windows).collect()
    model = CharacterTagger()
    model.fit(*(np.frombuffer(b"".join(r[i] for r in rows), "u1").reshape(-1, WINDOW).astype(np.int64) for i in (0, 1)))
    return model


def find_personal_data(batch: list[str], model: CharacterTagger) -> list[tuple[list[Span], list[Span]]]:
    """For every text the pattern spans, and those with the spans that the model adds beside them."""
    windows, where = [], []
    for n, text in enumerate(batch):
        reach = -1
        for m in _TELLING.finditer(text) if model.fitted else ():
            while m.start() + MARGIN > reach and reach < len(text):
                start = max(m.start() - MARGIN, reach - STEP, 0)
                windows.append(text[start:start + WINDOW])
                where.append((n, start))
                reach = start + WINDOW
    tags: dict[int, tuple[dict, dict]] = {}
    for at in range(0, len(windows), 2048):
        some = windows[at:at + 2048]
        decoded = model.decode(_codes("".join(w.ljust(WINDOW, "\0") for w in some)).reshape(-1, WINDOW))
        for (n, start), window, row in zip(where[at:at + 2048], some, decoded, strict=True):
            best, depths = tags.setdefault(n, ({}, {}))
            for i in range(len(window)):
                depth = min(i, WINDOW - 1 - i)
                if depths.get(start + i, -1) < depth:
                    depths[start + i], best[start + i] = depth, int(row[i])
    out = []
    for n, text in enumerate(batch):
        base = pattern_spans(text)
        added = [s for s in _read_spans(text, tags[n][0] if n in tags else {}) if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        out.append((base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))))
    return out


def _read_spans(text: str, tags: dict[int, int]) -> list[Span]:
    spans, kind, start, last = [], -1, 0, -2
    for at, tag in [*sorted(tags.items()), (len(text) + 2, 0)]:
        now = (tag - 1) // 2 if tag else -1
        if kind >= 0 and (now != kind or tag % 2 or at != last + 1):
            datum = text[start:last + 1]
            low = start + len(datum) - len(datum.lstrip(" ,;:"))
            datum = datum.strip(" ,;:.")
            if _plausible(KINDS[kind], datum):
                spans.append((KINDS[kind], low, low + len(datum)))
            kind = -1
        if now >= 0 and kind < 0:
            kind, start = now, at
        last = at
    return spans


def tag_personal_data(df: DataFrame, model: CharacterTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``id_col``, base and spans: arrays of (kind, start, end), in code
    points with the end exclusive, by start and then kind. base has the pattern
    matches, spans also what the model adds without touching them. NULL and
    empty texts have no spans; repeated rows are read each time.
    """
    kind = df.schema[id_col].dataType.simpleString()
    span = "array<struct<kind: string, start: int, `end`: int>>"

    def run(ids: pa.Array, column: pa.Array):
        found = find_personal_data(texts(column), model)
        as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        return ids, [as_rows(b) for b, _ in found], [as_rows(a) for _, a in found]

    return map_columns(df, [id_col, text_col], f"`{id_col}` {kind}, base {span}, spans {span}", run)


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced as one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(df: DataFrame, model: CharacterTagger, text_col: str = "text") -> DataFrame:
    """The same rows and columns, personal data in the text replaced by its kind; NULL texts stay NULL."""
    at = df.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(at)
        masked = [mask_text(t, spans) for t, (_, spans) in zip(texts(column), find_personal_data(texts(column), model), strict=True)]
        values = pa.array([None if t is None else m for t, m in zip(column.to_pylist(), masked, strict=True)], column.type)
        return batch.set_column(at, batch.schema.field(at), values)

    return map_rows(df, run)
