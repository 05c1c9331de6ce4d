"""Resampling, repeated passages and token alignment against brute force over small tables with odd rows."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from snapfold.llm import jobs, repeated_passages, target_sampling, token_alignment

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "r", "st", "la", "é", "")]
LEVEL, PIECES = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """NULL, empty, tiny, equal, nearly equal, periodic, unspaced and long texts; one id occurs twice, one is NULL."""
    shared, line = prose(1, 70), "said again and again\n"
    texts = [None, "", "a", prose(2, 60), prose(2, 60), prose(3, 30) + shared + prose(4, 30), prose(5, 40) + shared, shared + prose(6, 9), shared[3:] + "\0\0",
             line * 40, "x" * 900, "漢字" * 150, "é 🙂 " + line * 9, prose(7, 1200), prose(7, 1200)[2000:4500] + "!", "\0" * 300, "tab\tand  blanks ", "▁ <s> <|endoftext|> <0x41>"]
    return [(i * 7, t) for i, t in enumerate(texts)] + [(7 * 5, prose(8, 50)), (None, prose(9, 50))]


@pytest.fixture(scope="module")
def table(spark, rows):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS key", "'x' AS core", "2 AS score", "3 AS `rank`", "'y' AS pairs", "0 AS size", "1 AS n_a").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def removed_by_hand(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    """What is left of each text, and how many runs are gone."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        result.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), len(re.findall(b"\1+", gone))))
    return result


@pytest.mark.parametrize(("length", "limit"), [(400, 4096), (60, 4096), (60, 3)])
def test_repeated_passages_match_brute_force(table, rows, monkeypatch, length, limit):
    """With a small limit, groups are halved down to single strings."""
    monkeypatch.setattr(repeated_passages, "GROUP_LIMIT", limit)
    texts = [(t or "").encode() for _, t in rows]
    got = repeated_passages.remove_repeated_passages(table, length).collect()
    expected = Counter((i, len(t), kept, runs) for (i, _), t, (kept, runs) in zip(rows, texts, removed_by_hand(texts, length), strict=True))
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got) == expected


def test_anchors_are_the_same_whatever_the_step(monkeypatch):
    import numpy as np

    raw = np.frombuffer((prose(1, 900) + "y" * 700).encode(), np.uint8)
    ends = np.array([0, 0, 1500, 1510, len(raw)])
    whole = repeated_passages.find_anchors(raw, ends, 100)
    monkeypatch.setattr(repeated_passages, "STEP", 64)
    for a, b in zip(whole, repeated_passages.find_anchors(raw, ends, 100), strict=True):
        assert a.tolist() == b.tolist()
    at = whole[0]
    for start in [*range(0, 1401), *range(1510, len(raw) - 99)]:
        assert ((at >= start) & (at <= start + 50)).any()


def test_resampling_matches_brute_force(spark, rows, table):
    items = [prose(2, 40), None, "", "Said, said!"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for longest in (1, 2):
        def buckets(text, longest=longest):
            w = words(text)
            return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

        s, t = Counter(b for _, text in rows for b in buckets(text)), Counter(b for text in items for b in buckets(text))
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
        expected = []
        for i, text in rows:
            found = buckets(text)
            weight = sum(gain[b] for b in found) // len(found) if found else 0
            h = int(sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
            expected.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text))])
        able = sorted((r for r in expected if r[4] >= 4), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
        place = {id(r): n + 1 for n, r in enumerate(able[:len(able) * 40 // 100])}
        got = target_sampling.resample_to_target(table, target, 40, 4, "9", 50, longest)
        assert Counter(map(tuple, got.collect())) == Counter((*r[:4], place.get(id(r))) for r in expected)


def test_resampling_draws_the_right_number_among_ties(spark):
    same = spark.createDataFrame([(5, "one two")] * 10 + [(i, None) for i in range(3)], "doc_id long, text string")
    ranks = [r["rank"] for r in target_sampling.resample_to_target(same, same, 50, 1).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 13


def test_cutoff_is_the_value_of_the_last_wanted_row(spark):
    rng = random.Random(3)
    values = [rng.choice([-(1 << 62), -7, 0, 3, 3, 3, 900, 1 << 61]) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 50, 120, 200):
        last = sorted(values, reverse=True)[wanted - 1]
        assert target_sampling.cutoff(df, df["v"], min(values), max(values), wanted) == (last, sum(v > last for v in values))


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_token_alignment_matches_brute_force(rows, table, monkeypatch, frequent):
    """With a small number of frequent pairs, most counts come from the join."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    a_side, b_side = Tokenizer.from_file(LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    spell, expected, counts = token_alignment.byte_characters(), [], Counter()
    for i, text in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_parts = [bytes(spell[c] for c in a_side.id_to_token(t)) for t in a]
        b_parts = [bytes([int(b_side.id_to_piece(t)[3:5], 16)]) if b_side.is_byte(t) else b_side.id_to_piece(t).replace("▁", " ").encode() for t in b]
        groups, links, x, y = [], [], 0, 0
        if text and b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            for m in range(1, len(a) + 1):
                for n in range(y + 1, len(b) + 1):
                    if sum(map(len, a_parts[:m])) == sum(map(len, b_parts[:n])):
                        groups.append(",".join(map(str, a[x:m])) + "|" + ",".join(map(str, b[y:n])))
                        links.append((a[m - 1], b[n - 1]))
                        x, y = m, n
                        break
                    if sum(map(len, a_parts[:m])) < sum(map(len, b_parts[:n])):
                        break
        else:
            a = b = []
        counts.update(links)
        expected.append((i, len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    got = token_alignment.rate_alignments(token_alignment.align_tokens(table, LEVEL, PIECES))
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got.collect()) == Counter(
        (i, a, b, len(links), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest) for i, a, b, links, digest in expected)


def test_empty_tables(nothing):
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0
    assert target_sampling.resample_to_target(nothing, nothing).count() == 0
    assert token_alignment.rate_alignments(token_alignment.align_tokens(nothing, LEVEL, PIECES)).count() == 0
