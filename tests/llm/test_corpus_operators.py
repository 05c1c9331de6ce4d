"""The corpus operators against brute force, exact round trips and known answers, odd rows included."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapfold.llm import attention_lm, byte_bpe, common, decontaminate, jobs, near_dups, page_diff, passage_quality, pii, sharding, syncmers, token_files
from snapfold.session import new_workspace

RANKS = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "r", "st", "la", "é", "")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Texts with a NULL, empty, blank, tiny, repeated, very long and near-equal ones."""
    long = prose(1, 30_000)
    base = prose(2, 200)
    texts = [None, "", " \n ", "a", "two words", base, base, base + " end", base.upper(), long, "x" * 50_000, prose(3, 90), "tab\tand  blanks ", "漢字 é 🙂 ok"]
    return [(i * 3, t, f"s{i % 2}" if i else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    df = spark.createDataFrame(odd_rows, "doc_id long, text string, source string")
    # Extra columns whose names the operators use themselves.
    return df.selectExpr("*", "1 AS id", "'x' AS ids", "2 AS tile", "3 AS shard", "'y' AS spans", "0 AS word").cache()


def test_every_operator_takes_an_empty_table(spark, odd):
    none = odd.limit(0)
    model = pii.train_tagger(none)
    quality = passage_quality.train_quality_model(none, spark.createDataFrame([], "doc_id long, quality int"))
    folder = new_workspace(spark, "empty")
    token_files.write_token_files(none, jobs.tokenizer_file("byte_bpe_50k.json"), folder)
    for result in (pii.tag_personal_data(none, model), passage_quality.score_quality(none, quality), token_files.read_token_files(spark, folder),
                   byte_bpe.encode_documents(none, RANKS), sharding.interleave_shards(none, 4), near_dups.near_duplicate_groups(none),
                   decontaminate.find_benchmark_items(none, spark.createDataFrame([], "item_id long, text string")),
                   syncmers.with_next_row(none.select("doc_id", "text"), "doc_id", ["text"]),
                   page_diff.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.count() == 0


def test_bpe_equals_the_library_and_decodes_back(spark, odd, odd_rows):
    codec = byte_bpe.ByteBpe(dict(byte_bpe.load_ranks(RANKS).library._mergeable_ranks), leaf=5)
    library = codec.library
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice("ab '\n\t srev1é漢") for _ in range(rng.randint(0, 40)))
        assert codec.encode(text).tolist() == library.encode_ordinary(text), repr(text)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(odd, RANKS), RANKS).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t, _ in odd_rows}


def test_token_files_give_back_what_the_tokenizer_made(spark, odd, odd_rows):
    path, folder = jobs.tokenizer_file("byte_bpe_50k.json"), new_workspace(spark, "tokens")
    token_files.write_token_files(odd.repartition(3), path, folder, end_id=0)
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for i, text, _ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)
    one = token_files.read_token_files(spark, folder, doc_id=15).collect()
    assert [(r.doc_id, r.start, r.ids) for r in one] == [(15, found[15].start, found[15].ids)]


def test_token_files_encode_a_word_once_whatever_mark_follows(monkeypatch):
    encoder, encoded = token_files.WordEncoder(jobs.tokenizer_file("byte_bpe_50k.json")), []
    encode_words = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: encoded.extend(words) or encode_words(words))
    encoder.encode([" harbour, harbour. harbour", "the harbour! (harbour)", " harbour; harbour?"])
    assert sorted(w for w in encoded if "harbour" in w) == [" (harbour", " harbour"]


def test_words_encoded_apart_equal_the_whole_text():
    encoder, rng = token_files.WordEncoder(jobs.tokenizer_file("byte_bpe_50k.json")), random.Random(8)
    letters = "ab '\n\t srevlt19é漢\u00a0\u3000\u2003\x85\u2028 \x1c\x00.,-_()…²Z\r🙂"
    batch = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(5000)] + ["a<|endoftext|> b"]
    whole = encoder.library.encode_batch_fast(batch, add_special_tokens=False)
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(batch)] == [w.ids for w in whole]


def test_word_hashes_tell_words_apart():
    texts = ["One two\tONE", "", None, "éa\x0bb", "last"]
    hashes, counts = common.word_hashes(*common.text_bytes(pa.array(texts)))
    words = [w for t in texts for w in re.findall("[^\x20\x09-\x0D]+", t or "")]
    assert counts.tolist() == [3, 0, 0, 2, 1] and hashes[0] == hashes[2]
    assert len(set(hashes.tolist())) == len({w.lower() for w in words})


def test_near_duplicates_match_brute_force(spark, odd_rows):
    rng, rows = random.Random(5), [(i, t) for i, t, _ in odd_rows]
    for family in range(6):
        words = prose(100 + family, rng.randint(20, 200)).split()
        for copy in range(12):
            edited = list(words)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            rows.append((1000 + family * 50 + copy, " ".join(edited)))
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_dups.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    items = [(i, prose(300 + i, 15 + 4 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "short item")]
    nearly = items[9][1].split()
    rows = [(1, prose(1, 50) + " " + items[0][1] + " " + prose(2, 50)), (2, items[5][1].upper().replace(" ", "\n")), (3, prose(3, 400)),
            (4, prose(4, 30) + " " + " ".join(nearly[2:])), (5, None), (6, ""), (7, prose(5, 8) + " short item"), (1, items[0][1])]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(1, 0): 2, (2, 5): 1, (4, 9): 1, (7, 92): 1}


def test_edited_benchmark_items_match_brute_force(spark):
    rng = random.Random(11)
    items = [(i, " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(rng.randint(15, 90)))) for i in range(60)]
    documents, expected = [], {}

    def shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    for i, text in items:
        for edit in ("end", "both", "replace", "insert"):
            for size in range(1, 13):
                words = text.split()
                middle = rng.randrange(5, len(words) - 5)
                passage = {"end": words[:-size], "both": words[size // 2:len(words) - size // 2], "replace": words[:middle] + ["new"] * size + words[middle + size:],
                           "insert": words[:middle] + ["new"] * size + words[middle:]}[edit]
                mine, item = shingles(passage), shingles(words)
                if (mine & item).total() >= 0.8 * (mine | item).total():
                    expected[len(documents), i] = (mine & item).total() / (mine | item).total()
                documents.append((len(documents), " ".join([prose(i, 30), *passage, prose(i + size, 30)])))
    found = decontaminate.find_benchmark_items(spark.createDataFrame(documents, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert len(expected) > 500 and all(got.get(k, 0) >= s - 1e-9 for k, s in expected.items())


def test_patterns_follow_their_rules_and_the_model_adds_other_forms():
    # Made-up personal data.
    rng, people = random.Random(8), []
    for i in range(300):
        data = [f"user{i}@mail{i % 9}.example.com", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", "4111 1111 1111 1111", f"10.0.{i % 250}.7"]
        people.append(" ".join(f"{prose(i * 5 + k, 12)} {d}" for k, d in enumerate(data if i == 3 else rng.sample(data, 4))) + " " + prose(i, 9))
    spans = pii.pattern_spans(people[3])
    assert [k for k, _, _ in spans] == ["email", "phone", "card", "ip"]
    assert people[3][spans[0][1]:spans[0][2]] == "user3@mail3.example.com"
    assert pii.pattern_spans("4111 1111 1111 1112 and 10.0.300.1 and a@b and +12") == []
    assert pii.pattern_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    model = pii.CharacterTagger()
    model.fit(*pii.training_windows(people))
    text = "é " * 100 + "please call 702 555 0143 today"
    (base, found), (none, _) = pii.find_personal_data([text, ""], model)
    assert base == none == [] and [(k, text[s:e]) for k, s, e in found] == [("phone", "702 555 0143")]
    assert pii.mask_text(people[0], pii.pattern_spans(people[0])).count("<") == 4


def test_shards_are_even_gapless_and_mixed(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}" if i % 5 else None) for i in range(3000)] + [(1, "hot")] * 3
    got = sharding.interleave_shards(spark.createDataFrame(rows, "doc_id long, source string"), 7, keep={"src": F.col("source")}).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    for shard in range(7):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - len(rows) / 7) < 1
    for source in {s for _, s in rows}:
        sizes = [sum(r.src == source and r.shard == k for r in got) for k in range(7)]
        assert max(sizes) - min(sizes) <= 2


def test_anchors_do_not_depend_on_what_stands_around(spark):
    passage, ids = prose(7, 80), list(range(0, 900, 9))
    df = spark.createDataFrame([(0, passage), (1, prose(8, 40) + " " + passage + " " + prose(9, 40)), (2, None), (3, "")], "doc_id long, text string")
    anchors = {r.doc_id: r.a for r in syncmers.with_anchors(df, "text", "a").collect()}
    assert len(anchors[0]) > 10 and set(anchors[0][:-1]) <= set(anchors[1]) and anchors[2] == anchors[3]
    near = syncmers.with_next_row(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id", ["doc_id"]).collect()
    assert {r.doc_id: r.next_doc_id for r in near} == {i: ids[k - 1] for k, i in enumerate(ids)}


def test_short_and_unspaced_texts_keep_anchors_through_an_edit(spark):
    halves = [(prose(i, 4 + i % 4), prose(50 + i, 5)) for i in range(20)]
    pairs = [(f"{a} {b}", f"{a} other words end this text") for a, b in halves]
    pairs += [("今天天气很好我们去公园", "今天天气很好他在家里睡觉"), ("one\nword\na\nline\nhere", "one\nword\na\nline\nthere")]
    df = syncmers.with_anchors(syncmers.with_anchors(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    assert all(0 < r.near < 1 for r in df.select(syncmers.likeness(F.col("x"), F.col("y")).alias("near")).collect())


def test_main_text_leaves_furniture_and_keeps_repeated_paragraphs(spark):
    page = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a href=/>Home {0}</a></nav><div class='cookie-notice'>Accept</div>"
            "<article><h1>Title&nbsp;{0}</h1><p>Same &amp; shared<br>line<p>Own {0}<section class=comments><p>Nice!</p></section></article><footer>© {0}</footer>")
    plain = "<body><div>Site name</div><div>Text {0}</div><div>Site name</div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(3)] + [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(3)] + [(20, None, None)]
    got = {r.page_id: r.text for r in page_diff.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {i: f"Title {i}\n\nSame & shared line\n\nOwn {i}" for i in range(3)} | {10 + i: f"Text {i}" for i in range(3)} | {20: ""}


def test_main_text_beside_an_article_teaser_stays():
    page = ("<body><div>Site name</div><article><h2>Read this too</h2></article><div><p>First paragraph of page {0}.</p><p>Second paragraph of page {0}.</p></div>"
            "<div>All rights reserved</div>")
    one, two = (page_diff.page_lines(page.format(i)) for i in range(2))
    assert page_diff.main_text(one, [two]) == "First paragraph of page 0.\n\nSecond paragraph of page 0."
    headed = "<body><div>Site name</div><div>By author {0}</div><article><p>The long text of article {0}.</p><p>Said twice.</p></article>"
    one, two = (page_diff.page_lines(headed.format(i)) for i in range(2))
    assert page_diff.main_text(one, [two]) == "By author 0\n\nThe long text of article 0.\n\nSaid twice."


@pytest.mark.parametrize("layout", [
    "<form id=aspnetForm><nav>Menu</nav>{}</form><footer>Imprint</footer>", "<div class='layout has-sidebar'>{}<div class=sidebar>Side</div></div>",
    "<div id=page-social>{}<div class=social>Follow us</div></div><div class=cookie-notice>Accept</div>", "<main>{}</main><aside>Side</aside>"])
@pytest.mark.parametrize("article", ["<article><h1>Title {0}</h1><p>Text {0}</p></article><div class=comments><article>Nice!</article></div>",
                                     "<h1>Title {0}</h1><p>Text {0}</p>"])
def test_main_text_inside_a_wrapper_stays(layout, article):
    one, two = (page_diff.page_lines("<body>" + layout.format(article.format(i))) for i in range(2))
    assert page_diff.main_text(one, [two]) == page_diff.main_text(one, []) == "Title 0\n\nText 0"


def test_comments_marked_up_as_articles_are_not_the_main_text():
    lines = page_diff.page_lines("<div>The text.</div><div class=comment-list><article>Nice! So much to say about it.</article></div>")
    assert page_diff.main_text(lines, []) == "The text."


def test_main_text_that_some_neighbours_repeat_stays(spark):
    page = "<div>Site</div><div>{}</div><div>{}</div>"
    rows = [(0, "a", "x"), (1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "c", "z")]
    df = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(one, two)) for i, one, two in rows] + [(5, "http://b.example/", page.format("a", "b"))] +
                               [(i, "http://c.example/", page.format("a", "b")) for i in (6, 7)], "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text.split("\n\n") for r in page_diff.extract_main_text(df).collect()}
    # Equal pages count as one; page 2 shares each line with one neighbour only.
    assert got == {0: ["x"], 1: ["x"], 2: ["a", "y"], 3: ["b", "y"], 4: ["c", "z"], 5: ["Site", "a", "b"], 6: ["Site", "a", "b"], 7: ["Site", "a", "b"]}


def test_long_blank_runs_are_encoded_as_the_library_does(monkeypatch):
    coder, rng = byte_bpe.load_ranks(RANKS), random.Random(3)
    for text in (" " * 20_000 + "word", "a" + "\n" * 20_000 + " b", "x" + " \n" * 10_000, "\t" * 20_000, "x" + "\u3000" * 20_000 + "y"):
        assert (coder.encode(text) == coder.library.encode_to_numpy(text)).all()
    monkeypatch.setattr(byte_bpe, "_LONG_RUN", re.compile(byte_bpe._LONG_RUN.pattern.replace(str(byte_bpe.LONG_BLANK), "3")))
    monkeypatch.setattr(byte_bpe, "LONG_BLANK", 3)
    for _ in range(3000):
        text = "".join(rng.choice([" ", "\n", "\t", "\x1c", "\xa0", "a", "'s", "1", "."]) for _ in range(rng.randint(0, 25)))
        assert coder.encode(text).tolist() == coder.library.encode_ordinary(text)


@pytest.mark.parametrize("character", [" ", "\n"])
def test_five_million_blanks_round_trip(character):
    coder, text = byte_bpe.load_ranks(RANKS), "start" + character * 5_000_000 + "end"
    assert coder.decode(coder.encode(text)).decode() == text


def test_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared = [a[i] for i in sorted(page_diff.shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == table[-1][-1] and all(x in rest for x in shared)


def test_quality_is_learnt_from_document_labels(spark):
    # Made-up low-quality text.
    junk = [" ".join(w + "$$$" for w in prose(i, 60 + i).split()) for i in range(150)]
    rows = [(i, prose(i, 60 + i), 1) for i in range(300)] + [(1000 + i, t, 0) for i, t in enumerate(junk)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.train_quality_model(df.drop("quality"), df.where("doc_id % 5 != 0").select("doc_id", "quality"))
    held = df.where("doc_id % 5 = 0").join(passage_quality.score_quality(df, model), "doc_id").collect()
    assert sum((r.score >= 0.3) == r.quality for r in held) / len(held) > 0.98
    kept = passage_quality.keep_good_documents(df, model, 0.3)
    assert kept.columns == df.columns and 290 <= kept.count() <= 310


def test_language_model_scores(spark, odd, odd_rows):
    training = spark.createDataFrame([(i, prose(i, 120)) for i in range(200)], "doc_id long, text string")
    got = {r.doc_id: r for r in attention_lm.score_texts(odd, training, RANKS).collect()}
    counts = Counter(w for i in range(200) for w in [*prose(i, 120).split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text, _ in odd_rows:
        words = [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[33].score > 1.2 * got[33].base_score


def test_repeated_and_missing_ids_are_scored_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", 50)
    training = spark.createDataFrame([(i, prose(i, 120)) for i in range(60)], "doc_id long, text string")
    texts = [prose(1, 9), prose(2, 20), prose(3, 5) + " unseen"]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame([(7, texts[0]), (7, texts[0]), (7, texts[1]), (None, texts[2])], "doc_id long, text string")
    alone = {r.doc_id: tuple(r)[1:5] for r in attention_lm.score_texts(once, training, RANKS).collect()}
    found = sorted((tuple(r)[:5] for r in attention_lm.score_texts(rows, training, RANKS).collect()), key=lambda r: (r[0] is None, r[1]))
    assert found == [(7, *map(pytest.approx, alone[0])), (7, *map(pytest.approx, alone[0])), (7, *map(pytest.approx, alone[1])), (None, *map(pytest.approx, alone[2]))]
    assert attention_lm.score_texts(rows.limit(0), training, RANKS).count() == 0


def test_rare_words_count_in_the_language_model_score(spark, monkeypatch):
    training = spark.createDataFrame([(i, prose(i, 120)) for i in range(60)], "doc_id long, text string")
    few = spark.createDataFrame([(i, prose(i, 40) + " unseen") for i in range(50, 70)], "doc_id long, text string")
    every = {r.doc_id: r for r in attention_lm.score_texts(few, training, RANKS).collect()}
    # Now only words that make up more than a fiftieth of the corpus are sent to the tasks.
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", 50)
    for r in attention_lm.score_texts(few, training, RANKS).collect():
        assert r.score == pytest.approx(every[r.doc_id].score) and r.n_known == every[r.doc_id].n_known < r.n_tokens


def test_language_model_learns_from_documents_outside_its_first_sample(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "STARTING_DOCUMENTS", 20)
    rng = random.Random(12)
    few = [" ".join(rng.choice(["quartz", "jigsaw", "vortex", "haiku"]) for _ in range(150)) for _ in range(31)]
    rows = [(i, prose(i, 100)) for i in range(400)] + [(10_000 + i, t) for i, t in enumerate(few[1:])]
    training = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    sample = {r.doc_id for r in common.hash_sample(training, "doc_id", 20).collect()}
    training = training.where(~F.col("doc_id").isin([i for i in sample if i >= 10_000]))
    model = attention_lm.train_model(training, RANKS)
    monkeypatch.setattr(attention_lm, "ROUNDS", 0)
    start = attention_lm.train_model(training, RANKS)
    assert (model.entry[byte_bpe.load_ranks(RANKS).encode(few[0])] != attention_lm.OTHER).all()
    assert model.spell(few[:1])[0][0].mean() > start.spell(few[:1])[0][0].mean() + 0.1


def test_language_model_gradient_matches_small_changes_of_the_weights():
    rng = np.random.default_rng(3)
    windows = attention_lm.cut_windows([np.concatenate([[0], rng.integers(0, 1024, n), [0]]) for n in (0, 5, 70, 200)])
    model = attention_lm.CausalAttention()
    for name, slope in model._gradient(windows).items():
        length, start, losses = np.linalg.norm(slope), model.p[name], []
        for step in (-0.05, 0.05):
            model.p[name] = start + np.float32(step / length) * slope
            losses.append(-model.log_probabilities(windows).mean(dtype=float))
        model.p[name] = start
        assert (losses[1] - losses[0]) / 0.1 == pytest.approx(length, rel=0.02), name


def test_held_out_split_is_the_crc_of_the_id(spark):
    rows = spark.range(50).select("id", jobs.id_remainder(10, "id").alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 10 for r in rows)
