"""Language, benchmark items, token ids, page texts, toxicity and shards."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import bpe, decontamination, language_id, page_text, sharding, toxicity
from cadenza.llm.queries import vocabulary_file


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs, model).where(language_id.held_out())
    right, total = found.agg(F.count_if(F.expr("lang = lang_pred")), F.count("lang")).first()
    assert right / total > 0.98
    text = {r.lang: r.text for r in docs.where("length(text) between 500 and 5000").collect()}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 3"), (4, text["fr"] + "\n" + text["de"]), (5, "漢字")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert [s.lang for s in got[4].lang_spans] == ["fr", "de"]
    assert got[5].lang_pred in model.languages


def test_scripts_of_no_learned_language_score_low(spark):
    learned = [(i, "the house is green " * 3, "en") for i in range(5)] + [(i, "das Haus ist grün " * 3, "de") for i in range(5, 10)]
    model = language_id.train(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    texts = [(1, "Москва большой город"), (2, "漢字 漢字"), (3, "das Haus ist Москва"), (4, "das Haus")]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_score for i in (1, 2, 3, 4)] == [0, 0, 0.75, 1]
    assert not got[1].lang_spans and got[3].lang_pred == "de"


def test_signs_and_digits_are_no_letters(spark):
    model = language_id.train(spark.createDataFrame([(1, "das Haus ist grün", "de"), (2, "la casa es verde", "es")], "doc_id long, text string, lang string"))
    texts = ["3 × 4 = 12", "。、「」", "١٢٣", "÷", "\u2026 😀", "é", "𝒜"]
    found = language_id.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [not any(map(str.isalpha, t)) for t in texts]
    assert all(r.lang_score == 0 and not r.lang_spans for r in found[:5])


def test_items_are_found_with_edits_up_to_the_limit(spark):
    rng = random.Random(7)
    items = [(i, " ".join(f"q{rng.randrange(400)}" for _ in range(rng.randrange(12, 50)))) for i in range(30)] + [(90, None), (91, "")]
    rows, want = [(1000, None), (1001, ""), (1002, "nothing of this kind " * 20)], set()
    for doc in range(200):
        item, text = items[rng.randrange(30)]
        words = text.split()
        for n in range(len(words) // 5 if doc % 2 else 0):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [] if rng.random() < 0.3 else [f"new{n}"]
        rows.append((doc, "Before it. " * 9 + " ".join(words).upper() + "! after it" * 9))
        want.add((doc, item))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == want
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {1000, 1001, 1002}


def _fewest_edits(item: list[str], text: list[str]) -> int:
    """The least edit distance of ``item`` to any run of words in ``text``."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return min(row)


def test_items_found_against_all_alignments(spark):
    rng = random.Random(11)
    items = {i: [f"q{rng.randrange(500)}" for _ in range(rng.randrange(15, 40))] for i in range(12)}
    texts = {}
    for doc in range(150):
        words = list(items[doc % 12])
        for _ in range(rng.randrange(len(words) // 4 + 1)):  # some get more edits than allowed
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice([[], [f"new{rng.randrange(99)}"]])
        around = lambda: [f"q{rng.randrange(500)}" for _ in range(rng.randrange(20))]
        texts[doc] = around() + words + around()
    want = {(d, i) for d, text in texts.items() for i, item in items.items() if _fewest_edits(item, text) <= len(item) // 5}
    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{name} long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert found <= want
    assert len(found) >= 0.95 * len(want) > 80
    with pytest.raises(ValueError):
        decontamination.find_leaks(frame(texts, "doc_id"), frame(items, "item_id"), similarity=0.5)


def test_token_ids_equal_the_library(spark, data_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_file())
    odd = ["", None, " \n", "a" * 3001, "It's we'll ΣΑΣ İI 漢字 é 👩‍👧 x\u0085y \x1c z", "end<|endoftext|>of <|startoftext|>", "!!'s 1234"]
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(list(enumerate(odd, 10**6)), "doc_id long, text string"))
    made = bpe.encode_texts(docs, vocabulary_file(), decoded_col="at_once")
    for r in bpe.decode_ids(made, vocabulary_file()).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, r.doc_id
        assert r.decoded == r.at_once == library.decode(want, skip_special_tokens=False)


PAGE = """<html><head><title>x</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="cookie-notice">Accept</div>{0}<aside>More</aside><footer>&copy; site</footer><script>"</p>"</script></body></html>"""


def test_article_text_without_its_frame(spark):
    pages = [
        (1, "http://a.example/x/1", PAGE.format("<article><h1>One &amp;  two</h1><p>First<br>line<p><b>Second</b> &lt;p&gt;<form>Mail</form></article>")),
        (2, "http://a.example/x/2", PAGE.format("<article><p>Own</p><div>Read our offers</div><div id=comments><p>Nice!</p></div></article>")),
        (3, "http://a.example/x/3", PAGE.format("<article><p>Own</p><p>Other text of its own</p><div>Read our offers</div></article>")),
        (4, "http://b.example/1", "<div>Welcome to b</div><p>Text of four, long enough</p>"),
        (5, "http://b.example/2", "<div>Welcome to b</div><p>Text of five, long enough"),
        (6, None, None), (7, "http://c.example/", ""),
    ]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "One & two\nFirst line\nSecond <p>"
    assert got[3] == "Own\nOther text of its own"
    assert (got[4], got[5]) == ("Text of four, long enough", "Text of five, long enough")
    assert got[6] == got[7] == ""


def test_remarks_go_and_marked_words_stay():
    # Pages and remarks are made up for the test.
    page = """<article class="post"><p>The <span class="share">company share</span> rose <a class="nav">today</a>.</p>
    <article class="comment"><p>First!</p></article></article><article class="teaser related"><p>Read on</p></article>
    <article id="reply-7">Nice</article><p hidden>x</p><article><p>Part <b hidden>no</b>two</p></article>"""
    assert page_text.text_lines(page)[0] == ["The company share rose today.", "Part two"]


def _longest_common(left: list[str], right: list[str]) -> int:
    row = [0] * (len(right) + 1)
    for x in left:
        last, row = row, [0]
        for j, y in enumerate(right):
            row.append(last[j] + 1 if x == y else max(row[-1], last[j + 1]))
    return row[-1]


def test_common_lines_are_a_longest_common_subsequence():
    assert page_text.common_lines(list("xaybzc"), list("abqc")) == [(1, 0), (3, 1), (5, 3)]
    rng = random.Random(3)
    for _ in range(300):
        left, right = (rng.choices("abcdefg", k=rng.randrange(20)) for _ in range(2))
        pairs = page_text.common_lines(left, right)
        assert len(pairs) == _longest_common(left, right)
        assert all(left[i] == right[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_shared_lines_go_from_pages_without_helpful_tags(spark):
    # Made-up pages: a frame longer than their own text, repeated pages and near copies between them.
    frame = [f"Section {i} of the whole site with all its offers" for i in range(6)]
    page = "<div>" + "</div><div>".join([*frame[:4], "{0}", *frame[4:]]) + "</div>"
    story = [f"sentence {i} of a long story that was posted twice" for i in range(40)]
    own = {i: f"What page {i} alone tells its readers" + (f", and more of it, {i * i}" * 5) for i in range(12)}
    rows = [(i, f"http://a.example/{i:02}", page.format(x)) for i, x in own.items()]
    rows += [(100 + i, f"http://a.example/05/copy{i:02}", page.format(own[5])) for i in range(30)]
    twice = {200: "\n".join(story), 201: "\n".join([*story[:20], "one new sentence", *story[21:]])}
    rows += [(i, f"http://b.example/{i}", "<p>" + x.replace("\n", "<p>")) for i, x in twice.items()]
    rows += [(300, "no host", page.format("x")), (301, None, page.format("x"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("text", F.lit("clash"))
    want = own | {100 + i: own[5] for i in range(30)} | twice | dict.fromkeys((300, 301), "\n".join([*frame[:4], "x", *frame[4:]]))
    for copies in (pages.coalesce(1), pages.repartition(5)):
        assert {r.page_id: r.text for r in page_text.extract_text(copies).collect()} == want


def test_toxic_texts_are_told_from_clean_ones(spark):
    # Texts and insults are made up for the test.
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = [f"{a}{b}" for a, b in zip(rng.choices("abcdefgh", k=60), rng.choices(["la", "mo", "ri", "tu"], k=60), strict=True)]
        if i % 6 == 0:
            words[rng.randrange(60)] = rng.choice(["grunk", "blarf", "snool"])
        rows.append((i, " ".join(words), "en", int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learned = ~language_id.held_out()
    model = toxicity.train(docs.drop("toxic").where(learned), docs.select("doc_id", "toxic").where(learned))
    held = toxicity.score(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").where(language_id.held_out()).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) / len(held) > 0.97
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, ""), (None, "a " * 9000)], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    assert set(Counter(table).values()) == {100, 101}
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * 1009
    rows = spark.range(5000).selectExpr("if(id % 10 = 0, null, id) doc_id", "string(id) text", "1 shard")
    made = sharding.assign_shards(rows, names, "doc_id", "text", 1009)
    counts = [r[1] for r in made.groupBy("shard").count().collect()]
    assert len(counts) == 10 and sum(counts) == 5000 and max(counts) < 2 * min(counts)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_toxicity_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None), (3, "c", "de")], "doc_id long, text string, lang string")
    for labels, want in (([], 0), ([(1, 1), (3, 1), (2, None)], 1), ([(1, 0)], 0)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [round(r.score, 6) for r in toxicity.score(docs, model).collect()] == [want] * 3
    empty = toxicity.train(docs.where("false"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs.where("false"), empty).count() == 0


def test_every_labelled_text_teaches_insults_and_languages(spark):
    # Made up for the test: each of 600 insults stands in five texts, each odd syllable in one.
    word = "translate(string(id div 10), '0123456789', 'abcdefghij')"
    docs = spark.range(6000).selectExpr("id doc_id", f"if(id % 2 = 1, concat('insult', {word}), 'fine words') text", "'en' lang", "int(id % 2) toxic")
    assert len(toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic")).known) >= 600
    odd = spark.range(3000).selectExpr("id doc_id", "if(id % 100 = 0, concat(char(97 + id div 1500), char(97 + id div 100 % 15), 'q'), 'zz') text", "if(id % 2 = 0, 'a', 'b') lang")
    texts = [r.text.encode() for r in odd.where("doc_id % 100 = 0").collect()]
    scores = language_id.train(odd).scores
    for text in texts:
        keys = language_id._triples(np.frombuffer(text, np.uint8), np.array([0, 3]))
        assert scores[0, keys[2]] > scores[1, keys[2]]
