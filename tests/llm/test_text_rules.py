"""Quality rules, languages and page text on small texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.llm import page_text
from starweave.llm.languages import CrossParser, language, learn_references
from starweave.llm.page_text import main_texts, own_text, page_blocks
from starweave.llm.quality_rules import learn_bands, quality_profile

PROSE = ("The harbour was quiet when the first boats came in with their catch of herring and cod, "
         "and only two old men stood by the wall to see what the night had brought them. ")


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["a", "b", "é", " ", " ", "\n", "\x0b", "\x85", "\x1c", "#", "|", "a b a b"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(400))]
    rows = spark.createDataFrame([(t, True) for t in texts], "text string, kept boolean")
    for row in rows.select("text", quality_profile(F.col("text")).alias("p")).collect():
        p = row.p
        assert (p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words) == counts(row.text)
        assert p.base_failed == (p.n_words < 20 or 100 * p.n_repeat_words > 30 * p.n_words)


def test_quality_verdicts(spark):
    rng = random.Random(5)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/",
                                         k=60)) for _ in range(80))
    rows = [("prose", PROSE, True), ("short", "Too short.", False), ("noise", noise, False),
            ("repeated", "so so so so so very very very very very " * 2 + "good " * 60, False)]
    found = spark.createDataFrame(rows, "name string, text string, expected boolean").select(
        "name", "expected", quality_profile(F.col("text"))["kept"].alias("kept")).collect()
    assert {r.name: r.kept for r in found} == {r.name: r.expected for r in found}


def test_bands_of_a_corpus_tell_junk_of_few_signs_from_prose(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("etaoinshrdlucm", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randint(150, 600))
        if i % 10 == 0:  # junk made up for the test
            words = [w + rng.choice(["***", "%%%", "&&&"]) for w in words]
        rows.append((i % 10 != 0, " ".join(words)))
    docs = spark.createDataFrame(rows + [(None, None), (None, "")], "clean boolean, text string")
    kept = docs.select("clean", quality_profile(F.col("text"), learn_bands(docs))["kept"].alias("kept"))
    found = Counter(tuple(r) for r in kept.collect())
    assert found[True, True] >= 358 and found[False, True] <= 4


def phrases(text: str, reference: str) -> int:
    found = at = 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in reference:
            end += 1
        at, found = max(at + 1, end - 1), found + 1
    return found


def test_cross_parsing_finds_the_longest_phrases():
    references = {"a": "banana band", "b": "orange cat"}
    parser = CrossParser(references)
    for text in ("bananas", "cat band zz", "ab an", "x", "orange banana"):
        expected = [phrases(text, references[k]) for k in parser.languages]
        assert parser.phrases([parser.encode(text)])[0].tolist() == expected


def test_held_out_documents_get_their_language(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    references = learn_references(documents.where(~held_out))
    right = (documents.where(held_out).select(
        (language(F.col("text"), references)["lang_pred"] == F.col("lang")).cast("int").alias("r"))
        .agg(F.avg("r")).first()[0])
    assert right > 0.95


@pytest.mark.parametrize("references", [{}, {"en": PROSE, "fr": "Le port dormait encore."}])
def test_texts_without_letters_are_undetermined(spark, references):
    rows = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    found = rows.select(language(F.col("text"), references).alias("f")).select("f.*").collect()
    assert {tuple(r) for r in found} == {("und", 0.0)}


def test_short_labelled_texts_are_learned_where_there_are_no_longer_ones(spark):
    rows = [("en", PROSE), ("en", "No."), ("fr", "Le port dormait encore"), ("fr", "quand la barque est venue"),
            ("fr", "12")]
    references = learn_references(spark.createDataFrame(rows * 2, "lang string, text string"), passages=2)
    assert references["en"] == f"{PROSE}\nNo."
    assert sorted(references["fr"].split("\n")) == ["Le port dormait encore", "quand la barque est venue"]


def test_languages_are_learned_from_whole_texts(spark):
    text = "".join(chr(0x4E00 + i) for i in range(450))
    frame = spark.createDataFrame([("zh", text)], "lang string, text string")
    assert sorted(learn_references(frame, chars=150)["zh"].split("\n")) == [text[:150], text[150:300], text[300:]]


def test_no_labelled_documents(spark):
    assert learn_references(spark.createDataFrame([(None, "x" * 200)], "lang string, text string")) == {}


PAGE = ("<html><head><title>No</title><script>var a='</p>';</script></head><body><nav>Menu</nav>"
        "<div class='site ad'>Buy</div><article><header><h1>Title &amp; more</h1></header>"
        "<p>First  <b>bold</b>\nline<p>Second<br>third<form>Name</form></article>"
        "<div id=comments><p>Nice!</div><footer>&copy; us</footer></body></html>")


def test_article_without_furniture(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", PAGE, "x"), (2, None, None, "x"), (3, "http://a.example/1", "", "x"),
         (4, "plain", "just text", "x"), (None, "http://a.example/1", PAGE, "x")],
        "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_texts(pages).collect()}
    article = "Title & more\n\nFirst bold line\n\nSecond\n\nthird"
    assert found == {1: article, 2: "", 3: "", 4: "just text", None: article}
    assert main_texts(pages.limit(0)).count() == 0


def test_articles_within_forms_and_marked_wrappers():
    def text(page: str) -> str:
        return own_text("", page_blocks(page), set())

    article = "<article><h1>Title</h1><p>One two</p></article>"
    whole = "Title\n\nOne two"
    assert text(f"<form action='/'>Search {article}</form>") == whole
    assert text(f"<div class='content has-sidebar'>{article}</div>") == whole
    assert text(f"<div class='page sidebar'>{article}</div>") == whole
    assert text(f"{article}<aside><article>Read this, too</article></aside>") == whole
    assert text(f"<div id='user-comments'>{article}</div>") == ""
    assert text("<main>One<div class='no-ads'>two</div><div class='ads'>three</div></main>") == "One\n\ntwo"


def test_stray_end_tags_cost_little():
    page = "<div>" * 50_000 + "text" + "</section>" * 50_000
    started = time.perf_counter()
    assert [b.text for b in page_blocks(page)] == ["text"]
    assert time.perf_counter() - started < 5


def test_runs_that_pages_of_a_host_share_are_removed(spark):
    shared = "Read all our stories first with the weekly letter from the editors"
    rows = [(i, f"https://b.example/{i}", f"<div>{shared}</div><div>Story {i} is about town {i * 7}.</div>")
            for i in range(6)]
    rows.append((9, "https://c.example/9", f"<div>{shared}</div>"))
    found = {r.page_id: r.text for r in main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} is about town {i * 7}." for i in range(6)} | {9: shared}


def test_runs_are_counted_over_all_pages_of_a_large_host(spark):
    notice = "Our offices stay closed on the second Monday of every month until spring"
    rows = [(i, f"https://d.example/{i}", f"<div>Story {i} is about town {i * 7}.</div>"
             + f"<div>{notice}</div>" * (i in (3, 700, 1400, 2099))) for i in range(2100)]
    rows += [(3000 + i, f"https://e.example/{i}", f"<div>{notice}</div><div>{i}</div>") for i in range(2)]
    rows += [(4000 + i, f"https://f.example/{i}", f"<div>{notice}</div>") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 7):
        found = {r.page_id: r.text for r in main_texts(pages.repartition(parts)).collect()}
        assert found == ({i: f"Story {i} is about town {i * 7}." for i in range(2100)}
                         | {3000 + i: f"{notice}\n\n{i}" for i in range(2)}  # on two pages only
                         | {4000 + i: notice for i in range(5)})  # copies of one page


def test_pages_with_an_article_are_compared_too(spark, monkeypatch):
    monkeypatch.setattr(page_text, "own_text", lambda host, blocks, runs: str(len(runs)))
    notice = " ".join(f"word{i}" for i in range(10))
    rows = [(i, "http://a.example/", f"<nav>{notice} {i}</nav><article>Text {i}</article>") for i in range(4)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in found.collect()] == ["3"] * 4  # runs of eight words in the shared ten
