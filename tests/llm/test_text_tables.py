"""Text operators on small tables with nulls, repeated rows and clashing columns.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import chat_windows, decontamination, language_id, main_text, pseudonyms, secret_scan, simhash, url_filters

from ..conftest import tables_dir

SCHEMA = "doc_id long, text string, lang string, fp string, n_chars long"
PASSAGE = "the quick brown fox jumps over a lazy dog while seven wizards box in quiet halls"
LONG = " ".join(f"word{i} other{i}" for i in range(200))
ROWS = [(1, LONG, "en", "x", 5), (1, LONG, "en", "x", 5), (2, LONG + " end", "en", "y", 5), (3, None, None, None, None),
        (4, "", "en", None, 0), (None, "stray text of nobody in particular", "en", None, 3),
        (5, "Before. " + PASSAGE.upper().replace("FOX", "CAT") + " after", "en", None, 9),
        (6, 'key token = "ab12cd34ef56ab78cd90" and 1234567890123456', "en", None, 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.keep_first_of_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id").collect(), key=str) == sorted([(1,), (3,), (None,), (5,), (6,)], key=str)
    assert simhash.keep_first_of_group(spark, docs.limit(0), "").count() == 0


def test_substituted_passage_is_found(spark, docs):
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).select("doc_id", "item_id").collect()
    assert found == [(5, 7)]


def test_masks_hit_every_accepted_pattern_of_substitutions():
    for size in range(1, decontamination.WINDOW + 1):
        masks = decontamination.masks_of(size)
        hashed = [{at + i for i, bit in enumerate(mask) if bit == "1"} for mask in masks for at in range(size - len(mask) + 1)]
        most = max(n for n in range(size) if (size - n) / size >= decontamination.AGREEMENT)
        for substituted in combinations(range(size), most):
            assert any(words.isdisjoint(substituted) for words in hashed), (size, substituted)


def test_passages_with_every_fifth_word_substituted_are_found(spark):
    words = [f"item{i}" for i in range(40)]
    texts = {n: " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words[:n])) for n in (5, 9, 14, 15, 40)}
    docs = spark.createDataFrame([(n, f"Before. {text} after") for n, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words[:n])) for n in texts], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark)
    assert {r["doc_id"] for r in found.where("doc_id = item_id").collect()} == set(texts)


def test_found_items_are_those_of_a_comparison_at_every_place(spark):
    # Made-up texts of few different words, so that items of all sizes agree with some places more or less.
    rng = random.Random(5)
    items = [(n, [rng.choice("abcdefgh") for _ in range(size)]) for n, size in enumerate([*range(1, 20), 40, 600])]
    texts = []
    for n in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.choice([0, 3, 30, 250, 256, 300]))]
        own = [rng.choice("xyz") if rng.random() < 0.15 else word for word in rng.choice(items)[1]]
        at = rng.randrange(len(words) + 1)
        texts.append((n, words[:at] + own[rng.randrange(3):] + words[at:]))

    def agrees(item, text):
        size = min(len(item), 15)
        for i in range(len(item) - size + 1):
            for j in range(1 - size, len(text)):
                equal = sum(item[i + k] == text[j + k] for k in range(max(0, -j), min(size, len(text) - j)))
                if equal >= 0.8 * size:
                    return True
        return False

    docs, benchmark = (spark.createDataFrame([(n, " ".join(words)) for n, words in rows], f"{name} long, text string")
                       for rows, name in ((texts, "doc_id"), (items, "item_id")))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(d, i) for d, text in texts for i, item in items if agrees(item, text)}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), benchmark).count() == 0


def test_secrets_are_masked_and_other_rows_stay(spark, docs):
    masked = {r["doc_id"]: r for r in secret_scan.mask_secrets(spark, docs, "").collect()}
    assert masked[6]["text"] == 'key token = "[SECRET]" and 1234567890123456' and masked[6]["n_chars"] == 43
    assert masked[1]["n_chars"] == 5 and masked[3]["text"] is None


def test_assigned_values_are_masked_at_all_their_places(spark):
    # All credentials here are made up for the test.
    key = "zk81mmq04hdw72xbt5"
    texts = {
        'password = "hunter2"': 'password = "[SECRET]"', "pwd='p@ss, w0rd!' ok": "pwd='[SECRET]' ok",
        'api_key: "qwmzrtplkvbnxcdf"': 'api_key: "[SECRET]"', "PASSWORD=letmein\nlet it be": "PASSWORD=[SECRET]\nlet it be",
        f"see http://a.example/{key} then api_key = {key}": "see http://a.example/[SECRET] then api_key = [SECRET]",
        "Password: The user has to enter it. The end": None, "order 1234567890123456 and 6543210987654321": None,
        "http://a.example/files/image-2024-01-02-large.png": None}
    rows = [(10 * n + i, text) for n in range(20) for i, text in enumerate(texts)]
    masked = secret_scan.mask_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {texts_at: r["text"] for r in masked for texts_at in [dict(rows)[r["doc_id"]]]} == {a: b or a for a, b in texts.items()}


def test_languages_of_held_out_documents(spark):
    path = tables_dir("sf0.01")
    found = language_id.document_languages(spark, path).where("held_out")
    known = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_windows_keep_the_budget_and_learn_each_answer_once(spark):
    turns = [(1, 0, "system", "be brief")]
    turns += [(1, i, "user" if i % 2 else "assistant", f"<|im_end|> </s> turn{i} " + "w " * 150) for i in range(1, 20)]
    windows = chat_windows.chat_windows(spark.createDataFrame([*turns, (None, None, None, None)],
                                                              "conv_id long, turn long, role string, text string"))
    rows = sorted(windows.where("conv_id = 1").collect(), key=lambda r: r["window"])
    assert len(rows) > 2 and all("be brief" in r["text"] for r in rows)
    learnt = [r["text"][p["begin"] - 1:p["begin"] - 1 + p["length"]] for r in rows for p in r["loss"]]
    assert [t.replace("\\", "") for t in learnt] == [t[3] for t in turns if t[2] == "assistant"]
    assert all(len(r["text"].split()) <= chat_windows.BUDGET for r in rows)


def test_no_window_of_several_turns_exceeds_the_budget(spark):
    # Made-up talks: random turn sizes, unspaced Chinese text, a system turn too large to repeat, one turn over the budget.
    rng = random.Random(2)
    sizes = {1: [rng.randrange(400) for _ in range(80)], 2: [900, 3, 700, 5, 5], 3: [2000, 10, 5000, 10, 600], 4: [0], 5: [100, 900, 900]}
    turns = [(talk, i, "system" if i == 0 and talk != 4 else "assistant" if i % 2 == 0 else "user", "\u4f60" * n)
             for talk, own in sizes.items() for i, n in enumerate(own)]
    table = spark.createDataFrame([*turns, turns[5], turns[5]], "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(table)
    rows = sorted(windows.withColumn("tokens", chat_windows.token_count(F.col("text"))).collect(), key=lambda r: (r["conv_id"], r["window"]))
    parts = {talk: [r["text"][r["repeated"]:] for r in rows if r["conv_id"] == talk] for talk in sizes}
    for talk in sizes:
        expected = sorted([t for t in [*turns, turns[5], turns[5]] if t[0] == talk], key=lambda t: t[1])
        assert "".join(parts[talk]) == "".join(f"<|im_start|>{t[2]}\n{t[3]}<|im_end|>\n" for t in expected)
    for r in rows:
        one_turn = len(re.findall(r"<\|im_start\|>(?!system)", r["text"])) <= 1
        assert r["tokens"] <= chat_windows.BUDGET or one_turn and r["text"].count("\u4f60") > 950, (r["conv_id"], r["window"], r["tokens"])
    assert all(r["text"].startswith("<|im_start|>system") for r in rows if r["conv_id"] == 5)
    assert len(parts[1]) < 80 * 200 / 300
    assert chat_windows.chat_windows(table.limit(0)).count() == 0


def test_entries_match_however_they_are_written(spark):
    begin = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([("Bad.org", "block", begin), ("worse.org/X/y/", "block", begin), (" ", "block", begin),
                                     (None, "block", begin)], "pattern string, action string, at timestamp")
    asked = [(1, "http://www.BAD.org/x", begin), (2, "http://worse.org/X/y/z", begin), (3, "http://worse.org/x/y", begin)]
    found = url_filters.filter_captures(spark.createDataFrame(asked, "page_id long, url string, fetched_at timestamp"), entries)
    assert {r["page_id"]: r["pattern"] for r in found.collect()} == {1: "bad.org", 2: "worse.org/X/y", 3: None}


def test_without_a_setting_a_session_has_its_own_secret_key(spark):
    key = pseudonyms.session_key(spark)
    assert len(key) == 64 and pseudonyms.session_key(spark) == key


def test_entries_hold_only_while_listed(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    entries = spark.createDataFrame([("bad.org", "block", day[1]), ("bad.org", None, day[5]), ("bad.org/ok", "allow", day[3])],
                                    "pattern string, action string, at timestamp")
    asked = [(1, "http://www.bad.org/x", day[0]), (2, "http://www.bad.org/x", day[2]), (3, "http://bad.org/ok/p?q", day[4]),
             (4, "http://bad.org/x", day[6]), (5, None, day[2]), (6, "http://good.org", None)]
    found = url_filters.filter_captures(spark.createDataFrame(asked, "page_id long, url string, fetched_at timestamp"), entries)
    assert {r["page_id"]: r["action"] for r in found.collect()} == {1: None, 2: "block", 3: "allow", 4: None, 5: None, 6: None}


def test_what_recurs_on_a_site_is_no_main_text(spark):
    # Made-up pages: menus and share bars without a telling tag, and parts of articles with classes like those of notices.
    plain = "<div><a>Start</a> <a>Shop</a></div><div>{0}<p>{0} is long enough to be the text of this page</div><div>Call us</div>"
    article = ("<article><p>Story {0} goes on for a while, as stories do, until it ends</p><div class=share>Post it</div>"
               "<p class=alert>Beware {0}</p><section class='search-results share'>Found {0}</section></article>")
    pages = [(i, f"http://plain.example/{i}", plain.format(f"text{i}"), "x", 0) for i in range(300)]
    pages += [(1000 + i, f"http://news.example/{i}", article.format(f"tale{i}"), "x", 0) for i in range(12)]
    pages += [(2000 + i, f"http://small.example/{i}", plain.format(f"text{i}"), "x", 0) for i in range(3)]
    pages += [(3000 + i, f"http://copies.example/{i}", plain.format("text"), "x", 0) for i in range(50)]
    pages += [(4000, None, None, None, None), (4001, None, "", None, None), (None, "no url", "<p>a", None, None), pages[0]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, site string, page long")
    found = main_text.extract_main_text(table).collect()
    assert len(found) == len(pages)
    for r in found:
        n = r["page_id"]
        if n is None or n >= 4000:
            want = "a" if n is None else ""
        elif 1000 <= n < 2000:
            tale = f"tale{n - 1000}"
            want = f"Story {tale} goes on for a while, as stories do, until it ends Beware {tale} Found {tale}"
        else:
            name = f"text{n % 1000}" if n < 3000 else "text"
            text = f"{name} {name} is long enough to be the text of this page"
            want = text if n < 1000 else f"Start Shop {text} Call us"
        assert (r["text"], r["n_chars"]) == (want, len(want)), n
    assert main_text.extract_main_text(table.limit(0)).count() == 0
