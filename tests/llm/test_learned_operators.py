"""Deduplication, extraction, scoring and personal data against brute force or held-out accuracy, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import html_text, kernel_quality, maxent, privacy, substring_dedup
from tests.llm.test_native_operators import WORDS, odd_docs, prose


def edited(text: str, step: int) -> str:
    words = text.split()
    words[::step] = ["new"] * len(words[::step])
    return " ".join(words)


def test_suffix_array_orders_suffixes():
    rng = random.Random(3)
    for k in range(200):
        data = bytes(rng.choices(b"ab\xffc" if k % 2 else b"aab", k=rng.randint(1, 300)))
        order = substring_dedup.suffix_array(np.frombuffer(data, dtype=np.uint8))
        cut = [data[i:i + 50] for i in order]
        assert sorted(order) == list(range(len(data))) and cut == sorted(cut)


@pytest.mark.parametrize("size", [300, 1 << 30])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, size):
    for bound in ("GROUP_BYTES", "TASK_BYTES", "RANGE_KEYS"):  # many small groups, or one
        monkeypatch.setattr(substring_dedup, bound, size)
    passage = "é" + prose(80, 30)
    docs = odd_docs(spark, (30, prose(2) + passage + prose(3)), (31, passage + prose(4)), (32, passage[:49]), (33, "z" * 400), (34, "z" * 90))
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode()) for r in docs.collect()]
    first: dict[bytes, int] = {}
    for i, data in sorted(rows):
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    want = Counter()
    for i, data in rows:
        gone = {p for k in range(len(data) - 49) if first[data[k:k + 50]] < i for p in range(k, k + 50)}
        want[i, len(data), hashlib.sha256(bytes(c for p, c in enumerate(data) if p not in gone)).hexdigest()] += 1
    got = substring_dedup.remove_repeats(docs).select("doc_id", "n_bytes", F.sha2("kept", 256)).collect()
    assert Counter((i if i is not None else 1 << 62, n, h) for i, n, h in got) == want


PAGE = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>{0}</h1><p><b>{1}.<br><p>{2} &amp; more.
</p></article><div class="ad">Buy it.</div><footer>&copy; us</footer></body></html>"""


def test_article_text_without_surroundings():
    model = html_text.train([PAGE.format(*(prose(90 + 3 * k + j, 12 * j + 4) for j in range(3))) for k in range(200)])
    text = [prose(5, 6), prose(6, 30), prose(7, 40)]
    assert html_text.main_text(PAGE.format(*text), model) == f"{text[0]}\n\n{text[1]}.\n\n{text[2]} & more."
    renamed = PAGE.replace("<article>", "<div class='post-content'>").replace("</article>", "</div><div id='comments'><p>" + prose(8, 20) + "</p></div>")
    assert html_text.main_text(renamed.format(*text), model) == f"{text[0]}\n\n{text[1]}.\n\n{text[2]} & more."
    assert html_text.main_text(None, model) == html_text.main_text("<p", model) == ""


def test_names_after_many_utility_classes_count():
    model = html_text.train([PAGE.format(*(prose(90 + 3 * k + j, 12 * j + 4) for j in range(3))) for k in range(200)])
    utility = "mt-8 px-4 py-6 bg-gray-50 rounded-lg border border-gray-200 text-sm"
    comments = f"<div class='{utility} comments'><p>{prose(8, 20)}.</p></div>"
    text = [prose(5, 6), prose(6, 30), prose(7, 40)]
    assert "comments" in html_text.leaf_blocks(comments)[0][1]
    page = PAGE.replace("</article>", comments + "</article>").format(*text)
    assert html_text.main_text(page, model) == f"{text[0]}\n\n{text[1]}.\n\n{text[2]} & more."


def test_article_text_of_tables_without_marked_pages():
    model = html_text.train([])
    text = [prose(k, 30) + ", " + prose(k + 5, 12) + "." for k in range(3)]
    inner = "".join(f"<p>{t}</p>" for t in text)
    links = "<tr><td><a href=1>Home</a></td><td><a href=2>Guest book</a></td></tr>"
    old = f"<body><table>{links}</table><table><tr><td>{inner}</td></tr></table><table>{links}<tr><td>© us</td></tr></table></body>"
    named = f"<body><div class=menu><a href=1>Home</a></div><div class=content>{inner}</div><div class=footer>© us</div></body>"
    assert html_text.main_text(old, model) == html_text.main_text(named, model) == "\n\n".join(text)


def test_kernel_scores_separate_held_out_rows(spark):
    junk = lambda k: " ".join(f"{w}!!" for w in prose(k, 40).upper().split())
    rows = [(k, junk(k) if k % 4 == 0 else prose(k), float(k % 4 != 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, y double")
    measured = kernel_quality.document_statistics(docs).join(docs.drop("text"), "doc_id")
    model = kernel_quality.fit(measured.where("doc_id % 3 <> 1"))
    held = kernel_quality.score(kernel_quality.document_statistics(docs.where("doc_id % 3 = 1")), model).collect()
    assert sum(r.predicted == (r.doc_id % 4 != 0) for r in held) >= 0.95 * len(held)
    odd = kernel_quality.score(kernel_quality.document_statistics(odd_docs(spark)), model).collect()
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)


def test_language_model_beats_word_counts_on_new_texts(spark):
    half = len(WORDS) // 2  # two made-up languages that share no word
    def text(k):
        rng = np.random.default_rng(k)
        return " ".join(rng.choice(WORDS[:half] if k % 2 else WORDS[half:], 80))
    train = spark.createDataFrame([(k, text(k)) for k in range(600)], "doc_id long, text string")
    counts, vocabulary, weights = maxent.fit(train)
    new = odd_docs(spark, *((k, text(k)) for k in range(1000, 1100)))
    rows = maxent.score(new, counts, vocabulary, weights).collect()
    assert len(rows) == 108
    fresh = [r for r in rows if r.doc_id and r.doc_id >= 1000]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh) + len(fresh)
    assert {r.n_tokens for r in rows if r.doc_id in (2, 3, 4)} == {1}


def test_learning_step_follows_the_gradient_and_stays_cheap():
    rng = np.random.default_rng(6)
    rows = rng.integers(0, maxent.ROWS, (maxent.STEP, 3))
    rows[::4] = rng.integers(0, 9, (maxent.STEP // 4, 3))
    target, bias = rng.integers(0, maxent.CLASSES, maxent.STEP), np.zeros(maxent.CLASSES, dtype=np.float32)
    start = rng.normal(size=(maxent.ROWS, maxent.CLASSES)).astype(np.float32)

    share = np.exp(start[rows].sum(1))
    slope = np.eye(maxent.CLASSES)[target] - share / share.sum(1, keepdims=True)
    expected = start.astype(float)
    for k in range(3):
        for row in np.unique(rows[:, k]):
            same = rows[:, k] == row
            expected[row] += maxent.RATE * slope[same].sum(0) / np.sqrt(same.sum())
    layer = maxent.Layer(start)
    layer.learn(rows, bias, target)
    assert np.allclose(layer.weights, expected, atol=1e-4)
    assert (layer.seen == np.bincount(rows.ravel(), minlength=maxent.ROWS)).all()

    def seconds(work):
        began = time.process_time()
        for _ in range(10):
            work(rows, bias, target)
        return time.process_time() - began
    learning, scoring = (min(seconds(work) for _ in range(10)) for work in (layer.learn, layer.log_probability))
    assert learning < 6 * scoring


def test_personal_data_and_disclosing_terms(spark):
    # Made-up addresses, numbers and a made-up name.
    mail = "kim.example@mail.example"
    more = [(40 + k, f"{prose(k, 20)} Zorvath {mail} {prose(k + 50, 20)}") for k in range(6)]
    docs = odd_docs(spark, *more, (60, "call +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25"))
    found = {r.doc_id: r for r in privacy.find(docs).collect()}
    assert [privacy.KINDS[s.kind] for s in found[60].base] == ["phone", "card", "ip"]
    texts = dict(more)
    assert [texts[41][s.start:s.end] for s in found[41].spans] == ["Zorvath", mail]
    clean = privacy.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    by_id = {r.doc_id: r for r in clean.collect()}
    assert "[TERM] [EMAIL]" in by_id[42].text and by_id[42].n_chars == len(by_id[42].text)
    assert by_id[2].text is None and by_id[1].text == prose(1)


def test_disclosing_terms_are_marked_away_from_their_entity_too(spark):
    # A made-up name and made-up addresses.
    mail = "kim.example@mail.example"
    beside = [(40 + k, f"{prose(k, 20)} Zorvath {mail} {prose(k + 50, 20)}") for k in range(6)]
    alone = [(50 + k, f"é {prose(k + 20, 20)} (ZORVATH), {prose(k + 70, 20)}") for k in range(4)]
    docs = odd_docs(spark, *beside, *alone, (60, "Zorvath<other@mail.example>"))
    texts = dict(beside + alone)
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in privacy.find(docs).collect() if r.doc_id in texts}
    assert found == {i: ["Zorvath", mail] for i, _ in beside} | {i: ["ZORVATH"] for i, _ in alone}
    clean = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert clean[60] == "[TERM]<[EMAIL]>" and not any("zorvath" in (t or "").lower() for t in clean.values())


def test_context_words_are_never_cut(spark):
    long = "w" * 900
    text = f"one two {long} three {long} four five six a@b.example, seven {long} eight"
    terms = privacy.nearby_terms(text, privacy.personal_spans(text))
    assert [text[t["start"]:t["end"]] for t in terms] == [long, "three", long, "four", "five", "six", "seven", long, "eight"]


def test_empty_tables_and_clashing_columns(spark):
    docs = odd_docs(spark, (20, "Write to a@b.example today.")).withColumnRenamed("row_key", "clean").withColumn("document", F.lit("x"))
    clean = privacy.redact(docs)
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 20").first()[:2] == (20, "Write to [EMAIL] today.")
    none = docs.limit(0)
    assert privacy.redact(none).count() == 0 and substring_dedup.remove_repeats(none).count() == 0
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string"), html_text.train([])).count() == 0
