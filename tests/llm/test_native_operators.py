"""Quality rules, licence notices, benchmark overlaps and packing on small made-up texts."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np

from kerbside.llm import licenses, packing, quality_rules, test_overlap

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_key string"
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(seed: int, n: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


def odd_docs(spark, *more):
    """Nulls, blanks, repeated rows and a long text; the column row_key clashes with an internal name."""
    long = prose(9, 6000)
    rows = [(1, prose(1)), (2, None), (3, ""), (4, " \n\t "), (5, prose(5)), (5, prose(5)), (None, prose(6)), (7, long), *more]
    return spark.createDataFrame([(i, t, None if i == 5 else "en", "s", len(t or ""), "x") for i, t in rows], DOCS)


def test_rule_statistics_match_plain_counting(spark):
    texts = ["a b c d e f a b c d e", "x #1 $2\n\nx #1 $2\n  \nx #1 $2 !", "a a a a a a a a", None, " ", "é ü\x0bß " + prose(3)]
    got = quality_rules.measure(odd_docs(spark, *enumerate(texts, 20))).select(
        "document.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    for text, *found in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert found == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(covered)]


def test_rules_keep_prose_and_drop_junk(spark):
    junk = " ".join(f"{w}### {w}$$$" for w in WORDS[:40])
    docs = odd_docs(spark, *((i, prose(i)) for i in range(100, 400)), (500, junk))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(range(100, 400)) <= set(ids) and not {500, 2, 3, 4} & set(ids) and ids.count(5) == 2
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_licence_notices(spark):
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    docs = odd_docs(spark, (20, prose(2) + ".\nreleased under THE mit license"), (21, prose(3) + ". Licensed under CC BY-NC 4.0. Bye."),
                    (22, "The license of this work is unclear to us."))
    found = {(r.doc_id, r.license) for r in licenses.notices(docs, templates).collect()}
    assert found == {(20, "MIT"), (21, "CC-BY-NC-4.0")}
    assert licenses.notices(docs.limit(0), templates).count() == 0


def plain_notices(text, templates):
    """Licences whose template resembles some stretch of the text, every stretch compared."""
    def pairs(t):
        words = re.sub(r"[\W_]+", " ", (t or "").lower()).split()
        return list(zip(words, words[1:]))
    own, found = pairs(text), set()
    for name, template in templates:
        wanted = pairs(template)
        for i in range(len(own)):
            hits = [k for k in range(i, min(i + len(wanted), len(own))) if own[k] in wanted]
            if own[i] in wanted and 2 * len({own[k] for k in hits}) / (len(set(wanted)) + hits[-1] - i + 1) >= 0.75:
                found.add(name)
    return found


def test_licence_texts_wrapped_lines_and_long_texts(spark):
    mit = dict(licenses.TEXTS)["MIT"]
    wrapped = "/*\n * " + "\n * ".join(re.findall(r"(?:\S+\s+){1,6}", dict(licenses.TEXTS)["Apache-2.0"])) + "\n */"
    texts = [prose(2) + "\n" + mit + "\n" + prose(3), wrapped, "// SPDX-License-Identifier: GPL-3.0\n" + prose(4),
             "This work is licensed under the\nGNU General Public License, version 3.",
             "Copyright 2024 Example Ltd, released under the MIT License, see the file LICENSE for details.",
             mit.replace("Software", "Program") + " " * 9 + "Licensed under CC BY 4.0.", "of the software " * 3000, prose(5, 30000) + " " + mit,
             "the license of the software is subject to the terms of the license"]
    docs = odd_docs(spark, *enumerate(texts, 20))
    got = licenses.notices(docs, spark.createDataFrame(licenses.TEMPLATES, "license string, text string")).collect()
    found = {i: {r.license for r in got if r.doc_id == i} for i in range(20, 20 + len(texts))}
    assert found == {20: {"MIT"}, 21: {"Apache-2.0"}, 22: {"GPL-3.0"}, 23: {"GPL-3.0"}, 24: {"MIT"}, 25: {"MIT", "CC-BY-4.0"},
                     26: set(), 27: {"MIT"}, 28: set()}
    for i, text in enumerate(texts, 20):
        every = plain_notices(text, licenses.TEMPLATES) if len(text) < 5000 else found[i]
        assert found[i] <= every and bool(found[i]) == bool(every)


def test_overlaps_survive_substitutions(spark):
    item = prose(50, 40)
    changed = item.upper().split()
    changed[4], changed[17], changed[30] = "NEW", "OTHER", "WORDS"
    items = spark.createDataFrame([(1, item), (2, prose(51, 40)), (3, None), (4, "too short")], "item_id long, text string")
    docs = odd_docs(spark, (20, prose(2) + " " + item + ", " + prose(3)), (21, prose(4, 33) + " " + ", ".join(changed)), (22, prose(8)))
    found = {(r.doc_id, r.item_id, r.matched_words) for r in test_overlap.overlaps(docs, items).collect()}
    assert found == {(20, 1, 40), (21, 1, 37)}
    clean = test_overlap.without_overlaps(docs, items)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter([1, 2, 3, 4, 5, 5, None, 7, 22])


def test_masks_fit_between_any_replaced_words():
    for length in range(test_overlap.SHORT, test_overlap.STRETCH + 1):
        replaced = length - math.ceil(test_overlap.SHARE * length)
        fits = [{i + p for p, used in enumerate(m) if used == "1"} for m in test_overlap.MASKS for i in range(length - len(m) + 1)]
        assert all(any(f.isdisjoint(gone) for f in fits) for gone in itertools.combinations(range(length), replaced))


def test_overlaps_with_every_fourth_word_replaced_and_short_items(spark):
    item, short = prose(52, 40), prose(53, 11)
    items = spark.createDataFrame([(1, item), (2, short), (3, "Seven, or eight?"), (4, "Zorvath")], "item_id long, text string")
    rows = [(100 + 4 * before + k, prose(54, before) + " " + " ".join("new" if i % 4 == k else w for i, w in enumerate(item.split())))
            for before in range(4) for k in range(4)]
    rows += [(200 + before, f"{prose(55, before)} {short} {prose(56)}") for before in range(4)]
    rows += [(300, "one seven or eight, seven or eight"), (301, "seven or nine"), (302, "zorvath")]
    found = {(r.doc_id, r.item_id, r.matched_words) for r in test_overlap.overlaps(odd_docs(spark, *rows), items).collect()}
    assert found == {(i, 1, 30) for i in range(100, 116)} | {(i, 2, 11) for i in range(200, 204)} | {(300, 3, 3), (302, 4, 1)}


def test_bucket_bounds_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(100):
        lengths = np.unique(rng.integers(0, 40, rng.integers(1, 8)))
        rows, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))

        def padding(bounds):
            return sum(int(n) * (min(b for b in bounds if b >= x) - int(x)) for x, n in zip(lengths, rows, strict=True))
        best = min(padding(b) for k in range(1, buckets + 1) for b in itertools.combinations(map(int, lengths), k)
                   if lengths[-1] in b)
        bounds = packing.optimal_bounds(lengths, rows, buckets)
        assert len(bounds) <= buckets and padding(bounds) == best


def test_batches_hold_every_row_once_and_are_full(spark):
    docs = odd_docs(spark, *((i, prose(i, 5 + i % 50)) for i in range(100, 400)))
    rows = packing.batches(packing.token_counts(docs), buckets=4, budget=200).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    sizes = Counter((r.bucket_length, r.batch) for r in rows)
    for (length, batch), n in sizes.items():
        room = max(1, 200 // max(1, length))
        assert n == room or n < room and batch == max(b for x, b in sizes if x == length)
    assert packing.batches(packing.token_counts(docs.limit(0))).count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    import corpus_pipeline
    item = prose(50, 40)
    rows = [(i, prose(i)) for i in range(100, 160)]
    docs = odd_docs(spark, *rows, (200, prose(100)), (201, prose(201) + " " + item), (202, prose(202) + " a@b.example"), (202, prose(202) + " a@b.example"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert set(plan) >= {i for i, _ in rows} | {202} and not {2, 3, 4, 200, 201} & set(plan)
    assert len(plan) == len(set(plan))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
