"""Benchmark passages against a direct search for every window."""

from __future__ import annotations

import random
import re

from offerlake.llm.decontamination import find_contamination, find_passages, index_documents
from tests.llm.samples import SCHEMA, documents, made_up_text
from tests.llm.test_lines import LOWER


def tokens(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) if w]


def expected(text, items, window):
    words, hit, found = tokens(text), set(), set()
    for item, item_text in items:
        t = tokens(item_text)
        w = min(window, len(t))
        parts = {tuple(t[i:i + w]) for i in range(len(t) - w + 1)} if t else set()
        for i in range(len(words) - w + 1) if t else ():
            if tuple(words[i:i + w]) in parts:
                hit |= set(range(i, i + w))
                found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_equals_a_direct_search(spark):
    rng = random.Random(4)
    items = [(i, made_up_text(rng, n)) for i, n in enumerate([40, 13, 14, 5, 1, 30, 0, 25])]
    items += [(20, None), (21, "the of a the of a the of a the of a the of a the of"), items[0], (None, "Éclair 42 tide")]
    rows = documents(n=40)
    for k in range(60):
        text = items[k % 8][1]
        rows.append((400 + k, made_up_text(rng, 20) + text[k // 8:] + made_up_text(rng, 20) + text.upper(), "s", None, None))
    rows.append((900, "the of a " * 300, "s", None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for window in (13, 3):
        got = {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]))
               for r in find_contamination(docs, bench, window=window).collect()}
        want = set()
        for r in rows:
            n, hit, found = expected(r[1], items, window)
            want.add((r[0], n, hit, tuple(found)))
        assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame(documents(n=5), SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in find_contamination(docs, bench).collect()} == {0}
    assert find_contamination(docs.limit(0), bench).count() == 0


def test_changed_and_moved_words_are_near(spark):
    rng = random.Random(8)
    item = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13".split()
    changed = [*item[:6], "nowhereelse", *item[7:]]
    texts = {
        "same": item, "changed": changed, "inserted": [*item[:5], "red", *item[5:]],
        "moved": [*item[6:], *item[:6]], "half": [*item[:7], *["red"] * 6], "clean": ["red"] * 13}
    docs = spark.createDataFrame([(k, made_up_text(rng, 30) + " ".join(t) + " " + made_up_text(rng, 30))
                                  for k, t in texts.items()], "doc_id string, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_contamination(docs, bench).collect()}
    assert got == {"same": (["1"], ["1"]), "changed": ([], ["1"]), "inserted": ([], ["1"]), "moved": ([], ["1"]),
                   "half": ([], []), "clean": ([], [])}


def test_one_index_answers_several_benchmarks(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "green moor"), (3, None)], "doc_id long, text string")
    index = index_documents(docs)
    for text, want in (("Green, blue", {1}), ("green", {1, 2}), ("blue green", set())):
        bench = spark.createDataFrame([(7, text)], "item_id long, text string")
        assert {r["id"] for r in find_passages(index, bench).collect() if r["n_hit"]} == want
