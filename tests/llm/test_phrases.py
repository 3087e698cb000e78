"""Phrase mining against plain counting over every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from offerlake.llm import phrases
from tests.llm.samples import SCHEMA, WORDS, documents


def expected(rows, longest, min_count, percent, top):
    """rows of (lang, text)."""
    runs, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                runs.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in runs.items() if a >= min_count and len(k[1]) > 1}
    covered = set()
    for (lang, words), a in candidates.items():
        for m in range(2, len(words)):
            for i in range(len(words) - m + 1):
                if 100 * a >= percent * runs[lang, words[i:i + m]]:
                    covered.add((lang, words[i:i + m]))
    found = {}
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            cuts = [(1_000_000 * a * a // (runs[lang, words[:k]] * runs[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), runs[lang, words[:k]], runs[lang, words[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s)
            for lang, best in found.items() for i, (s, a, p, left, right) in enumerate(sorted(best)[:top])}


def made_up(seed):
    rng = random.Random(seed)
    shared = " ".join(rng.choice(WORDS) for _ in range(200))
    rows = [(None, "red  green\tblue. red green"), ("x", None), ("x", ""), ("x", ". ,\n"), (None, shared), ("x", "one")]
    for _ in range(80):
        cut = rng.randrange(150)
        text = "".join(rng.choice(WORDS) + rng.choice([" ", " ", " \t", ". ", "\n", ",", "\x0b", "\r\n"]) for _ in range(rng.randrange(120)))
        rows.append((rng.choice(["x", "y"]), text + shared[cut:cut + 400]))
    return rows + rows[-5:]


@pytest.mark.parametrize("longest,min_count,percent,top", [(3, 10, 50, 2000), (2, 3, 50, 7), (5, 4, 90, 300)])
def test_phrases_equal_plain_counting(spark, longest, min_count, percent, top):
    rows = made_up(longest)
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = phrases.mine_phrases(df, longest=longest, min_count=min_count, percent=percent, top=top)
    want = expected(rows, longest, min_count, percent, top)
    assert len(want) > 5
    assert {tuple(r) for r in found.collect()} == want


def test_odd_rows(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    want = expected([(r[2], r[1]) for r in rows], 3, 10, 50, 2000)
    assert {tuple(r) for r in phrases.mine_phrases(df, lang_col="source").collect()} == want
    assert phrases.mine_phrases(df.limit(0), lang_col="source").count() == 0


def test_large_counts_stay_exact(spark):
    """Products of these counts need more than 64 bits."""
    rows = [("x", "a b", 30_000_000_001), ("x", "a", 90_000_000_007), ("x", "b", 70_000_000_003)]
    got = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [r["score"] for r in got] == [1_000_000 * 30_000_000_001 ** 2 // (90_000_000_007 * 70_000_000_003)]
