"""Language identification on held-out texts, and suffix-tree scores as probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from offerlake.llm import suffix_tree
from offerlake.llm.language import train_language_model
from offerlake.llm.suffix_tree import _tokens, score_texts
from tests.llm.samples import SCHEMA, documents

# Made-up syllables standing for two languages.
SOUNDS = {"x": "ka to mi ru shi no".split(), "y": "strom elb ung acht fen ber".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(text(rng, "xy"[i % 2], rng.randrange(3, 60)), "xy"[i % 2], 1) for i in range(400)]
    train = spark.createDataFrame(rows[:300] + [(None, "x", 1), ("", "y", 1), ("kato", None, 1)], "text string, lang string, found int")
    model = train_language_model(train, sample=100)
    odd = [(None, None, 1), ("", None, 1), ("12 !?", None, 1), (text(rng, "y", 50_000), "y", 1)]
    got = spark.createDataFrame(rows[300:] + odd, train.schema).select("text", "lang", model.predict(F.col("text")).alias("p")).collect()
    assert sum(r["p"]["lang"] == r["lang"] for r in got[:100]) >= 98
    assert [r["p"]["lang"] for r in got[100:]] == ["und", "und", "und", "y"]
    assert all(0 <= r["p"]["score"] <= 1 for r in got)
    empty = train_language_model(train.limit(0))
    assert train.select(empty.predict(F.col("text")).alias("p")).where("p.lang <> 'und'").count() == 0


def test_base_score_and_gain_on_held_out_texts(spark):
    rng = random.Random(3)
    phrase = "we accept all cookies on this site "
    rows = [(i, text(rng, "x", 20) + " " + phrase + text(rng, "x", 20), i % 4 > 0, 0) for i in range(400)]
    rows += [(r[0] if r[0] is None else 1000 + r[0], r[1], True, 0) for r in documents(n=20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean, n int")
    got = score_texts(df, "train", min_count=24).collect()
    counts = Counter(t for r in rows if r[2] for t in _tokens(r[1] or ""))
    total = sum(counts.values())
    by_text = {(r[0], r[1] or ""): _tokens(r[1] or "") for r in rows}
    assert len(got) == len(by_text)
    want = sorted((str(k[0]), len(t), sum(w in counts for w in t), total,
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 6))
                  for k, t in by_text.items())
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == want
    held_out = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 4 == 0]
    assert all(r["score"] > r["base_score"] + 3 for r in held_out)


class SmallTree:
    """The same model in plain Python: log10 probability of a word after the words before it."""

    def __init__(self, texts, min_count, min_divergence, max_context=2):
        self.runs = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, max_context + 2) for i in range(len(t) - n + 1))
        self.size = sum(map(len, texts)) + len({w for t in texts for w in t}) + 1
        self.contexts = {}
        followers = {}
        for run, n in self.runs.items():
            if n >= min_count and len(run) > 1:
                followers.setdefault(run[:-1], {})[run[-1]] = (n - 0.5) / self.runs[run[:-1]]
        for context in sorted(followers, key=len):
            own = followers[context]
            general = {w: self.logp(context[1:], w) for w in own}
            left = 1 - sum(own.values())
            backoff = math.log10(left / (1 - sum(10**g for g in general.values())))
            if sum(p * (math.log10(p) - general[w]) for w, p in own.items()) + left * backoff >= min_divergence:
                self.contexts[context] = own, backoff

    def logp(self, context, word):
        if not context:
            return math.log10((self.runs[(word,)] + 1) / self.size)
        own, backoff = self.contexts.get(context, ({}, 0))
        return math.log10(own[word]) if word in own else backoff + self.logp(context[1:], word)

    def score(self, tokens):
        return sum(self.logp(tuple(tokens[max(i - 2, 0):i]), w) for i, w in enumerate(tokens))


def test_scores_are_probabilities_of_the_tree(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_PART", 3000)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("a b c d e".split(), [9, 5, 3, 2, 1], k=rng.randrange(30))).replace("a c", "a b"), i % 5 > 0)
            for i in range(600)]
    rows += [(1000, "a b new a b c", False), (1001, "", False)]
    tree = SmallTree([_tokens(r[1]) for r in rows if r[2]], 20, 0.01)
    assert {len(c) for c in tree.contexts} == {1, 2}
    for context in [(), *tree.contexts]:
        assert abs(sum(10**tree.logp(context, w) for w in (b"", b"a", b"b", b"c", b"d", b"e", b"unseen")) - 1) < 1e-9
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train", min_count=20).collect()
    scores = {r["doc_id"]: r["score"] for r in got}
    assert len(got) == len(rows)
    assert all(abs(scores[i] - tree.score(_tokens(text))) < 1e-4 for i, text, _ in rows)


def test_rare_phrases_are_learned_from_large_corpora_too(spark):
    phrase = "quiet violet harbour"
    few = [(i, phrase, True) for i in range(6)] + [(10, phrase, False)]
    filler = spark.range(100, 180).select("id", F.repeat(F.lit("ka to "), 50_000).alias("text"), F.lit(True).alias("train"))
    got = score_texts(spark.createDataFrame(few, "doc_id long, text string, train boolean").union(filler), "train")
    row = got.where("doc_id = 10").first()
    assert row["train_tokens"] > 8_000_000
    assert row["score"] > row["base_score"] + 15


def test_scores_without_training_rows(spark):
    df = spark.createDataFrame(documents(n=5), SCHEMA).withColumn("train", F.lit(False))
    got = score_texts(df, "train", min_count=24).collect()
    assert {r["n_known"] for r in got} == {0} and {r["train_tokens"] for r in got} == {0}
    assert score_texts(df.limit(0), "train").count() == 0
