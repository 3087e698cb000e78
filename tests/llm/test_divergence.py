"""Source divergence against plain loops over every pair of sources and every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from offerlake.llm import divergence
from tests.llm.samples import SCHEMA, documents


def expected(rows, min_docs=3, top=200):
    """rows of (lang, source, text)."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


def check(spark, rows, **options):
    df = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    got = divergence.source_divergence(df, **options).select("lang", "source", "part", "item", "value", "rank").collect()
    want = expected(rows, **options)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    return want


@pytest.mark.parametrize("seed,top", [(1, 200), (2, 5)])
def test_equals_plain_loops(spark, seed, top):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcDEFéß漢") for _ in range(rng.randrange(1, 5))) for _ in range(300)]
    rows = [("x", None, None), ("x", "silent", "12 34"), ("lone", "s1", "a a a"), (None, "s1", ""), ("x", "s2", "a_b-c" * 50)]
    for _ in range(200):
        words = rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randrange(60))
        rows.append((rng.choice(["x", "y", "é"]), f"s{rng.randrange(7)}", rng.choice([" ", "1", "\n"]).join(words)))
    assert len(check(spark, rows + rows[-9:], top=top)) > 100


def test_odd_rows(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = divergence.source_divergence(df, lang_col="source", source_col="pos").collect()
    assert {tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in got} == expected(
        [(r[2], r[3], r[1]) for r in rows])
    assert divergence.source_divergence(df.limit(0), lang_col="source", source_col="pos").count() == 0


def test_nodes_are_shared(spark):
    """Sorted rows with a common beginning give one node for it, with the weight of all of them."""
    item = pa.struct([("source", pa.string()), ("p", pa.int64()), ("base", pa.int64())])

    def total(rows):
        batch = pa.RecordBatch.from_arrays(
            [pa.array(["x"] * len(rows)), pa.array([[dict(zip(("source", "p", "base"), i)) for i in r] for r, _ in rows], pa.list_(item)),
             pa.array([n for _, n in rows])], ["lang", "items", "n"])
        out = Counter()
        for b in divergence._tree_corrections(iter([batch])):
            for r in b.to_pylist():
                out[r["source"], r["item"]] += r["value"]
        return out

    a, b, c = ("a", 90, 3), ("b", 50, 2), ("c", 70, 5)
    together = total([([a], 4), ([a, b], 2), ([a, b, c], 3), ([a, c], 1), ([b, c], 6)])
    apart = Counter()
    for row in [([a, b], 2), ([a, b, c], 3), ([a, c], 1), ([b, c], 6)]:
        apart.update(total([row]))  # unlike +, this keeps negative sums
    assert together == apart and len(together) == 6
