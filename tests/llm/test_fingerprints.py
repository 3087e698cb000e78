"""Fingerprints against a plain walk, and their groups against all pairs."""

from __future__ import annotations

import random

from offerlake.llm import fingerprints as fp
from tests.llm.samples import SCHEMA, documents, made_up_text


def agree(a, b):
    return sum(a[i:i + 2] == b[i:i + 2] for i in range(0, len(a), 2)) / (len(a) // 2)


def prints(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = df.select("doc_id", fp.fingerprint(df["text"]).alias("fingerprint")).collect()
    return [p for _, p in sorted(rows)]


def plain_fingerprint(text):
    """One text, tick by tick."""
    notes = []
    for i in range(len(text)):
        h = 0
        for c in (text[i:] + "\0" * 4)[:4]:
            h = (h * 0x9E3779B97F4A7C15 + ord(c) + 1) % 2**64
        notes.append((h ^ h >> 32) * 0xC2B2AE3D27D4EB4F % 2**64 >> 48)
    out = bytearray()
    for walk in range(fp.WALKS):
        noted, tick = [], 0
        for n in notes:
            stay = int(fp._STAYS[(walk * 256 + (n >> 8)) * fp._PERIOD + tick % fp._PERIOD])
            noted += [n & 255] * stay
            tick += stay
        for records in fp._RECORDS[walk * fp.SAMPLES:(walk + 1) * fp.SAMPLES]:
            out.append(noted[max(r for r in records if r < tick)] if text else 0)
    return out.hex()


def test_equals_plain_walk(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "\0", "🙂é", "aaaaaaaaaa", " " * 3000, *[made_up_text(rng, rng.randrange(90)) for _ in range(300)],
             made_up_text(rng, 3000)]
    assert prints(spark, texts) == [plain_fingerprint(t or "") for t in texts]


def test_likeness_follows_edits(spark):
    rng = random.Random(4)
    base = [made_up_text(rng, 500) for _ in range(40)]
    word_changed = [t[:900] + "changed" + t[905:] for t in base]
    half = [t[:len(t) // 2] + other[len(t) // 2:] for t, other in zip(base, base[1:] + base[:1])]
    a, b, c = prints(spark, base), prints(spark, word_changed), prints(spark, half)
    mean = lambda x, y: sum(map(agree, x, y)) / len(x)
    assert mean(a, b) > 0.8 and 0.35 < mean(a, c) < 0.65 and mean(a, a[1:] + a[:1]) < 0.15
    df = spark.createDataFrame(list(zip(a, b)), "a string, b string")
    assert [r[0] for r in df.select(fp.likeness("a", "b")).collect()] == [agree(x, y) for x, y in zip(a, b)]


def test_near_copies_find_nine_tenths_of_links(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        text = made_up_text(rng, 400)
        for _ in range(rng.choice([1, 1, 2, 6])):
            at = rng.randrange(len(text))
            rows.append((len(rows), text[:at] + rng.choice(["", "new ", "x"]) + text[at:]))
    marks = prints(spark, [t for _, t in rows])
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(marks)], "doc_id long, fingerprint string, node string")
    group = {r["doc_id"]: r["component_id"] for r in fp.near_copies(df).collect()}
    near = [(i, j) for i in range(len(marks)) for j in range(i) if agree(marks[i], marks[j]) >= 0.8]
    assert len(near) > 100 and len(group) == len(marks)
    assert sum(group[i] == group[j] for i, j in near) >= 0.9 * len(near)
    linked = {i for pair in near for i in pair}
    assert all(group[i] == i for i in group if i not in linked)
    assert all(group[group[i]] == group[i] <= i for i in group)


def groups(nodes, links):
    """The smallest node tied to each, with ``links`` in any order."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_links_members_unlike_the_first_of_their_bands(spark):
    # Fingerprints made up for the test: two near copies, and others that share half of one and have smaller nodes.
    rng = random.Random(6)
    text = rng.randbytes(64)
    copy = bytes(c ^ (i % 6 == 0) for i, c in enumerate(text))
    rows = [(i, bytes(c if (j - 8 * i) % 64 < 32 else rng.randrange(256) for j, c in enumerate(text)).hex()) for i in range(8)]
    rows += [(100, text.hex()), (101, copy.hex())]
    found = fp.link_fingerprints(spark.createDataFrame(rows, "node long, fingerprint string"), 0.8).collect()
    assert {frozenset(r) for r in found} == {frozenset((100, 101))}


def test_links_equal_all_pairs(spark):
    # Chains of made-up fingerprints that drift apart from a few common ones.
    rng = random.Random(7)
    marks = [rng.randbytes(64) for _ in range(3)]
    for _ in range(500):
        mark = bytearray(rng.choice(marks))
        for _ in range(rng.choice([3, 12, 13, 14, 30])):
            mark[rng.randrange(64)] = rng.randrange(256)
        marks.append(bytes(mark))
    rows = [(i, m.hex()) for i, m in enumerate(sorted(set(marks)))]
    near = [(i, j) for i, a in rows for j, b in rows[:i] if agree(a, b) >= 0.8]
    df = spark.createDataFrame(rows, "node long, fingerprint string")
    want = groups(range(len(rows)), near)
    assert 10 < len(set(want.values())) < len(rows) - 10
    for tile in (fp.TILE, 20):
        assert groups(range(len(rows)), [tuple(r) for r in fp.link_fingerprints(df, 0.8, tile).collect()]) == want


def test_odd_rows(spark):
    df = spark.createDataFrame(documents(), SCHEMA)
    marked = df.withColumn("fingerprint", fp.fingerprint(df["text"]))
    out = fp.near_copies(marked).collect()
    assert len(out) == df.count()
    by_text = {}
    for r in out:
        by_text.setdefault(r["text"] or "", set()).add((r["fingerprint"], r["component_id"]))
    assert all(len(found) == 1 for found in by_text.values())
    assert fp.near_copies(marked.limit(0)).count() == 0
