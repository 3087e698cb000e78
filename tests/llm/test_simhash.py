"""SimHash groups against all pairs of fingerprints, and fingerprints bit by bit."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from offerlake.llm.simhash import close_pairs, near_duplicates
from tests.llm.samples import SCHEMA, documents


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_pairs_finds_every_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = np.concatenate([base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6)])
    ones = np.bitwise_count(near)
    for radius in (0, 1, 2, 3, 5):
        for p in np.unique(ones):
            for q in np.unique(ones):
                if abs(int(p) - int(q)) <= radius:
                    a, b = near[ones == p], near[ones == q]
                    got = {(i, j) for x, y in close_pairs(a, b, radius) for i, j in zip(x.tolist(), y.tolist())}
                    want = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
                    assert got == set(zip(*[w.tolist() for w in want]))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = documents(n=50)
    long_text = next(r[1] for r in rows if r[0] == 103)
    for i in range(40):  # near-copies of one text, each changed from the last
        words = long_text.split(" ")
        words[rng.randrange(len(words))] = f"changed{i}"
        long_text = " ".join(words)
        rows.append((500 - i, long_text, "s", None, None))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [fingerprint(r[1]) for r in rows]
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64)) for r in got) == sorted(
        (str(r[0]), p) for r, p in zip(rows, prints))

    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                same_id = rows[i][0] is not None and rows[i][0] == rows[j][0]
                if label[j] > label[i] and (same_id or (prints[i] ^ prints[j]).bit_count() <= 3):
                    label[j], changed = label[i], True
    smallest = {g: min((r[0] for r, x in zip(rows, label) if x == g and r[0] is not None), default=None) for g in set(label)}
    want = sorted((str(r[0]), str(smallest[x])) for r, x in zip(rows, label))
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


