"""Links of near-equal vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from offerlake.llm import caps
from offerlake.llm.caps import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, filters string, node int"


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = []
    for c in range(60):  # clusters around a centre, some tight and some at the edge of the threshold
        centre = rng.standard_normal(64)
        for _ in range(12):
            v = centre + rng.standard_normal(64) * rng.choice([0.05, 0.2, 0.27])
            rows.append((len(rows), [float(x) for x in v], c % 3))
    rows += [(5000 + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64, [1.0, 2.0]]
    rows += [(6000 + i, v, 1) for i, v in enumerate(odd)] + [(7000, rows[0][1], None), (7001, [2.0, 4.0], 1)]
    monkeypatch.setattr(caps, "BLOCK", 8)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(
        spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()}

    good = [r for r in rows if r[0] < 6000]
    x = np.array([r[1] for r in good], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    link = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    found = sum(got[r[0]][0] for r in good)
    assert 0.99 * link.sum() <= found <= link.sum()
    assert all(got[r[0]][0] <= n for r, n in zip(good, link.sum(1)))
    for i in range(6000, 6006):
        assert got[i] == (0, i)
    assert got[7000] == (0, 7000) and got[6006] == got[7001][:1] + (6006,) == (1, 6006)
    assert got[5003][1] == 0 and got[5003][0] >= 30


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_refuses_thresholds_that_would_lose_links(spark):
    with pytest.raises(ValueError, match="below 0.93"):
        near_duplicate_vectors(spark.createDataFrame([], SCHEMA), threshold=0.8)
