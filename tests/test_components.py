"""Connected components on long chains, hubs and odd edges."""

from __future__ import annotations

import random

from offerlake.operators.components import component_labels, connected_components


def test_long_chain_in_random_order_is_one_component(spark):
    ids = list(range(3000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    labels = component_labels(edges).collect()
    assert {r["label"] for r in labels} == {0}
    assert sorted(r["node"] for r in labels) == list(range(1, 3000))


def test_hubs_repeats_loops_and_null_ends(spark):
    edges = [(9, i) for i in range(10, 40)] + [(9, 10), (10, 9), (50, 50), (None, 3), (70, 71), (71, 5)]
    nodes = spark.createDataFrame([(i,) for i in [9, 25, 50, 3, 70, 71, 5, 99]], "node long")
    got = {r["node"]: r["label"] for r in connected_components(
        nodes, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {9: 9, 25: 9, 50: 50, 3: 3, 70: 5, 71: 5, 5: 5, 99: 99}


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a string, b string")).count() == 0
