"""Hard negatives against a plain search through all rows.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import hard_negatives
from fareline.llm.hard_negatives import Tree, _bounded_scores, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor_id int"


def expected(rows: list[tuple], is_anchor, low: int = 80) -> list[tuple]:
    whole = []
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor_id, own, anchor in [r for r in whole if is_anchor(r[0])]:
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, label) for i, label, v in whole if i != anchor_id)
        for score, positive, _ in [r for r in scored if r[2] == own][:5]:
            fits = [r for r in scored if r[2] != own and low * -score <= -100 * r[0] <= -100 * score]
            out += [(anchor_id, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits[:5], 1)]
    return sorted(out)


def vectors(n: int, width: int = 6) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(7, width))
    found = centres[rng.integers(0, 7, n)] + 0.2 * rng.normal(size=(n, width))
    return [(i, v, int(rng.integers(0, 3)), "x", i) for i, v in enumerate(found.astype(np.float32).tolist())]


def odd_vectors() -> list[tuple]:
    """Ties, copies, one label with a single row, and rows that take no part."""
    rows = vectors(400)
    copies = [(1000 + i, rows[i % 3][1], i % 2, None, None) for i in range(40)]
    broken = [(2000, None, 1), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2002, [math.nan] * 6, 1), (2003, [math.inf] * 6, 0), (None, rows[0][1], 1), (2004, rows[0][1], None)]
    more = [(3000, rows[5][1], 9), (3010, [1.0, 2.0], 1), (3020, [], 0), (3030, [0.0] * 6, 1)]
    return rows + copies + [(*r, "x", 1) for r in broken + more]


@pytest.mark.parametrize("tree_anchors, block_trees, rows_at_once", [(1024, 16, 4096), (7, 2, 50)])
def test_equals_a_search_through_all_rows(spark, monkeypatch, tree_anchors, block_trees, rows_at_once):
    for name, value in zip(("TREE_ANCHORS", "BLOCK_TREES", "ROWS"), (tree_anchors, block_trees, rows_at_once)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = odd_vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    want = expected(rows, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 200


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(spark.createDataFrame(vectors(9), SCHEMA), F.lit(False)).collect() == []


def test_bounds_lose_no_row_and_skip_most():
    rng = np.random.default_rng(1)
    anchors = np.floor(256 * (np.ones(16) + 0.01 * rng.normal(size=(50, 16))))
    rows = np.floor(256 * rng.normal(size=(3000, 16)))
    order, parents, edges = spanning_tree(anchors)
    assert sorted(order) == list(range(50)) and (parents < np.arange(50)).all()
    tree = Tree(order, order, anchors[order], parents, edges, [])
    wanted = np.sort(rows @ anchors[0])[-20]
    for place, found, scores in _bounded_scores(tree, rows, lambda _: (wanted, np.inf, np.ones(len(rows), bool))):
        exact = rows @ tree.vectors[place]
        assert sorted(found) == list(np.flatnonzero(exact >= wanted)) and (scores == exact[found]).all()
