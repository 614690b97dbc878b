"""Linked vectors against a comparison of all pairs.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fareline.llm import vector_neighbours
from fareline.llm.vector_neighbours import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, point long, component string"


def expected(rows: list[tuple], least: float = 0.93) -> list[tuple]:
    def unit(row):
        _, vector, label, *_ = row
        if vector is None or label is None or not all(x is not None and math.isfinite(x) for x in vector) or not any(vector):
            return None
        return np.array(vector, float) / np.linalg.norm(np.array(vector, float))

    units = [unit(r) for r in rows]
    n = len(rows)
    linked = [
        [j for j in range(n) if j != i and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]
         and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least]
        for i in range(n)
    ]
    group = [None] * n
    for i in range(n):
        if group[i] is None:
            stack, seen = [i], {i}
            while stack:
                new = set(linked[stack.pop()]) - seen
                seen |= new
                stack += new
            lowest = min((rows[k][0] for k in seen if rows[k][0] is not None), default=None)
            for k in seen:
                group[k] = (lowest,)
    return sorted(((r[0], len(linked[i]), group[i][0], r[0] is not None and r[0] == group[i][0]) for i, r in enumerate(rows)), key=str)


def clustered(width: int = 24) -> list[tuple]:
    """Single vectors, pairs, a tight group, and loose groups whose members do not all link."""
    rng = np.random.default_rng(6)
    rows = []
    for size, spread in [(1, 0)] * 150 + [(2, 0.02)] * 40 + [(90, 0.02), (60, 0.055), (40, 0.075)]:
        centre = rng.normal(size=width)
        centre /= np.linalg.norm(centre)
        rows += [(centre + spread * rng.normal(size=width), len(rows) % 2 if size == 1 else size % 3) for _ in range(size)]
    order = rng.permutation(len(rows))
    return [(i, rows[k][0].astype(np.float32).tolist(), int(rows[k][1]), i, "x") for i, k in enumerate(order)]


def odd_vectors() -> list[tuple]:
    rows = clustered()
    other = [2.0 * x for x in rows[1][1]]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [0.0] * 24, 1), (903, [math.nan] * 24, 1), (904, [None] + [1.0] * 23, 1), (905, rows[0][1], None)]
    odd += [(906, [1.0, 2.0], 1), (907, [1.0, 2.0], 1), (908, other, rows[1][2]), (None, rows[2][1], rows[2][2]), (None, [1e30] * 24, 5), (909, [1e-30] * 24, 5)]
    return rows + [rows[5]] * 3 + [(*r, None, None) for r in odd]


@pytest.mark.parametrize("block", [512, 16])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_neighbours, "BLOCK", block)
    rows = odd_vectors()
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_tables_without_links(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, None, 1, None, None), (2, None, None, None, None)]
    assert [tuple(r) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    rows = [(7, [1.0, 0.0], 1, None, None)]
    assert [tuple(r) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()] == [(7, 0, 7, True)]
