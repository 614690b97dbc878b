"""The Merkle manifest against trees built by hand."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fareline.llm import merkle
from tests.llm.corpora import prose

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings before and after it on every level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            first = i - i % 3
            for k in leaves:
                paths[k].append((nodes[first:i], nodes[i + 1 : first + 3]))
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple], changed) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *grown([leaf(r) for r in own])))
    root, above = grown([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), rest in zip(trees, above):
        for row, path in zip(own, paths):
            node = leaf(changed(row))
            for before, after in path + rest:
                node = sha("".join([*before, node, *after]))
            proof = sha("".join("".join(before + after) for before, after in path + rest))
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def without_lines(row: tuple) -> tuple:
    if row[0] is None or row[4] is None or zlib.crc32(str(row[0]).encode()) % 2:
        return row
    return (*row[:4], row[4].replace("\n", ""), *row[5:])


def test_every_row_leads_to_the_root_unless_changed(spark):
    import random

    rng = random.Random(3)
    sizes = {None: 1, "": 3, "é": 4, "web": 760, "z": 29}
    rows = [
        (i, source, rng.choice(["de", None]), None if i % 5 == 0 else i, None if i % 11 == 0 else prose(rng, i % 23), "x", i)
        for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))
    ]
    rows += [rows[7], rows[7], (None, "z", None, None, "a\nb", None, None), (12, "web", "de", 1, "same id", "x", 0)]
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle.verified_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": text})
    found = sorted((tuple(r) for r in found.collect()), key=str)
    assert found == expected(rows, without_lines)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("height", [1, 2, 3, 5, 7])
def test_addresses_fill_the_subtree_once_and_keep_parts_together(height):
    addresses = [merkle.address(height, d, i) for d in range(height) for i in range(3**d)]
    assert sorted(addresses) == list(range((3**height - 1) // 2))
    assert merkle.address(height, 0, 0) == 0


def test_a_single_row_is_its_own_root(spark):
    rows = [(4, None, None, None, None, None, None)]
    (row,) = merkle.verified_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row["leaf"] == row["root"] == row["subroot"] == leaf(rows[0]) and row["proof_sha256"] == sha("") and row["verified"]


def test_an_empty_table_gives_no_rows(spark):
    assert merkle.verified_rows(spark.createDataFrame([], SCHEMA)).collect() == []
