"""Every stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import no_documents, odd_documents, odd_rows, prose

STAGES = dict(corpus_pipeline.STAGES)
# Names that the stages' own columns might have.
CLASHING = ["rate", "seed", "rate_source", "line_hashes", "_key", "doc_key", "row", "host", "removed", "fraction", "kept_lines", "ngram", "holder"]


@pytest.fixture(scope="module")
def documents(spark):
    """Distinct documents, copies, near copies, and short ones that the rules reject."""
    rng = random.Random(12)
    rows = [(i, prose(rng, 90)) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(200 + i, rows[i][1].replace(" ", " edited ", 1)) for i in range(5, 10)]
    rows += [(300 + i, prose(rng, 20)) for i in range(6)]
    frame = spark.createDataFrame([(i, text, f"s{i % 3}", len(text)) for i, text in rows], "doc_id long, text string, source string, n_chars int")
    return frame.select("*", *[F.col("doc_id").alias(name) for name in CLASHING])


def test_stages_keep_columns_and_clean_documents(spark, documents):
    judged = STAGES["quality rules"](spark, documents, "")
    assert judged.columns == documents.columns
    assert {r["doc_id"] for r in judged.collect()} == {r["doc_id"] for r in documents.collect() if r["doc_id"] < 300}
    single = STAGES["near duplicates"](spark, judged, "")
    assert single.columns == documents.columns and {r["doc_id"] for r in single.collect()} == set(range(60))
    mixed = STAGES["source mixture"](spark, single, "")
    assert mixed.columns == documents.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert set(copies) <= set(range(60)) and max(copies.values()) <= 2
    assert all(r["seed"] == r["doc_id"] == r["_key"] for r in mixed.collect())
    packed = STAGES["packing"](spark, mixed, "")
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n"), F.sum("n")).first()
    assert used[0] <= 1024 and used[1] == packed.agg(F.sum("length")).first()[0]
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(copies)


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_and_empty_tables(spark, name):
    odd = STAGES[name](spark, odd_documents(spark), "").collect()
    assert {r["doc_id"] for r in odd} <= {r[0] for r in odd_rows()}
    assert STAGES[name](spark, no_documents(spark), "").collect() == []
