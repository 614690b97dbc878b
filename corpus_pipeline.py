"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and works on all that the stage before
it kept; ``run`` writes each result as Parquet and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.encoders import tokenizer_path
from fareline.llm.jobs import BYTE_BPE
from fareline.llm.line_frequency import judge_documents
from fareline.llm.mixing import mix_sources, repeated
from fareline.llm.ngram_join import linked_documents
from fareline.llm.packing import document_pieces, pack_pieces
from fareline.llm.storage import read_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the frequent lines of their source."""
    kept = judge_documents(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Rows without an id cannot stand for a group; they stay, one for each text.
    """
    first = linked_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(saved(first, "group-representatives"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    unnamed = docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"])
    return named.select(*docs.columns).union(unnamed)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it."""
    return repeated(mix_sources(docs)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the tokenized documents lies in the packed sequences."""
    return pack_pieces(document_pieces(docs, tokenizer_path(BYTE_BPE), end_id=0))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
