"""The corpus operators applied to the tables of a folder.

Each job is a function of (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    id_planes,
    license_search,
    line_frequency,
    mixing,
    ngram_join,
    packing,
    simhash,
    token_cache,
    vector_neighbours,
    warc,
)
from fareline.llm.encoders import tokenizer_path
from fareline.llm.storage import read_table, saved
from fareline.session import work_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
# Texts of more tokens do not fit the model's context.
CONTEXT_TOKENS = 4096


def document_id_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to plane-shuffled files and read them back."""
    files = id_planes.write_id_planes(
        read_table(spark, folder, "documents"), tokenizer_path(BYTE_BPE), work_path(spark, "id-planes"), end_id=2
    )
    return id_planes.read_id_planes(files).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of all documents, and whether the rules keep them."""
    judged = line_frequency.judge_documents(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, by way of a new count cache."""
    counts = token_cache.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(PIECE_BPE), work_path(spark, "token-counts")
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and of edited texts.

    For every hundredth id, ``n_within_radius`` counts the distinct fingerprints
    of the whole table within the Hamming radius, the document's own included.
    """
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = saved(simhash.edited_fingerprints(read_table(spark, folder, "documents"), ranges), "fingerprints")
    queries = prints.where(F.col("doc_id") % 100 == 0)
    near = simhash.within_radius(queries, prints).groupBy("fingerprint").agg(F.count("*").alias("n_within_radius"))
    counted = queries.select("fingerprint", "doc_id").distinct().join(saved(near, "near-counts"), "fingerprint").drop("fingerprint")
    counted = counted.groupBy("doc_id").agg(F.max("n_within_radius").alias("n_within_radius"))
    return prints.join(counted, "doc_id", "left")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 1024."""
    pieces = packing.document_pieces(read_table(spark, folder, "documents"), tokenizer_path(BYTE_BPE), end_id=0)
    return packing.pack_pieces(pieces)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return license_search.scan_licenses(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    files = warc.write_archives(read_table(spark, folder, "pages"), work_path(spark, "archives"))
    return warc.read_archives(files).drop("html", "url")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.mix_sources(documents).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return ngram_join.linked_documents(read_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_neighbours.linked_vectors(read_table(spark, folder, "embeddings"))
