"""Token counts kept by content: each text is encoded once per tokenizer.

The cache is a table of ``tokenizer, content, n_tokens``, where both keys are
SHA-256 digests, of the tokenizer's file and of the text.  A new tokenizer
version therefore never meets old counts, and a text that has moved or been
copied is not encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.encoders import encoder, file_digest
from fareline.llm.storage import saved

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id, content, n_bytes, n_tokens`` of every row of ``documents``.

    ``cache`` is the folder of the cache table; it is created when missing and
    gets the counts that it lacked.  Null texts count as empty (they share the
    empty text's digest); rows that repeat an id each give a row.

    Only digests are compared with the cache.  Of the texts it lacks, each task
    passes on one per digest, so a text with any number of copies moves and is
    encoded once.  Two runs at a time may both add a text; readers take one.
    """
    spark = documents.sparkSession
    version = file_digest(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    keys = saved(documents.select("doc_id", content, F.octet_length(text).cast("long").alias("n_bytes")), "text-digests")
    misses = saved(keys.select("content").distinct().join(known(), "content", "left_anti"), "text-misses")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer).count
        for batch in batches:
            counts = pa.array(map(count, batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["content"], counts], ["content", "n_tokens"])

    # The planner filters by a short list of misses before it groups, and after it otherwise.
    distinct = documents.select(content, text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    counted = distinct.join(misses, "content", "left_semi").mapInArrow(encode, "content binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    return keys.join(known(), "content").select("doc_id", "content", "n_bytes", "n_tokens")
