"""Quality rules: base signals of a text, and lines that a host repeats everywhere.

Menus, notices and footers stand in many documents of a host.  A line that
more than a set share of its documents hold is removed, and a document that
has too little left without such lines is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.ngram_join import linked_documents
from fareline.llm.storage import saved

# Share of a host's distinct texts that may hold a line, and how many always may.
MAX_SHARE = 1 / 20
MAX_DOCUMENTS = 5
# Lines that a filter lists at most, 8 bytes each.
LISTED_LINES = 10_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


def line_hash(host: Column, line: Column) -> Column:
    """Hash of a line within its host, whatever its case, digits and outer blanks."""
    plain = F.regexp_replace(F.lower(F.trim(line)), r"\d+", "0")
    return F.xxhash64(host, plain)


def line_hashes(host: str) -> Column:
    """Hashes of the lines of a text that are not blank, each once."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", line_hash(F.col(host), line)))
    return F.array_compact(F.array_distinct(lines))


def holds_any(host: str, lines: DataFrame) -> Column:
    """Whether a text may hold one of the ``lines``.

    Few lines are listed in the filter, so that texts without them never move.
    With more than ``LISTED_LINES`` every text may hold one: the join that
    follows finds out.
    """
    listed = [r["line"] for r in lines.select("line").distinct().limit(LISTED_LINES + 1).collect()]
    if len(listed) > LISTED_LINES:
        return F.lit(True)
    return F.coalesce(F.arrays_overlap(line_hashes(host), F.lit(np.array(listed, np.int64))), F.lit(False)) if listed else F.lit(False)


def frequent_lines(documents: DataFrame, host: str, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """``doc_key, line``: the lines of each document found in more than
    ``max_share`` of the distinct texts of its host, and in more than
    ``max_documents``.

    Copies and near copies of a text count once, so a text does not lose its
    own lines because it was copied with small edits.  The document with the
    smallest key keeps its copy of a line, so no content vanishes from the
    corpus altogether.
    """
    lines = documents.select(
        _doc_key().alias("doc_key"),
        F.xxhash64(host).alias("host"),
        F.xxhash64("text").alias("content"),
        F.explode(line_hashes(host)).alias("line"),
    )
    lines = saved(lines, "line-hashes")
    hosts = lines.select("host", "content").distinct().groupBy("host").agg((F.count("*") * max_share).alias("limit"))
    texts = lines.groupBy("host", "line", "content").agg(F.min("doc_key").alias("copy_key"))
    held = texts.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("copy_key").alias("first_key"))
    common = held.where(F.col("n") > max_documents).join(hosts, "host").where("n > limit")
    common = saved(common.select("line", "first_key", "limit"), "common-lines")
    # Only for these lines it matters which of the texts are near copies.
    holders = saved(texts.join(common, "line").select("line", "content", "copy_key"), "line-holders")
    groups = _near_copies(documents.where(holds_any(host, common)), holders.select("content", "copy_key").distinct())
    counted = holders.join(groups, "content").groupBy("line").agg(F.count_distinct("component_id").alias("n"))
    frequent = common.join(counted.where(F.col("n") > max_documents), "line").where("n > limit")
    frequent = saved(frequent.select("line", "first_key"), "frequent-lines")
    return lines.join(frequent, "line").where(F.col("doc_key") != F.col("first_key")).select("doc_key", "line")


def _near_copies(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``content, component_id``: the group of near copies of each of the ``texts``, read from its document ``copy_key``."""
    keyed = documents.select(_doc_key().alias("copy_key"), F.xxhash64("text").alias("content"), "text")
    found = keyed.join(texts, ["copy_key", "content"], "left_semi").select(F.col("content").alias("doc_id"), "text")
    groups = linked_documents(saved(found, "holder-texts"))
    return groups.select(F.col("doc_id").alias("content"), "component_id").distinct()


def _doc_key() -> Column:
    return F.coalesce(F.col("doc_id"), F.xxhash64("text"))


def without_frequent_lines(
    documents: DataFrame, host: str, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE
) -> DataFrame:
    """``documents`` with ``clean_text``: the text without its host's frequent lines.

    Needs ``doc_id, text`` and the ``host`` column; a null host is a host of its
    own, and a null text stays null.  Only documents with such lines are rewritten.
    """
    kept = [c for c in documents.columns if c != "clean_text"]
    removed = saved(frequent_lines(documents, host, max_documents, max_share), "removed-lines")
    holds = holds_any(host, removed)
    by_document = removed.groupBy("doc_key").agg(F.collect_set("line").alias("removed"))
    # The columns travel as one, so none can clash with those of the join.
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    joined = documents.where(holds).select(row, _doc_key().alias("doc_key"), F.col(host).alias("host")).join(by_document, "doc_key", "left")
    lines = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("removed", line_hash(F.col("host"), line)))
    clean = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    untouched = documents.where(~holds).select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("clean_text"))
    return joined.select("row", clean.alias("clean_text")).select("row.*", "clean_text").union(untouched)


def repeated_window_words(words: list[bytes]) -> int:
    """Words in windows of three that stand twice or more in the list."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = dict(zip(dict.fromkeys(words), count()))
    at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # Pairs are numbered anew, so that a window's number never overflows.
    _, pairs = np.unique(at[:-1] * len(numbers) + at[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * len(numbers) + at[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def signals(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text.

    Words are runs of anything but ASCII white space.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


VERDICT_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, words_left long"
)


def judge_documents(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_words: int = MIN_WORDS,
    max_share: float = MAX_SHARE,
) -> DataFrame:
    """``documents`` with their signals, ``base_failed``, ``kept``, ``words_left`` and ``clean_text``.

    A document fails the base rules with fewer than ``min_words`` words or more
    than half of them in repeated windows of three.  Of the others, those with
    fewer than ``min_words`` words, and less than half of their words, outside
    frequent lines are depleted and not kept.  Null texts have no words.  Columns named like the results are replaced.
    """
    names = [c.split()[0] for c in VERDICT_COLUMNS.split(", ")]
    cleaned = without_frequent_lines(documents, host, max_documents, max_share)
    kept = [c for c in cleaned.columns if c not in names]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, clean in zip(batch["text"].to_pylist(), batch["clean_text"].to_pylist()):
                found = signals(text or "")
                n_words, n_repeat = found[0], found[4]
                failed = n_words < min_words or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
                left = n_words if clean == text else len(clean.encode("utf-8", "surrogatepass").split())
                enough = left >= min_words or 2 * left >= n_words
                rows.append((*found, failed, not failed and enough, left))
            columns = [pa.array(c) for c in zip(*rows)] or [[]] * len(names)
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cleaned.select(*kept).schema)
    return cleaned.select(*kept).mapInArrow(judge, f"{fields}, {VERDICT_COLUMNS}")
