"""Exact Jaccard self-join of texts by their word n-grams, as linked groups.

The n-grams have one global order: by hash, with frequent ones last.  Two sets
as similar as asked for share an n-gram among the first of each, so sets
meet in buckets of such n-grams.  Copies with small edits meet thousands of
others there; comparing all with all is avoided in three ways:

* equal sets are one set with several documents;
* each bucket first compares its members with one of them only, the set with
  the most copies, which is where edited copies usually come from;
* pairs that remain between different groups are tested on short sketches,
  whose distance never exceeds that of the sets, in blocks within a task.

What passes is counted exactly by vertical partitioning: the order is cut into
fragments, every fragment counts the overlap of its own part of the two sets,
and the parts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.storage import saved

WORDS = 5
PERCENT = 80
# An n-gram in more than this share of the documents counts as frequent.  There
# are at most (n-grams per document / share) of them, so tasks can hold the list.
FREQUENT_SHARE = 1 / 1000
FRAGMENTS = 16
# N-grams that a task counts at a time, 8 bytes each.
HELD_NGRAMS = 1_000_000
# Members of one bucket's group that are compared at a time.
BLOCK = 2000

_FACTORS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(16)], np.uint64)
# A number for every byte, 0 for those that part words.
_BLANKS = list(b" \t\n\v\f\r")
_LETTERS = np.array([0 if i in _BLANKS else xxhash.xxh3_64_intdigest(bytes([i, 1])) for i in range(256)], np.uint64)
# Bytes hashed at a time; a cut never parts a word.
SEGMENT = 1 << 18


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number, and of its inverse."""
    inverse = np.uint64(pow(int(_FACTORS[0]), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, x)])) for x in (_FACTORS[0], inverse))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[-1]
    hashes ^= hashes >> np.uint64(29)
    return hashes


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text: sums over their bytes, weighted by place."""
    parts, start = [], 0
    while start < len(text):
        end = start + SEGMENT
        while end < len(text) and text[end] not in _BLANKS:
            end += 1
        letters = _LETTERS[np.frombuffer(text[start:end], np.uint8)]
        powers, inverses = _powers(max(SEGMENT, 1 << len(letters).bit_length()))
        inside = letters != 0
        first = np.flatnonzero(inside[1:] > inside[:-1]) + 1
        if inside[0]:
            first = np.concatenate([[0], first])
        if len(first):
            # Places count from the start of the text until the inverse moves them to the word's.
            parts.append(_mixed(np.add.reduceat(letters * powers[: len(letters)], first) * inverses[first]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted, each once."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A
    text of fewer words is one n-gram, one without words has none.
    """
    at = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    if not len(at):
        return at
    size = min(words, len(at))
    mixed = np.full(len(at) - size + 1, size, np.uint64)
    for i in range(size):
        mixed += at[i : len(at) - size + 1 + i] * _FACTORS[i]
    return _distinct(_mixed(mixed))


def parity_sketch(hashes: np.ndarray) -> bytes:
    """A bit for every slot: whether an odd number of the hashes fall into it.

    Every n-gram that only one of two sets has flips one bit, so sketches never
    differ in more bits than the sets in n-grams.  There are four to eight slots
    for each n-gram, and 64 at least.
    """
    slots = max(64, 1 << int(4 * len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).tobytes()


def most_apart(one, other, percent: int = PERCENT):
    """The most n-grams that only one of two linked sets of these sizes can have."""
    together = one + other
    return together - 2 * -(-percent * together // (100 + percent))


def close_pairs(sizes: np.ndarray, groups: np.ndarray, sketches: list[bytes], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Positions of pairs of different groups that may be linked, by size and sketch."""
    order = np.argsort(sizes, kind="stable")
    lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    for length in np.unique(lengths):
        own = order[lengths[order] == length]
        rows = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), length // 8)
        # Larger sets may have a sketch of twice the slots, which folds to this length.
        above = order[lengths[order] == 2 * length]
        folded = np.frombuffer(b"".join(sketches[i] for i in above), np.uint64).reshape(len(above), 2, length // 8)
        members, table = np.concatenate([own, above]), np.concatenate([rows, folded[:, 0] ^ folded[:, 1]])
        size, group = sizes[members], groups[members]
        ends = np.searchsorted(size, 100 * size[: len(own)] // percent, side="right")
        for k in range(len(own)):
            others = np.flatnonzero(group[k + 1 : ends[k]] != group[k]) + k + 1
            if len(others):
                apart = np.bitwise_count(table[others] ^ table[k]).sum(axis=1)
                for other in others[apart <= most_apart(size[k], size[others], percent)]:
                    yield members[k], members[other]


def frequent_ngrams(documents: DataFrame, words: int = WORDS, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Sorted hashes of the n-grams in more than ``share`` of the documents.

    Tasks count some thousand documents at a time and report what is frequent
    there, so rare n-grams never leave them.  The list only decides the order in
    which n-grams are looked at: results do not depend on it.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def report() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            found, times = hashes[first], np.diff(first, append=len(hashes))
            often = times >= max(3, len(held) * share / 2)
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["ngram", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                held.append(ngrams(text or "", words))
                n += len(held[-1])
                if n > HELD_NGRAMS:
                    yield report()
                    held, n = [], 0
        if held:
            yield report()

    least = share * documents.count()
    counts = documents.select("text").mapInArrow(counted, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > least).select("ngram").toPandas()["ngram"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _listed(hashes: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted list."""
    if not len(listed):
        return np.zeros(len(hashes), bool)
    return listed[np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)] == hashes


def _holder() -> Column:
    """A key by which a row's text is found again: its id, or else a hash of the text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def document_sets(documents: DataFrame, frequent: np.ndarray, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, holder, set_key, n, first, sketch`` of every document.

    ``first`` are the n-grams of which two linked sets share one; it and the
    sketch are null where the task has met the same set before.
    """
    last = documents.sparkSession.sparkContext.broadcast(frequent)
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("holder", pa.int64()),
            ("set_key", pa.int64()),
            ("n", pa.int64()),
            ("first", pa.list_(pa.int64())),
            ("sketch", pa.binary()),
        ]
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            rows = []
            for doc_id, holder, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "holder", "text"))):
                hashes = ngrams(text or "", words)
                key = int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))
                if not len(hashes) or key in met:
                    rows.append((doc_id, holder, key if len(hashes) else None, len(hashes), None, None))
                    continue
                if len(met) > 1_000_000:
                    met.clear()
                met.add(key)
                n_first = len(hashes) + (-percent * len(hashes) // 100) + 1
                common = _listed(hashes, last.value)
                first = np.concatenate([hashes[~common], hashes[common]])[:n_first]
                rows.append((doc_id, holder, key, len(hashes), first.view(np.int64), parity_sketch(hashes)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    thin = documents.select(F.col("doc_id").cast("long"), _holder().alias("holder"), "text")
    return thin.mapInArrow(describe, "doc_id long, holder long, set_key long, n long, first array<long>, sketch binary")


def overlaps(pairs: DataFrame, documents: DataFrame, sets: DataFrame, words: int, fragments: int = FRAGMENTS) -> DataFrame:
    """``a, b, overlap`` of pairs of set keys, counted fragment by fragment."""
    needed = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    holders = saved(sets.join(needed, "set_key").select("set_key", "holder"), "holders")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (np.arange(1, fragments, dtype=np.float64) * (2.0**64 / fragments)).astype(np.uint64)
        done: set[int] = set()
        for batch in batches:
            rows = []
            for key, text in zip(batch["set_key"].to_pylist(), batch["text"].to_pylist()):
                if key in done:
                    continue
                hashes = ngrams(text or "", words)
                if np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64) == key:
                    parts = np.split(hashes.view(np.int64), np.searchsorted(hashes, edges))
                    rows += [(key, k, part) for k, part in enumerate(parts) if len(part)]
                    if len(done) > 1_000_000:
                        done.clear()
                    done.add(key)
            if rows:
                types = [pa.int64(), pa.int32(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["set_key", "fragment", "part"])

    texts = documents.select(_holder().alias("holder"), "text").join(holders, "holder")
    cuts = texts.mapInArrow(cut, "set_key long, fragment int, part array<long>")
    # Rows that share an id, or have none, may hold the same text twice.
    cuts = saved(cuts.dropDuplicates(["set_key", "fragment"]), "fragments")
    one = pairs.join(cuts.select(F.col("set_key").alias("a"), "fragment", F.col("part").alias("one")), "a")
    both = one.join(cuts.select(F.col("set_key").alias("b"), "fragment", F.col("part").alias("other")), ["b", "fragment"])
    partial = both.select("a", "b", F.size(F.array_intersect("one", "other")).cast("long").alias("shared"))
    return partial.groupBy("a", "b").agg(F.sum("shared").alias("overlap"))


def bucket_members(sets: DataFrame) -> DataFrame:
    """``set_key, n, centre, centre_n``: every set with the most copied set of each bucket it is in.

    The most copied sets are found before rows are dealt by n-gram, so a bucket
    that holds much of the corpus does not pass through one task.
    """
    buckets = sets.select("set_key", "copies", "n", F.explode("first").alias("ngram"))
    most_copied = F.min(F.struct((-F.col("copies")).alias("order"), F.col("set_key").alias("centre"), F.col("n").alias("centre_n")))
    centres = buckets.groupBy("ngram").agg(F.count("*").alias("members"), most_copied.alias("top")).where("members > 1")
    met = buckets.join(centres.select("ngram", "top.centre", "top.centre_n"), "ngram").where("set_key <> centre")
    return met.select("set_key", "n", "centre", "centre_n").distinct()


def linked_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT, share: float = FREQUENT_SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents``.

    Two documents link when their sets of word n-grams have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that
    links reach, the document's own included.  Documents without words or text
    link with nothing.  Needs ``doc_id, text``; rows without an id link like
    others, and their group has the smallest id of those that have one.
    """
    found = saved(document_sets(documents, frequent_ngrams(documents, words, share), words, percent), "document-sets")
    sets = saved(
        found.where("n > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.coalesce(F.min("doc_id"), F.min("holder")).alias("holder"),
            F.count("*").alias("copies"),
            F.first("n").alias("n"),
            F.first("first", True).alias("first"),
            F.first("sketch", True).alias("sketch"),
        ),
        "sets",
    )
    met = saved(bucket_members(sets), "bucket-members")
    sketches = sets.select("set_key", "sketch")

    def linked(candidates: DataFrame) -> DataFrame:
        """Of ``a, b, together`` (the sum of both sizes), the pairs that are similar enough."""
        candidates = saved(candidates, "candidates")
        counted = candidates.join(overlaps(candidates.select("a", "b"), documents, sets, words), ["a", "b"])
        return counted.where(100 * F.col("overlap") >= percent * (F.col("together") - F.col("overlap"))).select("a", "b")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other, kept = batch["sketch"].to_pylist(), batch["centre_sketch"].to_pylist(), []
            sizes = np.stack([batch["n"].to_numpy(), batch["centre_n"].to_numpy()], axis=1)
            for k in range(len(one)):
                if any(close_pairs(sizes[k], np.array([0, 1]), [one[k], other[k]], percent)):
                    kept.append(k)
            together = pa.array(sizes.sum(axis=1))
            rows = pa.RecordBatch.from_arrays([batch["set_key"], batch["centre"], together], ["a", "b", "together"])
            yield rows.take(pa.array(kept, pa.int64()))

    alike = 100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n")
    with_sketch = met.where(alike).join(sketches, "set_key")
    with_both = with_sketch.join(sketches.toDF("centre", "centre_sketch"), "centre")
    links = saved(linked(with_both.mapInArrow(near, "a long, b long, together long")), "links")
    groups = saved(connected_components(links), "groups")

    # Members of a bucket that are still apart are compared with each other, by the bucket's centre.
    members = met.select("centre", "set_key").union(met.select("centre", F.col("centre").alias("set_key")).distinct())
    grouped = members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "centre", "set_key", F.coalesce("component", "set_key").alias("component")
    )
    grouped = saved(grouped, "grouped-members")
    apart = grouped.groupBy("centre").agg(
        F.count("*").alias("_members"), F.min("component").alias("_low"), F.max("component").alias("_high")
    )
    rest = _in_blocks(grouped.join(apart.where("_low <> _high").select("centre", "_members"), "centre"))
    rest = rest.join(sets.select("set_key", "n", "sketch"), "set_key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["centre", "_low_block", "_high_block"]):
            keys, sizes = table["set_key"].to_numpy(), table["n"].to_numpy()
            pairs = list(close_pairs(sizes, table["component"].to_numpy(), table["sketch"].to_pylist(), percent))
            if pairs:
                one, other = np.array(pairs).T
                low, high = np.minimum(keys[one], keys[other]), np.maximum(keys[one], keys[other])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (low, high, sizes[one] + sizes[other]))), ["a", "b", "together"])

    block = ["centre", "_low_block", "_high_block"]
    compared = rest.repartition(*block).sortWithinPartitions(*block).mapInArrow(compare, "a long, b long, together long")
    more = linked(compared.distinct())
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = sets.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(lowest, "component").select("set_key", "component_id")
    return found.join(classes, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal each centre's members into blocks, and every pair of blocks to a task of its own."""
    blocks = F.ceil(F.col("_members") / BLOCK).cast("int")
    own: Column = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    partners = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.withColumn("_own", own).withColumn("_partner", partners)
    return dealt.select(
        "centre", "set_key", "component", F.least("_own", "_partner").alias("_low_block"), F.greatest("_own", "_partner").alias("_high_block")
    )


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in the columns ``by``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in by], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
