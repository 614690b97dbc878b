"""SimHash fingerprints, and the search for all within a Hamming radius.

Every distinct word votes on each bit, for or against as its hash has the bit
set or not, with the weight log(1 + count); the sign of the sum is the bit of
the fingerprint.  Texts that share most words thus differ in few bits.

The search cuts the bits into blocks and allows each a few errors, which add up
to so little that two fingerprints within the radius keep to them in one block at
least.  There is a table for each block, keyed by its bits, and a query looks up
every key that it reaches with the errors allowed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.encoders import Remembered

BITS = 128
BLOCKS = 6
# Nearly all texts whose word 5-grams have a Jaccard similarity of 0.8 or more lie within it.
RADIUS = 14

_hashes = Remembered(lambda word: xxhash.xxh3_128_digest(word))


def fingerprint(text: str) -> bytes:
    """16 bytes; all zero for a text without words."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    if not counts:
        return bytes(BITS // 8)
    hashes = np.frombuffer(b"".join(map(_hashes.__getitem__, counts)), np.uint8).reshape(-1, BITS // 8)
    weights = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory that very long texts take
        part = weights[at : at + (1 << 16)]
        votes += 2.0 * (part @ np.unpackbits(hashes[at : at + (1 << 16)], axis=1)) - part.sum(dtype=np.float64)
    return np.packbits(votes > 0).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Share of equal bits."""
    return 1 - (int.from_bytes(one) ^ int.from_bytes(other)).bit_count() / BITS


def in_id_order(documents: DataFrame, ranges: int) -> DataFrame:
    """``doc_id, text, range, ahead``: rows dealt by ranges of the id, one range to a task, in order.

    Behind each range come the first documents of the next one (of the first
    after the last) with ``ahead`` set, so a task sees every document's
    successor.  Rows with equal ids follow each other by text; those without
    an id come first.  Only the ranges' bounds pass through the driver.
    """
    from pyspark.ml.feature import Bucketizer

    spark = documents.sparkSession
    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    ids = documents.select(order.cast("double").alias("_order"))
    cuts = ids.approxQuantile("_order", [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    bounds = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(bounds) > 2:
        deal = Bucketizer(splits=bounds, inputCol="_order", outputCol="_range").transform
    else:
        deal = lambda df: df.withColumn("_range", F.lit(0.0))
    rows = deal(documents.select(F.col("doc_id").cast("long"), "text", order.cast("double").alias("_order")))
    rows = rows.withColumn("_range", F.col("_range").cast("int")).withColumn("_id", order)
    firsts = sorted((r["_range"], r["_first"]) for r in rows.groupBy("_range").agg(F.min("_id").alias("_first")).collect())
    before = [(at, first, firsts[k - 1][0]) for k, (at, first) in enumerate(firsts)]
    bounds_table = F.broadcast(spark.createDataFrame(before, "_range int, _first long, _before int"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("ahead"))
    guard = F.struct(F.col("_before").alias("range"), F.lit(True).alias("ahead"))
    places = F.explode(F.when(F.col("_id") == F.col("_first"), F.array(own, guard)).otherwise(F.array(own)))
    placed = rows.join(bounds_table, "_range").select("doc_id", "text", places.alias("_place"))
    return (
        placed.select("doc_id", "text", "_place.range", "_place.ahead")
        .repartitionById(max(ranges, 1), "range")
        .sortWithinPartitions("range", "ahead", "doc_id", "text")
    )


FINGERPRINT_COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edited_fingerprints(documents: DataFrame, ranges: int) -> DataFrame:
    """Fingerprints of each text, of an edited text, and their likeness.

    The edited text has the last half of the code points replaced by the first
    as many of the next document in the order of ids (after the last comes the
    first).  ``near_edited`` and ``near_next`` compare a text's fingerprint with
    that of its edited text and of the next document.  Null texts are empty.
    """
    names = [c.split()[0] for c in FINGERPRINT_COLUMNS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, at, ahead in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "range", "ahead"))):
                text = text or ""
                own = fingerprint(text)
                if last and last[3] == at and not last[4]:
                    before_id, before, before_own = last[:3]
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    edited_own = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append(
                        (before_id, len(before), digest, before_own.hex(), edited_own.hex(), likeness(before_own, edited_own), likeness(before_own, own))
                    )
                last = doc_id, text, own, at, ahead
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return in_id_order(documents, ranges).mapInArrow(compare, FINGERPRINT_COLUMNS)


def _halves(fingerprint_hex: Column) -> Column:
    """Two longs that hold the bits of a fingerprint written in hexadecimal."""
    half = lambda at: F.conv(F.substring(fingerprint_hex, at, 16), 16, -10).cast("long")
    return F.array(half(1), half(17))


def _search_tables(radius: int, blocks: int) -> list[tuple[list[int], int]]:
    """The bits of each block that is searched, and the errors allowed there.

    More errors than allowed in every block would be more than the radius.
    """
    shares = [(radius + 1 + blocks - 1 - k) // blocks for k in range(blocks)]
    return [(list(range(k, BITS, blocks)), share - 1) for k, share in enumerate(shares) if share]


def _longs(bits: Iterable[int]) -> tuple[int, int]:
    """Two signed longs with these bits set."""
    value = reduce(or_, (1 << bit for bit in bits), 0)
    return tuple(int.from_bytes(half, "big", signed=True) for half in (value.to_bytes(16, "big")[:8], value.to_bytes(16, "big")[8:]))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """``fingerprint, found, distance``: for each query fingerprint, all within the radius.

    Both tables have a hexadecimal ``fingerprint``; repeated ones count once, a
    query finds itself where it is in the other table, and nulls find nothing.
    A pair that meets in several tables is reported from the first of them alone.
    """
    tables = _search_tables(radius, blocks)
    masks = [_longs(bits) for bits, _ in tables]

    def words(df: DataFrame, name: str) -> DataFrame:
        found = df.where(F.col("fingerprint").isNotNull()).select("fingerprint").distinct()
        return found.select(_halves(F.col("fingerprint")).alias(name))

    def key(name: str, mask: tuple) -> list[Column]:
        return [F.col(name)[h].bitwiseAND(F.lit(mask[h])) for h in (0, 1)]

    places = [F.struct(F.lit(k).alias("table"), F.array(*key("found", mask)).alias("key")) for k, mask in enumerate(masks)]
    known = words(fingerprints, "found").select("found", F.inline(F.array(*places)))
    flips = [
        (k, *masks[k], *_longs(flipped))
        for k, (bits, errors) in enumerate(tables)
        for n in range(errors + 1)
        for flipped in combinations(bits, n)
    ]
    flips = queries.sparkSession.createDataFrame(flips, "table int, mask0 long, mask1 long, flip0 long, flip1 long")
    reached = [F.col("asked")[h].bitwiseAND(F.col(f"mask{h}")).bitwiseXOR(F.col(f"flip{h}")) for h in (0, 1)]
    # Each query asks for hundreds of keys, so even few queries are dealt over all cores.
    dealt = words(queries, "asked").repartition(queries.sparkSession.sparkContext.defaultParallelism)
    asked = dealt.crossJoin(F.broadcast(flips)).select("asked", "table", F.array(*reached).alias("key"))

    apart = [F.col("asked")[h].bitwiseXOR(F.col("found")[h]) for h in (0, 1)]
    distance = F.bit_count(apart[0]) + F.bit_count(apart[1])
    errors = [sum(F.bit_count(apart[h].bitwiseAND(F.lit(mask[h]))) for h in (0, 1)) for mask in masks]
    first = F.coalesce(*[F.when(errors[k] <= allowed, F.lit(k)) for k, (_, allowed) in enumerate(tables)])
    same_key = (asked["table"] == known["table"]) & (asked["key"] == known["key"])
    pairs = asked.join(known, same_key & (distance <= radius) & (first == asked["table"]))
    written = lambda name: F.concat(*[F.lpad(F.lower(F.hex(F.col(name)[h])), 16, "0") for h in (0, 1)])
    return pairs.select(written("asked").alias("fingerprint"), written("found").alias("found"), distance.cast("int").alias("distance"))
