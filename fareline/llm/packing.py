"""Packing token sequences by a length histogram.

Documents are cut into windows; what is left of each, shorter than a window,
is combined with others.  Which lengths go together is decided once for all
documents: combinations of few lengths that fill a window exactly are
enumerated, non-negative least squares finds how often to repeat each so that
they use up the histogram, and the rounded-off rest is packed greedily.  The
decision needs only the histogram, whatever the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.encoders import encoder
from fareline.llm.storage import saved

WINDOW = 1024
# Pieces of one length are ranked in groups, so that a common length is dealt over
# all tasks; beyond this many pieces for each shuffle partition there are more groups.
GROUP_PIECES = 200_000
STEPS = 400

PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def document_pieces(
    documents: DataFrame, tokenizer: str, end_id: int | None = None, window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` of every text cut into windows.

    Null texts count as empty and consist of the end id alone; without an end
    id they give no piece.  ``with_ids`` adds the ids as little-endian unsigned
    32-bit integers, over which the checksum is taken.
    """
    names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4) + (piece,) * with_ids)
            if rows:
                types = [pa.int64()] * 5 + [pa.binary()] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    thin = documents.select(F.col("doc_id").cast("long"), "text")
    return thin.mapInArrow(cut, PIECE_COLUMNS + ", ids binary" * with_ids)


def combinations(window: int) -> np.ndarray:
    """All one, two and three lengths that add up to the window, padded with 0."""
    first = np.arange(1, window // 3 + 1)
    triples = [
        np.stack([np.full(len(b), a), b, window - a - b], axis=1) for a in first if len(b := np.arange(a, (window - a) // 2 + 1))
    ]
    second = np.arange(1, window // 2 + 1)
    pairs = np.stack([np.zeros_like(second), second, window - second], axis=1)
    return np.concatenate([[[0, 0, window]], pairs, *triples])


def solve_repeats(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used close to the histogram.

    Non-negative least squares by accelerated projected gradient steps.  Every
    combination touches three lengths at most, so a step costs a few gathers
    instead of a product with a matrix of lengths by combinations.
    """
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    used = lambda x: np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), size)

    def pull(residual: np.ndarray) -> np.ndarray:
        residual[0] = 0
        return residual[combos].sum(axis=1)

    probe = np.ones(len(combos))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = pull(used(probe))
        bound = np.linalg.norm(probe)
        probe /= bound
    x = ahead = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(steps):
        after = np.maximum(0, ahead - pull(used(ahead) - target) / (1.01 * bound))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = after + (momentum - 1) / following * (after - x)
        x, momentum = after, following
    return x


def pack_histogram(histogram: np.ndarray, window: int) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) that use up ``histogram[length]`` pieces, none over the window."""
    left = histogram.astype(np.int64).copy()
    plan = []

    def take(lengths: list[int], most: int | None = None) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        repeats = int((left[kinds] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats:
            left[kinds] -= repeats * times
            plan.append((repeats, lengths))

    if left[window]:
        take([window])
    combos = combinations(window)
    repeats = np.floor(solve_repeats(combos, left)).astype(np.int64)
    for k in np.flatnonzero(repeats)[np.argsort(-repeats[repeats > 0], kind="stable")]:
        take([int(n) for n in combos[k] if n][::-1], int(repeats[k]))
    while len(lengths := np.flatnonzero(left)):
        # Longest first; each gap takes the longest piece that fits.
        chosen, room, spare = [], window, left.copy()
        while len(lengths := lengths[(lengths <= room) & (spare[lengths] > 0)]):
            longest = int(lengths[-1])
            chosen.append(longest)
            spare[longest] -= 1
            room -= longest
        take(chosen)
    return plan


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id, offset``: where each lies in the packed sequences.

    Needs ``doc_id, start, length`` with lengths of 1 to ``window``; other
    columns pass through.  Sequences are numbered from 0 and have no gaps
    between their pieces.  An empty table gives an empty one.

    Only the histogram, ``window`` numbers, comes to the driver; the plan that
    goes back is bounded by the number of combinations.  A piece finds its
    place by its rank among the pieces of its length.
    """
    pieces = saved(pieces, "pieces")
    columns = pieces.columns
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    runs, sequence = [], 0
    ranked = np.zeros(window + 1, np.int64)
    for repeats, lengths in pack_histogram(counts, window):
        offset = 0
        for length in lengths:
            runs.append((length, ranked[length], sequence, offset))
            ranked[length] += repeats
            offset += length
        sequence += repeats
    runs.sort()
    places = pieces.sparkSession.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 4).T)

    groups = int(counts.sum() // GROUP_PIECES) + int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_salt", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_salt").orderBy(*[c for c in columns if c != "length"])
    rank = (F.row_number().over(within) - 1 + F.col("_first")).alias("_rank")
    ranks = salted.join(first, ["length", "_salt"]).select(*columns, rank)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, start, sequence_id, offset = places.value
        order = (length << 44) + start
        for batch in batches:
            rank = batch["_rank"].to_numpy()
            at = np.searchsorted(order, (batch["length"].to_numpy().astype(np.int64) << 44) + rank, side="right") - 1
            table = batch.select(columns)
            yield pa.RecordBatch.from_arrays(
                [*table.columns, pa.array(sequence_id[at] + rank - start[at]), pa.array(offset[at])],
                [*columns, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranks.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, n_tokens`` from packed pieces with their ``ids``; a sequence holds one window at most."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return joined.select("sequence_id", ids.alias("ids"), "n_tokens")
