"""Near duplicates among embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours so far.  Lists start
from vectors that fall on the same sides of some planes, and get better by
comparing the neighbours of a vector with each other, until few vectors find a
first link.  A list that is full of near duplicates holds up to four times as
many, so large groups stay connected.  The search runs on small integer codes of
the vectors; links are then tested on the vectors themselves.

A bounded sample is compared with all vectors to measure how many links lie
within the groups found; another round with other planes follows while that is
too few.

Links are counted group by group.  Vectors closer to the middle of their group
than half the linking angle all link with each other, so they are counted
without comparing them.  Only the others meet the whole group, in blocks.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.storage import saved

LEAST = 0.93
# Neighbours in a list, and how many times as many it may hold if all are links.
NEIGHBOURS = 6
ENLARGED = 4
# Codes are this far off a cosine at most, in practice; edges within it are tested exactly.
CODE_ERROR = 0.02
PLANES = 20
# Vectors compared with each other at a time.
BLOCK = 512
# A search is done when a step ties no more than this share of the linked vectors for the first time.
FEW_CHANGES = 0.02
MOST_STEPS = 8
# Vectors compared with all others to measure recall, the share of links wanted, and rounds at most.
AUDITED = 1000
RECALL = 0.99
MOST_ROUNDS = 5

EDGES = "point long, other long, cosine float"


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one width, scaled to length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # First by the largest component, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(column: pa.Array) -> np.ndarray:
    """Unit vectors from their one-byte codes."""
    codes = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    return codes / np.linalg.norm(codes, axis=1, keepdims=True)


def _runs(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[pa.Table]:
    """Tables of consecutive rows with the same ``key``, cut after ``most`` rows."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held, n = [], 0
            while start < end:
                part = batch.slice(start, min(end - start, most - n) if most else end - start)
                held.append(part)
                n, start = n + part.num_rows, start + part.num_rows
                if n == most:
                    yield pa.Table.from_batches(held)
                    held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _closest(rows: pa.Table, worst: np.ndarray | None = None) -> pa.RecordBatch:
    """Each row's nearest others in the table, if they are nearer than its ``worst`` neighbour."""
    points, units = rows["point"].to_numpy(), _codes(rows["code"])
    cosines = units @ units.T
    cosines[points[:, None] == points] = -2
    n = min(NEIGHBOURS, len(points))
    found = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
    near = np.take_along_axis(cosines, found, axis=1)
    keep = near > (-2 if worst is None else worst[:, None])
    one = np.repeat(points, n).reshape(-1, n)
    return pa.RecordBatch.from_arrays(list(map(pa.array, (one[keep], points[found][keep], near[keep]))), ["point", "other", "cosine"])


def _lists(edges: DataFrame, least: float) -> DataFrame:
    """The nearest neighbours of every point; more of them where all are links."""
    nearest = Window.partitionBy("point").orderBy(F.desc("cosine"), "other")
    distinct = edges.groupBy("point", "other").agg(F.max("cosine").alias("cosine"))
    ranked = distinct.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= NEIGHBOURS * ENLARGED)
    return saved(ranked.where((F.col("rank") <= NEIGHBOURS) | (F.col("cosine") >= least - CODE_ERROR)), "neighbour-lists")


def _n_linked(lists: DataFrame, least: float) -> int:
    """Points that have found a link."""
    return lists.where(F.col("cosine") >= least - CODE_ERROR).select("point").distinct().count()


def _on_same_sides(points: DataFrame, planes: np.ndarray) -> DataFrame:
    """Neighbours among points of a label that are next to each other when sorted by their sides of ``planes``."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = _codes(batch["code"]) @ planes.T > 0
                place = pa.array((bits * 2 ** np.arange(len(planes))).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, place], [*batch.schema.names, "sides"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "label", BLOCK):
            yield _closest(rows)

    placed = points.select("label", "point", "code").mapInArrow(sides, "label long, point long, code binary, sides long")
    order = ["label", "sides", "point"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, EDGES)


def _descended(lists: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """Better neighbours: what the neighbours of each point are to each other.

    An enlarged list that is full of links takes no more: its point is tied to its
    group well enough, and links are counted group by group later.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "centre", BLOCK):
            yield _closest(rows, rows["worst"].to_numpy())

    held = lists.groupBy("point").agg(F.min("cosine").alias("worst"), F.count("*").alias("n")).where(F.col("n") < NEIGHBOURS * ENLARGED)
    # A list with room takes anyone, a full one only nearer points, one full of links any further link.
    worst = F.when(F.col("n") < NEIGHBOURS, -2.0).otherwise(F.least("worst", F.lit(least - CODE_ERROR))).cast("float")
    known = points.select("point", "code").join(held.select("point", worst.alias("worst")), "point")
    both = lists.select(F.col("point").alias("centre"), F.col("other").alias("point")).union(lists.select("other", "point"))
    order = ["centre", "point"]
    met = both.distinct().join(known, "point").select("centre", "point", "code", "worst")
    return met.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, EDGES)


def _links(lists: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """``a, b`` of listed neighbours whose cosine is ``least`` or more."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                linked = (_units(batch["one"]) * _units(batch["two"])).sum(axis=1) >= least
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked))

    close = lists.where(F.col("cosine") >= least - CODE_ERROR)
    pairs = close.select(F.least("point", "other").alias("a"), F.greatest("point", "other").alias("b")).distinct()
    one, two = (points.select(F.col("point").alias(key), F.col("embedding").alias(name)) for key, name in (("a", "one"), ("b", "two")))
    return saved(pairs.join(one, "a").join(two, "b").mapInArrow(test, "a long, b long"), "links")


def _recall(sample: pa.Table, grouped: DataFrame, least: float) -> float:
    """The share of the sample's links, found by comparing it with all vectors, that lie within groups."""
    sent = grouped.sparkSession.sparkContext.broadcast((sample["point"].to_numpy(), sample["label"].to_numpy(), _units(sample["embedding"].combine_chunks())))
    groups = dict(grouped.where(F.col("point").isin(sample["point"].to_pylist())).select("point", "component").collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, labels, units = sent.value
        own = np.array([groups[p] for p in points])
        for batch in batches:
            if batch.num_rows:
                other, component = batch["point"].to_numpy(), batch["component"].to_numpy()
                linked = (_units(batch["embedding"]) @ units.T >= least) & (batch["label"].to_numpy()[:, None] == labels)
                linked &= other[:, None] != points
                within = linked & (component[:, None] == own)
                yield pa.RecordBatch.from_arrays([pa.array([int(linked.sum())]), pa.array([int(within.sum())])], ["links", "within"])

    links, within = grouped.mapInArrow(count, "links long, within long").agg(F.sum("links"), F.sum("within")).first()
    return within / links if links else 1.0


def _grouped(points: DataFrame, links: DataFrame) -> DataFrame:
    """``points`` with the ``component`` that links reach."""
    components = connected_components(links).withColumnRenamed("node", "point")
    return saved(points.join(components, "point", "left").withColumn("component", F.coalesce("component", "point")), "grouped-vectors")


def _counted(grouped: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """``point, linked``: how many rows of other points in its group each point links with."""
    degrees = links.select(F.col("a").alias("point")).union(links.select("b")).groupBy("point").count()
    members = grouped.join(degrees, "point").select("component", "point", "embedding", "copies", "count")
    middle = members.groupBy("component").agg(F.max_by("embedding", F.struct("count", "point")).alias("middle"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosines = (_units(batch["embedding"]) * _units(batch["middle"])).sum(axis=1)
                inner = np.arccos(np.clip(cosines, -1, 1)) <= np.arccos(least) / 2 - 1e-6
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(inner)], [*batch.schema.names[:4], "inner"])

    schema = "component long, point long, embedding array<double>, copies long, inner boolean"
    placed = members.drop("count").join(middle, "component").mapInArrow(place, schema)
    placed = saved(placed, "placed-members")
    inner = F.when(F.col("inner"), F.col("copies")).otherwise(0)
    sizes = placed.groupBy("component").agg(
        F.sum(inner).alias("n_inner"), F.ceil(F.sum((~F.col("inner")).cast("int")) / BLOCK).alias("outer_blocks"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    placed = placed.join(sizes, "component")
    among_inner = placed.where("inner").select("point", (F.col("n_inner") - F.col("copies")).alias("linked"))

    # Outer members meet every block of their group, all members meet every block of outer ones.
    def dealt(rows: DataFrame, outer: bool) -> DataFrame:
        own, across = ("outer_blocks", "blocks") if outer else ("blocks", "outer_blocks")
        rows = rows.withColumn("own", F.pmod(F.xxhash64("point"), F.col(own))).withColumn("across", F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1)))
        low, high = ("own", "across") if outer else ("across", "own")
        block = F.xxhash64("component", low, high).alias("block")
        return rows.select(block, "component", F.col(low).alias("low"), F.col(high).alias("high"), F.lit(outer).alias("outer"), "inner", "point", "copies", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "block"):
            rows = rows.combine_chunks()
            points, copies = rows["point"].to_numpy(), rows["copies"].to_numpy()
            outer, inside = (rows[c].to_numpy() for c in ("outer", "inner"))
            units = _units(rows["embedding"].chunk(0))
            linked = units[outer] @ units[~outer].T >= least
            linked &= points[outer][:, None] != points[~outer]
            from_outer = linked @ copies[~outer]
            from_inner = copies[outer] @ linked
            found = np.concatenate([points[outer], points[~outer][inside[~outer]]])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.concatenate([from_outer, from_inner[inside[~outer]]]))], ["point", "linked"])

    mixed = placed.where("outer_blocks > 0")
    blocks = dealt(mixed.where("not inner"), True).union(dealt(mixed, False))
    blocks = blocks.repartition("block").sortWithinPartitions("block")
    among_outer = blocks.mapInArrow(compare, "point long, linked long")
    return among_inner.union(among_outer).groupBy("point").agg(F.sum("linked").alias("linked"))


def linked_vectors(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding, label``).

    Two rows link when their labels are equal and the cosine of their vectors is
    ``least`` or more.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links reach, the row's own included,
    and ``kept`` marks the row with that id.  No pair below ``least`` is linked;
    few above it are missed: the search goes on until at least ``RECALL`` of a
    sample's links are found, and warns if they are not.

    Rows without a label or vector, with a vector of no length, and with a null
    or non-finite component link with nothing; neither do vectors of different
    widths.  Repeated rows link with each other.  Rows without an id link like
    others.  An empty table gives no rows.  Other columns are not read.
    """
    valid = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    # Equal vectors are one point; two hashes make a key without chance collisions.
    key = F.when(valid, F.struct(F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")))
    rows = rows.withColumn("key", key)
    named = saved(rows.select("vec_id", "key"), "vector-keys")
    points = rows.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    points = saved(points.withColumn("point", F.monotonically_increasing_id()), "points")
    widths = [r[0] for r in points.select(F.size("embedding")).distinct().collect()]
    counted = [_linked_points(points.where(F.size("embedding") == width), least) for width in widths]
    result = named.select("vec_id")
    if not counted:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = named.join(reduce(DataFrame.union, counted), "key", "left")
    component = F.coalesce("component_id", "vec_id")
    links = F.coalesce(F.col("linked") + F.col("copies") - 1, F.lit(0)).alias("n_links")
    return found.select("vec_id", links, component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _linked_points(points: DataFrame, least: float) -> DataFrame:
    """``key, copies, linked, component_id`` of points of one width."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch["embedding"])
                codes = np.rint(127 * units / np.abs(units).max(axis=1, keepdims=True)).astype(np.int8)
                yield pa.RecordBatch.from_arrays([batch["label"], batch["point"], pa.array([c.tobytes() for c in codes])], ["label", "point", "code"])

    codes = saved(points.select("label", "point", "embedding").mapInArrow(encode, "label long, point long, code binary"), "codes")
    sample = points.select("point", "label", "embedding").orderBy(F.xxhash64("point"), "point").limit(AUDITED).toArrow()
    units = _units(sample["embedding"].combine_chunks())
    rng = np.random.default_rng(0)
    lists = None
    for _ in range(MOST_ROUNDS):
        # A plane halfway between two vectors parts them wherever the vectors lie.
        one, other = rng.integers(0, len(units), (2, PLANES))
        started = _on_same_sides(codes, (units[one] - units[other]).astype(np.float32))
        lists = _lists(started if lists is None else lists.select("point", "other", "cosine").union(started), least)
        linked = _n_linked(lists, least)
        for _ in range(MOST_STEPS):
            lists = _lists(lists.select("point", "other", "cosine").union(_descended(lists, codes, least)), least)
            before, linked = linked, _n_linked(lists, least)
            if linked - before <= FEW_CHANGES * linked:
                break
        links = _links(lists, points, least)
        grouped = _grouped(points, links)
        if (recall := _recall(sample, grouped, least)) >= RECALL:
            break
    else:
        warnings.warn(f"only {recall:.0%} of the links of a sample were found")
    lowest = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = grouped.select("key", "point", "copies", "component").join(lowest, "component")
    counts = _counted(grouped, links, least)
    return saved(classes.join(counts, "point", "left").select("key", "copies", F.coalesce("linked", F.lit(0)).alias("linked"), "component_id"), "linked-points")
