"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as its positives do.

Anchors are a small share of the rows, yet comparing each with every row is the
work here.  Anchors that lie close together are therefore linked in a spanning
tree.  A row's score against an anchor differs from its score against the
parent anchor by at most the length of the edge times the row's norm, so most
scores below the root are bounded, not computed: only rows whose bounds overlap
an anchor's window are scored again.  The result is exact whatever the bounds leave.

Trees of anchors go to all tasks in blocks of a fixed size.  Every task keeps
the few best rows of each anchor, so what is shuffled grows with anchors and
tasks, not with pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import saved

# Components are scaled by this and cut to whole numbers, which makes scores exact.
SCALE = 256
# Anchors in one tree, and trees that tasks hold at a time: 16 MB for 128 components.
TREE_ANCHORS = 1024
BLOCK_TREES = 16
# Rows scored at a time.
ROWS = 4096


@dataclass
class Tree:
    """Anchors in an order in which parents come first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    # Scores of each anchor's positives, best first; rows of other labels are wanted just below them.
    positives: list[list[int]]


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``order, parents, edges`` of the shortest tree; parents are places in ``order``, -1 for the root."""
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    nearest, near = np.full(n, np.inf), np.full(n, -1)
    left = np.ones(n, bool)
    order, parents, edges = [], [], []
    node = 0
    for place in range(n):
        order.append(node)
        parents.append(near[node])
        edges.append(np.linalg.norm(vectors[node] - vectors[order[near[node]]]) if place else 0.0)
        left[node] = False
        apart = squares + squares[node] - 2 * (vectors @ vectors[node])
        closer = left & (apart < nearest)
        nearest[closer], near[closer] = apart[closer], place
        node = int(np.argmin(np.where(left, nearest, np.inf)))
    return np.array(order), np.array(parents), np.array(edges)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in whole numbers; missing components count 0."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _planted(anchors: DataFrame, width: int) -> DataFrame:
    """Anchors with their ``tree`` and their ``place``, ``parent`` and ``edge`` in it."""
    schema = "vec_id long, label long, embedding array<double>, tree long, place long, parent long, edge double"

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [batch for batch in batches if batch.num_rows]
        for batch in pa.Table.from_batches(table).combine_chunks().to_batches(TREE_ANCHORS) if table else []:
            order, parents, edges = spanning_tree(_matrix(batch["embedding"], width))
            rows = batch.take(pa.array(order))
            tree = pa.array(np.full(len(order), batch["vec_id"][0].as_py()))
            arrays = [*rows.columns, tree, pa.array(np.arange(len(order))), pa.array(parents), pa.array(edges)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "label", "embedding", "tree", "place", "parent", "edge"])

    # Anchors whose first components have the same signs tend to be near each other.
    signs = F.concat_ws("", F.transform(F.slice("embedding", 1, 16), lambda x: F.when(x < 0, "0").otherwise("1")))
    near = anchors.repartitionByRange(signs, "vec_id").sortWithinPartitions(signs, "vec_id")
    return saved(near.mapInArrow(plant, schema), "anchor-trees")


def _bounded_scores(tree: Tree, rows: np.ndarray, window: Callable[[int], tuple[float, float, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's place with the rows in its window and their scores.

    ``window(place)`` gives the least and greatest score wanted, and which rows count.
    """
    norms = np.linalg.norm(rows, axis=1)
    low, high = {}, {}
    children = np.bincount(tree.parents[1:], minlength=len(tree.ids))
    for place, parent in enumerate(tree.parents):
        least, most, counts = window(place)
        if parent < 0:
            below = above = rows @ tree.vectors[place]
        else:
            # A little wider, for what doubles round away.
            reach = tree.edges[place] * norms * (1 + 1e-9) + 1e-3
            below, above = low[parent] - reach, high[parent] + reach
            children[parent] -= 1
            if not children[parent]:
                del low[parent], high[parent]
        open_ = np.flatnonzero(counts & (above >= least) & (below <= most))
        if parent >= 0 and 3 * len(open_) > len(rows):
            below = above = rows @ tree.vectors[place]
        elif parent >= 0 and len(open_):
            below[open_] = above[open_] = rows[open_] @ tree.vectors[place]
        if children[place]:
            low[place], high[place] = below, above
        scores = below[open_]
        inside = (scores >= least) & (scores <= most)
        yield place, open_[inside], scores[inside].astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, held: tuple[np.ndarray, np.ndarray] | None, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` best of new and held rows, ties by smaller id."""
    if held:
        ids, scores = np.concatenate([held[0], ids]), np.concatenate([held[1], scores])
    order = np.lexsort((ids, -scores))[:n]
    return ids[order], scores[order]


def _searched(vectors: DataFrame, trees: list[Tree], width: int, n: int, low: int | None = None) -> DataFrame:
    """``anchor_id, wanted, vec_id, score``: each task's ``n`` best rows of every anchor.

    Without ``low``, rows of the anchor's own label.  With it, for each score in
    ``positives`` (its place is ``wanted``) rows of other labels that score
    between ``low`` percent of it and itself.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(trees)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]] = {}

        def least(key: tuple[int, int, int]) -> float:
            held = best.get(key)
            return held[1][-1] if held and len(held[1]) == n else -np.inf

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                rows = _matrix(part["embedding"], width)
                for t, tree in enumerate(sent.value):

                    def window(place: int) -> tuple[float, float, np.ndarray]:
                        if low is None:
                            return least((t, place, 0)), np.inf, (labels == tree.labels[place]) & (ids != tree.ids[place])
                        wanted = tree.positives[place]
                        floors = [max(low * score / 100 - 1, least((t, place, k))) for k, score in enumerate(wanted)]
                        return min(floors, default=np.inf), max(wanted, default=-np.inf), labels != tree.labels[place]

                    for place, found, scores in _bounded_scores(tree, rows, window):
                        if not len(found):
                            continue
                        for k, score in enumerate([None] if low is None else tree.positives[place]):
                            fits = slice(None) if score is None else (100 * scores >= low * score) & (scores <= score)
                            if len(scores[fits]):
                                best[t, place, k] = _best(ids[found][fits], scores[fits], best.get((t, place, k)), n)
        for (t, place, k), (found, scores) in best.items():
            anchor, wanted = np.full(len(found), sent.value[t].ids[place]), np.full(len(found), k, np.int32)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor, wanted, found, scores))), ["anchor_id", "wanted", "vec_id", "score"])

    return vectors.mapInArrow(search, "anchor_id long, wanted int, vec_id long, score long")


def _ranked(found: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 5, low: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows of ``vectors`` (``vec_id, label, embedding``) for which
    ``anchor`` holds.  Scores are inner products of the vectors in whole numbers
    of 1/256.  An anchor's positives are its best other rows of the same label;
    for each, the negatives are the best rows of other labels that score at
    least ``low`` percent of the positive's score and no more than it.  Ties go
    to the smaller id, ranks start at 1.

    Rows without an id, label or vector, or with a null or non-finite component,
    take no part.  Missing components of shorter vectors count 0.  Repeated rows
    count each time, but an id is an anchor once.  Scores are exact up to 2^53.
    Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), anchor.alias("_anchor")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    first = F.min(F.struct("label", "embedding")).alias("row")
    anchors = _planted(rows.where("_anchor").groupBy("vec_id").agg(first).select("vec_id", "row.*"), width)
    rows = rows.drop("_anchor")

    def searched(anchors: DataFrame, n: int, low: int | None = None) -> DataFrame:
        """One scan of all rows for each block of trees, the most that is on the driver at a time."""
        roots = [r["tree"] for r in anchors.where("place = 0").select("tree").orderBy("tree").toLocalIterator()]
        blocks = [roots[i : i + BLOCK_TREES] for i in range(0, len(roots), BLOCK_TREES)] or [[]]
        found = [saved(_searched(rows, _trees(anchors, block, width), width, n, low), "best-rows") for block in blocks]
        return _ranked(reduce(DataFrame.union, found), n)

    positives = saved(searched(anchors, n_positives), "positives")
    scores = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("positives"))
    negatives = searched(anchors.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left"), n_negatives, low)
    wanted = positives.select(
        "anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(wanted, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _trees(anchors: DataFrame, roots: list[int], width: int) -> list[Tree]:
    """The trees of a block."""
    table = anchors.where(F.col("tree").isin(roots)).orderBy("tree", "place").toArrow()
    trees = []
    for root in roots:
        rows = table.filter(pc.equal(table["tree"], root)).combine_chunks()
        if rows.num_rows:
            vectors = _matrix(rows["embedding"].chunk(0), width)
            ids, labels, parents, edges = (rows[c].to_numpy() for c in ("vec_id", "label", "parent", "edge"))
            positives = [found or [] for found in rows["positives"].to_pylist()] if "positives" in rows.column_names else []
            trees.append(Tree(ids, labels, vectors, parents, edges, positives))
    return trees
