"""Merkle manifest of a table: one hash tree for each source, and one over their roots.

Every three consecutive nodes of a level become one node of the next, until one
is left.  The trees are stored in blocks: aligned subtrees of up to 729 leaves,
each one row of a table.  The roots of a tree's blocks are the leaves of the
blocks above, so a tree of any size takes a few passes, and no task ever holds
more than one block.

Within a block nodes lie in van Emde Boas order: the subtree is split at half
its height, the top part comes first, then every bottom part, each laid out the
same way.  The nodes on the way from a leaf to the root are then close together
at every scale; their addresses follow from arithmetic alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import saved

FAN = 3
# Levels of a block below its root: 3 ** 6 = 729 leaves.
BLOCK_LEVELS = 6
BLOCK = FAN**BLOCK_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(texts: str) -> bytes:
    return hashlib.sha256(texts.encode()).digest()


def row_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a row's values in order: ``-`` for a null, else byte count, colon and value."""
    values = [value.cast("string") for value in fields.values()]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*written), 256))


@lru_cache(maxsize=None)
def address(height: int, depth: int, place: int) -> int:
    """Where node ``place`` of a level lies in a complete tree of ``height`` levels; the root's depth is 0."""
    if height == 1:
        return 0
    top = height // 2
    if depth < top:
        return address(top, depth, place)
    bottom = height - top
    subtree, inside = divmod(place, FAN ** (depth - top))
    return _nodes(top) + subtree * _nodes(bottom) + address(bottom, depth - top, inside)


def _nodes(height: int) -> int:
    return (FAN**height - 1) // (FAN - 1)


def _height(tree_size: int) -> int:
    """Levels of each block in a tree of this many leaves."""
    height = 1
    while FAN ** (height - 1) < min(tree_size, BLOCK):
        height += 1
    return height


def block_nodes(leaves: list[bytes], height: int) -> bytes:
    """All nodes above and including ``leaves``, in van Emde Boas order; places without a node hold zeros."""
    nodes = bytearray(32 * _nodes(height))
    level = leaves
    for depth in range(height - 1, -1, -1):
        for place, node in enumerate(level):
            at = 32 * address(height, depth, place)
            nodes[at : at + 32] = node
        level = [digest("".join(node.hex() for node in level[i : i + FAN])) for i in range(0, len(level), FAN)]
    return bytes(nodes)


def block_path(nodes: bytes, height: int, n_leaves: int, place: int) -> bytes:
    """The siblings from a leaf up to the block's root: per level, how many stand
    before and after the node (a byte each), then their digests."""
    path = []
    for depth in range(height - 1, 0, -1):
        first = place - place % FAN
        run = [32 * address(height, depth, i) for i in range(first, min(first + FAN, n_leaves)) if i != place]
        path += [bytes([place - first, len(run) - (place - first)]), *(nodes[at : at + 32] for at in run)]
        place, n_leaves = place // FAN, -(-n_leaves // FAN)
    return b"".join(path)


def siblings(path: bytes) -> Iterator[tuple[str, str]]:
    """The digests before and after the node on every level of a path, as hex text."""
    at = 0
    while at < len(path):
        before, after = (32 * n for n in path[at : at + 2])
        middle = at + 2 + before
        yield path[at + 2 : middle].hex(), path[middle : middle + after].hex()
        at = middle + after


def fold(node: bytes, path: bytes) -> bytes:
    """The digest at the end of a path that starts with ``node``."""
    for before, after in siblings(path):
        node = digest(before + node.hex() + after)
    return node


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` in their ``tree``, from 0 in the given order, and the tree's ``tree_size``.

    Rows are sorted over all tasks; only row counts of tasks are summed up.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = saved(dealt.withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    counts = dealt.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "_task", F.coalesce(before, F.lit(0)) - F.col("_first"), F.sum("_n").over(tree))
    placed = dealt.join(starts.toDF("tree", "_task", "_start", "tree_size"), ["tree", "_task"])
    return placed.withColumn("place", F.col("_start") + F.col("_row")).drop("_task", "_row", "_start")


def _built(nodes: DataFrame) -> DataFrame:
    """The blocks over ``tree, tree_size, place, digest``: ``tree, tree_size, block, n_leaves, nodes, root``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        last = None

        def finished() -> tuple:
            nodes = block_nodes(held, _height(last[1]))
            return (*last, len(held), nodes, nodes[:32])

        for batch in batches:
            rows = []
            for *key, leaf in zip(*(batch[c].to_pylist() for c in ("tree", "tree_size", "block", "digest"))):
                if held and key != last:
                    rows.append(finished())
                    held = []
                held.append(leaf)
                last = key
            yield _batch(rows, schema)
        if held:
            yield _batch([finished()], schema)

    schema = "tree string, tree_size long, block long, n_leaves long, nodes binary, root binary"
    blocks = nodes.select("tree", "tree_size", F.floor(F.col("place") / BLOCK).alias("block"), "place", "digest")
    dealt = blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return saved(dealt.mapInArrow(build, schema), "tree-blocks")


TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [(name, TYPES[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, then the blocks over their roots, until every tree has one root."""
    levels = [_built(nodes)]
    while not levels[-1].where(F.col("tree_size") > BLOCK).isEmpty():
        above = levels[-1].where(F.col("tree_size") > BLOCK)
        size = F.ceil(F.col("tree_size") / BLOCK).alias("tree_size")
        levels.append(_built(above.select("tree", size, F.col("block").alias("place"), F.col("root").alias("digest"))))
    return levels


def _tree_roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [b.where(F.col("tree_size") <= BLOCK).select("tree", "root") for b in levels])


def _climb(members: DataFrame, blocks: DataFrame, write, schema: str) -> DataFrame:
    """``write(member, path, path from the block on, subroot)`` of each member, a row of
    ``tree, place`` and more columns.  Every block travels once, ahead of its members."""
    columns = [c for c in members.columns if c not in ("tree", "place", "tree_size")]
    stored = ["place", "tree_size", "n_leaves", "nodes", "path", "subroot"]
    placed = members.drop("tree_size").withColumn("block", F.floor(F.col("place") / BLOCK))
    both = blocks.select("tree", "block", *stored[1:]).unionByName(placed, allowMissingColumns=True)

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        height = n_leaves = nodes = above = subroot = None
        for batch in batches:
            rows = []
            for place, size, n, *block, member in zip(
                *(batch[c].to_pylist() for c in stored), zip(*(batch[c].to_pylist() for c in columns))
            ):
                if place is None:
                    height, n_leaves, (nodes, above, subroot) = _height(size), n, block
                else:
                    rows.append(write(member, block_path(nodes, height, n_leaves, place % BLOCK), above, subroot))
            yield _batch(rows, schema)

    dealt = both.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("place").asc_nulls_first())
    return dealt.mapInArrow(climb, schema)


def _with_ends(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest blocks with the ``path`` from their own roots on, through all levels.

    ``ends`` has ``tree, path, subroot``: each tree's root and the path from there."""
    above = None
    for blocks in reversed(levels):
        whole = blocks.where(F.col("tree_size") <= BLOCK).join(ends, "tree")
        if above is not None:
            parts = blocks.where(F.col("tree_size") > BLOCK)
            roots = parts.select("tree", F.col("block").alias("place"), F.col("tree").alias("of"), F.col("block").alias("at"))
            paths = _climb(roots, above, lambda root, own, rest, top: (*root, own + rest, top), "tree string, block long, path binary, subroot binary")
            whole = whole.unionByName(parts.join(saved(paths, "block-paths"), ["tree", "block"]))
        above = whole
    return above


def verified_rows(documents: DataFrame, altered: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``documents``, then check every row against it.

    There is a tree for each ``source`` (null first, then by UTF-8 bytes), its
    leaves ascend by ``doc_id``.  Returns ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified``, digests as lower-case hex:
    ``proof_sha256`` is the digest of all siblings on the way to the root.
    ``altered`` gives columns another value for the check, as if the stored rows
    had changed since; ``verified`` tells whether a row still leads to the root.

    Any field may be null; rows without an id come first.  Repeated rows are
    leaves of their own; rows that share an id are ordered by digest.  An empty
    table gives no rows.  Other columns of the table are not read.
    """
    now = row_digest({c: (altered or {}).get(c, F.col(c)) for c in FIELDS})
    # A null source has an empty name, which no value has.
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = documents.select(
        name.alias("tree"), F.col("doc_id").cast("long"), row_digest({c: F.col(c) for c in FIELDS}).alias("digest"), now.alias("now")
    )
    leaves = saved(_numbered(rows, ["doc_id", "digest"]), "leaves")
    levels = _levels(leaves)
    subroots = _tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    subroots = saved(_numbered(subroots, ["source"]), "subroots")
    top = _levels(subroots)
    root = (_tree_roots(top).first() or {"root": None})["root"]

    last = _with_ends(top, _tree_roots(top).select("tree", F.lit(b"").alias("path"), F.col("root").alias("subroot")))
    ends = _climb(
        subroots, last, lambda member, own, rest, _: (member[0], own + rest, member[1]), "tree string, path binary, subroot binary"
    )
    blocks = _with_ends(levels, saved(ends, "source-paths"))

    def check(member: tuple, own: bytes, rest: bytes, subroot: bytes) -> tuple:
        doc_id, leaf, now = member
        proof = digest("".join(before + after for before, after in siblings(own + rest)))
        folded = fold(now, own + rest)
        return doc_id, leaf.hex(), subroot.hex(), root.hex(), proof.hex(), folded.hex(), folded == root

    return _climb(
        leaves, blocks, check,
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
