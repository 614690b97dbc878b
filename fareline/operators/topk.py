"""Top-k with deterministic ties.

``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge,
so no full sort or shuffle of the input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, n: int, by: list[Column | str], tie_break: list[str] | None = None) -> DataFrame:
    """The ``n`` first rows ordered by ``by`` then ascending ``tie_break``."""
    order = [F.col(c) if isinstance(c, str) else c for c in by]
    order += [F.col(c).asc() for c in (tie_break or [])]
    return df.orderBy(*order).limit(n)


def sorted_result(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Order a final result whose size is bounded by its groups (months,
    days, zones, buckets), not by the trips behind it.

    The rows are gathered into one partition and sorted there: one small
    exchange, where a global ``orderBy`` would first run a sampling job to
    pick range bounds.  Use ``orderBy`` for anything that grows with the
    data.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def in_order(*cols: Column | str):
    """``sorted_result`` for ``DataFrame.transform``: ``df.transform(in_order("month"))``."""
    return lambda df: sorted_result(df, *cols)


__all__ = ["top_k", "sorted_result", "in_order"]
