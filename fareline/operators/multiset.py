"""Whole-row multiset operations: repeated rows and two-sided comparisons.

Rows are grouped on every column (NULLs are equal in grouping).  Where
copies are counted, the partial aggregate runs before the shuffle, so a row
copied millions of times travels as one partial count per task, never as its
copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_multiplicities(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` with how often it occurs."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(count_name))


def distinct_rows(df: DataFrame, *deal_by: str) -> DataFrame:
    """Each row of ``df`` once, where few rows repeat.

    Rows are dealt by the columns ``deal_by`` first.  Combining copies where they
    are read would shrink nothing then, and hold whole files in memory.
    """
    return df.repartition(*deal_by).dropDuplicates()


def compare_multisets(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group, compare two multisets of whole rows.

    Returns keys plus left_rows, right_rows, removed_rows (left minus
    right), added_rows (right minus left) and kept_rows (intersection).
    Both sides are tagged and grouped together in one shuffle.
    """
    cols = left.columns
    tagged = left.select(*[F.col(f"`{c}`") for c in cols], F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*[F.col(f"`{c}`") for c in cols], F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    per_row = tagged.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.sum("__l").cast("long").alias("l"), F.sum("__r").cast("long").alias("r")
    )
    return per_row.groupBy(*keys).agg(
        F.sum("l").alias("left_rows"),
        F.sum("r").alias("right_rows"),
        F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))).alias("removed_rows"),
        F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))).alias("added_rows"),
        F.sum(F.least("l", "r")).alias("kept_rows"),
    )


__all__ = ["row_multiplicities", "distinct_rows", "compare_multisets"]
