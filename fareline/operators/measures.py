"""Exact grouped measures.

Report measures are counts, sums and means of two-decimal amounts.  Summing
doubles depends on the order partitions are combined in, so the same query
can round differently from run to run.  Here every sum runs over whole
cents as a long (exact, order-free, and still a partial-then-final hash
aggregate), and every mean is rounded half to even from the exact
quotient.  Only a mean of per-trip ratios stays a double mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.expressions import cents, exact_mean, from_units, round_half_even


@dataclass(frozen=True)
class Measure:
    """One output measure: ``kind`` is count, sum, mean or ratio_mean."""

    name: str
    kind: str
    column: Column | None = None
    places: int = 2
    factor: float = 1.0


def count_of(name: str = "trip_count") -> Measure:
    return Measure(name, "count")


def sum_of(name: str, column: str | Column, places: int = 2) -> Measure:
    return Measure(name, "sum", _c(column), places)


def mean_of(name: str, column: str | Column, places: int = 2) -> Measure:
    return Measure(name, "mean", _c(column), places)


def ratio_mean_of(name: str, column: Column, factor: float = 1.0, places: int = 1) -> Measure:
    """Mean of a per-row double (nulls skipped), scaled, rounded half to even."""
    return Measure(name, "ratio_mean", column, places, factor)


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def exact_agg(df: DataFrame, keys: list, measures: list[Measure]) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures`` exactly.

    Partial aggregation happens before the shuffle, so a hot key (one zone
    with a third of all trips) sends one partial row per task, not its rows.
    """
    aggs: list[Column] = []
    finish: list[Column] = []
    for i, m in enumerate(measures):
        s, n = f"__s{i}", f"__n{i}"
        if m.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(s))
            finish.append(F.col(s).alias(m.name))
        elif m.kind == "sum":
            aggs.append(F.sum(cents(m.column, m.places)).alias(s))
            finish.append(from_units(F.col(s), m.places).alias(m.name))
        elif m.kind == "mean":
            units = cents(m.column, m.places)
            aggs.append(F.sum(units).alias(s))
            aggs.append(F.count(units).alias(n))
            finish.append(exact_mean(F.col(s), F.col(n), m.places).alias(m.name))
        elif m.kind == "ratio_mean":
            aggs.append(F.avg(m.column).alias(s))
            finish.append(round_half_even(F.col(s) * m.factor, m.places).alias(m.name))
        else:
            raise ValueError(f"unknown measure kind {m.kind}")
    key_cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    grouped = df.groupBy(*key_cols).agg(*aggs) if key_cols else df.agg(*aggs)
    key_names = [c for c in grouped.columns if not c.startswith("__")]
    return grouped.select(*[F.col(k) for k in key_names], *finish)


__all__ = ["Measure", "count_of", "sum_of", "mean_of", "ratio_mean_of", "exact_agg"]
