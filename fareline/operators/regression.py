"""Ordinary least squares with two regressors from one distributed pass.

Means, variances and covariances are Spark's mergeable central-moment
aggregates (numerically stable, combined across tasks), so the fit needs
one scan and returns a fixed-size result; only a 2x2 system is solved on
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_two(df: DataFrame, y: Column, x1: Column, x2: Column) -> dict[str, float]:
    """Fit ``y = b0 + b1*x1 + b2*x2``; returns b0, b1, b2, r2 and n."""
    data = df.select(y.alias("y"), x1.alias("a"), x2.alias("b"))
    m = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("a").alias("ma"),
        F.avg("b").alias("mb"),
        F.var_pop("a").alias("vaa"),
        F.var_pop("b").alias("vbb"),
        F.var_pop("y").alias("vyy"),
        F.covar_pop("a", "b").alias("cab"),
        F.covar_pop("a", "y").alias("cay"),
        F.covar_pop("b", "y").alias("cby"),
    ).first()
    n = int(m["n"])
    if n == 0:
        return {"b0": None, "b1": None, "b2": None, "r2": None, "n": 0}
    det = m["vaa"] * m["vbb"] - m["cab"] ** 2
    if det == 0:
        return {"b0": None, "b1": None, "b2": None, "r2": None, "n": n}
    b1 = (m["cay"] * m["vbb"] - m["cby"] * m["cab"]) / det
    b2 = (m["cby"] * m["vaa"] - m["cay"] * m["cab"]) / det
    b0 = m["my"] - b1 * m["ma"] - b2 * m["mb"]
    r2 = (b1 * m["cay"] + b2 * m["cby"]) / m["vyy"] if m["vyy"] else None
    return {"b0": b0, "b1": b1, "b2": b2, "r2": r2, "n": n}


__all__ = ["ols_two"]
