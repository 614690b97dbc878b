"""Exact nearest-rank percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(counts: DataFrame, keys: list[str], value: str, percents: list[int], width: int) -> DataFrame:
    """One row per group of ``counts`` (keys, a whole-number ``value`` and its count ``n``):
    the keys, ``total`` and ``p<percent>``, the smallest value that at least that
    percentage of the group's rows do not exceed.

    A first round counts buckets of ``width`` values and finds the one that holds
    each percentile; a second ranks the values of these buckets only.  So a
    window sorts a group's buckets or one bucket's values, never a whole group
    of distinct values.  Keys must not be null.
    """
    bucket = F.floor(F.col(value) / F.lit(width)).alias("_bucket")
    group = Window.partitionBy(*keys)
    so_far = F.sum("_n").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = (
        counts.groupBy(*keys, bucket)
        .agg(F.sum("n").alias("_n"))
        .select(*keys, "_bucket", (so_far - F.col("_n")).alias("_before"), so_far.alias("_upto"), F.sum("_n").over(group).alias("total"))
    )
    # Rank of each percentile: total * percent / 100, rounded up.
    wanted = F.array(
        *[F.struct(F.lit(p).alias("percent"), F.call_function("div", F.col("total") * p + 99, F.lit(100)).alias("rank")) for p in percents]
    )
    holding = (
        buckets.select("*", F.explode(F.filter(wanted, lambda w: (w["rank"] > F.col("_before")) & (w["rank"] <= F.col("_upto")))).alias("_wanted"))
        .select(*keys, "_bucket", "total", F.col("_wanted.percent").alias("_percent"), (F.col("_wanted.rank") - F.col("_before")).alias("_rank"))
    )
    values = counts.withColumn("_bucket", bucket).join(holding, [*keys, "_bucket"])
    within = Window.partitionBy(*keys, "_bucket", "_percent").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = values.withColumn("_upto", F.sum("n").over(within)).where(F.col("_upto") >= F.col("_rank"))
    found = [F.min(F.when(F.col("_percent") == p, F.col(value))).alias(f"p{p}") for p in percents]
    return reached.groupBy(*keys).agg(F.first("total").alias("total"), *found)


__all__ = ["nearest_rank"]
