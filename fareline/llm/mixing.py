"""Mixing sources to target weights by repeating their documents.

A mixture gives every source a share of the words.  A source repeats its
documents at the rate target / size: each document comes floor(rate) times,
and once more with a probability equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import saved

WEIGHTS = (5, 2, 1)
# The mixture's size against that of all sources.
TOTAL_SHARE = 1.5
# No source gives more than this many times its own size.
MAX_REPEATS = 2
# Seeds tried for each source; the one that lands closest to the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) / F.lit(float(1 << 53))


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from documents' ``source, size``.

    Sources in code point order, null last, take the weights in turn.  The
    total is shared by weight; what a source cannot take beyond ``max_repeats``
    times its size is shared again by weight among the others.  So a source's
    target is the smaller of its limit and level * weight, for the one level at
    which the targets add up to the total.  With the sources ordered by
    limit / weight, those that reach their limit come first, and running sums
    give the level without any iteration.  Sources, not documents, pass through
    these windows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    choices = F.array(*map(F.lit, weights))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = totals.withColumn("weight", F.element_at(choices, (position % len(weights) + 1).cast("int"))).withColumn(
        "limit", F.col("source_size") * float(max_repeats)
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rest = F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.when(F.col("limit") > F.col("weight") * rest / rest_weight, rest / rest_weight)
    return limits.withColumn("level", level).select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.max("level").over(everything) * F.col("weight"), "limit")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """``documents`` with ``size, source_size, target, copies``: how often the mixture takes each.

    Needs ``doc_id, source, text``; columns of the four names above are
    replaced.  Null texts have size 0; a source without words has target 0 and
    takes nothing.  Rows that share an id (or lack one) share their draw.  The
    draw is a hash of the id and the source's seed, so reruns agree.  Of a few
    seeds, each source takes the one whose total comes closest to the target:
    one aggregation tries them all.  Per source, only sums are shuffled.
    """
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    # The columns travel as one, so none can clash with those made here.
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    sized = documents.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"))
    thin = saved(sized.select("doc_id", "source", "size"), "mix-sizes")
    targets = saved(source_targets(thin, weights, total_share, max_repeats), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("rate", rate).withColumnRenamed("source", "rate_source")

    def rated(rows: DataFrame, by_source: DataFrame) -> DataFrame:
        return rows.join(by_source, rows["source"].eqNullSafe(by_source["rate_source"]), "left").drop("rate_source")

    fraction = F.col("rate") - F.floor("rate")
    tried = [
        F.sum(F.when(_draw(F.col("doc_id"), F.lit(seed)) < fraction, F.col("size")).otherwise(0)).alias(str(seed))
        for seed in range(SEEDS)
    ]
    extra = rated(thin, rates).groupBy("source", "source_size", "target", "rate").agg(*tried)
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array_sort(F.array(*[F.struct(F.abs(F.col(str(s)) - missing).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)]))
    seeds = extra.select(F.col("source").alias("rate_source"), "source_size", "target", "rate", misses[0]["seed"].alias("seed"))
    drawn = _draw(F.col("doc_id"), F.col("seed")) < fraction
    copies = (F.floor("rate") + drawn.cast("int")).cast("int")
    return rated(sized, saved(seeds, "mix-seeds")).select("row", "size", "source_size", "target", copies.alias("copies")).select(
        "row.*", "size", "source_size", "target", "copies"
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as ``copies`` says."""
    row = F.struct(*[F.col(f"`{c}`") for c in mixed.columns if c != "copies"])
    return mixed.select(F.explode(F.array_repeat(row, F.col("copies"))).alias("row")).select("row.*")
