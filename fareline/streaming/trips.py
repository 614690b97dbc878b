"""Trip files read as a stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.expressions import epoch_micros
from fareline.sources.trips import conform

EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_instant(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` clock value as the instant with the same UTC clock.

    Watermarks and event-time windows need an instant type; mapping the
    clock value through UTC keeps hours and days exactly as recorded,
    whatever the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_clock(ts: Column | str) -> Column:
    """Inverse of ``epoch_instant``: the UTC clock value of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def trip_file_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the trip files in ``folder`` whose names match ``name_glob``,
    oldest first, with the layout of the matching files already there.

    Without a limit, all files that are there form one batch.  A limit makes
    batches small, but one old file read early then closes its hours before
    other files of the same time arrive.
    """
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def trip_stream(
    spark: SparkSession,
    sources: list[tuple[str, str]],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One stream of trips from several (folder, name glob) sources of any
    layout, conformed by name (values as delivered)."""
    streams = [
        conform(trip_file_stream(spark, folder, glob, max_files_per_trigger), stored=False)
        for folder, glob in sources
    ]
    return reduce(lambda a, b: a.unionByName(b), streams)


__all__ = ["epoch_instant", "instant_clock", "trip_file_stream", "trip_stream"]
