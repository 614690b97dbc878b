"""The zone lookup: a CSV with a header row, read by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schema import ZONE_SCHEMA


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV by header name, every field as text.

    A declared schema would be applied by position, so reordered columns
    would land in the wrong fields; reading text by header and casting in
    ``conform_zones`` avoids that.  Quoted fields keep their blanks.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )


def conform_zones(df: DataFrame) -> DataFrame:
    """Pick the four zone columns by name ignoring case and cast them.

    Text is kept exactly as read: no trimming, case kept, the literal
    'N/A' kept; an empty field is the empty string, never NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for field in ZONE_SCHEMA.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            raise ValueError(f"zone file lacks column {field.name}")
        value = F.col(f"`{src}`")
        if field.name == "LocationID":
            value = F.trim(value.cast("string")).cast("int")
        else:
            value = F.coalesce(value.cast("string"), F.lit(""))
        out.append(value.alias(field.name))
    return df.select(*out)


__all__ = ["read_zone_csv", "conform_zones"]
