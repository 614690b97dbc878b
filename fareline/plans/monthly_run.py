"""The whole monthly run: load what has landed, then bring the stored charts up to date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.plans.charts import DASHBOARDS, ChartSpec
from fareline.plans.loads import load_new_months, publish_dashboards
from fareline.session import table_path, work_path
from fareline.sinks.store import TripStore


def chart_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``row_count`` of ``after``, and how many rows, told apart by ``keys``,
    appeared, vanished or differ in another column (nulls are equal)."""

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*keys).alias("row_key"), F.struct(*table.columns).alias(name))

    old, new = rows(before, "old"), rows(after, "new")
    both = old.join(new, old["row_key"].eqNullSafe(new["row_key"]), "full")
    is_old, is_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count_if(is_new).alias("row_count"),
        F.count_if(is_new & ~is_old).alias("rows_new"),
        F.count_if(is_old & ~is_new).alias("rows_gone"),
        F.count_if(is_old & is_new & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
    )


def update_dashboards(store: TripStore, tables, charts_root: str, history: DataFrame | None = None) -> DataFrame:
    """Load the due months into ``store`` (see ``load_new_months``), replace the chart
    tables under ``charts_root`` that changed, and return what changed in each.

    All charts are first computed beside the stored ones, and a table is replaced only
    if it differs.  So a run that finds nothing new writes no chart, and a rerun after
    a stop replaces those that the stopped run had not reached.
    """
    spark = store.spark
    load_new_months(store, tables, history)
    fresh_root = work_path(spark, "new-charts")
    publish_dashboards(store.scan_trips(), fresh_root)

    def compared(spec: ChartSpec) -> DataFrame:
        fresh = spark.read.parquet(table_path(fresh_root, spec.dashboard, spec.chart))
        try:
            stored = spark.read.schema(fresh.schema).parquet(table_path(charts_root, spec.dashboard, spec.chart))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = spark.createDataFrame([], fresh.schema)
        changes = chart_changes(stored, fresh, fresh.columns[: spec.keys])
        return changes.select(F.lit(spec.dashboard).alias("dashboard"), F.lit(spec.chart).alias("chart"), "*")

    report = compared(DASHBOARDS[0])
    for spec in DASHBOARDS[1:]:
        report = report.union(compared(spec))
    # One row per chart.
    found = report.collect()
    changed = {row["chart"] for row in found if row["rows_new"] + row["rows_gone"] + row["rows_changed"]}
    for spec in DASHBOARDS:
        if spec.chart in changed:
            fresh = spark.read.parquet(table_path(fresh_root, spec.dashboard, spec.chart))
            fresh.write.mode("overwrite").parquet(table_path(charts_root, spec.dashboard, spec.chart))
    return spark.createDataFrame(found, report.schema)
