"""The monthly run: what it reports equals a comparison of the chart tables in plain Python."""

from __future__ import annotations

import pytest

from fareline.plans import loads, monthly_run
from fareline.plans.charts import DASHBOARDS
from fareline.plans.reports import REPORTS
from fareline.sinks.store import TripStore
from fareline.sources.landing import LandingTables


def stored_charts(spark, root: str) -> dict[str, dict]:
    found = {}
    for spec in DASHBOARDS:
        rows = spark.read.parquet(f"{root}/{spec.dashboard}/{spec.chart}").collect()
        found[spec.chart] = {tuple(r)[: spec.keys]: tuple(r) for r in rows}
        assert len(found[spec.chart]) == len(rows)
    return found


def test_monthly_run_reports_and_replaces_what_changed(spark, sf0001, scratch):
    land, store, charts = LandingTables(spark, sf0001), TripStore(spark, f"{scratch}/store"), f"{scratch}/charts"
    store.replace_source_months(land.months_content(loads.loaded_months(land.history)))
    loads.publish_dashboards(store.scan_trips(), charts)
    before = stored_charts(spark, charts)
    report = monthly_run.update_dashboards(store, land, charts, land.history).collect()
    after = stored_charts(spark, charts)
    assert [(r["dashboard"], r["chart"]) for r in report] == [(spec.dashboard, spec.chart) for spec in DASHBOARDS]
    for row in report:
        old, new = before[row["chart"]], after[row["chart"]]
        changed = sum(old[key] != new[key] for key in old.keys() & new.keys())
        assert tuple(row)[2:] == (len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed), row["chart"]
    assert sum(r["rows_new"] for r in report) and sum(r["rows_changed"] for r in report)
    trips = store.read_trips()
    for name in ("chart_monthly_revenue", "chart_busiest_routes"):
        spec = next(spec for spec in DASHBOARDS if spec.chart == name)
        assert sorted(after[name].values()) == sorted(tuple(r) for r in spec.build(REPORTS[spec.report](trips)).collect())
    again = monthly_run.update_dashboards(store, land, charts, land.history).collect()
    assert [tuple(r)[2:] for r in again] == [(len(after[r["chart"]]), 0, 0, 0) for r in again]


@pytest.mark.parametrize("stored", [[], [(1, None, 2.0), (2, 5, 1.0), (3, 1, 1.0)]])
def test_chart_changes_tell_new_gone_and_changed_rows_apart(spark, stored):
    schema = "id int, n int, fare double"
    fresh = [(1, None, 2.0), (2, None, 1.0), (4, 1, 1.0), (None, 1, 1.0)]
    found = monthly_run.chart_changes(spark.createDataFrame(stored, schema), spark.createDataFrame(fresh, schema), ["id"]).first()
    assert tuple(found) == ((4, 2, 1, 1) if stored else (4, 4, 0, 0))
