"""fareline: Spark jobs for a monthly yellow-taxi trip feed.

The package loads monthly trip files and a zone lookup into a partitioned
Parquet store, and computes reports, chart tables, data-quality checks,
analytics and models over the trips, all as DataFrame plans that Catalyst
optimises and that scale with the cluster.

Sub-packages:

* ``functions``  - column expressions shared by every job (month keys,
  exact-cent arithmetic, half-even rounding, labels and buckets).
* ``sources``    - readers for trip files in both layouts, the zone lookup
  and the landing listing, and ``conform`` which maps any layout onto the
  stored trip schema.
* ``operators``  - reusable DataFrame building blocks (exact measures,
  top-k, size-checked broadcast, multiset comparison, PageRank, OLS).
* ``plans``      - the named jobs: reports, charts, checks, quality,
  analytics and models.
* ``sinks``      - the partitioned trip store and its load jobs.
* ``streaming``  - Structured Streaming versions of the load and report jobs.
"""

from fareline.schema import TRIP_COLUMNS, TRIP_SCHEMA, STORED_TRIP_SCHEMA, ZONE_SCHEMA

__all__ = ["TRIP_COLUMNS", "TRIP_SCHEMA", "STORED_TRIP_SCHEMA", "ZONE_SCHEMA"]
