"""Source readers: conforming layouts and reading the zone file."""

from __future__ import annotations

import os

import pytest

from fareline.schema import STORED_TRIP_SCHEMA, TRIP_COLUMN_NAMES
from fareline.sources.landing import LandingTables
from fareline.sources.trips import conform
from fareline.sources.zones import conform_zones, read_zone_csv
from tests.oracle import rows_of_df


def test_both_layouts_conform_to_the_stored_schema(spark, odd_dir):
    land = LandingTables(spark, odd_dir)
    for raw in (land.current, land.legacy, land.redeliveries):
        stored = conform(raw, stored=True)
        assert [(f.name, f.dataType) for f in stored.schema.fields] == [
            (f.name, f.dataType) for f in STORED_TRIP_SCHEMA.fields
        ]
        assert stored.count() == raw.count()
    legacy = conform(land.legacy, stored=True)
    assert legacy.where("improvement_surcharge <> 0.0").count() == 0
    assert legacy.where("airport_fee IS NOT NULL").count() == 0


def test_analytic_union_keeps_delivered_values(spark, odd_dir):
    land = LandingTables(spark, odd_dir)
    trips = land.trips()
    assert trips.columns[: len(TRIP_COLUMN_NAMES)] == TRIP_COLUMN_NAMES
    assert trips.count() == land.current.count() + land.legacy.count()
    fractional = land.current.where("second(tpep_pickup_datetime) <> date_part('SECOND', tpep_pickup_datetime)")
    kept = trips.where("second(tpep_pickup_datetime) <> date_part('SECOND', tpep_pickup_datetime)")
    assert kept.count() >= fractional.count() > 0


def test_zone_file_must_name_every_column(spark, scratch):
    # Made-up zone rows for the test.
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough,Zone\n1,North,A\n")
    with pytest.raises(ValueError):
        conform_zones(read_zone_csv(spark, path))


def test_inferred_layouts_give_the_same_trips(spark, odd_dir):
    declared = LandingTables(spark, odd_dir).trips()
    inferred = LandingTables(spark, odd_dir, infer_layouts=True).trips()
    assert declared.schema == inferred.schema
    assert rows_of_df(declared) == rows_of_df(inferred)
