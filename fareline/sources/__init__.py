"""Readers for trip files, the zone lookup and the landing listing."""

from fareline.sources.trips import conform, read_trip_file, trip_file_name, union_trips
from fareline.sources.zones import conform_zones, read_zone_csv
from fareline.sources.landing import LandingTables, MonthlyFiles

__all__ = [
    "conform",
    "read_trip_file",
    "trip_file_name",
    "union_trips",
    "conform_zones",
    "read_zone_csv",
    "LandingTables",
    "MonthlyFiles",
]
