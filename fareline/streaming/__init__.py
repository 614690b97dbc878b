"""Structured Streaming jobs over trip files and the landing listing."""

from fareline.streaming.trips import epoch_instant, trip_file_stream, trip_stream
from fareline.streaming.monthly import monthly_report_stream, start_monthly_report
from fareline.streaming.hourly import hourly_counts_stream, start_hourly_counts
from fareline.streaming.landing import handle_deliveries, listing_from_files, start_landing_loader

__all__ = [
    "epoch_instant",
    "trip_file_stream",
    "trip_stream",
    "monthly_report_stream",
    "start_monthly_report",
    "hourly_counts_stream",
    "start_hourly_counts",
    "handle_deliveries",
    "listing_from_files",
    "start_landing_loader",
]
