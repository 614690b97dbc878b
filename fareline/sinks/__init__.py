"""The partitioned trip store and its tables."""

from fareline.sinks.store import MissingMonthError, TripStore

__all__ = ["MissingMonthError", "TripStore"]
