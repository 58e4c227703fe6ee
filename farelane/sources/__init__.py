"""Readers: trip tables, the zone dimension, monthly files and raw CSV records."""

from farelane.sources.tables import TRIP_TIME_COLUMNS, read_table, trips_with_type

__all__ = ["TRIP_TIME_COLUMNS", "read_table", "trips_with_type"]
