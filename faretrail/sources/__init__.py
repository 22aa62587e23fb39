"""Readers for both trip layouts and the zone lookup, and the CSV sink."""

from faretrail.sources.sinks import read_csv, write_csv
from faretrail.sources.trips import (
    read_historical_trips,
    read_trips,
    validate_trip_layout,
)
from faretrail.sources.zones import read_zones, read_zones_csv, zones_to_canonical

__all__ = [
    "read_historical_trips",
    "read_trips",
    "read_zones",
    "read_zones_csv",
    "validate_trip_layout",
    "read_csv",
    "write_csv",
    "zones_to_canonical",
]
