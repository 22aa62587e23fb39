"""The analyses: functions from canonical trips (and zones) to lazy DataFrames."""
