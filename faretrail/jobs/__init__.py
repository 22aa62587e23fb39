"""The two runnable programs: the trip report and the ride-sharing export."""
