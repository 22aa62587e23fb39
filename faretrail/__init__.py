"""faretrail: taxi trip analytics as lazy Spark DataFrame plans.

Sources turn both trip layouts and the zone lookup into canonical columns;
operators and functions are small column-level building blocks; plans are the
analyses (demand, distance, routes, payments, ride sharing, data quality);
streaming keeps selected analyses current over a feed of trip files; jobs are
the two runnable programs (the trip report and the ride-sharing export).
"""

__version__ = "0.1.0"
