"""Reference SQL for the analyses in ``faretrail.catalog``.

Each constant states, in plain SQL over views named ``yellow_trips``,
``historical_trips`` and ``taxi_zones`` (the stored tables), what the
analysis of the same name returns.  The tests run them in DuckDB and compare
the results with the Spark plans.  Money is summed as DECIMAL(18,2) and
turned into a double once, as the Spark plans do, and every constant of the
ride-sharing model is a DOUBLE, so both engines do the same arithmetic.
Analyses whose result is approximate, or that depend on a run (streams,
written files), have no entry here or share the batch result they converge to.
"""

MONEY_SUM = "CAST(SUM(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"

MEAN_FARE_YELLOW = (
    f"(SELECT {MONEY_SUM} / COUNT(TRY_CAST(total_amount AS DECIMAL(18,2))) FROM yellow_trips)"
)
MEAN_FARE_HISTORICAL = (
    f"(SELECT {MONEY_SUM} / COUNT(TRY_CAST(total_amount AS DECIMAL(18,2))) FROM historical_trips)"
)

# Floor a pickup time to its five-minute slot within the hour.
FLOOR_BUCKET = (
    "make_timestamp(year({ts}), month({ts}), day({ts}), hour({ts}), "
    "minute({ts}) - minute({ts}) % 5, 0)"
)
# Nearest five-minute mark from 1970, halves rounding up.
NEAREST_ID = (
    "CAST(floor((date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {ts}) * 2 + 300) / 600.0) AS BIGINT)"
)
LABEL = "strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({b} * 300), '%Y-%m-%d %H:%M:%S')"


def _impact(n: str, g: str, m: str) -> str:
    grouped = f"(CAST({n} AS DOUBLE) * CAST({g} AS DOUBLE))"
    return (
        f"{grouped} * CAST(0.3 AS DOUBLE) * (CAST(0.6 AS DOUBLE) * {m} - CAST(5.0 AS DOUBLE)) "
        f"+ {grouped} * CAST(0.7 AS DOUBLE) * CAST(2.0 AS DOUBLE)"
    )


def _impact_columns(n: str, g: str, m: str) -> str:
    grouped = f"(CAST({n} AS DOUBLE) * CAST({g} AS DOUBLE))"
    accepted = f"{grouped} * CAST(0.3 AS DOUBLE) * (CAST(0.6 AS DOUBLE) * {m} - CAST(5.0 AS DOUBLE))"
    rejected = f"{grouped} * CAST(0.7 AS DOUBLE) * CAST(2.0 AS DOUBLE)"
    return (
        f"{grouped} AS grouped_rides, {accepted} AS accepted_impact, "
        f"{rejected} AS rejected_impact, {accepted} + {rejected} AS total_impact"
    )


SCAN_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_ts, passenger_count, trip_distance, RatecodeID AS rate_code,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type, total_amount
FROM yellow_trips
"""

SCAN_TRIPS_HISTORICAL = """
SELECT pickup_datetime AS pickup_ts, pickup_taxizone_id AS pickup_location_id, total_amount
FROM historical_trips
"""

ZONES_RENAMED = """
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone_name, service_zone FROM taxi_zones
"""

ZONES_AS_STORED = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

TRIPS_WITH_THRESHOLD = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pickup_location_id, total_amount, 30 AS threshold
FROM yellow_trips
"""

TRIPS_FLAGGED_LONG = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       trip_distance, trip_distance >= 30 AS is_long
FROM yellow_trips
"""

LONG_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       trip_distance
FROM yellow_trips WHERE trip_distance >= 30
"""

SHORT_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       trip_distance
FROM yellow_trips WHERE trip_distance < 30
"""

SHAREABLE_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pickup_location_id, passenger_count, total_amount
FROM yellow_trips WHERE passenger_count < 3
"""

PICKUP_HOURS = """
SELECT tpep_pickup_datetime AS pickup_ts, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM yellow_trips
"""

PICKUP_DATES = """
SELECT tpep_pickup_datetime AS pickup_ts, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
"""

FLOOR_BUCKETS = f"""
SELECT tpep_pickup_datetime AS pickup_ts, {FLOOR_BUCKET.format(ts="tpep_pickup_datetime")} AS time_bucket
FROM yellow_trips
"""

NEAREST_BUCKET_IDS = f"""
SELECT pickup_datetime AS pickup_ts, {NEAREST_ID.format(ts="pickup_datetime")} AS bucket_id FROM historical_trips
"""

BUCKET_LABELS = f"""
SELECT bucket_id, {LABEL.format(b="bucket_id")} AS time_bucket
FROM (SELECT DISTINCT {NEAREST_ID.format(ts="pickup_datetime")} AS bucket_id FROM historical_trips)
"""

IMPACT_PER_PICKUP_ID = f"""
SELECT pickup_location_id, trip_count, {_impact_columns("trip_count", "0.05", MEAN_FARE_YELLOW)}
FROM (SELECT PULocationID AS pickup_location_id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1)
"""

TRIPS_WITH_PICKUP_ZONE = """
SELECT t.tpep_pickup_datetime AS pickup_ts, t.PULocationID AS pickup_location_id, t.total_amount,
       z.Borough AS borough, z.Zone AS zone_name, z.service_zone
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""

ZONE_COUNT_PAIRS = """
SELECT c.location_id, c.trip_count, z.LocationID AS zone_location_id, z.Borough AS borough, z.Zone AS zone_name,
       z.service_zone
FROM (SELECT PULocationID AS location_id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1) c
JOIN taxi_zones z ON c.location_id = z.LocationID
"""

ROUTES_WITH_ZONES = """
SELECT r.pickup_location_id, r.dropoff_location_id, pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone, r.trip_count
FROM (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, COUNT(*) AS trip_count
      FROM yellow_trips GROUP BY 1, 2) r
JOIN taxi_zones pu ON r.pickup_location_id = pu.LocationID
JOIN taxi_zones dz ON r.dropoff_location_id = dz.LocationID
"""

TRIPS_WITH_GLOBAL_MEAN = f"""
SELECT PULocationID AS pickup_location_id, total_amount, {MEAN_FARE_YELLOW} AS mean_total_amount FROM yellow_trips
"""

COUNT_PER_PICKUP_ID = """
SELECT PULocationID AS pickup_location_id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1
ORDER BY trip_count DESC, pickup_location_id NULLS FIRST
"""

COUNT_PER_PAYMENT_TYPE_AND_DATE = """
SELECT payment_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count
FROM yellow_trips GROUP BY 1, 2
"""

BOROUGH_COUNTS = """
SELECT z.Borough AS borough, SUM(c.trip_count)::BIGINT AS trip_count
FROM (SELECT PULocationID AS id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1) c
JOIN taxi_zones z ON c.id = z.LocationID GROUP BY 1
"""

COUNT_REVENUE_PER_FLOOR_BUCKET = f"""
SELECT PULocationID AS pickup_location_id, {FLOOR_BUCKET.format(ts="tpep_pickup_datetime")} AS time_bucket,
       COUNT(*) AS trip_count, {MONEY_SUM} AS total_amount
FROM yellow_trips GROUP BY 1, 2
"""

DISTANCE_SUMMARY = """
SELECT COUNT(*) AS trip_count, AVG(trip_distance) AS mean_distance, STDDEV_SAMP(trip_distance) AS stddev_distance,
       MIN(trip_distance) AS min_distance, MAX(trip_distance) AS max_distance
FROM yellow_trips
"""

GLOBAL_MEAN_FARE = f"SELECT {MEAN_FARE_YELLOW} AS mean_total_amount"

GLOBAL_FARE_SUM = f"SELECT {MONEY_SUM} AS sum_total_amount FROM yellow_trips"

PICKUP_IDS_POSITIONED = """
SELECT row_number() OVER (ORDER BY trip_count DESC NULLS LAST, pickup_location_id ASC NULLS FIRST) AS position,
       pickup_location_id, trip_count
FROM (SELECT PULocationID AS pickup_location_id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1)
"""

PAYMENT_DATES_POSITIONED = """
SELECT row_number() OVER (ORDER BY payment_type ASC NULLS FIRST, pickup_date DESC NULLS LAST) AS position,
       payment_type, pickup_date, trip_count
FROM (SELECT payment_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count
      FROM yellow_trips GROUP BY 1, 2)
"""

TOP_PICKUP_IDS = """
SELECT row_number() OVER (ORDER BY trip_count DESC, pickup_location_id ASC NULLS FIRST) AS rank,
       pickup_location_id, trip_count
FROM (SELECT PULocationID AS pickup_location_id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1)
ORDER BY rank LIMIT 4
"""


def _zone_counts(table: str, id_col: str) -> str:
    return f"""
SELECT z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone_name, c.trip_count
FROM (SELECT {id_col} AS id, COUNT(*) AS trip_count FROM {table} GROUP BY 1) c
JOIN taxi_zones z ON c.id = z.LocationID
ORDER BY trip_count DESC, location_id
"""


def _borough_counts(table: str, id_col: str) -> str:
    return f"""
SELECT z.Borough AS borough, COUNT(*) AS trip_count
FROM {table} t JOIN taxi_zones z ON t.{id_col} = z.LocationID
GROUP BY 1 ORDER BY trip_count DESC, borough
"""


def _peak_hours(table: str, ts: str) -> str:
    return f"""
SELECT CAST(hour({ts}) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM {table} WHERE {ts} IS NOT NULL GROUP BY 1 ORDER BY trip_count DESC, pickup_hour LIMIT 4
"""


PICKUPS_PER_ZONE = _zone_counts("yellow_trips", "PULocationID")
PICKUPS_PER_ZONE_HISTORICAL = _zone_counts("historical_trips", "pickup_taxizone_id")
PICKUPS_PER_BOROUGH = _borough_counts("yellow_trips", "PULocationID")
PICKUPS_PER_BOROUGH_HISTORICAL = _borough_counts("historical_trips", "pickup_taxizone_id")
BUSIEST_HOURS = _peak_hours("yellow_trips", "tpep_pickup_datetime")
BUSIEST_HOURS_HISTORICAL = _peak_hours("historical_trips", "pickup_datetime")

PICKUPS_PER_ZONE_AND_HOUR = """
SELECT z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone_name,
       CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3, 4
"""

BUSIEST_ZONES_PER_HOUR = f"""
SELECT pickup_hour, CAST(zone_rank AS INTEGER) AS zone_rank, location_id, borough, zone_name, trip_count
FROM (SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_count DESC, location_id) AS zone_rank
      FROM ({PICKUPS_PER_ZONE_AND_HOUR}))
WHERE zone_rank <= 4
"""

PICKUPS_PER_BOROUGH_AND_DAY = """
SELECT z.Borough AS borough, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2
"""

DISTANCE_SUMMARY_WITH_THRESHOLD = """
SELECT COUNT(*) AS trip_count, 30 AS threshold, AVG(trip_distance) AS mean_distance,
       STDDEV_SAMP(trip_distance) AS stddev_distance, MIN(trip_distance) AS min_distance,
       MAX(trip_distance) AS max_distance
FROM yellow_trips
"""

LONG_TRIPS_PER_HOUR = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM yellow_trips WHERE trip_distance >= 30 GROUP BY 1
"""

SHORT_TRIPS_PER_HOUR = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM yellow_trips WHERE trip_distance < 30 GROUP BY 1
"""

LENGTH_CLASSES_PER_HOUR = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) FILTER (WHERE trip_distance >= 30) AS long_count,
       COUNT(*) FILTER (WHERE trip_distance < 30) AS short_count,
       COUNT(*) FILTER (WHERE trip_distance IS NULL) AS null_count
FROM yellow_trips GROUP BY 1
"""

LENGTH_CLASSES_PER_BOROUGH = """
SELECT z.Borough AS borough,
       COUNT(*) FILTER (WHERE t.trip_distance >= 30) AS long_count,
       COUNT(*) FILTER (WHERE t.trip_distance < 30) AS short_count,
       COUNT(*) AS trip_count
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1
"""


def _routes(where: str) -> str:
    return f"""
SELECT r.pickup_location_id, r.dropoff_location_id, pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone, r.trip_count
FROM (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, COUNT(*) AS trip_count
      FROM yellow_trips WHERE {where} GROUP BY 1, 2) r
JOIN taxi_zones pu ON r.pickup_location_id = pu.LocationID
JOIN taxi_zones dz ON r.dropoff_location_id = dz.LocationID
"""


LONG_TRIP_ROUTES = _routes("trip_distance >= 30")
SHORT_TRIP_ROUTES = _routes("trip_distance < 30")

ROUTES_PER_LENGTH_CLASS = """
SELECT r.is_long, r.pickup_location_id, r.dropoff_location_id, pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       r.trip_count
FROM (SELECT trip_distance >= 30 AS is_long, PULocationID AS pickup_location_id,
             DOLocationID AS dropoff_location_id, COUNT(*) AS trip_count
      FROM yellow_trips WHERE trip_distance IS NOT NULL GROUP BY 1, 2, 3) r
JOIN taxi_zones pu ON r.pickup_location_id = pu.LocationID
JOIN taxi_zones dz ON r.dropoff_location_id = dz.LocationID
"""

TOP_ROUTES_PER_LENGTH_CLASS = f"""
SELECT is_long, CAST(route_rank AS INTEGER) AS route_rank, pickup_location_id, dropoff_location_id,
       pickup_zone, dropoff_zone, trip_count
FROM (SELECT *, row_number() OVER (PARTITION BY is_long
                                   ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id) AS route_rank
      FROM ({ROUTES_PER_LENGTH_CLASS}))
WHERE route_rank <= 3
"""

DISTINCT_ROUTES_PER_DATE = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count,
       COUNT(DISTINCT (PULocationID, DOLocationID)) AS route_count
FROM yellow_trips GROUP BY 1
"""

TRIPS_PER_RATE_CODE = """
SELECT RatecodeID AS rate_code, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1
"""

TRIPS_PER_PAYMENT_TYPE = """
SELECT payment_type, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1
"""

TRIPS_PER_PAYMENT_SPELLING = """
SELECT payment_type, COUNT(*) AS trip_count FROM historical_trips GROUP BY 1
"""

TRIPS_PER_RATE_CODE_AND_HOUR = """
SELECT RatecodeID AS rate_code, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM yellow_trips GROUP BY 1, 2
"""


def _floor_buckets(table: str, ts: str, id_col: str) -> str:
    return f"""
SELECT c.pickup_location_id, c.time_bucket, c.trip_count, c.total_amount, z.Borough AS borough, z.Zone AS zone_name
FROM (SELECT {id_col} AS pickup_location_id, {FLOOR_BUCKET.format(ts=ts)} AS time_bucket,
             COUNT(*) AS trip_count, {MONEY_SUM} AS total_amount
      FROM {table} WHERE passenger_count < 3 GROUP BY 1, 2) c
JOIN taxi_zones z ON c.pickup_location_id = z.LocationID
"""


SHAREABLE_BUCKETS = _floor_buckets("yellow_trips", "tpep_pickup_datetime", "PULocationID")
SHAREABLE_BUCKETS_HISTORICAL = _floor_buckets("historical_trips", "pickup_datetime", "pickup_taxizone_id")

SHAREABLE_BUCKET_IMPACT = f"""
SELECT *, {_impact_columns("trip_count", "0.3", MEAN_FARE_YELLOW)} FROM ({SHAREABLE_BUCKETS})
"""


def _shareable_total(g: str) -> str:
    return f"""
SELECT CASE WHEN n > 0 THEN {_impact("n", g, MEAN_FARE_YELLOW)} END AS grand_total
FROM (SELECT COUNT(*) AS n FROM yellow_trips t
      WHERE t.passenger_count < 3 AND t.PULocationID IN (SELECT LocationID FROM taxi_zones))
"""


SHAREABLE_GRAND_TOTAL = _shareable_total("0.3")
PROPOSAL_GRAND_TOTAL = _shareable_total("0.05")

GRAND_TOTAL_PER_SHARE = f"""
SELECT g AS groupable_share, CASE WHEN n > 0 THEN {_impact("n", "g", MEAN_FARE_YELLOW)} END AS grand_total
FROM (SELECT COUNT(*) AS n FROM yellow_trips t
      WHERE t.passenger_count < 3 AND t.PULocationID IN (SELECT LocationID FROM taxi_zones)),
     (SELECT CAST(unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30]) AS DOUBLE) AS g)
"""

SHAREABLE_IMPACT_PER_BOROUGH = f"""
SELECT borough, bucket_count, trip_count, {_impact("trip_count", "0.3", MEAN_FARE_YELLOW)} AS total_impact
FROM (SELECT borough, COUNT(*) AS bucket_count, SUM(trip_count)::BIGINT AS trip_count
      FROM ({SHAREABLE_BUCKETS}) GROUP BY 1)
"""


def _nearest_buckets(table: str, ts: str, id_col: str) -> str:
    return f"""
SELECT c.pickup_location_id, {LABEL.format(b="c.bucket_id")} AS time_bucket, c.trip_count, c.total_amount,
       z.Borough AS borough, z.Zone AS zone_name
FROM (SELECT {id_col} AS pickup_location_id, {NEAREST_ID.format(ts=ts)} AS bucket_id,
             COUNT(*) AS trip_count, {MONEY_SUM} AS total_amount
      FROM {table} GROUP BY 1, 2) c
JOIN taxi_zones z ON c.pickup_location_id = z.LocationID
"""


EXPORT_BUCKETS = _nearest_buckets("historical_trips", "pickup_datetime", "pickup_taxizone_id")
EXPORT_BUCKETS_CURRENT_LAYOUT = _nearest_buckets("yellow_trips", "tpep_pickup_datetime", "PULocationID")

EXPORT_BUCKET_IMPACT = f"""
SELECT *, {_impact_columns("trip_count", "0.05", MEAN_FARE_HISTORICAL)} FROM ({EXPORT_BUCKETS})
"""

EXPORT_BUCKET_IMPACT_CURRENT_LAYOUT = f"""
SELECT *, {_impact_columns("trip_count", "0.05", MEAN_FARE_YELLOW)} FROM ({EXPORT_BUCKETS_CURRENT_LAYOUT})
"""

EXPORT_GRAND_TOTAL = f"""
SELECT CASE WHEN n > 0 THEN {_impact("n", "0.05", MEAN_FARE_HISTORICAL)} END AS grand_total
FROM (SELECT COUNT(*) AS n FROM historical_trips
      WHERE pickup_taxizone_id IN (SELECT LocationID FROM taxi_zones))
"""

EXPORT_IMPACT_PER_MONTH = f"""
SELECT bucket_month, trip_count, {_impact("trip_count", "0.05", MEAN_FARE_HISTORICAL)} AS total_impact
FROM (SELECT substr(time_bucket, 1, 7) AS bucket_month, SUM(trip_count)::BIGINT AS trip_count
      FROM ({EXPORT_BUCKETS}) GROUP BY 1)
"""

EXPORT_FILE_ROWS = f"""
SELECT pickup_location_id AS pickup_taxizone_id, trip_count AS total_trips, total_amount, time_bucket,
       borough AS Borough, zone_name AS Zone, grouped_rides AS groupedRides,
       accepted_impact AS acceptedGroupedRidesEconomicImpact,
       rejected_impact AS rejectedGroupedRidesEconomicImpact, total_impact AS totalImpact
FROM ({EXPORT_BUCKET_IMPACT})
"""

TRIPS_PER_YEAR_AND_CAB = f"""
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, cab_type, COUNT(*) AS trip_count,
       {MONEY_SUM} AS total_amount
FROM historical_trips GROUP BY 1, 2
"""

REPEATED_ROWS_PER_DATE = """
SELECT pickup_date, SUM(copies)::BIGINT AS stored_rows, COUNT(*) AS distinct_rows,
       (SUM(copies) - COUNT(*))::BIGINT AS repeated_rows
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS copies
      FROM yellow_trips GROUP BY ALL_COLUMNS)
GROUP BY 1
""".replace(
    "ALL_COLUMNS",
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount",
)

UNMATCHED_ZONE_IDS = f"""
SELECT 'pickup' AS role, PULocationID AS location_id, COUNT(*) AS trip_count, {MONEY_SUM} AS total_amount
FROM yellow_trips t WHERE NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = t.PULocationID)
GROUP BY 2
UNION ALL
SELECT 'dropoff' AS role, DOLocationID AS location_id, COUNT(*) AS trip_count, {MONEY_SUM} AS total_amount
FROM yellow_trips t WHERE NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = t.DOLocationID)
GROUP BY 2
"""

STREAM_EXPORT_RUNNING_TOTAL = f"""
SELECT n AS trip_count, {MEAN_FARE_HISTORICAL} AS mean_total_amount,
       CASE WHEN {MEAN_FARE_HISTORICAL} IS NOT NULL THEN {_impact("n", "0.05", MEAN_FARE_HISTORICAL)} END
           AS grand_total
FROM (SELECT COUNT(*) AS n FROM historical_trips
      WHERE pickup_taxizone_id IN (SELECT LocationID FROM taxi_zones))
"""

EPOCH_SECONDS = "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {ts})"

DURATION_PER_HOUR = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count, COUNT(d) AS timed_count,
       CAST(SUM(d) AS DOUBLE) / CAST(COUNT(d) AS DOUBLE) AS mean_seconds, MIN(d) AS min_seconds, MAX(d) AS max_seconds,
       COUNT(*) FILTER (WHERE d < 0) AS negative_count, COUNT(*) FILTER (WHERE d >= 86400) AS day_or_longer_count
FROM (SELECT *, {EPOCH_SECONDS.format(ts="tpep_dropoff_datetime")} - {EPOCH_SECONDS.format(ts="tpep_pickup_datetime")} AS d
      FROM yellow_trips)
GROUP BY 1
"""

PICKUPS_PER_SERVICE_CLASS = """
SELECT z.service_zone, COUNT(*) AS zone_count, SUM(c.trip_count)::BIGINT AS trip_count
FROM (SELECT PULocationID AS id, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1) c
JOIN taxi_zones z ON c.id = z.LocationID GROUP BY 1
"""

SHAREABLE_BUCKET_SIZES = f"""
SELECT trip_count AS bucket_size, COUNT(*) AS bucket_count, SUM(trip_count)::BIGINT AS trip_count
FROM ({SHAREABLE_BUCKETS}) GROUP BY 1
"""

# The same results in the order the analyses return them.
LONG_TRIPS_PER_HOUR_RANKED = LONG_TRIPS_PER_HOUR + "ORDER BY trip_count DESC, pickup_hour\n"
SHORT_TRIPS_PER_HOUR_RANKED = SHORT_TRIPS_PER_HOUR + "ORDER BY trip_count DESC, pickup_hour\n"
LONG_TRIP_ROUTES_RANKED = LONG_TRIP_ROUTES + "ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id\n"
SHORT_TRIP_ROUTES_RANKED = SHORT_TRIP_ROUTES + "ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id\n"
TOP_ROUTES_PER_LENGTH_CLASS_RANKED = TOP_ROUTES_PER_LENGTH_CLASS + "ORDER BY is_long, route_rank\n"
BUSIEST_ZONES_PER_HOUR_RANKED = BUSIEST_ZONES_PER_HOUR + "ORDER BY pickup_hour, zone_rank\n"
TRIPS_PER_RATE_CODE_RANKED = TRIPS_PER_RATE_CODE + "ORDER BY trip_count DESC, rate_code NULLS FIRST\n"
TRIPS_PER_PAYMENT_TYPE_RANKED = TRIPS_PER_PAYMENT_TYPE + "ORDER BY trip_count DESC, payment_type NULLS FIRST\n"
TRIPS_PER_PAYMENT_SPELLING_RANKED = TRIPS_PER_PAYMENT_SPELLING + "ORDER BY trip_count DESC, payment_type NULLS FIRST\n"
PAYMENT_TRENDS = COUNT_PER_PAYMENT_TYPE_AND_DATE + "ORDER BY payment_type NULLS FIRST, pickup_date DESC NULLS LAST\n"
TRIPS_PER_RATE_CODE_AND_HOUR_RANKED = (
    TRIPS_PER_RATE_CODE_AND_HOUR + "ORDER BY rate_code NULLS FIRST, trip_count DESC, pickup_hour\n"
)
_BY_REVENUE = "ORDER BY total_amount DESC NULLS LAST, pickup_location_id, time_bucket NULLS FIRST\n"
_BY_IMPACT = "ORDER BY total_impact DESC NULLS LAST, pickup_location_id, time_bucket NULLS FIRST\n"
SHAREABLE_BUCKETS_RANKED = SHAREABLE_BUCKETS + _BY_REVENUE
SHAREABLE_BUCKETS_HISTORICAL_RANKED = SHAREABLE_BUCKETS_HISTORICAL + _BY_REVENUE
SHAREABLE_BUCKET_IMPACT_RANKED = SHAREABLE_BUCKET_IMPACT + _BY_REVENUE
EXPORT_BUCKETS_RANKED = EXPORT_BUCKETS + _BY_REVENUE
EXPORT_BUCKET_IMPACT_RANKED = EXPORT_BUCKET_IMPACT + _BY_IMPACT
EXPORT_BUCKET_IMPACT_CURRENT_LAYOUT_RANKED = EXPORT_BUCKET_IMPACT_CURRENT_LAYOUT + _BY_IMPACT
TRIPS_PER_YEAR_AND_CAB_RANKED = TRIPS_PER_YEAR_AND_CAB + "ORDER BY pickup_year NULLS FIRST, cab_type\n"
DISTINCT_ROUTES_PER_DATE_RANKED = DISTINCT_ROUTES_PER_DATE + "ORDER BY pickup_date\n"
LENGTH_CLASSES_PER_HOUR_RANKED = LENGTH_CLASSES_PER_HOUR + "ORDER BY pickup_hour\n"
PICKUPS_PER_BOROUGH_AND_DAY_RANKED = PICKUPS_PER_BOROUGH_AND_DAY + "ORDER BY borough, pickup_date\n"
LENGTH_CLASSES_PER_BOROUGH_RANKED = LENGTH_CLASSES_PER_BOROUGH + "ORDER BY long_count DESC, borough\n"
GRAND_TOTAL_PER_SHARE_RANKED = GRAND_TOTAL_PER_SHARE + "ORDER BY groupable_share\n"
SHAREABLE_IMPACT_PER_BOROUGH_RANKED = SHAREABLE_IMPACT_PER_BOROUGH + "ORDER BY total_impact DESC NULLS LAST, borough\n"
EXPORT_IMPACT_PER_MONTH_RANKED = EXPORT_IMPACT_PER_MONTH + "ORDER BY bucket_month NULLS FIRST\n"
UNMATCHED_ZONE_IDS_RANKED = f"SELECT * FROM ({UNMATCHED_ZONE_IDS}) ORDER BY role, location_id NULLS FIRST\n"
REPEATED_ROWS_PER_DATE_RANKED = REPEATED_ROWS_PER_DATE + "ORDER BY pickup_date\n"
PICKUPS_PER_SERVICE_CLASS_RANKED = PICKUPS_PER_SERVICE_CLASS + "ORDER BY trip_count DESC, service_zone\n"
SHAREABLE_BUCKET_SIZES_RANKED = SHAREABLE_BUCKET_SIZES + "ORDER BY bucket_size\n"
DURATION_PER_HOUR_RANKED = DURATION_PER_HOUR + "ORDER BY pickup_hour\n"

FARE_COMPONENTS_PER_PAYMENT_TYPE = "SELECT payment_type, COUNT(*) AS trip_count, " + ", ".join(
    MONEY_SUM.replace("total_amount", c) + f" AS {c}"
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")
) + "\nFROM yellow_trips GROUP BY 1 ORDER BY trip_count DESC, payment_type NULLS FIRST\n"

AIRPORT_PICKUPS_PER_DAY = """
SELECT z.LocationID AS location_id, z.Zone AS zone_name, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
       COUNT(*) AS trip_count
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE z.service_zone = 'Airports'
GROUP BY 1, 2, 3 ORDER BY pickup_date, location_id
"""

SHAREABLE_ROUTE_BUCKETS = f"""
SELECT c.pickup_location_id, c.dropoff_location_id, c.time_bucket, pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       c.trip_count, c.total_amount
FROM (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
             {FLOOR_BUCKET.format(ts="tpep_pickup_datetime")} AS time_bucket,
             COUNT(*) AS trip_count, {MONEY_SUM} AS total_amount
      FROM yellow_trips WHERE passenger_count < 3 GROUP BY 1, 2, 3) c
JOIN taxi_zones pu ON c.pickup_location_id = pu.LocationID
JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id, time_bucket NULLS FIRST
"""

SHAREABLE_ROUTE_GRAND_TOTAL = f"""
SELECT COUNT(*) AS shared_bucket_count, COALESCE(SUM(trip_count), 0) AS shared_trip_count,
       CASE WHEN SUM(trip_count) > 0 THEN {_impact("SUM(trip_count)", "0.3", MEAN_FARE_YELLOW)} END AS grand_total
FROM (SELECT PULocationID, DOLocationID, {FLOOR_BUCKET.format(ts="tpep_pickup_datetime")} AS time_bucket,
             COUNT(*) AS trip_count
      FROM yellow_trips
      WHERE passenger_count < 3
        AND PULocationID IN (SELECT LocationID FROM taxi_zones)
        AND DOLocationID IN (SELECT LocationID FROM taxi_zones)
      GROUP BY 1, 2, 3
      HAVING COUNT(*) >= 2)
"""

MEDIAN_WAIT_PER_ZONE_AND_HOUR_RANKED = """
WITH pickups AS (SELECT DISTINCT PULocationID AS id, tpep_pickup_datetime AS t FROM yellow_trips),
     dropoffs AS (SELECT DOLocationID AS id, tpep_dropoff_datetime AS t FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     waits AS (SELECT d.id, d.t, COALESCE(date_diff('second', d.t, p.t)::DOUBLE, 'infinity'::DOUBLE) AS wait
               FROM dropoffs d ASOF LEFT JOIN pickups p ON d.id = p.id AND d.t <= p.t)
SELECT LocationID AS location_id, Zone AS zone_name, hour(t) AS dropoff_hour, COUNT(*) AS dropoff_count,
       NULLIF(list_sort(list(wait))[(COUNT(*) + 1) // 2], 'infinity'::DOUBLE) AS median_wait_seconds
FROM waits JOIN taxi_zones ON id = LocationID
GROUP BY 1, 2, 3
ORDER BY 1, 3
"""

UNUSUAL_HOURS = """
WITH past AS (SELECT PULocationID AS id, hour(tpep_pickup_datetime) AS h, COUNT(*)::DOUBLE / 14 AS expected
              FROM yellow_trips
              WHERE tpep_pickup_datetime >= '2018-01-01' AND tpep_pickup_datetime < '2018-01-15'
              GROUP BY 1, 2),
     watched AS (SELECT PULocationID AS id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, COUNT(*) AS n
                 FROM yellow_trips
                 WHERE tpep_pickup_datetime >= '2018-01-15' AND tpep_pickup_datetime < '2018-02-01'
                 GROUP BY 1, 2)
SELECT LocationID AS location_id, Zone AS zone_name, hour_start, COALESCE(expected, 0) AS expected_trips
FROM watched
JOIN taxi_zones ON watched.id = LocationID
LEFT JOIN past ON past.id = watched.id AND h = hour(hour_start)
WHERE n >= 5 AND n > COALESCE(expected, 0) + 3 * sqrt(COALESCE(expected, 0))
"""

TAXIS_NEEDED_PER_DATE = """
WITH trips AS (SELECT DISTINCT * FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     moves AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, PULocationID AS id, tpep_pickup_datetime AS t, 1 AS taken FROM trips
               UNION ALL
               SELECT CAST(tpep_pickup_datetime AS DATE), DOLocationID, tpep_dropoff_datetime, -1 FROM trips WHERE DOLocationID IS NOT NULL),
     ahead AS (SELECT d, id, taken, SUM(taken) OVER (PARTITION BY d, id ORDER BY t) AS n FROM moves),
     per_zone AS (SELECT d, id, COUNT(*) FILTER (taken = 1) AS trips, GREATEST(MAX(n), 0) AS taxis FROM ahead GROUP BY 1, 2)
SELECT d AS trip_date, SUM(trips)::BIGINT AS trip_count, SUM(taxis)::BIGINT AS taxis_needed FROM per_zone GROUP BY 1 ORDER BY 1
"""

RELEASED_TRIPS = """
WITH trips AS (SELECT DISTINCT * FROM yellow_trips),
     placed AS (SELECT t.*, CAST(tpep_pickup_datetime AS DATE) AS d, hour(tpep_pickup_datetime)::INT AS h, p.Borough AS pb, q.Borough AS qb
                FROM trips t JOIN taxi_zones p ON PULocationID = p.LocationID JOIN taxi_zones q ON DOLocationID = q.LocationID),
     first AS (SELECT *, COUNT(*) OVER (PARTITION BY PULocationID, DOLocationID, d, h) >= 10 AS zone_hour FROM placed),
     second AS (SELECT *, NOT zone_hour AND COUNT(*) OVER (PARTITION BY zone_hour, PULocationID, DOLocationID, d) >= 10 AS zone_day FROM first),
     third AS (SELECT *, COUNT(*) OVER (PARTITION BY zone_hour OR zone_day, pb, qb, d) >= 10 AS borough_day FROM second)
SELECT CASE WHEN zone_hour THEN 'zone hour' WHEN zone_day THEN 'zone day' ELSE 'borough day' END AS detail, d AS pickup_date,
       CASE WHEN zone_hour THEN h END AS pickup_hour,
       CASE WHEN zone_hour OR zone_day THEN PULocationID END AS pickup_location_id,
       CASE WHEN zone_hour OR zone_day THEN DOLocationID END AS dropoff_location_id,
       pb AS pickup_borough, qb AS dropoff_borough, trip_distance, payment_type, total_amount
FROM third WHERE zone_hour OR zone_day OR borough_day
"""
