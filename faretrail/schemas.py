"""Column layouts of the inputs and the canonical names used by every analysis."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of the current (2018) trip layout and their declared types.
TRIP_LAYOUT = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Current-layout field -> canonical column, for the eight fields the analyses read.
TRIP_CANONICAL = {
    "tpep_pickup_datetime": "pickup_ts",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "RatecodeID": "rate_code",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "payment_type": "payment_type",
    "total_amount": "total_amount",
}

# Further current-layout fields an analysis may ask for, with their canonical names.
TRIP_EXTRA_CANONICAL = {
    "tpep_dropoff_datetime": "dropoff_ts",
    "VendorID": "vendor_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "fare_amount": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
}

# Historical-layout field -> (canonical column, Spark type name).
HISTORICAL_CANONICAL = {
    "pickup_datetime": ("pickup_ts", "timestamp_ntz"),
    "pickup_taxizone_id": ("pickup_location_id", "int"),
    "total_amount": ("total_amount", "double"),
    "passenger_count": ("passenger_count", "int"),
    "trip_distance": ("trip_distance", "double"),
    "rate_code_id": ("rate_code", "int"),
    "dropoff_taxizone_id": ("dropoff_location_id", "int"),
    "payment_type": ("payment_type", "string"),
    "cab_type": ("cab_type", "string"),
    "trip_id": ("trip_id", "bigint"),
    "pickup_longitude": ("pickup_longitude", "double"),
    "pickup_latitude": ("pickup_latitude", "double"),
    "dropoff_longitude": ("dropoff_longitude", "double"),
    "dropoff_latitude": ("dropoff_latitude", "double"),
}

# The three historical fields the ride-sharing export needs.
HISTORICAL_CORE = ("pickup_datetime", "pickup_taxizone_id", "total_amount")

# The zone lookup as stored, and its canonical names.
ZONE_LAYOUT = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

ZONE_CANONICAL = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}
