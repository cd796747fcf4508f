"""Declared schemas of the input tables.

Times are wall-clock with no zone (``timestamp_ntz``), so an hour skipped by
daylight saving is an ordinary hour.
"""

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("medallion", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_zone_id", T.IntegerType()),
        T.StructField("dropoff_zone_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("meter_message", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("registry_id", T.LongType()),
        T.StructField("model_key", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("params", T.StringType()),
        T.StructField("artifact", T.BinaryType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_key", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("pickup_zone_id", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("target_pickup_datetime", T.TimestampNTZType()),
        T.StructField("forecasted_pickups", T.DoubleType()),
        T.StructField("target_pickups", T.LongType()),
    ]
)

OBJECT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

OBJECT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)
