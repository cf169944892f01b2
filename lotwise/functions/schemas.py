"""Declared record schemas of the feeds.

Ids are 64-bit throughout; the feeds' JSON carries them as integers.
"""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

# Activity record as the id-cursor capture publishes it: time in epoch ms.
ACTIVITY_RECORD = StructType([
    StructField("id", LongType()),
    StructField("activity_type", StringType()),
    StructField("vehicle_id", LongType()),
    StructField("timestamp", LongType()),
    StructField("parking_lot_id", IntegerType()),
])

# Vehicle change record as the time-and-id capture publishes it.
VEHICLE_RECORD = StructType([
    StructField("id", LongType()),
    StructField("license_plate", StringType()),
    StructField("vehicle_type", StringType()),
    StructField("created_at", LongType()),
    StructField("updated_at", LongType()),
    StructField("is_tracked", BooleanType()),
    StructField("owner_id", LongType()),
])

# The vehicle fields the downstream jobs read (created_at is never used).
VEHICLE_VERSION = StructType([f for f in VEHICLE_RECORD.fields if f.name != "created_at"])

# Sensor reading as devices send it; created_at stays text.
SENSOR_READING = StructType([
    StructField("id", StringType()),
    StructField("vehicle_id", LongType()),
    StructField("state", StringType()),
    StructField("created_at", StringType()),
])

# Columns of a topic record, as a broker source delivers them.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])
