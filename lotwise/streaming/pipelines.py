"""Stream pipelines: each takes streaming (and static) DataFrames and returns
the records to publish.  They reuse the batch plans' operators, so a stream
and a batch over the same rows agree on what they compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.codecs import category_counts, encode_json, hour_key, is_json_document
from lotwise.functions.envelopes import SPACE_KEY_SCHEMA, SPACE_VALUE_SCHEMA, wrap
from lotwise.functions.routing import SENSOR_RULES, route
from lotwise.operators.aggregates import windowed
from lotwise.operators.joins import lookup
from lotwise.plans.activity import VEHICLE_TYPES
from lotwise.plans.capture import activity_records_to_rows
from lotwise.plans.sensors import decode_readings
from lotwise.plans.vehicles import decode_versions, tracked_alerts, version_join
from lotwise.sinks.topics import stream_records
from lotwise.sources.tables import active_sensors

# Lateness allowed on event time before rows are dropped and state evicted.
WATERMARK_DELAY = "1 minute"


def activity_events(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Activity records decoded, with second-truncated event time and a watermark."""
    return activity_records_to_rows(records).withWatermark("event_time", delay)


def vehicle_versions(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Vehicle change records decoded, with a watermark on their version time."""
    return decode_versions(records).withWatermark("updated_time", delay)


def alert_records(activity_records: DataFrame, vehicle_records: DataFrame) -> DataFrame:
    """Alerts keyed by activity id, with the alert as JSON value."""
    alerts = tracked_alerts(activity_events(activity_records), vehicle_versions(vehicle_records))
    value = encode_json("vehicle_id", "license_plate", "parking_lot_id",
                        F.col("event_time").alias("timestamp"), "activity_type", "owner_id")
    return stream_records(alerts.select(F.col("activity_log_id").alias("key"), value.alias("value")),
                          "tracked_vehicles")


def version_matches(activity_records: DataFrame, vehicle_records: DataFrame) -> DataFrame:
    """Each activity with every vehicle version updated within the 30 days before it.

    An activity without any is given once, with nulls, as soon as the watermark
    has passed it and no version can come any more.
    """
    return version_join(activity_events(activity_records), vehicle_versions(vehicle_records), how="left")


def hourly_counts(activity_records: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Car, motorbike and truck counts per event-time hour, joined to the
    vehicle table as it is when each micro-batch runs."""
    events = activity_events(activity_records)
    typed = lookup(events, vehicles.select(F.col("id").alias("vehicle_id"), "vehicle_type"), "vehicle_id")
    return windowed(typed, "event_time", category_counts("vehicle_type", VEHICLE_TYPES), end="window_end")


def count_records(counts: DataFrame) -> DataFrame:
    """Hourly counts keyed by hour start text, counts as JSON value."""
    return stream_records(counts.select(hour_key("window_start").alias("key"),
                                        encode_json(*VEHICLE_TYPES).alias("value")),
                          "parking_lot_vehicle")


def visit_count_records(activity_records: DataFrame) -> DataFrame:
    """Running visit count per lot as JSON records, for update mode."""
    counts = activity_events(activity_records).groupBy("parking_lot_id").agg(
        F.count(F.lit(1)).alias("visit_count"))
    return stream_records(counts.select(F.col("parking_lot_id").alias("key"),
                                        encode_json("parking_lot_id", "visit_count").alias("value")),
                          "parking_lot_agg")


def routed_messages(messages: DataFrame, rules=SENSOR_RULES, topic: str = "sensors") -> DataFrame:
    """Device messages that the rules send to ``topic``, as records timed by receipt."""
    return stream_records(route(messages, "mqtt_topic", rules).where(F.col("topic") == topic).select(
        F.lit(None).cast("string").alias("key"), F.col("payload").alias("value"), "received_at"),
        topic, key=None, time_col="received_at")


def space_state_records(sensor_records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of active sensors as state records keyed by space id; a null
    vehicle is left out of the JSON value."""
    readings = decode_readings(sensor_records.withColumnRenamed("value", "payload"))
    joined = readings.join(active_sensors(sensors), "id", "inner")
    value = encode_json("vehicle_id", "state", "updated_at")
    return stream_records(joined.select(F.col("parking_space_id").alias("key"), value.alias("value"),
                                        "timestamp"),
                          "parking_space_state_raw", time_col="timestamp")


def envelope_records(raw_records: DataFrame, on_reject: str = "error") -> DataFrame:
    """Raw state records wrapped in key and value envelopes.

    The value is spliced in as sent, in its own field order.  A key that is
    not an integer or a value that is not JSON fails the query by default;
    with ``on_reject="drop"`` such records are left out.
    """
    key_text = F.col("key").cast("string")
    value_text = F.col("value").cast("string")
    ident = key_text.try_cast("long")
    valid = ident.isNotNull() & is_json_document(value_text)
    key_env = wrap(F.to_json(F.struct(ident.alias("id"))), SPACE_KEY_SCHEMA)
    value_env = wrap(value_text, SPACE_VALUE_SCHEMA)
    if on_reject == "error":
        key_env = F.when(~valid, F.raise_error(F.concat(F.lit("cannot wrap record with key "),
                                                        F.coalesce(key_text, F.lit("null")))))\
            .otherwise(key_env)
        rows = raw_records
    else:
        rows = raw_records.where(valid)
    # The key envelope is the record key; records are partitioned by space id.
    return rows.select(key_env.cast("binary").alias("key"), value_env.cast("binary").alias("value"),
                       F.lit("parking_space_state").alias("topic"),
                       F.pmod(F.hash(key_text.cast("binary")), F.lit(3)).cast("int").alias("partition"),
                       F.lit(None).cast("long").alias("offset"), F.col("timestamp"))


def envelope_rejects(raw_records: DataFrame) -> DataFrame:
    """Raw state records that cannot be wrapped (key not an integer, value
    not JSON), kept apart instead of failing the envelope query."""
    key_text = F.col("key").cast("string")
    valid = key_text.try_cast("long").isNotNull() & is_json_document(F.col("value").cast("string"))
    return raw_records.where(~F.coalesce(valid, F.lit(False)))
