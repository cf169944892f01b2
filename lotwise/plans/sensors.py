"""Device messages to parking-space states.

Raw messages are routed by topic name, decoded, joined to the active
sensors and turned into space state records.  Records are wrapped in
self-describing envelopes for the table sink, folded into the space table,
and summarised for monitoring.  The arrival order of a record is its
message's receive time, then its payload bytes; it is carried with every
record so that the last change per space is well defined however the
records were shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.codecs import (computed_once, field_absent_or_null, field_has_type,
                                      field_type, format_wire_time, is_json_document, is_json_object,
                                      json_object, parse_wire_time, with_json)
from lotwise.functions.envelopes import (SPACE_KEY_FIELDS, SPACE_KEY_SCHEMA, SPACE_VALUE_FIELDS,
                                         SPACE_VALUE_SCHEMA, envelope_type, payload_complete, wrap)
from lotwise.functions.routing import SENSOR_RULES, route, route_topic, unrouted
from lotwise.functions.schemas import SENSOR_READING
from lotwise.operators.aggregates import approx_distinct, windowed
from lotwise.operators.latest import apply_updates, latest_per_key, upsert
from lotwise.operators.sequences import with_neighbour
from lotwise.session import shared_folder, use_utc
from lotwise.sinks.tables import write_split
from lotwise.sources.tables import (PARKING_SPACE, SENSOR_FEED, SENSOR_REGISTRY, VEHICLE_REGISTRY,
                                    active_sensors as keep_active, read_table)

RECORD_COLUMNS = ["parking_space_id", "vehicle_id", "state", "updated_at"]


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, SENSOR_FEED)


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SENSOR_REGISTRY)


# --- routing and decoding ----------------------------------------------------

def sensor_message_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device messages routed to topics by the gateway's rule; unmatched messages drop."""
    return route(_feed(spark, base_dir)).select("received_at", "client_id", "payload", "topic")


_ROUTED = "regexp_full_match(mqtt_topic, 'sensors*')"

SENSOR_MESSAGE_ROUTING_SQL = f"""
SELECT received_at AT TIME ZONE 'UTC' AS received_at, client_id, payload, 'sensors' AS topic
FROM sensor_feed WHERE {_ROUTED}
"""


def unrouted_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device topic names the routing rule drops, with message and device counts and time range."""
    dropped = unrouted(_feed(spark, base_dir))
    return dropped.groupBy("mqtt_topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("client_id").alias("clients"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))


UNROUTED_TOPIC_COUNTS_SQL = f"""
SELECT mqtt_topic, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
       min(received_at) AT TIME ZONE 'UTC' AS first_received, max(received_at) AT TIME ZONE 'UTC' AS last_received
FROM sensor_feed WHERE NOT {_ROUTED} GROUP BY 1
"""


def sensor_gateway_daily_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and day: messages, routed messages and malformed payloads."""
    feed = _feed(spark, base_dir)
    routed = route_topic("mqtt_topic", SENSOR_RULES).isNotNull()
    malformed = ~is_json_object(json_object("payload"), "payload")
    return feed.groupBy("client_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(routed).cast("long").alias("routed"),
        F.count_if(malformed).cast("long").alias("malformed"))


SENSOR_GATEWAY_DAILY_MESSAGES_SQL = f"""
WITH s AS (SELECT *, CASE WHEN json_valid(decode(payload)) THEN decode(payload) END AS v FROM sensor_feed)
SELECT client_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE {_ROUTED}) AS BIGINT) AS routed,
       CAST(count(*) FILTER (WHERE coalesce(json_type(v) <> 'OBJECT', true)) AS BIGINT) AS malformed
FROM s GROUP BY 1, 2
"""


def decode_readings(messages: DataFrame) -> DataFrame:
    """Messages with payload fields ``id``, ``vehicle_id``, ``state`` and the
    reading time ``updated_at`` (the payload's ``created_at`` text)."""
    return (with_json(messages, "__r", "payload", SENSOR_READING)
            .withColumn("id", F.col("__r.id")).withColumn("vehicle_id", F.col("__r.vehicle_id"))
            .withColumn("state", F.col("__r.state")).withColumn("updated_at", F.col("__r.created_at"))
            .drop("__r"))


def sensor_payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device message's payload decoded against the declared reading schema."""
    return decode_readings(_feed(spark, base_dir)).select(
        "received_at", "mqtt_topic", "id", "vehicle_id", "state", "updated_at")


_DECODED_SQL = """
SELECT received_at AT TIME ZONE 'UTC' AS received_at, mqtt_topic, client_id, payload,
  CASE WHEN ok AND json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END AS id,
  CASE WHEN ok AND json_type(v, '$.vehicle_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.vehicle_id') AS BIGINT) END AS vehicle_id,
  CASE WHEN ok AND json_type(v, '$.state') = 'VARCHAR' THEN json_extract_string(v, '$.state') END AS state,
  CASE WHEN ok AND json_type(v, '$.created_at') = 'VARCHAR' THEN json_extract_string(v, '$.created_at') END AS updated_at
FROM (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok
      FROM (SELECT *, CASE WHEN json_valid(decode(payload)) THEN decode(payload) END AS v FROM sensor_feed))
"""

SENSOR_PAYLOAD_DECODE_SQL = f"""
SELECT received_at, mqtt_topic, id, vehicle_id, state, updated_at FROM ({_DECODED_SQL})
"""


def reading_problems(messages: DataFrame) -> DataFrame:
    """Messages with ``rejected``: the payload is not one JSON object, a text
    field is absent, null or not text, or ``vehicle_id`` is present and
    neither null nor an integer."""
    staged = computed_once(messages, __v=json_object("payload"), __one=is_json_document("payload"))
    v = F.col("__v")
    ok = F.col("__one") & is_json_object(v)
    for name in ("id", "state", "created_at"):
        ok = ok & field_has_type(v, name, "string")
    ok = ok & (field_absent_or_null(v, "vehicle_id") | (field_type(v, "vehicle_id") == "BIGINT"))
    return staged.withColumn("rejected", ~F.coalesce(ok, F.lit(False))).drop("__v", "__one")


def sensor_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed device messages whose payload breaks the reading schema, written apart from the accepted ones."""
    checked = reading_problems(route(_feed(spark, base_dir)))
    _, rejected = write_split(checked, "rejected", shared_folder(spark, "sensor-quarantine"))
    return rejected.select("received_at", "client_id", F.col("payload").cast("string").alias("payload"))


SENSOR_FEED_QUARANTINE_SQL = f"""
WITH s AS (SELECT *, decode(payload) AS raw FROM sensor_feed WHERE {_ROUTED}),
c AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v FROM s)
SELECT received_at AT TIME ZONE 'UTC' AS received_at, client_id, raw AS payload FROM c
WHERE NOT (coalesce(json_type(v) = 'OBJECT', false)
       AND coalesce(json_type(v, '$.id') = 'VARCHAR', false)
       AND coalesce(json_type(v, '$.state') = 'VARCHAR', false)
       AND coalesce(json_type(v, '$.created_at') = 'VARCHAR', false)
       AND coalesce(json_type(v, '$.vehicle_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true))
"""


LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repaired_readings(messages: DataFrame) -> DataFrame:
    """Messages with ``sensor_id``, ``state``, ``read_at`` and ``vehicle_id`` as they were
    meant, and ``rejected`` where the first three can't be told.

    Sensor ids are trimmed and made upper case, states trimmed and made lower case
    (ASCII letters only).  Reading times are taken in the wire form and as
    ``2026-03-01T08:15:00Z``.
    """
    iso = F.when(F.col("updated_at").rlike(r"\A[0-9-]{10}T[0-9:]{8}Z\z"),
                 F.try_to_timestamp("updated_at", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    read = computed_once(decode_readings(messages), sensor_id=F.translate(F.trim("id"), LOWER, UPPER),
                         __state=F.translate(F.trim("state"), UPPER, LOWER), read_at=F.coalesce(parse_wire_time("updated_at"), iso))
    usable = (F.col("sensor_id") != "") & F.col("__state").isin("in", "out") & F.col("read_at").isNotNull()
    return (read.withColumn("rejected", ~F.coalesce(usable, F.lit(False))).withColumn("state", F.col("__state"))
            .drop("__state", "id", "updated_at"))


def merged_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading, with the number of its messages and the first arrival."""
    return readings.groupBy("sensor_id", "read_at", "state", "vehicle_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("first_received"))


def sensor_readings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """A clean table of readings: repeated messages merged, badly written ids, states and times repaired.
    What can't be repaired goes to a quarantine, as it was received."""
    root = shared_folder(spark, "clean-readings")
    usable, rejected = write_split(repaired_readings(route(_feed(spark, base_dir))), "rejected", f"{root}/checked")
    rejected.select("received_at", "mqtt_topic", "client_id", "payload").write.parquet(f"{root}/quarantine")
    merged_readings(usable).write.parquet(f"{root}/readings")
    return spark.read.parquet(f"{root}/readings")


def sensor_replayed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads received more than once from the same device, with copies and time range."""
    feed = _feed(spark, base_dir)
    groups = feed.groupBy("client_id", "payload").agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return groups.where("copies > 1").select(
        "client_id", F.col("payload").cast("string").alias("payload"), "copies", "first_received",
        "last_received")


SENSOR_REPLAYED_MESSAGES_SQL = """
SELECT client_id, decode(payload) AS payload, CAST(count(*) AS BIGINT) AS copies,
       min(received_at) AT TIME ZONE 'UTC' AS first_received, max(received_at) AT TIME ZONE 'UTC' AS last_received
FROM sensor_feed GROUP BY client_id, payload HAVING count(*) > 1
"""


def sensor_time_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading times converted from wire text to timestamps and back, to the microsecond."""
    readings = decode_readings(_feed(spark, base_dir)).where(F.col("updated_at").isNotNull())
    ts = parse_wire_time("updated_at")
    return readings.select(F.col("updated_at").alias("created_at"), ts.alias("created_ts"),
                           format_wire_time(ts).alias("created_text"))


SENSOR_TIME_CONVERT_SQL = f"""
WITH d AS (SELECT updated_at AS created_at, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS created_ts
           FROM ({_DECODED_SQL}) WHERE updated_at IS NOT NULL)
SELECT created_at, created_ts, strftime(created_ts, '%Y-%m-%d %H:%M:%S.%f') AS created_text FROM d
"""


# --- space state records --------------------------------------------------------

def active_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor table as a lookup dimension: sensors in service only."""
    return keep_active(_registry(spark, base_dir))


ACTIVE_SENSORS_SQL = """
SELECT id, parking_space_id FROM sensor_registry WHERE is_active
"""


def state_records(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of active registered sensors as space state records.

    Messages are routed by topic rule, decoded, and joined to the active
    sensors on the sensor id, byte for byte.  The arrival columns
    ``received_at`` and ``payload`` travel with each record.
    """
    readings = decode_readings(route(messages)).select(
        "id", "vehicle_id", "state", "updated_at", "received_at", "payload")
    return (readings.join(keep_active(sensors), "id", "inner")
            .select(*RECORD_COLUMNS, "received_at", "payload"))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_records(_feed(spark, base_dir), _registry(spark, base_dir))


def space_state_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of active registered sensors as parking-space state records."""
    return _records(spark, base_dir).select(*RECORD_COLUMNS)


_RECORDS_SQL = f"""
SELECT r.parking_space_id, d.vehicle_id, d.state, d.updated_at, d.received_at, d.payload
FROM ({_DECODED_SQL}) d JOIN sensor_registry r ON d.id = r.id
WHERE regexp_full_match(d.mqtt_topic, 'sensors*') AND r.is_active
"""

SPACE_STATE_CHANGES_SQL = f"""
SELECT parking_space_id, vehicle_id, state, updated_at FROM ({_RECORDS_SQL})
"""


def sensor_readings_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed messages that give no space state record, with the reason."""
    readings = decode_readings(route(_feed(spark, base_dir))).select("received_at", "client_id", "id")
    registry = _registry(spark, base_dir).select("id", F.lit(True).alias("__known"), "is_active")
    joined = readings.join(registry, "id", "left")
    reason = (F.when(F.col("id").isNull(), "undecodable").when(F.col("__known").isNull(), "unknown")
              .when(~F.coalesce(F.col("is_active"), F.lit(False)), "inactive"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("received_at", "client_id", "id", "reason"))


SENSOR_READINGS_UNMATCHED_SQL = f"""
WITH d AS (SELECT * FROM ({_DECODED_SQL}) WHERE {_ROUTED}),
j AS (SELECT d.received_at, d.client_id, d.id,
             CASE WHEN d.id IS NULL THEN 'undecodable' WHEN r.id IS NULL THEN 'unknown'
                  WHEN NOT coalesce(r.is_active, false) THEN 'inactive' END AS reason
      FROM d LEFT JOIN sensor_registry r ON d.id = r.id)
SELECT * FROM j WHERE reason IS NOT NULL
"""


def sensor_conflicts(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Spaces with an active sensor that last reported ``in`` and another that last reported ``out``.

    Messages are reduced to the last one per sensor before the sensors are looked up.
    """
    readings = decode_readings(route(messages)).where("id is not null and state in ('in', 'out')")
    last = latest_per_key(readings, ["id"], [F.col("received_at"), F.col("payload")], ["state"])
    watched = last.join(keep_active(sensors).where("parking_space_id is not null").distinct(), "id")
    return (watched.groupBy("parking_space_id").agg(*[F.count_if(F.col("state") == s).cast("long").alias(f"{s}s") for s in ("in", "out")])
            .where("ins > 0 and outs > 0"))


def space_sensor_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking spaces whose active sensors disagree on the current state, which the last change to arrive would hide."""
    return sensor_conflicts(_feed(spark, base_dir), _registry(spark, base_dir))


SPACE_SENSOR_CONFLICTS_SQL = f"""
WITH r AS (SELECT d.id, d.state, r.parking_space_id,
                  row_number() OVER (PARTITION BY d.id ORDER BY d.received_at DESC, d.payload DESC) AS n
           FROM ({_DECODED_SQL}) d JOIN sensor_registry r ON d.id = r.id
           WHERE {_ROUTED} AND r.is_active AND r.parking_space_id IS NOT NULL AND d.state IN ('in', 'out'))
SELECT parking_space_id, count(*) FILTER (WHERE state = 'in') AS ins, count(*) FILTER (WHERE state = 'out') AS outs
FROM r WHERE n = 1 GROUP BY 1 HAVING ins > 0 AND outs > 0
"""


# --- envelopes ------------------------------------------------------------------

def envelopes(records: DataFrame, on_reject: str = "error") -> DataFrame:
    """Key and value envelopes of state records.

    A record without a space id has no numeric key and cannot be wrapped:
    with ``on_reject="error"`` the job fails on it, with ``"drop"`` it is
    left out (``envelope_rejects`` keeps it apart).  Any other columns of
    ``records`` (such as the arrival order) are kept.
    """
    key_payload = F.to_json(F.struct(F.col("parking_space_id").alias("id")))
    value_payload = F.to_json(F.struct("vehicle_id", "state", "updated_at"))
    key = wrap(key_payload, SPACE_KEY_SCHEMA)
    if on_reject == "error":
        key = F.when(F.col("parking_space_id").isNull(),
                     F.raise_error(F.lit("space state record without a space id"))).otherwise(key)
    else:
        records = records.where(F.col("parking_space_id").isNotNull())
    extra = [c for c in records.columns if c not in RECORD_COLUMNS]
    return records.select(key.alias("key_json"), wrap(value_payload, SPACE_VALUE_SCHEMA).alias("value_json"),
                          *extra)


def envelope_rejects(records: DataFrame) -> DataFrame:
    return records.where(F.col("parking_space_id").isNull()).select("vehicle_id", "state", "updated_at")


def space_state_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space state records wrapped in schema-and-payload key and value envelopes."""
    return envelopes(_records(spark, base_dir).select(*RECORD_COLUMNS), on_reject="drop")


def space_state_envelope_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space state records that cannot be wrapped because they have no space id."""
    return envelope_rejects(_records(spark, base_dir))


_KEY_SCHEMA_SQL = SPACE_KEY_SCHEMA.replace("'", "''")
_VALUE_SCHEMA_SQL = SPACE_VALUE_SCHEMA.replace("'", "''")

SPACE_STATE_ENVELOPES_SQL = f"""
SELECT '{{"schema":{_KEY_SCHEMA_SQL},"payload":' || json_object('id', parking_space_id) || '}}' AS key_json,
       '{{"schema":{_VALUE_SCHEMA_SQL},"payload":' ||
       CASE WHEN vehicle_id IS NULL THEN json_object('state', state, 'updated_at', updated_at)
            ELSE json_object('vehicle_id', vehicle_id, 'state', state, 'updated_at', updated_at) END || '}}' AS value_json
FROM ({_RECORDS_SQL}) WHERE parking_space_id IS NOT NULL
"""

SPACE_STATE_ENVELOPE_REJECTS_SQL = f"""
SELECT vehicle_id, state, updated_at FROM ({_RECORDS_SQL}) WHERE parking_space_id IS NULL
"""


def unwrap_envelopes(wrapped: DataFrame, on_reject: str = "error") -> DataFrame:
    """Typed fields from key and value envelopes.

    An envelope that is not JSON or lacks a required field fails the job by
    default; with ``on_reject="drop"`` it gives no row.  Other columns of
    ``wrapped`` are kept.
    """
    staged = with_json(wrapped, "__key", "key_json", envelope_type(SPACE_KEY_FIELDS))
    staged = with_json(staged, "__value", "value_json", envelope_type(SPACE_VALUE_FIELDS))
    key, value = F.col("__key.payload"), F.col("__value.payload")
    ok = payload_complete(key, SPACE_KEY_FIELDS) & payload_complete(value, SPACE_VALUE_FIELDS)
    staged = staged.withColumn("__k", key).withColumn("__v", value).withColumn("__ok", ok)
    if on_reject == "error":
        staged = staged.withColumn("__k", F.when(~F.col("__ok"), F.raise_error(
            F.lit("envelope without a required field"))).otherwise(F.col("__k")))
    else:
        staged = staged.where("__ok")
    extra = [c for c in wrapped.columns if c not in ("key_json", "value_json")]
    return staged.select(F.col("__k.id").alias("id"), F.col("__v.state").alias("state"),
                         F.col("__v.vehicle_id").alias("vehicle_id"),
                         F.col("__v.updated_at").alias("updated_at"), *extra)


def envelope_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and value envelopes unwrapped back into typed space state fields."""
    return unwrap_envelopes(space_state_envelopes(spark, base_dir))


ENVELOPE_DECODE_SQL = f"""
SELECT parking_space_id AS id, state, vehicle_id, updated_at FROM ({_RECORDS_SQL}) WHERE parking_space_id IS NOT NULL
"""


# --- space table -------------------------------------------------------------------

def arrival(df: DataFrame) -> list:
    return [F.col("received_at"), F.col("payload")]


def sync_spaces(spaces: DataFrame, records: DataFrame) -> DataFrame:
    """The space table after applying the records in arrival order: the last
    change of each existing space sets its state, vehicle and time; unknown
    spaces are ignored and nothing is inserted."""
    changes = (records.where(F.col("parking_space_id").isNotNull()).withColumnRenamed("parking_space_id", "id")
               .withColumn("updated_at", parse_wire_time("updated_at")))
    return apply_updates(spaces.select("id", "state", "vehicle_id", "updated_at"), changes, "id",
                         ["state", "vehicle_id", "updated_at"], arrival(changes))


def parking_space_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parking-space table after applying the state records: last change wins, existing rows only."""
    return sync_spaces(read_table(spark, base_dir, PARKING_SPACE), _records(spark, base_dir))


_LAST_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parking_space_id ORDER BY received_at DESC, payload DESC) AS rn
               FROM ({_RECORDS_SQL}) WHERE parking_space_id IS NOT NULL) WHERE rn = 1
"""

PARKING_SPACE_SYNC_SQL = f"""
SELECT p.id,
       CASE WHEN l.parking_space_id IS NULL THEN p.state ELSE l.state END AS state,
       CASE WHEN l.parking_space_id IS NULL THEN p.vehicle_id ELSE l.vehicle_id END AS vehicle_id,
       CASE WHEN l.parking_space_id IS NULL THEN p.updated_at AT TIME ZONE 'UTC'
            ELSE try_strptime(l.updated_at, '%Y-%m-%d %H:%M:%S.%f') END AS updated_at
FROM parking_space p LEFT JOIN ({_LAST_SQL}) l ON p.id = l.parking_space_id
"""


def latest_states(records: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Merge the last record per space into a keyed state table, inserting
    spaces not seen before."""
    recs = records.where(F.col("parking_space_id").isNotNull())
    recs = recs.withColumn("updated_at", parse_wire_time("updated_at"))
    return upsert(table, recs, "parking_space_id", ["state", "vehicle_id", "updated_at"], arrival(recs))


def space_state_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A keyed table of the latest state per space, inserting spaces not seen before."""
    return latest_states(_records(spark, base_dir))


SPACE_STATE_LATEST_SQL = f"""
SELECT parking_space_id, state, vehicle_id, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_at
FROM ({_LAST_SQL})
"""


def space_state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spaces and spaces with a vehicle per state, after the sync."""
    synced = parking_space_sync(spark, base_dir)
    return synced.groupBy("state").agg(F.count(F.lit(1)).alias("spaces"),
                                       F.count("vehicle_id").alias("with_vehicle"))


SPACE_STATE_SUMMARY_SQL = f"""
SELECT state, CAST(count(*) AS BIGINT) AS spaces, CAST(count(vehicle_id) AS BIGINT) AS with_vehicle
FROM ({PARKING_SPACE_SYNC_SQL}) GROUP BY 1
"""


def space_sensor_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active and registered sensors watching each parking space."""
    spaces = read_table(spark, base_dir, PARKING_SPACE, ["id"])
    counts = (_registry(spark, base_dir).where(F.col("parking_space_id").isNotNull())
              .groupBy(F.col("parking_space_id").alias("id"))
              .agg(F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).cast("long").alias("active_sensors"),
                   F.count(F.lit(1)).alias("all_sensors")))
    return (spaces.join(counts, "id", "left")
            .select("id", F.coalesce("active_sensors", F.lit(0)).cast("long").alias("active_sensors"),
                    F.coalesce("all_sensors", F.lit(0)).cast("long").alias("all_sensors")))


SPACE_SENSOR_COVERAGE_SQL = """
SELECT p.id, CAST(count(s.id) FILTER (WHERE s.is_active) AS BIGINT) AS active_sensors,
       CAST(count(s.id) AS BIGINT) AS all_sensors
FROM parking_space p LEFT JOIN sensor_registry s ON s.parking_space_id = p.id GROUP BY p.id
"""


# --- reports by reading time ---------------------------------------------------------

def timed_records(records: DataFrame) -> DataFrame:
    """Records whose reading time parses, with that time as ``read_at``."""
    return (records.withColumn("read_at", parse_wire_time("updated_at"))
            .where(F.col("read_at").isNotNull()))


def space_turnover_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals and state records per space and day of reading time."""
    recs = timed_records(_records(spark, base_dir).where(F.col("parking_space_id").isNotNull()))
    return recs.groupBy("parking_space_id", F.to_date("read_at").alias("day")).agg(
        F.count_if(F.col("state") == "in").cast("long").alias("arrivals"),
        F.count(F.lit(1)).alias("records"))


_TIMED_SQL = f"""
SELECT *, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS read_at FROM ({_RECORDS_SQL})
"""

SPACE_TURNOVER_DAILY_SQL = f"""
SELECT parking_space_id, CAST(read_at AS DATE) AS day,
       CAST(count(*) FILTER (WHERE state = 'in') AS BIGINT) AS arrivals, CAST(count(*) AS BIGINT) AS records
FROM ({_TIMED_SQL}) WHERE parking_space_id IS NOT NULL AND read_at IS NOT NULL GROUP BY 1, 2
"""


def hourly_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """State records per hour of reading time, split into ``in`` and ``out``."""
    recs = timed_records(_records(spark, base_dir))
    return windowed(recs, "read_at", [
        F.count_if(F.col("state") == "in").cast("long").alias("ins"),
        F.count_if(F.col("state") == "out").cast("long").alias("outs"),
        F.count(F.lit(1)).alias("records")])


HOURLY_SENSOR_READINGS_SQL = f"""
SELECT date_trunc('hour', read_at) AS window_start,
       CAST(count(*) FILTER (WHERE state = 'in') AS BIGINT) AS ins,
       CAST(count(*) FILTER (WHERE state = 'out') AS BIGINT) AS outs, CAST(count(*) AS BIGINT) AS records
FROM ({_TIMED_SQL}) WHERE read_at IS NOT NULL GROUP BY 1
"""


def hourly_distinct_spaces_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reporting spaces per hour of reading time (estimated from mergeable sketches)."""
    recs = timed_records(_records(spark, base_dir).where(F.col("parking_space_id").isNotNull()))
    return windowed(recs, "read_at", [approx_distinct("parking_space_id").alias("approx_spaces")])


def occupancy_intervals(records: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per space, each ``in`` record whose next record (by time, state, then
    vehicle with nulls first) is ``out`` gives an occupied interval."""
    recs = timed_records(records.where(F.col("parking_space_id").isNotNull()))
    bucket = F.floor(F.unix_seconds("read_at") / F.lit(bucket_seconds))
    # Ascending order puts nulls first, as wanted for the vehicle.
    order = [F.col("read_at"), F.col("state"), F.col("vehicle_id")]
    paired = with_neighbour(recs, ["parking_space_id"], order, bucket, ["state", "read_at"], "next_")
    return (paired.where((F.col("state") == "in") & (F.col("next_state") == "out"))
            .select("parking_space_id", "vehicle_id", F.col("read_at").alias("started_at"),
                    F.col("next_read_at").alias("ended_at"),
                    ((F.unix_micros("next_read_at") - F.unix_micros("read_at")) / F.lit(1_000_000.0))
                    .alias("duration_seconds")))


def space_occupancy_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupied intervals per space: each arrival paired with the following departure."""
    return occupancy_intervals(_records(spark, base_dir))


SPACE_OCCUPANCY_INTERVALS_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMED_SQL}) WHERE parking_space_id IS NOT NULL AND read_at IS NOT NULL),
n AS (SELECT *, lead(state) OVER w AS next_state, lead(read_at) OVER w AS next_at
      FROM t WINDOW w AS (PARTITION BY parking_space_id ORDER BY read_at, state, vehicle_id NULLS FIRST))
SELECT parking_space_id, vehicle_id, read_at AS started_at, next_at AS ended_at,
       (epoch_us(next_at) - epoch_us(read_at)) / 1000000.0 AS duration_seconds
FROM n WHERE state = 'in' AND next_state = 'out'
"""


def hourly_occupancy(intervals: DataFrame) -> DataFrame:
    """The share of each UTC hour that a space's intervals cover.

    Intervals are split at hour edges and added up in whole microseconds;
    hours without occupied time give no row.
    """
    hour = F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", "ended_at"), F.expr("INTERVAL 1 HOUR"))
    parts = intervals.select("parking_space_id", "started_at", "ended_at", F.explode(hour).alias("window_start"))
    start = F.unix_micros("window_start")
    covered = F.least(F.unix_micros("ended_at"), start + 3_600_000_000) - F.greatest(F.unix_micros("started_at"), start)
    return (parts.groupBy("parking_space_id", "window_start").agg(F.sum(covered).alias("covered"))
            .where("covered > 0")
            .select("parking_space_id", "window_start", (F.col("covered") / F.lit(3_600_000_000.0)).alias("occupied_share")))


def space_hourly_occupancy_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each hour every parking space was occupied."""
    return hourly_occupancy(occupancy_intervals(_records(spark, base_dir)))


def space_unknown_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space state records naming a vehicle the vehicle table does not know."""
    recs = _records(spark, base_dir).where(F.col("vehicle_id").isNotNull())
    known = read_table(spark, base_dir, VEHICLE_REGISTRY, ["id"]).withColumnRenamed("id", "vehicle_id")
    return recs.join(known, "vehicle_id", "left_anti").select(*RECORD_COLUMNS)


SPACE_UNKNOWN_VEHICLES_SQL = f"""
SELECT parking_space_id, vehicle_id, state, updated_at FROM ({_RECORDS_SQL}) r
WHERE vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle_registry v WHERE v.id = r.vehicle_id)
"""


# --- faulty sensors ----------------------------------------------------------------------

def state_flaps(records: DataFrame, min_changes: int = 3, bucket_seconds: int = 3600) -> DataFrame:
    """Space-hours in which the reported state changed at least
    ``min_changes`` times: a sensor toggling that often is likely faulty.

    Records are ordered per space by reading time, then state, then vehicle
    (nulls first); a change is a record whose state text differs from the
    space's previous record, which may lie in an earlier hour.
    """
    recs = timed_records(records.where(F.col("parking_space_id").isNotNull()))
    bucket = F.floor(F.unix_seconds("read_at") / F.lit(bucket_seconds))
    order = [F.col("read_at"), F.col("state"), F.col("vehicle_id")]
    prev = with_neighbour(recs, ["parking_space_id"], order, bucket, ["state"], "prev_", direction="previous")
    changed = F.col("prev_state").isNotNull() & (F.col("state") != F.col("prev_state"))
    hourly = windowed(prev, "read_at", [F.count_if(changed).cast("long").alias("changes")],
                      by=("parking_space_id",))
    return hourly.where(F.col("changes") >= F.lit(min_changes))


def sensor_state_flaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking spaces whose state toggled three or more times within an hour."""
    return state_flaps(_records(spark, base_dir))


SENSOR_STATE_FLAPS_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMED_SQL}) WHERE parking_space_id IS NOT NULL AND read_at IS NOT NULL),
p AS (SELECT *, lag(state) OVER (PARTITION BY parking_space_id ORDER BY read_at, state, vehicle_id NULLS FIRST) AS prev FROM t)
SELECT parking_space_id, date_trunc('hour', read_at) AS window_start,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND state <> prev) AS BIGINT) AS changes
FROM p GROUP BY 1, 2
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND state <> prev) >= 3
"""
