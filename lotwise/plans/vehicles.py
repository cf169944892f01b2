"""Vehicle change records: decoding, audits, current state and alerts.

The change topic carries one JSON record per captured version of a vehicle
row, with redeliveries.  Decoding uses the declared record schema; the
audits below work on the decoded records and the topic's own positions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.codecs import (computed_once, event_time, field_has_type, field_type,
                                      is_json_document, is_json_object, json_object, millis_time,
                                      truncate_to_second, with_json)
from lotwise.functions.schemas import VEHICLE_VERSION
from lotwise.operators.joins import interval_join
from lotwise.operators.latest import fold_hashes, latest_per_key, merge_hashes
from lotwise.operators.sequences import row_numbers, with_neighbour
from lotwise.session import shared_folder, use_utc, written
from lotwise.sinks.tables import KeyedTable, write_split
from lotwise.sources.tables import ACTIVITY_LOG, VEHICLE_FEED, VEHICLE_REGISTRY, read_table
from lotwise.sources.topics import ReplayConsumer, partition_positions

# How long a captured vehicle version stays valid for alerts.
ALERT_HORIZON = dt.timedelta(days=30)
VERSION_FIELDS = ["id", "license_plate", "vehicle_type", "updated_at", "is_tracked", "owner_id"]


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, VEHICLE_FEED)


def arrival_order(df: DataFrame) -> list:
    """Arrival order of topic records: receive time, then partition, then offset."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def decode_versions(feed: DataFrame) -> DataFrame:
    """Every change record with its value decoded against the vehicle schema.

    A value that is not a JSON object gives nulls; a field absent, null or of
    another type is null alone.  ``updated_time`` is ``updated_at`` truncated
    to the second, the precision of event time.
    """
    return (with_json(feed.select("topic", "partition", "offset", "timestamp", "value"), "v", "value", VEHICLE_VERSION)
            .select("topic", "partition", "offset", "timestamp",
                    *[F.col(f"v.{f}").alias(f) for f in VERSION_FIELDS])
            .withColumn("updated_time", event_time("updated_at")))


def vehicle_feed_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vehicle change record decoded against the declared vehicle schema."""
    return decode_versions(_feed(spark, base_dir)).select(
        "partition", "offset", "id", "license_plate", "vehicle_type", "updated_at",
        "updated_time", "is_tracked", "owner_id")


# DuckDB statement decoding the change topic like ``decode_versions``.
DECODED_FEED_SQL = """
SELECT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS ts,
  CASE WHEN ok AND json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.id') AS BIGINT) END AS id,
  CASE WHEN ok AND json_type(v, '$.license_plate') = 'VARCHAR' THEN json_extract_string(v, '$.license_plate') END AS license_plate,
  CASE WHEN ok AND json_type(v, '$.vehicle_type') = 'VARCHAR' THEN json_extract_string(v, '$.vehicle_type') END AS vehicle_type,
  CASE WHEN ok AND json_type(v, '$.updated_at') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.updated_at') AS BIGINT) END AS updated_at,
  CASE WHEN ok AND json_type(v, '$.is_tracked') = 'BOOLEAN' THEN CAST(json_extract(v, '$.is_tracked') AS BOOLEAN) END AS is_tracked,
  CASE WHEN ok AND json_type(v, '$.owner_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.owner_id') AS BIGINT) END AS owner_id
FROM (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok
      FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM vehicle_feed))
"""

VEHICLE_FEED_DECODE_SQL = f"""
WITH d AS ({DECODED_FEED_SQL})
SELECT partition, "offset", id, license_plate, vehicle_type, updated_at,
       make_timestamp(CAST(floor(updated_at / 1000) AS BIGINT) * 1000000) AS updated_time, is_tracked, owner_id
FROM d
"""


def vehicle_record_problems(feed: DataFrame) -> DataFrame:
    """Records with ``rejected`` telling whether the value breaks the schema:
    not one JSON object, a required field absent, null or mistyped, or
    ``updated_at`` present but not an integer."""
    # Parse once into a column; every check below reads that one variant.
    staged = computed_once(feed, __v=json_object("value"), __one=is_json_document("value"))
    v = F.col("__v")
    required = [("id", "bigint"), ("license_plate", "string"), ("vehicle_type", "string"),
                ("is_tracked", "boolean"), ("owner_id", "bigint")]
    ok = F.col("__one") & is_json_object(v)
    for name, t in required:
        ok = ok & field_has_type(v, name, t)
    u = field_type(v, "updated_at")
    ok = ok & (u.isNull() | u.isin("VOID", "BIGINT"))
    return staged.withColumn("rejected", ~F.coalesce(ok, F.lit(False))).drop("__v", "__one")


def vehicle_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle change records that break the declared schema, written apart from the accepted ones."""
    checked = vehicle_record_problems(_feed(spark, base_dir))
    _, rejected = write_split(checked, "rejected", shared_folder(spark, "vehicle-quarantine"))
    return rejected.select("partition", "offset", F.col("value").cast("string").alias("value"))


VEHICLE_FEED_QUARANTINE_SQL = """
WITH s AS (SELECT partition, "offset", decode(value) AS raw FROM vehicle_feed),
c AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v FROM s),
k AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok FROM c)
SELECT partition, "offset", raw AS value FROM k
WHERE NOT ok
   OR NOT (coalesce(json_type(v, '$.id') IN ('UBIGINT', 'BIGINT'), false)
       AND coalesce(json_type(v, '$.license_plate') = 'VARCHAR', false)
       AND coalesce(json_type(v, '$.vehicle_type') = 'VARCHAR', false)
       AND coalesce(json_type(v, '$.is_tracked') = 'BOOLEAN', false)
       AND coalesce(json_type(v, '$.owner_id') IN ('UBIGINT', 'BIGINT'), false)
       AND coalesce(json_type(v, '$.updated_at') IN ('UBIGINT', 'BIGINT', 'NULL'), true))
"""


def vehicle_feed_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change records whose value repeats an earlier record's value byte for byte, with that first record."""
    feed = _feed(spark, base_dir).select("partition", "offset", "timestamp", "value")
    order = F.struct("timestamp", "partition", "offset")
    # One row per repeated value: its first record.  The records then meet
    # their value's first record by a join on the value bytes.
    firsts = (feed.groupBy("value").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return (feed.join(firsts, "value").where(order != F.col("first"))
            .select("partition", "offset", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


VEHICLE_FEED_REDELIVERIES_SQL = """
WITH r AS (SELECT partition, "offset",
                  first_value(partition) OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
                  row_number() OVER w AS rn
           FROM vehicle_feed WINDOW w AS (PARTITION BY value ORDER BY timestamp, partition, "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT partition, "offset", first_partition, first_offset FROM r WHERE rn > 1
"""


def current_vehicles(versions: DataFrame) -> DataFrame:
    """The vehicle table rebuilt by upserting each record by id in arrival order."""
    fields = ["license_plate", "vehicle_type", "updated_at", "is_tracked", "owner_id"]
    last = latest_per_key(versions.where(F.col("id").isNotNull()), ["id"], arrival_order(versions), fields)
    return last.select("id", "license_plate", "vehicle_type",
                       millis_time("updated_at").alias("updated_at"), "is_tracked", "owner_id")


def vehicle_table(spark: SparkSession, path: str) -> KeyedTable:
    """The vehicle table kept from batches of change records: the last record per id in
    arrival order replaces the row or inserts it."""
    def replace(current: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if current is None else current.join(new.select("id"), "id", "left_anti").unionByName(new)

    return KeyedTable(spark, path, "id", lambda batch: current_vehicles(decode_versions(batch)), replace)


def vehicle_current_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed vehicle table built from the change topic, each record upserted by id in arrival order."""
    vehicles = vehicle_table(spark, shared_folder(spark, "vehicles"))
    vehicles.update(_feed(spark, base_dir), 0)
    return vehicles.read()


VEHICLE_CURRENT_FROM_FEED_SQL = f"""
WITH d AS ({DECODED_FEED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn
      FROM d WHERE id IS NOT NULL)
SELECT id, license_plate, vehicle_type, make_timestamp(updated_at * 1000) AS updated_at, is_tracked, owner_id
FROM r WHERE rn = 1
"""


def vehicle_feed_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle id classified by comparing the rebuilt table with the vehicle table: same, stale, deleted or uncaptured."""
    feed = current_vehicles(decode_versions(_feed(spark, base_dir)))
    reg = read_table(spark, base_dir, VEHICLE_REGISTRY, ["id", "license_plate", "vehicle_type",
                                                         "updated_at", "is_tracked", "owner_id"])
    f = feed.select("id", *[F.col(c).alias(f"f_{c}") for c in feed.columns if c != "id"],
                    F.lit(True).alias("in_feed"))
    r = reg.select("id", *[F.col(c).alias(f"r_{c}") for c in reg.columns if c != "id"],
                   F.lit(True).alias("in_reg"))
    both = f.join(r, "id", "full")
    r_time = F.timestamp_millis(F.unix_millis("r_updated_at"))
    same = (F.col("f_license_plate").eqNullSafe(F.col("r_license_plate"))
            & F.col("f_vehicle_type").eqNullSafe(F.col("r_vehicle_type"))
            & F.col("f_is_tracked").eqNullSafe(F.col("r_is_tracked"))
            & F.col("f_owner_id").eqNullSafe(F.col("r_owner_id"))
            & F.col("f_updated_at").eqNullSafe(r_time))
    status = (F.when(F.col("in_reg").isNull(), "deleted").when(F.col("in_feed").isNull(), "uncaptured")
              .when(same, "same").otherwise("stale"))
    return both.select("id", status.alias("status"))


VEHICLE_FEED_RECONCILE_SQL = f"""
WITH f AS ({VEHICLE_CURRENT_FROM_FEED_SQL}),
r AS (SELECT id, license_plate, vehicle_type, make_timestamp(CAST(floor(epoch_us(updated_at) / 1000) AS BIGINT) * 1000) AS updated_at,
             is_tracked, owner_id FROM vehicle_registry)
SELECT coalesce(f.id, r.id) AS id,
  CASE WHEN r.id IS NULL THEN 'deleted' WHEN f.id IS NULL THEN 'uncaptured'
       WHEN f.license_plate IS NOT DISTINCT FROM r.license_plate AND f.vehicle_type IS NOT DISTINCT FROM r.vehicle_type
        AND f.is_tracked IS NOT DISTINCT FROM r.is_tracked AND f.owner_id IS NOT DISTINCT FROM r.owner_id
        AND f.updated_at IS NOT DISTINCT FROM r.updated_at THEN 'same' ELSE 'stale' END AS status
FROM f FULL OUTER JOIN r ON f.id = r.id
"""


def tracking_changes(versions: DataFrame, bucket_seconds: int = 7 * 86_400) -> DataFrame:
    """Records whose tracked flag differs from the id's previous record."""
    recs = versions.where(F.col("id").isNotNull() & F.col("is_tracked").isNotNull())
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(bucket_seconds))
    prev = with_neighbour(recs, ["id"], arrival_order(recs), bucket, ["is_tracked"], "prev_",
                          direction="previous")
    return (prev.where(F.col("prev_is_tracked").isNotNull() & (F.col("prev_is_tracked") != F.col("is_tracked")))
            .select("id", "partition", "offset", F.col("timestamp").alias("changed_at"), "is_tracked"))


def vehicle_tracking_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of watch-list changes: records whose tracked flag differs from the vehicle's previous record."""
    return tracking_changes(decode_versions(_feed(spark, base_dir)))


VEHICLE_TRACKING_CHANGES_SQL = f"""
WITH d AS ({DECODED_FEED_SQL}),
p AS (SELECT *, lag(is_tracked) OVER (PARTITION BY id ORDER BY ts, partition, "offset") AS prev
      FROM d WHERE id IS NOT NULL AND is_tracked IS NOT NULL)
SELECT id, partition, "offset", ts AS changed_at, is_tracked FROM p WHERE prev IS NOT NULL AND prev <> is_tracked
"""


def vehicle_hashes(feed: DataFrame, keyspace: str = "vehicles") -> DataFrame:
    """One hash per vehicle id; each record sets the fields it carries."""
    ident = F.from_json(F.col("value").cast("string"), "id bigint").getField("id")
    fields = F.from_json(F.col("value").cast("string"), "map<string,string>")
    recs = feed.select("timestamp", "partition", "offset", ident.alias("vid"), fields.alias("fields"),
                       is_json_object(json_object("value"), "value").alias("is_object"))
    recs = recs.where(F.col("vid").isNotNull() & F.col("is_object"))
    key = F.concat(F.lit(f"{keyspace}:"), F.col("vid").cast("string"))
    return fold_hashes(recs, key, F.col("fields"), arrival_order(recs))


def vehicle_hash_store(spark: SparkSession, path: str) -> KeyedTable:
    """The store of vehicle hashes kept from batches of change records."""
    return KeyedTable(spark, path, "hash_key", vehicle_hashes, merge_hashes)


def vehicle_hash_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store of one hash per vehicle, each change record overwriting the fields it carries."""
    hashes = vehicle_hash_store(spark, shared_folder(spark, "vehicle-hashes"))
    hashes.update(_feed(spark, base_dir), 0)
    return hashes.read()


VEHICLE_HASH_CACHE_SQL = """
WITH s AS (SELECT timestamp, partition, "offset",
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM vehicle_feed),
o AS (SELECT * FROM s WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.id') IN ('UBIGINT', 'BIGINT')),
f AS (SELECT 'vehicles:' || CAST(CAST(json_extract(v, '$.id') AS BIGINT) AS VARCHAR) AS hash_key, k AS field,
             json_extract_string(v, '$."' || k || '"') AS value, timestamp, partition, "offset"
      FROM o, unnest(json_keys(v)) AS t(k)),
r AS (SELECT *, row_number() OVER (PARTITION BY hash_key, field ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
      FROM f WHERE value IS NOT NULL)
SELECT hash_key, field, value FROM r WHERE rn = 1
"""


def topic_partition_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range, record count and latest time per topic partition of the change topic."""
    return partition_positions(_feed(spark, base_dir))


TOPIC_PARTITION_POSITIONS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(*) AS BIGINT) AS records, max(timestamp) AT TIME ZONE 'UTC' AS last_timestamp
FROM vehicle_feed GROUP BY 1, 2
"""


def topic_replay(spark: SparkSession, base_dir: str, committed: Mapping[tuple[str, int], int] | None = None,
                 state_dir: str | None = None) -> DataFrame:
    """Change records from the committed offset of each (topic, partition) on, or all, with
    key and value as text and whether the value is JSON.

    The replayed records are written, then the new positions are committed in
    ``state_dir``; a later run with the same folder resumes there.  ``committed``
    sets positions first.
    """
    consumer = ReplayConsumer(spark, state_dir or shared_folder(spark, "replay"))
    if committed:
        consumer.seek(committed)
    replayed = written(consumer.poll(_feed(spark, base_dir)), "replayed")
    consumer.commit()
    return replayed


TOPIC_REPLAY_SQL = """
SELECT topic, partition, "offset", decode(key) AS record_key, decode(value) AS record_value,
       json_valid(decode(value)) AS is_json
FROM vehicle_feed
"""


# --- alerts: activities against captured vehicle versions -------------------

def activity_events(activities: DataFrame) -> DataFrame:
    """Activities with event time truncated to the second."""
    return activities.select(F.col("id").alias("activity_log_id"), "vehicle_id", "parking_lot_id",
                             "activity_type", truncate_to_second("timestamp").alias("event_time"))


def version_join(events: DataFrame, versions: DataFrame, how: str = "left") -> DataFrame:
    """Each activity with every vehicle version updated at most 30 days before it."""
    v = versions.select(F.col("id").alias("version_id"), "license_plate", "vehicle_type", "is_tracked",
                        "owner_id", F.col("updated_time").alias("version_time"))
    joined = interval_join(events, v, "vehicle_id", "version_id", "event_time", "version_time",
                           ALERT_HORIZON, how=how)
    return joined.drop("version_id")


ALERT_COLUMNS = ["activity_log_id", "vehicle_id", "license_plate", "parking_lot_id", "event_time",
                 "activity_type", "owner_id"]


def tracked_alerts(events: DataFrame, versions: DataFrame) -> DataFrame:
    """One alert per activity and tracked version in range (not as-of: two
    tracked versions give two alerts, and a later untracked version does not
    cancel an earlier tracked one)."""
    tracked = versions.where("is_tracked = true")
    return version_join(events, tracked, how="inner").select(*ALERT_COLUMNS)


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return activity_events(read_table(spark, base_dir, ACTIVITY_LOG))


def tracked_vehicle_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts: each activity of a vehicle whose captured version was tracked and updated at most 30 days before."""
    return tracked_alerts(_events(spark, base_dir), decode_versions(_feed(spark, base_dir)))


def vehicle_version_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity with every vehicle version updated within the 30 days before it, or one row of nulls."""
    out = version_join(_events(spark, base_dir), decode_versions(_feed(spark, base_dir)))
    return out.select("activity_log_id", "vehicle_id", "parking_lot_id", "activity_type", "event_time",
                      "license_plate", "vehicle_type", "is_tracked", "owner_id", "version_time")


_EVENTS_SQL = """
SELECT id AS activity_log_id, vehicle_id, parking_lot_id, activity_type,
       date_trunc('second', timestamp AT TIME ZONE 'UTC') AS event_time FROM activity_log
"""
_VERSIONS_SQL = f"""
SELECT id, license_plate, vehicle_type, is_tracked, owner_id,
       make_timestamp(CAST(floor(updated_at / 1000) AS BIGINT) * 1000000) AS version_time
FROM ({DECODED_FEED_SQL})
"""

VEHICLE_VERSION_JOIN_SQL = f"""
SELECT a.activity_log_id, a.vehicle_id, a.parking_lot_id, a.activity_type, a.event_time,
       v.license_plate, v.vehicle_type, v.is_tracked, v.owner_id, v.version_time
FROM ({_EVENTS_SQL}) a LEFT JOIN ({_VERSIONS_SQL}) v
  ON a.vehicle_id = v.id AND a.event_time >= v.version_time AND a.event_time <= v.version_time + INTERVAL 30 DAY
"""

TRACKED_VEHICLE_ALERTS_SQL = f"""
SELECT a.activity_log_id, a.vehicle_id, v.license_plate, a.parking_lot_id, a.event_time, a.activity_type, v.owner_id
FROM ({_EVENTS_SQL}) a JOIN ({_VERSIONS_SQL}) v
  ON a.vehicle_id = v.id AND a.event_time >= v.version_time AND a.event_time <= v.version_time + INTERVAL 30 DAY
WHERE v.is_tracked
"""


def tracked_alerts_by_lot_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts, alerted activities and alerted vehicles per lot and day."""
    alerts = tracked_vehicle_alerts(spark, base_dir)
    return (alerts.groupBy("parking_lot_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("activity_log_id").alias("activities"),
                 F.count_distinct("vehicle_id").alias("vehicles")))


TRACKED_ALERTS_BY_LOT_DAILY_SQL = f"""
SELECT parking_lot_id, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(DISTINCT activity_log_id) AS BIGINT) AS activities, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM ({TRACKED_VEHICLE_ALERTS_SQL}) GROUP BY 1, 2
"""


def missed_tracked_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities of vehicles now on the watch list that raised no alert."""
    acts = read_table(spark, base_dir, ACTIVITY_LOG)
    use_utc(spark)
    tracked = (read_table(spark, base_dir, VEHICLE_REGISTRY, ["id", "is_tracked"])
               .where("is_tracked = true").select(F.col("id").alias("vehicle_id")))
    acts = acts.join(tracked, "vehicle_id", "left_semi")
    alerts = tracked_alerts(activity_events(acts), decode_versions(_feed(spark, base_dir)))
    return (acts.join(alerts.select(F.col("activity_log_id").alias("id")), "id", "left_anti")
            .select("id", "activity_type", "vehicle_id", "timestamp", "parking_lot_id"))


MISSED_TRACKED_ACTIVITIES_SQL = f"""
SELECT a.id, a.activity_type, a.vehicle_id, a.timestamp AT TIME ZONE 'UTC' AS timestamp, a.parking_lot_id
FROM activity_log a
WHERE a.vehicle_id IN (SELECT id FROM vehicle_registry WHERE is_tracked)
  AND a.id NOT IN (SELECT activity_log_id FROM ({TRACKED_VEHICLE_ALERTS_SQL}))
"""


def daily_routes(activities: DataFrame, tracked: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each tracked vehicle's activity per UTC day as numbered steps (by
    time, then id), giving the order of lots it visited."""
    acts = activities.join(tracked, "vehicle_id", "left_semi").withColumn("day", F.to_date("timestamp"))
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(bucket_seconds))
    ranked = row_numbers(acts, ["vehicle_id", "day"], [F.col("timestamp"), F.col("id")], bucket, "step")
    return ranked.select("vehicle_id", "day", "step", "parking_lot_id", "activity_type", "timestamp",
                         F.col("id").alias("activity_log_id"))


def tracked_vehicle_daily_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered lots each watched vehicle visited per day, one row per activity."""
    use_utc(spark)
    tracked = (read_table(spark, base_dir, VEHICLE_REGISTRY, ["id", "is_tracked"])
               .where("is_tracked = true").select(F.col("id").alias("vehicle_id")))
    return daily_routes(read_table(spark, base_dir, ACTIVITY_LOG), tracked)


TRACKED_VEHICLE_DAILY_ROUTE_SQL = """
SELECT a.vehicle_id, CAST(a.timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY a.vehicle_id, CAST(a.timestamp AT TIME ZONE 'UTC' AS DATE)
                               ORDER BY a.timestamp, a.id) AS INTEGER) AS step,
       a.parking_lot_id, a.activity_type, a.timestamp AT TIME ZONE 'UTC' AS timestamp, a.id AS activity_log_id
FROM activity_log a WHERE a.vehicle_id IN (SELECT id FROM vehicle_registry WHERE is_tracked)
"""
