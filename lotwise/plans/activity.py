"""Reports over gate activity and the vehicle lookup table.

Activity rows are the largest input.  Every report here aggregates with
partial (map-side) aggregation before its shuffle, so a hot lot or fleet
vehicle is combined early; joins to the vehicle table are left to the
optimizer, with adaptive execution splitting skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.codecs import (category_counts, count_equal, encode_json, hour_key,
                                      truncate_to_second)
from lotwise.operators.aggregates import (approx_distinct, arg_max, cumulative, running_count,
                                          top_k, windowed)
from lotwise.operators.joins import lookup
from lotwise.operators.latest import fold_hashes
from lotwise.operators.sequences import running_max_before, with_neighbour
from lotwise.session import use_utc
from lotwise.sources.tables import ACTIVITY_LOG, VEHICLE_REGISTRY, read_table

# The vehicle types counted by the hourly reports, compared exactly.
VEHICLE_TYPES = ("car", "motorbike", "truck")
ACTIVITY_COLUMNS = ["id", "activity_type", "vehicle_id", "timestamp", "parking_lot_id"]


def _activities(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, ACTIVITY_LOG, list(cols) or ACTIVITY_COLUMNS)


def _vehicles(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, VEHICLE_REGISTRY, list(cols) or None)


def typed_activity(activities: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Activities joined to their vehicle's type; null or unknown vehicles drop."""
    return lookup(activities, vehicles.select(F.col("id").alias("vehicle_id"), "vehicle_type"),
                  "vehicle_id")


# --- hourly vehicle-type counts -------------------------------------------

def count_types_by_hour(activities: DataFrame, vehicles: DataFrame, by: tuple[str, ...] = (),
                        with_end: bool = True) -> DataFrame:
    """Car, motorbike and truck activity per event-time hour (and ``by``).

    Every activity counts, in and out alike; a type outside the list (or in
    another case) counts nowhere, so an hour can read 0, 0, 0.
    """
    joined = typed_activity(activities, vehicles)
    out = windowed(joined, "timestamp", category_counts("vehicle_type", VEHICLE_TYPES),
                   by=by, end="window_end" if with_end else None)
    return out


def hourly_vehicle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car, motorbike and truck activity per event-time hour, through the vehicle-type lookup; the headline traffic report."""
    acts = _activities(spark, base_dir, "vehicle_id", "timestamp")
    return count_types_by_hour(acts, _vehicles(spark, base_dir)).select(
        "window_start", "window_end", *VEHICLE_TYPES)


HOURLY_VEHICLE_COUNTS_SQL = """
SELECT date_trunc('hour', a.timestamp AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', a.timestamp AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'car') AS BIGINT) AS car,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'motorbike') AS BIGINT) AS motorbike,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'truck') AS BIGINT) AS truck
FROM activity_log a JOIN vehicle_registry v ON a.vehicle_id = v.id
GROUP BY 1, 2
"""


def hourly_lot_vehicle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car, motorbike and truck activity per lot and event-time hour, to compare lots."""
    acts = _activities(spark, base_dir, "vehicle_id", "timestamp", "parking_lot_id")
    out = count_types_by_hour(acts, _vehicles(spark, base_dir), by=("parking_lot_id",), with_end=False)
    return out.select("parking_lot_id", "window_start", *VEHICLE_TYPES)


HOURLY_LOT_VEHICLE_COUNTS_SQL = """
SELECT a.parking_lot_id,
       date_trunc('hour', a.timestamp AT TIME ZONE 'UTC') AS window_start,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'car') AS BIGINT) AS car,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'motorbike') AS BIGINT) AS motorbike,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'truck') AS BIGINT) AS truck
FROM activity_log a JOIN vehicle_registry v ON a.vehicle_id = v.id
GROUP BY 1, 2
"""


def hourly_vehicle_counts_by_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly car, motorbike and truck counts split by activity type, separating entries from exits."""
    acts = _activities(spark, base_dir, "vehicle_id", "timestamp", "activity_type")
    out = count_types_by_hour(acts, _vehicles(spark, base_dir), by=("activity_type",), with_end=False)
    return out.select("window_start", "activity_type", *VEHICLE_TYPES)


HOURLY_VEHICLE_COUNTS_BY_DIRECTION_SQL = """
SELECT date_trunc('hour', a.timestamp AT TIME ZONE 'UTC') AS window_start, a.activity_type,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'car') AS BIGINT) AS car,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'motorbike') AS BIGINT) AS motorbike,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'truck') AS BIGINT) AS truck
FROM activity_log a JOIN vehicle_registry v ON a.vehicle_id = v.id
GROUP BY 1, 2
"""


def lot_daily_vehicle_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily activity per lot by vehicle type, with every other type (including miscased ones) as ``other``."""
    acts = _activities(spark, base_dir, "vehicle_id", "timestamp", "parking_lot_id")
    joined = typed_activity(acts, _vehicles(spark, base_dir))
    known = F.col("vehicle_type").isin(*VEHICLE_TYPES)
    return (joined.groupBy("parking_lot_id", F.to_date("timestamp").alias("day"))
            .agg(*category_counts("vehicle_type", VEHICLE_TYPES),
                 F.count_if(~known).cast("long").alias("other")))


LOT_DAILY_VEHICLE_TYPES_SQL = """
SELECT a.parking_lot_id, CAST(a.timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'car') AS BIGINT) AS car,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'motorbike') AS BIGINT) AS motorbike,
       CAST(count(*) FILTER (WHERE v.vehicle_type = 'truck') AS BIGINT) AS truck,
       CAST(count(*) FILTER (WHERE v.vehicle_type NOT IN ('car', 'motorbike', 'truck')) AS BIGINT) AS other
FROM activity_log a JOIN vehicle_registry v ON a.vehicle_id = v.id
GROUP BY 1, 2
"""


# --- entries, exits and visits per lot ------------------------------------

def entries_exits() -> list:
    """Counts of rows whose activity type is exactly ``in`` and ``out``."""
    return [count_equal("activity_type", "in").alias("entries"),
            count_equal("activity_type", "out").alias("exits")]


def hourly_lot_entries_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries (``in``) and exits (``out``) per lot and event-time hour."""
    acts = _activities(spark, base_dir, "activity_type", "timestamp", "parking_lot_id")
    return windowed(acts, "timestamp", entries_exits(), by=("parking_lot_id",))


HOURLY_LOT_ENTRIES_EXITS_SQL = """
SELECT parking_lot_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start,
       CAST(count(*) FILTER (WHERE activity_type = 'in') AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE activity_type = 'out') AS BIGINT) AS exits
FROM activity_log GROUP BY 1, 2
"""


def net_occupancy(activities: DataFrame) -> DataFrame:
    """Entries, exits and net change per lot; on a stream, an update-mode aggregate."""
    out = activities.groupBy("parking_lot_id").agg(*entries_exits())
    return out.withColumn("net", F.col("entries") - F.col("exits"))


def lot_net_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries, exits and their difference per lot over all activity: the net change in occupancy."""
    return net_occupancy(_activities(spark, base_dir, "activity_type", "parking_lot_id"))


LOT_NET_OCCUPANCY_SQL = """
SELECT parking_lot_id,
       CAST(count(*) FILTER (WHERE activity_type = 'in') AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE activity_type = 'out') AS BIGINT) AS exits,
       CAST(count(*) FILTER (WHERE activity_type = 'in') - count(*) FILTER (WHERE activity_type = 'out') AS BIGINT) AS net
FROM activity_log GROUP BY 1
"""


def visit_counts(activities: DataFrame) -> DataFrame:
    """Running count of activity rows per lot (all types, all rows)."""
    return running_count(activities, ["parking_lot_id"], "visit_count")


def lot_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of activity rows per lot; as a stream, each change is re-emitted."""
    return visit_counts(_activities(spark, base_dir, "parking_lot_id"))


LOT_VISIT_COUNTS_SQL = """
SELECT parking_lot_id, CAST(count(*) AS BIGINT) AS visit_count FROM activity_log GROUP BY 1
"""


def lot_hourly_occupancy_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net entries per lot and hour, with their running sum over the lot's hours."""
    acts = _activities(spark, base_dir, "activity_type", "timestamp", "parking_lot_id")
    hourly = windowed(acts, "timestamp", [
        (count_equal("activity_type", "in") - count_equal("activity_type", "out")).alias("hourly_net")],
        by=("parking_lot_id",))
    # One row per lot and active hour: the running sum is a window over a
    # table whose size is bounded by lots times hours, not by activity rows.
    return cumulative(hourly, ["parking_lot_id"], "window_start", "hourly_net", "running_net")


LOT_HOURLY_OCCUPANCY_RUNNING_SQL = """
WITH h AS (
  SELECT parking_lot_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start,
         count(*) FILTER (WHERE activity_type = 'in') - count(*) FILTER (WHERE activity_type = 'out') AS hourly_net
  FROM activity_log GROUP BY 1, 2)
SELECT parking_lot_id, window_start, CAST(hourly_net AS BIGINT) AS hourly_net,
       CAST(sum(hourly_net) OVER (PARTITION BY parking_lot_id ORDER BY window_start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net
FROM h
"""


def busiest_lot_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each lot, the hour with the most activity (the earliest on ties) and its count."""
    acts = _activities(spark, base_dir, "timestamp", "parking_lot_id")
    hourly = windowed(acts, "timestamp", [F.count(F.lit(1)).alias("activity_count")],
                      by=("parking_lot_id",))
    # Most rows first, then the earliest hour on ties.
    return arg_max(hourly, ["parking_lot_id"],
                   [F.col("activity_count"), -F.unix_micros("window_start")],
                   ["window_start", "activity_count"])


BUSIEST_LOT_HOURS_SQL = """
WITH h AS (SELECT parking_lot_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start,
                  count(*) AS activity_count FROM activity_log GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY parking_lot_id ORDER BY activity_count DESC, window_start) AS rn FROM h)
SELECT parking_lot_id, window_start, CAST(activity_count AS BIGINT) AS activity_count FROM r WHERE rn = 1
"""


# --- vehicles and owners ----------------------------------------------------

def daily_active_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicles and activity rows per UTC day."""
    acts = _activities(spark, base_dir, "vehicle_id", "timestamp")
    return (acts.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count_distinct("vehicle_id").alias("vehicles"),
                 F.count(F.lit(1)).alias("activities")))


DAILY_ACTIVE_VEHICLES_SQL = """
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS activities
FROM activity_log GROUP BY 1
"""


def top_active_vehicles(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with the most activity rows, ranked, smaller id first on ties."""
    acts = _activities(spark, base_dir, "vehicle_id").where(F.col("vehicle_id").isNotNull())
    counts = acts.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("activity_count"))
    ranked = top_k(counts, k, [F.col("activity_count").desc(), F.col("vehicle_id").asc()])
    return ranked.select("rank", "vehicle_id", "activity_count")


TOP_ACTIVE_VEHICLES_SQL = """
WITH c AS (SELECT vehicle_id, count(*) AS activity_count FROM activity_log
           WHERE vehicle_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY activity_count DESC, vehicle_id) AS INTEGER) AS rank,
             vehicle_id, CAST(activity_count AS BIGINT) AS activity_count FROM c)
SELECT * FROM r WHERE rank <= 100
"""


def owner_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows and distinct vehicles per vehicle owner."""
    acts = _activities(spark, base_dir, "vehicle_id")
    owners = _vehicles(spark, base_dir, "id", "owner_id").withColumnRenamed("id", "vehicle_id")
    # Count per vehicle first: a fleet vehicle's rows collapse to one row
    # before the join, and the distinct count becomes a plain count.
    per_vehicle = acts.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    joined = lookup(per_vehicle, owners, "vehicle_id")
    return joined.groupBy("owner_id").agg(F.sum("n").cast("long").alias("activities"),
                                          F.count(F.lit(1)).alias("vehicles"))


OWNER_ACTIVITY_COUNTS_SQL = """
SELECT v.owner_id, CAST(count(*) AS BIGINT) AS activities, CAST(count(DISTINCT a.vehicle_id) AS BIGINT) AS vehicles
FROM activity_log a JOIN vehicle_registry v ON a.vehicle_id = v.id GROUP BY 1
"""


def activity_unknown_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows that the vehicle lookup drops: no vehicle read, or a vehicle the table does not know."""
    acts = _activities(spark, base_dir)
    known = _vehicles(spark, base_dir, "id").withColumnRenamed("id", "vehicle_id")
    return acts.join(known, "vehicle_id", "left_anti").select(*ACTIVITY_COLUMNS)


ACTIVITY_UNKNOWN_VEHICLES_SQL = """
SELECT a.id, a.activity_type, a.vehicle_id, a.timestamp AT TIME ZONE 'UTC' AS timestamp, a.parking_lot_id
FROM activity_log a
WHERE a.vehicle_id IS NULL OR NOT EXISTS (SELECT 1 FROM vehicle_registry v WHERE v.id = a.vehicle_id)
"""


def vehicles_never_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered vehicles without any activity row."""
    # Reduced to distinct vehicles first: an anti join cannot split a vehicle with many rows.
    seen = _activities(spark, base_dir, "vehicle_id").where(F.col("vehicle_id").isNotNull()).distinct()
    vehicles = _vehicles(spark, base_dir, "id", "license_plate", "vehicle_type", "is_tracked")
    return vehicles.join(seen, vehicles["id"] == seen["vehicle_id"], "left_anti")


VEHICLES_NEVER_SEEN_SQL = """
SELECT v.id, v.license_plate, v.vehicle_type, v.is_tracked FROM vehicle_registry v
WHERE NOT EXISTS (SELECT 1 FROM activity_log a WHERE a.vehicle_id = v.id)
"""


def tracked_vehicle_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest activity (time, lot, type) of every vehicle on the watch list; null when it has none."""
    tracked = (_vehicles(spark, base_dir, "id", "is_tracked").where("is_tracked = true")
               .select(F.col("id").alias("vehicle_id")))
    acts = _activities(spark, base_dir).join(tracked, "vehicle_id", "left_semi")
    last = arg_max(acts, ["vehicle_id"], [F.col("timestamp"), F.col("id")],
                   ["timestamp", "parking_lot_id", "activity_type"])
    return (tracked.join(last, "vehicle_id", "left")
            .select("vehicle_id", F.col("timestamp").alias("last_seen"), "parking_lot_id", "activity_type"))


TRACKED_VEHICLE_LAST_SEEN_SQL = """
WITH r AS (SELECT vehicle_id, timestamp, parking_lot_id, activity_type,
                  row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) AS rn
           FROM activity_log WHERE vehicle_id IS NOT NULL)
SELECT v.id AS vehicle_id, r.timestamp AT TIME ZONE 'UTC' AS last_seen, r.parking_lot_id, r.activity_type
FROM vehicle_registry v LEFT JOIN r ON r.vehicle_id = v.id AND r.rn = 1
WHERE v.is_tracked
"""


# --- ordered reports -------------------------------------------------------

def late_rows(activities: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Rows more than ``delay_seconds`` behind the latest event time seen in
    earlier rows (by id): what a watermark of that delay would drop."""
    timed = activities.select("id", truncate_to_second("timestamp").alias("event_time"))
    seen = running_max_before(timed, "id", "event_time", "max_seen")
    lag = F.unix_seconds("max_seen") - F.unix_seconds("event_time")
    return (seen.where(lag > F.lit(delay_seconds))
            .select("id", "event_time", "max_seen", lag.alias("lag_seconds")))


def late_activity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows that arrive more than a minute behind the latest event time already seen: what a one-minute watermark drops."""
    return late_rows(_activities(spark, base_dir, "id", "timestamp"))


LATE_ACTIVITY_ROWS_SQL = """
WITH t AS (SELECT id, date_trunc('second', timestamp AT TIME ZONE 'UTC') AS event_time FROM activity_log),
m AS (SELECT id, event_time, max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM t)
SELECT id, event_time, max_seen, CAST(date_diff('second', event_time, max_seen) AS BIGINT) AS lag_seconds
FROM m WHERE date_diff('second', event_time, max_seen) > 60
"""


def seconds_between(start: str, end: str):
    """Seconds from ``start`` to ``end``, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def stays(activities: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Pair each entry with the vehicle's immediately following row at the
    same lot when that row is an exit."""
    rows = activities.where(F.col("vehicle_id").isNotNull())
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(bucket_seconds))
    paired = with_neighbour(rows, ["vehicle_id", "parking_lot_id"], [F.col("timestamp"), F.col("id")],
                            bucket, ["activity_type", "id", "timestamp"], "next_")
    return (paired.where((F.col("activity_type") == "in") & (F.col("next_activity_type") == "out"))
            .select("vehicle_id", "parking_lot_id", F.col("id").alias("in_id"),
                    F.col("next_id").alias("out_id"), F.col("timestamp").alias("entered_at"),
                    F.col("next_timestamp").alias("left_at"),
                    seconds_between("timestamp", "next_timestamp").alias("duration_seconds")))


def parking_stay_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking stays: each entry paired with the vehicle's immediately following exit at the same lot, with its duration."""
    return stays(_activities(spark, base_dir))


PARKING_STAY_DURATIONS_SQL = """
WITH t AS (SELECT vehicle_id, parking_lot_id, id, activity_type, timestamp AT TIME ZONE 'UTC' AS ts
           FROM activity_log WHERE vehicle_id IS NOT NULL),
n AS (SELECT *, lead(activity_type) OVER w AS next_type, lead(id) OVER w AS next_id, lead(ts) OVER w AS next_ts
      FROM t WINDOW w AS (PARTITION BY vehicle_id, parking_lot_id ORDER BY ts, id))
SELECT vehicle_id, parking_lot_id, id AS in_id, next_id AS out_id, ts AS entered_at, next_ts AS left_at,
       (epoch_us(next_ts) - epoch_us(ts)) / 1000000.0 AS duration_seconds
FROM n WHERE activity_type = 'in' AND next_type = 'out'
"""


# --- approximate reports ---------------------------------------------------

def stay_duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of stays and approximate median and 95th percentile of stay duration per lot."""
    s = stays(_activities(spark, base_dir))
    # Greenwald-Khanna summaries merge across tasks; 1/accuracy bounds the rank error.
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], 10_000)
    return (s.groupBy("parking_lot_id").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("parking_lot_id", "stays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def lot_hourly_distinct_vehicles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicles per lot and event-time hour, estimated from mergeable sketches."""
    acts = _activities(spark, base_dir, "vehicle_id", "timestamp", "parking_lot_id").where(F.col("vehicle_id").isNotNull())
    return windowed(acts, "timestamp", [approx_distinct("vehicle_id").alias("approx_vehicles")], by=["parking_lot_id"])


def heavy_hitters(activities: DataFrame, support: float = 0.001) -> DataFrame:
    """Vehicles holding at least ``support`` of the rows with a vehicle.

    Counting is one partial aggregation: each task keeps one counter per
    vehicle it sees (spilling when needed) and the shuffle carries one row
    per vehicle and task, so memory stays bounded whatever the skew.  The
    counts are exact, which meets any error allowance of a sketch.
    """
    known = activities.where(F.col("vehicle_id").isNotNull())
    counts = known.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("est_count"))
    # The total is one number, fetched once and applied as a literal bound.
    total = known.count()
    return counts.where(F.col("est_count") >= F.lit(total * support)).select("vehicle_id", "est_count")


def vehicle_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles holding at least 0.1% of the activity rows that name a vehicle, with their counts."""
    return heavy_hitters(_activities(spark, base_dir, "vehicle_id"))


# --- hash store of hourly counts ----------------------------------------------

COUNTS_KEYSPACE = "parking_lot_vehicle"


def count_records(counts: DataFrame) -> DataFrame:
    """Hourly counts as keyed records: key is the hour start text, value the
    JSON object of the three counts."""
    return counts.select(hour_key("window_start").alias("key"), encode_json(*VEHICLE_TYPES).alias("value"))


def counts_to_hashes(records: DataFrame, order=None) -> DataFrame:
    """Fold count records into one hash per hour.  ``order`` ranks records
    published more than once (later wins); in a single batch every hour has
    one record."""
    fields = F.from_json("value", "map<string,string>")
    key = F.concat(F.lit(f"{COUNTS_KEYSPACE}:"), F.col("key"))
    return fold_hashes(records, key, fields, [order if order is not None else F.lit(0)])


def hourly_counts_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly car, motorbike and truck counts as a hash store: one hash per hour, one field per type."""
    return counts_to_hashes(count_records(hourly_vehicle_counts(spark, base_dir)))


HOURLY_COUNTS_STORE_SQL = f"""
WITH c AS ({HOURLY_VEHICLE_COUNTS_SQL}),
k AS (SELECT 'parking_lot_vehicle:' || strftime(window_start, '%Y-%m-%d %H:%M:%S') AS hash_key, car, motorbike, truck FROM c)
SELECT hash_key, 'car' AS field, CAST(car AS VARCHAR) AS value FROM k
UNION ALL SELECT hash_key, 'motorbike', CAST(motorbike AS VARCHAR) FROM k
UNION ALL SELECT hash_key, 'truck', CAST(truck AS VARCHAR) FROM k
"""


# --- demand forecast --------------------------------------------------------------

WEEK_HOURS = 168


def forecast_hourly(activities: DataFrame, horizon_hours: int = 24, weeks: int = 4) -> DataFrame:
    """Seasonal forecast of activity rows per lot for the ``horizon_hours``
    after the last observed hour.

    The forecast of an hour is the mean of the lot's counts at the same hour
    of the week over the previous ``weeks`` weeks since the lot's first row;
    hours without rows count as zero.  Each past count is sent forward to
    the future hours it predicts (at most ``weeks`` of them), and every lot
    with history gets one row per future hour.
    """
    hour = F.date_trunc("hour", "timestamp")
    # The last hour, as epoch seconds: one number for the driver.
    last_s = activities.agg(F.unix_seconds(F.max(hour))).first()[0]
    if last_s is None:
        return activities.sparkSession.createDataFrame(
            [], "parking_lot_id int, window_start timestamp, forecast double, weeks_used int")
    week = WEEK_HOURS * 3600
    counts = activities.groupBy("parking_lot_id", F.unix_seconds(hour).alias("h")).agg(F.count(F.lit(1)).alias("n"))
    ahead = (counts.where(F.col("h") > F.lit(last_s - weeks * week)).withColumn("w", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
             .withColumn("t", F.col("h") + F.col("w") * F.lit(week))
             .where((F.col("t") > F.lit(last_s)) & (F.col("t") <= F.lit(last_s + horizon_hours * 3600)))
             .groupBy("parking_lot_id", "t").agg(F.sum("n").alias("total")))
    lots = counts.groupBy("parking_lot_id").agg(F.min("h").alias("first"))
    grid = lots.withColumn("t", F.explode(F.sequence(F.lit(last_s + 3600),
                                                     F.lit(last_s + horizon_hours * 3600), F.lit(3600))))
    used = F.least(F.lit(weeks), F.floor((F.col("t") - F.col("first")) / F.lit(week))).cast("int")
    out = grid.join(ahead, ["parking_lot_id", "t"], "left").withColumn("weeks_used", used)
    forecast = F.when(F.col("weeks_used") > 0,
                      F.coalesce(F.col("total"), F.lit(0)) / F.col("weeks_used")).otherwise(F.lit(None))
    return out.select("parking_lot_id", F.timestamp_seconds("t").alias("window_start"),
                      forecast.cast("double").alias("forecast"), "weeks_used")


def lot_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of the next day's hourly activity per lot from the same hours of the previous weeks."""
    return forecast_hourly(_activities(spark, base_dir, "timestamp", "parking_lot_id"))


# --- repeated scans -------------------------------------------------------------------

def double_scans(activities: DataFrame, within_seconds: float = 1.5,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Rows that repeat the previous scan of the same vehicle, lot and
    activity type (by time, then id) within ``within_seconds``."""
    rows = activities.where(F.col("vehicle_id").isNotNull())
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(bucket_seconds))
    prev = with_neighbour(rows, ["vehicle_id", "parking_lot_id", "activity_type"],
                          [F.col("timestamp"), F.col("id")], bucket, ["id", "timestamp"], "prev_",
                          direction="previous")
    gap = seconds_between("prev_timestamp", "timestamp")
    return (prev.where(F.col("prev_id").isNotNull() & (gap <= F.lit(within_seconds)))
            .select("id", "vehicle_id", "parking_lot_id", "activity_type", "timestamp",
                    F.col("prev_id").alias("previous_id"), gap.alias("gap_seconds")))


def activity_double_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated gate scans of the same vehicle, lot and activity type within 1.5 seconds."""
    return double_scans(_activities(spark, base_dir))


ACTIVITY_DOUBLE_SCANS_SQL = """
WITH t AS (SELECT id, vehicle_id, parking_lot_id, activity_type, timestamp AT TIME ZONE 'UTC' AS ts
           FROM activity_log WHERE vehicle_id IS NOT NULL),
p AS (SELECT *, lag(id) OVER w AS previous_id, lag(ts) OVER w AS prev_ts
      FROM t WINDOW w AS (PARTITION BY vehicle_id, parking_lot_id, activity_type ORDER BY ts, id))
SELECT id, vehicle_id, parking_lot_id, activity_type, ts AS timestamp, previous_id,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds
FROM p WHERE previous_id IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 <= 1.5
"""


# --- visits lacking a row -------------------------------------------------------------

def unpaired_visits(activities: DataFrame) -> DataFrame:
    """Per lot and UTC day, entries not followed by an exit and exits not
    preceded by an entry, for rows with a vehicle.

    Each exit closes at most one stay, so the counts are the day's entries
    (exits) minus the stays that entered (left) that day.  This reuses the
    stay pairing and needs no second ordered pass.
    """
    rows = activities.where(F.col("vehicle_id").isNotNull())
    s = stays(rows)
    day = F.to_date("timestamp").alias("day")
    counts = rows.groupBy("parking_lot_id", day).agg(
        count_equal("activity_type", "in").alias("entries"), count_equal("activity_type", "out").alias("exits"))
    entered = s.groupBy("parking_lot_id", F.to_date("entered_at").alias("day")).agg(F.count(F.lit(1)).alias("paired_in"))
    left = s.groupBy("parking_lot_id", F.to_date("left_at").alias("day")).agg(F.count(F.lit(1)).alias("paired_out"))
    out = counts.join(entered, ["parking_lot_id", "day"], "left").join(left, ["parking_lot_id", "day"], "left")
    return out.select(
        "parking_lot_id", "day",
        (F.col("entries") - F.coalesce("paired_in", F.lit(0))).alias("entries_without_exit"),
        (F.col("exits") - F.coalesce("paired_out", F.lit(0))).alias("exits_without_entry"))


def lot_unpaired_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries without a following exit and exits without a preceding entry, per lot and day."""
    return unpaired_visits(_activities(spark, base_dir))


LOT_UNPAIRED_VISITS_SQL = """
WITH t AS (SELECT parking_lot_id, activity_type, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
                  lead(activity_type) OVER w AS next_type, lag(activity_type) OVER w AS prev_type
           FROM activity_log WHERE vehicle_id IS NOT NULL
           WINDOW w AS (PARTITION BY vehicle_id, parking_lot_id ORDER BY timestamp, id))
SELECT parking_lot_id, day,
       CAST(count(*) FILTER (WHERE activity_type = 'in' AND next_type IS DISTINCT FROM 'out') AS BIGINT) AS entries_without_exit,
       CAST(count(*) FILTER (WHERE activity_type = 'out' AND prev_type IS DISTINCT FROM 'in') AS BIGINT) AS exits_without_entry
FROM t GROUP BY 1, 2
"""


# --- stays by vehicle type ----------------------------------------------------------

def stays_by_type(activities: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Stays per lot and vehicle type (text exact), with their mean and
    longest duration; stays of vehicles the table does not know drop.

    Stays are paired first and aggregated per vehicle and lot, so the
    lookup joins one row per vehicle and lot, not one per stay.
    """
    s = stays(activities)
    # Durations are summed as whole microseconds, so the mean is exact up to
    # its final division, whatever order the partial sums arrive in.
    micros = F.unix_micros("left_at") - F.unix_micros("entered_at")
    per_vehicle = s.groupBy("vehicle_id", "parking_lot_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(micros).alias("total"),
        F.max("duration_seconds").alias("longest"))
    typed = typed_activity(per_vehicle, vehicles)
    return (typed.groupBy("parking_lot_id", "vehicle_type")
            .agg(F.sum("n").cast("long").alias("stays"),
                 (F.sum("total") / F.sum("n") / F.lit(1_000_000.0)).alias("mean_duration_seconds"),
                 F.max("longest").alias("max_duration_seconds")))


def lot_stay_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays per lot and vehicle type, with mean and longest duration: do trucks occupy a lot longer than cars?"""
    return stays_by_type(_activities(spark, base_dir), _vehicles(spark, base_dir, "id", "vehicle_type"))


LOT_STAY_BY_VEHICLE_TYPE_SQL = f"""
SELECT s.parking_lot_id, v.vehicle_type, CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(epoch_us(s.left_at) - epoch_us(s.entered_at)) AS DOUBLE) / count(*) / 1000000.0 AS mean_duration_seconds,
       max(s.duration_seconds) AS max_duration_seconds
FROM ({PARKING_STAY_DURATIONS_SQL}) s JOIN vehicle_registry v ON s.vehicle_id = v.id
GROUP BY 1, 2
"""


def stay_quantiles_by_type(activities: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Number of stays per lot and vehicle type (text exact) and approximate
    median and 95th percentile of their duration; stays of unknown vehicles drop.

    Each quantile is a duration that occurs, at most 0.01% of the stays off in rank.
    """
    typed = typed_activity(stays(activities), vehicles)
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], 10_000)
    return (typed.groupBy("parking_lot_id", "vehicle_type").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("parking_lot_id", "vehicle_type", "stays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def lot_stay_quantiles_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and long stays per lot and vehicle type: their number, median and 95th percentile."""
    return stay_quantiles_by_type(_activities(spark, base_dir), _vehicles(spark, base_dir, "id", "vehicle_type"))
