"""Streaming jobs run over the tables: the whole application, and hourly
counts in update mode.

Their inputs are published from the tables first, the way the capture jobs
publish them in deployment: activity rows through the id-cursor capture,
vehicle change records and device messages as they were received.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, StringType, StructField, StructType,
                               TimestampType)

from lotwise.functions.routing import route
from lotwise.functions.schemas import TOPIC_RECORD
from lotwise.plans.activity import COUNTS_KEYSPACE, VEHICLE_TYPES
from lotwise.operators.latest import latest_per_key
from lotwise.plans.capture import ACTIVITY_TOPIC, VEHICLE_TOPIC, Capture
from lotwise.session import shared_folder, use_utc
from lotwise.sinks.tables import KeyedTable
from lotwise.sinks.topics import archive_topics, read_archive
from lotwise.sources.tables import (ACTIVITY_LOG, PARKING_SPACE, SENSOR_FEED, SENSOR_REGISTRY,
                                    VEHICLE_FEED, VEHICLE_REGISTRY, read_table, stream_table)
from lotwise.sources.topics import read_topic, topic_path
from lotwise.streaming import app as App
from lotwise.streaming import pipelines as P

SENSOR_MESSAGE = StructType([
    StructField("received_at", TimestampType()),
    StructField("mqtt_topic", StringType()),
    StructField("client_id", StringType()),
    StructField("payload", BinaryType()),
])


def publish_inputs(spark: SparkSession, base_dir: str, topics: str, state: str,
                   polls: int = 1) -> Capture:
    """Publish the activity table through the capture (in ``polls`` polls)
    and the vehicle change records as received."""
    acts = read_table(spark, base_dir, ACTIVITY_LOG)
    cap = Capture(spark, acts, "id", ACTIVITY_TOPIC, topics, state)
    (read_table(spark, base_dir, VEHICLE_FEED).select(*TOPIC_RECORD.fieldNames())
     .write.mode("overwrite").parquet(topic_path(topics, VEHICLE_TOPIC)))
    return cap


def summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """Records per output."""
    counts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("output"), "records")
              for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, counts)


def parking_streaming_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole application once over the tables; report records per output."""
    use_utc(spark)
    root = shared_folder(spark, "app")
    topics = f"{root}/topics"
    cap = publish_inputs(spark, base_dir, topics, f"{root}/state")
    cap.run()
    cfg = App.AppConfig(topics=topics, checkpoints=f"{root}/checkpoints", tables=f"{root}/tables",
                        vehicles=read_table(spark, base_dir, VEHICLE_REGISTRY, ["id", "vehicle_type"]),
                        sensors=read_table(spark, base_dir, SENSOR_REGISTRY),
                        spaces=read_table(spark, base_dir, PARKING_SPACE), on_reject="drop")
    messages = stream_table(spark, base_dir, SENSOR_FEED, SENSOR_MESSAGE)
    App.run_available(spark, cfg, messages)
    names = ["sensors", "tracked_vehicles", "parking_lot_vehicle", "parking_lot_agg", "parking_space_state_raw",
             "parking_space_state", "parking_space_state_rejects"]
    outputs = {n: read_topic(spark, topics, n, stream=False) for n in names}
    outputs["parking_spaces"] = App.space_table(spark, cfg).read()
    outputs["parking_lot_vehicle_hashes"] = App.hash_store(spark, cfg).read()
    return summary(outputs)


def topic_archive(spark: SparkSession, base_dir: str, topics: str = "jdbc_vehicles,sensors") -> DataFrame:
    """Every record of the listed topics, read in one job and kept in a table split by topic and day."""
    use_utc(spark)
    messages = route(stream_table(spark, base_dir, SENSOR_FEED, SENSOR_MESSAGE))
    received = {VEHICLE_TOPIC: stream_table(spark, base_dir, VEHICLE_FEED, TOPIC_RECORD).select("topic", "timestamp", "value"),
                "sensors": messages.select("topic", F.col("received_at").alias("timestamp"), F.col("payload").alias("value"))}
    records = reduce(DataFrame.unionByName, [received[t.strip()] for t in topics.split(",")])
    root = shared_folder(spark, "archive")
    query = archive_topics(records, f"{root}/table", f"{root}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return read_archive(spark, f"{root}/table")


def hashes_to_counts(hashes: DataFrame) -> DataFrame:
    """Hourly count hashes back to rows: window_start and the three counts."""
    start = F.to_timestamp(F.substring("hash_key", len(COUNTS_KEYSPACE) + 2, 19))
    return hashes.groupBy(start.alias("window_start")).agg(
        *[F.max(F.when(F.col("field") == t, F.col("value"))).cast("long").alias(t) for t in VEHICLE_TYPES])


def hourly_counts_update_mode(spark: SparkSession, base_dir: str, polls: int = 4) -> DataFrame:
    """Hourly counts in update mode, with the activity table captured in
    ``polls`` successive polls and each poll processed as it lands.

    Rows that arrive more than a minute behind the latest event time of
    earlier polls are dropped by the watermark, and hour state is evicted
    once the watermark passes it: the store then holds the counts of
    on-time rows.
    """
    use_utc(spark)
    root = shared_folder(spark, "update-mode")
    topics = f"{root}/topics"
    n = read_table(spark, base_dir, ACTIVITY_LOG, ["id"]).count()
    cap = publish_inputs(spark, base_dir, topics, f"{root}/state")
    batch = max(1, math.ceil(n / polls))
    vehicles = read_table(spark, base_dir, VEHICLE_REGISTRY, ["id", "vehicle_type"])
    store = App.count_store(spark, f"{root}/tables/hashes")
    App.ensure_topic(spark, topics, ACTIVITY_TOPIC)
    records = P.count_records(P.hourly_counts(read_topic(spark, topics, ACTIVITY_TOPIC), vehicles))
    query = (records.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(store.sink()).start())
    try:
        before = None
        while before is None or cap.cursor() != before:
            before = cap.cursor()
            cap.run(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    return hashes_to_counts(store.read())


def last_activities(spark: SparkSession, path: str) -> KeyedTable:
    """The last activity of each vehicle by time, then id, kept from activity rows in any order.

    Vehicles that left stay in the table: a late row can then be told from a new one,
    however late it is.
    """
    fields = ["timestamp", "id", "activity_type", "parking_lot_id"]

    def last(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows.where("vehicle_id is not null"), ["vehicle_id"], [F.col("timestamp"), F.col("id")], fields)

    return KeyedTable(spark, path, "vehicle_id", last,
                      lambda current, new: new if current is None else last(current.unionByName(new)))


def vehicles_inside(last: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles whose last activity is an entry, with plate and owner where the vehicle is known."""
    known = vehicles.select(F.col("id").alias("vehicle_id"), "license_plate", "owner_id")
    return (last.where("activity_type = 'in'").select("vehicle_id", "parking_lot_id", F.col("timestamp").alias("since"))
            .join(known, "vehicle_id", "left"))


def lot_vehicles_inside(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vehicles now parked in each lot, kept current from gate events: for evacuations and abandoned vehicles."""
    use_utc(spark)
    schema = read_table(spark, base_dir, ACTIVITY_LOG).schema
    root = shared_folder(spark, "inside")
    table = last_activities(spark, f"{root}/last")
    query = (stream_table(spark, base_dir, ACTIVITY_LOG, schema).writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).foreachBatch(table.sink()).start())
    query.awaitTermination()
    return vehicles_inside(table.read(), read_table(spark, base_dir, VEHICLE_REGISTRY))


LOT_VEHICLES_INSIDE_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) AS n
           FROM activity_log WHERE vehicle_id IS NOT NULL)
SELECT l.vehicle_id, l.parking_lot_id, l.timestamp AT TIME ZONE 'UTC' AS since, v.license_plate, v.owner_id
FROM l LEFT JOIN vehicle_registry v ON v.id = l.vehicle_id WHERE l.n = 1 AND l.activity_type = 'in'
"""
