"""The parking streaming application.

Eight streaming queries run side by side, each with its own checkpoint, so
each resumes its own offsets and state after a stop:

* ``sensors``                 device messages routed by topic rule;
* ``tracked_vehicles``        alerts: activities joined to tracked vehicle
                              versions updated within the 30 days before;
* ``parking_lot_vehicle``     car, motorbike and truck counts per hour
                              (complete mode republishes every hour on each
                              trigger; update mode bounds state by watermark);
* ``parking_space_state_raw`` readings of active sensors as space states;
* ``parking_space_state``     those states in schema-and-payload envelopes;
* the space table sink        envelopes folded into the parking-space table;
* the hash sink               hourly counts folded into one hash per hour;
* ``parking_lot_agg``         running visit count per lot, re-emitted in
                              update mode whenever it changes (optional).

Topics chain the queries: a query's output topic is the next one's input.
``run`` blocks until any query ends, which ends the application.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.codecs import parse_wire_time
from lotwise.functions.routing import SENSOR_RULES
from lotwise.operators.latest import apply_updates, merge_hashes
from lotwise.plans.activity import counts_to_hashes
from lotwise.plans.sensors import unwrap_envelopes
from lotwise.sinks.tables import KeyedTable
from lotwise.sinks.topics import write_topic
from lotwise.sources.topics import read_topic, topic_path
from lotwise.streaming import pipelines as P

SPACE_FIELDS = ["state", "vehicle_id", "updated_at"]


@dataclass
class AppConfig:
    """Where the application reads and writes, and how it behaves.

    ``topics``, ``checkpoints`` and ``tables`` must be shared, durable
    folders.  ``vehicles`` and ``sensors`` are the static lookups, read
    again by every micro-batch: a JDBC table is queried again, so each batch
    sees the table as it is then (a Parquet table's file list is fixed when
    its DataFrame is created).  ``spaces`` seeds the space table.  ``rules``
    say which topic a device message goes to.
    """

    topics: str
    checkpoints: str
    tables: str
    vehicles: DataFrame
    sensors: DataFrame
    spaces: DataFrame
    counts_mode: str = "complete"
    on_reject: str = "error"
    brokers: str | None = None
    trigger: dict | None = None
    max_files_per_trigger: int | None = None
    visit_counts: bool = True
    rules: Sequence[tuple[str, str]] = tuple(SENSOR_RULES)


def ensure_topic(spark: SparkSession, root: str, topic: str) -> None:
    """Create the folder of a topic so that readers can start before its writer.

    It must hold no file: a reader that found one would not look for the writer's
    log of complete files, and could read a file that is still being written.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(topic_path(root, topic))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def space_changes(batch: DataFrame) -> DataFrame:
    """Envelope records as changes of the space table, in arrival order by ``timestamp`` and ``value``."""
    env = batch.select(F.col("key").cast("string").alias("key_json"),
                       F.col("value").cast("string").alias("value_json"), "timestamp", "value")
    return unwrap_envelopes(env).withColumn("updated_at", parse_wire_time("updated_at"))


def space_table(spark: SparkSession, cfg: AppConfig) -> KeyedTable:
    """The parking-space table; changes update its rows and never add any."""
    def fold(current: DataFrame, changes: DataFrame) -> DataFrame:
        return apply_updates(current, changes, "id", SPACE_FIELDS, [F.col("timestamp"), F.col("value")])

    return KeyedTable(spark, f"{cfg.tables.rstrip('/')}/parking_spaces", "id", space_changes, fold)


def count_hashes(batch: DataFrame) -> DataFrame:
    """Hourly count records as hashes, the last record of an hour counting."""
    return counts_to_hashes(batch.select(F.col("key").cast("string").alias("key"),
                                         F.col("value").cast("string").alias("value"), "timestamp"),
                            order=F.col("timestamp"))


def count_store(spark: SparkSession, path: str) -> KeyedTable:
    """The store of one hash per hour."""
    return KeyedTable(spark, path, "hash_key", count_hashes, merge_hashes)


def hash_store(spark: SparkSession, cfg: AppConfig) -> KeyedTable:
    return count_store(spark, f"{cfg.tables.rstrip('/')}/parking_lot_vehicle_hashes")


def _topic(spark: SparkSession, cfg: AppConfig, name: str) -> DataFrame:
    return read_topic(spark, cfg.topics, name, brokers=cfg.brokers,
                      max_files_per_trigger=cfg.max_files_per_trigger)


def _sink(df: DataFrame, cfg: AppConfig, name: str, fn) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", f"{cfg.checkpoints}/{name}").queryName(name)
    if cfg.trigger:
        writer = writer.trigger(**cfg.trigger)
    return writer.foreachBatch(fn).start()


def start_stage(spark: SparkSession, cfg: AppConfig, stage: str,
                messages: DataFrame | None = None) -> list[StreamingQuery]:
    """Start the queries of one stage: ``inputs`` (routing, alerts, counts),
    ``states``, ``envelopes`` or ``sinks``; ``start_all`` starts them all."""
    def topic_write(df, name, mode="append"):
        return write_topic(df, cfg.topics, name, f"{cfg.checkpoints}/{name}", mode=mode,
                           brokers=cfg.brokers, trigger=cfg.trigger, query_name=name)

    if stage == "inputs":
        for t in ("jdbc_activity_logs", "jdbc_vehicles"):
            ensure_topic(spark, cfg.topics, t)
        queries = []
        if messages is not None:
            # Each topic of the rules has its own writer and checkpoint.
            queries += [topic_write(P.routed_messages(messages, cfg.rules, topic), topic)
                        for topic in dict.fromkeys(topic for topic, _ in cfg.rules)]
        acts = _topic(spark, cfg, "jdbc_activity_logs")
        vehs = _topic(spark, cfg, "jdbc_vehicles")
        queries.append(topic_write(P.alert_records(acts, vehs), "tracked_vehicles"))
        counts = P.count_records(P.hourly_counts(_topic(spark, cfg, "jdbc_activity_logs"), cfg.vehicles))
        queries.append(topic_write(counts, "parking_lot_vehicle", mode=cfg.counts_mode))
        if cfg.visit_counts:
            visits = P.visit_count_records(_topic(spark, cfg, "jdbc_activity_logs"))
            queries.append(topic_write(visits, "parking_lot_agg", mode="update"))
        return queries
    if stage == "states":
        ensure_topic(spark, cfg.topics, "sensors")
        return [topic_write(P.space_state_records(_topic(spark, cfg, "sensors"), cfg.sensors),
                            "parking_space_state_raw")]
    if stage == "envelopes":
        ensure_topic(spark, cfg.topics, "parking_space_state_raw")
        raw = _topic(spark, cfg, "parking_space_state_raw")
        queries = [topic_write(P.envelope_records(raw, cfg.on_reject), "parking_space_state")]
        if cfg.on_reject != "error":
            queries.append(topic_write(P.envelope_rejects(_topic(spark, cfg, "parking_space_state_raw")),
                                       "parking_space_state_rejects"))
        return queries
    if stage == "sinks":
        for t in ("parking_space_state", "parking_lot_vehicle"):
            ensure_topic(spark, cfg.topics, t)
        spaces = space_table(spark, cfg)
        if spaces.read() is None:
            spaces.initialise(cfg.spaces.select("id", *SPACE_FIELDS))
        hashes = hash_store(spark, cfg)
        return [_sink(_topic(spark, cfg, "parking_space_state"), cfg, "parking_spaces",
                      spaces.sink()),
                _sink(_topic(spark, cfg, "parking_lot_vehicle"), cfg, "parking_lot_vehicle_hashes",
                      hashes.sink())]
    raise ValueError(f"unknown stage {stage!r}")


STAGES = ("inputs", "states", "envelopes", "sinks")


def start_all(spark: SparkSession, cfg: AppConfig, messages: DataFrame | None = None) -> list[StreamingQuery]:
    """Start every query of the application."""
    queries = []
    for stage in STAGES:
        queries.extend(start_stage(spark, cfg, stage, messages))
    return queries


def run(spark: SparkSession, cfg: AppConfig, messages: DataFrame | None = None) -> None:
    """Start the application and block until any of its queries ends; then stop
    the others.  A query that failed raises its error."""
    queries = start_all(spark, cfg, messages)
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_available(spark: SparkSession, cfg: AppConfig, messages: DataFrame | None = None) -> None:
    """Run the whole application until it has processed everything available, then stop it.

    All queries run together, as in ``run``.  They are waited for in the order in
    which topics chain them, so each has its whole input when its turn comes.  If one
    fails, the others stop and its error is raised.
    """
    queries = start_all(spark, cfg, messages)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
