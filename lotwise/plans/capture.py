"""Capture jobs: publish changed table rows as schemaless JSON records.

The activity table only grows, so an id cursor finds new rows.  Vehicle rows
are also updated, so their cursor is the (change time, id) pair.  Each run
writes its records to the capture topic folder and saves the new cursor in
the shared folder; a later run continues after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.codecs import event_time, with_json
from lotwise.functions.schemas import ACTIVITY_RECORD, VEHICLE_RECORD
from lotwise.session import shared_folder, use_utc
from lotwise.sources.capture import (CursorStore, capture_time, json_record, poll_changes, poll_folder, poll_increasing,
                                     poll_until_caught_up, rows_after_change, rows_after_id, run_staged_polls, staged_polls)
from lotwise.sources.tables import ACTIVITY_LOG, VEHICLE_REGISTRY, read_table
from lotwise.sources.topics import as_records, read_topic, topic_path

ACTIVITY_TOPIC = "jdbc_activity_logs"
VEHICLE_TOPIC = "jdbc_vehicles"


def capture_records(rows: DataFrame, topic: str) -> DataFrame:
    """Rows as unkeyed topic records holding their JSON form."""
    return as_records(rows.select(json_record(rows).alias("__json")), topic, None, "__json")


class Capture:
    """A capture of one table into one topic, with its cursor store.

    ``topic_root`` holds the topic folders and ``state_dir`` the cursor; both
    must be shared folders that outlive the job.
    """

    def __init__(self, spark: SparkSession, table: DataFrame, id_col: str, topic: str,
                 topic_root: str, state_dir: str, by_change_time: bool = False):
        self.spark = spark
        self.table = table
        self.id_col = id_col
        self.topic = topic
        self.topic_root = topic_root
        self.store = CursorStore(spark, f"{state_dir.rstrip('/')}/{topic}-cursor")
        self.poll_fn = poll_changes if by_change_time else poll_increasing

    def _write(self, rows: DataFrame, poll: int) -> None:
        folder = poll_folder(topic_path(self.topic_root, self.topic), poll)
        capture_records(rows, self.topic).write.mode("overwrite").parquet(folder)

    def start_at(self, cursor) -> None:
        """Set the cursor before the first run (None: before all rows).  The topic
        starts empty, so that it can be read even if nothing is captured."""
        self._write(self.table.limit(0), 0)
        self.store.save({"cursor": cursor, "poll": 0, "pending": None})

    def run(self, batch: int | None = None) -> dict:
        """One poll: every row after the cursor (at most ``batch`` rows)."""
        return self.poll_fn(self.table, self.id_col, self.store, self._write, batch)

    def cursor(self):
        return (self.store.load() or {}).get("cursor")

    def records(self) -> DataFrame:
        return read_topic(self.spark, self.topic_root, self.topic, stream=False)


def _decoded(records: DataFrame, schema) -> DataFrame:
    return with_json(records.select("value"), "r", "value", schema).select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])


def activity_log_capture(spark: SparkSession, base_dir: str, cursor: int | None = None) -> DataFrame:
    """Activity rows after the id cursor, published as schemaless JSON records and read back as columns."""
    use_utc(spark)
    root = shared_folder(spark, "capture")
    cap = Capture(spark, read_table(spark, base_dir, ACTIVITY_LOG), "id", ACTIVITY_TOPIC,
                  f"{root}/topics", f"{root}/state")
    cap.start_at(cursor)
    cap.run()
    return _decoded(cap.records(), ACTIVITY_RECORD)


ACTIVITY_LOG_CAPTURE_SQL = """
SELECT id, activity_type, vehicle_id, CAST(floor(epoch_us(timestamp) / 1000) AS BIGINT) AS timestamp, parking_lot_id
FROM activity_log
"""


def vehicle_change_capture(spark: SparkSession, base_dir: str, cursor: tuple | None = None) -> DataFrame:
    """Vehicle rows changed after the (time, id) cursor, published as schemaless JSON records and read back."""
    use_utc(spark)
    root = shared_folder(spark, "capture")
    cap = Capture(spark, read_table(spark, base_dir, VEHICLE_REGISTRY), "id", VEHICLE_TOPIC,
                  f"{root}/topics", f"{root}/state", by_change_time=True)
    cap.start_at(list(cursor) if cursor else None)
    cap.run()
    return _decoded(cap.records(), VEHICLE_RECORD)


VEHICLE_CHANGE_CAPTURE_SQL = """
SELECT id, license_plate, vehicle_type, CAST(floor(epoch_us(created_at) / 1000) AS BIGINT) AS created_at,
       CAST(floor(epoch_us(updated_at) / 1000) AS BIGINT) AS updated_at, is_tracked, owner_id
FROM vehicle_registry
"""


def activity_records_to_rows(records: DataFrame) -> DataFrame:
    """Activity records decoded back to typed rows, event time truncated to
    the second: the form the alert and count jobs read."""
    return with_json(records.select("value"), "r", "value", ACTIVITY_RECORD).select(
        F.col("r.id").alias("activity_log_id"), F.col("r.activity_type").alias("activity_type"),
        F.col("r.vehicle_id").alias("vehicle_id"), event_time("r.timestamp").alias("event_time"),
        F.col("r.parking_lot_id").alias("parking_lot_id"))


def activity_record_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published activity records decoded back into typed rows with second-truncated event time."""
    use_utc(spark)
    table = read_table(spark, base_dir, ACTIVITY_LOG)
    return activity_records_to_rows(capture_records(table, ACTIVITY_TOPIC))


ACTIVITY_RECORD_DECODE_SQL = """
SELECT id AS activity_log_id, activity_type, vehicle_id,
       date_trunc('second', timestamp AT TIME ZONE 'UTC') AS event_time, parking_lot_id
FROM activity_log
"""


def capture_rounds(spark: SparkSession, table: DataFrame, id_col: str, state_dir: str, out_dir: str,
                   batch: int, by_change_time: bool = False, max_polls: int | None = None) -> DataFrame:
    """Capture ``table`` in polls of at most ``batch`` rows until caught up.

    Each poll's ids are written to ``out_dir/poll=N`` before the cursor is
    saved; a run stopped part-way resumes from the saved cursor.  Returns
    every captured id with its poll number.
    """
    store = CursorStore(spark, f"{state_dir.rstrip('/')}/rounds-cursor")

    def write(rows: DataFrame, poll: int) -> None:
        rows.select(id_col).write.mode("overwrite").parquet(poll_folder(out_dir, poll))

    poll_fn, polls = poll_changes if by_change_time else poll_increasing, 0
    if store.load() is None:
        write(table.limit(0), 0)  # the output exists even if nothing is captured
    elif store.load().get("pending") is not None:  # finish the poll that a stop interrupted
        poll_fn(table, id_col, store, write, batch)
        polls += 1
    cursor = (store.load() or {}).get("cursor")
    if by_change_time:
        after = rows_after_change(table, id_col, cursor).select(F.unix_micros(capture_time()).alias("__time"), id_col)
        staged = staged_polls(after.dropna(), ["__time", id_col], batch)
    else:
        after = rows_after_id(table, id_col, cursor).select(id_col)
        staged = [(end, rows) for (end,), rows in staged_polls(after.dropna(), [id_col], batch)]
    if max_polls is not None:
        staged = staged[:max(0, max_polls - polls)]
    run_staged_polls(staged, store, write)
    polls += len(staged)
    if max_polls is None or polls < max_polls:
        # Rows added meanwhile are caught by ordinary polls.
        poll_until_caught_up(poll_fn, table, id_col, store, write, batch, None if max_polls is None else max_polls - polls)
    return spark.read.parquet(out_dir).select(F.col(id_col).alias("id"), F.col("poll").cast("int"))


def activity_capture_rounds(spark: SparkSession, base_dir: str, batch: int = 100_000) -> DataFrame:
    """The activity table captured in bounded polls until caught up: each id with its poll."""
    use_utc(spark)
    root = shared_folder(spark, "rounds")
    return capture_rounds(spark, read_table(spark, base_dir, ACTIVITY_LOG, ["id"]), "id",
                          f"{root}/state", f"{root}/out", batch)


ACTIVITY_CAPTURE_ROUNDS_SQL = """
SELECT id, CAST(ceil(row_number() OVER (ORDER BY id) / 100000.0) AS INTEGER) AS poll FROM activity_log
"""


def vehicle_capture_rounds(spark: SparkSession, base_dir: str, batch: int = 100_000) -> DataFrame:
    """The vehicle table captured in bounded polls by (change time, id): each id with its poll."""
    use_utc(spark)
    root = shared_folder(spark, "rounds")
    table = read_table(spark, base_dir, VEHICLE_REGISTRY, ["id", "created_at", "updated_at"])
    return capture_rounds(spark, table, "id", f"{root}/state", f"{root}/out", batch, by_change_time=True)


VEHICLE_CAPTURE_ROUNDS_SQL = """
SELECT id, CAST(ceil(row_number() OVER (ORDER BY coalesce(updated_at, created_at), id) / 100000.0) AS INTEGER) AS poll
FROM vehicle_registry
"""

