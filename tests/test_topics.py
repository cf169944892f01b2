"""Topics over several runs: archives, replays and streamed outer joins."""

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from lotwise.functions.schemas import TOPIC_RECORD
from lotwise.plans import streams, vehicles
from lotwise.plans.capture import ACTIVITY_TOPIC, VEHICLE_TOPIC, capture_records
from lotwise.session import shared_folder
from lotwise.sinks.topics import archive_topics, read_archive
from lotwise.sources.tables import read_table
from lotwise.sources.topics import ReplayConsumer, read_topic, read_topics, starting_offsets, topic_path
from lotwise.streaming import pipelines
from tests.oracle import spark_rows

START = dt.datetime(2026, 3, 1, 23)


def publish(spark, root, topic, rows):
    """Made-up records: (hours after START, value)."""
    data = [(None, value, topic, 0, n, START + dt.timedelta(hours=h)) for n, (h, value) in enumerate(rows)]
    spark.createDataFrame(data, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic_path(root, topic))


def archived(spark, root):
    query = archive_topics(read_topics(spark, f"{root}/topics", ["a", "b"], max_files_per_trigger=1), f"{root}/table",
                           f"{root}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return sorted((r.topic, r.day.day, bytes(r.value)) for r in read_archive(spark, f"{root}/table").collect())


def test_archive_over_stops(spark):
    root = shared_folder(spark, "archive-test")
    publish(spark, f"{root}/topics", "a", [(0, b"x"), (0, b"x"), (2, b"{broken")])
    publish(spark, f"{root}/topics", "b", [(1, b"\xff\x00")])
    first = [("a", 1, b"x"), ("a", 1, b"x"), ("a", 2, b"{broken"), ("b", 2, b"\xff\x00")]
    assert archived(spark, root) == first
    publish(spark, f"{root}/topics", "a", [(-1, b"late"), (30, b"new")])
    second = sorted([*first, ("a", 1, b"late"), ("a", 3, b"new")])
    assert archived(spark, root) == second
    # A stop after a batch was written but before it was noted as done: it runs again.
    done = sorted((f for f in os.listdir(f"{root}/checkpoint/commits") if f.isdigit()), key=int)
    for name in (done[-1], f".{done[-1]}.crc"):
        os.remove(f"{root}/checkpoint/commits/{name}")
    assert archived(spark, root) == second
    assert os.path.isdir(f"{root}/table/topic=a/day=2026-03-03")


def test_archive_of_both_topics_is_that_of_each(spark, small):
    both = spark_rows(streams.topic_archive(spark, small))
    each = [spark_rows(streams.topic_archive(spark, small, t)) for t in ("jdbc_vehicles", "sensors")]
    assert sorted(both, key=str) == sorted(each[0] + each[1], key=str)
    feed = read_table(spark, small, "vehicle_feed").collect()
    messages = [r for r in read_table(spark, small, "sensor_feed").collect() if re.fullmatch("sensors*", r.mqtt_topic)]
    want = [("jdbc_vehicles", r.timestamp.date(), r.timestamp, bytes(r.value)) for r in feed]
    want += [("sensors", r.received_at.date(), r.received_at, bytes(r.payload)) for r in messages]
    got = [(*r[:3], bytes(r.value)) for r in streams.topic_archive(spark, small).collect()]
    assert sorted(got) == sorted(want)


def test_replay_job_resumes_where_it_stopped(spark, small):
    state = shared_folder(spark, "replay-state")
    all_records = vehicles.topic_replay(spark, small, state_dir=state)
    assert all_records.count() == read_table(spark, small, "vehicle_feed").count()
    assert vehicles.topic_replay(spark, small, state_dir=state).count() == 0
    ends = ReplayConsumer(spark, state).committed()
    assert len(ends) == 3
    back = {at: end - 1 for at, end in ends.items()}  # the last record of each partition again
    assert vehicles.topic_replay(spark, small, back, state).count() == 3


def test_a_poll_ends_where_the_topic_ended(spark):
    root = shared_folder(spark, "replay-end")
    consumer = ReplayConsumer(spark, f"{root}/state")
    publish(spark, root, "a", [(0, b"1"), (0, b"2")])
    polled = consumer.poll(consumer.read(root, "a"))
    more = spark.createDataFrame([(None, b"3", "a", 0, 7, START), (None, b"4", "a", 5, 0, START)], TOPIC_RECORD)
    more.write.mode("append").parquet(topic_path(root, "a"))
    assert polled.count() == 2
    assert consumer.commit() == {("a", 0): 2}
    assert sorted(r.record_value for r in consumer.poll(consumer.read(root, "a")).collect()) == ["3", "4"]
    assert json.loads(starting_offsets(consumer.committed(), "a", 2)) == {"a": {"0": 2, "1": -2}}


def test_streamed_outer_join_equals_the_batch_join(spark, small):
    """Both inputs arrive in event-time order, a slice of the time for each batch; a last
    record of each, months later, moves the watermark past all others."""
    root = shared_folder(spark, "outer-join")
    acts = read_table(spark, small, "activity_log")
    feed = read_table(spark, small, "vehicle_feed").select(*TOPIC_RECORD.fieldNames())
    timed = vehicles.decode_versions(feed).select("partition", "offset", "updated_time").where("updated_time is not null")
    feed = feed.join(timed, ["partition", "offset"]).select(*TOPIC_RECORD.fieldNames(), "updated_time")
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 28), dt.datetime(2026, 4, 12), dt.datetime(2030, 1, 1)]
    end = spark.createDataFrame([(-1, "in", -1, dt.datetime(2031, 1, 1), 1)], acts.schema)
    last = json.dumps({"id": -2, "updated_at": 1924992000000}).encode()  # in 2031
    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = acts.where((F.col("timestamp") >= low) & (F.col("timestamp") < high))
        versions = feed.where((F.col("updated_time") >= low) & (F.col("updated_time") < high)).drop("updated_time")
        for rows, topic in ((capture_records(part, ACTIVITY_TOPIC), ACTIVITY_TOPIC), (versions, VEHICLE_TOPIC)):
            rows.coalesce(1).write.mode("append").parquet(topic_path(root, topic))
        run_join(spark, root)
    capture_records(end, ACTIVITY_TOPIC).coalesce(1).write.mode("append").parquet(topic_path(root, ACTIVITY_TOPIC))
    publish(spark, root, VEHICLE_TOPIC, [(0, last)])
    run_join(spark, root)
    run_join(spark, root)
    columns = ["activity_log_id", "license_plate", "is_tracked", "version_time"]
    got = spark.read.parquet(f"{root}/out").where("activity_log_id >= 0").select(*columns)
    assert spark_rows(got) == spark_rows(vehicles.vehicle_version_join(spark, small).select(*columns))
    assert got.where("version_time is null").count() > 0


def run_join(spark, root):
    joined = pipelines.version_matches(read_topic(spark, root, ACTIVITY_TOPIC), read_topic(spark, root, VEHICLE_TOPIC))
    query = (joined.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
