"""Streams against batch: the application's outputs, restarts and late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.plans import activity as A
from lotwise.plans import sensors as S
from lotwise.plans import streams as ST
from lotwise.plans import vehicles as V
from lotwise.plans.capture import ACTIVITY_TOPIC, Capture, capture_records
from lotwise.session import shared_folder
from lotwise.sources.tables import read_table
from lotwise.sources.topics import read_topic, topic_path
from lotwise.streaming import app as App
from lotwise.streaming import pipelines as P
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def app_run(spark, small):
    root = shared_folder(spark, "app-test")
    topics = f"{root}/topics"
    cap = ST.publish_inputs(spark, small, topics, f"{root}/state")
    cap.run()
    cfg = App.AppConfig(topics=topics, checkpoints=f"{root}/ck", tables=f"{root}/tables",
                        vehicles=read_table(spark, small, "vehicle_registry", ["id", "vehicle_type"]),
                        sensors=read_table(spark, small, "sensor_registry"),
                        spaces=read_table(spark, small, "parking_space"), on_reject="drop")
    App.run_available(spark, cfg, ST.stream_table(spark, small, "sensor_feed", ST.SENSOR_MESSAGE))
    return cfg


def _topic_rows(spark, cfg, name):
    return read_topic(spark, cfg.topics, name, stream=False)


def test_alerts_stream_equals_batch(spark, small, app_run):
    got = _topic_rows(spark, app_run, "tracked_vehicles").select(
        F.col("key").cast("string").cast("long").alias("activity_log_id"),
        F.from_json(F.col("value").cast("string"),
                    "vehicle_id bigint, license_plate string, parking_lot_id int, timestamp timestamp,"
                    " activity_type string, owner_id bigint").alias("v")).select(
        "activity_log_id", "v.vehicle_id", "v.license_plate", "v.parking_lot_id",
        F.col("v.timestamp").alias("event_time"), "v.activity_type", "v.owner_id")
    assert spark_rows(got) == spark_rows(V.tracked_vehicle_alerts(spark, small))


def test_space_states_stream_equals_batch(spark, small, app_run):
    got = _topic_rows(spark, app_run, "parking_space_state_raw").select(
        F.col("key").cast("string").cast("long").alias("parking_space_id"),
        F.from_json(F.col("value").cast("string"), "vehicle_id bigint, state string, updated_at string")
        .alias("v")).select("parking_space_id", "v.*")
    assert spark_rows(got) == spark_rows(S.space_state_changes(spark, small))


def test_envelopes_stream_equal_batch(spark, small, app_run):
    env = _topic_rows(spark, app_run, "parking_space_state").select(
        F.col("key").cast("string").alias("key_json"), F.col("value").cast("string").alias("value_json"))
    assert spark_rows(S.unwrap_envelopes(env)) == spark_rows(S.envelope_decode(spark, small))


def test_space_table_equals_batch_sync(spark, small, app_run):
    table = App.space_table(spark, app_run).read()
    assert spark_rows(table) == spark_rows(S.parking_space_sync(spark, small))


def test_hash_store_equals_batch(spark, small, app_run):
    hashes = App.hash_store(spark, app_run).read()
    assert spark_rows(hashes) == spark_rows(A.hourly_counts_store(spark, small))


def test_space_sink_replay_changes_nothing(spark, small, app_run):
    table = App.space_table(spark, app_run)
    before = spark_rows(table.read())
    batch = _topic_rows(spark, app_run, "parking_space_state")
    # Folding the same changes again changes nothing.
    table.update(batch, 0, "again")
    assert spark_rows(table.read()) == before


def test_counts_resume_after_restart(spark, small):
    """Two runs over one checkpoint, the second after more polls: counts continue."""
    root = shared_folder(spark, "restart-test")
    topics = f"{root}/topics"
    acts = read_table(spark, small, "activity_log")
    cap = Capture(spark, acts, "id", ACTIVITY_TOPIC, topics, f"{root}/state")
    App.ensure_topic(spark, topics, ACTIVITY_TOPIC)
    vehicles = read_table(spark, small, "vehicle_registry", ["id", "vehicle_type"])
    store = App.count_store(spark, f"{root}/hashes")
    for _ in range(3):
        cap.run(1200)
        recs = P.count_records(P.hourly_counts(read_topic(spark, topics, ACTIVITY_TOPIC), vehicles))
        q = (recs.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/ck")
             .trigger(availableNow=True).foreachBatch(store.sink()).start())
        q.awaitTermination()
    assert spark_rows(store.read()) == spark_rows(A.hourly_counts_store(spark, small))


def _activity_rows(spark, rows):
    df = spark.createDataFrame(rows, "id long, activity_type string, vehicle_id long, ts string, parking_lot_id int")
    return df.select("id", "activity_type", "vehicle_id", F.col("ts").cast("timestamp").alias("timestamp"),
                     "parking_lot_id")


@pytest.mark.parametrize("mode,late_counted", [("complete", True), ("update", False)])
def test_late_row_complete_versus_update(spark, mode, late_counted):
    root = shared_folder(spark, "late-test")
    topics = f"{root}/topics"
    vehicles = spark.createDataFrame([(1, "car")], "id long, vehicle_type string")
    store = App.count_store(spark, f"{root}/hashes")
    App.ensure_topic(spark, topics, ACTIVITY_TOPIC)
    batches = [[(1, "in", 1, "2026-03-01 10:00:00", 1), (2, "in", 1, "2026-03-01 14:00:00", 1)],
               [(3, "out", 1, "2026-03-01 10:30:00", 1), (4, "out", 1, "2026-03-01 14:30:00", 1)]]
    for i, rows in enumerate(batches):
        capture_records(_activity_rows(spark, rows), ACTIVITY_TOPIC).write.mode("overwrite").parquet(
            f"{topic_path(topics, ACTIVITY_TOPIC)}/poll={i + 1}")
        recs = P.count_records(P.hourly_counts(read_topic(spark, topics, ACTIVITY_TOPIC), vehicles))
        q = (recs.writeStream.outputMode(mode).option("checkpointLocation", f"{root}/ck")
             .trigger(availableNow=True).foreachBatch(store.sink()).start())
        q.awaitTermination()
    counts = {r.window_start: r.car for r in ST.hashes_to_counts(store.read()).collect()}
    # The 10:30 row is hours behind the watermark (14:00 minus one minute).
    assert counts[dt.datetime(2026, 3, 1, 10)] == (2 if late_counted else 1)
    assert counts[dt.datetime(2026, 3, 1, 14)] == 2


def test_envelopes_fail_on_null_key_by_default(spark):
    root = shared_folder(spark, "reject-test")
    raw = spark.createDataFrame([(None, b'{"state":"in","updated_at":"2026-01-01 00:00:00.000000"}')],
                                "key binary, value binary").withColumn("timestamp", F.current_timestamp())
    raw.write.parquet(f"{root}/raw")
    stream = spark.readStream.schema(raw.schema).parquet(f"{root}/raw")
    q = (P.envelope_records(stream).writeStream.format("memory").queryName("env_reject")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    with pytest.raises(Exception):
        q.awaitTermination()
    rejects = spark_rows(P.envelope_rejects(raw).select("value"))
    assert len(rejects) == 1


def test_visit_counts_update_mode(spark, small):
    root = shared_folder(spark, "visits-test")
    topics = f"{root}/topics"
    cap = Capture(spark, read_table(spark, small, "activity_log"), "id", ACTIVITY_TOPIC, topics, f"{root}/state")
    App.ensure_topic(spark, topics, ACTIVITY_TOPIC)
    out = f"{root}/agg"
    for _ in range(2):
        cap.run(1600)
        q = (P.visit_count_records(read_topic(spark, topics, ACTIVITY_TOPIC)).writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True)
             .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}")).start())
        q.awaitTermination()
    emitted = spark.read.parquet(out).select(
        "batch", F.from_json(F.col("value").cast("string"), "parking_lot_id int, visit_count long").alias("v"))
    final = emitted.groupBy("v.parking_lot_id").agg(F.max_by("v.visit_count", "batch").alias("visit_count"))
    assert spark_rows(final) == spark_rows(A.lot_visit_counts(spark, small))
    # Update mode re-emits only lots whose count changed.
    assert emitted.count() <= 2 * final.count()


def test_update_mode_job_bounded_by_complete(spark, small):
    upd = {r.window_start: (r.car, r.motorbike, r.truck) for r in ST.hourly_counts_update_mode(spark, small).collect()}
    full = {r.window_start: (r.car, r.motorbike, r.truck) for r in A.hourly_vehicle_counts(spark, small).collect()}
    assert set(upd) <= set(full)
    assert all(all(u <= f for u, f in zip(upd[h], full[h])) for h in upd)
    assert sum(map(sum, upd.values())) >= 0.9 * sum(map(sum, full.values()))


def test_app_visit_counts_equal_batch(spark, small, app_run):
    emitted = _topic_rows(spark, app_run, "parking_lot_agg").select(
        F.from_json(F.col("value").cast("string"), "parking_lot_id int, visit_count long").alias("v"))
    final = emitted.groupBy("v.parking_lot_id").agg(F.max("v.visit_count").alias("visit_count"))
    assert spark_rows(final) == spark_rows(A.lot_visit_counts(spark, small))


def test_replay_resumes_after_commit(spark, small):
    from lotwise.sources.topics import ReplayConsumer
    feed = read_table(spark, small, "vehicle_feed")
    root = shared_folder(spark, "replay-test")
    consumer = ReplayConsumer(spark, root)
    cut = feed.where(F.col("offset") < 100)
    first = consumer.poll(cut)
    n_first = first.count()
    positions = consumer.commit()
    assert all(o <= 100 for o in positions.values())
    again = ReplayConsumer(spark, root).poll(feed)
    assert again.count() == feed.count() - n_first
    assert again.where(F.col("offset") < 100).count() == 0


def test_alerts_over_many_batches_in_event_time_order(spark, small):
    """Both inputs arrive in event-time slices, one slice per trigger, so the
    watermark advances and join state is evicted between batches."""
    root = shared_folder(spark, "alerts-batches")
    topics = f"{root}/topics"
    acts = read_table(spark, small, "activity_log")
    feed = read_table(spark, small, "vehicle_feed")
    versions = V.decode_versions(feed)
    bounds = [dt.datetime(2026, 3, 1) + dt.timedelta(days=15 * i) for i in range(1, 4)]

    def slice_of(col):
        s = F.lit(len(bounds))
        for i, b in reversed(list(enumerate(bounds))):
            s = F.when(col < F.lit(b), F.lit(i)).otherwise(s)
        return s

    act_slices = acts.withColumn("slice", slice_of(F.col("timestamp")))
    feed_slices = (feed.join(versions.select("partition", "offset", "updated_time"), ["partition", "offset"])
                   .withColumn("slice", F.when(F.col("updated_time").isNull(), F.lit(0))
                               .otherwise(slice_of(F.col("updated_time")))))
    out = f"{root}/alerts"
    batches = 0

    def run():
        acts_stream = read_topic(spark, topics, ACTIVITY_TOPIC, max_files_per_trigger=1)
        veh_stream = read_topic(spark, topics, "jdbc_vehicles", max_files_per_trigger=1)
        q = (P.alert_records(acts_stream, veh_stream).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
        q.awaitTermination()
        return len([p for p in q.recentProgress if p["numInputRows"] > 0])

    # Two slices, a stop, then the rest: the restart resumes from the checkpoint.
    for i in range(len(bounds) + 1):
        capture_records(act_slices.where(F.col("slice") == i).drop("slice"), ACTIVITY_TOPIC) \
            .coalesce(1).write.mode("overwrite").parquet(f"{topic_path(topics, ACTIVITY_TOPIC)}/slice={i}")
        feed_slices.where(F.col("slice") == i).select("key", "value", "topic", "partition", "offset", "timestamp") \
            .coalesce(1).write.mode("overwrite").parquet(f"{topic_path(topics, 'jdbc_vehicles')}/slice={i}")
        if i == 1:
            batches += run()
    batches += run()
    assert batches >= 4
    got = spark.read.parquet(out).select(F.col("key").cast("string").cast("long").alias("activity_log_id"))
    expected = V.tracked_vehicle_alerts(spark, small).select("activity_log_id")
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in expected.collect())


def test_vehicle_table_from_stream_in_two_runs(spark, small):
    root = shared_folder(spark, "vehicle-table")
    feed = read_table(spark, small, "vehicle_feed")
    cut = dt.datetime(2025, 6, 1)
    folder = f"{root}/feed"
    table = V.vehicle_table(spark, f"{root}/vehicles")
    for i, part in enumerate([feed.where(F.col("timestamp") <= cut), feed.where(F.col("timestamp") > cut)]):
        part.write.mode("overwrite").parquet(f"{folder}/part={i}")
        q = (read_topic(spark, root, "feed").writeStream.option("checkpointLocation", f"{root}/ck")
             .trigger(availableNow=True).foreachBatch(table.sink()).start())
        q.awaitTermination()
    assert spark_rows(table.read()) == spark_rows(V.vehicle_current_from_feed(spark, small))
    # Replaying the whole feed into the final table changes nothing.
    before = spark_rows(table.read())
    table.update(feed, 0, "again")
    assert spark_rows(table.read()) == before


def test_hash_store_and_latest_states_replay(spark, small):
    counts = A.count_records(A.hourly_vehicle_counts(spark, small)).withColumn("timestamp", F.current_timestamp())
    store = App.count_store(spark, shared_folder(spark, "count-replay"))
    store.update(counts, 0)
    before = spark_rows(store.read())
    store.update(counts, 1)
    assert before and spark_rows(store.read()) == before
    recs = S._records(spark, small)
    latest = S.latest_states(recs)
    assert spark_rows(S.latest_states(recs, latest)) == spark_rows(latest)


def test_application_ends_when_any_query_ends(spark, small):
    root = shared_folder(spark, "fan-out")
    topics = f"{root}/topics"
    ST.publish_inputs(spark, small, topics, f"{root}/state").run()
    cfg = App.AppConfig(topics=topics, checkpoints=f"{root}/ck", tables=f"{root}/tables",
                        vehicles=read_table(spark, small, "vehicle_registry", ["id", "vehicle_type"]),
                        sensors=read_table(spark, small, "sensor_registry"),
                        spaces=read_table(spark, small, "parking_space"), on_reject="drop",
                        trigger={"processingTime": "2 seconds"})
    spark.streams.resetTerminated()
    queries = App.start_all(spark, cfg)
    try:
        assert len(queries) == 8  # no raw message source, so no router
        assert all(q.isActive for q in queries)
        queries[0].stop()
        assert spark.streams.awaitAnyTermination(120) is True
    finally:
        for q in queries:
            q.stop()
        spark.streams.resetTerminated()


def test_each_message_reaches_the_topic_its_rule_names(spark):
    rows = [("sensors", b"a"), ("gate/7", b"b"), ("other", b"c")]
    messages = spark.createDataFrame(rows, "mqtt_topic string, payload binary").withColumn("received_at", F.current_timestamp())
    rules = [("sensors", "sensors*"), ("gates", "gate/.*"), ("sensors", "gate/7")]
    got = {t: [bytes(r.value) for r in P.routed_messages(messages, rules, t).where(F.col("topic") == t).collect()]
           for t in ("sensors", "gates")}
    assert got == {"sensors": [b"a"], "gates": [b"b"]}


def test_replay_from_committed_offsets(spark, small):
    every = V.topic_replay(spark, small).select("topic", "partition", "offset").collect()
    middle = sorted(r.offset for r in every if r.partition == 1)[5]
    got = V.topic_replay(spark, small, {(every[0].topic, 1): middle}).select("topic", "partition", "offset").collect()
    assert sorted(got) == sorted(r for r in every if r.partition != 1 or r.offset >= middle)


def test_vehicle_hashes_replay_changes_nothing(spark, small):
    feed = read_table(spark, small, "vehicle_feed")
    store = V.vehicle_hash_store(spark, shared_folder(spark, "hash-replay"))
    store.update(feed, 0)
    before = spark_rows(store.read())
    store.update(feed, 1)
    assert before and spark_rows(store.read()) == before
