"""Hand-written cases for the semantics that are easy to get wrong.

All rows here are made up for the tests: plates, ids and times are invented.
"""

import datetime as dt
import json

import pytest

from lotwise.functions.codecs import decode_json, event_time, format_wire_time, parse_wire_time
from lotwise.functions.routing import route
from lotwise.functions.schemas import ACTIVITY_RECORD
from lotwise.plans import activity as A
from lotwise.plans import sensors as S
from lotwise.plans import vehicles as V
from lotwise.streaming import pipelines as P

T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def activities(spark, rows):
    df = spark.createDataFrame(rows, "id long, activity_type string, vehicle_id long, timestamp timestamp,"
                                     " parking_lot_id int")
    return df


def feed(spark, versions):
    """Change records with the given JSON values, in arrival order."""
    rows = [("jdbc_vehicles", 0, i, T0, None, json.dumps(v).encode()) for i, v in enumerate(versions)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp,"
                                       " key binary, value binary")


def version(vid, updated, tracked=True, plate="XX-0000-XX"):
    return {"id": vid, "license_plate": plate, "vehicle_type": "car",
            "updated_at": None if updated is None else int(updated.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
            "is_tracked": tracked, "owner_id": 7}


def alerts(spark, acts, versions):
    return V.tracked_alerts(V.activity_events(acts), V.decode_versions(feed(spark, versions)))


def test_interval_bounds_inclusive(spark):
    u = T0
    acts = activities(spark, [
        (1, "in", 5, u, 1),                                   # at the update
        (2, "in", 5, u + dt.timedelta(days=30), 1),           # exactly 30 days later
        (3, "in", 5, u - dt.timedelta(seconds=1), 1),         # one second before
        (4, "in", 5, u + dt.timedelta(days=30, seconds=1), 1),  # just past the horizon
        (5, "in", 6, u, 1),                                   # vehicle with null updated_at
    ])
    got = {r.activity_log_id for r in alerts(spark, acts, [version(5, u), version(6, None)]).collect()}
    assert got == {1, 2}


def test_truncation_before_join(spark):
    u = T0.replace(microsecond=900_000)
    acts = activities(spark, [(1, "in", 5, T0.replace(microsecond=100_000), 1)])
    assert alerts(spark, acts, [version(5, u)]).count() == 1


def test_not_as_of(spark):
    acts = activities(spark, [(1, "in", 5, T0, 1), (2, "in", 8, T0, 1)])
    vs = [version(5, T0 - dt.timedelta(days=2)), version(5, T0 - dt.timedelta(days=1)),
          version(8, T0 - dt.timedelta(days=2)), version(8, T0 - dt.timedelta(days=1), tracked=False)]
    got = sorted(r.activity_log_id for r in alerts(spark, acts, vs).collect())
    # Two tracked versions: two alerts with one key; a later untracked version cancels nothing.
    assert got == [1, 1, 2]


def test_left_join_keeps_unmatched_once(spark):
    acts = activities(spark, [(1, "in", 5, T0, 1), (2, "in", None, T0, 1)])
    out = V.version_join(V.activity_events(acts), V.decode_versions(feed(spark, [version(5, T0 + dt.timedelta(days=1))])))
    rows = out.collect()
    assert sorted(r.activity_log_id for r in rows) == [1, 2]
    assert all(r.license_plate is None for r in rows)


def test_hour_windows_are_half_open(spark):
    acts = activities(spark, [(1, "in", 1, dt.datetime(2026, 3, 1, 10, 59, 59, 999000), 1),
                              (2, "in", 1, dt.datetime(2026, 3, 1, 11, 0, 0), 1)])
    vehicles = spark.createDataFrame([(1, "car")], "id long, vehicle_type string")
    got = {r.window_start: r.car for r in A.count_types_by_hour(acts, vehicles).collect()}
    assert got == {dt.datetime(2026, 3, 1, 10): 1, dt.datetime(2026, 3, 1, 11): 1}


def test_bicycle_hour_reads_zero_and_unknown_hour_is_absent(spark):
    acts = activities(spark, [(1, "in", 3, dt.datetime(2026, 3, 1, 10, 5), 1),
                              (2, "in", 99, dt.datetime(2026, 3, 1, 12, 5), 1),
                              (3, "in", 4, dt.datetime(2026, 3, 1, 13, 5), 1)])
    vehicles = spark.createDataFrame([(3, "bicycle"), (4, "Car")], "id long, vehicle_type string")
    got = {r.window_start: (r.car, r.motorbike, r.truck) for r in A.count_types_by_hour(acts, vehicles).collect()}
    assert got == {dt.datetime(2026, 3, 1, 10): (0, 0, 0), dt.datetime(2026, 3, 1, 13): (0, 0, 0)}


def test_json_decode_malformed_and_mistyped(spark):
    df = spark.createDataFrame([('{"id": 1, "activity_type": "in", "vehicle_id": "unread", "timestamp": 5,'
                                 ' "parking_lot_id": 2}',), ('{"id": 1, "activity',)], "t string")
    rows = df.select(decode_json("t", ACTIVITY_RECORD).alias("r")).collect()
    assert (rows[0].r.id, rows[0].r.vehicle_id, rows[0].r.parking_lot_id) == (1, None, 2)
    assert rows[1].r is None or all(v is None for v in rows[1].r)


def test_event_time_truncates_to_second(spark):
    df = spark.createDataFrame([(1_717_715_525_511,)], "m long")
    assert df.select(event_time("m")).first()[0] == dt.datetime(2024, 6, 6, 23, 12, 5)


def test_wire_time_round_trip_to_the_microsecond(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.147413",), ("2024-01-01T00:00:00.147413Z",)], "t string")
    rows = df.select(parse_wire_time("t").alias("ts")).select("ts", format_wire_time("ts").alias("back")).collect()
    assert rows[0].ts == dt.datetime(2024, 1, 1, 0, 0, 0, 147413)
    assert rows[0].back == "2024-01-01 00:00:00.147413"
    assert rows[1].ts is None and rows[1].back is None


def test_routing_is_a_whole_name_regex(spark):
    names = ["sensor", "sensors", "sensorss", "sensors/1", "Sensors", "gate/7", "sensors\n"]
    df = spark.createDataFrame([(n,) for n in names], "mqtt_topic string")
    got = sorted(r.mqtt_topic for r in route(df).collect())
    assert got == ["sensor", "sensors", "sensorss"]


def sensor_messages(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=i), "sensors", "node-1", json.dumps(p).encode()) for i, p in enumerate(rows)],
        "received_at timestamp, mqtt_topic string, client_id string, payload binary")


def test_only_active_registered_sensors_and_null_vehicle_omitted(spark):
    msgs = sensor_messages(spark, [
        {"id": "PS-1", "vehicle_id": None, "state": "in", "created_at": "2026-03-10 12:00:00.000001"},
        {"id": "PS-2", "vehicle_id": 4, "state": "in", "created_at": "2026-03-10 12:00:00.000002"},
        {"id": "PS-3", "vehicle_id": 4, "state": "in", "created_at": "2026-03-10 12:00:00.000003"},
        {"id": "ps-1", "vehicle_id": 4, "state": "in", "created_at": "2026-03-10 12:00:00.000004"},
    ])
    sensors = spark.createDataFrame([("PS-1", 10, True), ("PS-2", 20, False), ("PS-4", 40, None)],
                                    "id string, parking_space_id long, is_active boolean")
    recs = S.state_records(msgs, sensors)
    assert [(r.parking_space_id, r.vehicle_id) for r in recs.collect()] == [(10, None)]
    env = S.envelopes(recs.select(*S.RECORD_COLUMNS)).first()
    value = json.loads(env.value_json)
    assert "vehicle_id" not in value["payload"]
    assert value["schema"]["fields"][1] == {"type": "int64", "optional": True, "field": "vehicle_id"}
    assert json.loads(env.key_json)["payload"] == {"id": 10}


def test_envelopes_fail_or_drop_without_key(spark):
    recs = spark.createDataFrame([(None, 1, "in", "2026-03-10 12:00:00.000000")],
                                 "parking_space_id long, vehicle_id long, state string, updated_at string")
    with pytest.raises(Exception):
        S.envelopes(recs).collect()
    assert S.envelopes(recs, on_reject="drop").count() == 0
    assert S.envelope_rejects(recs).count() == 1


def test_raw_record_envelopes_reject_bad_key_or_value(spark):
    raw = spark.createDataFrame([(b"abc", b'{"state":"in"}', T0), (b"4", b"{bad", T0), (b"5", b'{"state":"in"}', T0)],
                                "key binary, value binary, timestamp timestamp")
    with pytest.raises(Exception):
        P.envelope_records(raw).collect()
    kept = P.envelope_records(raw, on_reject="drop").collect()
    assert [json.loads(r.key.decode())["payload"]["id"] for r in kept] == [5]


def test_occupancy_pairs_only_in_then_out(spark):
    recs = spark.createDataFrame([
        (1, 4, "in", "2026-03-10 12:00:00.000000"), (1, None, "out", "2026-03-10 12:30:00.500000"),
        (1, 5, "in", "2026-03-10 13:00:00.000000"), (1, 6, "in", "2026-03-10 13:10:00.000000"),
        (1, None, "IN", "2026-03-10 13:20:00.000000"), (1, None, "out", "2026-03-10 13:30:00.000000"),
    ], "parking_space_id long, vehicle_id long, state string, updated_at string")
    rows = S.occupancy_intervals(recs).collect()
    assert [(r.vehicle_id, r.duration_seconds) for r in rows] == [(4, 1800.5)]
