"""Transfers, unusual hours, owners' parked time and clean readings against plain Python over the same rows."""

import datetime as dt
import json
import random
import statistics
from collections import Counter, defaultdict

import pytest

from lotwise.operators.aggregates import lower_medians
from lotwise.plans import activity, history, sensors, stays, traffic
from tests.oracle import assert_same

BASE = dt.datetime(2026, 3, 1)
ACTIVITY = "id long, activity_type string, vehicle_id long, timestamp timestamp, parking_lot_id int"


def at(hours, micros=0):
    return BASE + dt.timedelta(hours=hours, microseconds=micros)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


# --- transfers and unusual hours ----------------------------------------------------

def test_medians_take_the_lower_of_two_middle_values(spark):
    pick = random.Random(1)
    data = [("a", pick.randrange(1000)) for _ in range(101)] + [("b", pick.randrange(-50, 50)) for _ in range(40)] + [("c", 7)] * 6
    groups = defaultdict(list)
    for k, v in data:
        groups[k].append(v)
    got = rows(lower_medians(spark.createDataFrame(data, "k string, v long"), ["k"], "v", width=10))
    assert got == [(k, statistics.median_low(v)) for k, v in sorted(groups.items())]


def transfers_of(activities):
    moves, by_vehicle = defaultdict(list), defaultdict(list)
    for a in activities:
        if a[2] is not None:
            by_vehicle[a[2]].append(a)
    for vehicle, seen in by_vehicle.items():
        seen.sort(key=lambda a: (a[3], a[0]))
        for a, b in zip(seen, seen[1:]):
            if (a[1], b[1]) == ("out", "in") and a[4] != b[4]:
                moves[a[4], b[4]].append((vehicle, (b[3] - a[3]) / dt.timedelta(seconds=1)))
    return sorted(((*pair, len(m), len({v for v, _ in m}), statistics.median_low(s for _, s in m)) for pair, m in moves.items()), key=str)


def test_transfers(spark, small):
    made = [(1, "out", 1, at(0), 1), (2, "in", 1, at(900, 1), 2), (3, "out", 1, at(901), 2), (4, "out", 1, at(902), 2), (5, "in", 1, at(902), 1),
            (6, "out", 2, at(0), 1), (7, "in", 2, at(1), 1), (8, "exit", 2, at(2), 1), (9, "in", 2, at(3), 3),
            (10, "out", None, at(0), 1), (11, "in", None, at(1), 2), (12, "out", 3, at(0), 1), (13, "in", 3, at(2), 2)]
    got = rows(traffic.transfer_totals(traffic.transfers(spark.createDataFrame(made, ACTIVITY))))
    assert got == transfers_of(made) == [(1, 2, 2, 2, 7200.0), (2, 1, 1, 1, 0.0)]
    activities = [(a.id, a.activity_type, a.vehicle_id, a.timestamp, a.parking_lot_id) for a in table(spark, small, "activity_log")]
    assert rows(traffic.lot_transfers(spark, small)) == transfers_of(activities) != []


@pytest.mark.parametrize("data", ["small", "odd"])
def test_unusual_hours(spark, request, data):
    folder = request.getfixturevalue(data)
    counts = Counter((a.parking_lot_id, a.timestamp.replace(minute=0, second=0, microsecond=0)) for a in table(spark, folder, "activity_log"))
    hours, want = {h for _, h in counts}, []
    for lot in {lot for lot, _ in counts}:
        for hour in range(24):
            days = {h: counts[lot, h] for h in hours if h.hour == hour}
            if days:
                usual = statistics.median(days.values())
                spread = max(statistics.median(abs(n - usual) for n in days.values()), 1)
                want += [(lot, h, n, float(usual), float(spread)) for h, n in days.items() if abs(n - usual) > 2 * spread]
    activities = spark.read.parquet(f"{folder}/activity_log.parquet")
    assert rows(traffic.unusual_hours(activities, threshold=2)) == sorted(want, key=str)


def test_a_silent_hour_is_unusual(spark):
    made = [(24 * day, 1) for day in range(9) for _ in range(20) if day != 4] + [(24 * day, 2) for day in range(9)]
    activities = spark.createDataFrame([(at(h), lot) for h, lot in made], "timestamp timestamp, parking_lot_id int")
    assert rows(traffic.unusual_hours(activities)) == [(1, at(96), 0, 20.0, 1.0)]
    assert traffic.unusual_hours(activities.where("false")).count() == 0


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_traffic_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(traffic.lot_transfers(spark, folder), folder, traffic.LOT_TRANSFERS_SQL)
    assert_same(traffic.lot_unusual_hours(spark, folder), folder, traffic.LOT_UNUSUAL_HOURS_SQL)


# --- owners --------------------------------------------------------------------------

def parked(all_stays, states):
    total = defaultdict(lambda: [set(), 0])
    by_id = defaultdict(list)
    for s in states:
        by_id[s[0]].append(s)
    for in_id, vehicle, lot, entered, left in all_stays:
        cuts = {entered, left} | {s[1] for s in by_id[vehicle] if entered < s[1] < left}
        month = entered.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while month < left:
            month = (month + dt.timedelta(days=32)).replace(day=1)
            if month < left:
                cuts.add(month)
        cuts = sorted(cuts)
        for a, b in zip(cuts, cuts[1:]):
            owner = next((s[3] for s in by_id[vehicle] if s[1] <= a and (s[2] is None or a < s[2])), None)
            entry = total[owner, lot, a.date().replace(day=1)]
            entry[0].add(in_id)
            entry[1] += (b - a) // dt.timedelta(microseconds=1)
    return sorted(((*k, len(ids), micros / 1e6) for k, (ids, micros) in total.items()), key=str)


def test_parked_time_follows_the_owner(spark, small):
    made = [(1, 1, 5, at(0), at(48)), (2, 1, 5, at(50), at(50)), (3, 1, 6, at(24 * 30), at(24 * 70)), (4, 9, 5, at(1), at(2, 1)),
            (5, 1, 7, at(24 * 30), at(24 * 31))]  # the last one ends as April begins
    states = [(1, at(10), at(20), 7), (1, at(20), at(30), 8), (1, at(30), at(24 * 40), 7), (1, at(24 * 40), None, 8)]
    got = rows(stays.parked_time_by_owner(
        spark.createDataFrame(made, "in_id long, vehicle_id long, parking_lot_id int, entered_at timestamp, left_at timestamp"),
        spark.createDataFrame(states, "id long, valid_from timestamp, valid_to timestamp, owner_id long")))
    assert got == parked(made, states)
    assert (7, 5, dt.date(2026, 3, 1), 1, 28 * 3600.0) in got and (None, 5, dt.date(2026, 3, 1), 2, 11 * 3600 + 1e-6) in got
    real = [tuple(r) for r in activity.parking_stay_durations(spark, small).select(*stays.STAY_COLUMNS).collect()]
    real_states = [(s.id, s.valid_from, s.valid_to, s.owner_id) for s in history.vehicle_history(spark, small).collect()]
    assert rows(stays.owner_monthly_parking(spark, small)) == parked(real, real_states) != []


# --- sensors -------------------------------------------------------------------------

MESSAGE = "received_at timestamp, mqtt_topic string, client_id string, payload binary"


def message(minute, topic="sensors", **fields):
    """A made-up device message."""
    reading = {"id": "PS-1", "vehicle_id": None, "state": "in", "created_at": "2026-03-01 08:15:00.000000"} | fields
    return BASE + dt.timedelta(minutes=minute), topic, "device", json.dumps(reading).encode()


def test_readings_are_repaired_and_merged(spark):
    made = [message(5), message(3), message(9, id=" ps-1 ", state=" IN", created_at="2026-03-01T08:15:00Z"), message(1, vehicle_id=4),
            message(2, vehicle_id="unread"), message(4, state="out"), message(0, topic="gate"),
            message(6, id="  "), message(6, id=None), message(6, state="open"), message(6, state=None),
            message(6, created_at="2026-03-01"), message(6, created_at="2026-02-30T08:15:00Z"), (at(0), "sensors", "device", b'{"id": "PS')]
    checked = sensors.repaired_readings(sensors.route(spark.createDataFrame(made, MESSAGE)))
    assert checked.where("rejected").count() == 7
    read = dt.datetime(2026, 3, 1, 8, 15)
    minute = dt.timedelta(minutes=1)
    assert rows(sensors.merged_readings(checked.where("not rejected"))) == sorted([
        ("PS-1", read, "in", None, 4, BASE + 2 * minute), ("PS-1", read, "in", 4, 1, BASE + minute),
        ("PS-1", read, "out", None, 1, BASE + 4 * minute)], key=str)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_no_routed_message_is_lost(spark, request, data):
    folder = request.getfixturevalue(data)
    routed = sensors.sensor_message_routing(spark, folder)
    rejected = sensors.repaired_readings(routed).where("rejected").count()
    kept = sum(r.messages for r in sensors.sensor_readings_clean(spark, folder).collect())
    assert rejected > 0 and kept + rejected == routed.count()


def test_sensors_that_disagree(spark):
    made = [message(1, id="A"), message(2, id="A", state="out"), message(1, id="B"), message(3, id="B", state="OUT"),
            message(1, id="C"), message(1, id="D", state="out"), message(1, id="E"), message(1, id="F", state="out"), message(1, id="G", state="out")]
    registry = [("A", 1, True), ("B", 1, True), ("C", 2, True), ("D", 2, False), ("E", None, True), ("F", None, True), ("G", 1, True)]
    got = sensors.sensor_conflicts(spark.createDataFrame(made, MESSAGE),
                                   spark.createDataFrame(registry, "id string, parking_space_id long, is_active boolean"))
    assert rows(got) == [(1, 1, 2)]
