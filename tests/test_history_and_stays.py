"""Vehicle histories and stay reports against plain Python over the same rows."""

import datetime as dt
import json
import random

import pytest

from lotwise.operators.joins import as_of_join, containing_intervals
from lotwise.plans import activity, history, sensors, stays

BASE = dt.datetime(2026, 3, 1)


def at(hours, micros=0):
    return BASE + dt.timedelta(hours=hours, microseconds=micros)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# --- vehicle history ----------------------------------------------------------

def record(n, **fields):
    """A made-up change record that arrived as the ``n``-th."""
    value = {"id": 1, "license_plate": "A", "vehicle_type": "car", "created_at": 0, "updated_at": None, "is_tracked": False, "owner_id": 7}
    return at(0, n * 1000), 0, n, json.dumps(value | fields).encode()


def test_states_of_a_made_up_vehicle(spark):
    day = 86_400_000
    feed = spark.createDataFrame([
        record(0), record(1, updated_at=40 * day), record(2, updated_at=90 * day, license_plate="B"),
        record(3, updated_at=95 * day, license_plate="B"),  # repeats the state before it
        record(5, updated_at=99 * day, license_plate="C"), record(4, updated_at=99 * day, license_plate="late loser"),
        record(6, updated_at=200 * day, license_plate="B"),
        record(7, updated_at=99999999999999999), record(8, updated_at="5"), record(9, created_at="5"), record(10, is_tracked=None),
        record(11, id=2, created_at=5 * day, owner_id=8)],
        "timestamp timestamp, partition int, offset long, value binary")
    got = [(r.id, r.valid_from and r.valid_from.date(), r.valid_to and r.valid_to.date(), r.license_plate)
           for r in history.vehicle_states(history.vehicle_changes(feed)).orderBy("id", "valid_from").collect()]

    def day_of(n):
        return dt.date(1970, 1, 1) + dt.timedelta(days=n)

    assert got == [(1, day_of(0), day_of(90), "A"), (1, day_of(90), day_of(99), "B"), (1, day_of(99), day_of(200), "C"),
                   (1, day_of(200), None, "B"), (2, day_of(5), None, "A")]


def test_history_has_no_gaps_and_activities_meet_the_state_of_their_moment(spark, small):
    states = history.vehicle_history(spark, small).collect()
    by_id = {}
    for s in sorted(states, key=lambda s: (s.id, s.valid_from)):
        before = by_id.setdefault(s.id, [])
        if before:
            assert before[-1].valid_to == s.valid_from and before[-1][3:] != s[3:]
        before.append(s)
    assert all(held[-1].valid_to is None for held in by_id.values()) and max(map(len, by_id.values())) > 2
    activities = spark.read.parquet(f"{small}/activity_log.parquet").collect()
    want = []
    for a in activities:
        held = [s for s in by_id.get(a.vehicle_id, []) if s.valid_from <= a.timestamp and (s.valid_to is None or a.timestamp < s.valid_to)]
        s = held[0] if held else None
        want.append((a.id, a.vehicle_id, a.parking_lot_id, a.activity_type, a.timestamp,
                     *((s.license_plate, s.vehicle_type, s.is_tracked, s.owner_id, s.valid_from) if s else [None] * 5)))
    assert rows(history.activity_vehicle_as_of(spark, small)) == sorted(want, key=str)


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_nearest_row_of_any_distance(spark, direction):
    pick = random.Random(3)
    left = [(pick.choice([None, 1, 2, 3]), at(pick.randrange(3000)), n) for n in range(400)] + [(1, None, 999)]
    right = sorted({(pick.choice([1, 2]), at(pick.randrange(3000))) for _ in range(40)}) + [(3, at(5))]
    got = as_of_join(spark.createDataFrame(left, "k int, t timestamp, n int"), spark.createDataFrame(right, "k int, u timestamp"),
                     "k", "t", "u", ["u"], direction, dt.timedelta(days=1))
    want = []
    for k, t, n in left:
        fit = [u for j, u in right if t and j == k and (u <= t if direction == "backward" else u >= t)]
        want.append((k, t, n, (max(fit) if direction == "backward" else min(fit)) if fit else None))
    assert rows(got) == sorted(want, key=str)


def test_points_in_intervals_of_any_length(spark):
    pick = random.Random(4)
    points = [(pick.choice([1, 2, None]), at(pick.randrange(400_000)), n) for n in range(300)]
    intervals = []
    for n in range(200):
        start = pick.randrange(400_000)
        intervals.append((pick.choice([1, 2, None]), at(start), at(start + pick.choice([0, 1, 30, 5000, 300_000])), n))
    intervals.append((1, at(0) - dt.timedelta(days=365 * 70), at(10 ** 5), 999))
    points += [(1, intervals[0][1], 1000), (1, intervals[0][2], 1001)]
    got = containing_intervals(spark.createDataFrame(points, "k int, t timestamp, n int"),
                               spark.createDataFrame(intervals, "k int, a timestamp, b timestamp, m int"), "k", "t", "a", "b")
    want = {(n, m) for k, t, n in points for j, a, b, m in intervals if k is not None and k == j and a <= t < b}
    found = [(r.n, r.m) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want
    none = spark.createDataFrame([], "k int, a timestamp, b timestamp, m int")
    assert containing_intervals(spark.createDataFrame(points, "k int, t timestamp, n int"), none, "k", "t", "a", "b").count() == 0


# --- stays ----------------------------------------------------------------------

STAY = "in_id long, vehicle_id long, parking_lot_id int, entered_at timestamp, left_at timestamp"


def peaks(all_stays):
    """Counts the stays in progress at every midnight and entry."""
    by_lot = {}
    for s in all_stays:
        if s[4] > s[3]:
            by_lot.setdefault(s[2], []).append((s[3], s[4]))
    out = set()
    for lot, spans in by_lot.items():
        day = min(a for a, _ in spans).date()
        while day <= max(b for _, b in spans).date():
            midnight = dt.datetime.combine(day, dt.time())
            near = [(a, b) for a, b in spans if a < midnight + dt.timedelta(days=1) and b > midnight]
            moments = [midnight, *(a for a, _ in near if a > midnight)]
            count, first = max(((sum(a <= m < b for a, b in near), m) for m in moments), key=lambda x: (x[0], -(x[1] - BASE).total_seconds()))
            if count:
                out.add((lot, day, count, first))
            day += dt.timedelta(days=1)
    return out


def test_peaks_of_made_up_stays(spark):
    made = [(1, 1, 1, at(10), at(12)), (2, 2, 1, at(12), at(13)),  # the first leaves as the second enters
            (3, 3, 1, at(11), at(11)),  # no time at all
            (4, 4, 1, at(30), at(120)), (5, 5, 2, at(20), at(24)), (6, 6, 2, at(24), at(25)), (7, 7, 3, at(23), at(48))]
    got = {tuple(r) for r in stays.daily_peaks(spark.createDataFrame(made, STAY)).collect()}
    days = [(BASE + dt.timedelta(days=n)).date() for n in range(6)]
    assert got == {(1, days[0], 1, at(10)), (1, days[1], 1, at(30)), (1, days[2], 1, at(48)), (1, days[3], 1, at(72)), (1, days[4], 1, at(96)),
                   (2, days[0], 1, at(20)), (2, days[1], 1, at(24)), (3, days[0], 1, at(23)), (3, days[1], 1, at(24))} == peaks(made)


@pytest.fixture(scope="module")
def real_stays(spark, small):
    return [tuple(r) for r in activity.parking_stay_durations(spark, small).select(*stays.STAY_COLUMNS).collect()]


def test_peaks_of_all_stays(spark, small, real_stays):
    assert {tuple(r) for r in stays.lot_peak_occupancy_daily(spark, small).collect()} == peaks(real_stays)


def other_lots(all_stays):
    by_vehicle = {}
    for s in all_stays:
        by_vehicle.setdefault(s[1], []).append(s)
    found = {s[:4]: {o[2] for o in by_vehicle[s[1]] if o[2] != s[2] and o[3] <= s[3] < o[4]} for s in all_stays}
    return {(*s, len(lots)) for s, lots in found.items() if lots}


def test_overlapping_stays(spark, small, real_stays):
    made = [(1, 1, 1, at(0), at(5)), (2, 1, 2, at(0), at(1)), (3, 1, 3, at(1), at(1)), (4, 1, 1, at(5), at(6)), (5, 1, 2, at(5), at(5)),
            (6, 2, 9, at(2), at(3)), (7, 1, 4, at(4), at(9000))]
    got = {tuple(r) for r in stays.overlaps(spark.createDataFrame(made, STAY)).collect()}
    assert got == other_lots(made) and {r[0]: r[4] for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 7: 1}
    assert {tuple(r) for r in stays.overlapping_stays(spark, small).collect()} == other_lots(real_stays)


def test_spaces_of_stays(spark, small, real_stays):
    arrivals = {}
    for r in sensors.space_state_changes(spark, small).collect():
        if r.state == "in" and r.parking_space_id is not None and r.vehicle_id is not None:
            try:
                time = dt.datetime.strptime(r.updated_at or "", "%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                continue
            arrivals.setdefault(r.vehicle_id, set()).add((time, r.parking_space_id))
    want = []
    for s in real_stays:
        first = min((a for a in arrivals.get(s[1], ()) if s[3] <= a[0] <= s[4]), default=None)
        want.append((*s, first and first[1], first and first[0], first and (first[0] - s[3]) / dt.timedelta(seconds=1)))
    assert rows(stays.stay_parking_spaces(spark, small)) == sorted(want, key=str)
    assert any(w[5] for w in want)
