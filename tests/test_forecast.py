"""The demand forecast against a brute-force computation in pandas."""

import collections
import datetime as dt

import pytest

from lotwise.plans import activity as A
from tests.oracle import duck


@pytest.mark.parametrize("data", ["small", "odd"])
def test_forecast_matches_brute_force(spark, request, data):
    base = request.getfixturevalue(data)
    got = {(r.parking_lot_id, r.window_start): (r.forecast, r.weeks_used)
           for r in A.lot_demand_forecast(spark, base).collect()}
    rows = duck(base).sql("SELECT parking_lot_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') FROM activity_log").fetchall()
    counts = collections.Counter(rows)
    last = max(h for _, h in rows)
    lots = {lot: min(h for other, h in counts if other == lot) for lot in {lot for lot, _ in rows}}
    expected = {}
    for lot, first in lots.items():
        for k in range(1, 25):
            t = last + dt.timedelta(hours=k)
            used = min(4, int((t - first) / dt.timedelta(weeks=1)))
            total = sum(counts[(lot, t - dt.timedelta(weeks=w))] for w in range(1, 5)
                        if t - dt.timedelta(weeks=w) > last - dt.timedelta(weeks=4))
            expected[(lot, t)] = (total / used if used else None, used)
    assert set(got) == set(expected)
    for key, (f, used) in expected.items():
        assert got[key][1] == used
        assert (got[key][0] is None and f is None) or abs(got[key][0] - f) < 1e-9


def test_idle_and_new_lots(spark):
    end = dt.datetime(2026, 4, 30, 12)
    rows = [(1, end), (2, end - dt.timedelta(weeks=7)), (3, end - dt.timedelta(days=13))]
    table = spark.createDataFrame(rows, "parking_lot_id int, timestamp timestamp")
    got = {(r.parking_lot_id, r.window_start): (r.forecast, r.weeks_used) for r in A.forecast_hourly(table).collect()}
    assert len(got) == 3 * 24
    # Lot 2 was idle for seven weeks; lot 3 is not averaged over weeks before its first row.
    assert got[2, end + dt.timedelta(hours=3)] == (0.0, 4)
    assert got[3, end + dt.timedelta(days=1)] == (0.5, 2)
    assert got[1, end + dt.timedelta(hours=3)] == (None, 0)
