"""Approximate jobs against exact answers computed in DuckDB."""

import collections

import pytest

from lotwise.plans import activity as A
from lotwise.plans import sensors as S
from tests.oracle import duck, duck_rows, spark_rows


@pytest.mark.parametrize("data", ["small", "odd", "medium"])
def test_lot_hourly_distinct_vehicles(spark, request, data):
    base = request.getfixturevalue(data)
    got = {(r[0], r[1]): r[2] for r in spark_rows(A.lot_hourly_distinct_vehicles_approx(spark, base))}
    _, exact = duck_rows(base, """
        SELECT parking_lot_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC'), count(DISTINCT vehicle_id)
        FROM activity_log WHERE vehicle_id IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(r[0], r[1]) for r in exact}
    for lot, hour, n in exact:
        assert abs(got[(lot, hour)] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["small", "odd"])
def test_hourly_distinct_spaces(spark, request, data):
    base = request.getfixturevalue(data)
    got = {r[0]: r[1] for r in spark_rows(S.hourly_distinct_spaces_approx(spark, base))}
    _, exact = duck_rows(base, f"""
        SELECT date_trunc('hour', read_at), count(DISTINCT parking_space_id) FROM ({S._TIMED_SQL})
        WHERE parking_space_id IS NOT NULL AND read_at IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for hour, n in exact:
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["small", "odd", "medium"])
def test_stay_quantiles_within_rank_bound(spark, request, data):
    base = request.getfixturevalue(data)
    got = spark_rows(A.stay_duration_quantiles_approx(spark, base))
    per_lot = collections.defaultdict(list)
    for lot, d in duck(base).sql(
            f"SELECT parking_lot_id, duration_seconds FROM ({A.PARKING_STAY_DURATIONS_SQL})").fetchall():
        per_lot[lot].append(d)
    assert {r[0] for r in got} == set(per_lot)
    for lot, stays, p50, p95 in got:
        durations = sorted(per_lot[lot])
        n = len(durations)
        assert stays == n
        for q, value in ((0.5, p50), (0.95, p95)):
            ok = [r for r in range(1, n + 1)
                  if abs(r - q * n) <= 0.01 * n + 1 and abs(durations[r - 1] - value) < 1e-6]
            assert ok, (lot, q, value)


@pytest.mark.parametrize("data", ["small", "odd", "medium"])
def test_heavy_hitters_bounds(spark, request, data):
    base = request.getfixturevalue(data)
    got = dict(spark_rows(A.vehicle_heavy_hitters_approx(spark, base)))
    freq = dict(duck(base).sql("SELECT vehicle_id, count(*) FROM activity_log WHERE vehicle_id IS NOT NULL"
                               " GROUP BY 1").fetchall())
    n = sum(freq.values())
    for v, f in freq.items():
        if f >= 0.001 * n:
            assert v in got
        if f < 0.0009 * n:
            assert v not in got
    for v, est in got.items():
        assert freq[v] - 0.0001 * n <= est <= freq[v]
