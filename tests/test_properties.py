"""Operators against brute force on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise.operators.joins import interval_join
from lotwise.operators.sequences import running_max_before, with_neighbour

BASE = dt.datetime(2026, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

times = st.integers(min_value=0, max_value=40 * 86_400)
keys = st.integers(min_value=0, max_value=3)


@SETTINGS
@given(left=st.lists(st.tuples(keys, times), min_size=1, max_size=25),
       right=st.lists(st.tuples(keys, st.one_of(st.none(), times)), min_size=1, max_size=25),
       horizon=st.integers(min_value=0, max_value=20 * 86_400))
def test_interval_join_matches_pairs(spark, left, right, horizon):
    lrows = [(i, k, BASE + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(left)]
    rrows = [(j, k, None if t is None else BASE + dt.timedelta(seconds=t)) for j, (k, t) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "lid int, lk int, lt timestamp")
    rdf = spark.createDataFrame(rrows, "rid int, rk int, rt timestamp")
    within = dt.timedelta(seconds=horizon)
    got = sorted((r.lid, r.rid) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", within, how="left").collect())
    expected = []
    for lid, lk, lt in lrows:
        matches = [rid for rid, rk, rt in rrows if rk == lk and rt is not None and rt <= lt <= rt + within]
        expected += [(lid, rid) for rid in matches] or [(lid, None)]
    assert got == sorted(expected, key=lambda p: (p[0], -1 if p[1] is None else p[1]))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, times), min_size=1, max_size=40),
       bucket=st.sampled_from([60, 3600, 86_400, 10 * 86_400]),
       direction=st.sampled_from(["next", "previous"]))
def test_neighbour_matches_sorted_order(spark, rows, bucket, direction):
    data = [(i, k, BASE + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k int, t timestamp")
    b = F.floor(F.unix_seconds("t") / F.lit(bucket))
    out = with_neighbour(df, ["k"], [F.col("t"), F.col("id")], b, ["id"], "n_", direction=direction)
    got = {r.id: r.n_id for r in out.collect()}
    expected = {}
    for k in {r[1] for r in data}:
        seq = sorted((r for r in data if r[1] == k), key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(seq):
            other = pos + 1 if direction == "next" else pos - 1
            expected[r[0]] = seq[other][0] if 0 <= other < len(seq) else None
    assert got == expected


@SETTINGS
@given(values=st.lists(times, min_size=1, max_size=40), block=st.integers(min_value=1, max_value=15))
def test_running_max_matches_prefix_max(spark, values, block):
    data = [(i * 7 + 3, BASE + dt.timedelta(seconds=v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "id long, t timestamp")
    got = {r.id: r.m for r in running_max_before(df, "id", "t", "m", rows_per_block=block).collect()}
    expected, best = {}, None
    for i, t in data:
        expected[i] = best
        best = t if best is None else max(best, t)
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(keys, times), min_size=1, max_size=40),
       bucket=st.sampled_from([60, 3600, 86_400]))
def test_row_numbers_match_sorted_positions(spark, rows, bucket):
    from lotwise.operators.sequences import row_numbers
    data = [(i, k, BASE + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k int, t timestamp")
    b = F.floor(F.unix_seconds("t") / F.lit(bucket))
    got = {r.id: r.pos for r in row_numbers(df, ["k"], [F.col("t"), F.col("id")], b, "pos").collect()}
    expected = {}
    for k in {r[1] for r in data}:
        for pos, r in enumerate(sorted((r for r in data if r[1] == k), key=lambda r: (r[2], r[0])), start=1):
            expected[r[0]] = pos
    assert got == expected


@SETTINGS
@given(ids=st.sets(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40),
       block=st.integers(min_value=1, max_value=10))
def test_ranks_match_sorted_order(spark, ids, block):
    from lotwise.operators.sequences import ranks
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.pos for r in ranks(df, "id", "pos", rows_per_block=block).collect()}
    assert got == {i: p for p, i in enumerate(sorted(ids), start=1)}
