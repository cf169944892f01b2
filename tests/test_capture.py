import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.plans import activity as A
from lotwise.operators.sequences import nth_smallest
from lotwise.plans import capture as C
from lotwise.session import shared_folder
from lotwise.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (C.activity_log_capture, C.ACTIVITY_LOG_CAPTURE_SQL),
    (C.vehicle_change_capture, C.VEHICLE_CHANGE_CAPTURE_SQL),
    (C.activity_record_decode, C.ACTIVITY_RECORD_DECODE_SQL),
    (C.activity_capture_rounds, C.ACTIVITY_CAPTURE_ROUNDS_SQL),
    (C.vehicle_capture_rounds, C.VEHICLE_CAPTURE_ROUNDS_SQL),
    (A.hourly_counts_store, A.HOURLY_COUNTS_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, data):
    base = request.getfixturevalue(data)
    assert_same(job(spark, base), base, sql)


def test_later_run_captures_only_higher_ids(spark, small):
    table = read_table(spark, small, "activity_log")
    ids = sorted(r.id for r in table.select("id").collect())
    root = shared_folder(spark, "capture-test")
    early = table.where(F.col("id") <= ids[999])
    cap = C.Capture(spark, early, "id", C.ACTIVITY_TOPIC, f"{root}/topics", f"{root}/state")
    cap.run()
    assert cap.cursor() == ids[999]
    # The table grows; a new capture over the same store continues after the cursor.
    cap2 = C.Capture(spark, table, "id", C.ACTIVITY_TOPIC, f"{root}/topics", f"{root}/state")
    cap2.run()
    assert cap2.cursor() == ids[-1]
    got = sorted(r.id for r in C._decoded(cap2.records(), C.ACTIVITY_RECORD).collect())
    assert got == ids
    # Nothing new: the cursor stays and nothing more is written.
    cap2.run()
    assert cap2.cursor() == ids[-1]
    assert cap2.records().count() == len(ids)


def test_change_capture_sees_updates_after_cursor(spark):
    rows = [(1, "A", "car", "2026-01-01 00:00:00", None, True, 7),
            (2, "B", "car", "2026-01-01 00:00:00", "2026-01-02 00:00:00", False, 7),
            (3, "C", "van", "2026-01-02 00:00:00", None, True, 8)]
    df = (spark.createDataFrame(rows, "id long, license_plate string, vehicle_type string, c string, u string,"
                                      " is_tracked boolean, owner_id long")
          .select("id", "license_plate", "vehicle_type", F.col("c").cast("timestamp").alias("created_at"),
                  F.col("u").cast("timestamp").alias("updated_at"), "is_tracked", "owner_id"))
    root = shared_folder(spark, "change-test")
    cap = C.Capture(spark, df, "id", C.VEHICLE_TOPIC, f"{root}/topics", f"{root}/state", by_change_time=True)
    cap.run()
    # Equal change times on both sides of the cursor id: only higher ids follow.
    t, i = cap.cursor()
    assert i == 3
    updated = df.withColumn("updated_at", F.when(F.col("id") == 1, F.lit("2026-01-03").cast("timestamp"))
                            .otherwise(F.col("updated_at")))
    cap2 = C.Capture(spark, updated, "id", C.VEHICLE_TOPIC, f"{root}/topics", f"{root}/state", by_change_time=True)
    cap2.run()
    got = [r.id for r in C._decoded(cap2.records(), C.VEHICLE_RECORD).collect()]
    assert sorted(got) == [1, 1, 2, 3]


def test_rounds_resume_after_stop(spark, small):
    table = read_table(spark, small, "activity_log", ["id"])
    root = shared_folder(spark, "rounds-test")
    first = C.capture_rounds(spark, table, "id", f"{root}/state", f"{root}/out", 700, max_polls=2)
    assert first.select(F.max("poll")).first()[0] == 2
    done = C.capture_rounds(spark, table, "id", f"{root}/state", f"{root}/out", 700)
    rows = done.collect()
    assert len(rows) == table.count() == len({r.id for r in rows})
    ranked = sorted(rows, key=lambda r: r.id)
    assert all(r.poll == k // 700 + 1 for k, r in enumerate(ranked))


@pytest.mark.parametrize("by_time", [False, True])
def test_polls_read_only_their_own_rows(spark, by_time, monkeypatch):
    """However many polls a table takes, none but the last, which finds nothing new, searches it."""
    searches = []
    for name in ("poll_increasing", "poll_changes"):
        monkeypatch.setattr(C, name, lambda *a, poll=getattr(C, name): searches.append(1) or poll(*a))
    rows = [(i * 7 % 50, dt.datetime(2026, 1, 1 + i % 3), None) for i in range(50)]
    table = spark.createDataFrame(rows, "id long, created_at timestamp, updated_at timestamp")
    root = shared_folder(spark, "staged-rounds")
    got = C.capture_rounds(spark, table, "id", f"{root}/s", f"{root}/o", 10, by_change_time=by_time).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]) if by_time else r[0])
    assert sorted(map(tuple, got)) == sorted((r[0], k // 10 + 1) for k, r in enumerate(ordered))
    assert len(searches) == 1


def test_interrupted_poll_is_repeated(spark, small, monkeypatch):
    table = read_table(spark, small, "activity_log", ["id"])
    root, write = shared_folder(spark, "stopped-rounds"), C.run_staged_polls

    def stop(polls, store, save):
        def fail_in_third(rows, poll):
            save(rows, poll)
            if poll == 3:
                raise RuntimeError("stopped")
        write(polls, store, fail_in_third)

    monkeypatch.setattr(C, "run_staged_polls", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        C.capture_rounds(spark, table, "id", f"{root}/state", f"{root}/out", 700)
    monkeypatch.undo()
    rows = sorted(C.capture_rounds(spark, table, "id", f"{root}/state", f"{root}/out", 700).collect())
    assert [r.poll for r in rows] == [k // 700 + 1 for k in range(table.count())]


def test_nothing_to_capture_gives_empty_results(spark, small):
    last = read_table(spark, small, "activity_log").agg(F.max("id")).first()[0]
    assert C.activity_log_capture(spark, small, cursor=last).collect() == []
    assert C.vehicle_change_capture(spark, small, cursor=(4_000_000_000_000_000, 0)).collect() == []
    for by_time in (False, True):
        root = shared_folder(spark, "empty-rounds")
        table = read_table(spark, small, "vehicle_registry").limit(0)
        assert C.capture_rounds(spark, table, "id", f"{root}/s", f"{root}/o", 10, by_change_time=by_time).collect() == []


@pytest.mark.parametrize("values", [[5], [3, 3, 3, 3], [1, 2, 2, 9_000_000_000_000, 9_000_000_000_001, -7, 2]])
def test_nth_smallest_with_clusters_and_ties(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for n, value in enumerate(sorted(values), 1):
        assert nth_smallest(df, "v", n, buckets=4) == (value, sum(v < value for v in values))


def test_change_polls_split_rows_changed_at_once(spark):
    rows = [(i, dt.datetime(2026, 1, 1 + (i > 7)), None) for i in range(1, 11)]
    table = spark.createDataFrame(rows, "id long, created_at timestamp, updated_at timestamp")
    root = shared_folder(spark, "ties")
    got = C.capture_rounds(spark, table, "id", f"{root}/s", f"{root}/o", 3, by_change_time=True)
    assert sorted(map(tuple, got.collect())) == [(i, -(-i // 3)) for i in range(1, 11)]
