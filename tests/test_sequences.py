"""Ordered operators with tiny buckets and blocks, so that most neighbours and
running maxima cross a bucket or block edge, against SQL window functions."""

import pytest
from pyspark.sql import functions as F

from lotwise.functions.codecs import truncate_to_second
from lotwise.operators import sequences
from lotwise.plans import activity as A
from lotwise.plans import sensors as S
from lotwise.plans import vehicles as V
from lotwise.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("bucket", [60, 3600])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_stays_with_small_buckets(spark, request, data, bucket):
    base = request.getfixturevalue(data)
    acts = read_table(spark, base, "activity_log")
    assert_same(A.stays(acts, bucket_seconds=bucket), base, A.PARKING_STAY_DURATIONS_SQL)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_tracking_changes_with_small_buckets(spark, request, data):
    base = request.getfixturevalue(data)
    versions = V.decode_versions(read_table(spark, base, "vehicle_feed"))
    assert_same(V.tracking_changes(versions, bucket_seconds=3600), base, V.VEHICLE_TRACKING_CHANGES_SQL)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_occupancy_with_small_buckets(spark, request, data):
    base = request.getfixturevalue(data)
    recs = S.state_records(read_table(spark, base, "sensor_feed"), read_table(spark, base, "sensor_registry"))
    assert_same(S.occupancy_intervals(recs, bucket_seconds=600), base, S.SPACE_OCCUPANCY_INTERVALS_SQL)


@pytest.mark.parametrize("block", [7, 250])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_late_rows_with_small_blocks(spark, request, data, block):
    base = request.getfixturevalue(data)
    acts = read_table(spark, base, "activity_log")
    timed = acts.select("id", truncate_to_second("timestamp").alias("event_time"))
    seen = sequences.running_max_before(timed, "id", "event_time", "max_seen", rows_per_block=block)
    lag = F.unix_seconds("max_seen") - F.unix_seconds("event_time")
    out = seen.where(lag > 60).select("id", "event_time", "max_seen", lag.alias("lag_seconds"))
    assert_same(out, base, A.LATE_ACTIVITY_ROWS_SQL)


def test_clustered_ids_fill_no_block_more_than_others(spark):
    # Nearly all ids lie in a burst at the end of a wide range.
    ids = spark.range(50).unionByName(spark.range(10 ** 15, 10 ** 15 + 20_000)).withColumn("v", F.col("id") % 1000)
    sizes = [r["count"] for r in sequences._blocks(ids, "id", 2000).groupBy("__bucket").count().collect()]
    assert sum(sizes) == 20_050 and max(sizes) < 6000
    ranked = sequences.ranks(ids, "id", "rank", rows_per_block=2000)
    assert [r.rank for r in ranked.orderBy("id").collect()] == list(range(1, 20_051))
    highest, want = None, []
    for v in [*range(50), *((10 ** 15 + n) % 1000 for n in range(20_000))]:
        want.append(highest)
        highest = v if highest is None else max(highest, v)
    assert [r.before for r in sequences.running_max_before(ids, "id", "v", "before", 2000).orderBy("id").collect()] == want
    nothing = ids.where("id < 0")
    assert sequences.ranks(nothing, "id", "rank").count() == sequences.running_max_before(nothing, "id", "v", "before").count() == 0
