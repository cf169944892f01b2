import pytest

from lotwise.plans import vehicles as V
from tests.oracle import assert_same

CASES = [
    (V.vehicle_feed_decode, V.VEHICLE_FEED_DECODE_SQL),
    (V.vehicle_feed_quarantine, V.VEHICLE_FEED_QUARANTINE_SQL),
    (V.vehicle_feed_redeliveries, V.VEHICLE_FEED_REDELIVERIES_SQL),
    (V.vehicle_current_from_feed, V.VEHICLE_CURRENT_FROM_FEED_SQL),
    (V.vehicle_feed_reconcile, V.VEHICLE_FEED_RECONCILE_SQL),
    (V.vehicle_tracking_changes, V.VEHICLE_TRACKING_CHANGES_SQL),
    (V.vehicle_hash_cache, V.VEHICLE_HASH_CACHE_SQL),
    (V.topic_partition_positions, V.TOPIC_PARTITION_POSITIONS_SQL),
    (V.topic_replay, V.TOPIC_REPLAY_SQL),
    (V.vehicle_version_join, V.VEHICLE_VERSION_JOIN_SQL),
    (V.tracked_vehicle_alerts, V.TRACKED_VEHICLE_ALERTS_SQL),
    (V.tracked_alerts_by_lot_daily, V.TRACKED_ALERTS_BY_LOT_DAILY_SQL),
    (V.missed_tracked_activities, V.MISSED_TRACKED_ACTIVITIES_SQL),
    (V.tracked_vehicle_daily_route, V.TRACKED_VEHICLE_DAILY_ROUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, data):
    base = request.getfixturevalue(data)
    assert_same(job(spark, base), base, sql)
