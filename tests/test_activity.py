import pytest

from lotwise.plans import activity as A
from tests.oracle import assert_same

CASES = [
    (A.hourly_vehicle_counts, A.HOURLY_VEHICLE_COUNTS_SQL),
    (A.hourly_lot_vehicle_counts, A.HOURLY_LOT_VEHICLE_COUNTS_SQL),
    (A.hourly_vehicle_counts_by_direction, A.HOURLY_VEHICLE_COUNTS_BY_DIRECTION_SQL),
    (A.lot_daily_vehicle_types, A.LOT_DAILY_VEHICLE_TYPES_SQL),
    (A.hourly_lot_entries_exits, A.HOURLY_LOT_ENTRIES_EXITS_SQL),
    (A.lot_net_occupancy, A.LOT_NET_OCCUPANCY_SQL),
    (A.lot_visit_counts, A.LOT_VISIT_COUNTS_SQL),
    (A.lot_hourly_occupancy_running, A.LOT_HOURLY_OCCUPANCY_RUNNING_SQL),
    (A.busiest_lot_hours, A.BUSIEST_LOT_HOURS_SQL),
    (A.daily_active_vehicles, A.DAILY_ACTIVE_VEHICLES_SQL),
    (A.top_active_vehicles, A.TOP_ACTIVE_VEHICLES_SQL),
    (A.owner_activity_counts, A.OWNER_ACTIVITY_COUNTS_SQL),
    (A.activity_unknown_vehicles, A.ACTIVITY_UNKNOWN_VEHICLES_SQL),
    (A.vehicles_never_seen, A.VEHICLES_NEVER_SEEN_SQL),
    (A.tracked_vehicle_last_seen, A.TRACKED_VEHICLE_LAST_SEEN_SQL),
    (A.late_activity_rows, A.LATE_ACTIVITY_ROWS_SQL),
    (A.parking_stay_durations, A.PARKING_STAY_DURATIONS_SQL),
    (A.activity_double_scans, A.ACTIVITY_DOUBLE_SCANS_SQL),
    (A.lot_unpaired_visits, A.LOT_UNPAIRED_VISITS_SQL),
    (A.lot_stay_by_vehicle_type, A.LOT_STAY_BY_VEHICLE_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, data):
    base = request.getfixturevalue(data)
    assert_same(job(spark, base), base, sql)
