import pytest

from lotwise.plans import sensors as S
from tests.oracle import assert_same

CASES = [
    (S.sensor_message_routing, S.SENSOR_MESSAGE_ROUTING_SQL),
    (S.unrouted_topic_counts, S.UNROUTED_TOPIC_COUNTS_SQL),
    (S.sensor_gateway_daily_messages, S.SENSOR_GATEWAY_DAILY_MESSAGES_SQL),
    (S.sensor_payload_decode, S.SENSOR_PAYLOAD_DECODE_SQL),
    (S.sensor_feed_quarantine, S.SENSOR_FEED_QUARANTINE_SQL),
    (S.sensor_replayed_messages, S.SENSOR_REPLAYED_MESSAGES_SQL),
    (S.sensor_time_convert, S.SENSOR_TIME_CONVERT_SQL),
    (S.active_sensors, S.ACTIVE_SENSORS_SQL),
    (S.space_state_changes, S.SPACE_STATE_CHANGES_SQL),
    (S.sensor_readings_unmatched, S.SENSOR_READINGS_UNMATCHED_SQL),
    (S.space_sensor_conflicts, S.SPACE_SENSOR_CONFLICTS_SQL),
    (S.space_state_envelopes, S.SPACE_STATE_ENVELOPES_SQL),
    (S.space_state_envelope_rejects, S.SPACE_STATE_ENVELOPE_REJECTS_SQL),
    (S.envelope_decode, S.ENVELOPE_DECODE_SQL),
    (S.parking_space_sync, S.PARKING_SPACE_SYNC_SQL),
    (S.space_state_latest, S.SPACE_STATE_LATEST_SQL),
    (S.space_state_summary, S.SPACE_STATE_SUMMARY_SQL),
    (S.space_sensor_coverage, S.SPACE_SENSOR_COVERAGE_SQL),
    (S.space_turnover_daily, S.SPACE_TURNOVER_DAILY_SQL),
    (S.hourly_sensor_readings, S.HOURLY_SENSOR_READINGS_SQL),
    (S.space_occupancy_intervals, S.SPACE_OCCUPANCY_INTERVALS_SQL),
    (S.space_unknown_vehicles, S.SPACE_UNKNOWN_VEHICLES_SQL),
    (S.sensor_state_flaps, S.SENSOR_STATE_FLAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, data):
    base = request.getfixturevalue(data)
    assert_same(job(spark, base), base, sql)
