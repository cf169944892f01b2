"""Physical plans: every job stays on the JVM, pairs rows only by keys, and
pushes filters and column selections into the scans."""

import contextlib
import inspect
import io

import pytest

from lotwise.plans import activity, history, sensors, stays, vehicles

# Jobs whose plan is built without running anything first.
MODULES = [activity, vehicles, sensors, history, stays]
JOBS = [(m.__name__.split(".")[-1], name, fn) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_no_python_and_no_pair_explosion(spark, small, module, name, job):
    plan = plan_of(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (name, bad)


def test_active_filter_reaches_the_scan(spark, small):
    text = plan_of(sensors.active_sensors(spark, small))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)]" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_of(activity.hourly_vehicle_counts(spark, small))
    assert "ReadSchema: struct<vehicle_id:bigint,timestamp:timestamp>" in text
    assert "ReadSchema: struct<id:bigint,vehicle_type:string>" in text


def test_interval_join_is_an_equi_join(spark, small):
    text = plan_of(vehicles.tracked_vehicle_alerts(spark, small))
    assert "HashJoin" in text or "SortMergeJoin" in text
    assert "__interval_bucket" in text


@pytest.mark.parametrize("job, values", [(sensors.parking_space_sync, 1), (sensors.space_turnover_daily, 1), (sensors.envelope_decode, 3),
                                         (vehicles.vehicle_feed_decode, 1)], ids=lambda v: getattr(v, "__name__", None))
def test_each_json_value_is_parsed_once(spark, small, job, values):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == values
