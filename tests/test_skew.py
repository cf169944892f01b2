"""A hot vehicle holding a third of the activity rows: the joins stay correct
and adaptive execution splits the hot join partition."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lotwise.plans import activity as A
from lotwise.sources.tables import read_table
from tests.oracle import spark_rows


@pytest.fixture
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_vehicle_join_is_split(spark, medium, skew_settings):
    acts = read_table(spark, medium, "activity_log")
    vehicles = read_table(spark, medium, "vehicle_registry")
    hot = vehicles.agg(F.min("id")).first()[0]
    # Every third row is re-assigned to one vehicle: a third of all rows on one key.
    skewed = acts.withColumn("vehicle_id", F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("vehicle_id")))
    # A skewed partition is split along map tasks; a large table has many.
    skewed = skewed.repartition(16)
    got = A.count_types_by_hour(skewed, vehicles)
    rows = spark_rows(got)
    plan = final_plan(got)
    assert "SortMergeJoin" in plan and "skew=true" in plan
    expected = (skewed.join(vehicles.select(F.col("id").alias("vehicle_id"), "vehicle_type"), "vehicle_id")
                .groupBy(F.date_trunc("hour", "timestamp").alias("window_start"))
                .agg(F.sum(F.when(F.col("vehicle_type") == "car", 1).otherwise(0)).alias("car")))
    assert sum(r[2] for r in rows) == sum(r.car for r in expected.collect())
