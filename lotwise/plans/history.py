"""Vehicles as they were: their states over time, and activities with the state of their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.codecs import millis_time, with_json
from lotwise.functions.schemas import VEHICLE_RECORD
from lotwise.operators.joins import as_of_join
from lotwise.operators.sequences import with_neighbour
from lotwise.plans.vehicles import arrival_order, vehicle_record_problems
from lotwise.session import use_utc, written
from lotwise.sources.tables import ACTIVITY_LOG, VEHICLE_FEED, read_table

STATE_FIELDS = ["license_plate", "vehicle_type", "is_tracked", "owner_id"]


def vehicle_changes(feed: DataFrame) -> DataFrame:
    """One row per vehicle and change time, from the change records that keep the schema.

    A record's change time is ``updated_at``, else ``created_at``; records without a
    usable one are left out.  Of records with the same id and time the last to arrive counts.
    """
    kept = vehicle_record_problems(feed).where("not rejected")
    changed = F.coalesce("v.updated_at", "v.created_at")
    rows = (with_json(kept, "v", "value", VEHICLE_RECORD)
            .select("timestamp", "partition", "offset", F.col("v.id").alias("id"), millis_time(changed).alias("valid_from"),
                    F.struct(*[f"v.{f}" for f in STATE_FIELDS]).alias("state"))
            .where(F.col("valid_from").isNotNull()))
    last = F.max_by("state", F.struct(*arrival_order(rows)))
    return rows.groupBy("id", "valid_from").agg(last.alias("state")).select("id", "valid_from", "state.*")


def vehicle_states(changes: DataFrame, bucket_seconds: int = 30 * 86_400) -> DataFrame:
    """Runs of equal changes merged into states with ``valid_from`` and ``valid_to``.

    A state lasts until the vehicle's next one begins; the last one is open
    (null).  ``changes`` is read several times and should be a written table.
    """
    bucket = F.floor(F.unix_seconds("valid_from") / F.lit(bucket_seconds))
    before = with_neighbour(changes.withColumn("seen", F.lit(True)), ["id"], [F.col("valid_from")], bucket,
                            ["seen", *STATE_FIELDS], "last_", direction="previous")
    same = F.col("last_seen").isNotNull()
    for f in STATE_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"last_{f}"))
    starts = before.where(~same).select("id", "valid_from", *STATE_FIELDS)
    ended = with_neighbour(starts, ["id"], [F.col("valid_from")], bucket, ["valid_from"], "next_")
    return ended.select("id", "valid_from", F.col("next_valid_from").alias("valid_to"), *STATE_FIELDS)


def vehicle_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's history from the change topic: one row per state of its data, with the time it held."""
    use_utc(spark)
    return vehicle_states(written(vehicle_changes(read_table(spark, base_dir, VEHICLE_FEED)), "vehicle-changes"))


def as_they_were(activities: DataFrame, states: DataFrame) -> DataFrame:
    """Every activity with the state its vehicle was in at that moment, of any age.

    States follow each other without gaps, so the last to begin is the one that holds.
    """
    joined = as_of_join(activities, states.withColumnRenamed("id", "vehicle_id"), "vehicle_id", "timestamp",
                        "valid_from", [*STATE_FIELDS, "valid_from"])
    return joined.select(F.col("id").alias("activity_log_id"), "vehicle_id", "parking_lot_id", "activity_type",
                         "timestamp", *STATE_FIELDS, "valid_from")


def activity_vehicle_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity with its vehicle's plate, type, tracking flag and owner as they stood at that moment."""
    states = written(vehicle_history(spark, base_dir), "vehicle-states")
    activities = read_table(spark, base_dir, ACTIVITY_LOG, ["id", "vehicle_id", "parking_lot_id", "activity_type", "timestamp"])
    return as_they_were(activities, states)
