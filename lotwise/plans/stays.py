"""Reports on parking stays: how full lots get, stays that overlap, and the way to a space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.operators.joins import as_of_join, containing_intervals
from lotwise.plans.activity import parking_stay_durations, seconds_between
from lotwise.plans.history import vehicle_history
from lotwise.plans.sensors import space_state_changes, timed_records
from lotwise.session import written

STAY_COLUMNS = ["in_id", "vehicle_id", "parking_lot_id", "entered_at", "left_at"]


def daily_peaks(stays: DataFrame) -> DataFrame:
    """The most stays in progress at once per lot and UTC day, and the first moment with
    that many.  A stay counts from ``entered_at`` until just before ``left_at``.

    Entries and exits are summed up in time order within (lot, hour), so that a busy
    lot is many tasks' work.  How high an hour climbs above its start doesn't depend on
    the hours before it: these add one number, carried through a table with one row
    per lot and hour.  Each stay also adds the midnights it spans, with no
    change, so that days without any entry or exit have a row.
    """
    stays = stays.where(F.col("left_at") > F.col("entered_at"))
    midnights = F.sequence(F.date_trunc("day", "entered_at") + F.expr("INTERVAL 1 DAY"), F.col("left_at"), F.expr("INTERVAL 1 DAY"))
    spans = F.when(F.to_date("left_at") > F.to_date("entered_at"), midnights).otherwise(F.array().cast("array<timestamp>"))
    moments = F.concat(F.array(F.struct(F.col("entered_at").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("left_at").alias("at"), F.lit(-1).alias("change"))),
                       F.transform(spans, lambda t: F.struct(t.alias("at"), F.lit(0).alias("change"))))
    events = (stays.select("parking_lot_id", F.inline(moments))
              .withColumn("hour", F.date_trunc("hour", "at")))
    # The default frame of an ordered window takes in all rows of the same moment.
    climb = events.withColumn("above", F.sum("change").over(Window.partitionBy("parking_lot_id", "hour").orderBy("at")))
    hours = climb.groupBy("parking_lot_id", "hour").agg(
        F.sum("change").alias("net"), F.max("above").alias("above"), F.min_by("at", F.struct(-F.col("above"), "at")).alias("at"))
    before = F.coalesce(F.sum("net").over(Window.partitionBy("parking_lot_id").orderBy("hour")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (hours.withColumn("peak", F.col("above") + before)
            .groupBy("parking_lot_id", F.to_date("hour").alias("day"))
            .agg(F.max("peak").alias("peak"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_at"))
            .where("peak > 0"))


def lot_peak_occupancy_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most vehicles parked in each lot at once on each day, and when, for planning capacity."""
    return daily_peaks(parking_stay_durations(spark, base_dir))


def overlaps(stays: DataFrame) -> DataFrame:
    """Stays begun while the same vehicle had open stays at other lots, with the number of
    these lots.  ``stays`` is read several times and should be a written table."""
    begun = stays.select("in_id", "vehicle_id", "parking_lot_id", "entered_at")
    others = stays.select("vehicle_id", F.col("parking_lot_id").alias("other_lot"),
                          F.col("entered_at").alias("other_entered"), F.col("left_at").alias("other_left"))
    open_then = containing_intervals(begun, others, "vehicle_id", "entered_at", "other_entered", "other_left")
    return (open_then.where("other_lot <> parking_lot_id")
            .groupBy("in_id", "vehicle_id", "parking_lot_id", "entered_at")
            .agg(F.count_distinct("other_lot").alias("other_lots")))


def overlapping_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays begun while the same vehicle was still parked at another lot: a cloned plate or a missed exit."""
    return overlaps(written(parking_stay_durations(spark, base_dir).select(*STAY_COLUMNS), "stays"))


def spaces_taken(stays: DataFrame, records: DataFrame) -> DataFrame:
    """Each stay with the first space its vehicle arrived at during it, if any.

    Only the first arrival after the entry can be the one; it is looked up alone and
    dropped if it comes after the exit.
    """
    arrivals = (timed_records(records.where("state = 'in' and parking_space_id is not null and vehicle_id is not null"))
                .groupBy("vehicle_id", F.col("read_at").alias("parked_at"))
                .agg(F.min("parking_space_id").alias("parking_space_id")))
    found = as_of_join(stays.select(*STAY_COLUMNS), arrivals, "vehicle_id", "entered_at", "parked_at",
                       ["parking_space_id", "parked_at"], direction="forward")
    during = F.col("parked_at") <= F.col("left_at")
    return (found.select(*STAY_COLUMNS, *[F.when(during, F.col(c)).alias(c) for c in ("parking_space_id", "parked_at")])
            .withColumn("search_seconds", seconds_between("entered_at", "parked_at")))


def stay_parking_spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parking stay with the space its vehicle took and how long the search lasted."""
    return spaces_taken(parking_stay_durations(spark, base_dir), space_state_changes(spark, base_dir))


def parked_time_by_owner(stays: DataFrame, states: DataFrame) -> DataFrame:
    """Parked seconds per owner, lot and month, each moment charged to the owner of that moment.

    A stay is cut where a new state of its vehicle begins and at the turn of the month.
    Time before a vehicle's first state, or without any, has a null owner.  Both inputs
    are read several times and should be written tables.
    """
    owners = states.select(F.col("id").alias("vehicle_id"), F.col("valid_from").alias("at"), "owner_id")
    stays = stays.where("left_at > entered_at").select(*STAY_COLUMNS)
    at_entry = as_of_join(stays, owners, "vehicle_id", "entered_at", "at", ["owner_id"]).withColumn("at", F.col("entered_at"))
    later = containing_intervals(owners, stays, "vehicle_id", "at", "entered_at", "left_at")
    until = F.coalesce(F.lead("at").over(Window.partitionBy("in_id").orderBy("at")), F.col("left_at"))
    pieces = at_entry.unionByName(later).withColumn("until", until).where("until > at")
    # The last microsecond decides, as a piece may end just as a month begins.
    last_month = F.trunc(F.col("until") - F.expr("INTERVAL 0.000001 SECOND"), "month")
    months = pieces.withColumn("month", F.explode(F.sequence(F.trunc("at", "month"), last_month, F.expr("INTERVAL 1 MONTH"))))
    begin = F.greatest("at", F.col("month").cast("timestamp"))
    end = F.least("until", F.add_months("month", 1).cast("timestamp"))
    group = ["owner_id", "parking_lot_id", "month"]
    # Summed per stay first: a stay counts once, and a busy lot is many tasks' work.
    return (months.groupBy(*group, "in_id").agg(F.sum(F.unix_micros(end) - F.unix_micros(begin)).alias("micros"))
            .groupBy(*group).agg(F.count(F.lit(1)).alias("stays"), (F.sum("micros") / 1_000_000.0).alias("parked_seconds")))


def owner_monthly_parking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parked time per vehicle owner, lot and month, charged to whoever owned the vehicle at the time, for invoices."""
    stays = written(parking_stay_durations(spark, base_dir).select(*STAY_COLUMNS), "stays")
    return parked_time_by_owner(stays, written(vehicle_history(spark, base_dir), "vehicle-states"))
