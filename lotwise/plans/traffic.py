"""Reports on traffic between parking lots, and on hours unlike the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.operators.aggregates import lower_medians
from lotwise.operators.sequences import with_neighbour
from lotwise.session import use_utc, written
from lotwise.sources.tables import ACTIVITY_LOG, read_table


def transfers(activities: DataFrame, bucket_seconds: int = 7 * 86_400) -> DataFrame:
    """Every exit whose vehicle's next row, at any lot, is an entry at another lot, with
    the ``micros`` in between.  Rows without a vehicle are left out."""
    rows = activities.where(F.col("vehicle_id").isNotNull())
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(bucket_seconds))
    followed = with_neighbour(rows, ["vehicle_id"], [F.col("timestamp"), F.col("id")], bucket,
                              ["activity_type", "parking_lot_id", "timestamp"], "next_")
    return (followed.where("activity_type = 'out' and next_activity_type = 'in' and next_parking_lot_id <> parking_lot_id")
            .select("vehicle_id", F.col("parking_lot_id").alias("from_lot"), F.col("next_parking_lot_id").alias("to_lot"),
                    (F.unix_micros("next_timestamp") - F.unix_micros("timestamp")).alias("micros")))


def transfer_totals(moves: DataFrame) -> DataFrame:
    """Transfers, vehicles and the median time per pair of lots.  ``moves`` is read
    several times and should be a written table."""
    pair = ["from_lot", "to_lot"]
    # Counted per vehicle first, so that a busy pair is many tasks' work.
    totals = (moves.groupBy(*pair, "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*pair).agg(F.sum("n").alias("transfers"), F.count(F.lit(1)).alias("vehicles")))
    medians = lower_medians(moves, pair, "micros", width=60_000_000)
    return totals.join(medians, pair).select(*pair, "transfers", "vehicles", (F.col("micros") / 1_000_000.0).alias("median_seconds"))


def lot_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often vehicles leave one lot and next enter another, and how long that takes: where signposts and shuttles pay off."""
    use_utc(spark)
    activities = read_table(spark, base_dir, ACTIVITY_LOG, ["id", "vehicle_id", "activity_type", "timestamp", "parking_lot_id"])
    return transfer_totals(written(transfers(activities), "transfers"))


LOT_TRANSFERS_SQL = """
WITH n AS (SELECT vehicle_id, parking_lot_id AS from_lot, activity_type, timestamp AS left_at,
                  lead(parking_lot_id) OVER w AS to_lot, lead(activity_type) OVER w AS next_type, lead(timestamp) OVER w AS entered_at
           FROM activity_log WHERE vehicle_id IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, id))
SELECT from_lot, to_lot, count(*) AS transfers, count(DISTINCT vehicle_id) AS vehicles,
       quantile_disc(epoch_us(entered_at) - epoch_us(left_at), 0.5) / 1000000.0 AS median_seconds
FROM n WHERE activity_type = 'out' AND next_type = 'in' AND from_lot <> to_lot GROUP BY 1, 2
"""


def unusual_hours(activities: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Hours in which a lot had far more or fewer rows than it usually has at that time of day.

    ``usual`` is the median over all hours with the same hour of day, ``spread`` the median
    distance from it (at least 1); an hour is unusual beyond ``threshold`` times the
    spread.  An hour without rows at a lot counts as 0 if another lot has some.
    """
    counts = written(activities.groupBy("parking_lot_id", F.date_trunc("hour", "timestamp").alias("window_start"))
                     .agg(F.count(F.lit(1)).alias("activity_count")), "hourly-counts")
    time_of_day = F.hour("window_start").alias("time_of_day")
    hours = counts.select("window_start", time_of_day).distinct()
    # A lot that never has rows at a time of day has nothing unusual then.
    lots = counts.select("parking_lot_id", time_of_day).distinct()
    filled = (lots.join(hours, "time_of_day").join(counts, ["parking_lot_id", "window_start"], "left")
              .withColumn("activity_count", F.coalesce("activity_count", F.lit(0))))
    alike = Window.partitionBy("parking_lot_id", "time_of_day")  # one row a day
    judged = filled.withColumn("usual", F.median("activity_count").over(alike))
    distance = F.abs(F.col("activity_count") - F.col("usual"))
    judged = judged.withColumn("distance", distance).withColumn("spread", F.greatest(F.median("distance").over(alike), F.lit(1.0)))
    return (judged.where(F.col("distance") > F.lit(float(threshold)) * F.col("spread"))
            .select("parking_lot_id", "window_start", "activity_count", "usual", "spread"))


def lot_unusual_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a lot's gates were far busier or quieter than usual: a failed gate reader or a rush."""
    use_utc(spark)
    return unusual_hours(read_table(spark, base_dir, ACTIVITY_LOG, ["timestamp", "parking_lot_id"]))


LOT_UNUSUAL_HOURS_SQL = """
WITH c AS (SELECT parking_lot_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start, count(*) AS n FROM activity_log GROUP BY 1, 2),
g AS (SELECT l.parking_lot_id, h.window_start, coalesce(c.n, 0) AS activity_count
      FROM (SELECT DISTINCT parking_lot_id FROM c) l CROSS JOIN (SELECT DISTINCT window_start FROM c) h
      LEFT JOIN c ON c.parking_lot_id = l.parking_lot_id AND c.window_start = h.window_start),
u AS (SELECT *, median(activity_count) OVER (PARTITION BY parking_lot_id, hour(window_start)) AS usual FROM g),
s AS (SELECT *, greatest(median(abs(activity_count - usual)) OVER (PARTITION BY parking_lot_id, hour(window_start)), 1.0) AS spread FROM u)
SELECT * FROM s WHERE abs(activity_count - usual) > 5 * spread
"""
