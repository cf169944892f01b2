"""Joins: event-time intervals, nearest rows in time, points in intervals, and lookups."""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__interval_bucket"


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str,
                  within: dt.timedelta = dt.timedelta(days=30),
                  how: str = "inner") -> DataFrame:
    """Pair each left row with every right row of the same key whose time is
    at most ``within`` before it: ``right_time <= left_time <= right_time + within``,
    both bounds inclusive.

    Besides the key, both sides carry a time bucket of width ``within``.  A
    right row can only match left rows in its own bucket or the next one, so
    it is sent to those two; each left row looks in its own.  This keeps the
    rows compared per join key to one or two buckets of a hot key instead of
    its whole history, and gives the skew handling of the join more keys to
    split.  The plain time columns stay in the condition, so on streams the
    watermark bounds the join state.  ``how`` is ``inner`` or ``left``; a
    left row without a match keeps null right columns, once.
    """
    width = max(int(within.total_seconds()), 1)
    lo = left.withColumn(_BUCKET, F.floor(F.unix_seconds(F.col(left_time)) / F.lit(width)))
    base = F.floor(F.unix_seconds(F.col(right_time)) / F.lit(width))
    ro = right.withColumn(_BUCKET, F.explode(F.array(base, base + F.lit(1))))
    horizon = F.expr(f"INTERVAL '{int(within.total_seconds())}' SECOND")
    cond = ((lo[left_key] == ro[right_key]) & (lo[_BUCKET] == ro[_BUCKET])
            & (lo[left_time] >= ro[right_time])
            & (lo[left_time] <= ro[right_time] + horizon))
    joined = lo.join(ro, cond, "left" if how in ("left", "leftouter", "left_outer") else how)
    return joined.drop(lo[_BUCKET]).drop(ro[_BUCKET])


def lookup(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str | None = None,
           how: str = "inner") -> DataFrame:
    """Join each fact row to the dimension row with the matching key.

    With an inner join, facts whose key is null or unknown drop.  When both
    keys share a name a single key column remains.  The join strategy is
    left to the optimizer: a dimension below the broadcast threshold is
    broadcast, a larger one is joined by shuffle, with skewed keys split by
    adaptive execution.
    """
    dim_key = dim_key or fact_key
    if dim_key == fact_key:
        return facts.join(dimension, fact_key, how)
    return facts.join(dimension, facts[fact_key] == dimension[dim_key], how)


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
               values: Sequence[str], direction: str = "backward",
               width: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Add to each left row the ``values`` of one right row of the same key: the
    last at or before the left row's time or, with ``direction="forward"``,
    the first at or after it, however far away.  They are null where no
    right row fits; every left row is kept.  At most one right row may have
    the same key and time.

    Both sides are cut into time buckets of ``width`` and sorted within (key,
    bucket), so no task holds a whole key.  A left row without a right row
    in its own bucket takes the one carried in from the nearest bucket that
    has any, found in a table with one row per key and bucket.
    """
    back = direction == "backward"
    left_row, right_row = F.struct(*left.columns), F.struct(*values)
    l = left.select(F.col(key).alias("__key"), F.col(left_time).alias("__time"), left_row.alias("__left"))
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(key).alias("__key"), F.col(right_time).alias("__time"), right_row.alias("__right")))
    # Rows without a key match nothing; they are spread instead of sharing a bucket.
    bucket = (F.when(F.col("__key").isNull(), F.pmod(F.xxhash64("__time"), F.lit(1024)))
              .otherwise(F.floor(F.unix_seconds("__time") / F.lit(int(width.total_seconds())))))
    rows = l.unionByName(r, allowMissingColumns=True).withColumn("__bucket", bucket)

    def along(c: str):
        return F.col(c).asc() if back else F.col(c).desc()

    # Of rows at the same time, the right one comes first and so counts.
    inside = Window.partitionBy("__key", "__bucket").orderBy(along("__time"), F.col("__right").isNull())
    near = (rows.withColumn("__near", F.last("__right", ignorenulls=True).over(inside))
            .where(F.col("__left").isNotNull()))
    pick = F.max_by if back else F.min_by
    earlier = (Window.partitionBy("__key").orderBy(along("__bucket"))
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.where(F.col("__key").isNotNull()).groupBy("__key", "__bucket")
               .agg(pick("__right", F.when(F.col("__right").isNotNull(), F.col("__time"))).alias("__edge"))
               .select(F.col("__key").alias("__k"), F.col("__bucket").alias("__b"),
                       F.last("__edge", ignorenulls=True).over(earlier).alias("__carried")))
    joined = near.join(carried, (near["__key"] == carried["__k"]) & (near["__bucket"] == carried["__b"]), "left")
    found = joined.withColumn("__found", F.coalesce("__near", "__carried"))
    return found.select("__left.*", *[F.col(f"__found.{v}").alias(v) for v in values])


def containing_intervals(points: DataFrame, intervals: DataFrame, key: str, time: str, start: str,
                         end: str, finest: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Pair each point with every interval of the same key that contains its time
    (``start <= time < end``); the two sides may share no column but ``key``.

    Intervals may have any length.  Each goes to the finest of seven grids, eight
    times coarser from one to the next, whose cells are at least as long, and so
    meets one or two cells; only beyond the last grid (30 years) does it meet
    more.  A point looks into its own cell of each grid that is in use.  So a
    long interval costs no more than a short one, and a point is compared
    with intervals near it, not with all of its key.
    """
    micros = int(finest.total_seconds()) * 1_000_000
    cells = [micros * 8 ** n for n in range(7)]
    start_at, end_at = F.unix_micros(start), F.unix_micros(end)
    grid = F.lit(len(cells) - 1)
    for n in reversed(range(len(cells) - 1)):
        grid = F.when(end_at - start_at <= cells[n], n).otherwise(grid)
    sized = intervals.where(F.col(end) > F.col(start)).withColumn("__grid", grid)
    used = sorted(r[0] for r in sized.select("__grid").distinct().collect())
    size = F.element_at(F.array(*[F.lit(c) for c in cells]), F.col("__grid") + 1)

    def cell(at, width):
        return F.floor(at / width).cast("long")

    spread = sized.withColumn("__cell", F.explode(F.sequence(cell(start_at, size), cell(end_at - 1, size))))
    looks = [F.struct(F.lit(n).alias("__grid"), cell(F.unix_micros(time), F.lit(cells[n])).alias("__cell")) for n in used]
    if not looks:  # no interval: nothing to find
        looks = [F.struct(F.lit(-1).alias("__grid"), F.lit(0).cast("long").alias("__cell"))]
    placed = points.select("*", F.inline(F.array(*looks)))
    paired = placed.join(spread, [key, "__grid", "__cell"])
    return paired.where((F.col(start) <= F.col(time)) & (F.col(time) < F.col(end))).drop("__grid", "__cell")
