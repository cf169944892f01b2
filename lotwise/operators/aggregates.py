"""Aggregations over event-time windows and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def windowed(df: DataFrame, time_col: str, aggs: Sequence[Column], size: str = "1 hour",
             by: Sequence[str] = (), start: str = "window_start",
             end: str | None = None) -> DataFrame:
    """Group by epoch-aligned, half-open tumbling windows of event time.

    Windows without rows give no row.  Grouping uses partial aggregation, so
    a hot key or hour is combined before the shuffle.
    """
    grouped = df.groupBy(F.window(time_col, size).alias("window"), *by).agg(*aggs)
    cols = [*by, F.col("window.start").alias(start)]
    if end:
        cols.append(F.col("window.end").alias(end))
    rest = [c for c in grouped.columns if c not in ("window", *by)]
    return grouped.select(*cols, *rest)


def running_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Count of rows per key; on a stream in update mode each change is re-emitted."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def arg_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row that is largest by ``order`` (compared in
    sequence).  Runs as a partial aggregation, so it combines map-side."""
    packed = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                            *[F.col(v) for v in values])).alias("__best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1.

    The limit runs as a distributed top-k (each task keeps its best ``k``);
    only the final ``k`` rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def cumulative(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` per key, up to and including each row."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def approx_distinct(value: Column | str) -> Column:
    """Estimated number of distinct non-null values, as a double.

    Each task keeps one sketch of at most 16 KB a group, and only sketches are
    shuffled, so a hot group costs no more than any other.  Small groups are
    counted almost exactly; the standard error of large ones is below 1%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(14))).cast("double")


def lower_medians(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Exact median of an integer column per group: of n values the one at rank n / 2,
    rounded up.  Keys and values must not be null.

    Counts per ``width`` of the value range tell where the median lies; only the
    values of that range are sorted, so no task holds a whole group.  ``df`` is read
    twice and should be a written table.
    """
    placed = df.select(*keys, value, F.floor(F.col(value) / F.lit(width)).alias("__range"))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("__n").over(group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (placed.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__rank", F.ceil(F.sum("__n").over(group) / 2) - before)
              .where(F.col("__rank").between(1, F.col("__n"))).drop("__n"))
    inside = Window.partitionBy(*keys, "__range").orderBy(value)
    return (placed.join(ranges, [*keys, "__range"]).withColumn("__at", F.row_number().over(inside))
            .where("__at = __rank").select(*keys, value))
