"""Ordered operators: neighbours within a key and running maxima.

Spark's window functions hold each window partition in one task.  When a
single key (a fleet vehicle, a busy space) holds a large share of the rows,
that task becomes the bottleneck.  The operators here split each key's rows
into time buckets first: neighbours are found inside a bucket, and only the
first or last row of each bucket is looked up in the neighbouring bucket,
through a table with one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import written

_B = "__bucket"
_HAS = "__has_neighbour"


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   bucket: Column, cols: Sequence[str], prefix: str,
                   direction: str = "next") -> DataFrame:
    """Add ``prefix + col`` holding each column of the next (or previous) row
    of the same key in ``order``; null for the last (first) row of a key.

    ``bucket`` must not decrease along ``order`` within a key (for example
    the day of the first order column).  Order columns sort ascending with
    nulls first; keys must not be null.

    One shuffle by (key, bucket) feeds a window that finds neighbours inside
    each bucket.  Each bucket's edge row (its first row when looking
    forward, its last when looking back) comes from a partial aggregation,
    which combines map-side and shuffles one row per key and bucket; a
    window over those rows by key finds the neighbouring bucket's edge.  The
    edges are joined back on (key, bucket), which the big side is already
    partitioned by, so its rows are shuffled only once.
    """
    nxt = direction == "next"
    keys = list(keys)
    staged = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    shift = F.lead if nxt else F.lag
    inner = staged.withColumn(_HAS, shift(F.lit(True)).over(w))
    for c in cols:
        inner = inner.withColumn(prefix + c, shift(F.col(c)).over(w))

    ordered = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    pick = F.min_by if nxt else F.max_by
    edges = (staged.groupBy(*keys, _B).agg(pick(F.struct(*cols), ordered).alias("__edge"))
             .withColumn("__other", shift("__edge").over(Window.partitionBy(*keys).orderBy(_B)))
             .select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(_B).alias("__kb"), "__other"))
    cond = [inner[k] == edges[f"__k_{k}"] for k in keys] + [inner[_B] == edges["__kb"]]
    joined = inner.join(edges, cond, "left")
    filled = [F.when(F.col(_HAS).isNotNull(), F.col(prefix + c)).otherwise(F.col(f"__other.{c}")).alias(prefix + c)
              for c in cols]
    return joined.select(*df.columns, *filled)


def _blocks(df: DataFrame, order: str | Sequence[str], rows_per_block: int) -> DataFrame:
    """Rows cut along the columns ``order`` into numbered blocks of about equal row counts: at most
    about ``rows_per_block`` rows each, and at least two blocks per core.

    Spark draws the bounds from a sample of the rows, so clustered values fill no block
    more than others.  The blocks are written, as a second run could draw other bounds.
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(n, max(-(-n // rows_per_block), 2 * cores)))
    columns = [order] if isinstance(order, str) else order
    return written(df.repartitionByRange(blocks, *columns).withColumn(_B, F.spark_partition_id()), "blocks")


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows with a smaller
    ``order_col`` (a unique integer), null for the first row.

    Each block of rows computes its own running maximum; the maximum of all
    earlier blocks comes from a table with one row per block, whose size is
    bounded by the larger of the row count divided by ``rows_per_block`` and
    twice the core count, so it is broadcast safely.
    """
    staged = _blocks(df, order_col, rows_per_block)
    prior = (staged.groupBy(_B).agg(F.max(value_col).alias("__block_max"))
             .withColumn("__before_block", F.max("__block_max").over(
                 Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)))
             .drop("__block_max"))
    w = Window.partitionBy(_B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = staged.withColumn("__in_block", F.max(value_col).over(w))
    out = inside.join(F.broadcast(prior), _B, "left")
    return (out.withColumn(name, F.greatest("__in_block", "__before_block"))
            .drop(_B, "__in_block", "__before_block"))


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                name: str) -> DataFrame:
    """Add ``name``: the row's position (from 1) within its key in ``order``.

    Rows are numbered inside each (key, bucket); the number of rows in the
    key's earlier buckets comes from a table with one row per key and
    bucket, so no task numbers a whole key.  ``bucket`` must not decrease
    along ``order`` within a key; keys must not be null.
    """
    keys = list(keys)
    staged = df.withColumn(_B, bucket)
    inside = staged.withColumn("__n", F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*order)))
    before = (staged.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__before", F.coalesce(F.sum("__c").over(
                  Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(_B).alias("__kb"), "__before"))
    cond = [inside[k] == before[f"__k_{k}"] for k in keys] + [inside[_B] == before["__kb"]]
    joined = inside.join(before, cond, "left")
    return joined.select(*df.columns, (F.col("__before") + F.col("__n")).cast("int").alias(name))


def ranks(df: DataFrame, order: str | Sequence[str], name: str, rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``name``: the position (from 1) of each row by the columns ``order`` over the
    whole table; equal rows share the first of their positions.

    Rows are numbered inside blocks, as in ``running_max_before``, and offset by
    the row counts of earlier blocks, from a table with one row per block
    (broadcast, size bounded by the block count).
    """
    staged = _blocks(df, order, rows_per_block)
    before = (staged.groupBy(_B).agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__before", F.coalesce(F.sum("__c").over(
                  Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("__c"))
    inside = staged.withColumn("__n", F.rank().over(Window.partitionBy(_B).orderBy(order)))
    out = inside.join(F.broadcast(before), _B, "left")
    return out.withColumn(name, (F.col("__before") + F.col("__n")).cast("long")).drop(_B, "__n", "__before")


def nth_smallest(df: DataFrame, col: str, n: int, buckets: int = 1024) -> tuple[int, int]:
    """The ``n``-th smallest value (from 1) of an integer column that holds at
    least ``n``, and the number of rows with smaller values.

    Counts per bucket of the column's range narrow it down to one value.  Each
    pass brings at most ``buckets`` counts to the driver and sorts nothing, so
    clustered and repeated values cost no more than others.
    """
    low, high = df.agg(F.min(col), F.max(col)).first()
    below = 0
    while low < high:
        width = -(-(high - low + 1) // buckets)
        bucket = F.expr(f"(`{col}` - {low}L) div {width}L")
        counts = df.where(F.col(col).between(low, high)).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
        for b, count in sorted(map(tuple, counts.collect())):
            if below + count >= n:
                low, high = low + b * width, min(high, low + (b + 1) * width - 1)
                break
            below += count
    return low, below
