"""Maximal runs of consecutive flagged rows per key, without gathering a key.

A run is a maximal sequence of consecutive rows (in a total order within a
key) that all carry the flag. The obvious plan, a window over each key,
puts all of a key's rows in one task; one sensor can hold a large share of
all readings. This operator works in two levels instead:

1. Rows are windowed per (key, bucket), where the bucket is a coarse,
   order-preserving slice such as the UTC day. Within a bucket the flagged
   rows form segments separated by unflagged rows. A segment is "open" at the
   start when no unflagged row precedes it in its bucket, and at the end when
   none follows it.
2. Only open segments can join segments of neighbouring buckets, and a bucket
   has at most two of them, so the second window runs over at most two rows
   per key and bucket. Two open segments merge when the first is open at the
   end, the second at the start, and their buckets are consecutive among the
   key's non-empty buckets.

Closed segments are final runs. The result is exact whatever the bucket size;
the bucket only bounds how many rows one task windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, keys: list[str], order: list[str], flag: Column, bucket: Column,
                     aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Runs of consecutive flagged rows per key.

    `order` must be a total order within a key and `bucket` must not decrease
    along it. `aggs` maps output names to (function, column) with function one
    of 'min', 'max', 'sum', 'first', 'last' ('first'/'last' follow `order`).
    Output: keys, the aggregates, and `rows` (rows in the run).
    """
    pos = F.struct(*[F.col(c) for c in order])
    value_cols = sorted(({c for _, c in aggs.values()} | set(order)) - set(keys))
    base = df.select(*keys, *value_cols, flag.alias("_flag"), bucket.alias("_bucket"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    # Number of unflagged rows up to here: flagged rows with the same count form one segment.
    counted = base.withColumn("_breaks", F.sum(F.when(F.col("_flag"), 0).otherwise(1)).over(w))
    bucket_breaks = counted.groupBy(*keys, "_bucket").agg(F.sum(F.when(F.col("_flag"), 0).otherwise(1)).alias("_total_breaks"))

    seg_aggs = [F.count(F.lit(1)).alias("_rows"), F.min(pos).alias("_first_pos"), F.max(pos).alias("_last_pos")]
    for name, (fn, col) in aggs.items():
        seg_aggs.append(_agg(fn, col, pos).alias(name))
    segs = counted.where(F.col("_flag")).groupBy(*keys, "_bucket", "_breaks").agg(*seg_aggs)
    segs = segs.join(bucket_breaks, [*keys, "_bucket"])
    segs = segs.withColumn("_open_start", F.col("_breaks") == 0).withColumn(
        "_open_end", F.col("_breaks") == F.col("_total_breaks")
    )

    # Rank of each non-empty bucket within its key (one row per key and bucket).
    rank_w = Window.partitionBy(*keys).orderBy("_bucket")
    ranks = bucket_breaks.select(*keys, "_bucket", F.dense_rank().over(rank_w).alias("_bucket_rank"))

    closed = segs.where(~F.col("_open_start") & ~F.col("_open_end"))
    opened = segs.where(F.col("_open_start") | F.col("_open_end")).join(ranks, [*keys, "_bucket"])
    ow = Window.partitionBy(*keys).orderBy("_first_pos")
    prev_open_end = F.lag("_open_end").over(ow)
    prev_rank = F.lag("_bucket_rank").over(ow)
    merges = prev_open_end & F.col("_open_start") & (F.col("_bucket_rank") == prev_rank + 1)
    chained = opened.withColumn("_new", F.when(F.coalesce(merges, F.lit(False)), 0).otherwise(1))
    chained = chained.withColumn("_chain", F.sum("_new").over(ow.rowsBetween(Window.unboundedPreceding, 0)))
    merge_aggs = [F.sum("_rows").alias("_rows"), F.min("_first_pos").alias("_first_pos"), F.max("_last_pos").alias("_last_pos")]
    for name, (fn, _) in aggs.items():
        merge_aggs.append(_merge(fn, name).alias(name))
    merged = chained.groupBy(*keys, "_chain").agg(*merge_aggs)

    cols = [*keys, *aggs.keys(), F.col("_rows").alias("rows")]
    runs = closed.select(*cols).unionByName(merged.select(*cols))
    for name, (fn, _) in aggs.items():
        if fn in ("first", "last"):
            runs = runs.withColumn(name, F.col(name)["v"])
    return runs


def _agg(fn: str, col: str, pos: Column) -> Column:
    c = F.col(col)
    if fn == "min":
        return F.min(c)
    if fn == "max":
        return F.max(c)
    if fn == "sum":
        return F.sum(c)
    if fn == "first":
        return F.min_by(F.struct(pos.alias("p"), c.alias("v")), pos)
    if fn == "last":
        return F.max_by(F.struct(pos.alias("p"), c.alias("v")), pos)
    raise ValueError(fn)


def _merge(fn: str, name: str) -> Column:
    c = F.col(name)
    if fn in ("min", "max"):
        return getattr(F, fn)(c)
    if fn == "sum":
        return F.sum(c)
    if fn == "first":
        return F.min(c)
    if fn == "last":
        return F.max(c)
    raise ValueError(fn)
