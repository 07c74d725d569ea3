"""Ordered computations within a key (rank, running sums, trailing windows)
that never gather one key's rows in a single task.

Rows are first cut into coarse buckets that follow the order (for example a
batch-id range). Per-bucket counts and sums are tiny, so their prefix sums
over the buckets of a key are cheap; adding them to in-bucket results gives
exact key-wide ranks and running sums. A trailing window of n rows copies the
last n - 1 rows of each rank bucket into the next one (a halo), so each
bucket computes its windows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _prefix_before(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Sum of each column over the key's earlier buckets (0 for the first)."""
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return df.select(*keys, "_b", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_before_{c}") for c in cols])


def with_rank(df: DataFrame, keys: list[str], order: list[str], bucket: Column) -> DataFrame:
    """Add `_rank`: 1-based position of the row in its key's order."""
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    b = b.withColumn("_r_in", F.row_number().over(w))
    counts = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _prefix_before(counts, keys, ["_n"])
    out = b.join(offsets, [*keys, "_b"])
    return out.withColumn("_rank", F.col("_before__n") + F.col("_r_in")).drop("_b", "_r_in", "_before__n")


def with_running_sums(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                      sums: dict[str, Column]) -> DataFrame:
    """Add running sums (up to and including the row) of each expression."""
    b = df.withColumn("_b", bucket)
    for name, expr in sums.items():
        b = b.withColumn(f"_x_{name}", expr)
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name in sums:
        b = b.withColumn(f"_in_{name}", F.sum(f"_x_{name}").over(w))
    totals = b.groupBy(*keys, "_b").agg(*[F.sum(f"_x_{n}").alias(f"_t_{n}") for n in sums])
    offsets = _prefix_before(totals, keys, [f"_t_{n}" for n in sums])
    out = b.join(offsets, [*keys, "_b"])
    for name in sums:
        out = out.withColumn(name, F.col(f"_before__t_{name}") + F.col(f"_in_{name}"))
    drop = ["_b"] + [f"_x_{n}" for n in sums] + [f"_in_{n}" for n in sums] + [f"_before__t_{n}" for n in sums]
    return out.drop(*drop)


def trailing_window(df: DataFrame, keys: list[str], order: list[str], bucket: Column, rows: int,
                    aggs: dict[str, Column], rank_bucket_rows: int = 100_000) -> DataFrame:
    """Add aggregates over each row's last `rows` rows of its key (itself included).

    `aggs` maps output names to aggregate expressions such as F.avg("x").
    """
    if rows - 1 > rank_bucket_rows:
        raise ValueError("rank_bucket_rows must be at least rows - 1")
    ranked = with_rank(df, keys, order, bucket)
    rb = F.floor((F.col("_rank") - 1) / rank_bucket_rows).cast("long")
    spill = F.floor((F.col("_rank") - 1 + rows - 1) / rank_bucket_rows).cast("long")
    home = ranked.withColumn("_wb", rb).withColumn("_home", F.lit(True))
    halo = ranked.where(spill != rb).withColumn("_wb", rb + 1).withColumn("_home", F.lit(False))
    both = home.unionByName(halo)
    w = Window.partitionBy(*keys, "_wb").orderBy("_rank").rowsBetween(-(rows - 1), 0)
    for name, agg in aggs.items():
        both = both.withColumn(name, agg.over(w))
    return both.where(F.col("_home")).drop("_wb", "_home")
