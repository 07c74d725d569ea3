"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a generator the optimizer cannot see through.

    Catalyst pushes a filter below the projection that computes the columns
    it tests, replacing each column by its expression. For decoded JSON
    fields that means the decoding runs again inside the filter (several
    times over for a condition on many fields). `inline` of a one-element
    array yields each row once, and filters on its output stay above it, so
    every decoded field is computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a batch input over every core before CPU-heavy row work.

    A small input (one file, one row group) is read as fewer splits than the
    cluster has cores, so per-row decoding would run in one or two tasks. In
    that case the rows are hash-partitioned on their unique key (deterministic,
    so a lost task recomputes the same rows) into as many partitions as cores.
    A large input already yields many splits and is left as it is, with no
    shuffle added.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as read.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *[F.col(k) for k in keys])
