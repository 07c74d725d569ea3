"""Monthly partitions: the calendar of expected months, rows no month covers,
and an inventory of rows and stored bytes per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions.timefmt import month_key


def calendar_months(start=K.DEFAULT_CALENDAR_START, months: int = K.DEFAULT_CALENDAR_MONTHS) -> list[str]:
    """'YYYY_MM' keys of `months` consecutive months from `start`'s month."""
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    y, m = start.year, start.month
    out = []
    for _ in range(int(months)):
        out.append(f"{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def partition_calendar(spark: SparkSession, tables=K.STORED_TABLES, start=K.DEFAULT_CALENDAR_START,
                       months: int = K.DEFAULT_CALENDAR_MONTHS) -> DataFrame:
    """Name and half-open bounds [range_start, range_end) of each calendar month per table."""
    keys = calendar_months(start, months)
    return month_frame(spark, [(t, k) for t in tables for k in keys])


def month_bounds(month: F.Column):
    start = F.to_timestamp(F.concat(F.regexp_replace(month, "_", "-"), F.lit("-01 00:00:00")))
    return start, F.add_months(start, 1).cast("timestamp")


def month_frame(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows (table_name, month, partition_name, range_start, range_end) for
    the given (table, 'YYYY_MM') pairs; a handful of rows per table."""
    base = spark.createDataFrame(pairs, "table_name string, month string")
    start, end = month_bounds(F.col("month"))
    return base.select(
        "table_name", "month",
        F.concat(F.col("table_name"), F.lit("_p"), F.col("month")).alias("partition_name"),
        start.alias("range_start"), end.alias("range_end"),
    )


def rows_outside_partitions(tables: dict[str, DataFrame], start=K.DEFAULT_CALENDAR_START,
                            months: int = K.DEFAULT_CALENDAR_MONTHS) -> DataFrame:
    """Rows whose month is not a calendar month of their table."""
    keys = calendar_months(start, months)
    ts = F.col("timestamp")
    outside = ts.isNotNull()
    if keys:  # the calendar has no gaps, so its two ends bound it
        outside = (ts < month_bounds(F.lit(keys[0]))[0]) | (ts >= month_bounds(F.lit(keys[-1]))[1])
    out = None
    for name, df in tables.items():
        part = df.where(outside).select(
            F.lit(name).alias("table_name"), "id", "sensor_id", "timestamp", month_key(ts).alias("month")
        )
        out = part if out is None else out.unionByName(part)
    return out


def size_text(n: F.Column) -> F.Column:
    """Bytes written like a database's pretty size: bytes, kB, MB or GB in steps of 1024."""
    kb, mb, gb = 1024, 1024 ** 2, 1024 ** 3
    return (
        F.when(n < 10 * kb, F.format_string("%d bytes", n))
        .when(n < 10 * mb, F.format_string("%d kB", F.round(n / kb).cast("long")))
        .when(n < 10 * gb, F.format_string("%d MB", F.round(n / mb).cast("long")))
        .otherwise(F.format_string("%d GB", F.round(n / gb).cast("long")))
    )


def month_usage(name: str, df: DataFrame) -> DataFrame:
    """Rows and stored bytes per month of one table read from month folders.

    Bytes come from each row's source file (`_metadata`): the distinct files
    of a month are summed, all on the executors.
    """
    files = df.select(
        month_key(F.col("timestamp")).alias("month"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
    )
    per_file = files.groupBy("month", "_file").agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    per_month = per_file.groupBy("month").agg(
        F.sum("_rows").alias("row_count"), F.sum("_size").alias("size_bytes")
    )
    return per_month.select(F.lit(name).alias("table_name"), "month", "row_count", "size_bytes")


def _with_calendar(spark: SparkSession, per_month: DataFrame, tables, start, months) -> DataFrame:
    """per_month (table_name, month, ...) joined onto every calendar month and
    every other month holding rows, with name and bounds; missing months get nulls."""
    cal = partition_calendar(spark, list(tables), start, months).select("table_name", "month")
    keys = per_month.select("table_name", "month").unionByName(cal).distinct()
    start_c, end_c = month_bounds(F.col("month"))
    return keys.join(per_month, ["table_name", "month"], "left").select(
        "table_name",
        F.concat(F.col("table_name"), F.lit("_p"), F.col("month")).alias("partition_name"),
        start_c.alias("range_start"), end_c.alias("range_end"),
        *[c for c in per_month.columns if c not in ("table_name", "month")],
    )


def partition_inventory(spark: SparkSession, tables: dict[str, DataFrame], start=K.DEFAULT_CALENDAR_START,
                        months: int = K.DEFAULT_CALENDAR_MONTHS) -> DataFrame:
    """Per table and month (calendar months and every other month holding rows):
    name, bounds, exact row count, stored bytes and their pretty text."""
    usage = None
    for name, df in tables.items():
        u = month_usage(name, df)
        usage = u if usage is None else usage.unionByName(u)
    out = _with_calendar(spark, usage, tables, start, months).select(
        "table_name", "partition_name", "range_start", "range_end",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
    )
    return out.withColumn("size_text", size_text(F.col("size_bytes"))).orderBy("table_name", "partition_name")


def partition_row_counts(spark: SparkSession, tables: dict[str, DataFrame], start=K.DEFAULT_CALENDAR_START,
                         months: int = K.DEFAULT_CALENDAR_MONTHS) -> DataFrame:
    """The row counts of partition_inventory (same partitions, same counts),
    from the tables as they are: counting needs no monthly rewrite."""
    counts = None
    for name, df in tables.items():
        c = df.groupBy(month_key(F.col("timestamp")).alias("month")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "month", "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return _with_calendar(spark, counts, tables, start, months).select(
        "table_name", "partition_name", "range_start", "range_end",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )
