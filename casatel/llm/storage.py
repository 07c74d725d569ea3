"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from casatel.session import new_work_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_out(df: DataFrame, path: str) -> DataFrame:
    """`df` written as Parquet to a new folder and read again.

    The files hold all that later jobs need, so the shuffle files behind them are deleted once they are written."""
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    found = spark.read.schema(df.schema).parquet(path)
    _folders[found] = path
    return found


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a new folder and read again: later jobs start from the files, whose size the planner knows."""
    return write_out(df, new_work_dir(df.sparkSession, label))


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that `stored` returned in this process, when no later step reads them."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
