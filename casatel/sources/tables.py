"""Readers for the telemetry tables under one root folder.

Each table is `{root}/{name}.parquet` (a file or a folder of files) and is
read with its fixed schema, so a scan never infers and column pruning and
filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from casatel.constants import STORED_TABLES
from casatel.session import configure
from casatel.sources.schemas import INGESTED, TABLE_SCHEMAS
from casatel.sources.store import TableStore


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    configure(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table's files as a stream (file source), with its fixed schema.

    `path` is a folder whose new files form the stream, or a single file
    (streamed as the one file of its folder that has its name).
    """
    configure(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if not _is_dir(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one root folder: `Tables(spark, root).sensors`.

    With a `store`, its reading tables and registry come first: what finished ingests added counts too, and what
    retention or a purge took away is gone. `since` and `until` say which timestamps a job will ask for, so that only
    those months of a store are read; the job still filters its rows."""

    def __init__(self, spark: SparkSession, root: str, store: str | None = None, since: Column | None = None, until: Column | None = None):
        self.spark = configure(spark)
        self.root = root
        self.store = TableStore(spark, store) if store else None
        self.since, self.until = since, until

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str, origin: bool = False) -> DataFrame:
        """The table's rows; with `origin`, reading tables also say in `ingested` whether an ingest brought a row."""
        schema = StructType([*TABLE_SCHEMAS[name].fields, *([INGESTED] if origin else [])])
        if self.store is None or not self.store.has_table(name):
            return self._given(name, schema)
        if name not in STORED_TABLES:
            return self.store.read(name, schema)
        months = None if self.since is None and self.until is None else self.store.months_between(name, self.since, self.until)
        stored = self.store.read(name, schema, months)
        if self.store.took_in(name) or not self.store.fs.exists(table_path(self.root, name)):
            return stored
        return stored.unionByName(self._given(name, schema))

    def _given(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.root, name))
