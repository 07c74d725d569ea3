"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel.session import configure
from casatel.sources.store import TableStore

# 0001-01-01 in microseconds.
EARLIEST = -62_135_596_800_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_session(spark: SparkSession) -> SparkSession:
    """UTC and adaptive settings, plus RocksDB state (state larger than memory)
    unless the session already chose a provider."""
    configure(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    return spark


def query_id(store: TableStore, checkpoint: str) -> str:
    """The query's own id, which Spark keeps in its checkpoint."""
    return json.loads(store.fs.read_text(f"{checkpoint}/metadata"))["id"]


def epoch_write_id(store: TableStore, job: str, checkpoint: str, epoch_id: int) -> str:
    """Names one micro-batch of one query."""
    return f"{job}-epoch-{query_id(store, checkpoint)}-{int(epoch_id):010d}"


def watermark(rows: DataFrame, column: str, delay: str) -> Column:
    """The greatest time in a column less `delay`; where there is none, every time is above it."""
    passed = rows.agg(F.unix_micros(F.max(column) - F.expr(f"interval {delay}"))).first()[0]
    return F.timestamp_micros(F.lit(EARLIEST if passed is None else passed))


def run_to_end(writer, name: str):
    """Start a query that processes all available input, then stops."""
    query = writer.trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics, starting_offsets: str = "earliest") -> DataFrame:
    """The broker stream with the envelope columns of `sensor_messages`.

    Needs the spark-sql-kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select("key", "value", "topic", "partition", "offset", "timestamp")
