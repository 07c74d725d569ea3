"""Streaming ingest of raw batch readings and of broker messages.

Each micro-batch runs the same verdicts and writes as the batch jobs, under
the write id of its epoch. Readings redelivered in a later micro-batch are
found in the stored outcomes of their month, so the streams keep no state that
grows with their history.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.operators import ingest as I
from casatel.plans import ingest as PI
from casatel.session import new_work_dir
from casatel.sources.store import TableStore, months_of
from casatel.sources.tables import Tables, stream_table, table_path
from casatel.streaming.common import epoch_write_id, run_to_end, streaming_session

MICRO_BATCH_LOG = "micro_batch_log"


def micro_batch_log_row(outcomes: DataFrame, epoch_id: int, elapsed: float) -> DataFrame:
    """One log row for a micro-batch: its readings, stored count and time."""
    return outcomes.agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("batch_size"),
        F.count_if(F.col("outcome") != I.QUARANTINED).alias("stored_count"),
    ).select(
        F.lit(int(epoch_id)).cast("long").alias("batch_id"), "received_at", "batch_size", "stored_count",
        (F.col("batch_size") - F.col("stored_count")).alias("error_count"),
        F.lit(float(elapsed)).alias("processing_time"),
    ).where(F.col("batch_size") > 0)


def stream_ingest_reading_batches(spark: SparkSession, root: str, store: str | None = None,
                                  source_path: str | None = None, checkpoint: str | None = None,
                                  max_files_per_trigger: int | None = None, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Ingest reading_batches as a stream until the input is exhausted.

    Returns the outcome of every reading stored so far in `store`.
    """
    streaming_session(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "stream-batches"))
    checkpoint = checkpoint or f"{ts.path}/_checkpoints/reading_batches"
    sensors = Tables(spark, root).sensors
    source = stream_table(spark, source_path or table_path(root, "reading_batches"), "reading_batches",
                          max_files_per_trigger)

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        started = time.time()
        verdicts = I.reading_verdicts(df, sensors, as_of)
        wid = epoch_write_id(ts, PI.READINGS, checkpoint, epoch_id)

        def log(outcomes: DataFrame, attempt: str) -> None:
            row = micro_batch_log_row(outcomes, epoch_id, time.time() - started)
            ts.append(MICRO_BATCH_LOG, row, attempt, ts_col="received_at", part_of=PI.READING_OUTCOMES)

        PI.store_verdicts(ts, verdicts, months_of(df, "received_at"), wid, PI.READINGS, log)

    writer = source.writeStream.foreachBatch(write_epoch).option(
        "checkpointLocation", checkpoint
    )
    run_to_end(writer, f"ingest_reading_batches_{abs(hash(ts.path)) % 10**8}")
    return PI.reading_outcomes(ts)


def stream_ingest_messages(spark: SparkSession, root: str, store: str | None = None,
                           source: DataFrame | None = None, source_path: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Ingest broker messages as a stream (a broker source, or the dump's files)
    into the stored tables, the points and the quarantine."""
    streaming_session(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "stream-messages"))
    checkpoint = checkpoint or f"{ts.path}/_checkpoints/sensor_messages"
    sensors = Tables(spark, root).sensors
    if source is None:
        source = stream_table(spark, source_path or table_path(root, "sensor_messages"), "sensor_messages",
                              max_files_per_trigger)

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        verdicts = I.message_verdicts(df, sensors, as_of)
        PI.store_message_verdicts(ts, verdicts, months_of(df), epoch_write_id(ts, PI.MESSAGES, checkpoint, epoch_id))

    writer = source.writeStream.foreachBatch(write_epoch).option(
        "checkpointLocation", checkpoint
    )
    run_to_end(writer, f"ingest_messages_{abs(hash(ts.path)) % 10**8}")
    return PI.message_outcomes(ts)
