"""Decoding, validation and quality views of the raw inputs (no writes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.operators import decode as D
from casatel.operators import quality as Q
from casatel.operators import validate as V
from casatel.sources.tables import Tables


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    """Every reading_batches row decoded, copies included (deduplicated later,
    on the narrow columns each query keeps)."""
    return D.decode_reading_batches(Tables(spark, root).reading_batches, dedupe=False)


def decode_reading_batches(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_decoded(_decoded(spark, root), D.DECODED_BATCH_COLUMNS)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_messages(Tables(spark, root).sensor_messages).select(*D.DECODED_MESSAGE_COLUMNS)


def classify_sensor(spark: SparkSession, root: str) -> DataFrame:
    return V.classify_sensor(_decoded(spark, root))


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_readings(_decoded(spark, root))


VERDICT_COLUMNS = ("batch_id", "position", "sensor_id", "sensor_type", "is_valid", "error")


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_decoded(_validated(spark, root), VERDICT_COLUMNS)


def check_registered(spark: SparkSession, root: str) -> DataFrame:
    orphans = V.check_registered(_validated(spark, root), Tables(spark, root).sensors)
    return D.distinct_decoded(orphans, orphans.columns)


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    return V.enforce_constraints(D.decode_messages(Tables(spark, root).sensor_messages))


def quality_counters(spark: SparkSession, root: str) -> DataFrame:
    counted = Q.counted_rows(_validated(spark, root))
    return Q.counters(D.distinct_decoded(counted, ["batch_id", "position", "sensor_type", "error"]))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_report(quality_counters(spark, root))
