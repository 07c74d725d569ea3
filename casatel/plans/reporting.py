"""Whole jobs that ingest and then report from what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casatel import constants as K
from casatel.operators import reports as R
from casatel.plans.ingest import run_message_ingest, run_reading_ingest
from casatel.plans.storage import Current, take_in_given


def ingest_and_report(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Add both raw inputs to the stored readings and report every sensor's hours over all of them, old and new.

    The store first takes in the given reading tables by month. A rerun adds nothing and reports the same."""
    cur = Current(spark, root, store, "ingest-and-report")
    take_in_given(cur)
    run_reading_ingest(spark, root, cur.store.path, as_of)
    run_message_ingest(spark, root, cur.store.path, as_of)
    return R.hourly_report({name: cur.read(name) for name in K.STORED_TABLES}, cur.tables.sensors)
